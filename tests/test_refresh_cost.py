"""Tests that a refresh minimizes per-row work while keeping its results exact."""

import re
from datetime import date
from decimal import Decimal
from fnmatch import fnmatch
from itertools import zip_longest

import pytest
from pyspark.sql.functions import col

from cupel.functions import numbers
from cupel.operators.frames import create_small_dataframe
from cupel.plans.rebuild import rebuild_selection
from cupel.quality import profile
from cupel.run import Run
from cupel.sources import tables
from cupel.sources.buckets import BUCKETS_SETTING, BucketedTable
from cupel.sources.extract import read_bronze
from tests import shop


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_read_prunes_directories_instead_of_filtering_rows(spark, tmp_path):
    table = tables.AppendTable(spark, str(tmp_path / "odd [name] 100%"), "id bigint")
    assert table.read_first(0).isEmpty()
    for batch_id in range(12):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"run/{batch_id}:*"
        )
    for num_batches in (0, 1, 9, 10, 11, 20):
        snapshot_df = table.read_first(num_batches)
        assert shop.column(snapshot_df, "id") == list(range(min(num_batches, 12)))
        assert len(snapshot_df.inputFiles()) == min(num_batches, 12)
        assert "file_path" not in get_executed_plan(snapshot_df)


@pytest.mark.parametrize("limit", [1, 10, 99, 101, 1234])
def test_each_batch_id_below_limit_matches_exactly_one_glob(limit):
    globs = tables._globs_for_numbers_below(limit)
    matched_ids = [
        batch_id
        for batch_id in range(2000)
        for glob in globs
        if fnmatch(f"{batch_id:08d}", glob)
    ]
    assert matched_ids == list(range(limit))


def test_numeric_and_date_columns_are_profiled_exactly_in_one_scan(spark):
    columns = {
        "ID": [*range(-130, 130), 0, 63, 64, 2**32, 2**63 - 1, 2**63 - 2, -(2**63)],
        "DAY": [
            date.min,
            date.max,
            date(1969, 12, 31),
            date(1970, 1, 1),
            date(1970, 1, 1),
        ],
        "AMOUNT": [
            *map(Decimal, "9999999999.99 9999999999.98 -0.01 0 0.28 0.29 0.29".split())
        ],
        "UNUSED": [],
    }
    rows = list(zip_longest(*columns.values()))
    df = create_small_dataframe(
        spark, rows, "id bigint, day date, amount decimal(12,2), unused int"
    )
    stats_df = profile.compute_exact_statistics({"table": df})
    assert get_executed_plan(stats_df).count("Generate stack") == 1
    assert {row.column_name: row[2:] for row in stats_df.collect()} == {
        name: (len(rows), values.count(None), len(set(values)))
        for name, values in zip(columns, zip(*rows))
    }


def test_bucketed_payments_are_aggregated_in_one_pass(
    spark, warehouse, tmp_path, setting, monkeypatch
):
    plans = []
    original_replace = BucketedTable.replace

    def replace_spy(table, df, label):
        plans.append(get_executed_plan(df))
        original_replace(table, df, label)

    setting(BUCKETS_SETTING, "4")
    monkeypatch.setattr(BucketedTable, "replace", replace_spy)
    bronze = read_bronze(spark, shop.write_extract(spark, tmp_path))
    rebuild_selection(warehouse, Run(shop.AS_OF), ["fact_payment_summary"], bronze)
    assert re.findall(r"\w+Aggregate", plans[-1]) == ["SortAggregate"]


def test_weighted_sum_equals_sum_of_products(spark):
    large_amount = Decimal("123456789012345678901234.56")
    rows = [
        (large_amount, 1),
        (large_amount, 3),
        (large_amount, 0),
        (large_amount, None),
        (None, 1),
        (Decimal("-0.01"), 1),
    ]
    df = create_small_dataframe(spark, rows, "amount decimal(38,2), weight bigint")
    (total,) = df.agg(numbers.weighted_sum("amount", col("weight"))).first()
    assert total == 4 * large_amount - Decimal("0.01")
