"""Check that bucketed silver tables yield the same gold tables without reshuffling on order id."""

import re

import pytest
from pyspark.sql.functions import expr

from cupel.crosscheck import SqlStatementRegistry
from cupel.models import facts
from cupel.plans.rebuild import rebuild_selection
from cupel.run import Run
from cupel.sources.buckets import BUCKETS_SETTING, BucketedTable
from cupel.sources.extract import EXTRACT_DATE, read_bronze
from cupel.sources.warehouse import GOLD_MODELS
from tests.compare import assert_matches, connect


def test_gold_from_bucketed_silver(
    spark, extracts, warehouse, as_if_large, setting, capsys
):
    setting(BUCKETS_SETTING, "8")
    extract_dir = str(extracts / "sf0.001")
    rebuild_selection(
        warehouse, Run(EXTRACT_DATE), bronze=read_bronze(spark, extract_dir)
    )
    for name in GOLD_MODELS:
        expected = connect(extract_dir).sql(SqlStatementRegistry().text(name))
        assert_matches(warehouse.read(name).drop("_loaded_at"), expected)

    silver = warehouse.read_all(["stg_orders", "stg_payments"])
    facts.fact_payment_summary(*silver.values()).explain()
    assert re.findall(r"Exchange|SortMergeJoin", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    "folder, key, kind",
    [
        ("é 100%", "id", "buckets8"),
        ("hot key", "if(id % 3 = 0, 0, id)", "full"),
        ("[glob]", "id", "full"),
    ],
)
def test_bucketing_is_skipped_for_skewed_keys_and_glob_paths(
    spark, tmp_path, setting, folder, key, kind
):
    setting(BUCKETS_SETTING, "8")
    table = BucketedTable(spark, str(tmp_path / folder), "key")
    table.replace(spark.range(900).select(expr(key).alias("key")), "run")
    assert table.location().endswith(f".{kind}.run")
    assert table.read().count() == 900


def test_empty_bucketed_table_preserves_columns(spark, tmp_path, setting):
    setting(BUCKETS_SETTING, "8")
    BucketedTable(spark, str(tmp_path), "id").replace(
        spark.range(9).filter("id < 0"), "run"
    )
    stored_df = BucketedTable(spark, str(tmp_path), "id").read()
    assert (stored_df.columns, stored_df.groupBy("id").count().collect()) == (
        ["id"],
        [],
    )
