"""Tests that every data quality check passes on valid data and fails on invalid data."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from cupel.models.layers import MODEL_KEYS
from cupel.operators.frames import create_small_dataframe
from cupel.quality import column_tests, measures, metrics, profile
from cupel.quality.expectations import check_expectations
from cupel.quality.gates import ADVISORY_GATES, ENFORCING_GATES
from cupel.quality.suites import GOLD_TESTS, SILVER_TESTS
from cupel.run import utc_now
from cupel.sources.extract import read_bronze
from cupel.sources.feeds import FEEDS
from tests import shop

GATES = (*ENFORCING_GATES, *ADVISORY_GATES)


@pytest.fixture(scope="module")
def good(spark):
    layers = shop.build_layers(spark)
    names = (*FEEDS, *MODEL_KEYS)
    return {name: spark.createDataFrame(layers[name].toArrow()) for name in names}


@pytest.fixture(scope="module")
def bad(good):
    """Append duplicate invalid rows and a different number of all-null rows to each table."""

    def add_invalid_rows(table_number, df):
        def get_invalid_literal(dtype):
            return {"string": "'?'", "date": "'2000-01-01'"}.get(
                dtype, str(-table_number)
            )

        columns = [
            (name, dtype) for name, dtype in df.dtypes if dtype != "timestamp_ntz"
        ]
        invalid_df = df.sparkSession.range(2 + table_number).selectExpr(
            *(
                f"CAST(if(id < 2, {get_invalid_literal(dtype)}, NULL) AS {dtype}) {name}"
                for name, dtype in columns
            )
        )
        return df.unionByName(invalid_df, allowMissingColumns=True)

    return {
        name: add_invalid_rows(n, df)
        for n, (name, df) in enumerate(good.items(), start=1)
    }


@pytest.mark.parametrize("gate", GATES, ids=lambda gate: gate.version)
def test_every_gate_check_can_pass_and_fail(good, bad, gate):
    assert gate.verdict(gate.check(good)).message.startswith(
        f"GATE {gate.number} PASSED"
    )
    empty_tables = {name: df.limit(0) for name, df in good.items()}
    failed_df = gate.check(bad).union(gate.check(empty_tables)).filter("NOT passed")
    assert {row.check_no for row in failed_df.collect()} == set(
        range(1, len(gate.checks) + 1)
    )


def test_gate_verdict_lists_failures_in_check_order(spark):
    gate = ENFORCING_GATES.bronze
    bronze = shop.bronze(
        spark, orders=[{"customer_id": None}] * 3, payments=[], shipments=[]
    )
    assert gate.verdict(gate.check(bronze)) == (
        3,
        "GATE 1 FAILED (3 checks): orders rows without order_id or customer_id: 3; "
        "empty bronze tables: 2; repeated ids in orders: 1",
    )


def test_only_advisory_gate_flags_unknown_products(spark):
    layers = shop.build_layers(
        spark, order_items=shop.make_column_overrides("product_id", [5, 6, None])
    )
    assert ENFORCING_GATES.silver.verdict(ENFORCING_GATES.silver.check(layers)).passed
    assert shop.column(ADVISORY_GATES.silver.check(layers), "observed") == [0, 0, 2, 0]


@pytest.mark.parametrize("tests, size", [(SILVER_TESTS, 50), (GOLD_TESTS, 47)])
def test_every_column_test_can_pass_and_fail(good, bad, tests, size):
    assert shop.column(column_tests.run_tests(good, tests), "failures") == [0] * size
    assert column_tests.run_tests(bad, tests).filter("failures = 0").collect() == []


def test_every_expectation_can_pass_and_fail(good, bad):
    assert shop.column(check_expectations(good), "passed") == [True] * 14
    assert shop.column(check_expectations(bad), "passed") == [False] * 14


def test_duplicate_orphan_and_invalid_value_counts(spark):
    tables = {
        "t": create_small_dataframe(spark, zip([1, 1, 1, 2, None, None]), "id int"),
        "parent": create_small_dataframe(spark, zip([2, 2, 3, None]), "id int"),
        "words": create_small_dataframe(
            spark, zip(["it's", "a\\b", "x", "x", None]), "word string"
        ),
    }
    expected = [
        (2, measures.duplicated_value_count("t", "id", null_is_value=True)),
        (1, measures.duplicated_value_count("t", "id")),
        (4, measures.duplicate_count("t", "id", null_is_surplus=True)),
        (2, measures.duplicate_count("t", "id")),
        (5, measures.orphan_count("t", "id", "parent", null_is_orphan=True)),
        (3, measures.orphan_count("t", "id", "parent")),
        (2, measures.invalid_row_count("words", "word", ["it's", "a\\b"])),
        (1, measures.invalid_value_count("words", "word", ["it's", "a\\b"])),
    ]
    results = measures.evaluate_measures(tables, expected, "expected int").collect()
    assert sorted(results) == sorted((count, count) for count, _ in expected)


def test_freshness_and_custom_metrics(warehouse):
    shop.append(
        warehouse,
        "load",
        orders=shop.make_column_overrides("total_amount", ["0", "0", "1"]),
    )
    bindings = [
        metrics.MetricBinding(metrics.FRESHNESS, measures.last_write_time("orders")),
        metrics.custom_binding("FREE_ORDERS", "orders", "count_if(total_amount = 0)"),
    ]
    one_hour_later = utc_now() + timedelta(hours=1)
    results_df = metrics.compute_metrics(
        warehouse.read_all(["orders"]), one_hour_later, bindings
    )
    actual = dict(results_df.select("metric_name", "value").collect())
    assert actual["FREE_ORDERS"] == 2
    assert 3600 <= actual["FRESHNESS"] < 3700
    assert len(metrics.METRIC_BINDINGS) == 37


def test_profile_metrics_are_formatted_as_strings(spark):
    rows = list(zip([1, 1, 1, 2, None, None], ["a", "A", "a ", "", "é", "é"]))
    df = create_small_dataframe(spark, rows, "id int, name string")
    profile_df = profile.profile_tables({"t": df, "empty": df.select("id").limit(0)})
    assert {tuple(row[:3]): row.metric_value for row in profile_df.collect()} == {
        ("T", "*", "ROW_COUNT"): "6",
        ("T", "ID", "NULL_COUNT"): "2",
        ("T", "ID", "NULL_PCT"): "33.33",
        ("T", "ID", "DISTINCT_COUNT"): "3",
        ("T", "NAME", "NULL_COUNT"): "0",
        ("T", "NAME", "NULL_PCT"): "0.0",
        ("T", "NAME", "DISTINCT_COUNT"): "6",
        ("EMPTY", "*", "ROW_COUNT"): "0",
        ("EMPTY", "ID", "NULL_COUNT"): "0",
        ("EMPTY", "ID", "NULL_PCT"): "0.0",
        ("EMPTY", "ID", "DISTINCT_COUNT"): "0",
    }


def test_approximate_distinct_counts_are_within_five_percent(spark, extracts):
    bronze = read_bronze(spark, str(extracts / "sf0.1"))
    join_keys = ["table_name", "column_name", "row_count", "null_count"]
    joined_df = profile.compute_exact_statistics(bronze).join(
        profile.compute_approximate_statistics(bronze), join_keys
    )
    error = F.abs(col("approx_distinct") - col("distinct_count"))
    assert (
        joined_df.filter(
            error <= greatest(col("distinct_count") * 0.05, lit(2))
        ).count()
        == 43
    )
