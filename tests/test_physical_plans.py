"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from cupel.models.layers import MODEL_KEYS
from cupel.operators import skew
from cupel.queries import QUERIES

# Operators that run Python UDFs, compare all row pairs, or process a whole group in one task.
FORBIDDEN_OPERATORS = (
    "EvalPython",
    "InPandas",
    "CartesianProduct",
    "NestedLoopJoin",
    "Window",
)


@pytest.fixture
def plan(spark, extracts, as_if_large, setting, capsys):
    """Explain queries with enough partitions that the walk-in customer and best seller are hot keys."""
    setting("spark.sql.shuffle.partitions", "64")

    def explain(name, extract="sf0.001", mode="formatted"):
        QUERIES[name](spark, str(extracts / extract)).explain(mode)
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan_text):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize("name", [*MODEL_KEYS, "kpi_totals", "latest_metric_status"])
def test_models_use_only_scalable_operators(plan, name):
    plan_text = plan(name)
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plan_text] == []


def test_silver_filters_are_pushed_down(plan):
    assert "GreaterThanOrEqual(total_amount,0.00)" in plan("stg_orders")


def test_exact_outlier_bounds_are_pushed_down(plan):
    assert "Or(LessThan(total_amount," in plan("amount_outliers")


def test_report_prunes_columns_through_salted_joins(plan):
    plan_text = plan("category_revenue")
    assert "_slice" in plan_text
    assert get_scanned_columns(plan_text).isdisjoint(
        {"product_name", "brand", "status", "order_date"}
    )


def test_salted_join_prunes_fact_table_columns(plan):
    plan_text = plan("channel_totals")
    assert "_slice" in plan_text
    assert get_scanned_columns(plan_text).isdisjoint(
        {"status", "order_date", "first_name"}
    )


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("dim_customers", 5, 7),
        ("fact_sales", 8, 11),
        ("fact_daily_revenue", 4, 11),
        ("silver_column_tests", 18, 12),
        ("gold_column_tests", 18, 12),
    ],
)
def test_scan_and_shuffle_counts_stay_within_limits(
    plan, setting, name, scans, shuffles
):
    setting("spark.sql.adaptive.enabled", "false")
    plan_text = plan(name, "sf0.01", "simple")
    assert plan_text.count("FileScan parquet") <= scans
    assert plan_text.count("- Exchange hashpartitioning") <= shuffles
    assert "SortMergeJoin" not in plan_text or name in MODEL_KEYS


def test_skew_detection_samples_each_table_and_key_once_without_joins(
    plan, monkeypatch
):
    sample_calls = []
    original_sample = skew._sampled_slices

    def sample_spy(df, key, partitions):
        assert "Join" not in df._jdf.queryExecution().analyzed().toString()
        sample_calls.append((*df.inputFiles(), key))
        return original_sample(df, key, partitions)

    monkeypatch.setattr(skew, "_sampled_slices", sample_spy)
    plan("gold_column_tests")
    assert len(set(sample_calls)) == len(sample_calls) == 8
