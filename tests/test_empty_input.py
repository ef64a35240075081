"""Check that queries on empty tables return empty or zero results without raising."""

import pytest

from cupel.queries import QUERIES
from tests import shop

EXPECTED_SINGLE_ROWS = {
    "kpi_totals": (0, None, 0, None, 0, None),
    "revenue_kpis": (None, None, None, None),
    "customer_kpis": (0, None, None),
    "product_kpis": (0, None, 0),
    "delivery_kpis": (0, None, None),
    "payment_health": (None,) * 5,
    "metric_scorecard": (0, 0, 0),
    "governance_overview": (0,) * 6,
}

# Query name -> (fixed row count, column expected to be 0 in every row).
ZERO_VALUED_RESULTS = {
    "feed_freshness": (6, "files"),
    "check_expectations": (14, "value"),
    "measure_quality_metrics": (35, "value"),
    "approx_profile_distincts": (43, "approx_distinct"),
    "orders_by_channel": (4, "fact_count"),
    "run_summary": (20, "row_count"),
}

EMPTY_RESULT_QUERIES = (
    "dim_dates",
    "detect_anomalies",
    "rfm_segments",
    "approx_amount_fences",
    "approx_rfm_cuts",
    "iterated_outlier_fences",
    "rfm_clusters",
    "duplicate_customer_groups",
    "late_delivery_risk",
    "merge_order_changes",
)


@pytest.fixture(scope="module")
def empty(extracts, tmp_path_factory):
    target = tmp_path_factory.mktemp("empty")
    return shop.copy_extract(
        extracts / "sf0.001", target, lambda name, table: table.slice(0, 0)
    )


@pytest.mark.parametrize("name", EXPECTED_SINGLE_ROWS)
def test_global_aggregates_return_single_row(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == [EXPECTED_SINGLE_ROWS[name]]


@pytest.mark.parametrize("name", ZERO_VALUED_RESULTS)
def test_fixed_row_count_queries_return_zeros(spark, empty, name):
    row_count, column = ZERO_VALUED_RESULTS[name]
    assert shop.column(QUERIES[name](spark, empty), column) == [0] * row_count


@pytest.mark.parametrize("name", EMPTY_RESULT_QUERIES)
def test_variable_row_count_queries_return_no_rows(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
