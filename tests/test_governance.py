"""Tests for tag upserts and for reports on logs with tied timestamps and missing data."""

from collections import Counter
from datetime import datetime

from cupel.governance import tags
from cupel.operators.frames import create_small_dataframe
from cupel.plans import steps
from cupel.reports import logs, monitoring
from cupel.run import Run
from cupel.sources import schemas
from tests import shop

MONDAY = datetime(2024, 6, 24)
TUESDAY = datetime(2024, 6, 25)


def test_set_tags_replaces_only_matching_rows_and_is_idempotent(spark, warehouse):
    replaced_rows = [
        ("PII", "FALSE", "RETAIL", "BRONZE", "CUSTOMERS", "COLUMN", "EMAIL"),
        ("PII", "true", "RETAIL", "BRONZE", "CUSTOMERS", "COLUMN", "EMAIL"),
        ("QUALITY_TIER", "GOOD", "RETAIL", "GOLD", "DIM_DATES", "TABLE", "STRAY"),
    ]
    preserved_rows = [
        ("PII", "FALSE", "RETAIL", "BRONZE", "CUSTOMERS", "COLUMN", "email"),
        ("PII", "FALSE", "RETAIL", "BRONZE", "CUSTOMERS", "COLUMN", None),
        ("PII", "FALSE", "RETAIL_DEV", "BRONZE", "CUSTOMERS", "COLUMN", "EMAIL"),
        *[("COST_CENTER", "7", "RETAIL", "GOLD", "DIM_DATES", "TABLE", None)] * 2,
    ]
    warehouse.tags.replace(
        create_small_dataframe(
            spark, replaced_rows + preserved_rows, schemas.TAG_REFERENCES_SCHEMA
        ),
        "start",
    )
    new_tags = tags.build_table_tags() + tags.build_pii_tags()
    first_result = Counter(
        steps.set_tags(warehouse, new_tags, Run(shop.AS_OF)).collect()
    )
    assert first_result.total() == 76 + 11 + len(preserved_rows)
    assert Counter(preserved_rows) <= first_result and first_result.keys().isdisjoint(
        replaced_rows
    )
    assert (
        Counter(steps.set_tags(warehouse, new_tags, Run(shop.AS_OF)).collect())
        == first_result
    )


def test_metric_status_uses_latest_measurement(spark):
    series_by_status = {
        "FAIL (3)": (
            "NULL_COUNT",
            [(TUESDAY, None), (TUESDAY, 3), (TUESDAY, 0), (MONDAY, 9)],
        ),
        "PASS": ("DMF_ORDER_CUSTOMER_INTEGRITY", [(MONDAY, 0)]),
        "EMPTY": ("ROW_COUNT", [(TUESDAY, 0), (MONDAY, 5)]),
        "OK": ("ROW_COUNT", [(MONDAY, 5)]),
        "340s ago": ("FRESHNESS", [(MONDAY, 340)]),
        "12": ("UNIQUE_COUNT", [(MONDAY, 12)]),
        None: ("NULL_COUNT", [(TUESDAY, None), (MONDAY, 0)]),
    }
    rows = [
        (measured_at, "ORDERS", "BRONZE", metric, "CORE", "SYSTEM", str(status), value)
        for status, (metric, history) in series_by_status.items()
        for measured_at, value in history
    ]
    results_df = create_small_dataframe(spark, rows, schemas.METRIC_RESULTS_SCHEMA)
    latest_df = monitoring.latest_metric_status(results_df).select(
        "argument_names", "status"
    )
    assert dict(latest_df.collect()) == {
        str(status): status for status in series_by_status
    }
    assert monitoring.metric_scorecard(results_df).collect() == [(2, 1, len(rows))]


def test_exactly_one_run_is_latest_when_timestamps_tie(spark):
    runs = [("a", MONDAY), ("c", TUESDAY), ("b", TUESDAY)]
    rows = [
        (run_id, "GOLD", "FACT_SALES", n, timestamp)
        for n, (run_id, timestamp) in enumerate(runs)
    ]
    counts_df = logs.run_row_counts(
        create_small_dataframe(spark, rows, schemas.RUN_SUMMARY_LOG_SCHEMA)
    )
    assert shop.column(counts_df, "is_latest", "row_count") == [False, False, True]


def test_reconciliation_treats_missing_row_counts_as_zero(spark):
    rows = [
        ("BRONZE", "ORDERS", 2),
        ("SILVER", "STG_ORDERS", 2),
        ("SILVER", "FACT_SALES", 2),
    ]
    counts_df = create_small_dataframe(
        spark, rows, "layer string, table_name string, row_count bigint"
    )
    assert sorted(logs.layer_reconciliation(counts_df).collect()) == [
        ("CUSTOMERS", 0, 0, 0, "Yes"),
        ("ORDERS", 2, 2, 0, "No"),
        ("PRODUCTS", 0, 0, 0, "Yes"),
    ]
