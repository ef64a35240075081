"""Tests for quality-gated refreshes, rebuilds and report publishing on a persisted warehouse."""

import shutil
from pathlib import Path

import pytest

from cupel.plans import publish, queries, steps
from cupel.plans.rebuild import rebuild_selection
from cupel.plans.refresh import outcomes_to_dataframe, refresh
from cupel.run import Run
from cupel.sources.feeds import FEEDS
from cupel.sources.warehouse import (
    DERIVED_TABLES,
    GOLD_MODELS,
    SILVER_MODELS,
    Warehouse,
)
from tests import shop

SUCCESS_STATUSES = [
    "PASSED",
    "DONE",
    "DONE",
    "DONE",
    "PASSED",
    "DONE",
    "DONE",
    "PASSED",
]


def run_refresh(warehouse, run_id):
    return refresh(warehouse, Run(shop.AS_OF, run_id))


def get_statuses(outcomes):
    return [outcome.status for outcome in outcomes.values()]


def get_version_counts(warehouse, table_names):
    return {len(warehouse.derived(name).labels()) for name in table_names}


@pytest.fixture(scope="module")
def certified_root(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("certified")))
    shop.append(warehouse, "first", **shop.ONE_ROW_PER_FEED)
    assert get_statuses(run_refresh(warehouse, "first")) == SUCCESS_STATUSES
    return warehouse.root


@pytest.fixture
def certified(certified_root, warehouse):
    """Return a per-test copy of a warehouse where one refresh has passed every quality gate."""
    shutil.copytree(certified_root, warehouse.root)
    return warehouse


def test_successful_refresh_writes_tables_and_logs_with_consistent_run_metadata(
    certified,
):
    assert shop.column(certified.run_summary_log.read(), "row_count") == [1] * 20
    for log, expected_count in ((certified.profile_log, 135), (certified.gate_log, 26)):
        assert shop.column(log.read(), "run_id") == ["first"] * expected_count
    models = certified.read_all([*SILVER_MODELS, *GOLD_MODELS])
    assert len({model.first()["_loaded_at"] for model in models.values()}) == 1
    assert models["dim_customers"].schema["email"].metadata["PII"] == "TRUE"


def test_bronze_gate_failure_skips_all_steps_except_profiling(spark, certified):
    shop.append(certified, "repeat", orders=[{}])
    outcome_rows = sorted(
        outcomes_to_dataframe(spark, run_refresh(certified, "second")).collect()
    )
    assert [row.status for row in outcome_rows] == ["FAILED", "DONE"] + ["SKIPPED"] * 6
    assert [row.failed_checks for row in outcome_rows] == [1] + [None] * 7
    assert outcome_rows[-1].message.startswith("GATE 1 FAILED (1 checks)")
    assert certified.profile_log.read().count() == 2 * 135
    assert get_version_counts(certified, DERIVED_TABLES) == {1}


def test_invalid_data_stops_refresh_at_bronze_gate(spark, extracts):
    folder = str(extracts / "sf0.001")
    failed_count = queries.bronze_gate(spark, folder).filter("NOT passed").count()
    outcomes_df = queries.gated_refresh(spark, folder)
    assert shop.column(outcomes_df, "failed_checks") == [failed_count] + [None] * 7


def test_silver_gate_failure_preserves_gold_and_report_consistency(certified):
    shop.append(certified, "orphan", orders=[{"order_id": 11, "customer_id": 2}])
    outcomes = run_refresh(certified, "second")
    assert get_statuses(outcomes) == [*SUCCESS_STATUSES[:4], "FAILED", *["SKIPPED"] * 3]
    assert (
        certified.read("stg_orders").count(),
        certified.read("fact_sales").count(),
    ) == (2, 1)
    assert certified.superseded() == []

    manifest_df = publish.publish_business_reports(certified, Run(shop.AS_OF))
    assert manifest_df.count() == 22
    assert ("web", 1, 1) in certified.report("orders_by_channel").read().collect()


@pytest.fixture
def interrupted(warehouse, monkeypatch):
    """Return a warehouse whose first refresh was interrupted after gold, before customer scoring."""

    def raise_interrupted(*args):
        raise InterruptedError

    shop.append(
        warehouse,
        "first",
        **shop.ONE_ROW_PER_FEED | {"order_items": [{"discount": "150"}]}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(steps, "score_customers", raise_interrupted)
        run_refresh(warehouse, "nightly")
    return warehouse


def test_resumed_run_completes_without_duplicate_writes(interrupted):
    assert get_statuses(run_refresh(interrupted, "nightly")) == SUCCESS_STATUSES
    assert get_version_counts(interrupted, DERIVED_TABLES) == {1}
    logs = (
        interrupted.profile_log,
        interrupted.anomaly_log,
        interrupted.run_summary_log,
    )
    assert [log.read().count() for log in logs] == [135, 1, 20]


def test_resumed_run_reuses_bronze_snapshot_and_next_run_reads_new_data(interrupted):
    def get_row_counts(run_id):
        profile_df = interrupted.profile_log.read(run_id).filter("metric = 'ROW_COUNT'")
        summary_df = interrupted.run_summary_log.read(run_id)
        return [
            int(profile_df.filter("table_name = 'ORDER_ITEMS'").first().metric_value),
            interrupted.anomaly_log.read(run_id).count(),
            *shop.column(
                summary_df.filter("table_name LIKE '%ORDER_ITEMS'"), "row_count"
            ),
            interrupted.read("fact_sales").first().line_item_count,
        ]

    shop.append(
        interrupted, "more", order_items=[{"order_item_id": 101, "discount": "160"}]
    )
    for run_id, expected_count in (("nightly", 1), ("next", 2)):
        assert get_statuses(run_refresh(interrupted, run_id)) == SUCCESS_STATUSES
        assert get_row_counts(run_id) == [expected_count] * 5
    assert len(interrupted.superseded()) == 14


def test_run_with_explicit_inputs_resumes_only_if_files_are_unchanged(warehouse):
    shop.append(warehouse, "first", orders=[{}])
    original_run, _ = steps.begin_run(
        warehouse, Run(shop.AS_OF, "nightly"), warehouse.read_all(FEEDS)
    )
    retry_run = Run(shop.AS_OF.replace(year=2030), "nightly")
    assert (
        steps.begin_run(warehouse, retry_run, warehouse.read_all(FEEDS))[0]
        == original_run
    )
    shop.append(warehouse, "more", orders=[{}])
    with pytest.raises(steps.InputChangedError):
        steps.begin_run(warehouse, retry_run, warehouse.read_all(FEEDS))


def test_selected_gold_model_is_rebuilt_from_persisted_silver(certified):
    shop.append(certified, "more", orders=[{"order_id": 11}])
    summary_df = rebuild_selection(certified, Run(shop.AS_OF), ["fact_sales"])
    assert summary_df.collect() == [("gold", "fact_sales", 1, 1)]
    assert get_version_counts(certified, ["fact_sales"]) == {2}
    assert get_version_counts(certified, [*SILVER_MODELS, "dim_dates"]) == {1}


def test_row_count_is_minus_one_for_missing_or_corrupt_tables(warehouse):
    shop.append(warehouse, "first", orders=[{}], payments=[{}])
    # Deliberately corrupted for the test.
    next(Path(warehouse.root).glob("bronze/payments/*/*.parquet")).write_bytes(
        b"not parquet"
    )
    counts = dict(steps.count_table_rows(warehouse, {}).drop("layer").collect())
    names = ("ORDERS", "PRODUCTS", "PAYMENTS", "FACT_SALES")
    assert [counts[name] for name in names] == [1, 0, -1, -1]
