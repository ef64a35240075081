"""CLI command handlers. A handler returns False if any of its checks or steps fail."""

import argparse
import json
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cupel.governance import tags
from cupel.governance.dictionary import DescriptionOverride
from cupel.governance.views import register_views
from cupel.plans import publish, steps
from cupel.plans.end_to_end import run_landing_to_gold
from cupel.plans.merge import merge_snapshots
from cupel.plans.rebuild import SELECTORS, rebuild_selection
from cupel.plans.refresh import FAILED, StepOutcome, refresh
from cupel.plans.restate import restate
from cupel.quality import column_tests, metrics
from cupel.quality.expectations import check_expectations
from cupel.quality.gates import GATE_SETS
from cupel.quality.suites import GOLD_TESTS, SILVER_TESTS
from cupel.queries import QUERIES
from cupel.run import Run, utc_now
from cupel.sources.dialects import DIALECTS
from cupel.sources.extract import EXTRACT_DATE, read_bronze
from cupel.sources.feeds import FEEDS
from cupel.sources.landing import LandingFolder
from cupel.sources.warehouse import Warehouse
from cupel.streaming import change_feed, ingest, live_totals, watch
from cupel.streaming.micro_batches import await_all

Options = argparse.Namespace

# Large enough to show any job result in full (one row per table, check or report).
MAX_DISPLAY_ROWS = 1000

REPORT_PUBLISHERS = {
    "business": publish.publish_business_reports,
    "governance": publish.publish_governance_reports,
    "analyses": publish.publish_analyses,
    "violations": publish.publish_violations,
    "dictionary": publish.publish_dictionary,
}


def run_all(warehouse: Warehouse, options: Options) -> bool:
    """Ingest pending landing files and refresh silver and gold."""
    landing = _get_landing_folder(warehouse, options)
    gates = GATE_SETS[options.gates]
    return _report_step_outcomes(
        run_landing_to_gold(landing, warehouse, _resolve_as_of_date(options), gates)
    )


def run_backfill(warehouse: Warehouse, options: Options) -> None:
    """Load landing files that have not been ingested yet."""
    _show_rows(ingest.backfill(_get_landing_folder(warehouse, options), warehouse))


def run_refresh(warehouse: Warehouse, options: Options) -> bool:
    """Refresh silver and gold from bronze, applying quality gates."""
    bronze = _read_extract(warehouse, options)
    gates = GATE_SETS[options.gates]
    return _report_step_outcomes(
        refresh(warehouse, _create_run(options), gates, bronze)
    )


def run_build(warehouse: Warehouse, options: Options) -> None:
    """Rebuild all models, one layer or named models, without quality gates."""
    _show_rows(
        rebuild_selection(
            warehouse,
            _create_run(options),
            options.select,
            _read_extract(warehouse, options),
        )
    )


def run_describe(warehouse: Warehouse, options: Options) -> None:
    """Rebuild models with configured descriptions, without quality gates, and publish the data dictionary."""
    descriptions = _load_config_entries(options, DescriptionOverride)
    bronze = _read_extract(warehouse, options)
    _show_rows(
        publish.publish_data_dictionary(
            warehouse, _create_run(options), descriptions, bronze
        )
    )


def run_expect(warehouse: Warehouse, options: Options) -> bool:
    """Validate the bronze tables against all expectations."""
    return _report_failures(
        check_expectations(_read_bronze_tables(warehouse, options)), ~col("passed")
    )


def run_test(warehouse: Warehouse, options: Options) -> bool:
    """Run the column tests on the materialized models."""
    models = warehouse.read_all(SELECTORS["all"])
    tests = (
        *SILVER_TESTS,
        *GOLD_TESTS,
        *_load_config_entries(options, column_tests.from_settings),
    )
    return _report_failures(column_tests.run_tests(models, tests), col("failures") > 0)


def run_metrics(warehouse: Warehouse, options: Options) -> None:
    """Compute and log monitoring metrics for the stored tables. Intended to run hourly."""
    tables = warehouse.read_stored() | _read_bronze_tables(warehouse, options)
    builtin_bindings = [
        binding
        for binding in metrics.METRIC_BINDINGS
        if binding.measure.view.table in tables
    ]
    bindings = [
        *builtin_bindings,
        *_load_config_entries(options, metrics.custom_binding),
    ]
    _show_rows(steps.log_metrics(warehouse, tables, _create_run(options), bindings))


def run_tag(warehouse: Warehouse, options: Options) -> None:
    """Set the required table tags and the PII tags."""
    derived_pii_tags = (
        tags.build_pii_tags(tags.DERIVED_PII_COLUMNS) if options.derived_pii else []
    )
    new_tags = [*tags.build_table_tags(), *tags.build_pii_tags(), *derived_pii_tags]
    _show_rows(
        tags.list_tags(steps.set_tags(warehouse, new_tags, _create_run(options)))
    )


def run_publish(warehouse: Warehouse, options: Options) -> None:
    """Publish the business or governance reports, analyses, test violations or data dictionary."""
    _show_rows(REPORT_PUBLISHERS[options.subject](warehouse, _create_run(options)))


def run_query(warehouse: Warehouse, options: Options) -> None:
    """Run a query directly against an extract and save the result as a report."""
    result_df = QUERIES[options.query](warehouse.spark, options.extract)
    _write_and_preview(warehouse, f"query_{options.query}", result_df)


def run_merge(warehouse: Warehouse, options: Options) -> None:
    """Merge the changes between two bronze order snapshots into the cleaned orders table."""
    changed_ids_df = merge_snapshots(
        warehouse.merged_orders, *_read_order_snapshots(warehouse, options)
    )
    print(changed_ids_df.count(), "order ids changed")


def run_restate(warehouse: Warehouse, options: Options) -> None:
    """Propagate the changes between two bronze order snapshots to silver and gold."""
    bronze = _read_bronze_tables(warehouse, options)
    snapshots = _read_order_snapshots(warehouse, options)
    _show_rows(restate(warehouse, bronze, *snapshots, _resolve_as_of_date(options)))


def run_views(warehouse: Warehouse, options: Options) -> None:
    """Register the current tables as Spark catalog views and optionally save a SQL query's result."""
    views = register_views(warehouse)
    if not options.sql:
        print(*views, sep="\n")
    elif (result_df := warehouse.spark.sql(options.sql)).columns:
        _write_and_preview(warehouse, "sql", result_df)


def run_superseded(warehouse: Warehouse, options: Options) -> None:
    """List the directories of table versions that are no longer referenced."""
    for folder in warehouse.superseded():
        print(folder)


def run_ingest(warehouse: Warehouse, options: Options) -> None:
    """Continuously ingest landing files as they arrive."""
    await_all(
        ingest.start_ingest(
            _get_landing_folder(warehouse, options),
            warehouse,
            _get_trigger_interval(options),
        )
    )


def run_watch(warehouse: Warehouse, options: Options) -> None:
    """Refresh silver and gold whenever new rows arrive in bronze."""
    gates = GATE_SETS[options.gates]
    await_all(
        watch.start_refresh_on_change(
            warehouse, options.as_of, gates, _get_trigger_interval(options)
        )
    )


def run_live(warehouse: Warehouse, options: Options) -> None:
    """Stream updates to daily revenue and payment outcomes between refreshes."""
    await_all(
        live_totals.start_daily_revenue(warehouse, _get_trigger_interval(options)),
        live_totals.start_payment_outcomes(warehouse, _get_trigger_interval(options)),
    )


def run_feed(warehouse: Warehouse, options: Options) -> None:
    """Deliver each bronze row to a consumer exactly once."""
    consumer = Warehouse(warehouse.spark, options.consumer)
    await_all(
        *change_feed.start_change_feeds(
            warehouse, consumer, _get_trigger_interval(options)
        )
    )


def _resolve_as_of_date(options: Options) -> date:
    return options.as_of or utc_now().date()


def _create_run(options: Options) -> Run:
    return (
        Run(_resolve_as_of_date(options), options.run_id)
        if options.run_id
        else Run(_resolve_as_of_date(options))
    )


def _get_trigger_interval(options: Options) -> str | None:
    return None if options.once else options.every


def _get_landing_folder(warehouse: Warehouse, options: Options) -> LandingFolder:
    return LandingFolder(warehouse.spark, options.landing, DIALECTS[options.dialect])


def _read_extract(
    warehouse: Warehouse, options: Options
) -> dict[str, DataFrame] | None:
    return read_bronze(warehouse.spark, options.extract) if options.extract else None


def _read_bronze_tables(warehouse: Warehouse, options: Options) -> dict[str, DataFrame]:
    return _read_extract(warehouse, options) or warehouse.read_all(FEEDS)


def _read_order_snapshots(
    warehouse: Warehouse, options: Options
) -> tuple[DataFrame, DataFrame]:
    reader = warehouse.spark.read.schema(FEEDS["orders"].schema)
    return reader.parquet(options.before), reader.parquet(options.after)


def _write_and_preview(warehouse: Warehouse, report_name: str, df: DataFrame) -> None:
    report = warehouse.report(report_name)
    report.replace(df, Run(EXTRACT_DATE).label)
    print(report.location())
    report.read().show(truncate=False)


def _load_config_entries(options: Options, factory: Callable) -> list:
    entries = (
        json.loads(options.config.read_text(encoding="utf-8")) if options.config else []
    )
    return [factory(**entry) for entry in entries]


def _show_rows(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _report_step_outcomes(outcomes: dict[str, StepOutcome]) -> bool:
    for step, outcome in outcomes.items():
        print(f"{step:<10}{outcome.status:<8}{outcome.message}")
    return all(outcome.status != FAILED for outcome in outcomes.values())


def _report_failures(results_df: DataFrame, failure_condition: Column) -> bool:
    failures = results_df.filter(failure_condition).collect()
    for failure in failures:
        print(
            "FAILED", *(f"{name}={value}" for name, value in failure.asDict().items())
        )
    print(f"{len(failures)} failed" if failures else "all passed")
    return not failures
