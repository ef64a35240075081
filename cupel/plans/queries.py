"""Entry points that run each batch job on an extract folder, using a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cupel.analytics.rfm import materialize_buyers
from cupel.functions.rules import coalesce_false
from cupel.governance import tags
from cupel.models.layers import Layers, build_extract_layers
from cupel.operators.changes import compute_net_changes
from cupel.operators.skew import skew_aware_lookup
from cupel.plans import publish, steps
from cupel.plans.merge import merge_snapshots
from cupel.plans.rebuild import rebuild_selection
from cupel.plans.refresh import outcomes_to_dataframe, refresh
from cupel.plans.restate import restate
from cupel.quality.gates import ADVISORY_GATES, ENFORCING_GATES, QualityGate
from cupel.quality.metrics import FRESHNESS
from cupel.run import Run
from cupel.sources.extract import EXTRACT_DATE, read_bronze, read_table
from cupel.sources.warehouse import Warehouse


def bronze_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run gate 1: check bronze for null keys, empty tables and duplicate keys."""
    return _run_gate(spark, folder, ENFORCING_GATES.bronze).drop("expected")


def silver_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run gate 2: check silver for orphans, missing fields, negative totals and empty tables."""
    return _run_gate(spark, folder, ENFORCING_GATES.silver).drop("expected")


def gold_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run gate 3: reconcile gold row counts with silver, and check null keys and categories."""
    return _run_gate(spark, folder, ENFORCING_GATES.gold)


def advisory_bronze_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run advisory gate 1: check row counts and null or duplicate customer and order IDs."""
    return _run_gate(spark, folder, ADVISORY_GATES.bronze).drop("expected")


def advisory_silver_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run advisory gate 2: check for orphaned orders and order lines, and negative totals."""
    return _run_gate(spark, folder, ADVISORY_GATES.silver).drop("expected")


def advisory_gold_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run advisory gate 3: check for empty core gold tables and null customer IDs."""
    return _run_gate(spark, folder, ADVISORY_GATES.gold).drop("expected")


def gated_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a refresh in which a failed gate blocks promotion; return its eight step outcomes."""
    warehouse = Warehouse.temporary(spark)
    bronze = read_bronze(spark, folder)
    return outcomes_to_dataframe(
        spark, refresh(warehouse, Run(EXTRACT_DATE), bronze=bronze)
    )


def advisory_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a refresh with non-blocking advisory gates and return one row per check."""
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, Run(EXTRACT_DATE), ADVISORY_GATES, read_bronze(spark, folder))
    checks = warehouse.gate_log.read()
    return checks.select("gate_no", "check_no", "check_name", "observed", "passed")


def rebuild_models(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all thirteen models without gates and return their row and distinct key counts."""
    return rebuild_selection(
        Warehouse.temporary(spark), Run(EXTRACT_DATE), bronze=read_bronze(spark, folder)
    )


def restate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows removed and added per table by changes since the prior orders snapshot."""
    bronze = read_bronze(spark, folder)
    before_df = read_table(spark, folder, "orders_prior")
    return restate(
        Warehouse.temporary(spark), bronze, before_df, bronze["orders"], EXTRACT_DATE
    )


def publish_data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the types, tests, sizes and descriptions of the thirteen stored models."""
    warehouse = Warehouse.temporary(spark)
    bronze = read_bronze(spark, folder)
    return publish.publish_data_dictionary(warehouse, Run(EXTRACT_DATE), bronze=bronze)


def profile_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every bronze column and return the statistics appended to the profile log."""
    bronze = read_bronze(spark, folder)
    profile_df = steps.log_profile(
        Warehouse.temporary(spark), bronze, Run(EXTRACT_DATE)
    )
    return profile_df.drop("run_id", "profiled_at")


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Run anomaly detection on silver and return the records appended to the anomaly log."""
    warehouse = Warehouse.temporary(spark)
    steps.log_anomalies(
        warehouse, build_extract_layers(spark, folder), Run(EXTRACT_DATE)
    )
    return warehouse.anomaly_log.read().select(
        "table_name", "record_id", "anomaly_type", "details"
    )


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each buyer's recency, frequency and monetary (RFM) scores and segment."""
    buyers = materialize_buyers(build_extract_layers(spark, folder)["customer_orders"])
    scores = steps.score_customers(
        Warehouse.temporary(spark), buyers, Run(EXTRACT_DATE)
    )
    return scores.drop("scored_at")


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build all models without gates and return the logged row counts of all twenty tables."""
    warehouse = Warehouse.temporary(spark)
    run = Run(EXTRACT_DATE)
    layers = _build_all_models(warehouse, folder, run)
    return steps.log_run_summary(warehouse, layers, run).drop("run_id", "run_timestamp")


def measure_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Log the monitored metrics and return all but the two time-dependent freshness metrics."""
    layers = build_extract_layers(spark, folder)
    metrics_df = steps.log_metrics(
        Warehouse.temporary(spark), layers, Run(EXTRACT_DATE)
    )
    return metrics_df.filter(col("metric_name") != FRESHNESS).select(
        "table_schema", "table_name", "metric_name", "argument_names", "value"
    )


def apply_table_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the required tags to every feed and model, and return all table tags."""
    tag_references = _set_tags(spark, folder, tags.build_table_tags())
    return tags.list_tags(tag_references, tags.TABLE).drop("column_name")


def apply_pii_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag customer name and contact columns as PII, and return all column tags."""
    return tags.list_tags(_set_tags(spark, folder, tags.build_pii_tags()), tags.COLUMN)


def publish_business_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all business reports from one silver and gold build, and return their row counts."""
    warehouse = Warehouse.temporary(spark)
    run = Run(EXTRACT_DATE)
    _build_all_models(warehouse, folder, run)
    return publish.publish_business_reports(warehouse, run).drop("version")


def net_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net inserts, deletes and updates between the prior and current bronze orders."""
    before_df = read_table(spark, folder, "orders_prior")
    after_df = read_table(spark, folder, "orders")
    return compute_net_changes(before_df, after_df, "order_id")


def merge_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge changes into the prior cleaned orders and return them with a `was_changed` flag."""
    before_df = read_table(spark, folder, "orders_prior")
    after_df = read_table(spark, folder, "orders")
    table = Warehouse.temporary(spark).merged_orders
    changed_ids = merge_snapshots(table, before_df, after_df)
    flagged_df = skew_aware_lookup(
        table.read(), "order_id", changed_ids.withColumn("was_changed", lit(True))
    )
    return flagged_df.withColumn("was_changed", coalesce_false(col("was_changed")))


def _run_gate(spark: SparkSession, folder: str, gate: QualityGate) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    steps.run_gate(
        warehouse, build_extract_layers(spark, folder), Run(EXTRACT_DATE), gate
    )
    return warehouse.gate_log.read().drop("run_id", "gate_no", "checked_at")


def _build_all_models(warehouse: Warehouse, folder: str, run: Run) -> Layers:
    layers = Layers.over(read_bronze(warehouse.spark, folder), run.as_of)
    steps.build_models(warehouse, layers, run)
    steps.score_customers(warehouse, layers["dim_customers"], run)
    return layers


def _set_tags(spark: SparkSession, folder: str, new_tags: list[tags.Tag]) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    warehouse.tags.replace(read_table(spark, folder, "tag_references"), "extract")
    return steps.set_tags(warehouse, new_tags, Run(EXTRACT_DATE))
