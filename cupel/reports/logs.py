"""Reports on the anomaly, profile and row count logs that each refresh appends to."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, when

from cupel.analytics.anomalies import ANOMALY_TYPES
from cupel.functions.numbers import coalesce_zero
from cupel.operators.frames import create_small_dataframe, rank_top_n
from cupel.quality.profile import WHOLE_TABLE

# Maps each entity to its bronze, silver and gold tables, whose row counts should match.
RECONCILED_TABLES = {
    "CUSTOMERS": ("customers", "stg_customers", "dim_customers"),
    "PRODUCTS": ("products", "stg_products", "dim_products"),
    "ORDERS": ("orders", "stg_orders", "fact_sales"),
}


def anomaly_summary(
    anomaly_log: DataFrame,
    group_columns: Sequence[str] = ("anomaly_type", "table_name"),
) -> DataFrame:
    """Count anomalies across all runs by `group_columns`, adding the grand total to each row."""
    counts_df = anomaly_log.groupBy(*group_columns).agg(count("*").alias("flag_count"))
    return counts_df.withColumn(
        "total_flags", counts_df.agg(F.sum("flag_count")).scalar()
    )


def anomaly_timeline(anomaly_log: DataFrame) -> DataFrame:
    """Count anomalies by detection date and type."""
    detected_date = col("detected_at").cast("date").alias("detected_date")
    return anomaly_log.groupBy(detected_date, "anomaly_type").agg(
        count("*").alias("flag_count")
    )


def latest_anomalies(
    anomaly_log: DataFrame,
    anomaly_types: Sequence[str] = ANOMALY_TYPES,
    limit: int = 500,
) -> DataFrame:
    """Return the most recent anomalies of the given types."""
    detail_columns = ("record_id", "anomaly_type", "details")
    filtered_df = anomaly_log.filter(col("anomaly_type").isin(*anomaly_types))
    anomalies_df = filtered_df.select(*detail_columns, "detected_at")
    return anomalies_df.orderBy(desc("detected_at"), *detail_columns).limit(limit)


def current_anomalies(anomaly_log: DataFrame, detection_log: DataFrame) -> DataFrame:
    """Return anomalies from the latest detection run, or no rows if that run found none."""
    return anomaly_log.filter(_is_latest_run(detection_log, "detected_at"))


def latest_profile(profile_log: DataFrame) -> DataFrame:
    """Return the metrics from the latest profiling run in their logged long format."""
    return profile_log.filter(_is_latest_run(profile_log, "profiled_at")).select(
        "table_name", "column_name", "metric", "metric_value", _run_date("profiled_at")
    )


def latest_profile_wide(profile_log: DataFrame) -> DataFrame:
    """Pivot the latest profiling run to one row per column, with numeric metric values."""
    latest_df = latest_profile(profile_log)

    def pivot_metric(metric, dtype):
        return F.max(when(col("metric") == metric, col("metric_value"))).try_cast(dtype)

    row_counts_df = latest_df.groupBy("table_name").agg(
        pivot_metric("ROW_COUNT", "bigint").alias("row_count")
    )
    stats_df = (
        latest_df.filter(col("column_name") != WHOLE_TABLE)
        .groupBy("table_name", "column_name")
        .agg(
            pivot_metric("NULL_COUNT", "bigint").alias("null_count"),
            pivot_metric("NULL_PCT", "decimal(18,2)").alias("null_percent"),
            pivot_metric("DISTINCT_COUNT", "bigint").alias("distinct_count"),
            F.max("run_date").alias("run_date"),
        )
    )
    key_columns = stats_df.columns[:2]
    value_columns = stats_df.columns[2:]
    return stats_df.join(row_counts_df, "table_name").select(
        *key_columns, "row_count", *value_columns
    )


def null_hotspots(
    profile_log: DataFrame, latest_limit: int = 15, all_runs_limit: int = 20
) -> DataFrame:
    """Return the columns with the highest null percentage in the latest run and across all runs."""
    null_pct = col("metric_value").try_cast("decimal(18,2)")
    with_nulls_df = profile_log.filter((col("metric") == "NULL_PCT") & (null_pct > 0))
    sort_order = [
        desc("null_pct"),
        asc("table_name"),
        asc("column_name"),
        desc("run_date"),
    ]

    def rank_hotspots(scope, df, limit):
        null_pct_df = df.select(
            "table_name",
            "column_name",
            null_pct.alias("null_pct"),
            _run_date("profiled_at"),
        )
        ranked_df = rank_top_n(null_pct_df, sort_order, limit, "hotspot_rank")
        return ranked_df.select(lit(scope).alias("scope"), "*")

    latest_df = with_nulls_df.filter(_is_latest_run(profile_log, "profiled_at"))
    return rank_hotspots("latest", latest_df, latest_limit).union(
        rank_hotspots("all_runs", with_nulls_df, all_runs_limit)
    )


def run_row_counts(run_summary_log: DataFrame) -> DataFrame:
    """Return the row counts for every logged run, flagging the latest run with `is_latest`."""
    is_latest = _is_latest_run(run_summary_log, "run_timestamp").alias("is_latest")
    return run_summary_log.select(
        _run_date("run_timestamp"), "layer", "table_name", "row_count", is_latest
    )


def layer_reconciliation(
    row_counts: DataFrame, entities: Mapping[str, Sequence[str]] = RECONCILED_TABLES
) -> DataFrame:
    """Check whether each entity's row counts match across bronze, silver and gold.

    `row_counts` must have `layer` and `table_name` columns with uppercase values, and a
    `row_count` column. Missing tables are treated as empty.
    """
    layers = ("BRONZE", "SILVER", "GOLD")
    expected_tables_df = create_small_dataframe(
        row_counts.sparkSession,
        [
            (entity, layer, table.upper())
            for entity, tables in entities.items()
            for layer, table in zip(layers, tables, strict=True)
        ],
        "entity string, layer string, table_name string",
    )
    bronze_count, silver_count, gold_count = (
        coalesce_zero(F.sum(when(col("layer") == layer, col("row_count"))))
        for layer in layers
    )
    counts_match = (bronze_count == silver_count) & (silver_count == gold_count)
    return (
        expected_tables_df.join(row_counts, ["layer", "table_name"], "left")
        .groupBy("entity")
        .agg(
            bronze_count.alias("bronze_rows"),
            silver_count.alias("silver_rows"),
            gold_count.alias("gold_rows"),
            when(counts_match, "Yes").otherwise("No").alias("counts_match"),
        )
    )


def _is_latest_run(log_df: DataFrame, timestamp_column: str) -> Column:
    """Build a predicate matching the latest run, breaking timestamp ties by the lowest run ID."""
    runs_df = log_df.select("run_id", timestamp_column).distinct()
    latest_run_df = (
        runs_df.orderBy(desc(timestamp_column), "run_id").limit(1).select("run_id")
    )
    return col("run_id") == latest_run_df.scalar()


def _run_date(timestamp_column: str) -> Column:
    return col(timestamp_column).cast("date").alias("run_date")
