"""Reports on the metric log. A series is identified by its schema, table, metric and columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    struct,
    when,
)

from cupel.functions.numbers import coalesce_zero
from cupel.quality.metrics import VIOLATION_METRICS, FRESHNESS, NULL_COUNT, ROW_COUNT

SERIES_KEY_COLUMNS = ("table_schema", "table_name", "metric_name", "argument_names")


def latest_metric_status(results: DataFrame) -> DataFrame:
    """Return the latest value and status for each series, breaking ties by the highest value."""
    return _newest(results).drop("measurements")


def metric_scorecard(results: DataFrame) -> DataFrame:
    """Return one row with counts of currently passing and failing series and all measurements."""
    status = col("status")
    return _newest(results).agg(
        count_if(status.isin("PASS", "OK")).alias("checks_passing"),
        count_if(status.startswith("FAIL")).alias("checks_failing"),
        coalesce_zero(F.sum("measurements")).alias("total_results"),
    )


def metric_trend(results: DataFrame, metric: str = NULL_COUNT) -> DataFrame:
    """Return the full history of one metric, labelled by schema and table."""
    return (
        metric_trends(results).filter(col("metric_name") == metric).drop("metric_name")
    )


def metric_trends(results: DataFrame) -> DataFrame:
    """Return the full history of all metrics, labelled by schema and table."""
    return results.select(
        "metric_name",
        concat_ws(".", "table_schema", "table_name").alias("label"),
        "argument_names",
        "measurement_time",
        "value",
    )


def _newest(results: DataFrame) -> DataFrame:
    """Return the latest measurement, its status and the measurement count for each series.

    Uses an aggregate instead of a window so long series are reduced before the shuffle.
    """
    latest_df = results.groupBy(*SERIES_KEY_COLUMNS).agg(
        F.max(struct("measurement_time", "value")).alias("newest"),
        count("*").alias("measurements"),
    )
    metric = col("metric_name")
    value = col("newest.value")
    violation_status = when(value == 0, "PASS").otherwise(
        format_string("FAIL (%d)", value)
    )
    status = (
        when(value.isNull(), None)
        .when(metric.isin(*VIOLATION_METRICS), violation_status)
        .when(metric == ROW_COUNT, when(value > 0, "OK").otherwise("EMPTY"))
        .when(metric == FRESHNESS, format_string("%ds ago", value))
        .otherwise(value.cast("string"))
    )
    return latest_df.select(
        *SERIES_KEY_COLUMNS, "newest.*", status.alias("status"), "measurements"
    )
