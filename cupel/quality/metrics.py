"""Monitored metrics: measures evaluated on a schedule and logged as time series."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cupel.functions.dates import timestamp_literal
from cupel.operators.frames import create_small_dataframe
from cupel.quality import measures
from cupel.quality.measures import Measure, Tables
from cupel.sources import schemas
from cupel.sources.warehouse import DATABASE, LAYER_BY_TABLE

NULL_COUNT = "NULL_COUNT"
DUPLICATE_COUNT = "DUPLICATE_COUNT"
ROW_COUNT = "ROW_COUNT"
FRESHNESS = "FRESHNESS"
NEGATIVE_AMOUNTS = "DMF_POSITIVE_AMOUNTS"
ORPHAN_ORDERS = "DMF_ORDERS_CUSTOMER_FK"

BUILT_IN_METRICS = (NULL_COUNT, DUPLICATE_COUNT, ROW_COUNT, FRESHNESS)

# Metrics that count violations and pass at 0. The orphan count appears in logs under two names.
VIOLATION_METRICS = (
    NULL_COUNT,
    DUPLICATE_COUNT,
    NEGATIVE_AMOUNTS,
    ORPHAN_ORDERS,
    "DMF_ORDER_CUSTOMER_INTEGRITY",
)


@dataclass(frozen=True)
class MetricBinding:
    """A measure on a layer table, with the metric name and columns under which it is logged."""

    metric: str
    measure: Measure
    columns: Sequence[str] = ()
    schedule: str = "60 MINUTES"

    @property
    def table_name(self) -> str:
        return self.measure.view.table.upper()

    @property
    def table_schema(self) -> str:
        return LAYER_BY_TABLE[self.measure.view.table].upper()

    @property
    def argument_names(self) -> str:
        return ", ".join(self.columns).upper()


def custom_binding(
    metric: str, table: str, aggregate: str, columns: Sequence[str] = ()
) -> MetricBinding:
    """Bind a custom metric defined by any integer-valued SQL aggregate over a table's rows."""
    return MetricBinding(metric, Measure(measures.RowsView(table), aggregate), columns)


def _bind_null_count(table: str, column: str) -> MetricBinding:
    return MetricBinding(NULL_COUNT, measures.null_count(table, column), [column])


def _bind_duplicate_count(table: str, column: str) -> MetricBinding:
    return MetricBinding(
        DUPLICATE_COUNT, measures.duplicate_count(table, column), [column]
    )


def _rows(table: str) -> MetricBinding:
    return MetricBinding(ROW_COUNT, measures.row_count(table))


def _bind_key_metrics(table: str, key: str) -> list[MetricBinding]:
    return [
        _bind_null_count(table, key),
        _bind_duplicate_count(table, key),
        _rows(table),
    ]


def _bind_freshness(table: str) -> MetricBinding:
    return MetricBinding(FRESHNESS, measures.last_write_time(table))


def _bind_negative_totals(table: str) -> MetricBinding:
    column = "total_amount"
    return MetricBinding(
        NEGATIVE_AMOUNTS, measures.negative_count(table, column), [column]
    )


METRIC_BINDINGS = (
    *_bind_key_metrics("orders", "order_id"),
    _bind_freshness("orders"),
    _bind_negative_totals("orders"),
    MetricBinding(
        ORPHAN_ORDERS,
        measures.orphan_count("orders", "customer_id", "customers"),
        ["customer_id", "order_id"],
    ),
    _bind_null_count("customers", "email"),
    _bind_duplicate_count("customers", "customer_id"),
    _rows("customers"),
    _bind_freshness("customers"),
    *_bind_key_metrics("products", "product_id"),
    _bind_null_count("order_items", "order_id"),
    _bind_null_count("payments", "order_id"),
    _bind_null_count("shipments", "order_id"),
    _bind_null_count("stg_orders", "order_id"),
    _bind_duplicate_count("stg_orders", "order_id"),
    _bind_negative_totals("stg_orders"),
    _bind_null_count("stg_customers", "customer_id"),
    _rows("dim_customers"),
    _rows("dim_products"),
    *_bind_key_metrics("dim_dates", "date_key"),
    *_bind_key_metrics("fact_sales", "order_id"),
    *_bind_key_metrics("fact_daily_revenue", "revenue_date"),
    *_bind_key_metrics("fact_payment_summary", "order_id"),
    *_bind_key_metrics("fact_shipment_performance", "shipment_id"),
)


def compute_metrics(
    tables: Tables,
    measured_at: datetime,
    bindings: Sequence[MetricBinding] = METRIC_BINDINGS,
) -> DataFrame:
    """Return one metric log row per binding, timestamped with `measured_at` (UTC).

    FRESHNESS is logged as the seconds elapsed between its measure, a timestamp, and `measured_at`.
    """
    labeled_measures = [
        (
            binding.table_schema,
            binding.table_name,
            binding.metric,
            binding.argument_names,
            binding.measure,
        )
        for binding in bindings
    ]
    label_schema = "table_schema string, table_name string, metric_name string, argument_names string"
    metric = col("metric_name")
    value = col("value")
    is_built_in = metric.isin(*BUILT_IN_METRICS)
    age_seconds = int(measured_at.replace(tzinfo=timezone.utc).timestamp()) - value
    return measures.evaluate_measures(
        tables, labeled_measures, label_schema
    ).withColumns(
        {
            "value": when(metric == FRESHNESS, age_seconds).otherwise(value),
            "metric_schema": when(is_built_in, "CORE").otherwise("PUBLIC"),
            "metric_database": when(is_built_in, "SYSTEM").otherwise(DATABASE),
            "measurement_time": timestamp_literal(measured_at),
        }
    )


def build_binding_catalog(
    spark: SparkSession, bindings: Sequence[MetricBinding] = METRIC_BINDINGS
) -> DataFrame:
    """Build the catalog view of metric bindings used by the governance reports."""
    rows = [
        (
            binding.metric,
            binding.table_name,
            binding.argument_names,
            binding.schedule,
            "STARTED",
            binding.table_schema,
        )
        for binding in bindings
    ]
    return create_small_dataframe(spark, rows, schemas.METRIC_BINDINGS_SCHEMA)
