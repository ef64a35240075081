"""Order-level rollups of items, payments and shipments.

Fact tables join these rollups instead of the child rows. This prevents join fan-out between child
tables, and even a very large order is partially aggregated in each task before the shuffle.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if

from cupel.functions.numbers import amount_mean, amount_sum, money_sum
from cupel.functions.rules import classify_first_match
from cupel.functions.text import concat_distinct
from cupel.models import vocabulary
from cupel.operators.skew import get_common_bucket_count, skew_aware_lookup

# Lets Spark aggregate sorted rows in one pass. Otherwise it sorts twice for a rollup that collects
# a set, and serializes every order's set in between.
SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.replaceHashWithSortAgg": "true"}

# Rollup columns that default to 0 when an order has no matching child rows. The others stay null.
_ZERO_FILL_COLUMNS = {
    "line_item_count",
    "total_units",
    "items_total",
    "total_discount",
    "total_item_margin",
    "unique_products",
    "avg_discount_pct",
    "discounted_line_items",
    "payment_count",
    "completed_payments",
    "failed_payments",
    "refunded_payments",
    "pending_payments",
    "amount_attempted",
    "amount_paid",
    "amount_refunded",
    "amount_failed",
    "net_revenue",
}


def with_rollups(orders: DataFrame, *rollups: DataFrame) -> DataFrame:
    """Join the rollups to each order row, filling missing counts and amounts with 0."""
    joined = skew_aware_lookup(orders, "order_id", *rollups)
    return joined.fillna(
        0, [name for name in joined.columns if name in _ZERO_FILL_COLUMNS]
    )


def aggregate_items(items: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate line item counts, units and amounts per order, plus any `extra_aggregates`."""
    return _group_by_order(items).agg(
        count("*").alias("line_item_count"),
        F.sum("quantity").alias("total_units"),
        money_sum("line_total").alias("items_total"),
        amount_sum("discount").alias("total_discount"),
        money_sum("item_margin").alias("total_item_margin"),
        amount_mean("discount_pct").alias("avg_discount_pct"),
        count_if("is_discounted").alias("discounted_line_items"),
        *extra_aggregates,
    )


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payment attempts, amounts, methods and dates per order.

    `net_revenue` is the amount paid minus the amount refunded.
    """
    totals = _group_by_order(payments).agg(
        *payment_aggregates(),
        amount_sum("amount").alias("amount_attempted"),
        amount_sum("amount", col("status") == "FAILED").alias("amount_failed"),
        concat_distinct("payment_method").alias("payment_methods"),
        concat_distinct("payment_method_group").alias("payment_method_groups"),
        F.min("payment_date").alias("first_payment_date"),
    )
    return totals.withColumn("net_revenue", col("amount_paid") - col("amount_refunded"))


def payment_aggregates() -> list[Column]:
    """Return the aggregate expressions shared by batch facts and streaming payment outcomes."""
    status = col("status")
    return [
        count("*").alias("payment_count"),
        *(
            count_if(status == name).alias(f"{name.lower()}_payments")
            for name in vocabulary.PAYMENT_STATUSES
        ),
        amount_sum("amount", status == "COMPLETED").alias("amount_paid"),
        amount_sum("amount", status == "REFUNDED").alias("amount_refunded"),
        F.max("payment_date").alias("last_payment_date"),
    ]


def payment_outcome() -> Column:
    """Classify an order's payment outcome from `payment_aggregates`, ignoring pending payments."""
    has_failed = col("failed_payments") > 0
    has_completed = col("completed_payments") > 0
    outcome_conditions = {
        "RECOVERED": has_failed & has_completed,
        "ALL_FAILED": has_failed,
        "REFUNDED": col("refunded_payments") > 0,
        "CLEAN": has_completed,
    }
    return classify_first_match(outcome_conditions, "NO_PAYMENT")


def aggregate_shipments(shipments: DataFrame) -> DataFrame:
    """Aggregate shipment dates, delays, status and shipping speed per order.

    Status and speed use the lexicographic maximum, so STANDARD ranks as slower than SLOW.
    """
    return shipments.groupBy("order_id").agg(
        F.min("ship_date").alias("first_ship_date"),
        F.max("delivery_date").alias("last_delivery_date"),
        F.max("status").alias("shipment_status"),
        avg("delivery_days").alias("avg_delivery_days"),
        bool_or("is_delayed").alias("has_delayed_shipment"),
        F.max("shipping_speed").alias("slowest_shipping_speed"),
    )


def _group_by_order(df: DataFrame) -> GroupedData:
    """Group by `order_id`. Bucketed input is already co-located, so sort it within partitions."""
    if get_common_bucket_count("order_id", df):
        df = df.sortWithinPartitions("order_id")
    return df.groupBy("order_id")
