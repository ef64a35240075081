"""Gold fact tables, built from silver tables. Input rows are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    shiftleft,
    shiftright,
    trunc,
    when,
    year,
)

from cupel.functions.dates import days_between
from cupel.functions.numbers import (
    MONEY_TYPE,
    amount_sum,
    to_cents,
    count_distinct_via_set,
    coalesce_zero,
    percent,
    weighted_sum,
)
from cupel.functions.rules import coalesce_false
from cupel.models import rollups, vocabulary
from cupel.operators.frames import union_all
from cupel.operators.skew import (
    get_common_bucket_count,
    distinct_count,
    inherit_key_distribution,
    skew_aware_join,
    skew_aware_lookup,
)

# For each order and day, `tally` packs one low bit per known channel, with the row count above them.
_CHANNEL_BITS = {
    channel: 1 << index for index, channel in enumerate(vocabulary.CHANNEL_COLUMNS)
}


def build_sales(
    orders: DataFrame, customers: DataFrame, *order_rollups: DataFrame
) -> DataFrame:
    """Build the sales fact rows with only the given rollups, for reports that need a subset.

    Customers are joined first, while the rows are still narrow.
    """
    customer_attrs = customers.select(
        "customer_id",
        col("full_name").alias("customer_name"),
        col("segment").alias("customer_segment"),
        col("state").alias("customer_state"),
        col("is_active").alias("is_active_customer"),
    )
    repeat_flags = orders.groupBy("customer_id").agg(
        (F.min("order_id") < F.max("order_id")).alias("is_repeat_customer")
    )
    headers = _join_headers_with_customers(
        orders, inherit_key_distribution(customers, customer_attrs), repeat_flags
    )
    return rollups.with_rollups(headers, *order_rollups)


def fact_sales(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
) -> DataFrame:
    """Build one row per order with customer attributes and item, payment and shipment totals.

    `net_revenue` is on a cash basis: payments minus refunds. `is_profitable` only checks that it
    is positive and ignores costs. Orders with no matching customer have null customer columns.
    """
    unique_products = distinct_count(items, "order_id", "product_id").alias(
        "unique_products"
    )
    order_rollups = (
        rollups.aggregate_items(items, unique_products),
        rollups.aggregate_payments(payments),
        rollups.aggregate_shipments(shipments),
    )
    return build_sales(orders, customers, *order_rollups).select(
        "order_id",
        "customer_id",
        "customer_name",
        "customer_segment",
        "customer_state",
        "is_active_customer",
        "order_date",
        "order_status",
        "channel",
        "order_total",
        "is_high_value",
        "is_weekend_order",
        "order_day_of_week",
        "line_item_count",
        "total_units",
        "items_total",
        "total_discount",
        "total_item_margin",
        "unique_products",
        "avg_discount_pct",
        "discounted_line_items",
        "payment_count",
        "amount_paid",
        "amount_refunded",
        "amount_failed",
        "payment_methods",
        "payment_method_groups",
        "net_revenue",
        (col("net_revenue") > 0).alias("is_profitable"),
        "first_ship_date",
        "last_delivery_date",
        "shipment_status",
        "avg_delivery_days",
        coalesce_false(col("has_delayed_shipment")).alias("has_delayed_shipment"),
        "slowest_shipping_speed",
        days_between("order_date", "first_ship_date").alias("days_to_ship"),
        days_between("order_date", "last_delivery_date").alias("days_to_deliver"),
        "is_repeat_customer",
        trunc("order_date", "month").alias("order_month"),
        trunc("order_date", "quarter").alias("order_quarter"),
        year("order_date").alias("order_year"),
    )


def fact_payment_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Build one row per order with its payment attempts, amounts, success rate and outcome."""
    success_rate = percent(col("completed_payments"), col("payment_count"))
    return rollups.with_rollups(
        _select_order_headers(orders), rollups.aggregate_payments(payments)
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "channel",
        "order_total",
        col("payment_count").alias("total_payment_attempts"),
        *(f"{status.lower()}_payments" for status in vocabulary.PAYMENT_STATUSES),
        col("amount_attempted").alias("total_amount_attempted"),
        col("amount_paid").alias("total_amount_completed"),
        col("amount_failed").alias("total_amount_failed"),
        col("amount_refunded").alias("total_amount_refunded"),
        coalesce_zero(success_rate).alias("payment_success_rate"),
        col("payment_methods").alias("payment_methods_used"),
        col("payment_method_groups").alias("payment_groups_used"),
        "first_payment_date",
        "last_payment_date",
        rollups.payment_outcome().alias("payment_outcome"),
    )


def fact_shipment_performance(
    shipments: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one row per shipment with order and customer attributes and lead times.

    Shipments with no matching order are dropped.
    """
    customer_attrs = customers.select(
        "customer_id",
        col("segment").alias("customer_segment"),
        col("state").alias("customer_state"),
    )
    enriched_orders = _join_headers_with_customers(
        orders, inherit_key_distribution(customers, customer_attrs)
    )
    return skew_aware_join(shipments, "order_id", enriched_orders, how="inner").select(
        "shipment_id",
        "order_id",
        "customer_id",
        "customer_segment",
        "customer_state",
        col("channel").alias("order_channel"),
        col("order_total").alias("order_value"),
        col("is_high_value").alias("is_high_value_order"),
        "order_date",
        "ship_date",
        "delivery_date",
        "carrier",
        col("status").alias("shipment_status"),
        "tracking_number",
        "delivery_days",
        "is_delayed",
        "is_delivered",
        "shipping_speed",
        days_between("order_date", "ship_date").alias("days_order_to_ship"),
        days_between("order_date", "delivery_date").alias("days_order_to_delivery"),
        trunc("ship_date", "month").cast("timestamp_ntz").alias("ship_month"),
        year("ship_date").alias("ship_year"),
    )


def aggregate_daily_orders(
    orders: DataFrame, *daily_aggregates: DataFrame
) -> DataFrame:
    """Compute daily revenue metrics from order headers and append the `daily_aggregates` columns."""
    amounts = orders.groupBy(col("order_date").alias("revenue_date")).agg(
        count_distinct_via_set("customer_id").alias("unique_customers"),
        amount_sum("total_amount").alias("gross_revenue"),
        (F.sum(to_cents("total_amount")) / count("*") / 100).alias("avg_order_value"),
        F.min("total_amount").alias("min_order_value"),
        F.max("total_amount").alias("max_order_value"),
        count_if("is_high_value").alias("high_value_orders"),
        count_if("is_weekend_order").alias("weekend_orders"),
        *revenue_by_status("status", "total_amount"),
    )
    amounts = amounts.withColumn("net_revenue", booked_net_revenue())
    channel_counts = (
        count_if(col("tally").bitwiseAND(_CHANNEL_BITS[channel]) > 0).alias(name)
        for channel, name in vocabulary.CHANNEL_COLUMNS.items()
    )
    orders_by_day = _count_by_order_and_day(orders).groupBy("revenue_date")
    order_counts = orders_by_day.agg(count("*").alias("total_orders"), *channel_counts)
    combined = union_all([amounts, order_counts, *daily_aggregates])
    metric_columns = [
        "total_orders",
        *combined.drop("revenue_date", "total_orders").columns,
    ]
    return combined.groupBy("revenue_date").agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def fact_daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build one row per order date with revenue by status, orders by channel and item totals.

    Orders with a null date are grouped into a separate row whose item totals are 0.
    """

    def weighted_total(column):
        return weighted_sum(column, shiftright("tally", len(_CHANNEL_BITS)))

    item_aggregates = {
        "total_units_sold": weighted_total("quantity"),
        "total_discount": weighted_total("discount").cast(MONEY_TYPE),
        "total_line_revenue": weighted_total("line_total").cast(MONEY_TYPE),
        "total_item_margin": weighted_total("item_margin").cast(MONEY_TYPE),
        "unique_products_sold": count_distinct_via_set("product_id"),
    }
    has_date = col("revenue_date").isNotNull()
    daily_item_totals = (
        skew_aware_lookup(
            items, "order_id", _count_by_order_and_day(orders), how="inner"
        )
        .groupBy("revenue_date")
        .agg(
            *(
                when(has_date, expr).alias(name)
                for name, expr in item_aggregates.items()
            )
        )
    )
    return aggregate_daily_orders(orders, daily_item_totals).fillna(
        0, list(item_aggregates)
    )


def revenue_by_status(status_column: str, amount_column: str) -> list[Column]:
    """Return aggregate expressions for completed, cancelled and returned revenue."""
    return [
        amount_sum(amount_column, col(status_column) == status).alias(
            f"{status.lower()}_revenue"
        )
        for status in vocabulary.FINAL_STATUSES
    ]


def booked_net_revenue() -> Column:
    """Return gross revenue minus cancellations and returns, regardless of payment status."""
    return col("gross_revenue") - col("cancelled_revenue") - col("returned_revenue")


def _select_order_headers(orders: DataFrame) -> DataFrame:
    column_renames = {"status": "order_status", "total_amount": "order_total"}
    return inherit_key_distribution(orders, orders.withColumnsRenamed(column_renames))


def _join_headers_with_customers(
    orders: DataFrame, customer_attrs: DataFrame, *customer_lookups: DataFrame
) -> DataFrame:
    """Join order headers to customer attributes.

    For bucketed orders, only `order_id` and `customer_id` are shuffled, not the full header.
    """
    headers = _select_order_headers(orders)
    if not get_common_bucket_count("order_id", orders):
        return skew_aware_join(
            headers, "customer_id", customer_attrs, *customer_lookups
        )
    join_keys = inherit_key_distribution(
        orders, orders.select("order_id", "customer_id").distinct()
    )
    order_customers = skew_aware_join(
        join_keys, "customer_id", customer_attrs, *customer_lookups
    ).withColumnsRenamed({"order_id": "_order", "customer_id": "_buyer"})
    # Use between() because a second equi-join key would make Spark shuffle both sides by both keys.
    same_customer = col("customer_id").between(col("_buyer"), col("_buyer"))
    same_order = col("order_id") == col("_order")
    joined = headers.join(
        order_customers.hint("merge"), same_order & same_customer, "left"
    )
    return inherit_key_distribution(orders, joined.drop("_order", "_buyer"))


def _count_by_order_and_day(orders: DataFrame) -> DataFrame:
    """Pack the row count and channel bitmask of each order and day into `tally`.

    All consumers read the same column, so Spark can reuse a single pass over the orders.
    """
    channel = col("channel")
    channel_bit = sum(
        when(channel == name, bit).otherwise(0) for name, bit in _CHANNEL_BITS.items()
    )
    packed_count = shiftleft(count("*"), len(_CHANNEL_BITS)) + bit_or(channel_bit)
    grouped = orders.groupBy("order_id", col("order_date").alias("revenue_date"))
    return grouped.agg(packed_count.alias("tally"))
