"""Silver models: valid bronze rows with normalized text and derived row-level attributes.

Rows are not deduplicated here. The two lookups read bronze, so a duplicate product or order
fans out its line items or payments; the first quality gate is responsible for rejecting such data.

When `buckets` is set, rows are repartitioned by `order_id` before derived columns are added.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    dayname,
    lit,
    split_part,
    trim,
    try_multiply,
)

from cupel.functions.dates import days_between, is_weekend
from cupel.functions.numbers import MONEY_TYPE, to_cents, coalesce_zero, percent
from cupel.functions.rules import all_not_null, classify_first_match, coalesce_false
from cupel.functions.text import lower_trimmed, upper_trimmed
from cupel.models import vocabulary
from cupel.operators.skew import (
    repartition_unless_skewed,
    inherit_key_distribution,
    skew_aware_join,
)


def stg_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Stage customers that have an ID and email. `is_active` flags accounts at most a year old."""
    email = lower_trimmed("email")
    tenure_days = days_between("created_at", as_of)
    return customers.filter(all_not_null("customer_id", "email")).select(
        "customer_id",
        *_trim_columns("first_name", "last_name"),
        concat(trim("first_name"), lit(" "), trim("last_name")).alias("full_name"),
        email.alias("email"),
        split_part(email, lit("@"), lit(2)).alias("email_domain"),
        *_trim_columns("phone", "city"),
        upper_trimmed("state").alias("state"),
        *_trim_columns("zip_code"),
        upper_trimmed("segment").alias("segment"),
        "created_at",
        tenure_days.alias("customer_tenure_days"),
        coalesce_false(tenure_days <= vocabulary.ACTIVE_TENURE_DAYS).alias("is_active"),
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Filter to orders with both IDs and a non-negative total, and normalize status and channel.

    Columns outside the source schema pass through unchanged.
    """
    return (
        orders.filter(
            all_not_null("order_id", "customer_id") & (col("total_amount") >= 0)
        )
        .withColumnRenamed("sales_channel", "channel")
        .withColumns(
            {"status": upper_trimmed("status"), "channel": lower_trimmed("channel")}
        )
    )


def stg_orders(orders: DataFrame, as_of: date) -> DataFrame:
    """Stage orders with age, high-value flag and day of week. Orders with a null date are kept."""
    return clean_orders(orders).withColumns(
        {
            "days_since_order": days_between("order_date", as_of),
            "is_high_value": col("total_amount") > vocabulary.HIGH_VALUE_AMOUNT,
            "order_day_of_week": dayname("order_date"),
            "is_weekend_order": is_weekend("order_date"),
        }
    )


def stg_order_items(
    order_items: DataFrame, products: DataFrame, buckets: int = 0
) -> DataFrame:
    """Stage line items with total, discount percentage and margin.

    `discount` is an amount off the whole line. Cost defaults to 0 if the product or cost is missing.
    """
    quantity = col("quantity")
    discount = col("discount")
    valid_items = order_items.filter(
        all_not_null("order_item_id", "order_id")
        & (quantity > 0)
        & (col("unit_price") >= 0)
    ).fillna(0, "discount")

    line_total = quantity * col("unit_price") - discount
    # The gross amount is null on 64-bit overflow, where any discount would round to 0% anyway.
    gross_cents = try_multiply(quantity, to_cents("unit_price"))
    product_costs = inherit_key_distribution(
        products, products.select("product_id", "cost_price")
    )
    items_with_cost = skew_aware_join(
        inherit_key_distribution(order_items, valid_items),
        "product_id",
        product_costs,
        sized=True,
    )
    return repartition_unless_skewed(buckets, "order_id", items_with_cost).select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        line_total.cast(MONEY_TYPE).alias("line_total"),
        coalesce_zero(percent(to_cents("discount"), gross_cents)).alias("discount_pct"),
        (discount > 0).alias("is_discounted"),
        (line_total - quantity * coalesce_zero("cost_price"))
        .cast(MONEY_TYPE)
        .alias("item_margin"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Stage products with margin, price tier and low-stock flag.

    Only products with an ID, a positive price and a non-negative cost are kept.
    """
    price = col("list_price")
    cost = col("cost_price")
    tier_conditions = {
        tier: price < upper_bound
        for tier, upper_bound in vocabulary.PRICE_TIERS.items()
    }
    return products.filter(
        all_not_null("product_id") & (price > 0) & (cost >= 0)
    ).select(
        "product_id",
        *_trim_columns("product_name"),
        upper_trimmed("category").alias("category"),
        upper_trimmed("subcategory").alias("subcategory"),
        *_trim_columns("brand"),
        price.alias("unit_price"),
        "cost_price",
        "stock_quantity",
        (price - cost).cast("decimal(12,2)").alias("profit_margin"),
        percent(
            to_cents("list_price") - to_cents("cost_price"), to_cents("list_price")
        ).alias("margin_pct"),
        classify_first_match(tier_conditions, vocabulary.TOP_PRICE_TIER).alias(
            "price_tier"
        ),
        coalesce_false(col("stock_quantity") < vocabulary.LOW_STOCK_THRESHOLD).alias(
            "is_low_stock"
        ),
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Filter to payments with both IDs and a non-negative amount, and normalize method and status."""
    valid_payments = payments.filter(
        all_not_null("payment_id", "order_id") & (col("amount") >= 0)
    )
    return valid_payments.withColumns(
        {
            "payment_method": lower_trimmed("payment_method"),
            "status": upper_trimmed("status"),
        }
    )


def stg_payments(payments: DataFrame, orders: DataFrame, buckets: int = 0) -> DataFrame:
    """Stage payments with method group and days to payment (null if no order matches)."""
    method = col("payment_method")
    group_conditions = {
        group: method.isin(*methods)
        for group, methods in vocabulary.METHOD_GROUPS.items()
    }
    cleaned = inherit_key_distribution(
        payments,
        clean_payments(repartition_unless_skewed(buckets, "order_id", payments)),
    )
    order_dates = inherit_key_distribution(
        orders, orders.select("order_id", "order_date")
    )
    return skew_aware_join(cleaned, "order_id", order_dates, sized=not buckets).select(
        "payment_id",
        "order_id",
        "payment_method",
        classify_first_match(group_conditions, vocabulary.DEFAULT_METHOD_GROUP).alias(
            "payment_method_group"
        ),
        "amount",
        "payment_date",
        "status",
        coalesce_false(col("status") == "COMPLETED").alias("is_successful"),
        days_between("order_date", "payment_date").alias("days_to_payment"),
    )


def stg_shipments(shipments: DataFrame) -> DataFrame:
    """Stage dispatched shipments with delivery days, delay flag and shipping speed."""
    status = upper_trimmed("status")
    delivery_days = days_between("ship_date", "delivery_date")
    speed_conditions = {
        vocabulary.UNDELIVERED_SPEED: delivery_days.isNull(),
        **{
            speed: delivery_days <= max_days
            for speed, max_days in vocabulary.SHIPPING_SPEEDS.items()
        },
    }
    return shipments.filter(
        all_not_null("shipment_id", "order_id", "ship_date")
    ).select(
        "shipment_id",
        "order_id",
        upper_trimmed("carrier").alias("carrier"),
        *_trim_columns("tracking_number"),
        "ship_date",
        "delivery_date",
        status.alias("status"),
        delivery_days.alias("delivery_days"),
        coalesce_false(delivery_days > vocabulary.ON_TIME_DAYS).alias("is_delayed"),
        coalesce_false(status == "DELIVERED").alias("is_delivered"),
        classify_first_match(speed_conditions, vocabulary.SLOWEST_SPEED).alias(
            "shipping_speed"
        ),
    )


def _trim_columns(*columns: str) -> list[Column]:
    return [trim(name).alias(name) for name in columns]
