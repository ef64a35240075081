"""Gold dimension tables, built from silver tables. Orders of every status are included."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    dayname,
    dayofmonth,
    dayofweek,
    explode,
    format_string,
    last_day,
    month,
    monthname,
    quarter,
    sequence,
    struct,
    trunc,
    weekofyear,
    when,
    year,
)

from cupel.functions.dates import days_between, is_weekend
from cupel.functions.numbers import (
    MONEY_TYPE,
    to_cents,
    from_cents,
    money_sum,
    coalesce_zero,
    percent,
    rounded_ratio,
    weighted_sum,
)
from cupel.functions.rules import classify_first_match
from cupel.models import rollups, vocabulary
from cupel.operators.skew import inherit_key_distribution, skew_aware_lookup

# Maps each customer-level payment total to the payment rollup column it sums.
_PAYMENT_SUM_COLUMNS = {
    "total_paid": "amount_paid",
    "total_refunded": "amount_refunded",
}


def customer_orders(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    *customer_lookups: DataFrame,
    **sum_columns: str,
) -> DataFrame:
    """Return customers with the metrics and loyalty tier derived from their order headers.

    Columns from `customer_lookups` and the totals in `sum_columns` (output name to monetary
    column of `orders`) are placed before `loyalty_tier`.
    """
    order_history = _aggregate_order_history(orders, sum_columns)
    joined = skew_aware_lookup(
        customers, "customer_id", order_history, *customer_lookups
    )

    order_count = col("total_orders")
    spend = col("lifetime_spend")
    span_days = days_between("first_order_date", "last_order_date")
    orders_per_month = rounded_ratio(
        order_count * 30, _positive_or_null(col("customer_tenure_days"))
    )
    tier_conditions = {
        tier: (order_count >= min_orders) & (spend >= min_spend)
        for tier, (min_orders, min_spend) in vocabulary.LOYALTY_TIERS.items()
    }
    # A numeric fill value leaves the two date columns null.
    return joined.fillna(0, order_history.columns[1:]).select(
        "customer_id",
        "first_name",
        "last_name",
        "full_name",
        "email",
        "email_domain",
        "city",
        "state",
        "zip_code",
        "segment",
        col("created_at").alias("customer_since"),
        "customer_tenure_days",
        "is_active",
        "total_orders",
        "lifetime_spend",
        "avg_order_value",
        "first_order_date",
        "last_order_date",
        days_between("last_order_date", as_of).alias("days_since_last_order"),
        *(f"{status.lower()}_orders" for status in vocabulary.FINAL_STATUSES),
        "high_value_order_count",
        "weekend_order_count",
        coalesce_zero(percent(col("cancelled_orders"), order_count)).alias(
            "cancellation_rate"
        ),
        rounded_ratio(_positive_or_null(span_days), order_count - 1, 1).alias(
            "avg_days_between_orders"
        ),
        coalesce_zero(orders_per_month).alias("orders_per_month"),
        *(
            name
            for df in customer_lookups
            for name in df.columns
            if name != "customer_id"
        ),
        *sum_columns,
        classify_first_match(tier_conditions, vocabulary.DEFAULT_LOYALTY_TIER).alias(
            "loyalty_tier"
        ),
    )


def dim_customers(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per customer with order history, preferred channel, payments and loyalty tier."""
    # The join co-locates each order's rows, so the history aggregation avoids a shuffle by order.
    orders_with_payments = skew_aware_lookup(
        orders, "order_id", rollups.aggregate_payments(payments), sized=True
    )
    summary = customer_orders(
        customers,
        orders_with_payments,
        as_of,
        _get_preferred_channel(orders),
        **_PAYMENT_SUM_COLUMNS,
    )
    net_paid = (col("total_paid") - col("total_refunded")).alias("net_paid")
    return summary.select(
        *summary.drop("loyalty_tier").columns, net_paid, "loyalty_tier"
    )


def _aggregate_order_history(
    orders: DataFrame, sum_columns: dict[str, str]
) -> DataFrame:
    """Aggregate by order, then by customer, turning four distinct counts into plain counts."""
    status_conditions = {
        name.lower(): col("status") == name for name in vocabulary.FINAL_STATUSES
    }
    per_order = orders.groupBy("customer_id", "order_id").agg(
        count("*").alias("copies"),
        F.sum(to_cents("total_amount")).alias("cents"),
        F.min("order_date").alias("earliest"),
        F.max("order_date").alias("latest"),
        count_if("is_high_value").alias("high_value"),
        count_if("is_weekend_order").alias("weekend"),
        *(
            bool_or(has_status).alias(name)
            for name, has_status in status_conditions.items()
        ),
        *(F.sum(column).alias(name) for name, column in sum_columns.items()),
    )
    return per_order.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        from_cents(F.sum("cents")).alias("lifetime_spend"),
        (F.sum("cents") / F.sum("copies") / 100).alias("avg_order_value"),
        F.min("earliest").alias("first_order_date"),
        F.max("latest").alias("last_order_date"),
        F.sum("high_value").alias("high_value_order_count"),
        F.sum("weekend").alias("weekend_order_count"),
        *(count_if(name).alias(f"{name}_orders") for name in status_conditions),
        *(money_sum(name).alias(name) for name in sum_columns),
    )


def _get_preferred_channel(orders: DataFrame) -> DataFrame:
    """Return each customer's most used channel. Null counts as a channel but ranks last in ties."""
    channel_counts = orders.groupBy("customer_id", "channel").count()
    sort_key = struct(-col("count"), col("channel").isNull(), "channel")
    return channel_counts.groupBy("customer_id").agg(
        F.min(sort_key)["channel"].alias("preferred_channel")
    )


def dim_products(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per product with sales, returns, days of stock and sales tier.

    `days_of_stock_remaining` extrapolates the sales rate between the first and last sale.
    """
    sales = _aggregate_product_sales(items, orders)
    order_counts = _count_product_orders(items, orders)
    joined = skew_aware_lookup(products, "product_id", sales, order_counts)
    joined = joined.fillna(0, [*sales.columns[1:], "orders_with_product"])

    # Cast to decimal to avoid overflow when the values are scaled for rounding.
    units = col("total_units_sold").cast("decimal(20,0)")
    stock = col("stock_quantity").cast("decimal(20,0)")
    span_days = days_between("first_sold_date", "last_sold_date")
    days_of_stock = rounded_ratio(stock * _positive_or_null(span_days), units, 0)
    tier_conditions = {
        tier: col("total_revenue") > threshold
        for tier, threshold in vocabulary.SALES_TIERS.items()
    }
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "unit_price",
        "cost_price",
        "profit_margin",
        "margin_pct",
        "price_tier",
        "stock_quantity",
        "is_low_stock",
        "total_units_sold",
        "total_revenue",
        "total_margin",
        "orders_with_product",
        "avg_selling_price",
        "avg_discount",
        "avg_discount_pct",
        "discounted_units",
        coalesce_zero(rounded_ratio(units, col("orders_with_product"))).alias(
            "avg_units_per_order"
        ),
        "first_sold_date",
        "last_sold_date",
        coalesce_zero(span_days).alias("selling_span_days"),
        "returned_revenue",
        coalesce_zero(rounded_ratio(units, _positive_or_null(stock))).alias(
            "inventory_turnover"
        ),
        days_of_stock.cast("bigint").alias("days_of_stock_remaining"),
        classify_first_match(tier_conditions, vocabulary.UNSOLD_TIER).alias(
            "sales_tier"
        ),
    )


def _aggregate_product_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sales by product, counting each line item once per matching order row.

    Duplicate order rows are applied as a weight to avoid join fan-out.
    """
    per_order = orders.groupBy("order_id").agg(
        count("*").alias("copies"),
        count_if(col("status") == "RETURNED").alias("returned_copies"),
        F.min("order_date").alias("earliest"),
        F.max("order_date").alias("latest"),
    )
    order_weight = col("copies")
    returned_weight = _positive_or_null(col("returned_copies"))

    def weighted_total(column, weight=order_weight):
        return weighted_sum(column, weight)

    def weighted_mean(column):
        return (
            F.sum(to_cents(column).cast("double") * order_weight)
            / F.sum(order_weight)
            / 100
        )

    return (
        skew_aware_lookup(items, "order_id", per_order, how="inner", sized=True)
        .groupBy("product_id")
        .agg(
            weighted_total("quantity").alias("total_units_sold"),
            weighted_total("line_total").cast(MONEY_TYPE).alias("total_revenue"),
            weighted_total("item_margin").cast(MONEY_TYPE).alias("total_margin"),
            weighted_mean("unit_price").alias("avg_selling_price"),
            weighted_mean("discount").alias("avg_discount"),
            weighted_mean("discount_pct").alias("avg_discount_pct"),
            weighted_total("quantity", when(col("is_discounted"), order_weight)).alias(
                "discounted_units"
            ),
            F.min("earliest").alias("first_sold_date"),
            F.max("latest").alias("last_sold_date"),
            weighted_total("line_total", returned_weight)
            .cast(MONEY_TYPE)
            .alias("returned_revenue"),
        )
    )


def _count_product_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Count distinct orders per product.

    Kept separate from the sales aggregation, where a task would otherwise have to buffer
    every sum per product and order.
    """
    item_keys = inherit_key_distribution(items, items.select("order_id", "product_id"))
    order_ids = orders.select("order_id").distinct()
    matched_items = skew_aware_lookup(
        item_keys, "order_id", order_ids, how="inner", sized=True
    )
    return matched_items.groupBy("product_id").agg(
        count_distinct("order_id").alias("orders_with_product")
    )


def dim_dates(orders: DataFrame) -> DataFrame:
    """Build one row per day in the order date range, with ISO weeks and Sunday as day 0."""
    date_key = col("date_key")
    bounds = orders.agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    date_spine = bounds.select(explode(sequence("first", "last")).alias("date_key"))
    fiscal_date = add_months(date_key, 1 - vocabulary.FISCAL_YEAR_FIRST_MONTH)
    return date_spine.withColumns(
        {
            "full_date": date_key,
            "day_of_week": dayofweek(date_key) - 1,
            "day_name": dayname(date_key),
            "is_weekend": is_weekend("date_key"),
            "day_of_month": dayofmonth(date_key),
            "week_of_year": weekofyear(date_key),
            "month_num": month(date_key),
            "month_name": monthname(date_key),
            "quarter_num": quarter(date_key),
            "quarter_name": format_string("Q%d", quarter(date_key)),
            "year_num": year(date_key),
            "fiscal_quarter": format_string("FQ%d", quarter(fiscal_date)),
            "first_day_of_month": trunc(date_key, "month"),
            "last_day_of_month": last_day(date_key),
        }
    )


def _positive_or_null(value: Column) -> Column:
    return when(value > 0, value)
