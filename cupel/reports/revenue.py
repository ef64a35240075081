"""Revenue and order reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, lit, trunc

from cupel.functions.numbers import (
    MONEY_TYPE,
    amount_mean,
    amount_sum,
    count_distinct_via_set,
    money_sum,
    rounded_ratio,
)
from cupel.models.facts import revenue_by_status
from cupel.models.vocabulary import CHANNEL_COLUMNS, FINAL_STATUSES
from cupel.operators.frames import (
    cross_join_aggregates,
    create_small_dataframe,
    union_all,
)


def kpi_totals(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row of KPIs from the sales fact table and the customer and product dimensions."""
    return cross_join_aggregates(
        customers.agg(count("*").alias("total_customers")),
        sales.agg(
            money_sum("order_total").alias("total_revenue"),
            count("*").alias("total_orders"),
            amount_mean("order_total").alias("avg_order_value"),
            F.sum("total_units").alias("total_units_sold"),
        ),
        products.agg(count("*").alias("total_products")),
    ).select(
        "total_customers",
        "total_revenue",
        "total_orders",
        "avg_order_value",
        "total_products",
        "total_units_sold",
    )


def revenue_kpis(daily_revenue: DataFrame) -> DataFrame:
    """Aggregate daily revenue into one row. Customers are counted once per day with an order."""
    return daily_revenue.agg(
        money_sum("gross_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("unique_customers").alias("unique_customers"),
    ).withColumn(
        "avg_order_value", rounded_ratio(col("total_revenue"), col("total_orders"))
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales by day. Unlike in `fact_daily_revenue`, `net_revenue` is on a cash basis."""
    return sales.groupBy(col("order_date").alias("revenue_date")).agg(
        count("*").alias("total_orders"),
        count_distinct_via_set("customer_id").alias("unique_customers"),
        amount_sum("order_total").alias("gross_revenue"),
        money_sum("net_revenue").alias("net_revenue"),
        amount_mean("order_total").alias("avg_order_value"),
        *revenue_by_status("order_status", "order_total"),
        *(
            count_if(col("channel") == channel).alias(name)
            for channel, name in CHANNEL_COLUMNS.items()
        ),
        F.sum("total_units").alias("total_units_sold"),
        money_sum("total_discount").alias("total_discount"),
    )


def daily_gross_revenue(daily_revenue: DataFrame) -> DataFrame:
    """Return daily gross revenue sorted by date."""
    series_df = daily_revenue.select("revenue_date", "gross_revenue")
    return series_df.orderBy(asc_nulls_last("revenue_date"))


def daily_trend_series(daily_revenue: DataFrame) -> DataFrame:
    """Unpivot daily gross revenue, order count and customer count to long format."""
    metric_columns = ("gross_revenue", "total_orders", "unique_customers")
    values = [col(name).cast(MONEY_TYPE).alias(name.upper()) for name in metric_columns]
    return daily_revenue.unpivot("revenue_date", values, "metric", "value")


def orders_vs_customers(daily_revenue: DataFrame) -> DataFrame:
    """Unpivot daily order and customer counts to long format."""
    values = [
        col("total_orders").alias("Orders"),
        col("unique_customers").alias("Customers"),
    ]
    return daily_revenue.unpivot("revenue_date", values, "metric", "value")


def monthly_revenue_by_outcome(sales: DataFrame) -> DataFrame:
    """Return monthly completed, cancelled and returned revenue in long format, including zeros."""
    monthly_df = (
        sales.dropna(subset="order_date")
        .groupBy(trunc("order_date", "month").alias("order_month"))
        .agg(*revenue_by_status("order_status", "order_total"))
    )
    outcome_columns = [
        col(f"{name.lower()}_revenue").alias(name.title()) for name in FINAL_STATUSES
    ]
    return monthly_df.unpivot("order_month", outcome_columns, "outcome", "revenue")


def monthly_revenue_by_status(orders: DataFrame) -> DataFrame:
    """Sum silver order revenue for each combination of month and status present in the data."""
    grouped = orders.groupBy(
        trunc("order_date", "month").alias("order_month"), "status"
    )
    return grouped.agg(money_sum("total_amount").alias("revenue"))


def orders_by_channel(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Count silver orders and sales fact rows by channel, always including the known channels."""
    tagged_df = union_all(
        [
            create_small_dataframe(
                orders.sparkSession, zip(CHANNEL_COLUMNS), "channel string"
            ),
            orders.select("channel", lit(True).alias("in_silver")),
            sales.select("channel", lit(True).alias("in_fact")),
        ]
    )
    return tagged_df.groupBy("channel").agg(
        count("in_silver").alias("order_count"), count("in_fact").alias("fact_count")
    )


def channel_totals(sales: DataFrame) -> DataFrame:
    """Count sales fact rows in each of the four known channels, labelled by display name."""
    totals_df = sales.agg(
        *(
            count_if(col("channel") == channel).alias(
                name.removesuffix("_orders").title()
            )
            for channel, name in CHANNEL_COLUMNS.items()
        )
    )
    return totals_df.unpivot([], None, "channel", "order_count")
