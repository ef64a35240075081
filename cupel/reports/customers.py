"""Reports on the customer dimension. Customers without orders are included with zero values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc

from cupel.functions.numbers import amount_mean, money_sum, rounded_mean


def customer_kpis(customers: DataFrame) -> DataFrame:
    """Return one row with the customer count, average lifetime spend and average order value."""
    # Average as decimals and round off floating-point error so an exact half cent rounds up.
    avg_order_value = avg(col("avg_order_value").cast("decimal(24,12)")).cast(
        "decimal(24,9)"
    )
    return customers.agg(
        count("*").alias("total_customers"),
        rounded_mean("lifetime_spend").alias("avg_lifetime_spend"),
        avg_order_value.cast("decimal(18,2)").alias("avg_order_value"),
    )


def segment_loyalty(customers: DataFrame) -> DataFrame:
    """Aggregate customer metrics by segment and loyalty tier, sorted by spend descending."""
    summary_df = customers.groupBy("segment", "loyalty_tier").agg(
        count("*").alias("customer_count"),
        F.sum("total_orders").alias("total_orders"),
        money_sum("lifetime_spend").alias("total_spend"),
        avg("avg_order_value").alias("avg_aov"),
        amount_mean("cancellation_rate").alias("avg_cancel_rate"),
        rounded_mean("lifetime_spend").alias("avg_spend"),
        rounded_mean("total_orders", 1).alias("avg_orders"),
    )
    return summary_df.orderBy(
        desc("total_spend"), asc_nulls_last("segment"), "loyalty_tier"
    )


def segment_breakdown(customers: DataFrame) -> DataFrame:
    """Return customer count, average spend and average order count by segment and loyalty tier."""
    return segment_loyalty(customers).select(
        "segment", "loyalty_tier", "customer_count", "avg_spend", "avg_orders"
    )


def segment_detail(customers: DataFrame) -> DataFrame:
    """Roll up `segment_loyalty` by non-null segment. Both averages weight each tier equally."""
    tiers_df = segment_loyalty(customers.dropna(subset="segment"))
    return tiers_df.groupBy("segment").agg(
        *(
            F.sum(name).alias(name)
            for name in ("customer_count", "total_orders", "total_spend")
        ),
        *(avg(name).alias(name) for name in ("avg_aov", "avg_cancel_rate")),
    )


def segment_spend(customers: DataFrame) -> DataFrame:
    """Return total spend and customer count by segment, including the null segment."""
    return customers.groupBy("segment").agg(
        money_sum("lifetime_spend").alias("total_spend"),
        count("*").alias("customer_count"),
    )


def loyalty_distribution(customers: DataFrame) -> DataFrame:
    """Count customers by loyalty tier."""
    return customers.groupBy("loyalty_tier").agg(count("*").alias("customer_count"))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Return the customer count and average scores for each RFM segment."""
    return scores.groupBy("rfm_segment").agg(
        count("*").alias("customer_count"),
        avg("recency_score").alias("avg_r"),
        avg("frequency_score").alias("avg_f"),
        avg("monetary_score").alias("avg_m"),
    )
