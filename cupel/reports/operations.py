"""Reports on shipping and payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit

from cupel.functions.numbers import (
    amount_mean,
    money_sum,
    percent,
    rounded_mean,
    rounded_ratio,
)

_PAYMENT_TOTALS = ("completed", "refunded", "failed")


def shipment_breakdown(shipment_performance: DataFrame) -> DataFrame:
    """Return shipment counts and average lead times by carrier, status and shipping speed."""
    return shipment_performance.groupBy(
        "carrier", "shipment_status", "shipping_speed"
    ).agg(
        count("*").alias("shipment_count"),
        avg("delivery_days").alias("avg_delivery_days"),
        avg("days_order_to_ship").alias("avg_days_to_ship"),
        count_if("is_delayed").alias("delayed_count"),
        count_if("is_delivered").alias("delivered_count"),
    )


def carrier_scorecard(shipment_performance: DataFrame) -> DataFrame:
    """Roll up `shipment_breakdown` by non-null carrier. The average weights each group equally.

    Delayed shipments of any status are subtracted from the delivered count, so `on_time_pct` can
    be negative.
    """
    count_columns = ("shipment_count", "delivered_count", "delayed_count")
    delivered = col("delivered_count")
    delayed = col("delayed_count")
    return (
        shipment_breakdown(shipment_performance.dropna(subset="carrier"))
        .groupBy("carrier")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            avg("avg_delivery_days").alias("avg_delivery_days"),
        )
        .withColumn(
            "on_time_pct", 100 * (delivered - delayed) / greatest(delivered, lit(1))
        )
    )


def shipments_by(shipments: DataFrame, column: str) -> DataFrame:
    """Count silver or fact table shipments by any column, such as carrier or shipping speed."""
    return shipments.groupBy(column).agg(count("*").alias("shipment_count"))


def shipment_mix(shipments: DataFrame, shipment_performance: DataFrame) -> DataFrame:
    """Count silver and fact table shipments by carrier and by shipping speed, in long format."""
    dimensions = ["carrier", "shipping_speed"]
    in_fact = col("in_fact")
    tagged_df = shipments.select(*dimensions, lit(False).alias("in_fact")).union(
        shipment_performance.select(*dimensions, lit(True))
    )
    return (
        tagged_df.unpivot("in_fact", dimensions, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(
            count_if(~in_fact).alias("shipment_count"),
            count_if(in_fact).alias("fact_count"),
        )
    )


def delivery_kpis(shipments: DataFrame) -> DataFrame:
    """Return overall on-time rate and average delivery days for shipments with a delivery date."""
    is_on_time = col("is_delivered") & ~col("is_delayed")
    return shipments.dropna(subset="delivery_date").agg(
        count("*").alias("total_shipments"),
        percent(count_if(is_on_time), count("*"), 1).alias("on_time_rate"),
        rounded_mean("delivery_days", 1).alias("avg_delivery_days"),
    )


def payment_outcomes(payment_summary: DataFrame) -> DataFrame:
    """Return order count, amounts and average success rate by payment outcome."""
    return payment_summary.groupBy("payment_outcome").agg(
        count("*").alias("order_count"),
        *(
            money_sum(f"total_amount_{name}").alias(f"total_{name}")
            for name in _PAYMENT_TOTALS
        ),
        amount_mean("payment_success_rate").alias("avg_success_rate"),
        rounded_mean("total_amount_completed").alias("avg_amount"),
    )


def payment_health(payment_summary: DataFrame) -> DataFrame:
    """Return one row of payment totals and success rates averaged over orders and over outcomes."""
    outcomes_df = payment_summary.groupBy("payment_outcome").agg(
        count("*").alias("orders"),
        F.sum("payment_success_rate").alias("rate_sum"),
        amount_mean("payment_success_rate").alias("mean_rate"),
        *(F.sum(f"total_amount_{name}").alias(name) for name in _PAYMENT_TOTALS),
    )
    return outcomes_df.agg(
        *(money_sum(name).alias(f"total_{name}") for name in _PAYMENT_TOTALS),
        rounded_ratio(F.sum("rate_sum"), F.sum("orders"), 1).alias(
            "order_success_rate"
        ),
        avg("mean_rate").alias("outcome_success_rate"),
    )


def payment_success_rate(payment_summary: DataFrame) -> DataFrame:
    """Return one row with the average success rate, counting orders without payments as 0."""
    return payment_summary.agg(
        rounded_mean("payment_success_rate", 1).alias("success_rate")
    )
