"""Analytics queries that run on an extract directory without persisting results."""

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics import anomalies, delivery_risk, fences, identity, rfm
from cupel.models.layers import build_extract_layers


def amount_outliers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Flag orders whose total is outside the IQR fences."""
    return anomalies.amount_outliers(
        build_extract_layers(spark, extract_dir)["stg_orders"]
    )


def high_discounts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Flag order items discounted by more than 50 percent."""
    return anomalies.detect_high_discounts(
        build_extract_layers(spark, extract_dir)["stg_order_items"]
    )


def dormant_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Flag established customers with no orders in the last 90 days."""
    layers = build_extract_layers(spark, extract_dir)
    return anomalies.detect_dormant_customers(
        layers["stg_customers"], layers["stg_orders"], layers.as_of
    )


def approx_amount_fences(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute approximate IQR fences for order totals and count the orders outside them."""
    fences_df = fences.compute_approx_fences(
        build_extract_layers(spark, extract_dir)["stg_orders"], "total_amount"
    )
    return fences_df.withColumnRenamed("value_count", "order_count")


def iterated_outlier_fences(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Iteratively remove outlier order totals and recompute fences until no outliers remain."""
    return fences.compute_iterative_fences(
        build_extract_layers(spark, extract_dir)["stg_orders"], "total_amount"
    )


def approx_rfm_cuts(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute approximate quartile thresholds for recency, frequency and spend."""
    return rfm.compute_approx_quartiles(
        rfm.materialize_buyers(
            build_extract_layers(spark, extract_dir)["customer_orders"]
        )
    )


def rfm_clusters(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Assign customers to four k-means clusters, alongside their rule-based RFM segments."""
    return rfm.rfm_clusters(
        rfm.materialize_buyers(
            build_extract_layers(spark, extract_dir)["customer_orders"]
        )
    )


def duplicate_customer_groups(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Group accounts linked transitively by shared emails and phone numbers."""
    return identity.duplicate_customer_groups(
        build_extract_layers(spark, extract_dir)["stg_customers"]
    )


def late_delivery_risk(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Predict delay risk for this year's shipments using a model trained on prior years."""
    layers = build_extract_layers(spark, extract_dir)
    year_start = layers.as_of.replace(month=1, day=1)
    return delivery_risk.late_delivery_risk(
        layers["fact_shipment_performance"], year_start
    )
