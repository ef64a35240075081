"""Entry points that compute each model directly from the bronze tables in an extract directory."""

from pyspark.sql import DataFrame, SparkSession

from cupel.models.layers import build_extract_layers


def stg_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return cleaned customer profiles with full name, email domain, tenure and active flag."""
    return build_extract_layers(spark, extract_dir)["stg_customers"]


def stg_orders(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return cleaned order headers with age, high-value flag and day of week."""
    return build_extract_layers(spark, extract_dir)["stg_orders"]


def stg_order_items(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return cleaned line items with total, discount percentage and margin."""
    return build_extract_layers(spark, extract_dir)["stg_order_items"]


def stg_products(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return cleaned products with margin, price tier and low-stock flag."""
    return build_extract_layers(spark, extract_dir)["stg_products"]


def stg_payments(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return cleaned payments with method group and days from order to payment."""
    return build_extract_layers(spark, extract_dir)["stg_payments"]


def stg_shipments(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return cleaned shipments with delivery days, delay flag and shipping speed."""
    return build_extract_layers(spark, extract_dir)["stg_shipments"]


def dim_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return customers with order history, payments, preferred channel and loyalty tier."""
    return build_extract_layers(spark, extract_dir)["dim_customers"]


def dim_products(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return products with sales, returns, days of stock and sales tier."""
    return build_extract_layers(spark, extract_dir)["dim_products"]


def dim_dates(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return the date dimension, with fiscal quarters, for the full range of order dates."""
    return build_extract_layers(spark, extract_dir)["dim_dates"]


def fact_sales(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return orders with customer attributes and item, payment and shipment totals."""
    return build_extract_layers(spark, extract_dir)["fact_sales"]


def fact_daily_revenue(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return daily revenue by status, order counts by channel and item totals."""
    return build_extract_layers(spark, extract_dir)["fact_daily_revenue"]


def fact_payment_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return payment attempts, amounts, success rate and outcome per order."""
    return build_extract_layers(spark, extract_dir)["fact_payment_summary"]


def fact_shipment_performance(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Return shipments with order and customer attributes and lead times."""
    return build_extract_layers(spark, extract_dir)["fact_shipment_performance"]
