"""Report queries on an extract folder. Each query builds only the models it depends on."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics import rfm
from cupel.models import facts, rollups
from cupel.models.layers import build_extract_layers
from cupel.quality.measures import evaluate_measures, row_count
from cupel.reports import customers, logs, monitoring, operations, products, revenue
from cupel.sources.extract import read_table
from cupel.sources.warehouse import LAYER_BY_TABLE


def kpi_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return KPI totals for customers, revenue, orders, products and units sold."""
    layers = build_extract_layers(spark, folder)
    items = rollups.aggregate_items(layers["stg_order_items"])
    sales = facts.build_sales(layers["stg_orders"], layers["stg_customers"], items)
    return revenue.kpi_totals(sales, layers["stg_customers"], layers["stg_products"])


def revenue_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue, orders, summed daily unique customers and average order value."""
    return revenue.revenue_kpis(build_extract_layers(spark, folder)["daily_orders"])


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily orders, customers, gross and cash-basis revenue, channel counts and units."""
    layers = build_extract_layers(spark, folder)
    items = rollups.aggregate_items(layers["stg_order_items"])
    payments = rollups.aggregate_payments(layers["stg_payments"])
    sales = facts.build_sales(
        layers["stg_orders"], layers["stg_customers"], items, payments
    )
    return revenue.daily_sales(sales)


def daily_gross_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily gross revenue sorted by date."""
    return revenue.daily_gross_revenue(
        build_extract_layers(spark, folder)["daily_orders"]
    )


def daily_trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue, order count and customer count as three time series."""
    return revenue.daily_trend_series(
        build_extract_layers(spark, folder)["daily_orders"]
    )


def orders_vs_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily order and customer counts for comparison."""
    return revenue.orders_vs_customers(
        build_extract_layers(spark, folder)["daily_orders"]
    )


def monthly_revenue_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue for completed, cancelled and returned orders."""
    return revenue.monthly_revenue_by_outcome(
        build_extract_layers(spark, folder)["sales_headers"]
    )


def monthly_revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue for each order status present in the data."""
    return revenue.monthly_revenue_by_status(
        build_extract_layers(spark, folder)["stg_orders"]
    )


def orders_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by sales channel in silver and in the sales fact table."""
    layers = build_extract_layers(spark, folder)
    return revenue.orders_by_channel(layers["stg_orders"], layers["sales_headers"])


def channel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders in each of the four known channels."""
    return revenue.channel_totals(build_extract_layers(spark, folder)["sales_headers"])


def customer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer count, average lifetime spend and average order value."""
    return customers.customer_kpis(
        build_extract_layers(spark, folder)["customer_orders"]
    )


def segment_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customers, orders, spend and cancellation rate by segment and loyalty tier."""
    return customers.segment_loyalty(
        build_extract_layers(spark, folder)["customer_orders"]
    )


def segment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return average spend and average order count by segment and loyalty tier."""
    return customers.segment_breakdown(
        build_extract_layers(spark, folder)["customer_orders"]
    )


def segment_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up customers, orders and spend from loyalty tiers to segments."""
    return customers.segment_detail(
        build_extract_layers(spark, folder)["customer_orders"]
    )


def segment_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return total spend and customer count by segment, including the null segment."""
    return customers.segment_spend(
        build_extract_layers(spark, folder)["customer_orders"]
    )


def loyalty_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by loyalty tier."""
    return customers.loyalty_distribution(
        build_extract_layers(spark, folder)["customer_orders"]
    )


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer count and average scores for each RFM segment."""
    buyers = rfm.materialize_buyers(
        build_extract_layers(spark, folder)["customer_orders"]
    )
    return customers.rfm_segments(rfm.rfm_scores(buyers))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 products by revenue."""
    return products.top_products(build_extract_layers(spark, folder)["dim_products"])


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return line item revenue by product category."""
    return products.category_revenue(
        build_extract_layers(spark, folder)["dim_products"]
    )


def low_stock_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return low-stock products with their units sold and days of stock left."""
    return products.low_stock_products(
        build_extract_layers(spark, folder)["dim_products"]
    )


def product_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product count, average price and low-stock count."""
    return products.product_kpis(build_extract_layers(spark, folder)["stg_products"])


def shipment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipment counts and average lead times by carrier, status and shipping speed."""
    return operations.shipment_breakdown(
        build_extract_layers(spark, folder)["fact_shipment_performance"]
    )


def carrier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipment volume, average delivery days and on-time percentage by carrier."""
    return operations.carrier_scorecard(
        build_extract_layers(spark, folder)["fact_shipment_performance"]
    )


def shipments_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Count silver shipments by carrier, including shipments with no matching order."""
    return operations.shipments_by(
        build_extract_layers(spark, folder)["stg_shipments"], "carrier"
    )


def shipping_speed_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count silver shipments by shipping speed."""
    return operations.shipments_by(
        build_extract_layers(spark, folder)["stg_shipments"], "shipping_speed"
    )


def shipment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count silver and fact table shipments by carrier and by shipping speed."""
    layers = build_extract_layers(spark, folder)
    return operations.shipment_mix(
        layers["stg_shipments"], layers["fact_shipment_performance"]
    )


def delivery_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the on-time rate and average delivery days for shipments with a delivery date."""
    return operations.delivery_kpis(
        build_extract_layers(spark, folder)["stg_shipments"]
    )


def payment_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, amounts and average success rate by payment outcome."""
    return operations.payment_outcomes(
        build_extract_layers(spark, folder)["fact_payment_summary"]
    )


def payment_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed, refunded and failed payment totals and the overall success rates."""
    return operations.payment_health(
        build_extract_layers(spark, folder)["fact_payment_summary"]
    )


def payment_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average payment success rate across all orders."""
    return operations.payment_success_rate(
        build_extract_layers(spark, folder)["fact_payment_summary"]
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether customer, product and order row counts match across bronze, silver and gold."""
    tables = chain.from_iterable(logs.RECONCILED_TABLES.values())
    measures = [
        (LAYER_BY_TABLE[name].upper(), name.upper(), row_count(name)) for name in tables
    ]
    counts_df = evaluate_measures(
        build_extract_layers(spark, folder), measures, "layer string, table_name string"
    )
    return logs.layer_reconciliation(counts_df.withColumnRenamed("value", "row_count"))


def latest_metric_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest value and status of each data quality metric."""
    return monitoring.latest_metric_status(read_table(spark, folder, "metric_results"))


def metric_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count the data quality checks that currently pass and fail."""
    return monitoring.metric_scorecard(read_table(spark, folder, "metric_results"))


def metric_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full null count history for each monitored table."""
    return monitoring.metric_trend(read_table(spark, folder, "metric_results"))
