"""Reports on the product dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc

from cupel.functions.numbers import money_sum, rounded_mean
from cupel.models.vocabulary import CRITICAL_STOCK_THRESHOLD, LOW_STOCK_THRESHOLD
from cupel.operators.frames import rank_top_n


def top_products(products: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top products by revenue, breaking ties by the other columns from left to right."""
    selected_df = products.select(
        "product_id",
        "product_name",
        "category",
        "brand",
        "price_tier",
        "sales_tier",
        "total_revenue",
        "total_units_sold",
        "orders_with_product",
        "margin_pct",
        "stock_quantity",
        "is_low_stock",
        "days_of_stock_remaining",
    )
    sort_order = [desc("total_revenue"), *map(asc_nulls_last, selected_df.columns)]
    return rank_top_n(selected_df, sort_order, limit, "revenue_rank")


def category_revenue(products: DataFrame) -> DataFrame:
    """Return line item revenue by category, highest first."""
    totals_df = products.groupBy("category").agg(
        money_sum("total_revenue").alias("revenue")
    )
    return totals_df.orderBy(desc("revenue"), asc_nulls_last("category"))


def low_stock_products(
    products: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return products with stock below `threshold`, with their units sold and days of stock left.

    Results are sorted by stock ascending. Products with a null stock quantity are excluded.
    """
    stock = col("stock_quantity")
    low_stock_df = products.filter(stock < threshold).select(
        "product_id",
        "product_name",
        "category",
        "brand",
        "stock_quantity",
        "total_units_sold",
        "days_of_stock_remaining",
        (stock < CRITICAL_STOCK_THRESHOLD).alias("is_critical"),
    )
    return low_stock_df.orderBy("stock_quantity", "product_id")


def product_kpis(products: DataFrame) -> DataFrame:
    """Return one row with the product count, average price and low-stock count."""
    return products.agg(
        count("*").alias("total_products"),
        rounded_mean("unit_price").alias("avg_price"),
        count_if("is_low_stock").alias("low_stock_count"),
    )
