"""Anomaly rules that flag silver rows for manual review. Each rule emits one flag per matching row."""

from datetime import date
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit

from cupel.analytics.fences import IQR_MULTIPLIER, Fences, compute_exact_fences
from cupel.functions.dates import days_between
from cupel.functions.numbers import MONEY_TYPE
from cupel.models.layers import Layers
from cupel.operators.frames import union_all
from cupel.operators.skew import skew_aware_lookup

AMOUNT_OUTLIER = "AMOUNT_OUTLIER"
HIGH_DISCOUNT = "HIGH_DISCOUNT"
DORMANT_CUSTOMER = "DORMANT_CUSTOMER"
ANOMALY_TYPES = (AMOUNT_OUTLIER, HIGH_DISCOUNT, DORMANT_CUSTOMER)

MAX_DISCOUNT_PCT = 50
MIN_TENURE_DAYS = 365
DORMANT_AFTER_DAYS = 90

CENT = Decimal("0.01")


def detect_anomalies(layers: Layers) -> DataFrame:
    """Run all rules and return flags with `table_name`, `record_id`, `anomaly_type` and `details`."""
    return union_all(
        [
            amount_outliers(layers["stg_orders"]),
            detect_high_discounts(layers["stg_order_items"]),
            detect_dormant_customers(
                layers["stg_customers"], layers["stg_orders"], layers.as_of
            ),
        ]
    )


def amount_outliers(
    orders: DataFrame, iqr_multiplier: Decimal = IQR_MULTIPLIER
) -> DataFrame:
    """Flag orders whose total is outside the exact IQR fences of all order totals."""
    fences = compute_exact_fences(orders, "total_amount", iqr_multiplier) or Fences(
        Decimal(0), Decimal(0)
    )
    total_amount = col("total_amount")
    details = format_string(
        "Amount $%s outside IQR bounds [$%s, $%s]",
        total_amount,
        *(lit(fence).cast(MONEY_TYPE) for fence in fences),
    )
    # Rounding the fences inward to cents selects the same rows and enables Parquet predicate pushdown.
    low = fences.low.quantize(CENT, ROUND_CEILING)
    high = fences.high.quantize(CENT, ROUND_FLOOR)
    outliers_df = orders.filter(~total_amount.between(low, high))
    return _build_anomaly_flags(
        outliers_df, "STG_ORDERS", "order_id", AMOUNT_OUTLIER, details
    )


def detect_high_discounts(
    order_items: DataFrame, max_pct: int = MAX_DISCOUNT_PCT
) -> DataFrame:
    """Flag order items discounted by more than `max_pct` percent."""
    details = format_string(
        f"Discount %s%% exceeds {max_pct}%% threshold (order_item_id=%s)",
        "discount_pct",
        "order_item_id",
    )
    high_discount_df = order_items.filter(col("discount_pct") > max_pct)
    return _build_anomaly_flags(
        high_discount_df, "STG_ORDER_ITEMS", "order_item_id", HIGH_DISCOUNT, details
    )


def detect_dormant_customers(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    tenure_days: int = MIN_TENURE_DAYS,
    inactive_days: int = DORMANT_AFTER_DAYS,
) -> DataFrame:
    """Flag customers with tenure over `tenure_days` and no orders in the last `inactive_days`."""
    tenured_df = customers.filter(col("customer_tenure_days") > tenure_days)
    recent_orders_df = orders.filter(days_between("order_date", as_of) <= inactive_days)
    active_ids_df = recent_orders_df.select("customer_id").distinct()
    dormant_df = skew_aware_lookup(
        tenured_df, "customer_id", active_ids_df, how="left_anti"
    )
    details = lit(
        f"Tenure >{tenure_days} days with no orders in last {inactive_days} days"
    )
    return _build_anomaly_flags(
        dormant_df, "STG_CUSTOMERS", "customer_id", DORMANT_CUSTOMER, details
    )


def _build_anomaly_flags(
    df: DataFrame, table_name: str, key_column: str, anomaly_type: str, details: Column
) -> DataFrame:
    return df.select(
        lit(table_name).alias("table_name"),
        col(key_column).cast("string").alias("record_id"),
        lit(anomaly_type).alias("anomaly_type"),
        details.alias("details"),
    )
