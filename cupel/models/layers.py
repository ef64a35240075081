"""Model registry that defines the upstream tables of each model."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.models import dimensions, facts, silver
from cupel.operators.skew import repartition_unless_skewed, inherit_key_distribution
from cupel.sources import extract


class Layers(dict[str, DataFrame]):
    """Bronze, silver and gold DataFrames by name, lazily loaded or built on first access.

    `read_table` loads a bronze table. Assigning a materialized table to a model's name makes
    downstream models read it instead of recomputing it. Silver models built while `buckets` is
    set are repartitioned by `order_id` into that many partitions.
    """

    def __init__(self, read_table: Callable[[str], DataFrame], as_of: date):
        super().__init__()
        self._read = read_table
        self.as_of = as_of
        self.buckets = 0

    @classmethod
    def over(cls, tables: Mapping[str, DataFrame], as_of: date) -> "Layers":
        """Create layers prepopulated with `tables`. Other models are built on demand."""
        layers = cls(tables.__getitem__, as_of)
        layers.update(tables)
        return layers

    def by_order(self, table_name: str) -> DataFrame:
        """Repartition a bronze table by `order_id` for its silver model, unless it is skewed."""
        return repartition_unless_skewed(self.buckets, "order_id", self[table_name])

    def __missing__(self, name: str) -> DataFrame:
        df = MODELS[name](self) if name in MODELS else self._read(name)
        if name.startswith("stg_"):
            # Silver preserves the keys of its bronze source, which is far cheaper to scan for hot keys.
            inherit_key_distribution(self[name.removeprefix("stg_")], df)
        return self.setdefault(name, df)


def build_extract_layers(
    spark: SparkSession, extract_dir: str, as_of: date = extract.EXTRACT_DATE
) -> Layers:
    """Create layers over an extract's bronze tables, without materialization or quality gates."""
    return Layers(partial(extract.read_table, spark, extract_dir), as_of)


MODELS: dict[str, Callable[[Layers], DataFrame]] = {
    "stg_customers": lambda t: silver.stg_customers(t["customers"], t.as_of),
    "stg_orders": lambda t: silver.stg_orders(t.by_order("orders"), t.as_of),
    "stg_order_items": lambda t: silver.stg_order_items(
        t["order_items"], t["products"], t.buckets
    ),
    "stg_products": lambda t: silver.stg_products(t["products"]),
    "stg_payments": lambda t: silver.stg_payments(
        t["payments"], t["orders"], t.buckets
    ),
    "stg_shipments": lambda t: silver.stg_shipments(t.by_order("shipments")),
    "dim_customers": lambda t: dimensions.dim_customers(
        t["stg_customers"], t["stg_orders"], t["stg_payments"], t.as_of
    ),
    "dim_products": lambda t: dimensions.dim_products(
        t["stg_products"], t["stg_order_items"], t["stg_orders"]
    ),
    "dim_dates": lambda t: dimensions.dim_dates(t["stg_orders"]),
    "fact_sales": lambda t: facts.fact_sales(
        t["stg_orders"],
        t["stg_customers"],
        t["stg_order_items"],
        t["stg_payments"],
        t["stg_shipments"],
    ),
    "fact_daily_revenue": lambda t: facts.fact_daily_revenue(
        t["stg_orders"], t["stg_order_items"]
    ),
    "fact_payment_summary": lambda t: facts.fact_payment_summary(
        t["stg_orders"], t["stg_payments"]
    ),
    "fact_shipment_performance": lambda t: facts.fact_shipment_performance(
        t["stg_shipments"], t["stg_orders"], t["stg_customers"]
    ),
    # Never materialized: gold models without their expensive joins, for reports built from bronze.
    "customer_orders": lambda t: dimensions.customer_orders(
        t["stg_customers"], t["stg_orders"], t.as_of
    ),
    "sales_headers": lambda t: facts.build_sales(t["stg_orders"], t["stg_customers"]),
    "daily_orders": lambda t: facts.aggregate_daily_orders(t["stg_orders"]),
}

# The expected primary key of each model.
MODEL_KEYS = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
    "stg_products": "product_id",
    "stg_payments": "payment_id",
    "stg_shipments": "shipment_id",
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_dates": "date_key",
    "fact_sales": "order_id",
    "fact_daily_revenue": "revenue_date",
    "fact_payment_summary": "order_id",
    "fact_shipment_performance": "shipment_id",
}

# Models that require more than a table scan to compute.
JOINED_MODELS = MODEL_KEYS.keys() - {
    "stg_customers",
    "stg_orders",
    "stg_products",
    "stg_shipments",
}
