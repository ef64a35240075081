"""Required tags for warehouse tables and columns, and helpers to apply them."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, when

from cupel.operators.frames import create_small_dataframe
from cupel.sources import schemas
from cupel.sources.warehouse import DATABASE, LAYER_BY_TABLE

TABLE = "TABLE"
COLUMN = "COLUMN"

LAYER_TAG = "PIPELINE_LAYER"
CLASSIFICATION_TAG = "DATA_CLASSIFICATION"
DOMAIN_TAG = "DATA_DOMAIN"
QUALITY_TAG = "QUALITY_TIER"
PII_TAG = "PII"
REQUIRED_TAGS = (LAYER_TAG, CLASSIFICATION_TAG, DOMAIN_TAG, QUALITY_TAG)

QUALITY_TIERS = {"bronze": "RAW", "silver": "VALIDATED", "gold": "CERTIFIED"}

# (business domain, classification) -> table names.
TABLES_BY_DOMAIN_AND_CLASSIFICATION = {
    ("CUSTOMER", "CONFIDENTIAL"): ("customers", "stg_customers", "dim_customers"),
    ("PAYMENT", "CONFIDENTIAL"): ("payments", "stg_payments", "fact_payment_summary"),
    ("ORDER", "CONFIDENTIAL"): ("fact_sales",),
    ("ORDER", "INTERNAL"): (
        "orders",
        "order_items",
        "stg_orders",
        "stg_order_items",
        "fact_daily_revenue",
    ),
    ("ORDER", "PUBLIC"): ("dim_dates",),
    ("PRODUCT", "INTERNAL"): ("products", "stg_products", "dim_products"),
    ("SHIPMENT", "INTERNAL"): (
        "shipments",
        "stg_shipments",
        "fact_shipment_performance",
    ),
}

# Table name -> columns containing PII supplied directly by the customer.
PII_COLUMNS = {
    "customers": ("email", "first_name", "last_name", "phone"),
    "stg_customers": ("email", "first_name", "last_name", "phone"),
    "dim_customers": ("email", "first_name", "last_name"),
}

# Table name -> columns derived from PII. Tagging them is optional.
DERIVED_PII_COLUMNS = {
    "stg_customers": ("full_name",),
    "dim_customers": ("full_name",),
    "fact_sales": ("customer_name",),
}


class Tag(NamedTuple):
    """A tag on a layer table, or on one of its columns if `column` is set."""

    name: str
    value: str
    table: str
    column: str | None = None


def build_table_tags() -> list[Tag]:
    """Build the four required tags for every feed and model."""
    return [
        Tag(name, value, table)
        for (
            domain,
            classification,
        ), tables in TABLES_BY_DOMAIN_AND_CLASSIFICATION.items()
        for table in tables
        for name, value in (
            (LAYER_TAG, LAYER_BY_TABLE[table].upper()),
            (CLASSIFICATION_TAG, classification),
            (DOMAIN_TAG, domain),
            (QUALITY_TAG, QUALITY_TIERS[LAYER_BY_TABLE[table]]),
        )
    ]


def build_pii_tags(columns: Mapping[str, Sequence[str]] = PII_COLUMNS) -> list[Tag]:
    """Build a PII tag for each of the given columns."""
    return [
        Tag(PII_TAG, "TRUE", table, name)
        for table, names in columns.items()
        for name in names
    ]


def upsert_tags(tag_references: DataFrame, tags: Iterable[Tag]) -> DataFrame:
    """Upsert tags, replacing all existing rows with the same tag name and object."""
    rows = [
        (
            tag.name,
            tag.value,
            DATABASE,
            LAYER_BY_TABLE[tag.table].upper(),
            tag.table.upper(),
            COLUMN if tag.column else TABLE,
            tag.column and tag.column.upper(),
        )
        for tag in tags
    ]
    updates = create_small_dataframe(
        tag_references.sparkSession, rows, schemas.TAG_REFERENCES_SCHEMA
    )
    column = when(col("domain") == COLUMN, col("column_name"))
    key = struct(
        *updates.drop("tag_value", "column_name").columns, column.alias("column_name")
    )
    update_keys = broadcast(updates.select(key.alias("place")))
    unchanged = tag_references.withColumn("place", key).join(
        update_keys, "place", "left_anti"
    )
    return unchanged.drop("place").unionByName(updates)


def filter_warehouse_tags(
    tag_references: DataFrame, domain: str | None = None
) -> DataFrame:
    """Filter tags to this warehouse's database and, optionally, to the TABLE or COLUMN domain."""
    warehouse_tags = tag_references.filter(col("object_database") == DATABASE)
    return warehouse_tags.filter(col("domain") == domain) if domain else warehouse_tags


def list_tags(tag_references: DataFrame, domain: str | None = None) -> DataFrame:
    """List the warehouse's tags, sorted by schema, object and tag."""
    warehouse_tags = filter_warehouse_tags(tag_references, domain).select(
        "object_schema", "object_name", "column_name", "tag_name", "tag_value"
    )
    return warehouse_tags.orderBy(
        "object_schema", "object_name", "tag_name", "column_name"
    )


def with_pii_metadata(df: DataFrame, table: str) -> DataFrame:
    """Set the PII tag in the column metadata so it is also persisted in the data files."""
    for name in PII_COLUMNS.get(table, ()):
        df = df.withMetadata(name, {PII_TAG: "TRUE"})
    return df
