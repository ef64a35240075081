"""Readers for extracts: folders with one `<table>.parquet` per bronze table and catalog view."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cupel.folders import escape_glob_path
from cupel.sources import schemas
from cupel.sources.feeds import FEEDS, ORDERS

# The default business date of an extract.
EXTRACT_DATE = date(2024, 6, 30)

# Table name -> (file name without extension, schema).
_FILES = {
    **{name: (f"bronze_{name}", feed.schema) for name, feed in FEEDS.items()},
    "orders_prior": ("bronze_orders_prior", ORDERS.schema),
    "landing_records": ("landing_records", schemas.LANDING_RECORDS_SCHEMA),
    "metric_results": ("metric_results", schemas.METRIC_RESULTS_SCHEMA),
    "metric_bindings": ("metric_bindings", schemas.METRIC_BINDINGS_SCHEMA),
    "table_catalog": ("table_catalog", schemas.TABLE_CATALOG_SCHEMA),
    "tag_references": ("tag_references", schemas.TAG_REFERENCES_SCHEMA),
}


def read_table(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    """Read an extract table with its fixed schema. For bronze tables, `name` is the feed name."""
    file_name, schema = _FILES[name]
    return spark.read.schema(schema).parquet(
        escape_glob_path(f"{extract_dir}/{file_name}.parquet")
    )


def read_bronze(spark: SparkSession, extract_dir: str) -> dict[str, DataFrame]:
    """Read the extract's six bronze tables, keyed by feed name."""
    return {name: read_table(spark, extract_dir, name) for name in FEEDS}
