"""Inventories of layer tables and the data quality metrics that monitor them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, lit

from cupel.functions.numbers import coalesce_zero, rounded_ratio
from cupel.operators.frames import union_all
from cupel.sources.warehouse import LAYER_BY_TABLE, LAYERS

BASE_TABLE = "BASE TABLE"
LAYER_SCHEMAS = tuple(layer.upper() for layer in LAYERS)


def build_table_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the catalog view of stored layer tables from their file metadata."""

    def describe_table(name, df):
        file_stats = df.groupBy(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        ).count()
        last_modified = F.max("file_modification_time").cast("timestamp_ntz")
        return file_stats.agg(
            lit(LAYER_BY_TABLE[name].upper()).alias("table_schema"),
            lit(name.upper()).alias("table_name"),
            lit(BASE_TABLE).alias("table_type"),
            F.sum("count").alias("row_count"),
            F.sum("file_size").alias("bytes"),
            convert_timezone(None, lit("UTC"), last_modified).alias("last_altered"),
        )

    return union_all(describe_table(name, df) for name, df in tables.items())


def table_inventory(catalog: DataFrame) -> DataFrame:
    """List layer tables, excluding views, with row count, size in MiB and last modified time."""
    size_mb = rounded_ratio(col("bytes").cast("decimal(20,0)"), lit(1024**2))
    in_layer = (col("table_type") == BASE_TABLE) & col("table_schema").isin(
        *LAYER_SCHEMAS
    )
    return catalog.filter(in_layer).select(
        "table_schema",
        "table_name",
        coalesce_zero("row_count").alias("row_count"),
        coalesce_zero(size_mb).alias("size_mb"),
        "last_altered",
    )


def build_metric_inventory(bindings: DataFrame, catalog: DataFrame) -> DataFrame:
    """List the metric bindings for existing layer tables, including suspended bindings."""
    metrics = bindings.select(
        "table_schema",
        col("ref_entity_name").alias("table_name"),
        "metric_name",
        col("ref_arguments").alias("argument_names"),
        "schedule",
        "schedule_status",
    )
    return metrics.join(
        table_inventory(catalog), ["table_schema", "table_name"], "left_semi"
    )
