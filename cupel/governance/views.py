"""Expose stored layer tables as SQL views, such as `bronze.orders` and `gold.fact_sales`."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lower

from cupel.folders import escape_glob_path
from cupel.functions.text import sql_text
from cupel.governance import dictionary, tags
from cupel.sources import schemas
from cupel.sources.warehouse import LAYER_BY_TABLE, LAYERS, Warehouse


def register_views(warehouse: Warehouse) -> list[str]:
    """Register a session catalog view for each stored layer table and return the view names.

    Each view is pinned to the table version that was current at registration, so SQL users see
    refreshed data only after this is called again. Required tags found in the tag table become
    view properties, and stored descriptions become comments.
    """
    spark = warehouse.spark
    tags_by_view = _get_required_tags_by_view(warehouse)
    for layer in LAYERS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    views = {
        f"{LAYER_BY_TABLE[name]}.{name}": folder
        for name, folder in warehouse.locations().items()
    }
    for view, folder in views.items():
        properties = [
            f"{sql_text(name)} = {sql_text(value)}"
            for name, value in tags_by_view[view]
        ]
        clauses = f"TBLPROPERTIES ({', '.join(properties)})" if properties else ""
        if comment := dictionary.get_table_description(
            spark.read.parquet(escape_glob_path(folder))
        ):
            clauses = f"COMMENT {sql_text(comment)} {clauses}"
        path = escape_glob_path(folder).replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} {clauses} AS SELECT * FROM parquet.`{path}`"
        )
    return list(views)


def _get_required_tags_by_view(
    warehouse: Warehouse,
) -> dict[str, list[tuple[str, str]]]:
    """Return one value per required tag set on each view. Collects at most four rows per table."""
    tags_by_view = {f"{layer}.{name}": [] for name, layer in LAYER_BY_TABLE.items()}
    view_col = lower(concat_ws(".", "object_schema", "object_name"))
    tag_values = (
        tags.filter_warehouse_tags(
            warehouse.tags.read_or_empty(schemas.TAG_REFERENCES_SCHEMA), tags.TABLE
        )
        .filter(
            view_col.isin(*tags_by_view) & col("tag_name").isin(*tags.REQUIRED_TAGS)
        )
        .groupBy(view_col, "tag_name")
        .agg(F.min("tag_value"))
    )
    for view_name, tag_name, value in tag_values.collect():
        tags_by_view[view_name].append((tag_name, value))
    return tags_by_view
