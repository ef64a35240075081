"""Tag coverage reports for the warehouse. Names and values are matched exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cupel.governance import tags
from cupel.governance.inventory import (
    LAYER_SCHEMAS,
    build_metric_inventory,
    table_inventory,
)
from cupel.operators.frames import cross_join_aggregates

MISSING = "MISSING"

# Breakdown name -> (table tag whose values are counted, whether to group by schema).
BREAKDOWNS = {
    "classification": (tags.CLASSIFICATION_TAG, False),
    "layer": (tags.LAYER_TAG, False),
    "quality_tier": (tags.QUALITY_TAG, True),
    "domain": (tags.DOMAIN_TAG, True),
}


def compute_tag_coverage(catalog: DataFrame, tag_references: DataFrame) -> DataFrame:
    """Return one row per layer table and required tag, with its minimum value or MISSING."""
    join_keys = ["table_schema", "table_name", "tag_name"]
    required_tags = table_inventory(catalog).select(
        "table_schema",
        "table_name",
        explode(lit(list(tags.REQUIRED_TAGS))).alias("tag_name"),
    )
    tag_values = (
        tags.filter_warehouse_tags(tag_references, tags.TABLE)
        .groupBy("object_schema", "object_name", "tag_name")
        .agg(F.min("tag_value"))
        .toDF(*join_keys, "tag_value")
    )
    return (
        required_tags.join(tag_values, join_keys, "left")
        .fillna({"tag_value": MISSING})
        .withColumn("present", (col("tag_value") != MISSING).cast("int"))
    )


def compute_tag_distribution(tag_references: DataFrame) -> DataFrame:
    """Count assignments per tag and tables per value of each required tag, in long format."""
    name = col("tag_name")
    value = col("tag_value")
    null_schema = lit(None).cast("string")

    def build_group_key(breakdown, schema, label):
        return struct(
            lit(breakdown).alias("breakdown"),
            schema.alias("object_schema"),
            label.alias("label"),
        )

    breakdown_keys = [
        when(
            (col("domain") == tags.TABLE) & (name == tag),
            build_group_key(
                breakdown, col("object_schema") if by_schema else null_schema, value
            ),
        )
        for breakdown, (tag, by_schema) in BREAKDOWNS.items()
    ]
    keys = array_compact(
        array(build_group_key("tag", null_schema, name), *breakdown_keys)
    )
    return (
        tags.filter_warehouse_tags(tag_references)
        .select(inline(keys))
        .groupBy("breakdown", "object_schema", "label")
        .agg(count("*").alias("assignments"))
    )


def build_pii_inventory(tag_references: DataFrame) -> DataFrame:
    """List the PII-tagged columns, each with the PII column count for its schema."""
    pii_columns = _select_pii_columns(tag_references)
    pii_counts = pii_columns.groupBy("object_schema").agg(
        count("*").alias("schema_pii_columns")
    )
    return pii_columns.join(pii_counts, "object_schema")


def trace_pii_propagation(tag_references: DataFrame) -> DataFrame:
    """Report the layers in which each PII column name is tagged."""
    schema = col("object_schema")
    pii_columns = _select_pii_columns(tag_references).dropna(subset="column_name")
    layer_flags = [
        when(bool_or(schema == layer), "Tagged").otherwise("-").alias(layer.lower())
        for layer in LAYER_SCHEMAS
    ]
    return (
        pii_columns.filter(schema.isin(*LAYER_SCHEMAS))
        .groupBy("column_name")
        .agg(*layer_flags)
    )


def governance_overview(
    tag_references: DataFrame,
    catalog: DataFrame,
    bindings: DataFrame,
    anomalies: DataFrame,
) -> DataFrame:
    """Return a single row of governance summary metrics.

    Tags on dropped tables are included, so `tagged_tables` can exceed `total_tables`.
    """
    table_tags = tags.filter_warehouse_tags(tag_references, tags.TABLE)
    return cross_join_aggregates(
        table_tags.agg(count_distinct("object_name").alias("tagged_tables")),
        table_inventory(catalog).agg(count("*").alias("total_tables")),
        _select_pii_columns(tag_references).agg(count("*").alias("pii_columns")),
        build_metric_inventory(bindings, catalog).agg(
            count("*").alias("metric_bindings"),
            count_if(col("schedule_status") == "STARTED").alias("started_bindings"),
        ),
        anomalies.agg(count("*").alias("anomalies")),
    )


def _select_pii_columns(tag_references: DataFrame) -> DataFrame:
    is_pii = (col("tag_name") == tags.PII_TAG) & (col("tag_value") == "TRUE")
    pii_tags = tags.filter_warehouse_tags(tag_references, tags.COLUMN).filter(is_pii)
    return pii_tags.select("object_schema", "object_name", "column_name")
