"""Governance reports built from the catalog views in an extract folder."""

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics.anomalies import detect_anomalies
from cupel.governance import coverage, inventory
from cupel.models.layers import build_extract_layers
from cupel.sources.extract import read_table


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List bronze, silver and gold tables with their row count, size and last modified time."""
    return inventory.table_inventory(read_table(spark, folder, "table_catalog"))


def metric_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the quality metrics bound to existing layer tables, with schedule and status."""
    return inventory.build_metric_inventory(
        read_table(spark, folder, "metric_bindings"),
        read_table(spark, folder, "table_catalog"),
    )


def governance_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary counts of tagged tables, PII columns, metrics and anomalies."""
    return coverage.governance_overview(
        read_table(spark, folder, "tag_references"),
        read_table(spark, folder, "table_catalog"),
        read_table(spark, folder, "metric_bindings"),
        detect_anomalies(build_extract_layers(spark, folder)),
    )


def tag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of the four required tags are present or missing on each layer table."""
    return coverage.compute_tag_coverage(
        read_table(spark, folder, "table_catalog"),
        read_table(spark, folder, "tag_references"),
    )


def tag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count tag assignments by tag, classification, layer, quality tier and domain."""
    return coverage.compute_tag_distribution(
        read_table(spark, folder, "tag_references")
    )


def pii_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the PII-tagged columns, with counts per layer."""
    return coverage.build_pii_inventory(read_table(spark, folder, "tag_references"))


def pii_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each PII column name is tagged in bronze, silver and gold."""
    return coverage.trace_pii_propagation(read_table(spark, folder, "tag_references"))
