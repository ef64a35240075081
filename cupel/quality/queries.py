"""Data quality checks on an extract folder. Models are built on demand, ignoring quality gates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.models.layers import build_extract_layers
from cupel.quality import column_tests, expectations, profile
from cupel.quality.column_tests import ColumnTest
from cupel.quality.suites import GOLD_TESTS, SILVER_TESTS
from cupel.sources.extract import read_bronze


def check_expectations(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each named expectation has zero violations in the bronze layer."""
    return expectations.check_expectations(read_bronze(spark, folder))


def silver_column_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure count for each silver column test."""
    return _run_suite(spark, folder, SILVER_TESTS)


def gold_column_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure count for each gold column test."""
    return _run_suite(spark, folder, GOLD_TESTS)


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate IDs and emails in the silver layer."""
    return column_tests.unique_violations(
        build_extract_layers(spark, folder), SILVER_TESTS
    )


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver rows with a null in a required column."""
    return column_tests.find_not_null_violations(
        build_extract_layers(spark, folder), SILVER_TESTS
    )


def accepted_values_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver segments and statuses that are not among the accepted values."""
    source_column_tests = [
        test for test in SILVER_TESTS if test.column in ("segment", "status")
    ]
    return column_tests.find_accepted_values_violations(
        build_extract_layers(spark, folder), source_column_tests
    )


def relationship_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver rows that reference a customer, order or product missing from silver."""
    return column_tests.relationship_violations(
        build_extract_layers(spark, folder), SILVER_TESTS
    )


def approx_profile_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a low-cost bronze profile with exact null counts and approximate distinct counts."""
    return profile.compute_approximate_statistics(read_bronze(spark, folder))


def _run_suite(
    spark: SparkSession, folder: str, tests: Sequence[ColumnTest]
) -> DataFrame:
    models = column_tests.materialize_tested_columns(
        spark, build_extract_layers(spark, folder), tests
    )
    return column_tests.run_tests(models, tests)
