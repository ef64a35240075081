"""Declarative column tests for models, with failure counts and violation details."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, isnull, lit, when

from cupel.functions.rules import all_not_null
from cupel.models.layers import JOINED_MODELS, MODEL_KEYS
from cupel.operators.frames import union_all
from cupel.operators.skew import (
    inherit_key_distribution,
    skew_aware_lookup,
    value_counts,
)
from cupel.quality import measures
from cupel.quality.measures import Measure, Tables
from cupel.scratch import checkpoint_to_parquet
from cupel.session import map_concurrently


@dataclass(frozen=True)
class NotNull:
    """Counts one failure per row where the column is null."""

    name: ClassVar[str] = "not_null"
    model: str
    column: str

    def failures(self) -> Measure:
        return measures.null_count(self.model, self.column)


@dataclass(frozen=True)
class Unique:
    """Counts one failure per duplicated non-null value."""

    name: ClassVar[str] = "unique"
    model: str
    column: str

    def failures(self) -> Measure:
        return measures.duplicated_value_count(self.model, self.column)


@dataclass(frozen=True)
class AcceptedValues:
    """Counts one failure per distinct non-null value not in `allowed`."""

    name: ClassVar[str] = "accepted_values"
    model: str
    column: str
    allowed: Sequence[str]

    def failures(self) -> Measure:
        return measures.invalid_value_count(self.model, self.column, self.allowed)


@dataclass(frozen=True)
class Relationship:
    """Counts one failure per row whose non-null foreign key has no match in the parent model."""

    name: ClassVar[str] = "relationships"
    model: str
    column: str
    parent: str

    def failures(self) -> Measure:
        return measures.orphan_count(
            self.model, self.column, self.parent, MODEL_KEYS[self.parent]
        )


ColumnTest = NotNull | Unique | AcceptedValues | Relationship

_TEST_TYPES = {test_type.name: test_type for test_type in get_args(ColumnTest)}


def from_settings(test: str, **settings) -> ColumnTest:
    """Create a test from a config entry, given the test type's name and its fields."""
    return _TEST_TYPES[test](**settings)


def materialize_tested_columns(
    spark: SparkSession, models: Tables, tests: Sequence[ColumnTest]
) -> Tables:
    """Select the tested columns of unmaterialized models, checkpointing joined models to Parquet."""
    columns_by_model = defaultdict(set)
    for test in tests:
        columns_by_model[test.model].add(test.column)
        if isinstance(test, Relationship):
            columns_by_model[test.parent].add(MODEL_KEYS[test.parent])

    def select_tested_columns(model):
        df = models[model].select(*sorted(columns_by_model[model]))
        return (
            checkpoint_to_parquet(df, "tested-columns")
            if model in JOINED_MODELS
            else df
        )

    return map_concurrently(spark, columns_by_model, select_tested_columns)


def run_tests(models: Tables, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return one row per test with its `failures` count. All tests run, even if some fail."""
    labeled_measures = [
        (test.model, test.column, test.name, test.failures()) for test in tests
    ]
    results_df = measures.evaluate_measures(
        models, labeled_measures, "model string, column_name string, test string"
    )
    return results_df.withColumnRenamed("value", "failures")


def unique_violations(models: Tables, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return the values that fail a `Unique` test, with their row counts."""

    def find_violations(test):
        counts_df = value_counts(models[test.model], test.column).toDF(
            "value", "occurrences"
        )
        duplicates_df = counts_df.filter(col("occurrences") > 1)
        return duplicates_df.select(
            *_label_columns(test), col("value").cast("string"), "occurrences"
        )

    return union_all(
        find_violations(test) for test in tests if isinstance(test, Unique)
    )


def find_accepted_values_violations(
    models: Tables, tests: Sequence[ColumnTest]
) -> DataFrame:
    """Return the values that fail an `AcceptedValues` test, with their row counts."""
    return union_all(
        _values(models, test, ~col("value").isin(*test.allowed))
        for test in tests
        if isinstance(test, AcceptedValues)
    )


def find_not_null_violations(models: Tables, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return the record ID for each null that fails a `NotNull` test, scanning each model once."""
    required_columns = defaultdict(list)
    for test in tests:
        if isinstance(test, NotNull):
            required_columns[test.model].append(test.column)

    def find_violations(model, columns):
        null_columns = array(*(when(col(name).isNull(), name) for name in columns))
        invalid_df = models[model].filter(~all_not_null(*columns))
        return invalid_df.select(
            lit(model).alias("model"),
            explode(array_compact(null_columns)).alias("column_name"),
            col(MODEL_KEYS[model]).alias("record_id"),
        )

    return union_all(
        find_violations(model, columns) for model, columns in required_columns.items()
    )


def relationship_violations(models: Tables, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return the record ID and unmatched foreign key of rows that fail a `Relationship` test."""

    def find_violations(test):
        child_df = models[test.model]
        join_key = test.column
        ids_df = child_df.select(
            col(MODEL_KEYS[test.model]).alias("record_id"), join_key
        )
        child_keys_df = inherit_key_distribution(
            child_df, ids_df.dropna(subset=join_key)
        )
        counts_df = value_counts(models[test.parent], MODEL_KEYS[test.parent]).toDF(
            join_key, "count"
        )
        parent_keys_df = counts_df.select(join_key, lit(True).alias("_known"))
        # Avoid an anti join: Spark would push it below the shuffle that sizes its tasks.
        orphans_df = skew_aware_lookup(
            child_keys_df, join_key, parent_keys_df, sized=True
        ).filter(isnull("_known"))
        return orphans_df.select(
            *_label_columns(test), "record_id", col(join_key).alias("missing_key")
        )

    return union_all(
        find_violations(test) for test in tests if isinstance(test, Relationship)
    )


def _values(models: Tables, test: ColumnTest, condition: Column) -> DataFrame:
    counts_df = (
        measures.ValueCountsView(test.model, test.column).read(models).filter(condition)
    )
    return counts_df.select(
        *_label_columns(test), col("value").cast("string"), "occurrences"
    )


def _label_columns(test: ColumnTest) -> list[Column]:
    return [lit(test.model).alias("model"), lit(test.column).alias("column_name")]
