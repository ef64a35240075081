"""Propagate order inserts, updates and deletes to the stored silver and gold tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from cupel.functions.numbers import coalesce_zero
from cupel.models.layers import Layers
from cupel.operators.frames import union_all
from cupel.operators.skew import get_common_bucket_count
from cupel.plans import steps
from cupel.plans.merge import get_change_label
from cupel.quality.measures import Tables
from cupel.run import Run, compute_rows_digest
from cupel.session import map_concurrently
from cupel.sources.warehouse import DERIVED_TABLES, GOLD_MODELS, RFM_SCORES, Warehouse

ORDER_DEPENDENT_TABLES = ("stg_orders", "stg_payments", *GOLD_MODELS, RFM_SCORES)

_AUDIT_TIMESTAMP_COLUMNS = ("_loaded_at", "scored_at")


def restate(
    warehouse: Warehouse,
    bronze: Tables,
    old_orders: DataFrame,
    new_orders: DataFrame,
    as_of: date,
) -> DataFrame:
    """Rebuild the order-dependent tables from a new orders snapshot, without running gates.

    `bronze` supplies the other feeds. Missing tables are first built from `old_orders`. Dependent
    tables are fully overwritten, because a single order can change every customer's score.
    Returns the before, after, removed and added row counts per table. An interrupted job resumes,
    and repeating the latest restatement only returns its stored report.
    """
    report = warehouse.report("restatement")
    old_digest, new_digest = (
        compute_rows_digest({"orders": df}) for df in (old_orders, new_orders)
    )
    change_label = get_change_label(report, old_digest, f"{new_digest}-on-{as_of}")
    if not report.has(change_label):
        missing_tables = [
            name for name in DERIVED_TABLES if not warehouse.derived(name).labels()
        ]
        _build_tables(
            warehouse,
            {**bronze, "orders": old_orders},
            Run.for_state(as_of, old_digest),
            missing_tables,
        )
        run = Run.for_state(as_of, change_label)
        _build_tables(
            warehouse, {**bronze, "orders": new_orders}, run, ORDER_DEPENDENT_TABLES
        )
        change_counts = map_concurrently(
            warehouse.spark,
            ORDER_DEPENDENT_TABLES,
            lambda name: _compare_versions(warehouse, name, run.label),
        )
        report.replace(union_all(change_counts.values()), change_label)
    return report.read(change_label)


def count_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row with `rows_before`, `rows_removed`, `rows_added` and `rows_after`.

    Counts include duplicates, and an updated row counts as both removed and added. Audit
    timestamps and double columns (unrounded averages) are excluded from the comparison. Only a
    128-bit hash per row is shuffled, regardless of table width, and no rows are shuffled if both
    inputs have the same bucketing.
    """
    compared_columns = [
        name
        for name, dtype in new_df.dtypes
        if dtype != "double" and name not in _AUDIT_TIMESTAMP_COLUMNS
    ]
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in compared_columns)
    bucket_key = (
        ["order_id"] if get_common_bucket_count("order_id", old_df, new_df) else []
    )
    key_exprs = (
        *bucket_key,
        f"xxhash64(0, {hash_args}) AS high",
        f"xxhash64(1, {hash_args}) AS low",
    )
    hashes_df = old_df.selectExpr(*key_exprs, "true AS old").union(
        new_df.selectExpr(*key_exprs, "false")
    )
    old_count, new_count = col("was"), col("now")
    count_exprs = {
        "rows_before": old_count,
        "rows_removed": greatest(old_count - new_count, lit(0)),
        "rows_added": greatest(new_count - old_count, lit(0)),
        "rows_after": new_count,
    }
    return (
        hashes_df.groupBy(*bucket_key, "high", "low")
        .agg(count_if("old").alias("was"), count_if(~col("old")).alias("now"))
        .agg(
            *(
                coalesce_zero(F.sum(expr)).alias(name)
                for name, expr in count_exprs.items()
            )
        )
    )


def _build_tables(
    warehouse: Warehouse, bronze: Tables, run: Run, table_names: Collection[str]
) -> None:
    """Build the named tables, reusing the other derived tables and recording their versions."""
    if not table_names:
        return
    reused_tables = [name for name in DERIVED_TABLES if name not in table_names]
    reused_versions = {
        name: warehouse.derived(name).labels()[-1] for name in reused_tables
    }
    warehouse.reused_versions.add(run.label, reused_versions)
    layers = Layers.over({**bronze, **warehouse.read_all(reused_tables)}, run.as_of)
    steps.build_models(warehouse, layers, run, table_names)
    if RFM_SCORES in table_names:
        steps.score_customers(warehouse, layers["dim_customers"], run)


def _compare_versions(warehouse: Warehouse, name: str, label: str) -> DataFrame:
    table = warehouse.derived(name)
    labels = table.labels()
    changes_df = count_changes(
        table.read(labels[labels.index(label) - 1]), table.read(label)
    )
    return changes_df.select(
        lit("rfm_scores" if name == RFM_SCORES else name).alias("model"), "*"
    )
