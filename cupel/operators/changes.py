"""Change data capture between two table snapshots, treated as multisets of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cupel.functions.rules import coalesce_false
from cupel.operators.frames import repeat_rows
from cupel.operators.skew import skew_aware_lookup
from cupel.scratch import checkpoint_to_parquet

INSERT = "INSERT"
DELETE = "DELETE"


def compute_net_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the deletes and inserts that transform `before` into `after`.

    Rows are compared on all columns with null-safe equality, and each added or removed duplicate
    is a separate change. `action` is INSERT or DELETE, and `is_update` flags non-null keys that
    have both. The snapshots are compared in a single shuffle, in which unchanged rows cancel out.
    """
    columns = after.columns
    row_deltas = after.withColumn("_gain", lit(1)).unionByName(
        before.withColumn("_gain", lit(-1))
    )
    delta = col("_gain")
    net_deltas = checkpoint_to_parquet(
        row_deltas.groupBy(*columns)
        .agg(F.sum(delta).alias("_gain"))
        .filter(delta != 0),
        "changes",
    )
    update_flags = net_deltas.groupBy(key).agg(
        ((F.min(delta) < 0) & (F.max(delta) > 0)).alias("is_update")
    )
    changes = skew_aware_lookup(net_deltas, key, update_flags).select(
        *columns,
        when(delta > 0, INSERT).otherwise(DELETE).alias("action"),
        coalesce_false(col("is_update")).alias("is_update"),
        F.abs(delta).alias("_copies"),
    )
    return repeat_rows(changes, "_copies")


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` to `df`. Each DELETE removes one matching row and each INSERT adds one."""
    delta = when(col("action") == INSERT, 1).otherwise(-1)
    row_deltas = df.withColumn("_gain", lit(1)).unionByName(
        changes.select(*df.columns, delta.alias("_gain"))
    )
    row_counts = row_deltas.groupBy(*df.columns).agg(F.sum("_gain").alias("_copies"))
    return repeat_rows(row_counts, "_copies")
