"""Utilities for creating, sizing and combining DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, row_number, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COPIES_PER_TASK = 100_000


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few configuration or status rows.

    Using Arrow gives Spark exact size statistics and avoids starting a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source tables from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    parts = list(dfs)
    if len(parts) <= 1:
        (df,) = parts
        return df
    # Spark re-analyses the whole plan at every union, so a balanced tree is cheaper than a chain.
    left = union_all(parts[: len(parts) // 2])
    right = union_all(parts[len(parts) // 2 :])
    return left.unionByName(right, allowMissingColumns=True)


def cross_join_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned_df = union_all(aggregates)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows by `order_by`, ranked from 1 in a leading `rank_col` column.

    Each task keeps only its local top rows, so the window processes at most `limit` rows.
    """
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def repeat_rows(
    df: DataFrame, count_col: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    A row's copies are first distributed in batches, so no single task has to emit all of them.
    """
    num_copies = col(count_col)
    batches = df.where(num_copies > 0).withColumn(
        "_lot", explode(sequence(lit(0), num_copies - 1, lit(per_task)))
    )
    batch_size = least(num_copies - col("_lot"), lit(per_task))
    # Without an explicit partition count, AQE would coalesce the small batch rows into one task.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        batches.repartition(partitions, *batches.columns)
        .withColumn("_copy", explode(sequence(lit(1), batch_size)))
        .drop(count_col, "_lot", "_copy")
    )
