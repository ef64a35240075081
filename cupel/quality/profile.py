"""Column profiling: row, null and distinct counts. Null is counted as a distinct value."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    regexp_replace,
    shiftright,
    stack,
    struct,
    unix_date,
    xxhash64,
)

from cupel.functions.numbers import to_cents, coalesce_zero, percent
from cupel.operators.frames import create_small_dataframe, union_all
from cupel.quality.measures import Tables

WHOLE_TABLE = "*"

# 2**14 HLL registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14

# Decimal types that `to_cents` converts without loss of precision.
_AMOUNT_TYPES = {f"decimal({precision},2)" for precision in range(2, 16)}


def compute_exact_statistics(tables: Tables) -> DataFrame:
    """Return one row per column with its exact `row_count`, `null_count` and `distinct_count`.

    Columns of the same type share one shuffle of narrow (column, value, count) rows, so each
    column is scanned once and each task shuffles each distinct value only once. Integers, dates
    and amounts are encoded as bigints and packed into bitmaps of 64 consecutive values per row.
    """
    column_metadata = []
    stacked_by_type = defaultdict(list)
    for table_name, df in tables.items():
        stack_args_by_type = defaultdict(list)
        for column, dtype in df.dtypes:
            encoded = _encode_as_bigint(f"`{column}`", dtype)
            stack_type, value = (
                (dtype, col(f"`{column}`")) if encoded is None else ("bigint", encoded)
            )
            stack_args_by_type[stack_type] += [lit(len(column_metadata)), value]
            column_metadata.append(
                (len(column_metadata), table_name.upper(), column.upper())
            )
        for dtype, stack_args in stack_args_by_type.items():
            stacked = stack(lit(len(stack_args) // 2), *stack_args).alias(
                "column_no", "value"
            )
            stacked_by_type[dtype].append(df.select(stacked))

    partial_counts_df = union_all(
        _compute_partial_counts(union_all(dfs), dtype)
        for dtype, dfs in stacked_by_type.items()
    )
    stats_df = partial_counts_df.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.sum("nulls").alias("null_count"),
        F.sum("distincts").alias("distinct_count"),
    )
    schema = "column_no int, table_name string, column_name string"
    columns_df = create_small_dataframe(stats_df.sparkSession, column_metadata, schema)
    return (
        columns_df.join(broadcast(stats_df), "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )


def compute_approximate_statistics(tables: Tables) -> DataFrame:
    """Return exact row and null counts and an `approx_distinct` estimate for each column.

    Unlike `compute_exact_statistics`, this shuffles HyperLogLog sketches instead of values.
    """

    def build_column_stats(column):
        # Hashing makes any value a valid sketch input, including nulls and empty strings.
        sketch = hll_sketch_agg(xxhash64(column), SKETCH_BITS)
        return struct(
            lit(column.upper()).alias("column_name"),
            count_if(isnull(column)).alias("null_count"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    stats_df = union_all(
        df.agg(
            lit(table_name.upper()).alias("table_name"),
            F.count("*").alias("row_count"),
            array(*map(build_column_stats, df.columns)).alias("columns"),
        )
        for table_name, df in tables.items()
    )
    return stats_df.select("*", inline("columns")).select(
        "table_name", "column_name", "row_count", "null_count", "approx_distinct"
    )


def profile_tables(tables: Tables) -> DataFrame:
    """Return exact statistics in the profile log's long format, with metric values as strings."""
    stats_df = compute_exact_statistics(tables)
    null_pct = coalesce_zero(percent(col("null_count"), col("row_count"))).cast(
        "string"
    )

    def build_entry(column_name, metric, value):
        return struct(
            column_name.alias("column_name"),
            lit(metric).alias("metric"),
            value.cast("string").alias("metric_value"),
        )

    column = col("column_name")
    entries = array(
        build_entry(lit(WHOLE_TABLE), "ROW_COUNT", col("row_count")),
        build_entry(column, "NULL_COUNT", col("null_count")),
        build_entry(column, "NULL_PCT", regexp_replace(null_pct, "0$", "")),
        build_entry(column, "DISTINCT_COUNT", col("distinct_count")),
    )
    return stats_df.select("table_name", inline(entries)).distinct()


def _encode_as_bigint(column: str, dtype: str) -> Column | None:
    """Encode the column losslessly as a bigint, or return None if its type is unsupported."""
    if dtype in _AMOUNT_TYPES:
        return to_cents(column)
    if dtype == "date":
        return unix_date(column).cast("bigint")
    return col(column).cast("bigint") if dtype in ("int", "bigint") else None


def _compute_partial_counts(stacked_df: DataFrame, dtype: str) -> DataFrame:
    """Return partial `count`, `nulls` and `distincts` aggregates to be summed by `column_no`."""
    count = F.count("*").alias("count")
    if dtype == "bigint":
        buckets = stacked_df.groupBy("column_no", shiftright("value", 6).alias("value"))
        bitmap_count = expr("bit_count(bit_or(shiftleft(1L, CAST(value & 63 AS INT))))")
        counts_df = buckets.agg(
            count, coalesce(bitmap_count, lit(1)).alias("distincts")
        )
    else:
        counts_df = stacked_df.groupBy("column_no", "value").agg(
            count, lit(1).alias("distincts")
        )
    nulls_expr = "if(value IS NULL, count, 0) AS nulls"
    return counts_df.selectExpr("column_no", "count", nulls_expr, "distincts")
