"""Tukey's fences: values more than 1.5 interquartile ranges (IQR) below Q1 or above Q3 are outliers."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, percentile_approx

from cupel.operators.frames import create_small_dataframe
from cupel.operators.quantiles import SKETCH_ACCURACY, Distribution
from cupel.scratch import checkpoint_to_parquet

QUARTILES = (Decimal("0.25"), Decimal("0.75"))
IQR_MULTIPLIER = Decimal("1.5")


class Fences(NamedTuple):
    """Inclusive lower and upper bounds for non-outlier values."""

    low: Decimal
    high: Decimal

    @classmethod
    def around(
        cls, q1: Decimal, q3: Decimal, iqr_multiplier: Decimal = IQR_MULTIPLIER
    ) -> "Fences":
        return cls(q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1))


def compute_exact_fences(
    df: DataFrame, column: str, iqr_multiplier: Decimal = IQR_MULTIPLIER
) -> Fences | None:
    """Compute fences from exact, interpolated quartiles, or return None if there are no values."""
    distribution = Distribution(df, column)
    return (
        Fences.around(*distribution.quantiles(QUARTILES), iqr_multiplier)
        if distribution.count
        else None
    )


def compute_approx_fences(df: DataFrame, column: str) -> DataFrame:
    """Compute fences from a single-pass quantile sketch, with an exact count of rows outside them.

    Return one row, or an empty DataFrame if the column has no non-null values.
    """
    value = col(column)
    approx_quartiles = percentile_approx(
        value, [float(probability) for probability in QUARTILES], SKETCH_ACCURACY
    )
    q1, q3 = df.agg(approx_quartiles).first()[0] or (0, 0)
    fences = Fences.around(q1, q3)
    data_type = df.schema[column].dataType
    return df.agg(
        count(value).alias("value_count"),
        lit(q1).cast(data_type).alias("q1"),
        lit(q3).cast(data_type).alias("q3"),
        lit(float(fences.low)).alias("low_fence"),
        lit(float(fences.high)).alias("high_fence"),
        count_if(~value.between(*fences)).alias("outlier_count"),
    ).filter(col("value_count") > 0)


def compute_iterative_fences(df: DataFrame, column: str) -> DataFrame:
    """Remove outliers and recompute fences until no outliers remain. Return one row per iteration.

    This detects outliers masked by more extreme ones. Only the tails of the sorted values are
    removed, so the remainder is a contiguous range of ranks. Value counts are computed once,
    and each iteration only looks up ranks in those counts.
    """
    value_counts_df = checkpoint_to_parquet(df.groupBy(column).count(), "value-counts")
    distribution = Distribution(value_counts_df, column, weight="count")
    remaining_ranks = range(distribution.count)
    history = []
    while remaining_ranks:
        fences = Fences.around(*distribution.quantiles(QUARTILES, remaining_ranks))
        inlier_ranks = distribution.ranks_between(*fences)
        retained_ranks = range(
            max(remaining_ranks.start, inlier_ranks.start),
            min(remaining_ranks.stop, inlier_ranks.stop),
        )
        removed_count = len(remaining_ranks) - len(retained_ranks)
        history.append(
            (len(history) + 1, len(remaining_ranks), *map(float, fences), removed_count)
        )
        if not removed_count:
            break
        remaining_ranks = retained_ranks
    return create_small_dataframe(
        df.sparkSession,
        history,
        "round_no int, rows_in bigint, low_fence double, high_fence double, rows_removed bigint",
    )
