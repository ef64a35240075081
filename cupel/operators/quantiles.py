"""Exact order statistics for columns of any size.

Spark's exact percentile functions collect every distinct value in one task. This module instead
builds a coarse histogram in one pass, then splits only the bins containing a requested rank until
each holds a single distinct value. Typical amounts need two passes. Each pass aggregates map-side
before the shuffle, and the number of bins it returns is bounded by the column type regardless of
row count. Skew needs no special handling: a dominant value is a bin that needs no splitting.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log1p, signum, when

Number = int | Decimal

# Number of bins in the initial histogram per natural-log unit (a factor of e in magnitude).
BINS_PER_LOG_UNIT = 128

# Number of sub-bins that a refinement pass splits a bin into.
SUB_BINS_PER_SPLIT = 8192

# Accuracy for `percentile_approx` when an estimate suffices. Rank error is at most rows / accuracy.
SKETCH_ACCURACY = 10_000


class Bin(NamedTuple):
    """A histogram bin: its minimum and maximum observed values and its row count."""

    low: Number
    high: Number
    rows: int


class Distribution:
    """Rank and quantile lookups over the non-null values of an integer or decimal column.

    The DataFrame is scanned once per pass, so it should be a stored table or a projection of one.
    `weight` names an optional column of frequency weights.
    """

    def __init__(self, df: DataFrame, column: str, weight: str | None = None):
        self._values = df.filter(col(column).isNotNull()).select(
            col(column).alias("value"),
            (col(weight) if weight else lit(1)).alias("weight"),
        )
        double_value = col("value").cast("double")
        signed_log = signum(double_value) * log1p(F.abs(double_value))
        self._bins = _compute_histogram(
            self._values, floor(signed_log * BINS_PER_LOG_UNIT)
        )
        self.count = sum(bin_.rows for bin_ in self._bins)

    def values_at(self, ranks: Sequence[int]) -> list[Number]:
        """Return the values at the given zero-based ascending ranks."""
        if not all(0 <= rank < self.count for rank in ranks):
            raise IndexError(
                f"ranks {list(ranks)} don't all lie within {self.count} values"
            )
        self._resolve(lambda: self._bins_at(ranks))
        return [bin_.low for bin_ in self._bins_at(ranks)]

    def quantiles(
        self, probabilities: Sequence[Decimal], ranks: range | None = None
    ) -> list[Decimal]:
        """Return linearly interpolated quantiles of all values, or of those within `ranks`."""
        ranks = range(self.count) if ranks is None else ranks
        positions = [
            ranks.start + probability * (len(ranks) - 1)
            for probability in probabilities
        ]
        bounding_ranks = [
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        ]
        values = self.values_at(bounding_ranks)
        return [
            lower + (position % 1) * (upper - lower)
            for position, lower, upper in zip(positions, values[::2], values[1::2])
        ]

    def ranks_between(self, low: Number, high: Number) -> range:
        """Return the ranks of the values between `low` and `high`, inclusive."""
        self._resolve(
            lambda: [
                bin_
                for bin_ in self._bins
                if bin_.low < low <= bin_.high or bin_.low <= high < bin_.high
            ]
        )
        return range(
            sum(bin_.rows for bin_ in self._bins if bin_.high < low),
            sum(bin_.rows for bin_ in self._bins if bin_.high <= high),
        )

    def _bins_at(self, ranks: Sequence[int]) -> list[Bin]:
        cumulative_counts = list(accumulate(bin_.rows for bin_ in self._bins))
        return [self._bins[bisect_right(cumulative_counts, rank)] for rank in ranks]

    def _resolve(self, get_target_bins: Callable[[], Iterable[Bin]]) -> None:
        """Split bins until each target bin holds a single distinct value."""
        value = col("value")
        while bins_to_split := sorted(
            {bin_ for bin_ in get_target_bins() if bin_.low < bin_.high}
        ):
            bin_filters = [value.between(bin_.low, bin_.high) for bin_ in bins_to_split]
            sub_bin_indexes = [
                when(
                    bin_filters[index],
                    _sub_bin_index(bin_) + index * SUB_BINS_PER_SPLIT,
                )
                for index, bin_ in enumerate(bins_to_split)
            ]
            sub_bins = _compute_histogram(
                self._values.filter(reduce(or_, bin_filters)),
                coalesce(*sub_bin_indexes),
            )
            self._bins = sorted(
                set(self._bins).difference(bins_to_split).union(sub_bins)
            )


def _sub_bin_index(parent_bin: Bin) -> Column:
    """Return the sub-bin index in value order. A bin's min and max never share a sub-bin."""
    offset = (col("value") - parent_bin.low).cast("double")
    return floor(
        offset / float(parent_bin.high - parent_bin.low) * (SUB_BINS_PER_SPLIT - 1)
    )


def _compute_histogram(values_df: DataFrame, bin_index: Column) -> list[Bin]:
    bins_df = values_df.groupBy(bin_index.alias("bin")).agg(
        F.min("value"), F.max("value"), F.sum("weight")
    )
    return sorted(Bin(*row) for row in bins_df.drop("bin").collect())
