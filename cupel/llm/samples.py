"""Size-limited stratified sampling of labelled rows for classifier training."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    pmod,
    xxhash64,
)

MAX_CLASSES = 1000

_NUM_HASH_BUCKETS = 1 << 40


class StratifiedSample(NamedTuple):
    """The sampled rows and the sampling fraction for each label."""

    rows: DataFrame
    shares: dict[Any, float]


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> StratifiedSample:
    """Sample at most `max_rows` distinct labelled rows, roughly balanced across classes.

    Rare classes keep all their rows. Duplicate rows count once so they cannot dominate the sample.
    Rows are selected by a hash of their values, so the sample is deterministic regardless of
    partitioning, row order and retries.
    """
    labelled_df = df.filter(col(label_col).isNotNull())
    row_hash = xxhash64(*df.columns)
    counts_df = labelled_df.groupBy(label_col).agg(approx_count_distinct(row_hash))
    counts = dict(counts_df.limit(MAX_CLASSES + 1).collect())
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    if not counts:
        return StratifiedSample(labelled_df, {})
    fractions = {
        label: min(1.0, max_rows / len(counts) / count)
        for label, count in counts.items()
    }
    fraction = create_map(*(lit(item) for pair in fractions.items() for item in pair))[
        col(label_col)
    ]
    sampled_df = labelled_df.filter(
        pmod(row_hash, lit(_NUM_HASH_BUCKETS)) < fraction * _NUM_HASH_BUCKETS
    ).distinct()
    return StratifiedSample(sampled_df.orderBy(row_hash).limit(max_rows), fractions)
