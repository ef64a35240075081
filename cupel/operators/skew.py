"""Skew-aware joins for data where one key, such as the walk-in customer, has most of the rows.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, and never splits the right side of a left join. That excludes most joins in this library,
so hot keys are salted explicitly: their rows are spread across salt values, and matching rows on
the other side are replicated once per salt value. The result always equals the unsalted join.
Salting is skipped if the input is small, Spark will broadcast the other side, or no key is hot.

Hot keys are detected eagerly when the join is defined, by sampling the key column. Results are
cached per loaded table and column, and shared with derived DataFrames through
`inherit_key_distribution`, so detection never has to execute a join.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from threading import Lock
from typing import Literal
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count_distinct,
    equal_null,
    explode,
    lit,
    sequence,
    size,
    spark_partition_id,
)

from cupel.functions.numbers import coalesce_zero
from cupel.operators.frames import input_bytes, create_small_dataframe

# Skip hot key detection for inputs up to this size, which a single task can process quickly.
SMALL_INPUT_BYTES = 16 * 1024**2

# Input bytes sampled per shuffle partition during hot key detection.
SAMPLE_BYTES_PER_PARTITION = 16 * 1024

# Number of salt values a hot key gets for each average-sized shuffle partition it would fill.
SLICES_PER_PARTITION = 4

# AQE sizes tasks by compressed bytes, so one task can receive ten million narrow rows.
# Above this input size, a `sized` shuffle uses an explicit partition count instead.
SIZED_INPUT_BYTES = 64 * 1024**2

# Target input size per task in a `sized` shuffle: about a million rows of a source feed.
INPUT_BYTES_PER_TASK = 8 * 1024**2

# The size Spark reports for a table without statistics.
UNKNOWN_SIZE = 2**63 - 1


def inherit_key_distribution(source: DataFrame, df: DataFrame) -> DataFrame:
    """Return `df`, marked as having roughly the same distribution as `source` in shared columns."""
    _hot_key_caches[df] = _get_hot_key_cache(source)
    return df


def mark_bucketed(table: DataFrame, key: str, buckets: int) -> DataFrame:
    """Return a loaded table, marked as bucketed by a `key` that is assumed not to be skewed."""
    _get_hot_key_cache(table).buckets[key] = buckets
    return table


def get_common_bucket_count(key: str, *dfs: DataFrame) -> int:
    """Return the bucket count on `key` shared by all the source tables, or 0 if there is none."""
    bucket_counts = {_get_hot_key_cache(df).buckets.get(key, 0) for df in dfs}
    return bucket_counts.pop() if len(bucket_counts) == 1 else 0


def repartition_unless_skewed(buckets: int, key: str, df: DataFrame) -> DataFrame:
    """Repartition by `key` into `buckets` partitions, unless `buckets` is 0 or `key` is skewed."""
    if not buckets or HotKeys.find(df, key):
        return df
    return inherit_key_distribution(df, df.repartition(buckets, key))


def skew_aware_lookup(
    fact_df: DataFrame,
    key: str,
    *lookups: DataFrame,
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    sized: bool = False,
) -> DataFrame:
    """Join `fact_df` to lookups that are not skewed on `key`, such as aggregates by that key.

    For left or inner joins on large input, `sized` prevents shuffle partitions from coalescing.
    """
    df, join_keys = fact_df, [key]
    if get_common_bucket_count(key, fact_df):
        # A bucketed sort-merge join is cheaper than broadcasting an aggregate to every executor.
        hinted_lookups = [lookup.hint("merge") for lookup in lookups]
        return inherit_key_distribution(
            fact_df, _join_salted(df, hinted_lookups, join_keys, how, tasks=0)
        )
    tasks = _estimate_join_partitions(fact_df, lookups) if sized else 0
    if hot_keys := _find_hot_keys_if_shuffled(fact_df, key, lookups):
        df, lookups = hot_keys.cut(fact_df), map(hot_keys.repeat, lookups)
        join_keys.append(hot_keys.salt)
    return inherit_key_distribution(
        fact_df, _join_salted(df, lookups, join_keys, how, tasks)
    )


def skew_aware_join(
    left: DataFrame,
    key: str,
    right: DataFrame,
    *lookups: DataFrame,
    how: Literal["left", "inner"] = "left",
    sized: bool = False,
) -> DataFrame:
    """Join two DataFrames that may both have duplicate keys, plus `lookups` in the same shuffle."""
    is_shuffled = _is_large(right) and not _will_be_broadcast(right)
    right_hot_keys = (
        HotKeys.find(right, key, "_part", with_null=False) if is_shuffled else None
    )
    if right_hot_keys is None:
        return skew_aware_lookup(left, key, right, *lookups, how=how, sized=sized)
    if how == "left":
        right_hot_keys = right_hot_keys.occurring_in(right)

    # A key that is hot on both sides is joined on every combination of left and right salt values.
    df, join_keys = left, [key, right_hot_keys.salt]
    salted_right = right_hot_keys.cut(right).withColumn("_matched", lit(True))
    right_dfs = [salted_right, *map(right_hot_keys.repeat, lookups)]
    if left_hot_keys := _find_hot_keys_if_shuffled(left, key, [right]):
        df = left_hot_keys.cut(left)
        right_dfs = map(left_hot_keys.repeat, right_dfs)
        join_keys.append(left_hot_keys.salt)
    tasks = _estimate_join_partitions(left, [right, *lookups]) if sized else 0
    joined_df = _join_salted(
        right_hot_keys.repeat(df, mark="_repeated"), right_dfs, join_keys, how, tasks
    )
    # A hot key matches on at least one salt value, so its unmatched replicas are salting artefacts.
    result_df = joined_df.filter(col("_matched") | ~col("_repeated")).drop(
        "_matched", "_repeated"
    )
    return inherit_key_distribution(left, result_df)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the `count` of each non-null value in a nearly unique column.

    Map-side aggregation would fill each task's memory without reducing the shuffle, so on large
    input it is used only if the column is skewed.
    """
    values_df = df.select(column).dropna()
    if (tasks := _estimate_shuffle_partitions(df)) and not HotKeys.find(
        df, column, with_null=False
    ):
        values_df = values_df.repartition(tasks, column)
    return values_df.groupBy(column).count()


def distinct_count(df: DataFrame, key: str, column: str) -> Column:
    """Return an aggregate counting distinct non-null values of `column` in `df` grouped by `key`.

    Collecting a small set per key avoids the second shuffle of `count_distinct`. That would send
    all values of a hot key to one task, so large skewed input falls back to `count_distinct`.
    """
    if _is_large(df) and HotKeys.find(df, key):
        return count_distinct(column)
    return size(collect_set(column)).cast("bigint")


class HotKeys:
    """The hot keys of a column, including null, each with its number of salt values (`slices`).

    A hot key has more rows than an average shuffle partition, so there are always fewer hot keys
    than partitions and they are safe to collect and broadcast.
    """

    def __init__(self, slices: DataFrame, key: str, salt_col: str):
        self.slices = slices
        self.key = key
        self.salt = salt_col

    @classmethod
    def find(
        cls, df: DataFrame, key: str, salt_col: str = "_slice", with_null: bool = True
    ) -> "HotKeys | None":
        """Detect hot keys, or return None if there are none. `salt_col` names the salt column."""
        if get_common_bucket_count(key, df):
            return None
        cache = _get_hot_key_cache(df)
        candidates = (
            cache if key in cache.rows.columns else _HotKeyCache(df)
        ).hot_keys(key)
        hot_keys = [row for row in candidates if with_null or row[0] is not None]
        schema = f"_hot_key {df.schema[key].dataType.simpleString()}, _slices bigint"
        return (
            cls(
                create_small_dataframe(df.sparkSession, hot_keys, schema), key, salt_col
            )
            if hot_keys
            else None
        )

    def occurring_in(self, df: DataFrame) -> "HotKeys":
        """Return the hot keys present in `df`. A filter may have removed some since detection."""
        present_df = (
            self._with_slices(df.select(self.key)).filter(col("_slices") > 1).distinct()
        )
        return HotKeys(present_df.toDF(*self.slices.columns), self.key, self.salt)

    def cut(self, df: DataFrame, also_by: str | None = None) -> DataFrame:
        """Assign each row a salt value from its position and the optional `also_by` column."""
        salt = _row_position_salt(df) + (
            F.abs(F.hash(also_by).cast("long")) if also_by else 0
        )
        salted_df = self._with_slices(df.withColumn(self.salt, salt))
        return salted_df.withColumn(self.salt, col(self.salt) % col("_slices")).drop(
            "_slices"
        )

    def repeat(self, df: DataFrame, mark: str | None = None) -> DataFrame:
        """Replicate each row per salt value of its key. The `mark` column flags replicated rows."""
        num_salts = col("_slices")
        new_columns: dict[str, Column] = {mark: num_salts > 1} if mark else {}
        new_columns[self.salt] = explode(sequence(lit(0), num_salts - 1))
        return self._with_slices(df).withColumns(new_columns).drop("_slices")

    def _with_slices(self, df: DataFrame) -> DataFrame:
        joined_df = df.join(
            broadcast(self.slices), equal_null(self.key, "_hot_key"), "left"
        )
        return joined_df.drop("_hot_key").fillna(1, "_slices")


class _HotKeyCache:
    """Per-column cache of a DataFrame's hot keys. Concurrent callers share one Spark job."""

    def __init__(self, df: DataFrame):
        # Store a copy: a strong reference to `df` would keep its weak-keyed entry alive forever.
        self.rows = df.select("*")
        self.buckets: dict[str, int] = {}
        self._found: dict[tuple[str, int], list[Row]] = {}
        self._lock = Lock()

    def hot_keys(self, key: str) -> list[Row]:
        partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        with self._lock:
            if (key, partitions) not in self._found:
                self._found[key, partitions] = _sampled_slices(
                    self.rows, key, partitions
                ).collect()
            return self._found[key, partitions]


_hot_key_caches: WeakKeyDictionary[DataFrame, _HotKeyCache] = WeakKeyDictionary()


def _get_hot_key_cache(df: DataFrame) -> _HotKeyCache:
    return _hot_key_caches.get(df) or _hot_key_caches.setdefault(df, _HotKeyCache(df))


def _sampled_slices(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Sample for keys that exceed an average shuffle partition, and the salt count each needs."""
    size_bytes = input_bytes(df)
    sampled_bytes = partitions * SAMPLE_BYTES_PER_PARTITION
    fraction = (
        sampled_bytes / size_bytes if sampled_bytes < size_bytes < UNKNOWN_SIZE else 1.0
    )
    key_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    skew_factor = col("count") * partitions / key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.select(
        key, ceil(skew_factor * SLICES_PER_PARTITION).alias("_slices")
    )
    return salt_counts.filter(col("_slices") > SLICES_PER_PARTITION)


def _find_hot_keys_if_shuffled(
    df: DataFrame, key: str, right_dfs: Iterable[DataFrame]
) -> HotKeys | None:
    is_shuffled = _is_large(df) and not all(map(_will_be_broadcast, right_dfs))
    return HotKeys.find(df, key) if is_shuffled else None


def _estimate_shuffle_partitions(*dfs: DataFrame) -> int:
    """Return the partition count for shuffling `dfs` together, or 0 to let Spark choose."""
    size_bytes = sum(map(input_bytes, dfs))
    if not SIZED_INPUT_BYTES < size_bytes < UNKNOWN_SIZE:
        return 0
    partitions = int(dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, size_bytes // INPUT_BYTES_PER_TASK)


def _estimate_join_partitions(df: DataFrame, right_dfs: Sequence[DataFrame]) -> int:
    tasks = _estimate_shuffle_partitions(df, *right_dfs)
    return tasks if tasks and not all(map(_will_be_broadcast, right_dfs)) else 0


def _join_salted(
    df: DataFrame,
    right_dfs: Iterable[DataFrame],
    join_keys: list[str],
    how: str,
    tasks: int,
) -> DataFrame:
    """Join on a key and its salt columns, then drop the salt columns."""
    df = df.repartition(tasks, *join_keys) if tasks else df
    return reduce(lambda acc, side: acc.join(side, join_keys, how), right_dfs, df).drop(
        *join_keys[1:]
    )


def _row_position_salt(df: DataFrame) -> Column:
    """Derive a salt from the input partition ID and, for Parquet, the row index within the file.

    Unlike a hash, this separates identical rows and reads no data columns. Unlike a random number
    or a counter, it is deterministic when a retried task receives rows in a different order.
    """
    partition_id = spark_partition_id()
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return partition_id
    has_row_index = "row_index" in df.select(metadata).schema[0].dataType.names
    return (
        partition_id + coalesce_zero(metadata["row_index"])
        if has_row_index
        else partition_id
    )


def _is_large(df: DataFrame) -> bool:
    """Check if the input exceeds the single-task size limit, capped at the broadcast threshold."""
    return input_bytes(df) > min(SMALL_INPUT_BYTES, _get_broadcast_threshold(df))


def _will_be_broadcast(side: DataFrame) -> bool:
    """Check if Spark's size estimate is within the session's broadcast threshold."""
    estimated_bytes = side._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _get_broadcast_threshold(side)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()
