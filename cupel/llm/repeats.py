"""Exact substring deduplication of a corpus, using a distributed merge sort of its suffixes.

Each task sorts its suffixes into runs and range-partitions them at sampled splitters. The segments
are front-coded and shuffled, and each bucket merges its segments with a loser tree. Together the
buckets form a sparse suffix array with longest common prefix (LCP) lengths, which identifies every
repeat exactly. Hashing selects suffixes and sampling balances buckets; neither determines a match.

A large bucket count would fragment each run into tiny segments, so runs are split into at most
`fan_out` segments. The shuffle then takes several rounds, each merging its segments into longer
runs over narrower key ranges.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from cupel.llm import sorted_runs
from cupel.llm.lookups import join_by_row_key, row_key
from cupel.llm.sorted_runs import Entry
from cupel.llm.suffixes import (
    Anchor,
    RepeatRange,
    SuffixExtractor,
    deduplicate_suffixes,
)
from cupel.llm.tasks import (
    Columns,
    annotate,
    map_blocks,
    broadcast_value,
    make_temp_column_name,
)
from cupel.llm.texts import Texts
from cupel.operators.frames import input_bytes
from cupel.scratch import checkpoint_to_parquet

MIN_REPEAT_BYTES = 400

# Suffixes per in-memory sorted run, and the (min, max) average number of suffixes per bucket.
RUN_SIZE = 100_000
BUCKET_SIZE_RANGE = (512, 400_000)
FAN_OUT = 512

# Limits on broadcast size. More data means larger buckets; omitting a hot core only costs time.
MAX_BUCKETS = 1 << 18
MAX_HOT_CORES = 1 << 16

# A core is hot if its distinct suffixes would fill a quarter of a bucket.
SAMPLES_PER_BUCKET = 32
HOT_SAMPLES = SAMPLES_PER_BUCKET // 4

# Sample documents first to limit how many are scanned, then sample their anchors at this stride.
_ANCHOR_STRIDE = 16
_RANGES_PER_BATCH = 50_000

# Each row holds either a run segment or a resolved repeat range.
_SHUFFLE_SCHEMA = (
    "address int, frames array<binary>, row_key binary, start long, end long"
)


class _PartitionPlan(NamedTuple):
    """Range partitioning plan: bucket i holds the keys in `[splitters[i - 1], splitters[i])`."""

    suffixes: SuffixExtractor
    splitters: list[bytes]


def with_repeats_removed(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, whole_characters: bool = False
) -> DataFrame:
    """Add `removed` (each text's maximal repeated byte ranges) and `remainder` (the other bytes).

    A byte is removed if it is part of a `min_bytes`-byte substring that occurs elsewhere in the
    input, either in another row (including an identical one) or in the same text (including
    overlaps). All occurrences are removed. Null text is treated as empty. `whole_characters`
    expands the ranges to character boundaries so that the remainder is valid UTF-8.
    """
    ranges_col = make_temp_column_name()
    joined_df = join_by_row_key(docs, find_repeats(docs, min_bytes), ranges_col)
    schema = "removed array<struct<start: long, end: long>>, remainder binary"
    deduped_df = annotate(
        joined_df,
        ["text", ranges_col],
        partial(_remove_ranges, whole_characters),
        schema,
    )
    return deduped_df.drop(ranges_col)


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove repeated substrings from `text` and drop documents that become blank as a result.

    Texts without repeats, including null and empty ones, are kept unchanged.
    """
    nested_df = docs.select(struct("*").alias("document"), "doc_id", "text")
    is_unchanged = size("removed") == 0
    remainder = col("remainder").cast("string")
    deduped_df = with_repeats_removed(nested_df, min_bytes, whole_characters=True)
    text_col = make_temp_column_name()
    return (
        deduped_df.filter(is_unchanged | remainder.rlike(r"\S"))
        .select(
            "document.*",
            when(is_unchanged, col("text")).otherwise(remainder).alias(text_col),
        )
        .withColumn("text", col(text_col))
        .drop(text_col)
    )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_size: int | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return a checkpointed table of `row_key` and `marks`, the byte ranges covering all repeats.

    `bucket_size` and `fan_out` tune the shuffle and do not affect which bytes are covered.
    """
    keyed_df = docs.select("text", row_key())
    plan = _build_partition_plan(keyed_df, SuffixExtractor(min_bytes), bucket_size)
    plan_bc = broadcast_value(docs, plan)
    num_buckets = len(plan.splitters) + 1
    widths = [1]
    while widths[0] * fan_out < num_buckets:
        widths.insert(0, widths[0] * fan_out)

    # Sort so that a retried task builds the same runs regardless of input row order.
    sorted_df = keyed_df.sortWithinPartitions("row_key")
    runs_df = map_blocks(
        sorted_df, partial(_sort_partition, plan_bc, widths[0]), _SHUFFLE_SCHEMA
    )
    for width in [*widths[1:], None]:
        shuffled_df = runs_df.repartitionById(num_buckets, "address")
        runs_df = map_blocks(
            shuffled_df, partial(_merge_partition_runs, plan_bc, width), _SHUFFLE_SCHEMA
        )
    ranges_df = runs_df.groupBy("row_key").agg(
        collect_set(struct("start", "end")).alias("marks")
    )
    return checkpoint_to_parquet(ranges_df, "repeats")


def _build_partition_plan(
    df: DataFrame, extractor: SuffixExtractor, bucket_size: int | None
) -> _PartitionPlan:
    """Detect hot cores and choose bucket splitters from a sample of the anchors."""
    if bucket_size is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Text compresses about 2:1 on disk, and an anchor covers about half its maximum windows.
        estimated_suffixes = 4 * input_bytes(df) // extractor.reaches[0]
        bucket_size = min(
            max(estimated_suffixes // num_partitions, BUCKET_SIZE_RANGE[0]),
            BUCKET_SIZE_RANGE[1],
        )
    sample_df = _sample_anchors(df, extractor, SAMPLES_PER_BUCKET / bucket_size)

    # Only anchors with a hot level-0 core are evaluated at every split level.
    if base_hot_cores := _find_hot_cores(_extract_cores(sample_df, extractor.final)):
        hot_cores = _find_hot_cores(
            _extract_cores(
                sample_df, partial(extractor.divisible, among=frozenset(base_hot_cores))
            )
        )
        extractor = SuffixExtractor(extractor.length, hot_cores)

    cores_df = checkpoint_to_parquet(
        _extract_cores(sample_df, extractor.final), "sampled-cores"
    )
    stride = max(SAMPLES_PER_BUCKET, math.ceil(cores_df.count() / MAX_BUCKETS))
    ranked_df = cores_df.orderBy("core").withColumn(
        "rank", monotonically_increasing_id()
    )
    # Ids are consecutive within a partition, but each partition starts at a different offset.
    splitters_df = ranked_df.filter(
        pmod(col("rank") + F.hash(shiftright("rank", 33)), stride) == 0
    )
    return _PartitionPlan(
        extractor,
        sorted(set(splitters_df.select("core").toArrow()["core"].to_pylist())),
    )


def _extract_cores(
    sample_df: DataFrame, get_cores: Callable[[bytes, Anchor], Iterable[tuple]]
) -> DataFrame:
    """Apply `get_cores` to the sampled anchors and return each core once per distinct suffix."""

    def expand_anchors(blocks):
        for block in blocks:
            rows = [
                (core, crc32(content))
                for raw, position, last in zip(
                    *(column.to_pylist() for column in block)
                )
                for core, content in get_cores(raw, (position, 0, last))
            ]
            if rows:
                yield list(zip(*rows))

    return map_blocks(sample_df, expand_anchors, "core binary, variant long").distinct()


def _find_hot_cores(cores_df: DataFrame) -> list[bytes]:
    hot_df = cores_df.groupBy("core").count().filter(col("count") >= HOT_SAMPLES)
    return (
        hot_df.orderBy(desc("count")).limit(MAX_HOT_CORES).toArrow()["core"].to_pylist()
    )


def _sample_anchors(
    df: DataFrame, extractor: SuffixExtractor, fraction: float
) -> DataFrame:
    """Sample about `fraction` of all anchors, returning their window bytes and relative offsets."""

    def sample_blocks(blocks):
        for column, keys in blocks:
            texts, samples = Texts.of(column), []
            for doc_index, anchors in groupby(extractor.anchors(texts), itemgetter(0)):
                offset = crc32(keys[doc_index].as_py()) % _ANCHOR_STRIDE
                for _, (position, first, last) in islice(
                    anchors, offset, None, _ANCHOR_STRIDE
                ):
                    windows = texts.raw[first : last + extractor.length]
                    samples.append((windows, position - first, last - first))
            if samples:
                yield list(zip(*set(samples)))

    hash_buckets = 1 << 30
    sampled_df = df.filter(
        pmod(xxhash64("row_key"), hash_buckets)
        < fraction * _ANCHOR_STRIDE * hash_buckets
    )
    anchors_df = map_blocks(
        sampled_df, sample_blocks, "windows binary, position long, last long"
    )
    return checkpoint_to_parquet(anchors_df, "anchor-sample")


def _sort_partition(
    plan_bc: Broadcast, width: int, blocks: Iterator[Columns]
) -> Iterator[Columns]:
    entries = (
        entry
        for column, keys in blocks
        for entry in plan_bc.value.suffixes.entries(Texts.of(column), keys.to_pylist())
    )
    while batch := list(islice(entries, RUN_SIZE)):
        yield from _range_partition_run(
            sorted_runs.build_sorted_run(batch), plan_bc.value, width
        )
        batch.clear()


def _merge_partition_runs(
    plan_bc: Broadcast, width: int | None, blocks: Iterator[Columns]
) -> Iterator[Columns]:
    """Merge a partition's runs and repartition the result into groups of `width` buckets.

    In the final round, `width` is None and the repeat ranges are emitted instead.
    """
    segments = []
    for block in blocks:
        frames = block[1]
        segments += frames.drop_null().to_pylist()
        yield [column.filter(frames.is_null()) for column in block]
    merged = sorted_runs.merge(
        [sorted_runs.decode(frames) for frames in sorted(segments)]
    )
    if width is not None:
        yield from _range_partition_run(merged, plan_bc.value, width)
        return
    repeat_ranges: list[RepeatRange] = []
    for repeat_range in plan_bc.value.suffixes.repeats(
        deduplicate_suffixes(merged, repeat_ranges)
    ):
        repeat_ranges.append(repeat_range)
    yield from _emit_repeat_ranges(repeat_ranges, plan_bc.value)


def _range_partition_run(
    run: Iterable[Entry], plan: _PartitionPlan, width: int
) -> Iterator[Columns]:
    """Split a run by groups of `width` buckets and route each segment to one task in its group."""
    partition_id = TaskContext.get().partitionId()
    num_buckets = len(plan.splitters) + 1
    splitters = plan.splitters[width - 1 :: width]
    repeat_ranges: list[RepeatRange] = []
    unique_entries = deduplicate_suffixes(run, repeat_ranges)
    for group, segment in groupby(
        unique_entries, lambda entry: bisect_right(splitters, entry[1])
    ):
        target_partition = group * width + partition_id % min(
            width, num_buckets - group * width
        )
        yield [target_partition], [sorted_runs.encode(list(segment))], [None], [None], [
            None
        ]
    yield from _emit_repeat_ranges(repeat_ranges, plan)


def _emit_repeat_ranges(
    marks: list[RepeatRange], plan: _PartitionPlan
) -> Iterator[Columns]:
    target_partition = TaskContext.get().partitionId() % (len(plan.splitters) + 1)
    merged = (
        (key, start, end)
        for key, doc_ranges in groupby(sorted(marks), itemgetter(0))
        for start, end in _merge_ranges(span[1:] for span in doc_ranges)
    )
    while batch := list(islice(merged, _RANGES_PER_BATCH)):
        yield [target_partition] * len(batch), pa.nulls(len(batch)), *zip(*batch)


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    merged = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_ranges(
    whole_characters: bool, column: pa.Array, marks: pa.Array
) -> Columns:
    def align_range(text, start, end):
        while whole_characters and start and text[start] >> 6 == 0b10:
            start -= 1
        while whole_characters and end < len(text) and text[end] >> 6 == 0b10:
            end += 1
        return start, end

    removed, remainders = [], []
    for text, doc_ranges in zip(
        column.cast(pa.binary()).fill_null(b"").to_pylist(), marks.to_pylist()
    ):
        ranges = _merge_ranges(
            sorted(
                align_range(text, span["start"], span["end"])
                for span in doc_ranges or ()
            )
        )
        bounds = [0, *(position for pair in ranges for position in pair), len(text)]
        removed.append(ranges)
        remainders.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return removed, remainders
