"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing.

Spark counts every n-gram of every document and estimates the model following Chen and Goodman
("An empirical study of smoothing techniques for language modeling", 1998), without pruning.
Byte n-grams need no word segmentation and limit each context to 256 rows, so groups stay small.

Log probabilities are decomposed into additive weights. Each known context contributes its log
backoff weight, each known n-gram its log gain over backing off, and unknown entries contribute 0.
Weights are stored in arrays sorted by hash key. Because scores are additive, they can be computed
in two stages: tasks look up the most frequent entries in the broadcast arrays, and a join supplies
the overflow entries that exceed the broadcast limit. Overflow keys are aggregated per text before
the join, and a Bloom filter discards most keys that are not in the model.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    expr,
    inline,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cupel.llm.lookups import BloomFilter
from cupel.llm.tasks import (
    Annotation,
    annotate_together,
    count_values,
    broadcast_value,
    make_temp_column_name,
)
from cupel.llm.texts import (
    Texts,
    counts_to_offsets,
    sliding_uint64_windows,
    to_list_array,
    factorize,
    concat_ranges,
    segment_sum,
)
from cupel.operators.frames import union_all
from cupel.operators.quantiles import Distribution
from cupel.operators.skew import skew_aware_lookup
from cupel.scratch import checkpoint_to_parquet

DEFAULT_ORDER = 4
MAX_ORDER = 7

# At 12 bytes per entry, the sorted arrays use up to 48 MB in each Python worker.
MAX_BROADCAST_ENTRIES = 4_000_000

# Marks the start and end of each text. This byte never occurs in valid UTF-8.
BOUNDARY = b"\xff"
UNIFORM_PROBABILITY = 1 / 256

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_POSITIONS_PER_BATCH = 1 << 21
_BLOCK_BYTES = 1 << 22


class NgramWeightTable(NamedTuple):
    """Sorted hash keys and their weights. `elsewhere` is a Bloom filter of the overflow keys."""

    keys: np.ndarray
    weights: np.ndarray
    elsewhere: BloomFilter | None

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight of each key (0 if missing) and a mask of the keys that were found."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        sort_order = np.argsort(keys)
        indices = np.empty(len(keys), np.intp)
        indices[sort_order] = np.searchsorted(self.keys[:-1], keys[sort_order])
        is_present = self.keys[indices] == keys
        return np.where(is_present, self.weights[indices], 0), is_present


class KneserNeyModel(NamedTuple):
    """A broadcast `NgramWeightTable` plus an optional overflow DataFrame of `key` and `weight`."""

    order: int
    arrays: Broadcast
    overflow: DataFrame | None


def fit(
    docs: DataFrame,
    order: int = DEFAULT_ORDER,
    max_broadcast: int = MAX_BROADCAST_ENTRIES,
    unknown: bytes = b"",
) -> KneserNeyModel:
    """Fit one model per `lang`, including null, on the full `text` of every document.

    The `unknown` bytes are out of vocabulary and receive only backoff probability mass.
    `max_broadcast` only controls where entries are looked up; it does not affect scores.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    counts = _compute_adjusted_counts(docs, order, unknown)
    entries = checkpoint_to_parquet(
        _build_model_entries(_apply_discounts(counts), order), "ngrams"
    )
    overflow = overflow_filter = None
    if (num_excess := entries.count() - max_broadcast) > 0:
        (uses_threshold,) = Distribution(entries, "uses").values_at([num_excess - 1])
        overflow = entries.filter(col("uses") <= uses_threshold).select("key", "weight")
        overflow_filter = BloomFilter.of(overflow.select("key"))
        entries = entries.filter(col("uses") > uses_threshold)
    table = entries.select("key", "weight").toArrow().sort_by("key")
    weight_table = NgramWeightTable(
        table["key"].to_numpy(), table["weight"].to_numpy(), overflow_filter
    )
    return KneserNeyModel(order, broadcast_value(docs, weight_table), overflow)


def with_perplexity(
    docs: DataFrame, model: KneserNeyModel, *extra_annotations: Annotation
) -> DataFrame:
    """Add the per-byte `perplexity` of each text, including its end marker, under its `lang` model.

    Unseen languages get a perplexity of 256. `extra_annotations` are computed in the same pass.
    """
    order, weight_table_bc = model.order, model.arrays
    log_prob_col = make_temp_column_name()
    missing_keys_col = make_temp_column_name()
    score_annotation = Annotation(
        ["text", xxhash64("lang")],
        lambda texts, lang_hashes: _compute_log_probabilities(
            texts, lang_hashes, order, weight_table_bc.value
        ),
        f"{log_prob_col} double, {missing_keys_col} array<struct<key: long, times: long>>",
        _BLOCK_BYTES,
    )
    scored = annotate_together(docs, score_annotation, *extra_annotations)
    if model.overflow is not None:
        scored = _add_overflow_weights(
            scored, log_prob_col, missing_keys_col, model.overflow
        )
    num_positions = coalesce(octet_length("text"), lit(0)) + 1
    return scored.withColumn(
        "perplexity", exp(-col(log_prob_col) / num_positions)
    ).drop(log_prob_col, missing_keys_col)


def _iter_ngram_batches(
    column: pa.Array, lang_hashes: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield size-limited batches of (language hash, n-grams, row indices, row offsets).

    Each n-gram is encoded as a little-endian integer, so its first byte is the least significant.
    """
    codes, unique_lang_hashes = factorize(lang_hashes)
    for code, lang_hash in enumerate(unique_lang_hashes.to_pylist()):
        row_indices = np.flatnonzero(codes == code)
        texts = Texts.of(column.take(row_indices), BOUNDARY * (order - 1), BOUNDARY)
        within_text = np.ones(len(texts.raw), bool)
        within_text[
            concat_ranges(
                texts.bounds[1:] - order + 1, np.full(len(row_indices), order - 1)
            )
        ] = False
        offsets = texts.bounds - (order - 1) * np.arange(len(row_indices) + 1)
        windows = sliding_uint64_windows(texts.raw)
        num_processed = 0
        for start in range(0, len(windows), _POSITIONS_PER_BATCH):
            batch = slice(start, start + _POSITIONS_PER_BATCH)
            ngrams = (windows[batch] & (256**order - 1))[within_text[batch]]
            yield lang_hash, ngrams, row_indices, np.clip(
                offsets - num_processed, 0, len(ngrams)
            )
            num_processed += len(ngrams)


def _compute_adjusted_counts(docs: DataFrame, order: int, unknown: bytes) -> DataFrame:
    """Compute `count`: raw counts for the highest order and continuation counts for lower ones."""
    in_vocabulary = np.isin(np.arange(256), list(unknown), invert=True)

    def extract_ngrams(texts, lang_hashes):
        for lang_hash, ngrams, _, _ in _iter_ngram_batches(texts, lang_hashes, order):
            yield lang_hash, ngrams[
                in_vocabulary[ngrams.view(np.uint8)[order - 1 :: 8]]
            ]

    raw_counts = count_values(
        docs.select("text", xxhash64("lang")), extract_ngrams, _BLOCK_BYTES
    )
    counts = checkpoint_to_parquet(raw_counts, "ngram-counts").toDF(
        "language", "gram", "count"
    )
    counts_by_order = [counts.withColumns({"uses": col("count"), "length": lit(order)})]
    for length in range(order - 1, 0, -1):
        by_suffix = counts_by_order[-1].groupBy(
            "language", shiftright("gram", 8).alias("gram")
        )
        counts = by_suffix.agg(count("*").alias("count"), F.sum("uses").alias("uses"))
        counts_by_order.append(counts.withColumn("length", lit(length)))
    return checkpoint_to_parquet(union_all(counts_by_order), "adjusted-counts")


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (`own`), `context` and context `backoff` weight."""
    counts = counts.withColumn("model", struct("language", "length"))
    count_of_counts = [count_if(col("count") == k) for k in range(5)]
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    discounts = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
        estimate = k - (k + 1) * scale * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discounts.append(
            when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    model_discounts = counts.groupBy("model").agg(array(*discounts).alias("discounts"))

    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    context_window = Window.partitionBy("language", "length", "context")
    context_total = F.sum("count").over(context_window)
    discounted = (
        skew_aware_lookup(
            counts,
            "model",
            checkpoint_to_parquet(model_discounts, "discounts"),
            how="inner",
        )
        .withColumn("context", expr("gram & (shiftleft(1L, 8 * (length - 1)) - 1)"))
        .select(
            *("language", "length", "gram", "context", "uses"),
            ((col("count") - discount) / context_total).alias("own"),
            (F.sum(discount).over(context_window) / context_total).alias("backoff"),
            F.sum("uses").over(context_window).alias("context_uses"),
            (col("gram") == F.min("gram").over(context_window)).alias("is_first"),
        )
    )
    return checkpoint_to_parquet(discounted, "discounted-counts")


def _build_model_entries(discounted: DataFrame, order: int) -> DataFrame:
    """Return `key`, `weight` and `uses` per context and n-gram, interpolating from unigrams up."""
    entry_dfs = [
        discounted.filter("is_first").select(
            _key("context"), log("backoff"), "context_uses"
        )
    ]
    ngrams = discounted.filter("length = 1").withColumn(
        "lower", lit(UNIFORM_PROBABILITY)
    )
    for length in range(1, order + 1):
        backoff_prob = col("backoff") * col("lower")
        entry_dfs.append(
            ngrams.select(_key("gram"), log1p(col("own") / backoff_prob), "uses")
        )
        lower_order_probs = ngrams.select("language", "gram", col("own") + backoff_prob)
        ngrams = (
            discounted.filter(col("length") == length + 1)
            .withColumn("suffix", shiftright("gram", 8))
            .join(
                lower_order_probs.toDF("language", "suffix", "lower"),
                ["language", "suffix"],
            )
        )
    entries = union_all(df.toDF("key", "weight", "uses") for df in entry_dfs)
    return entries.withColumn("weight", col("weight").cast("float"))


def _key(col_name: str) -> Column:
    """Return the hash key of a row's `gram` or `context`. Must match `_keys`."""
    tagged = col(col_name) * 16 + col("length") * 2 + int(col_name == "context")
    return xxhash64(tagged).bitwiseXOR(col("language"))


def _keys(
    values: np.ndarray, length: int, is_context: bool, lang_hash: int
) -> np.ndarray:
    return _xxhash64(values * 16 + (length * 2 + is_context)).view(np.int64) ^ lang_hash


def _xxhash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers in NumPy, matching Spark's `xxhash64`."""
    # The five XXH64 primes and Spark's seed.
    prime1 = 0x9E3779B185EBCA87
    prime2 = 0xC2B2AE3D27D4EB4F
    prime3 = 0x165667B19E3779F9
    prime4 = 0x85EBCA77C2B2AE63
    prime5 = 0x27D4EB2F165667C5
    seed = 42
    state = values * prime2
    state = (state << 31 | state >> 33) * prime1 ^ (seed + prime5 + 8)
    state = (state << 27 | state >> 37) * prime1 + prime4
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return state ^ state >> 32


def _compute_log_probabilities(
    column: pa.Array, lang_hashes: pa.Array, order: int, weight_table: NgramWeightTable
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's log probability from `weight_table`, and its overflow keys with counts."""
    log_probs = np.zeros(len(column))
    overflow_lookups = [np.zeros((3, 0), np.int64)]
    for lang_hash, ngrams, row_indices, offsets in _iter_ngram_batches(
        column, lang_hashes, order
    ):
        ngram_codes, unique_ngrams = factorize(ngrams)
        ngram_log_probs = np.full(len(unique_ngrams), math.log(UNIFORM_PROBABILITY))
        for length in range(1, order + 1):
            suffixes = unique_ngrams.to_numpy() >> 8 * (order - length)
            for is_context, values in enumerate(
                (suffixes, suffixes & (256 ** (length - 1) - 1))
            ):
                key_indices, values = factorize(values)
                keys = _keys(values.to_numpy(), length, is_context, lang_hash)
                weights, is_present = weight_table.find(keys)
                ngram_log_probs += weights[key_indices]
                if weight_table.elsewhere is not None:
                    needs_lookup = ~is_present & weight_table.elsewhere.may_hold(keys)
                    positions = np.flatnonzero(needs_lookup[key_indices][ngram_codes])
                    lookup_rows = row_indices[
                        np.searchsorted(offsets, positions, "right") - 1
                    ]
                    pairs, counts = np.unique(
                        lookup_rows << 32 | key_indices[ngram_codes[positions]],
                        return_counts=True,
                    )
                    overflow_lookups.append(
                        np.stack([pairs >> 32, keys[pairs & 0xFFFFFFFF], counts])
                    )
        log_probs[row_indices] += segment_sum(
            ngram_log_probs.take(ngram_codes), offsets
        )
    lookup_rows, keys, counts = np.hstack(overflow_lookups)
    keys_by_row = pa.StructArray.from_arrays([keys, counts], ["key", "times"]).take(
        np.argsort(lookup_rows)
    )
    return log_probs, to_list_array(
        keys_by_row, counts_to_offsets(np.bincount(lookup_rows, minlength=len(column)))
    )


def _add_overflow_weights(
    scored: DataFrame, log_prob_col: str, missing_keys_col: str, overflow: DataFrame
) -> DataFrame:
    """Join the keys in `missing_keys_col` to `overflow` and add their weights to `log_prob_col`."""
    row_id_col = make_temp_column_name()
    overflow_sum_col = make_temp_column_name()
    checkpointed = checkpoint_to_parquet(
        scored.withColumn(row_id_col, monotonically_increasing_id()), "scores"
    )
    weighted = skew_aware_lookup(
        checkpointed.select(row_id_col, inline(missing_keys_col)),
        "key",
        overflow,
        how="inner",
    )
    contribution = col("times") * col("weight").cast("double")
    overflow_sums = weighted.groupBy(row_id_col).agg(
        F.sum(contribution).alias(overflow_sum_col)
    )
    needs_lookup = size(missing_keys_col) > 0
    joined = checkpointed.filter(needs_lookup).join(overflow_sums, row_id_col, "left")
    combined = joined.unionByName(
        checkpointed.filter(~needs_lookup), allowMissingColumns=True
    )
    return combined.withColumn(
        log_prob_col, col(log_prob_col) + coalesce(overflow_sum_col, lit(0.0))
    ).drop(row_id_col, overflow_sum_col)
