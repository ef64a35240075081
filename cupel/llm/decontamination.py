"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles, tagged with their offsets. A document
span that contains at least k of a window's n shingles must contain one of any n - k + 1 of them.
Shingles are therefore sorted by ascending corpus frequency, and only that prefix is joined with
the documents (Xiao et al., "Efficient similarity joins for near duplicate detection", WWW 2008).
Length and position filters prune the candidate pairs, and the rest are verified word by word.

A Bloom filter of the prefix shingles removes nearly all of the corpus before the join. It has a
bounded size and no false negatives, so the benchmark can be arbitrarily large. Windows shared by
many items, such as template text, are deduplicated so that each is joined and verified only once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from cupel.llm.lookups import BloomFilter, row_key, anti_join_by_row_key
from cupel.llm.tasks import Columns, count_values, map_blocks, broadcast_value
from cupel.llm.texts import (
    Spans,
    Texts,
    counts_to_offsets,
    byte_class,
    to_list_array,
    concat_ranges,
    mix64,
)
from cupel.scratch import checkpoint_to_parquet

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Digits, lowercase letters and all non-ASCII bytes.
_WORD_BYTE_CLASS = byte_class(
    [*b"0123456789", *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]
)

_WINDOW_SCHEMA = "item_id {}, words array<binary>, shingles array<long>"

# Rows with a shingle are join probes; rows with a null shingle carry document metadata.
_PROBE_SCHEMA = "doc_id {}, row_key binary, n_words long, shingle long, position long, context array<binary>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return one row per document: `doc_id`, `row_key`, `n_words`, `hit_words` and `item_ids`.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
    `window` consecutive words of a `benchmark` text, or the whole text if shorter. It matches a
    document span of the same length if at least a `containment` fraction of its shingles appear at
    the same offsets; 1 requires an exact match. `hit_words` holds the sorted positions of the words
    covered by any match, and `item_ids` the distinct matching items. A null text has no words. An
    item with a null id contributes to `hit_words` but is omitted from `item_ids`.
    """
    windows = _build_benchmark_windows(benchmark, window)
    doc_metadata, matches = _find_window_matches(docs, windows, window, containment)
    matches = checkpoint_to_parquet(matches, "occurrences")
    matched_phrases = matches.select("row_key", "phrase").distinct()
    matched_items = matched_phrases.join(
        windows.select("phrase", "item_id").distinct(), "phrase"
    )
    matches_and_items = matches.unionByName(matched_items, allowMissingColumns=True)
    hits = matches_and_items.groupBy("row_key").agg(
        collect_set("place").alias("places"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = flatten(
        transform("places", lambda x: sequence(x["first"], x["last"]))
    )
    return doc_metadata.join(
        checkpoint_to_parquet(hits, "hits"), "row_key", "left"
    ).select(
        *doc_metadata.columns,
        coalesce(sort_array(array_distinct(hit_positions)), array()).alias("hit_words"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Drop rows that match any benchmark window, preserving all columns."""
    _, matches = _find_window_matches(
        docs, _build_benchmark_windows(benchmark, window), window, containment
    )
    return anti_join_by_row_key(
        docs,
        checkpoint_to_parquet(matches.select("row_key").distinct(), "contaminated"),
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, window: int, containment: float
) -> tuple[DataFrame, DataFrame]:
    """Return each document's metadata (`doc_id`, `row_key`, `n_words`) and the window matches."""
    if not 0 < containment <= 1:
        raise ValueError("containment must lie above 0 and up to 1")
    spans = [span for (span,) in windows.select("span").distinct().collect()]
    prefixes = _select_prefix_shingles(windows, docs, spans, containment)
    bloom_filter_bc = broadcast_value(docs, BloomFilter.of(prefixes.select("shingle")))
    scanned = map_blocks(
        docs.select("text", "doc_id", row_key()),
        partial(_probe_partition, bloom_filter_bc, spans, window),
        _PROBE_SCHEMA.format(docs.select("doc_id").dtypes[0][1]),
    )
    scanned = checkpoint_to_parquet(scanned, "probes")
    is_probe = col("shingle").isNotNull()
    doc_metadata = scanned.filter(~is_probe).select("doc_id", "row_key", "n_words")
    return doc_metadata, _verify_candidates(scanned.filter(is_probe), prefixes, window)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Split items into sliding windows, each with its text (`phrase`) and shingle size (`span`)."""
    if window < 1:
        raise ValueError("a window must have a word")

    def extract_windows(blocks):
        for column, item_ids in blocks:
            texts, words, hashes = _tokenize_and_hash(column)
            sizes = np.minimum(words.counts, window)
            for size in np.unique(sizes[sizes > 0]).tolist():
                counts = np.where(sizes == size, words.counts - size + 1, 0)
                starts = concat_ranges(words.bounds[:-1], counts)
                span = min(size, SHINGLE_WORDS)
                lengths = np.full(len(starts), size)
                shingle_counts = lengths - span + 1
                shingles = _hash_shingles(hashes, span)[
                    concat_ranges(starts, shingle_counts)
                ]
                yield (
                    item_ids.take(words.owners[starts]),
                    to_list_array(
                        texts.slices(words, concat_ranges(starts, lengths)),
                        counts_to_offsets(lengths),
                    ),
                    to_list_array(shingles, counts_to_offsets(shingle_counts)),
                )

    items = benchmark.select("text", "item_id")
    windows = map_blocks(
        items, extract_windows, _WINDOW_SCHEMA.format(items.dtypes[1][1])
    ).withColumns(
        {
            "phrase": array_join(col("words").cast("array<string>"), " "),
            "span": F.size("words") - F.size("shingles") + 1,
        }
    )
    return checkpoint_to_parquet(windows, "benchmark-windows")


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, spans: list[int], containment: float
) -> DataFrame:
    """Select enough of each phrase's rarest shingles that every match contains at least one."""
    phrases = windows.drop("item_id").distinct()
    phrase_shingles = phrases.select(
        "*", posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter_bc = broadcast_value(
        docs, BloomFilter.of(windows.select(explode("shingles")))
    )

    def find_benchmark_shingles(column):
        _, words, hashes = _tokenize_and_hash(column)
        return (
            (0, _find_candidate_shingles(words, hashes, span, bloom_filter_bc.value)[1])
            for span in spans
        )

    frequencies = count_values(docs.select("text"), find_benchmark_shingles)
    frequencies = frequencies.select(col("value").alias("shingle"), "count")
    rarest_first = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("count"), "offset"
    )
    num_shingles = F.size("shingles")
    ranked = phrase_shingles.join(frequencies, "shingle", "left").withColumns(
        {
            "needed": ceil(num_shingles * lit(containment).cast("decimal(10, 9)")),
            "rank": row_number().over(rarest_first),
        }
    )
    prefixes = ranked.filter(col("rank") <= num_shingles - col("needed") + 1)
    prefix_index = prefixes.select(
        "shingle", "offset", "phrase", "words", "span", "needed"
    )
    return checkpoint_to_parquet(prefix_index, "benchmark-prefixes")


def _probe_partition(
    bloom_filter_bc: Broadcast, spans: list[int], window: int, blocks: Iterator[Columns]
) -> Iterator[Columns]:
    """Emit a metadata row per document and a probe row with context words per candidate shingle."""
    for column, doc_ids, row_keys in blocks:
        texts, words, hashes = _tokenize_and_hash(column)
        yield doc_ids, row_keys, words.counts, *[pa.nulls(len(row_keys))] * 3
        for span in spans:
            positions, shingles = _find_candidate_shingles(
                words, hashes, span, bloom_filter_bc.value
            )
            doc_indices = words.bounds.searchsorted(positions, "right") - 1
            starts = np.maximum(positions - window + 1, words.bounds[doc_indices])
            lengths = (
                np.minimum(positions + window, words.bounds[doc_indices + 1]) - starts
            )
            yield (
                *(
                    pa.nulls(len(positions)),
                    row_keys.take(doc_indices),
                    words.counts[doc_indices],
                ),
                *(shingles, positions - words.bounds[doc_indices]),
                to_list_array(
                    texts.slices(words, concat_ranges(starts, lengths)),
                    counts_to_offsets(lengths),
                ),
            )


def _verify_candidates(
    probes: DataFrame, prefixes: DataFrame, window: int
) -> DataFrame:
    """Return `row_key`, `phrase` and `place` (first and last word positions) per verified match."""
    phrase_length = F.size("words")
    span = col("span")
    start = col("position") - col("offset")
    is_long_enough = col("n_words") >= phrase_length
    is_in_bounds = (start >= 0) & (start + phrase_length <= col("n_words"))
    start_in_context = least("position", lit(window - 1)) - col("offset") + 1
    candidates = probes.join(prefixes, "shingle").filter(is_long_enough & is_in_bounds)

    def shingle_matches(offset):
        doc_shingle = F.slice(
            "context", greatest(start_in_context, lit(1)).cast("int") + offset, span
        )
        return doc_shingle == F.slice("words", offset + 1, span)

    overlap = F.size(F.filter(sequence(lit(0), phrase_length - span), shingle_matches))
    match_range = struct(
        start.alias("first"), (start + phrase_length - 1).alias("last")
    ).alias("place")
    return candidates.filter(overlap >= col("needed")).select(
        "row_key", "phrase", match_range
    )


def _tokenize_and_hash(column: pa.Array) -> tuple[Texts, Spans, np.ndarray]:
    """Return lowercased texts, word spans, and a hash of each word's length, prefix and suffix."""
    texts = Texts.of(column).lower()
    words = texts.runs(texts.matches(_WORD_BYTE_CLASS))
    lengths = words.ends - words.starts
    num_bytes = np.minimum(lengths, 8)
    heads = texts.packed(words.starts, num_bytes)
    tails = texts.packed(words.ends - num_bytes, num_bytes)
    return texts, words, mix64(heads + lengths.view(np.uint64)) ^ tails


def _hash_shingles(hashes: np.ndarray, span: int) -> np.ndarray:
    """Hash every run of `span` consecutive words."""
    num_shingles = max(len(hashes) - span + 1, 0)
    combined = np.full(num_shingles, span, np.uint64)
    for offset in range(span):
        combined = mix64(combined + hashes[offset : offset + num_shingles])
    return combined.view(np.int64)


def _find_candidate_shingles(
    words: Spans, hashes: np.ndarray, span: int, bloom_filter: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return start positions and hashes of shingles that pass the filter and lie within one text."""
    shingles = _hash_shingles(hashes, span)
    starts = np.flatnonzero(bloom_filter.may_hold(shingles))
    starts = starts[
        starts + span <= words.bounds[words.bounds.searchsorted(starts, "right")]
    ]
    return starts, shingles[starts]
