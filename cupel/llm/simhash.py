"""Near-duplicate detection with SimHash, which maps similar texts to similar 64-bit fingerprints.

Fingerprints are deduplicated before comparison, so any number of exact duplicates is a single graph
node. Edges join fingerprints within a Hamming distance, and connected components form the groups.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from cupel.llm.hamming import find_near_pairs
from cupel.llm.lookups import row_key, anti_join_by_row_key
from cupel.llm.tasks import Columns, annotate, make_temp_column_name
from cupel.llm.texts import NON_WHITESPACE_BYTE_CLASS, Texts, concat_ranges
from cupel.operators.components import connected_components
from cupel.scratch import checkpoint_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `fingerprint`, where a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    A shingle is `shingle_words` words (or all words of a shorter text) joined by spaces, with A-Z
    lowercased. Words are split on ASCII whitespace. A text without words has fingerprint 0.
    """
    return annotate(
        docs,
        ["text"],
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `fingerprint`, `component_id` and `is_first` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the minimum
    `doc_id` in the connected component, and is null only if all its ids are null. `is_first` flags
    the row with that id and any exact duplicates of that row.
    """
    hashed_df = with_fingerprint(
        docs.select("doc_id", row_key(), "text"), shingle_words
    )
    hashed_df = checkpoint_to_parquet(hashed_df.drop("text"), "fingerprints")
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    nodes_df = checkpoint_to_parquet(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")), "nodes"
    )

    components_df = connected_components(find_near_pairs(nodes_df, max_distance)).toDF(
        "fingerprint", "component"
    )
    leaders = nodes_df.join(components_df, "fingerprint").groupBy("component")
    leaders = checkpoint_to_parquet(
        leaders.agg(F.min("first").alias("leader")), "leaders"
    )
    canonical_row = coalesce("leader", "first").alias("first")
    canonical_df = nodes_df.join(
        components_df.join(leaders, "component"), "fingerprint", "left"
    )
    # Both join sides are read directly from tables, so Spark can split a skewed group of duplicates.
    joined_df = hashed_df.join(
        checkpoint_to_parquet(
            canonical_df.select("fingerprint", canonical_row), "firsts"
        ),
        "fingerprint",
    )
    return joined_df.select(
        *(
            "doc_id",
            "row_key",
            "fingerprint",
            col("first.doc_id").alias("component_id"),
        ),
        (col("row_key") == col("first.row_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the minimum `doc_id`, preserving all columns."""
    grouped = find_near_duplicate_groups(docs, shingle_words, max_distance).groupBy(
        "row_key", "is_first"
    )
    duplicates_df = grouped.count().filter(~col("is_first") | (col("count") > 1))
    duplicates_df = checkpoint_to_parquet(duplicates_df, "surplus-rows")
    unique_df = anti_join_by_row_key(docs, duplicates_df)
    restore_keys_df = duplicates_df.filter("is_first").select("row_key")
    if restore_keys_df.isEmpty():
        return unique_df
    # The anti join drops every copy of a canonical row that has exact duplicates, so restore one.
    key_col = make_temp_column_name()
    restored_df = docs.withColumn(key_col, row_key()).join(
        restore_keys_df.toDF(key_col), key_col, "semi"
    )
    return unique_df.union(restored_df.dropDuplicates([key_col]).drop(key_col))


def _compute_fingerprints(shingle_words: int, column: pa.Array) -> Columns:
    texts = Texts.of(column).lower()
    words = texts.runs(texts.matches(NON_WHITESPACE_BYTE_CLASS))
    normalized = Texts.of(texts.slices(words), after=b" ")
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    all_first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    all_doc_indices = np.repeat(np.arange(len(texts)), shingle_counts)

    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(all_first_words), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        first_words = all_first_words[batch]
        doc_indices = all_doc_indices[batch]
        starts = normalized.bounds[first_words]
        ends = normalized.bounds[first_words + shingle_sizes[doc_indices]] - 1
        shingles = map(
            normalized.raw.__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(first_words)
        )
        # Converting a byte histogram to bit counts is much cheaper than counting bits directly.
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                doc_indices * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += (
                histogram.reshape(-1, 256).astype(float) @ _BYTE_TO_BITS
            )
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]
