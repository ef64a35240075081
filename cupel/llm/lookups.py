"""Join results back to documents, using Bloom filters to avoid shuffling most unmatched rows."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    concat,
    conv,
    expr,
    lit,
    lpad,
    substring,
    unhex,
    xxhash64,
)

from cupel.llm.tasks import make_temp_column_name

# Bloom filters get one 64-bit word per member, up to 16 MiB. Beyond that, false positives increase.
MAX_FILTER_WORDS = 1 << 21

# Offsets of the three 6-bit hash fields that select which bits to set within a word.
_BLOOM_HASH_SHIFTS = (40, 46, 52)


class BloomFilter(NamedTuple):
    """A probabilistic set of hashes with occasional false positives and no false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of 64-bit hashes. Scans the input twice."""
        num_words, nonzero_words = _build_bloom_filter_words(hashes)
        word_indices, bits = (
            column.to_numpy() for column in nonzero_words.toArrow().columns
        )
        words = np.zeros(num_words, np.int64)
        words[word_indices] = bits
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is False for hashes that are definitely not in the set."""
        hashes = hashes.view(np.int64)
        words = self.words[hashes & (len(self.words) - 1)]
        might_contain = 1
        for shift in _BLOOM_HASH_SHIFTS:
            might_contain &= words >> (hashes >> shift & 63)
        return might_contain.astype(bool)


def row_key() -> Column:
    """Return a 16-byte join key that distinguishes documents even with null or duplicate ids.

    Rows with the same id and text share a key and are treated as interchangeable.
    """
    hex_hashes = (
        lpad(F.hex(xxhash64(col_name)), 16, "0") for col_name in ("doc_id", "text")
    )
    return unhex(concat(*hex_hashes)).alias("row_key")


def join_by_row_key(
    docs: DataFrame, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join `lookup_df` on the row key, adding its value as `output_col` (null if unmatched).

    `lookup_df` must be materialized and have two columns: a unique `row_key` and the value.
    A Bloom filter on its document id hashes lets nearly all unmatched documents bypass the join.
    """
    key_col = make_temp_column_name()
    word_col = make_temp_column_name()
    bits_col = make_temp_column_name()
    id_hashes = lookup_df.select(
        conv(F.hex(substring("row_key", 1, 8)), 16, -10).cast("long")
    )
    num_words, nonzero_words = _build_bloom_filter_words(id_hashes)
    word_index = xxhash64("doc_id").bitwiseAND(num_words - 1)
    bit_mask = _bloom_bit_mask("xxhash64(doc_id)")
    docs_with_bits = docs.drop(output_col).join(
        broadcast(nonzero_words.toDF(word_col, bits_col)),
        word_index == col(word_col),
        "left",
    )
    is_candidate = col(bits_col).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    renamed_lookup = lookup_df.toDF(key_col, output_col)
    joined = (
        docs_with_bits.filter(is_candidate)
        .join(renamed_lookup, row_key() == col(key_col), "left")
        .drop(key_col)
    )
    typed_null = lit(None).cast(renamed_lookup.schema[output_col].dataType)
    return joined.union(
        docs_with_bits.filter(~is_candidate).withColumn(output_col, typed_null)
    ).drop(word_col, bits_col)


def anti_join_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return documents whose `row_key` is not in `keys`, a materialized table of distinct keys."""
    match_col = make_temp_column_name()
    joined = join_by_row_key(docs, keys.select("row_key", lit(True)), match_col)
    return joined.filter(col(match_col).isNull()).drop(match_col)


def _build_bloom_filter_words(hashes: DataFrame) -> tuple[int, DataFrame]:
    """Return the filter size in words and a DataFrame of each nonzero word's index and bits."""
    num_words = min(1 << hashes.count().bit_length(), MAX_FILTER_WORDS)
    by_word = hashes.toDF("hash").groupBy(
        col("hash").bitwiseAND(num_words - 1).alias("word")
    )
    return num_words, by_word.agg(bit_or(_bloom_bit_mask("hash")).alias("bits"))


def _bloom_bit_mask(hash_sql: str) -> Column:
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    return expr(" | ".join(bit_exprs))
