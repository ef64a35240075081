"""Compare token counts and ids with the `tokenizers` library."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm.memo import ColumnMemoizer
from cupel.llm.token_counts import MergeRules, with_token_counts
from cupel.llm.vocabulary import Encoder, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    documents_from_rows,
    with_extra_columns,
)

# Text fragments that exercise edge cases at chunk boundaries.
FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\u00a0\u1680\u180e\u2003\u2028\u3000.,!?;:'\"<|>-é数🙂09",
    *("  ", "\n\n", "the", "Word", "'s", "'ll", "...", "<|endoftext|>", "aaaa"),
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary, end_id=0)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_chunked_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [[*library_ids(text), 0] for text in texts]


def test_non_byte_level_tokenizer_encodes_full_text_and_rejects_counting(spark):
    word_vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    text = "Hello,  WORLD.\nIt's here!"
    expected = (
        Tokenizer.from_str(word_vocabulary.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert Encoder(word_vocabulary, 7).encode(pa.array([text]))[0].tolist() == [
        *expected,
        7,
    ]
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(documents_from_rows(spark, []), word_vocabulary)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    symbols = ["a", "b", "c", "bc", "ab", "aa", "aaa", "abc"]
    model = {
        "vocab": {symbol: token_id for token_id, symbol in enumerate(symbols)},
        "merges": ["b c", "a b", "a a", "aa a", "ab c"],
    }
    counts = [
        MergeRules(model).count(word)
        for word in ("", "a", "abc", "aaa", "aaaa", "abab")
    ]
    assert counts == [0, 1, 2, 1, 2, 2]


def test_token_counts_match_tokenizers_library(spark, vocabulary, library_ids):
    rng = random.Random(0)
    random_rows = [(n, "".join(rng.choices(FRAGMENTS, k=30)), None) for n in range(500)]
    rows = [*EDGE_CASE_ROWS, *random_rows, (7, "ab" * 50_000, None)]
    docs = with_extra_columns(documents_from_rows(spark, rows), "n_tokens", "N_BYTES")
    counts_df = with_token_counts(docs, vocabulary).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text, _ in rows
    ]
    assert normalize_rows(counts_df.collect()) == normalize_rows(expected)


def test_full_cache_evicts_rare_keys_and_returns_correct_values():
    computed_keys = []

    def compute_lengths(keys):
        computed_keys.extend(keys)
        return pa.array(map(len, keys), pa.int32())

    memoizer = ColumnMemoizer(compute_lengths, capacity=6)
    for batch_index in range(20):
        keys = ["the"] * 5 + [
            f"rare{batch_index}{'x' * padding}" for padding in (0, 1, 2, 99)
        ]
        assert memoizer(pa.array(keys, pa.large_binary())).to_pylist() == list(
            map(len, keys)
        )
    assert computed_keys.count("the") == 1
