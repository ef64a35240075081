"""Test that caching and eviction never change a memoized function's results."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.memo import MAX_KEY_BYTES, ColumnMemoizer

WORDS = st.text("aé\x00", max_size=3) | st.just("x" * (MAX_KEY_BYTES + 1))
BLOCKS = st.lists(st.lists(WORDS, max_size=30), max_size=6)


def reverse_with_memo(blocks, capacity):
    """Return the reversed words for each block and the words that missed the cache."""
    cache_misses = []

    def reverse(words):
        cache_misses.extend(words)
        return pa.array([word[::-1] for word in words], pa.string())

    memoizer = ColumnMemoizer(reverse, capacity)
    return [
        memoizer(pa.array(block, pa.large_binary())).to_pylist() for block in blocks
    ], cache_misses


@settings(deadline=None)
@given(BLOCKS, st.integers(2, 50))
def test_results_match_uncached_function_at_any_capacity(blocks, capacity):
    results, _ = reverse_with_memo(blocks, capacity)
    assert results == [[word[::-1] for word in block] for block in blocks]


@settings(deadline=None)
@given(BLOCKS)
def test_each_word_is_computed_once_within_cache_capacity(blocks):
    _, cache_misses = reverse_with_memo(blocks, 1_000)
    assert sorted(cache_misses) == sorted({word for block in blocks for word in block})
