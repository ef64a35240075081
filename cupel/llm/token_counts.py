"""Exact byte-pair encoding (BPE) token counts, without materializing token ids."""

import json
import re
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from cupel.llm.memo import MEMO_BLOCK_BYTES, ColumnMemoizer
from cupel.llm.tasks import Columns, annotate, broadcast_value
from cupel.llm.texts import Texts, segment_sum
from cupel.llm.vocabulary import Vocabulary

# A heap entry is packed into one integer: merge rank * radix + position of the left symbol.
_POSITION_RADIX = 1 << 32

# Placeholder symbol for positions past either end of a word and for those removed by a merge.
_SENTINEL = -1


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` (byte-level BPE token count) to every row.

    No special tokens are added, but one that appears in a text counts as a single token, as in the
    `tokenizers` library. Both counts are 0 for null or empty text. Requires no shuffle.
    """
    if not vocabulary.is_byte_level:
        raise ValueError(
            "tokens can only be counted for a plain byte-level BPE vocabulary"
        )
    broadcast_counter = broadcast_value(docs, _TokenCounter(vocabulary))
    return annotate(
        docs,
        ["text"],
        lambda texts: broadcast_counter.value.count(texts),
        "n_bytes long, n_tokens long",
        MEMO_BLOCK_BYTES,
    )


class MergeRules:
    """The ranked merge rules of a BPE model."""

    def __init__(self, model: dict):
        self._symbols: dict[str, int] = model["vocab"]
        # Maps left symbol -> right symbol -> scaled merge rank. The last entry is for `_SENTINEL`.
        self._partners: list[dict[int, int]] = [
            {} for _ in range(max(self._symbols.values()) + 2)
        ]
        self._results: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"], start=1):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._partners[self._symbols[left]][self._symbols[right]] = (
                rank * _POSITION_RADIX
            )
            self._results[rank * _POSITION_RADIX] = self._symbols[left + right]

    def count(self, word: str) -> int:
        """Count the tokens in a word of byte symbols: its length minus the merges applied.

        The symbols form a doubly linked list, and a heap orders adjacent pairs by rank and
        position. Entries invalidated by an earlier merge are skipped when popped, so a word of
        n bytes takes O(n log n) time.
        """
        pair_ranks, merged_symbols, n_tokens = self._partners, self._results, len(word)
        symbols = [*map(self._symbols.__getitem__, word), _SENTINEL]
        prev_positions = list(range(-1, n_tokens))
        next_positions = list(range(1, n_tokens + 1))
        heap = [
            rank + left
            for left in range(n_tokens - 1)
            if (rank := pair_ranks[symbols[left]].get(symbols[left + 1]))
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry % _POSITION_RADIX
            right = next_positions[left]
            if pair_ranks[symbols[left]].get(symbols[right]) != entry - left:
                continue
            merged = symbols[left] = merged_symbols[entry - left]
            symbols[right] = _SENTINEL
            prev_pos = prev_positions[left]
            next_pos = next_positions[right]
            next_positions[left], prev_positions[next_pos] = next_pos, left
            n_tokens -= 1
            if rank := pair_ranks[symbols[prev_pos]].get(merged):
                heappush(heap, rank + prev_pos)
            if rank := pair_ranks[merged].get(symbols[next_pos]):
                heappush(heap, rank + left)
        return n_tokens


class _TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def count(self, column: pa.Array) -> Columns:
        texts = Texts.of(column)
        chunks, offsets = self._vocabulary.chunks(texts)
        return np.diff(texts.bounds), segment_sum(
            self._memo(chunks).to_numpy(), offsets
        )

    @cached_property
    def _memo(self) -> ColumnMemoizer:
        rules = MergeRules(json.loads(self._vocabulary.definition)["model"])
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        special_tokens = sorted(self._vocabulary.special_strings, key=len, reverse=True)
        special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

        def count_tokens(chunk):
            parts = special_pattern.split(chunk)
            n_tokens = len(parts) - 1
            for part in parts:
                for word, _ in pre_tokenize(part):
                    n_tokens += rules.count(word)
            return n_tokens

        return ColumnMemoizer(
            lambda chunks: pa.array(
                [count_tokens(chunk) for chunk in chunks], pa.int32()
            )
        )
