"""Pack token ids into training matrices, using best-fit decreasing to reduce document splits.

Follows Ding et al., "Fewer truncations improve language modeling" (ICML 2024). Only documents
longer than a row are split. Segments are placed longest first, each into the row with the smallest
remaining capacity that fits it. A segment tree indexed by remaining capacity finds that row.

Each task packs its own documents in size-limited pools, so no shuffle is needed. A pool fills
thousands of rows, which makes packing nearly as efficient as it would be over the whole corpus.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from cupel.folders import escape_glob_path
from cupel.llm.memo import MEMO_BLOCK_BYTES
from cupel.llm.packing import SEQUENCE_LENGTH
from cupel.llm.tasks import Columns, map_blocks, broadcast_value
from cupel.llm.texts import (
    Texts,
    to_binary_array,
    counts_to_offsets,
    to_list_array,
    concat_ranges,
    segment_sum,
)
from cupel.llm.vocabulary import Encoder
from cupel.operators.frames import input_bytes

POOL_TOKENS = 1 << 23

# Small partitions pack poorly, so partitions are coalesced (without a shuffle) to a target size of
# pool_tokens / _POOL_TOKENS_PER_BYTE stored bytes each.
_POOL_TOKENS_PER_BYTE = 8
_MAX_TASKS = 2**31 - 1

# A sequence id is the partition id shifted left by this many bits, plus a per-task counter.
_TASK_SHIFT = 33
_TOKENS_PER_BATCH = 1 << 20

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<{}>, doc_starts array<long>"
)


class PackedBatch(NamedTuple):
    """Token and position matrices, with offsets into the flattened rows (padding included)."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray


def pack_best_fit(
    docs: DataFrame,
    encoder: Encoder,
    length: int = SEQUENCE_LENGTH,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Return one row per sequence, with `n_tokens` real tokens padded to `length` with EOS ids.

    `input_ids` and `position_ids` are little-endian uint16, or uint32 if needed. Positions restart
    at 0 for each segment and for the padding. Segment i spans `cu_seqlens[i]` to
    `cu_seqlens[i + 1]` and holds the tokens of `doc_ids[i]` starting at `doc_starts[i]`. Every
    input token is stored exactly once; a null or empty text is encoded as a single EOS id.
    """
    if length < 1:
        raise ValueError("a sequence must have room for a token")
    pack_fn = partial(
        _pack_partition, broadcast_value(docs, encoder), length, pool_tokens
    )
    schema = _SEQUENCE_SCHEMA.format(docs.select("doc_id").dtypes[0][1])
    num_partitions = min(
        1 + input_bytes(docs) * _POOL_TOKENS_PER_BYTE // pool_tokens, _MAX_TASKS
    )
    return map_blocks(
        docs.select("text", "doc_id").coalesce(num_partitions),
        pack_fn,
        schema,
        MEMO_BLOCK_BYTES,
    )


def write_matrices(
    docs: DataFrame, path: str, encoder: Encoder, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Write the output of `pack_best_fit` as Parquet to a new directory and read it back.

    Spark commits each file atomically, so executor loss leaves no partial or duplicate files.
    """
    sequences = pack_best_fit(docs, encoder, length)
    sequences.write.option("parquet.enable.dictionary", "false").parquet(path)
    return docs.sparkSession.read.schema(sequences.schema).parquet(
        escape_glob_path(path)
    )


def to_packed_batch(
    batch: pa.RecordBatch, length: int = SEQUENCE_LENGTH
) -> PackedBatch:
    """Convert a non-empty batch of stored sequences to inputs for variable-length attention."""

    def to_matrix(col_name):
        data = Texts.of(batch[col_name]).data
        return data.view(f"<u{len(data) // (len(batch) * length)}").reshape(
            len(batch), length
        )

    offsets = batch["cu_seqlens"]
    batch_offsets = (
        offsets.flatten().to_numpy()
        + length * pc.list_parent_indices(offsets).to_numpy()
    )
    cu_seqlens = np.union1d(batch_offsets, len(batch) * length).astype(np.int32)
    return PackedBatch(to_matrix("input_ids"), to_matrix("position_ids"), cu_seqlens)


class CapacitySegmentTree:
    """An index of open rows by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, row: int, capacity: int) -> None:
        """Insert a row with the given remaining capacity."""
        self._rows[capacity].append(row)
        self._set_leaf(capacity, capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the (row, capacity) with the smallest capacity >= `size`, or return None."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < size)
        capacity = node - self._leaves
        if len(self._rows[capacity]) == 1:
            self._set_leaf(capacity, 0)
        return self._rows[capacity].pop(), capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """Assign each segment of 1 to `length` tokens a zero-based row index. Ties keep input order."""
    tree = CapacitySegmentTree(length)
    assigned_rows = np.empty(len(sizes), np.int64)
    num_rows = 0
    longest_first = np.argsort(-sizes, kind="stable")
    for segment, size in zip(longest_first.tolist(), sizes[longest_first].tolist()):
        row, capacity = tree.take(size) or (num_rows, length)
        num_rows = max(num_rows, row + 1)
        assigned_rows[segment] = row
        if capacity > size:
            tree.add(row, capacity - size)
    return assigned_rows


class _SegmentPool(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    sizes: np.ndarray


def _iter_pools(
    encoder: Encoder, pool_tokens: int, blocks: Iterator[Columns]
) -> Iterator[_SegmentPool]:
    def flush_buffer():
        doc_ids, token_ids, sizes = zip(*buffer)
        buffer.clear()
        return _SegmentPool(
            pa.concat_arrays(doc_ids), np.concatenate(token_ids), np.concatenate(sizes)
        )

    buffer: list[_SegmentPool] = []
    for texts, doc_ids in blocks:
        token_ids, offsets = encoder.encode(texts)
        buffer.append(
            _SegmentPool(pa.concat_arrays([doc_ids]), token_ids, np.diff(offsets))
        )
        if sum(len(chunk.ids) for chunk in buffer) >= pool_tokens:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _pack_partition(
    encoder_bc: Broadcast, length: int, pool_tokens: int, blocks: Iterator[Columns]
) -> Iterator[Columns]:
    next_id = TaskContext.get().partitionId() << _TASK_SHIFT
    for pool in _iter_pools(encoder_bc.value, pool_tokens, blocks):
        for columns in _pack_pool(pool, length, encoder_bc.value.end_id):
            yield next_id + np.arange(len(columns[0])), *columns
            next_id += len(columns[0])


def _pack_pool(pool: _SegmentPool, length: int, pad_id: int) -> Iterator[Columns]:
    segment_counts = -(-pool.sizes // length)
    doc_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)
    doc_starts = concat_ranges(0, segment_counts) * length
    sizes = np.minimum(pool.sizes[doc_indices] - doc_starts, length)
    source_offsets = counts_to_offsets(pool.sizes)[doc_indices] + doc_starts
    assigned_rows = best_fit_decreasing(sizes, length)
    segments_by_row = np.argsort(assigned_rows, kind="stable")
    row_offsets = counts_to_offsets(np.bincount(assigned_rows))

    rows_per_batch = -(-_TOKENS_PER_BATCH // length)
    for first_row in range(0, len(row_offsets) - 1, rows_per_batch):
        offsets = row_offsets[first_row : first_row + rows_per_batch + 1]
        segments = segments_by_row[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        yield (
            *_fill_rows(
                pool.ids,
                source_offsets[segments],
                sizes[segments],
                offsets,
                length,
                pad_id,
            ),
            to_list_array(pool.doc_ids.take(doc_indices[segments]), offsets),
            to_list_array(doc_starts[segments], offsets),
        )


def _fill_rows(
    token_ids: np.ndarray,
    source_offsets: np.ndarray,
    sizes: np.ndarray,
    row_offsets: np.ndarray,
    length: int,
    pad_id: int,
) -> Columns:
    """Build token counts, ids, positions and `cu_seqlens` for segments grouped by `row_offsets`."""
    token_counts = segment_sum(sizes, row_offsets)
    position_ids = np.arange(length) - token_counts[:, None]
    token_mask = position_ids < 0
    position_ids[token_mask] = concat_ranges(0, sizes)
    input_ids = np.full(token_mask.shape, pad_id, token_ids.dtype)
    input_ids[token_mask] = token_ids[concat_ranges(source_offsets, sizes)]
    segment_ends = np.cumsum(sizes) - np.repeat(
        counts_to_offsets(token_counts)[:-1], np.diff(row_offsets)
    )
    row_numbers = np.arange(len(row_offsets))
    return (
        token_counts,
        to_binary_array(input_ids, row_numbers * length),
        to_binary_array(
            position_ids.astype("<u2" if length <= 1 << 16 else "<u4"),
            row_numbers * length,
        ),
        to_list_array(
            np.insert(segment_ends, row_offsets[:-1], 0), row_offsets + row_numbers
        ),
    )
