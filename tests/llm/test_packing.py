"""Test that both packing strategies emit every token of every document exactly once."""

import random
from collections import defaultdict

import numpy as np
import pyarrow.dataset as ds
import pytest

from cupel.llm import matrices, packing
from cupel.llm.vocabulary import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    documents_from_texts,
    documents_from_rows,
    generate_text,
    with_extra_columns,
)

EOS_TOKEN_ID = 50_256


@pytest.fixture
def encoder(vocabulary):
    return Encoder(vocabulary, EOS_TOKEN_ID)


def test_chunks_are_contiguous_and_reconstruct_documents(spark, encoder, library_ids):
    docs = with_extra_columns(
        documents_from_rows(spark, EDGE_CASE_ROWS, partitions=20),
        "ids",
        "start",
        "part",
    )
    chunks = packing.concatenate_and_chunk(docs, encoder, length=64)
    stream_offset, reconstructed = 0, []
    for chunk in chunks.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (chunk.sequence_id, chunk.offset) == divmod(stream_offset, 64)
        assert 0 < chunk.length == len(ids) <= 64 - chunk.offset
        if chunk.start == 0:
            reconstructed.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(ids)
        stream_offset += chunk.length
    expected = [
        (doc_id, [*library_ids(text), EOS_TOKEN_ID])
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert normalize_rows(reconstructed) == normalize_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    assert "Exchange" not in chunks._jdf.queryExecution().executedPlan().toString()


def test_sequences_are_padded_and_record_document_boundaries(
    spark, encoder, library_ids
):
    docs = documents_from_texts(spark, ["one two three", "four five six"], partitions=1)
    chunks = packing.concatenate_and_chunk(
        docs.sortWithinPartitions("doc_id"), encoder, length=5
    )
    first, second = (
        packing.assemble_sequences(chunks, pad_id=9, length=5)
        .orderBy("sequence_id")
        .collect()
    )
    expected_ids = [
        *library_ids("one two three"),
        EOS_TOKEN_ID,
        *library_ids("four five six"),
        EOS_TOKEN_ID,
        9,
        9,
    ]
    assert np.frombuffer(first.ids + second.ids, "<u4").tolist() == expected_ids
    assert list(map(tuple, first.boundaries)) == [(0, 4, 0, 0, 4), (4, 1, 1, 0, 4)]
    assert (second.n_tokens, list(map(tuple, second.boundaries))) == (
        3,
        [(0, 3, 1, 1, 4)],
    )


@pytest.mark.parametrize("length", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(length):
    sizes = random.Random(length).choices(range(1, length + 1), k=400)
    free_capacities = []
    for size in sorted(sizes, reverse=True):
        if candidates := [capacity for capacity in free_capacities if capacity >= size]:
            free_capacities[free_capacities.index(min(candidates))] -= size
        else:
            free_capacities.append(length - size)
    row_indices = matrices.best_fit_decreasing(np.array(sizes), length)
    assert sorted(length - np.bincount(row_indices, sizes)) == sorted(free_capacities)


def test_best_fit_packs_each_segment_once_and_splits_only_long_documents(
    spark, encoder, library_ids
):
    docs = with_extra_columns(
        documents_from_rows(spark, EDGE_CASE_ROWS), "input_ids", "sequence_id"
    )
    rows = matrices.pack_best_fit(docs, encoder, length=100, pool_tokens=1).collect()
    segments = []
    for row in rows:
        ids, positions = (
            np.frombuffer(row[name], "<u2") for name in ("input_ids", "position_ids")
        )
        bounds = row.cu_seqlens
        assert (len(ids), bounds[0], bounds[-1]) == (100, 0, row.n_tokens)
        assert set(ids[row.n_tokens :]) <= {EOS_TOKEN_ID}
        assert positions.tolist() == [
            pos for size in np.diff([*bounds, 100]) for pos in range(size)
        ]
        for doc_id, start, low, high in zip(
            row.doc_ids, row.doc_starts, bounds, bounds[1:]
        ):
            segments.append((doc_id, start, ids[low:high].tolist()))
    encoded = [
        (doc_id, [*library_ids(text), EOS_TOKEN_ID])
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert normalize_rows(segments) == normalize_rows(
        (doc_id, start, ids[start : start + 100])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    )
    assert len({row.sequence_id for row in rows}) == len(rows)


def test_written_files_load_as_matrices_with_little_padding(spark, encoder, tmp_path):
    docs = documents_from_texts(
        spark, [generate_text(n, 1 + n % 70) for n in range(700)], partitions=2
    )
    written = matrices.write_matrices(docs, str(tmp_path / "ids"), encoder, length=256)
    (batch,) = ds.dataset(tmp_path / "ids").to_table().combine_chunks().to_batches()
    ids, positions, bounds = matrices.to_packed_batch(batch, length=256)
    assert ids.shape == positions.shape == (written.count(), 256)
    assert bounds.tolist() == [*np.flatnonzero(positions == 0), ids.size]
    # Bin-packing lower bound: two segments can't share a row if their total size exceeds its length.
    sizes = np.concatenate([np.diff(row) for row in batch["cu_seqlens"].to_pylist()])
    min_rows = max(
        (sizes > 256 - threshold).sum()
        + sizes[(sizes >= threshold) & (sizes <= 256 - threshold)].sum() / 256
        for threshold in range(129)
    )
    assert len(ids) < 1.02 * min_rows
