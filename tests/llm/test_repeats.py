"""Test sorted runs, and check repeated substring detection against brute-force window counts."""

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import repeats, sorted_runs
from cupel.llm.lookups import row_key
from cupel.llm.suffixes import SuffixExtractor, deduplicate_suffixes
from cupel.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    documents_from_texts,
    documents_from_rows,
    generate_text,
    with_extra_columns,
)

many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def reference_coverage(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [raw[pos : pos + length] for pos in range(len(raw) - length + 1)]
        for raw in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        expand_ranges(
            (pos, pos + length)
            for pos, window in enumerate(doc_windows)
            if counts[window] > 1
        )
        for doc_windows in windows
    ]


def expand_ranges(ranges):
    return {position for start, end in ranges for position in range(start, end)}


def sparse_coverage(extractor, block):
    keys, spans = [bytes([index]) * 16 for index in range(len(block))], []
    run = sorted_runs.build_sorted_run(extractor.entries(block, keys))
    spans += list(extractor.repeats(deduplicate_suffixes(run, spans)))
    return [expand_ranges(span[1:] for span in spans if span[0] == key) for key in keys]


@many_examples
@given(st.lists(st.lists(st.text("ab", max_size=40).map(str.encode)), max_size=9))
def test_merging_encoded_runs_returns_sorted_keys_with_common_prefix_lengths(keys):
    runs = [
        list(sorted_runs.build_sorted_run((key, key[::-1]) for key in run_keys))
        for run_keys in keys
    ]
    merged = sorted_runs.merge(
        [sorted_runs.decode(sorted_runs.encode(run)) for run in runs]
    )
    sorted_keys = sorted(key for run_keys in keys for key in run_keys)
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_keys], sorted_keys)
    ]
    assert list(merged) == [
        (length, key, key[::-1]) for length, key in zip(prefix_lengths, sorted_keys)
    ]


def test_merge_does_not_rescan_known_prefixes(monkeypatch):
    prefix, rng = b"x" * 100, random.Random(0)
    keys = [[prefix + rng.randbytes(4) for _ in range(700)] for _ in range(5)]
    encoded_runs = [
        sorted_runs.encode(list(sorted_runs.build_sorted_run(zip(run_keys, run_keys))))
        for run_keys in keys
    ]
    starts = []
    original_common_prefix = sorted_runs.common_prefix
    monkeypatch.setattr(
        sorted_runs,
        "common_prefix",
        lambda *args: starts.append(args[2]) or original_common_prefix(*args),
    )
    merged = [
        key
        for _, key, _ in sorted_runs.merge(list(map(sorted_runs.decode, encoded_runs)))
    ]
    assert merged == sorted(key for run_keys in keys for key in run_keys)
    assert sum(start < len(prefix) for start in starts) == len(keys) - 1


@many_examples
@given(st.integers(1, 40), st.randoms(use_true_random=False), st.booleans())
def test_sparse_coverage_matches_reference_with_and_without_hot_cores(
    length, rng, use_hot_cores
):
    parts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(5)]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 5))) for _ in range(6)]
    block, extractor = Texts.of(pa.array(texts)), SuffixExtractor(length)
    if use_hot_cores:
        anchors = [anchor for _, anchor in extractor.anchors(block)]
        cores = {
            core
            for anchor in anchors
            for core, _ in extractor.divisible(block.raw, anchor)
        }
        extractor = SuffixExtractor(length, [core for core in cores if sum(core) % 4])
    assert sparse_coverage(extractor, block) == reference_coverage(texts, length)


@many_examples
@given(st.integers(1, 60), st.randoms(use_true_random=False))
def test_sparse_coverage_matches_reference_on_periodic_text(length, rng):
    units = ["".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(3)]

    def generate_periodic_text():
        return (rng.choice(units) * 300)[rng.randint(0, 7) : rng.randint(0, 300)]

    texts = [
        rng.choice(["", "x", "yz"]).join(generate_periodic_text() for _ in range(3))
        for _ in range(3)
    ]
    assert sparse_coverage(
        SuffixExtractor(length), Texts.of(pa.array(texts))
    ) == reference_coverage(texts, length)


@pytest.mark.parametrize("unit", ["=", "ha ", "buy now! "])
def test_periodic_text_needs_no_more_suffixes_than_prose(unit):
    text = f"<{unit * (150_000 // len(unit))}>"
    block = Texts.of(pa.array([text]))
    extractor = SuffixExtractor(400)
    assert len(list(extractor.anchors(block))) < len(text) / 170
    assert sparse_coverage(extractor, block) == [set(range(1, len(text) - 1))]


def make_texts_with_passage(count, passage):
    return [
        f"{generate_text(n, 12)} {passage} {generate_text(-n - 1, 12)}"
        for n in range(count)
    ]


def test_splitting_hot_cores_reduces_skew():
    block = Texts.of(
        pa.array(make_texts_with_passage(1000, generate_text(7, 12, "south")))
    )
    baseline = SuffixExtractor(60)
    keys = [n.to_bytes(16, "big") for n in range(1000)]
    distinct_pairs = {
        pair
        for _, anchor in baseline.anchors(block)
        for pair in baseline.divisible(block.raw, anchor)
    }
    hot_cores = [
        core
        for core, count in Counter(core for core, _ in distinct_pairs).items()
        if count > 20
    ]

    def get_max_group_size(extractor):
        run = deduplicate_suffixes(
            sorted_runs.build_sorted_run(extractor.entries(block, keys)), []
        )
        return max(Counter(extractor.core(key) for _, key, _ in run).values())

    assert get_max_group_size(baseline) > 500
    assert get_max_group_size(SuffixExtractor(60, hot_cores)) <= 20


def test_multi_stage_shuffle_matches_reference_on_skewed_input(spark):
    texts = (
        make_texts_with_passage(300, generate_text(7, 8, "south"))
        + [generate_text(8, 40)] * 30
    )
    docs = documents_from_texts(spark, texts)
    spans = repeats.find_repeats(docs, min_bytes=60, bucket_size=300, fan_out=3)
    joined = (
        docs.select("doc_id", row_key())
        .join(spans, "row_key", "left")
        .orderBy("doc_id")
    )
    assert [
        expand_ranges(row.marks or ()) for row in joined.collect()
    ] == reference_coverage(texts, 60)


def test_removing_400_byte_repeats_matches_brute_force(spark):
    passage = generate_text(60, 100)
    rows = [
        *EDGE_CASE_ROWS,
        *[(10, f"1{passage[:399]}1", None), (11, f"2{passage[:399]}2", None)],
        *[
            (12, f"3{passage[-400:]}3", None),
            (13, f"4{passage[-400:]}4{generate_text(61, 9)}", None),
        ],
        *[
            (14, generate_text(62, 99)[:300], None),
            (15, generate_text(62, 99)[300:], None),
        ],
        (16, generate_text(62, 99), None),
        (
            17,
            f"{generate_text(63, 80)} 5 {generate_text(64, 80)} 6 {generate_text(63, 80)}",
            None,
        ),
    ]
    docs = with_extra_columns(
        documents_from_rows(spark, rows), "removed", "marks", "row_key"
    )
    expected = []
    for (doc_id, text, _), removed in zip(
        rows, reference_coverage([row[1] for row in rows], 400)
    ):
        remainder = bytes(
            byte for pos, byte in enumerate((text or "").encode()) if pos not in removed
        )
        starts = removed - {pos + 1 for pos in removed}
        ends = {pos + 1 for pos in removed} - removed
        expected.append((doc_id, list(zip(sorted(starts), sorted(ends))), remainder))
    actual = repeats.with_repeats_removed(docs).collect()
    assert normalize_rows(
        (r.doc_id, [*map(tuple, r.removed)], r.remainder) for r in actual
    ) == normalize_rows(expected)


def test_remove_repeats_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(70, 20)
    texts = [
        f"one é{passage}é end",
        f"two ©{passage}è fin",
        f" {passage}\n",
        None,
        "",
        "other",
    ]
    docs = with_extra_columns(
        documents_from_texts(spark, texts), "remainder", "document"
    )
    result = repeats.remove_repeats(docs, min_bytes=50)
    assert result.columns == docs.columns
    assert normalize_rows(result.select("doc_id", "text", "remainder").collect()) == [
        (doc_id, text, "remainder")
        for doc_id, text in [
            (0, "one  end"),
            (1, "two  fin"),
            (3, None),
            (4, ""),
            (5, "other"),
        ]
    ]


def test_rejects_zero_length_window():
    with pytest.raises(ValueError, match="0 bytes"):
        SuffixExtractor(0)
