"""Test SimHash fingerprints, near-duplicate pairs and groups against an all-pairs comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cupel.llm import hamming, simhash
from cupel.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    documents_from_rows,
    generate_text,
    with_extra_columns,
)


def signed(value):
    return value - 2**64 * (value >= 2**63)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    bits = (
        bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in bits))


def reference_groups(fingerprints):
    groups = [{fingerprint} for fingerprint in set(fingerprints)]
    for left, right in combinations(set(fingerprints), 2):
        if hamming_distance(left, right) <= 2:
            connected = [group for group in groups if group & {left, right}]
            groups = [group for group in groups if group not in connected] + [
                set().union(*connected)
            ]
    return groups


@pytest.mark.parametrize(
    ("limit", "parts", "probe_cost"),
    [(2, None, 32), (2, None, 0.02), (3, 5, 1), (2, 2, 32)],
)
def test_near_pairs_match_brute_force_for_any_thresholds(
    spark, monkeypatch, limit, parts, probe_cost
):
    monkeypatch.setattr(hamming, "PROBE_COST", probe_cost)
    rng, values = random.Random(2), {0, 2**64 - 1, 2**63}
    for size, bits in [(900, range(50, 64)), *[(8, range(64))] * 40]:
        centre = rng.getrandbits(64)
        for _ in range(size):
            values.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 3)))
            )
    values = sorted(map(signed, values))
    fingerprints = create_small_dataframe(
        spark, zip(values), "fingerprint long"
    ).repartition(3)
    actual = set(
        map(tuple, hamming.find_near_pairs(fingerprints, limit, parts).collect())
    )
    assert actual == {
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= limit
    }


def test_thresholds_cover_distance_at_minimum_cost():
    costs = np.random.default_rng(0).exponential(size=(4, 4, 50)).cumsum(axis=1)
    costs[:, 0] = 0
    thresholds, totals = hamming.allocate_thresholds(list(costs))
    allocations = [
        allocation for allocation in product(range(4), repeat=4) if sum(allocation) == 3
    ]
    for column, selected in enumerate(thresholds.T):
        min_cost = min(
            costs[range(4), allocation, column].sum() for allocation in allocations
        )
        assert sum(selected + 1) == 3
        assert costs[range(4), selected + 1, column].sum() == pytest.approx(min_cost)
        assert totals[column] == pytest.approx(min_cost)


def test_skips_part_with_skewed_bucket():
    empty = np.zeros(0, np.uint64)
    skewed = hamming.BucketHistogram(
        0xFF, np.array([7], np.uint64), np.array([10**6]), 1.0
    )
    histograms = [
        skewed,
        *(
            hamming.BucketHistogram(0xFF << shift, empty, empty, 1.0)
            for shift in (8, 16)
        ),
    ]
    fingerprints = np.array([7, 0xF0], np.uint64)
    thresholds, _ = hamming.allocate_thresholds(
        [histogram.costs(fingerprints, 2) for histogram in histograms]
    )
    assert thresholds.T.tolist() == [[-1, 1, 0], [0, 0, 0]]


def test_correlated_bits_are_grouped_together():
    bit_groups = np.arange(64) % 4
    masks = hamming.group_correlated_bits(
        (bit_groups[:, None] == bit_groups).astype(float), 4
    )
    assert sorted(masks) == [0x1111111111111111 << shift for shift in range(4)]


def make_near_duplicate_rows():
    words, rows = generate_text(30, 1500).split(), []
    for step in range(25):
        words[step * 50] = "edited"
        rows.append((200 - step, " ".join(words), None))
    return [
        *EDGE_CASE_ROWS,
        *rows,
        (None, rows[0][1].upper(), None),
        (-1, generate_text(1, 90), None),
    ]


def test_groups_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    signatures = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows]
    groups = reference_groups([value for _, value in signatures])
    expected = []
    for group in groups:
        members = [(doc_id, value) for doc_id, value in signatures if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id) for member in members]
    actual = simhash.find_near_duplicate_groups(documents_from_rows(spark, rows))
    assert normalize_rows(
        actual.select("doc_id", "fingerprint", "component_id").collect()
    ) == normalize_rows(expected)
    assert any(
        hamming_distance(*pair) > 2
        for group in groups
        for pair in combinations(group, 2)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    duplicates = [(n, generate_text(40, 50), "north") for n in range(1000, 1300)]
    extra_columns = ("fingerprint", "row_key", "count")
    docs = with_extra_columns(
        documents_from_rows(spark, EDGE_CASE_ROWS + duplicates), *extra_columns
    )
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (2, 3)} | {duplicates[0]}
    actual = simhash.drop_near_duplicates(docs).collect()
    assert normalize_rows(actual) == normalize_rows(
        (*row, *extra_columns, "a.b") for row in expected
    )
