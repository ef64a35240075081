"""Test the prefix-filtered join against a brute-force comparison of every window and position."""

import math
import random
import re

import pytest

from cupel.llm import lookups
from cupel.llm.decontamination import drop_contaminated, find_contamination
from cupel.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    documents_from_rows,
    generate_text,
    with_extra_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_overlap(text, items, window, containment):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(len(item_words), window)
        shingle_size = min(size, 3)
        offsets = range(size - shingle_size + 1)
        for start in range(len(item_words) - size + 1 if item_words else 0):
            for pos in range(len(words) - size + 1):
                doc_window, item_window = (
                    words[pos : pos + size],
                    item_words[start : start + size],
                )
                overlap = sum(
                    doc_window[n : n + shingle_size]
                    == item_window[n : n + shingle_size]
                    for n in offsets
                )
                if overlap >= math.ceil(containment * len(offsets)):
                    matched_positions.update(range(pos, pos + size))
                    matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize(("containment", "filter_words"), [(1.0, 1 << 22), (0.5, 1)])
def test_overlap_matches_brute_force(spark, monkeypatch, containment, filter_words):
    monkeypatch.setattr(lookups, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(1)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "B,", "é"], k=num_words))

    items = [(n, generate_repetitive_text(6 + n)) for n in range(5)]
    items += [
        (7, "two, WORDS"),
        (7, "NUL"),
        (None, generate_text(3, 5)),
        (8, None),
        (9, "?!"),
        items[0],
    ]
    items += [(10, "beginning_of_" + "long-word".replace("-", "1" * 9) + "x" * 9)]
    rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 5000]
    rows += [(n, generate_repetitive_text(n), None) for n in range(10, 70)]
    rows += [
        (71, "beginning of long111121111word" + "x" * 9, None),
        (72, items[-1][1], None),
    ]
    actual = find_contamination(
        documents_from_rows(spark, rows),
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        6,
        containment,
    )
    expected = [
        (doc_id, *reference_overlap(text, items, 6, containment))
        for doc_id, text, _ in rows
    ]
    assert normalize_rows(actual.drop("row_key").collect()) == normalize_rows(expected)
    assert 10 < sum(bool(row[2]) for row in expected) < len(rows)


def test_drops_ten_word_overlap_but_keeps_nine_word_overlap(spark):
    item_words = generate_text(50, 30, "east").split()
    contaminated = [
        (
            20,
            f"{generate_text(20, 40)} {' -- '.join(item_words[5:15])}. {generate_text(21, 9)}",
            None,
        ),
        (None, " ".join(item_words[20:]), None),
        (4, f"{generate_text(22, 30_000)} {' '.join(item_words)}", None),
    ]
    clean = [
        *EDGE_CASE_ROWS,
        (21, " ".join(item_words[:9]), None),
        (22, " ".join(item_words[9:18]), None),
    ]
    extra_columns = ("row_key", "hit_words", "shingle")
    docs = with_extra_columns(
        documents_from_rows(spark, clean + contaminated * 2, partitions=1),
        *extra_columns,
    )
    result = drop_contaminated(
        docs, create_small_dataframe(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA)
    )
    assert normalize_rows(result.collect()) == normalize_rows(
        (*row, *extra_columns, "a.b") for row in clean
    )


def test_empty_benchmark_keeps_all_documents(spark):
    result = drop_contaminated(
        documents_from_rows(spark, EDGE_CASE_ROWS),
        create_small_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert normalize_rows(result.collect()) == normalize_rows(EDGE_CASE_ROWS)


def test_duplicate_benchmark_windows_are_compared_once(spark):
    # Comparing every window of every item at every position would take over a billion comparisons.
    items = create_small_dataframe(
        spark, [(n, "la " * 200) for n in range(300)], ITEMS_SCHEMA
    )
    docs = documents_from_rows(
        spark, [(1, f"intro {'la ' * 20_000}end", None), (2, "la " * 9, None)]
    )
    actual = find_contamination(docs, items).drop("row_key").collect()
    assert normalize_rows(actual) == [
        (1, 20_002, [*range(1, 20_001)], [*range(300)]),
        (2, 9, [], []),
    ]
