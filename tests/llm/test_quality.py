"""Test text statistics and Kneser-Ney perplexity against textbook reference implementations."""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cupel.llm import kneser_ney, quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    documents_from_texts,
    documents_from_rows,
    generate_text,
    with_extra_columns,
)


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        pos + offset
        for pos, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


class ReferenceKneserNey:
    def __init__(self, texts, order, unknown=b""):
        self.order = order
        ngrams = (ngram for text in texts for ngram in self.grams(text))
        ngram_counts = Counter(ngram for ngram in ngrams if ngram[-1] not in unknown)
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(ngram_counts.values())
            self.discounts[length] = [
                0,
                *(self.discount(count_of_counts, freq) for freq in (1, 2, 3)),
            ]
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    @staticmethod
    def discount(count_of_counts, freq):
        if count_of_counts[freq] and count_of_counts[1] + count_of_counts[2]:
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimate = (
                freq
                - (freq + 1) * scale * count_of_counts[freq + 1] / count_of_counts[freq]
            )
            if 0 < estimate < freq:
                return estimate
        return freq / 2

    def grams(self, text):
        padded = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xff"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (counts := self.followers.get(ngram[:-1])):
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        total_discount = sum(discounts[min(freq, 3)] for freq in counts.values())
        return (count - discounts[min(count, 3)] + total_discount * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def test_statistics_match_reference(spark):
    phrase = "a b c d e f g h"
    texts = [
        *(text for _, text, _ in EDGE_CASE_ROWS),
        "same\nsame\n\n\n \n \nsame\r\nother\nsame",
        f"{phrase} x {phrase}",
        phrase,
        phrase,
        "w " * 9,
        "#1 *a* $5 50% a&b x|y <p> é",
        generate_text(1, 19),
        generate_text(1, 20),
        f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}",
        f"{generate_text(2, 15)} {generate_text(3, 69)} {generate_text(2, 15)}",
    ]
    actual = (
        quality.with_statistics(documents_from_texts(spark, texts, 1))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row[3:]) for row in actual] == [
        reference_statistics(text) for text in texts
    ]
    assert [row.base_failed for row in actual[-4:]] == [True, False, False, True]


@pytest.mark.parametrize(("order", "max_broadcast"), [(4, 10**6), (3, 300)])
def test_perplexity_matches_reference_with_and_without_overflow(
    spark, order, max_broadcast
):
    languages = {"north": "north", "south": "south", None: "east"}
    train_rows = [
        (n, generate_text(n, 60, lang), label)
        for label, lang in languages.items()
        for n in range(6)
    ]
    unseen_rows = [
        (7, "Quite unseen 数据", "north"),
        (8, None, None),
        (9, generate_text(9, 30), "unknown"),
    ]
    model = kneser_ney.fit(documents_from_rows(spark, train_rows), order, max_broadcast)
    assert (model.overflow is None) == (max_broadcast > 300)
    assert len(model.arrays.value.keys) <= max_broadcast

    scored = kneser_ney.with_perplexity(
        documents_from_rows(spark, train_rows + unseen_rows * 2), model
    ).collect()
    assert len(scored) == len(train_rows) + 6
    for row in scored:
        reference = ReferenceKneserNey(
            [text for _, text, label in train_rows if label == row.lang], order
        )
        assert row.perplexity == pytest.approx(reference.perplexity(row.text), rel=1e-5)


def test_hot_overflow_key_is_looked_up_once_per_text(spark, as_if_large):
    train_texts = [generate_text(seed, 60) for seed in range(6)] + ["qxqz"]
    train_docs = documents_from_rows(
        spark, [(doc_id, text, "north") for doc_id, text in enumerate(train_texts)]
    )
    model = kneser_ney.fit(train_docs, order=3, max_broadcast=200, unknown=b"#")
    repetitive_text = "qxqz#" * 2_000

    lang_hash = train_docs.selectExpr("xxhash64(lang)").first()[0]
    _, overflow_lookups = kneser_ney._compute_log_probabilities(
        pa.array([repetitive_text]),
        pa.array([lang_hash]),
        model.order,
        model.arrays.value,
    )
    keys, counts = (
        column.to_pylist() for column in overflow_lookups.flatten().flatten()
    )
    assert len(keys) == len(set(keys)) and max(counts) >= 2_000

    texts = [repetitive_text[:500]] * 60 + train_texts + [None, "#"]
    eval_docs = documents_from_rows(
        spark, [(doc_id, text, "north") for doc_id, text in enumerate(texts)]
    )
    reference = ReferenceKneserNey(train_texts, model.order, b"#")
    scored = kneser_ney.with_perplexity(eval_docs, model).orderBy("doc_id").collect()
    expected = [reference.perplexity(text) for text in texts]
    assert [row.perplexity for row in scored] == pytest.approx(expected, rel=1e-5)


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNey([generate_text(1, 200)], 3)
    for context in (b"ka", b"zk", b"zz"):
        total = sum(
            reference.probability(context + bytes([next_byte]))
            for next_byte in range(256)
        )
        assert total == pytest.approx(1)


def test_drops_high_and_low_perplexity_outliers_and_preserves_columns(spark):
    clean_rows = [
        (n, generate_text(n, 150, lang), lang)
        for lang in ("north", "south")
        for n in range(100, 130)
    ]
    repetitive_text = " ".join("ho" * (20 + n) for n in range(30))
    rejected_rows = [
        (10, " | ".join(generate_text(10, 80).split()), "north"),
        (
            11,
            " ".join(f"{word}$$$" for word in generate_text(11, 80, "south").split()),
            "south",
        ),
        (12, repetitive_text, "north"),
        (13, generate_text(13, 19), "north"),
        (14, None, None),
    ]
    valid_rows = [
        *clean_rows,
        (None, generate_text(1, 90), "north"),
        *[(4, generate_text(3, 90, "east"), None)] * 2,
    ]
    extra_columns = ("kept", "perplexity", "n_words", "document", "model")
    result = quality.drop_low_quality(
        with_extra_columns(
            documents_from_rows(spark, valid_rows + rejected_rows), *extra_columns
        )
    )
    assert result.columns == ["doc_id", "text", "lang", *extra_columns, "a.b"]
    assert normalize_rows(result.collect()) == normalize_rows(
        (*row, *extra_columns, "a.b") for row in valid_rows
    )


def test_evaluates_every_edge_case_row(spark):
    verdicts = quality.evaluate_quality(
        documents_from_rows(spark, EDGE_CASE_ROWS)
    ).collect()
    assert normalize_rows(row.document for row in verdicts) == normalize_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(
        row.perplexity >= 1 and row.kept in (False, not row.base_failed)
        for row in verdicts
    )


def test_corpus_model_trains_on_all_documents_and_treats_symbols_as_unknown(spark):
    texts = [
        generate_text(1, 60),
        " | ".join(generate_text(2, 60).split()),
        "### menu ###",
    ]
    docs = documents_from_rows(
        spark, [(doc_id, text, "north") for doc_id, text in enumerate(texts)]
    )
    reference = ReferenceKneserNey(
        texts, kneser_ney.DEFAULT_ORDER, quality.SYMBOLS.encode()
    )
    for row in kneser_ney.with_perplexity(
        docs, quality.train_corpus_model(docs)
    ).collect():
        assert row.perplexity == pytest.approx(reference.perplexity(row.text), rel=1e-5)
