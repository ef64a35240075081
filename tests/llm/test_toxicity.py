"""Test deobfuscation and toxicity scoring on unseen text. The insults are synthetic test data."""

from copy import deepcopy
from itertools import product

import pyarrow as pa
import pytest

from cupel.llm import deobfuscation, toxicity
from cupel.llm.samples import balanced_sample
from cupel.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    documents_from_texts,
    documents_from_rows,
    generate_text,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("nitwit", "blockhead", "dolt", "bêta")

OBFUSCATED_INSULTS = {
    "N1TW1T": "nitwit",
    "n!7w!7!": "nitwit!",
    "bl0ckh3@d,": "blockhead,",
    "doooooolt": "dolt",
    "d0000lt": "dolt",
    "d.o.l.t": "dolt",
    "bl*ckhead": "blockhead",
    "kari n i t w i t.\nsto": "kari nitwit.\nsto",
    "b ê t a": "bêta",
    "d 0 l 7 ven": "dolt ven",
    "in 2024 a coffee for $5": "in 2024 a coffee for $5",
    "  Kari,\tsto ": "  kari,\tsto ",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 40)} a coffee for in {generate_text(-n, 20)}"
        for n in range(300)
    ]
    for n in range(0, 300, 5):
        texts[n] = f"{generate_text(n, 30)} {INSULTS[n % 4]}, {generate_text(-n, 30)}"
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (1, None),
        (None, 1),
        (999, 1),
        (0, 1),
    ]
    return toxicity.fit(
        documents_from_texts(spark, [*texts, None]),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )


def test_deobfuscation_restores_words_and_only_lowercases_plain_text(spark, model):
    restored_df = deobfuscation.with_deobfuscated_text(
        documents_from_texts(spark, [*OBFUSCATED_INSULTS]), model.restorer
    )
    assert {
        row.text: row.restored for row in restored_df.collect()
    } == OBFUSCATED_INSULTS


@pytest.mark.parametrize(
    "word", ["n1tw1t", "d00l7", "k-a-r-1", "st*", "h3ll|o", "4 b 5", "g**r"]
)
def test_viterbi_finds_minimum_cost_decoding(model, word):
    restorer, min_costs = deepcopy(model.restorer), {}
    for path in product(*deobfuscation.build_lattice(word)):
        candidate = "".join(character for character, _ in path)
        cost = restorer.cost(candidate) + sum(channel_cost for _, channel_cost in path)
        min_costs[candidate] = min(cost, min_costs.get(candidate, cost))
    assert min_costs[restorer.decode(word)] == pytest.approx(min(min_costs.values()))


def test_lexicon_contains_exactly_the_insults(model):
    _, triggers = deepcopy(model).judge(pa.array([*INSULTS, generate_text(1, 5000)]))
    assert triggers.to_pylist() == [*INSULTS, None]
    assert len(model.cues) == len(INSULTS)


def test_ambiguous_stem_is_toxic_only_when_repeated(spark):
    endings = ["", " zonked", " zonking zonker zonks"]
    texts = [generate_text(n, 30) + endings[n % 3] for n in range(120)]
    labels = create_small_dataframe(
        spark, [(n, int(n % 3 == 2)) for n in range(90)], LABELS_SCHEMA
    )
    docs = documents_from_texts(spark, texts)
    scored_rows = toxicity.with_toxicity(docs, toxicity.fit(docs, labels)).collect()
    assert all((row.score > 0.5) == (row.doc_id % 3 == 2) for row in scored_rows)


def test_single_insult_flags_unseen_text_as_toxic(spark, model):
    toxic_texts = [
        f"{generate_text(500, 9)} {word}" for word in list(OBFUSCATED_INSULTS)[:10]
    ]
    toxic_texts += [f"{generate_text(501, 50_000)} “dolt”"]
    rows = (
        [(None, text, "toxic") for text in toxic_texts]
        + EDGE_CASE_ROWS
        + [(7, "doltish kari", None)]
    )
    docs = with_extra_columns(documents_from_rows(spark, rows), "score")
    scored_rows = toxicity.with_toxicity(docs, model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 < row.score < 1 and (row.score > 0.5) == (row.lang == "toxic")
        for row in scored_rows
    )


def test_model_trained_without_labels_flags_nothing(spark):
    docs = documents_from_rows(spark, EDGE_CASE_ROWS)
    scored_df = toxicity.with_toxicity(
        docs, toxicity.fit(docs, create_small_dataframe(spark, [], LABELS_SCHEMA))
    )
    assert all(row.score < 0.5 for row in scored_df.collect())


def test_sample_is_bounded_keeps_minority_class_and_ignores_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "int(id < 20) AS toxic")
    baseline, repartitioned = (
        balanced_sample(df.repartition(n), "toxic", 200).rows.collect() for n in (1, 7)
    )
    assert normalize_rows(baseline) == normalize_rows(repartitioned)
    assert 80 < len(baseline) <= 200 and sum(row.toxic for row in baseline) == 20


def test_duplicate_rows_do_not_change_sample(spark):
    df = spark.range(1000).selectExpr("id", "int(id % 2) AS toxic")
    duplicates_df = spark.range(50_000).selectExpr("id % 20 * 2 AS id", "0 AS toxic")
    baseline, with_duplicates = (
        balanced_sample(input_df, "toxic", 300)
        for input_df in (df, df.union(duplicates_df))
    )
    assert normalize_rows(with_duplicates.rows.collect()) == normalize_rows(
        baseline.rows.collect()
    )
    assert with_duplicates.shares == baseline.shares
