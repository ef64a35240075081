"""Parquet-to-Parquet tests for every corpus command. Texts, insults and sites are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cupel.llm.cli import main
from tests.llm.corpus import generate_text

PASSAGE = generate_text(90, 12)
TEXTS = [
    *(f"{generate_text(n, 40)} {'nitwit' * (n % 3 == 0)}" for n in range(30)),
    f"{generate_text(30, 40)}1{PASSAGE}",
    f"{generate_text(31, 40)}2{PASSAGE}",
    generate_text(1, 40).upper(),
    None,
]


@pytest.fixture
def table(tmp_path):
    def write_table(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return tmp_path / name

    return write_table


@pytest.fixture
def run(spark, table, tmp_path):
    docs = table(
        "docs", doc_id=range(len(TEXTS)), text=TEXTS, lang=["north"] * len(TEXTS)
    )

    def run_command(command, *options, source=docs):
        main([command, *map(str, (source, tmp_path / "result", *options))])
        return pq.read_table(tmp_path / "result").to_pylist()

    return run_command


def get_dropped_ids(rows):
    return set(range(len(TEXTS))) - {row["doc_id"] for row in rows}


def index_by_doc_id(rows, column):
    return {row["doc_id"]: row[column] for row in rows}


def test_quality_drops_null_text_and_keeps_clean_texts(run):
    assert get_dropped_ids(run("quality")) - {32} == {33}


def test_deduplicate_drops_uppercase_duplicate(run):
    assert get_dropped_ids(run("deduplicate", "--max-distance", 1)) == {32}


def test_repeats_removes_substrings_of_at_least_min_bytes(run):
    texts = index_by_doc_id(run("repeats", "--min-bytes", len(PASSAGE)), "text")
    assert texts == {
        n: text and text.removesuffix(PASSAGE) for n, text in enumerate(TEXTS)
    }


def test_decontaminate_drops_documents_overlapping_benchmark(run, table):
    benchmark = table("items", item_id=["first"], text=[PASSAGE])
    assert get_dropped_ids(
        run("decontaminate", "--benchmark", benchmark, "--window", 11)
    ) == {30, 31}


def test_urls_without_matching_rule_get_default_verdict(run, table):
    pages = table(
        "pages", doc_id=[1, 2], url=["http://a.example/x", "http://b.example/x"]
    )
    rules = table("rules", host=["a.example"], path=["/"], verdict=["allow"])
    verdicts = run("urls", "--rules", rules, "--default", "block", source=pages)
    assert index_by_doc_id(verdicts, "verdict") == {1: "allow", 2: "block"}


def test_language_trains_on_separate_examples_table(run, table):
    languages = ["north", "east"] * 5
    examples = table(
        "known",
        text=[generate_text(n, 80, lang) for n, lang in enumerate(languages)],
        lang=languages,
    )
    unseen = table(
        "fresh",
        doc_id=[1, 2],
        text=[generate_text(50, 30), generate_text(51, 30, "east")],
    )
    predictions = run("language", "--examples", examples, source=unseen)
    assert index_by_doc_id(predictions, "lang_pred") == {1: "north", 2: "east"}


def test_toxicity_generalizes_to_unlabelled_documents(run, table):
    labels = table(
        "labels", doc_id=range(24), toxic=[int(n % 3 == 0) for n in range(24)]
    )
    scores = index_by_doc_id(run("toxicity", "--labels", labels), "score")
    assert {doc_id for doc_id, score in scores.items() if score > 0.5} == set(
        range(0, 30, 3)
    )


def test_tokens_writes_counts_and_refuses_to_overwrite_output(run, library_ids):
    counts = index_by_doc_id(run("tokens"), "n_tokens")
    assert counts == {n: len(library_ids(text)) for n, text in enumerate(TEXTS)}
    with pytest.raises(SystemExit):
        run("tokens")


@pytest.mark.parametrize("command", ["pack", "matrices"])
def test_packed_sequences_preserve_token_count(run, library_ids, command):
    sizes = [row["n_tokens"] for row in run(command, "--length", 64)]
    assert (max(sizes), sum(sizes)) == (
        64,
        sum(len(library_ids(text)) + 1 for text in TEXTS),
    )
