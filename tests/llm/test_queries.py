"""Test the queries and the pipeline on both full and empty tables."""

import pytest
from pyspark.sql.functions import avg, col, length

import corpus_pipeline
from cupel.crosscheck import SqlStatementRegistry
from cupel.llm import queries
from cupel.scratch import checkpoint_to_parquet
from tests.compare import assert_matches, connect
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents_from_rows,
    generate_text,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def folder(extracts):
    return str(extracts / "sf0.01")


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "labels", "pages"):
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{root}/{name}.parquet"
        )
    return str(root)


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.url_verdicts])
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches(
        query(spark, folder),
        connect(folder).sql(SqlStatementRegistry().text(query.__name__)),
    )


def test_quality_verdicts_match_labels(spark, folder):
    verdicts = queries.quality_verdicts(spark, folder).filter(~col("base_failed"))
    labelled = verdicts.join(queries.read_table(spark, folder, "labels"), "doc_id")
    pass_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_language_accuracy_on_held_out_documents(spark, folder):
    predictions = queries.predicted_languages(spark, folder).filter("held_out")
    rows = predictions.join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang_pred == row.lang for row in rows) > 0.97 * len(rows) > 250


def test_toxicity_recall_and_precision_on_held_out_documents(spark, extracts):
    folder = str(extracts / "sf0.1")
    scores = queries.toxicity_scores(spark, folder).filter("held_out")
    # Some low-quality documents are labelled toxic although they no longer contain an insult.
    labels = queries.read_table(spark, folder, "labels").filter(
        "quality = 1 OR toxic = 0"
    )
    rows = scores.join(labels, "doc_id").collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives > 0.95 * sum(row.toxic for row in rows)
    assert true_positives > 0.95 * sum(row.predicted for row in rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.url_verdicts,
        queries.token_matrices,
        queries.predicted_languages,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_result(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_each_pipeline_stage_changes_only_targeted_documents(spark, folder):
    benchmark_text = queries.read_table(spark, folder, "benchmark").first().text
    passage = generate_text(80, 80)
    clean = {n: generate_text(n, 200) for n in range(100, 130)}
    dirty = {
        10: " | ".join(generate_text(10, 80).split()),
        200: clean[100],
        201: clean[101].replace(" ", "\n", 3),
        30: f"{generate_text(30, 200)} 1 {passage}",
        31: f"{passage} 2 {generate_text(31, 200)}",
        40: f"{generate_text(40, 900)} {benchmark_text}",
    }
    rows = [(doc_id, text, "north") for doc_id, text in (clean | dirty).items()]
    docs = with_extra_columns(
        documents_from_rows(spark, rows + EDGE_CASE_ROWS),
        "row_key",
        "kept",
        "removed",
        "ids",
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    texts, changed_ids = clean | dirty, []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result = checkpoint_to_parquet(stage(spark, docs, folder), name)
        assert result.dtypes == docs.dtypes
        docs, output_rows = result, result.collect()
        assert all(row.n_chars == len(row.text) for row in output_rows)
        previous_texts, texts = texts, {
            row.doc_id: row.text for row in output_rows if row.doc_id in texts
        }
        changed_ids.append(
            {
                doc_id
                for doc_id in previous_texts
                if texts.get(doc_id) != previous_texts[doc_id]
            }
        )
    assert changed_ids == [{10}, {200, 201}, {30, 31}, {40}]
    assert texts[30] == f"{generate_text(30, 200)} 1 "

    chunks = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, folder)
    assert chunks.filter("start = 0").count() == docs.count()
