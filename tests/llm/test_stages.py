"""Test that checkpointed stages resume after a failure and are recomputed when the input changes."""

import pytest

import corpus_pipeline
from cupel.llm.stages import run_checkpointed_stages
from cupel.operators.frames import create_small_dataframe
from tests.llm.corpus import documents_from_texts, generate_text


def make_filter_stage(condition):
    return lambda spark, docs, folder: docs.filter(condition)


def test_completed_stages_are_reused_only_for_unchanged_input(spark, tmp_path):
    def append_documents(start, end):
        docs = spark.range(start, end).toDF("doc_id")
        docs.write.mode("append").parquet(f"{tmp_path}/documents.parquet")

    def run_stages(*stages, revision=""):
        checkpoints = run_checkpointed_stages(
            spark, stages, str(tmp_path), f"{tmp_path}/out", revision=revision
        )
        assert (
            spark.read.parquet(checkpoints[-1].location).count() == checkpoints[-1].rows
        )
        return [(checkpoint.rows, checkpoint.reused) for checkpoint in checkpoints]

    even = ("even", make_filter_stage("doc_id % 2 = 0"))
    multiples_of_three = ("thirds", make_filter_stage("doc_id % 3 = 0"))
    append_documents(0, 12)
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            even,
            (
                "thirds",
                make_filter_stage("if(doc_id = 10, raise_error('stopped'), true)"),
            ),
        )
    assert run_stages(even, multiples_of_three) == [(6, True), (2, False)]
    assert run_stages(multiples_of_three) == [(4, False)]
    assert run_stages(even, multiples_of_three) == [(6, True), (2, True)]
    assert run_stages(even, revision="2") == [(6, False)]
    append_documents(12, 24)
    assert run_stages(even, multiples_of_three) == [(12, False), (4, False)]


def test_pipeline_command_reports_row_count_per_stage(spark, tmp_path, capsys):
    texts = [
        *(generate_text(n, 100) for n in range(20)),
        generate_text(0, 100),
        "too short",
    ]
    documents_from_texts(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    items = create_small_dataframe(
        spark, [(1, generate_text(1, 15))], "item_id long, text string"
    )
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for expected_status in ("computed", "reused"):
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
        lines = [line.split() for line in capsys.readouterr().out.splitlines()]
        assert [line[0] for line in lines] == [
            name for name, _ in corpus_pipeline.PIPELINE_STAGES
        ]
        assert [line[1] for line in lines[:-1]] == ["21", "20", "20", "19"]
        assert {line[3] for line in lines} == {expected_status}
    assert spark.read.parquet(lines[-1][-1]).filter("start = 0").count() == 19
