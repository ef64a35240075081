"""Test that table writes are atomic and idempotent."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, raise_error, when

from cupel import scratch
from cupel.folders import Folder
from cupel.operators.frames import create_small_dataframe
from cupel.sources.tables import (
    AppendTable,
    KeyedTable,
    TableNotFoundError,
    SnapshotTable,
)

SCHEMA = "id bigint, name string"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "odd [name] 100%")


def make_df(spark, *rows):
    return create_small_dataframe(spark, rows, SCHEMA)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def make_partially_failing_df(spark):
    name_expr = when(col("id") == 7, raise_error(lit("lost task"))).otherwise("written")
    return spark.range(8, numPartitions=8).select("id", name_expr.alias("name"))


def test_append_is_idempotent_per_batch(spark, path):
    table = AppendTable(spark, path, SCHEMA)
    assert table.read().isEmpty()
    table.append(make_df(spark, (1, "a")), "run/2024-06-30T00:00+00:00")
    snapshot_df = table.read()
    table.append(make_df(spark, (9, "retry")), "run/2024-06-30T00:00+00:00")
    table.append(make_df(spark, (1, "a")), "next")
    assert collect_sorted_rows(table.read()) == [(1, "a"), (1, "a")]
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read("next"))
        == [(1, "a")]
    )
    assert [table.read_first(num_batches).count() for num_batches in range(3)] == [
        0,
        1,
        2,
    ]


def test_failed_append_commits_no_rows(spark, path):
    table = AppendTable(spark, path, SCHEMA)
    with pytest.raises(Exception, match="lost task"):
        table.append(make_partially_failing_df(spark), "run")
    assert not table.has("run")
    assert table.read().isEmpty()


def test_write_is_not_visible_until_committed_by_rename(spark, path, monkeypatch):
    monkeypatch.setattr(Folder, "rename", lambda *args: None)
    table = AppendTable(spark, path, SCHEMA)
    table.append(make_df(spark, (1, "a")), "run")
    assert table.read().isEmpty() and table.location() is None


def test_failed_replace_keeps_last_committed_version(spark, path):
    table = SnapshotTable(spark, path)
    with pytest.raises(TableNotFoundError):
        table.read()
    table.replace(make_df(spark, (1, "good")), "first")
    with pytest.raises(Exception, match="lost task"):
        table.replace(make_partially_failing_df(spark), "second")
    assert collect_sorted_rows(SnapshotTable(spark, path).read()) == [(1, "good")]


def test_retrying_old_replace_does_not_roll_back_table(spark, path):
    table = SnapshotTable(spark, path)
    for label, name in (("v1.0", "old"), ("v2.0", "new"), ("v1.0", "retry")):
        table.replace(make_df(spark, (1, name)), label)
    assert collect_sorted_rows(table.read()) == [(1, "new")]
    assert collect_sorted_rows(table.read("v1.0")) == [(1, "old")]
    assert [version_dir.rsplit("/", 1)[1] for version_dir in table.superseded()] == [
        "00000001.full.v1.0"
    ]


@pytest.mark.parametrize("max_patches", [2, 10])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, path, as_if_large, max_patches
):
    table = KeyedTable(spark, path, ["id"], max_patches)
    table.replace(
        make_df(spark, (1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "n")), "start"
    )
    table.upsert(
        make_df(spark, (1, "x"), (None, "m")), "one", cleared=make_df(spark, (2, None))
    )
    table.upsert(make_df(spark, (4, "d"), (4, "d")), "two")
    table.upsert(make_df(spark, (1, "y")), "three")
    table.upsert(make_df(spark, (1, "retry")), "one")
    assert collect_sorted_rows(table.read()) == [
        (1, "y"),
        (3, "c"),
        (4, "d"),
        (4, "d"),
        (None, "m"),
    ]
    assert len(table.superseded()) == (3 if max_patches == 2 else 0)


def test_small_patches_are_compacted_without_rewriting_large_table(spark, path):
    table = KeyedTable(spark, path, ["id"])
    table.replace(spark.range(20_000).withColumn("name", md5(F.hex("id"))), "start")
    for i in range(16):
        deletes_df = make_df(spark, (100 + i, None))
        table.upsert(make_df(spark, (i % 2, f"patch {i}")), str(i), deletes_df)
    assert table.location().endswith("00000001.full.start")
    assert len(table.superseded()) == 16
    assert table.read().count() == 20_000 - 16
    assert collect_sorted_rows(table.read().filter("id < 2")) == [
        (0, "patch 14"),
        (1, "patch 15"),
    ]


def test_scratch_dir_does_not_fall_back_to_local_storage_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_location_resolves_older_snapshot_by_label(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1), "older")
    table.replace(spark.range(2), "newer")
    locations = table.location("older"), table.location()
    assert [spark.read.parquet(location).count() for location in locations] == [1, 2]
    assert table.location("unknown") is None
