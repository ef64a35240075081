"""Corpus pipelines that checkpoint each stage so that an interrupted job can resume."""

from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cupel.llm.queries import read_table
from cupel.run import compute_files_digest
from cupel.sources.tables import SnapshotTable

# A stage takes the session, the previous stage's output and the folder of input tables.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageCheckpoint(NamedTuple):
    """A stage's Parquet location, its row count and whether it was reused from an earlier run."""

    name: str
    location: str
    rows: int
    reused: bool


def run_checkpointed_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str,
    extra_tables: Sequence[str] = (),
    revision: str = "",
) -> list[StageCheckpoint]:
    """Run the stages in order on `documents` in `input_dir`, checkpointing each to `output_dir`.

    Checkpoints are written atomically. A checkpoint is reused as long as the files of `documents`
    and `extra_tables`, the stage names up to that point and `revision` are unchanged, so pass a
    new `revision` after changing a stage's logic. Old checkpoints are never deleted.
    """
    inputs = {
        name: read_table(spark, input_dir, name)
        for name in ("documents", *extra_tables)
    }
    docs = inputs["documents"]
    snapshot_id = compute_files_digest(inputs) + revision
    checkpoints = []
    for name, stage in stages:
        snapshot_id = sha256(f"{snapshot_id}\n{name}".encode()).hexdigest()[:16]
        table = SnapshotTable(spark, f"{output_dir}/{name}")
        reused = table.has(snapshot_id)
        if not reused:
            table.replace(stage(spark, docs, input_dir), snapshot_id)
        docs = table.read(snapshot_id)
        checkpoints.append(
            StageCheckpoint(name, table.location(snapshot_id), docs.count(), reused)
        )
    return checkpoints
