"""Streaming ingestion of landing files into bronze. Each file is loaded once per matching feed."""

import hashlib
from collections.abc import Iterable, Sequence
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from cupel.operators.frames import create_small_dataframe, union_all
from cupel.session import default_settings, map_concurrently
from cupel.sources import schemas
from cupel.sources.feeds import FEEDS
from cupel.sources.landing import LandingFile, LandingFolder
from cupel.sources.tables import MetadataStore
from cupel.sources.warehouse import Warehouse
from cupel.streaming import micro_batches
from cupel.streaming.micro_batches import FILES_PER_BATCH, POLL_INTERVAL

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def start_ingest(
    landing: LandingFolder,
    warehouse: Warehouse,
    every: str | None = POLL_INTERVAL,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append valid records from new files to bronze and quarantine the invalid ones.

    All six feeds share one stream because listing a large directory dominates the cost of a
    trigger. Each micro-batch lists at most `files_per_batch` files, and each feed then reads its
    files with its own schema. Hidden files that Spark's listing skips, such as `_eu/orders.csv`,
    are discovered separately on every trigger and tracked in the same checkpoint.
    """
    spark = warehouse.spark
    checkpoint = warehouse.checkpoint("ingest")
    claims = MetadataStore(spark, f"{checkpoint}/hidden_files")

    def load_batch(batch):
        visible_files = [
            LandingFile(*row) for row in batch.rows.dropna(subset="feed").collect()
        ]
        load_files(landing, warehouse, visible_files, batch.label)
        if hidden_paths := _claim_hidden_files(landing, claims, batch.label):
            file_rows = landing.routed(hidden_paths).dropna(subset="feed").collect()
            _load_in_batches(landing, warehouse, file_rows, f"{batch.label}-hidden")

    # Spark doesn't detect new hidden files, so emit one empty row per trigger to force a scan.
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    new_files_df = union_all([landing.arrivals(files_per_batch), heartbeat.select()])
    return micro_batches.start(new_files_df, checkpoint, load_batch, every)


def load_pending_files(landing: LandingFolder, warehouse: Warehouse) -> None:
    """Run ingestion until all currently available files are loaded.

    Listing parallelism is capped because Spark otherwise launches one listing task per file,
    for both the stream and the batch read.
    """
    parallelism = str(warehouse.spark.sparkContext.defaultParallelism)
    with default_settings(warehouse.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
        start_ingest(landing, warehouse, every=None).awaitTermination()


def backfill(landing: LandingFolder, warehouse: Warehouse) -> DataFrame:
    """Load the files not yet processed by a backfill or the ingestion stream, then stop.

    Returns `rows_added` and the resulting `total_rows` for each feed.
    """
    initial_dfs = warehouse.read_all(FEEDS)
    load_pending_files(landing, warehouse)
    return union_all(
        df.agg(
            lit(feed).alias("feed"),
            (count("*") - initial_dfs[feed].agg(count("*")).scalar()).alias(
                "rows_added"
            ),
            count("*").alias("total_rows"),
        )
        for feed, df in warehouse.read_all(FEEDS).items()
    )


def load_feed(
    landing: LandingFolder, warehouse: Warehouse, feed: str, label: str
) -> None:
    """Load all files for a feed, including any that were already loaded."""
    files_df = landing.files().filter(col("feed") == feed).orderBy("file_path")
    _load_in_batches(landing, warehouse, files_df.toLocalIterator(), label)


def load_files(
    landing: LandingFolder,
    warehouse: Warehouse,
    files: Sequence[LandingFile],
    label: str,
) -> None:
    """Parse the files once and write the results under `label`.

    Files that are missing or lack read permission are recorded in `refused_files`, and the rest
    are loaded. Any other error is re-raised, since it may be transient.
    """
    try:
        _parse_and_store_files(landing, warehouse, files, label)
    except (PySparkException, Py4JJavaError):
        errors = {file: landing.folder.lasting_fault(file.file_path) for file in files}
        rejected = [
            (file.feed, file.file_path, None, err)
            for file, err in errors.items()
            if err
        ]
        if not rejected:
            raise
        rejected_df = create_small_dataframe(
            warehouse.spark, rejected, schemas.REFUSED_FILES_SCHEMA
        )
        warehouse.refused_files.append(rejected_df, f"{label}-unreadable")
        _parse_and_store_files(
            landing, warehouse, [file for file in files if not errors[file]], label
        )


def get_load_history(warehouse: Warehouse) -> DataFrame:
    """Return the loaded row count, id range and null field count per feed and landing file."""

    def summarize_feed(feed):
        null_count = sum(col(name).isNull().cast("int") for name in feed.columns)
        df = warehouse.bronze(feed.name).read()
        return df.groupBy(lit(feed.name).alias("feed"), "file_path").agg(
            count("*").alias("rows_loaded"),
            F.min(feed.key).alias("min_id"),
            F.max(feed.key).alias("max_id"),
            F.sum(null_count).alias("null_fields"),
        )

    return union_all(map(summarize_feed, FEEDS.values()))


def _claim_hidden_files(
    landing: LandingFolder, claims: MetadataStore, label: str
) -> list[str]:
    """Claim and return unclaimed hidden files. A retry returns the first attempt's paths."""

    def hash_path(path):
        return hashlib.sha256(path.encode()).hexdigest()

    paths = claims.get(label) or [
        p for p in landing.hidden_paths() if not claims.has(hash_path(p))
    ]
    if paths:
        claims.add(label, paths)
    for path in paths:
        claims.add(hash_path(path), label)
    return paths


def _load_in_batches(
    landing: LandingFolder, warehouse: Warehouse, file_rows: Iterable[Row], label: str
) -> None:
    files = (LandingFile(*row) for row in file_rows)
    for index, batch_files in enumerate(
        iter(lambda: list(islice(files, FILES_PER_BATCH)), [])
    ):
        load_files(landing, warehouse, batch_files, f"{label}-{index}")


def _parse_and_store_files(
    landing: LandingFolder,
    warehouse: Warehouse,
    files: Sequence[LandingFile],
    label: str,
) -> None:
    cached_dfs = []

    def ingest_feed(name):
        records_df = landing.records(
            FEEDS[name], [file for file in files if file.feed == name]
        )
        cached_dfs.append(records_df.persist())
        result = landing.sort_out(FEEDS[name], records_df)
        warehouse.bronze(name).append(result.rows, label)
        return result

    try:
        if results := map_concurrently(
            warehouse.spark, {file.feed for file in files}, ingest_feed
        ).values():
            warehouse.quarantine.append(union_all(r.rejects for r in results), label)
        if rejected_file_dfs := [
            r.refused_files for r in results if r.refused_files is not None
        ]:
            warehouse.refused_files.append(union_all(rejected_file_dfs), label)
    finally:
        for records_df in cached_dfs:
            records_df.unpersist()
