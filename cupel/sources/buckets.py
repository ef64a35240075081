"""Tables bucketed by their join key, so that joins on that key avoid a shuffle."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.folders import escape_glob_path
from cupel.functions.text import sql_text
from cupel.operators.frames import input_bytes
from cupel.operators.skew import UNKNOWN_SIZE, HotKeys, mark_bucketed
from cupel.sources.tables import (
    COMPRESSED_PARQUET_OPTIONS,
    CompressedSnapshotTable,
    Version,
)

# Bucket count for new versions. 0 disables bucketing; if unset, `choose_bucket_count` decides.
BUCKETS_SETTING = "spark.cupel.buckets"

# The input size that one task can join and sort without spilling.
INPUT_BYTES_PER_BUCKET = 24 * 1024**2

# A bucketed version's `kind` is this prefix followed by its bucket count.
_BUCKETED_KIND_PREFIX = "buckets"


def choose_bucket_count(spark: SparkSession, input_dfs: Iterable[DataFrame]) -> int:
    """Return the bucket count for tables built from `input_dfs` and joined together, or 0.

    Unless `BUCKETS_SETTING` is set, large inputs get a size-based count rounded up to a multiple
    of the default parallelism. This applies only if the catalog is private to the application,
    since a shared catalog may not allow creating the tables that bucketing requires.
    """
    if (configured_count := spark.conf.get(BUCKETS_SETTING, None)) is not None:
        return int(configured_count)
    total_bytes = sum(map(input_bytes, input_dfs))
    cores = spark.sparkContext.defaultParallelism
    is_private_catalog = spark.conf.get(
        "spark.sql.catalogImplementation"
    ) == "in-memory" and not (
        spark.conf.get(f"spark.sql.catalog.{spark.catalog.currentCatalog()}", None)
    )
    if (
        not is_private_catalog
        or not INPUT_BYTES_PER_BUCKET < total_bytes < UNKNOWN_SIZE
    ):
        return 0
    return cores * math.ceil(total_bytes / INPUT_BYTES_PER_BUCKET / cores)


class BucketedTable(CompressedSnapshotTable):
    """A snapshot table that is shuffled by `key` once on write instead of on every read.

    Spark stores bucketing metadata only in the catalog, so each read and write temporarily
    registers the folder as an external table. This requires permission to create tables in the
    current schema.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, buckets: int | None = None
    ):
        super().__init__(spark, path)
        self._key = key
        self._buckets = buckets

    def replace(self, df: DataFrame, label: str) -> None:
        """Write a new snapshot, skipping bucketing if a hot key would overload a single task."""
        buckets = (
            choose_bucket_count(self._spark, [])
            if self._buckets is None
            else self._buckets
        )
        # The catalog would interpret brackets or braces in a table location as a glob pattern.
        can_register = escape_glob_path(self._folder.uri) == self._folder.uri
        if buckets and can_register and HotKeys.find(df, self._key) is None:
            self._write(df, f"{_BUCKETED_KIND_PREFIX}{buckets}", label)
        else:
            super().replace(df, label)

    def _save(self, df: DataFrame, version: Version, path: str) -> None:
        if not (buckets := _parse_bucket_count(version)):
            super()._save(df, version, path)
            return
        writer = df.repartition(buckets, self._key).write.bucketBy(buckets, self._key)
        with self._catalog_name() as table_name:
            writer.sortBy(self._key).saveAsTable(
                table_name, "parquet", path=path, **COMPRESSED_PARQUET_OPTIONS
            )
            if self._spark.table(table_name).isEmpty():
                # An empty bucketed write creates no files; readers need one to infer the schema.
                df.limit(0).write.mode("append").parquet(path)

    def _read_version(self, version: Version) -> DataFrame:
        unbucketed_df = super()._read_version(version)
        if not (buckets := _parse_bucket_count(version)) or unbucketed_df.isEmpty():
            return unbucketed_df
        location = sql_text(self._folder.path_to(version.name))
        with self._catalog_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({unbucketed_df.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self._key}) INTO {buckets} BUCKETS LOCATION {location}"
            )
            # Restore column metadata, since the DDL preserves only column comments.
            columns = [
                col(field.name).alias(field.name, metadata=field.metadata)
                for field in unbucketed_df.schema
            ]
            return mark_bucketed(
                self._spark.table(table_name).select(columns), self._key, buckets
            )

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        The data files, and any DataFrame that reads them, remain usable after the drop.
        """
        table_name = f"cupel_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _parse_bucket_count(version: Version) -> int:
    return (
        int(version.kind.removeprefix(_BUCKETED_KIND_PREFIX))
        if version.kind.startswith(_BUCKETED_KIND_PREFIX)
        else 0
    )
