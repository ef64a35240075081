"""Parquet tables with atomic, idempotent writes.

Each write is staged in a hidden directory and committed with a single rename, under a label
chosen by the caller. Readers never see partial writes, and a retry with the same label is a no-op.
Nothing is overwritten or deleted. Like Spark's streaming checkpoints, this requires a file
system with atomic renames.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from cupel.folders import UNLIMITED_FILE_AGE, Folder, escape_glob_path
from cupel.functions.rules import coalesce_false
from cupel.operators.frames import create_small_dataframe, union_all
from cupel.operators.skew import skew_aware_lookup

FULL = "full"
PATCH = "patch"

# Each patch slows down reads of a keyed table, so compaction is triggered at this patch count.
MAX_PATCHES = 16

# Compaction also includes the next older version if it is at most this multiple of the total size
# of the versions already selected.
COMPACTION_SIZE_RATIO = 2

# Writer options for large tables. Parquet v2 pages use bit-packed delta encoding for ids and dates.
COMPRESSED_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class TableNotFoundError(LookupError):
    """Raised when the table or the requested version does not exist."""


@contextmanager
def _atomic_write_path(folder: Folder, name: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `name` only if the block succeeds."""
    staging_name = f"_pending-{uuid.uuid4().hex}"
    yield folder.path_to(staging_name)
    folder.rename(staging_name, name)


class MetadataStore:
    """A write-once store for small JSON documents, such as a run's initial state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def has(self, name: str) -> bool:
        """Return whether the document exists."""
        return self._folder.contains(self._file_name(name))

    def get(self, name: str) -> Any:
        """Return the parsed document, or None if it does not exist."""
        if not self.has(name):
            return None
        return json.loads(self._folder.read_bytes(self._file_name(name)))

    def add(self, name: str, content: Any) -> None:
        """Write a document unless one with the same name already exists."""
        if not self.has(name):
            staging_name = f"_pending-{uuid.uuid4().hex}"
            self._folder.write_bytes(staging_name, json.dumps(content).encode())
            self._folder.rename(staging_name, self._file_name(name))

    @staticmethod
    def _file_name(name: str) -> str:
        return f"{quote(name, safe='')}.json"


class AppendTable:
    """An append-only table written in labelled batches, used for bronze tables and logs.

    Batches are numbered sequentially, so a batch number identifies any historical table state.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return self._folder.count(self._batch_name(label)) > 0

    def batches(self) -> int:
        """Return the number of committed batches."""
        return self._folder.count("batch=*")

    def location(self) -> str | None:
        """Return the directory for external Parquet readers, or None if there are no batches."""
        return self._folder.uri if self.batches() else None

    def append(self, df: DataFrame, label: str) -> None:
        """Conform `df` to the table schema and append it, unless the label already exists."""
        if not self.has(label):
            name = self._batch_name(label, f"{self.batches() + 1:08d}")
            with _atomic_write_path(self._folder, name) as path:
                df.select(*self._schema.names).to(self._schema).write.parquet(path)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the whole table or a single batch. Later appends don't affect the result."""
        root = escape_glob_path(self._folder.uri)
        if label is None:
            paths = [root] if self._folder.exists() else []
        elif self.has(label):
            paths = [f"{root}/{self._batch_name(label)}"]
        else:
            raise TableNotFoundError(f"{self._folder.uri} has no batch {label}")
        return self._read_paths(paths)

    def read_first(self, num_batches: int) -> DataFrame:
        """Read the first `num_batches` batches without opening later files.

        Directories are pruned by name because Spark would evaluate a path filter on every row.
        """
        globs = [
            f"batch={pattern}_*"
            for pattern in _globs_for_numbers_below(num_batches + 1)
        ]
        root = escape_glob_path(self._folder.uri)
        return self._read_paths(
            [f"{root}/{glob}" for glob in globs if self._folder.count(glob)]
        )

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the existing rows followed by all later batches."""
        self._folder.create()
        reader = self._spark.readStream.schema(self._schema)
        reader = reader.option("maxFileAge", UNLIMITED_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(
            escape_glob_path(self._folder.uri), recursiveFileLookup=True
        )

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        # Without a unique option, Spark treats two reads of a directory as the same relation.
        reader = self._spark.read.schema(self._schema).option(
            "read_id", uuid.uuid4().hex
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    @staticmethod
    def _batch_name(label: str, number: str = "????????") -> str:
        return f"batch={number}_{quote(label, safe='')}"


class Version(NamedTuple):
    """A single write to a versioned table. Any kind other than a patch is a full snapshot.

    For a compacted patch, `kind` ends with the number of the oldest patch it supersedes.
    """

    number: int
    kind: str
    label: str

    @classmethod
    def from_name(cls, name: str) -> "Version":
        number, kind, label = name.split(".", 2)
        return cls(int(number), kind, unquote(label))

    @property
    def is_patch(self) -> bool:
        return self.kind.startswith(PATCH)

    @property
    def covers_from(self) -> int:
        """The lowest version number covered. This version supersedes older ones from there on."""
        return int(self.kind.removeprefix(PATCH) or self.number) if self.is_patch else 0

    @property
    def name(self) -> str:
        return f"{self.number:08d}.{self.kind}.{quote(self.label, safe='')}"


class SnapshotTable:
    """A table replaced in full on each write. Readers see the last committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._written: dict[Version, StructType] = {}

    def labels(self) -> list[str]:
        """Return the labels of all versions, oldest first."""
        return [version.label for version in self._versions()]

    def writes(self) -> int:
        """Return the number of versions ever written, including expired ones."""
        return max((version.number for version in self._versions()), default=0)

    def has(self, label: str) -> bool:
        """Return whether a version with this label exists."""
        return label in self.labels()

    def location(self, label: str | None = None) -> str | None:
        """Return the latest or labelled full snapshot's path for external readers, if any."""
        matching = (
            version for version in self._versions() if label in (None, version.label)
        )
        snapshots = [version for version in matching if not version.is_patch]
        return self._folder.path_to(snapshots[-1].name) if snapshots else None

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the table's contents with `df`, unless the label already exists."""
        self._write(df, FULL, label)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the current version, or the version with the given label."""
        return self._read_version(self._history(label)[-1])

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it was never written."""
        return (
            self.read()
            if self.labels()
            else create_small_dataframe(self._spark, [], schema)
        )

    def superseded(self, keep_label: str | None = None) -> list[str]:
        """Return the paths of superseded versions, excluding any labelled `keep_label`."""
        versions = self._versions()
        inactive = sorted(set(versions).difference(_get_active_versions(versions)))
        return [self._folder.path_to(v.name) for v in inactive if v.label != keep_label]

    def _versions(self) -> list[Version]:
        return sorted(map(Version.from_name, self._folder.entries()))

    def _history(self, label: str | None) -> list[Version]:
        versions = self._versions()
        while versions and label not in (None, versions[-1].label):
            versions.pop()
        if not versions:
            raise TableNotFoundError(
                f"{self._folder.uri} has no version {label or 'yet'}"
            )
        return versions

    def _read_version(self, version: Version) -> DataFrame:
        reader = self._spark.read
        if version in self._written:
            reader = reader.schema(self._written[version])
        return reader.parquet(escape_glob_path(self._folder.path_to(version.name)))

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        versions = self._versions()
        if all(version.label != label for version in versions):
            self._add(
                df, Version(versions[-1].number + 1 if versions else 1, kind, label)
            )

    def _add(self, df: DataFrame, version: Version) -> None:
        with _atomic_write_path(self._folder, version.name) as path:
            self._save(df, version, path)
        self._written[version] = df.schema

    def _save(self, df: DataFrame, version: Version, path: str) -> None:
        df.write.parquet(path)


class CompressedSnapshotTable(SnapshotTable):
    """A snapshot table for large datasets that writes every version with stronger compression."""

    def _save(self, df: DataFrame, version: Version, path: str) -> None:
        df.write.options(**COMPRESSED_PARQUET_OPTIONS).parquet(path)


class KeyedTable(SnapshotTable):
    """A merge-on-read table in which each upsert writes a patch for only the affected keys.

    Small patches are compacted together. The full table is rewritten only when the patches
    approach its size, which keeps write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_patches: int = MAX_PATCHES,
    ):
        super().__init__(spark, path)
        self._key = list(key)
        self._max_patches = max_patches

    def upsert(
        self, df: DataFrame, label: str, cleared: DataFrame | None = None
    ) -> None:
        """Replace all existing rows for the keys in `df`. Key matching is null-safe.

        Existing rows for the keys in `cleared` are deleted even if `df` has no rows for them.
        """
        patch_dfs = [df.withColumn("_cleared", lit(False))]
        if cleared is not None:
            patch_dfs.append(cleared.select(*self._key, lit(True).alias("_cleared")))
        self._write(union_all(patch_dfs), PATCH, label)

        active_versions = _get_active_versions(self._versions())
        if sum(version.is_patch for version in active_versions) >= self._max_patches:
            self._merge_newest(active_versions)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the last full snapshot with subsequent patches applied, as of `label` if given."""
        df = self._newest_rows(_get_active_versions(self._history(label)))
        if "_cleared" in df.columns:
            df = df.filter(~coalesce_false(col("_cleared")))
        return df.drop("_cleared")

    def _merge_newest(self, active_versions: Sequence[Version]) -> None:
        """Compact the latest versions into one, reusing the last label as the data is unchanged."""
        sizes = [self._folder.size_of(version.name) for version in active_versions]
        start = max(len(active_versions) - 2, 0)
        while start and sizes[start - 1] <= COMPACTION_SIZE_RATIO * sum(sizes[start:]):
            start -= 1
        df = self._newest_rows(active_versions[start:]) if start else self.read()
        kind = f"{PATCH}{active_versions[start].number}" if start else FULL
        self._add(
            df, Version(active_versions[-1].number + 1, kind, active_versions[-1].label)
        )

    def _newest_rows(self, versions: Sequence[Version]) -> DataFrame:
        """Return each key's rows and `_cleared` tombstones from the latest version that has it."""
        version_dfs = {
            version: self._read_version(version).withColumns(
                {"_key": struct(*self._key), "_version": lit(version.number)}
            )
            for version in versions
        }
        merged_df = union_all(version_dfs.values())
        if len(version_dfs) > 1:
            patches_df = union_all(
                df for version, df in version_dfs.items() if version.is_patch
            )
            latest_df = patches_df.groupBy("_key").agg(
                F.max("_version").alias("_newest")
            )
            is_superseded = coalesce_false(col("_version") < col("_newest"))
            merged_df = skew_aware_lookup(merged_df, "_key", latest_df).filter(
                ~is_superseded
            )
        return merged_df.drop("_key", "_version", "_newest")


def _globs_for_numbers_below(limit: int) -> list[str]:
    """Return up to eight disjoint globs that cover all eight-digit numbers below `limit`."""
    digits = f"{limit:08d}"
    return [
        f"{digits[:i]}[0-{int(digit) - 1}]{'?' * len(digits[i + 1 :])}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]


def _get_active_versions(versions: Sequence[Version]) -> list[Version]:
    """Return the versions needed to reconstruct the table as of the last one, oldest first."""
    active: list[Version] = []
    for version in versions:
        active = [
            *(older for older in active if older.number < version.covers_from),
            version,
        ]
    return active
