"""Discovery and reading of CSV files in the landing folder shared by all feeds."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, format_string, lit, unhex, when
from pyspark.sql.streaming import DataStreamReader

from cupel.folders import UNLIMITED_FILE_AGE, Folder, escape_glob_path
from cupel.operators.frames import create_small_dataframe, union_all
from cupel.operators.skew import skew_aware_lookup
from cupel.scratch import checkpoint_to_parquet
from cupel.sources import dialects, routing, split_csv
from cupel.sources.dialects import LENIENT, WHOLE_RECORD, Dialect
from cupel.sources.feeds import FEEDS, Feed
from cupel.sources.split_csv import MAX_RECORD_BYTES

# Paths that Spark's readers skip or fail on: a name starts with `_` or `.`, or contains a colon.
_HIDDEN_PATH_PATTERN = r"(?<![^/])[_.]|:"

# Producers don't write Hadoop checksum files, and the checksum lookup fails on names with a colon.
_MOUNT_OPTIONS = {
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class LandingFile(NamedTuple):
    """A file routed to a feed. `length` is None for hidden files, which Spark doesn't list."""

    file_path: str
    length: int | None
    feed: str


class FeedLoadResult(NamedTuple):
    """A feed's valid rows, rejected records and, for all-or-nothing dialects, refused files."""

    rows: DataFrame
    rejects: DataFrame
    refused_files: DataFrame | None = None


class LandingFolder:
    """Reads the files under `root`. Every `file_path` is relative to that folder.

    Files larger than `split_above` bytes are read line by line, with the task count scaling with
    file size. The resulting records are the same either way.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dialect: Dialect = LENIENT,
        split_above: int = MAX_RECORD_BYTES,
    ):
        self.folder = Folder(spark, root)
        self._spark = spark
        self._file_path = self.folder.relative(col("_metadata.file_path")).alias(
            "file_path"
        )
        self._dialect = dialect
        self._split_above = min(split_above, MAX_RECORD_BYTES)

    def files(self) -> DataFrame:
        """List the current files as `LandingFile` rows. Unmatched files have a null feed."""
        return self._listing(self._spark.read).union(self.routed(self.hidden_paths()))

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Stream the `files` listing, excluding `hidden_paths`, without opening any files."""
        reader = self._spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        return self._listing(reader.option("maxFilesPerTrigger", files_per_batch))

    def hidden_paths(self) -> list[str]:
        """Return the paths that match a feed but that Spark's file listing can't handle."""
        paths = self.folder.files_matching(rf"(?:{_HIDDEN_PATH_PATTERN}).*csv\z")
        return [
            path for path in paths if any(feed.takes(path) for feed in FEEDS.values())
        ]

    def routed(self, hidden_paths: Sequence[str]) -> DataFrame:
        """Route hidden files to their feeds and return them as `LandingFile` rows."""
        rows = [(path, None) for path in hidden_paths]
        return routing.route_files_to_feeds(
            create_small_dataframe(self._spark, rows, "file_path string, length bigint")
        )

    def records(self, feed: Feed, files: Sequence[LandingFile]) -> DataFrame:
        """Parse one or more files into typed records, including malformed ones."""
        small_files, large_files = [], []
        for file in files:
            length = (
                self.folder.size_of(file.file_path)
                if file.length is None
                else file.length
            )
            (large_files if length > self._split_above else small_files).append(file)
        record_dfs = (
            [split_csv.records_from_texts(self._read(small_files, whole=True))]
            if small_files
            else []
        )
        if large_files:
            single_line_files_df = split_csv.find_single_line_record_files(
                self._read(large_files), feed.key
            )
            single_line_paths = {path for (path,) in single_line_files_df.collect()}
            if selected := [
                file for file in large_files if file.file_path in single_line_paths
            ]:
                record_dfs.append(
                    split_csv.records_from_single_lines(self._read(selected), feed.key)
                )
            if selected := [
                file for file in large_files if file.file_path not in single_line_paths
            ]:
                record_dfs.append(split_csv.records_from_lines(self._read(selected)))
        return dialects.parse_records(union_all(record_dfs), feed, self._dialect)

    def sort_out(self, feed: Feed, records_df: DataFrame) -> FeedLoadResult:
        """Split `records_df` into valid rows and rejects according to the dialect.

        Each output reads `records_df`, so cache it first when using more than one.
        """
        is_malformed = col("fault").isNotNull()
        rejects_df = records_df.filter(is_malformed).select(
            lit(feed.name).alias("feed"), "file_path", "fault.*"
        )
        valid_df = records_df.filter(~is_malformed).drop("fault")
        if not self._dialect.all_or_nothing:
            return FeedLoadResult(valid_df, rejects_df)
        refused_df = checkpoint_to_parquet(
            _summarize_refused_files(rejects_df), "refused-files"
        )
        return FeedLoadResult(
            skew_aware_lookup(valid_df, "file_path", refused_df, how="left_anti"),
            rejects_df,
            refused_df,
        )

    def _listing(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        root = escape_glob_path(self.folder.uri)
        reader = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
        files_df = reader.load(root, "binaryFile", schema)
        visible_df = files_df.select(self._file_path, "length").filter(
            ~col("file_path").rlike(_HIDDEN_PATH_PATTERN)
        )
        return routing.route_files_to_feeds(visible_df)

    def _read(self, files: Sequence[LandingFile], whole: bool = False) -> DataFrame:
        """Read `file_path`, `split` and `text` for each line, or for each file if `whole` is set.

        Hidden files are mounted in ViewFs under hex-encoded names, so executors read them in place.
        """

        def read_text(paths, file_path, options):
            text_df = self._spark.read.options(**options).text(
                paths, whole, lineSep="\n"
            )
            projected_df = text_df.select(
                file_path, "_metadata.file_block_start", "value"
            )
            return projected_df.toDF("file_path", "split", "text")

        text_dfs = []
        if visible := [file.file_path for file in files if file.length is not None]:
            paths = [escape_glob_path(self.folder.path_to(path)) for path in visible]
            text_dfs.append(read_text(paths, self._file_path, {}))
        if hidden := {
            path.encode().hex(): path for path, length, _ in files if length is None
        }:
            mount_links = {
                f"fs.viewfs.mounttable.landing.link./{mount_name}": self.folder.encoded_uri(
                    path
                )
                for mount_name, path in hidden.items()
            }
            paths = [f"viewfs://landing/{mount_name}" for mount_name in hidden]
            file_path = unhex("_metadata.file_name").cast("string")
            text_dfs.append(read_text(paths, file_path, _MOUNT_OPTIONS | mount_links))
        return union_all(text_dfs)


def _summarize_refused_files(rejects_df: DataFrame) -> DataFrame:
    """Aggregate rejects by feed and file into a record count and one sample error reason."""
    column = col("column_name")
    reason = when(
        column == WHOLE_RECORD, concat(lit("wrong number of fields in: "), "bad_value")
    ).otherwise(format_string("%s can't hold '%s'", column, "bad_value"))
    return rejects_df.groupBy("feed", "file_path").agg(
        count("*").alias("faulty_records"), F.min(reason).alias("reason")
    )
