"""Job run identifiers and input fingerprints."""

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from cupel.operators.frames import union_all


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def compute_rows_digest(tables: Mapping[str, DataFrame]) -> str:
    """Compute a short digest of the tables' rows in a single scan.

    The digest is independent of row order and storage location.
    """

    def hash_rows(name, df):
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(lit(name), *df.columns, *map(isnull, df.columns))
        return df.select(row_hash.cast("decimal(20,0)").alias("hash"))

    hashes_df = union_all(hash_rows(name, df) for name, df in tables.items())
    return _digest(*map(str, hashes_df.agg(count("*"), F.sum("hash")).first()))


def compute_files_digest(tables: Mapping[str, DataFrame]) -> str:
    """Compute a short digest of the tables' Parquet file paths, sizes and modification times.

    Falls back to hashing the rows of tables that have no Parquet file metadata.
    """

    def get_file_metadata_or_rows(df):
        try:
            metadata_df = df.select(
                df.metadataColumn("_metadata").alias("file")
            ).select("file.*")
            files_df = metadata_df.filter(col("row_index") == 0)
        except AnalysisException:
            return df
        return files_df.select("file_path", "file_size", "file_modification_time")

    return compute_rows_digest(
        {name: get_file_metadata_or_rows(df) for name, df in tables.items()}
    )


def _digest(*parts: str) -> str:
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:12]


@dataclass(frozen=True)
class Run:
    """A single job run. Rerunning a job with the same `run_id` resumes it.

    `as_of` is the business date used to calculate tenure and recency. `started_at` is the
    timestamp recorded on every row the run writes.
    """

    as_of: date
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=utc_now)
    input_state: str = ""

    @classmethod
    def for_state(cls, as_of: date, input_state: str) -> "Run":
        """Create a run with a deterministic ID derived from the business date and input state."""
        return cls(
            as_of, f"{as_of:%Y%m%d}-{_digest(input_state)}", input_state=input_state
        )

    @property
    def label(self) -> str:
        """Version label for the tables this run writes, based on its ID, date and input state."""
        return f"{self.run_id}-{_digest(self.as_of.isoformat(), self.input_state)}"
