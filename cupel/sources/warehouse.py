"""The warehouse layout: all tables written by the jobs, organized by layer under one root."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from cupel.folders import Folder
from cupel.scratch import create_scratch_dir
from cupel.session import map_concurrently
from cupel.sources import schemas
from cupel.sources.buckets import BucketedTable
from cupel.sources.feeds import FEEDS
from cupel.sources.tables import (
    AppendTable,
    CompressedSnapshotTable,
    KeyedTable,
    TableNotFoundError,
    MetadataStore,
    SnapshotTable,
)

# The database name used in tags and metric results.
DATABASE = "RETAIL"

RFM_SCORES = "customer_rfm_scores"
SILVER_MODELS = tuple(f"stg_{feed}" for feed in FEEDS)
GOLD_MODELS = (
    "dim_customers",
    "dim_products",
    "dim_dates",
    "fact_sales",
    "fact_daily_revenue",
    "fact_payment_summary",
    "fact_shipment_performance",
)
DERIVED_TABLES = (*SILVER_MODELS, *GOLD_MODELS, RFM_SCORES)

# Silver models that gate 2 and six gold models join or group by order id.
ORDER_KEYED_SILVER_MODELS = (
    "stg_orders",
    "stg_order_items",
    "stg_payments",
    "stg_shipments",
)

# Gold models that inherit the same bucketing from those joins.
ORDER_KEYED_FACTS = ("fact_sales", "fact_payment_summary", "fact_shipment_performance")

LAYERS = {
    "bronze": tuple(FEEDS),
    "silver": SILVER_MODELS,
    "gold": (*GOLD_MODELS, RFM_SCORES),
}
LAYER_BY_TABLE = {table: layer for layer, tables in LAYERS.items() for table in tables}


class Warehouse:
    """Provides access to the tables under a root directory. Assumes a single writer per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def bronze(self, feed: str) -> AppendTable:
        """Return a feed's bronze table, which holds its raw rows and their source file paths."""
        return self._appended(
            f"bronze/{feed}", f"file_path string, {FEEDS[feed].schema}"
        )

    def derived(self, name: str, buckets: int | None = None) -> SnapshotTable:
        """Return a model or RFM table. `buckets` applies to new versions of order-keyed tables."""
        path = f"{self.root}/{LAYER_BY_TABLE[name]}/{name}"
        if name in (*ORDER_KEYED_SILVER_MODELS, *ORDER_KEYED_FACTS):
            return BucketedTable(self.spark, path, "order_id", buckets)
        return CompressedSnapshotTable(self.spark, path)

    def report(self, name: str) -> SnapshotTable:
        """Return the table for a materialized dashboard report."""
        return SnapshotTable(self.spark, f"{self.root}/reports/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.root}/checkpoints/{stream_name}"

    @property
    def quarantine(self) -> AppendTable:
        """Landing records that failed type conversion."""
        return self._appended("bronze/quarantine", schemas.QUARANTINE_SCHEMA)

    @property
    def refused_files(self) -> AppendTable:
        """Landing files that were unreadable or rejected by the strict dialect, with the reason."""
        return self._appended("bronze/refused_files", schemas.REFUSED_FILES_SCHEMA)

    @property
    def profile_log(self) -> AppendTable:
        """Bronze profiling results for each run."""
        return self._appended("logs/profile", schemas.PROFILE_LOG_SCHEMA)

    @property
    def anomaly_log(self) -> AppendTable:
        """Anomalies flagged in silver by each run."""
        return self._appended("logs/anomalies", schemas.ANOMALY_LOG_SCHEMA)

    @property
    def detection_log(self) -> AppendTable:
        """Anomaly counts per run and rule, including zero counts."""
        return self._appended("logs/detections", schemas.DETECTION_LOG_SCHEMA)

    @property
    def runs(self) -> MetadataStore:
        """The date, time and bronze state of each run's first attempt, keyed by run id."""
        return MetadataStore(self.spark, f"{self.root}/logs/runs")

    @property
    def reused_versions(self) -> MetadataStore:
        """The table versions that each run reused instead of rebuilding, keyed by label."""
        return MetadataStore(self.spark, f"{self.root}/logs/reused_versions")

    @property
    def run_summary_log(self) -> AppendTable:
        """Row counts of the bronze, silver and gold tables for each run."""
        return self._appended("logs/run_summary", schemas.RUN_SUMMARY_LOG_SCHEMA)

    @property
    def gate_log(self) -> AppendTable:
        """Check results for every quality gate that ran."""
        return self._appended("logs/gates", schemas.GATE_LOG_SCHEMA)

    @property
    def refresh_log(self) -> AppendTable:
        """The trigger and outcome of each refresh run by the refresh-on-change stream."""
        return self._appended("logs/refreshes", schemas.REFRESH_LOG_SCHEMA)

    @property
    def metric_log(self) -> AppendTable:
        """The time series of the monitored metrics."""
        return self._appended("logs/metrics", schemas.METRIC_RESULTS_SCHEMA)

    @property
    def tags(self) -> SnapshotTable:
        """Table and column tags."""
        return SnapshotTable(self.spark, f"{self.root}/governance/tags")

    @property
    def descriptions(self) -> SnapshotTable:
        """Custom model and column descriptions configured in addition to the built-in ones."""
        return SnapshotTable(self.spark, f"{self.root}/governance/descriptions")

    @property
    def metric_bindings(self) -> SnapshotTable:
        """The most recently evaluated metric-to-table bindings."""
        return SnapshotTable(self.spark, f"{self.root}/governance/metric_bindings")

    @property
    def merged_orders(self) -> KeyedTable:
        """Cleaned orders, maintained by incremental merges instead of full rebuilds."""
        return KeyedTable(self.spark, f"{self.root}/silver/merged_orders", ["order_id"])

    @property
    def live_daily_revenue(self) -> KeyedTable:
        """Revenue per day as of the latest micro-batch."""
        return KeyedTable(
            self.spark, f"{self.root}/live/daily_revenue", ["revenue_date"]
        )

    @property
    def live_payment_outcomes(self) -> KeyedTable:
        """Payment outcomes per order as of the latest micro-batch."""
        return KeyedTable(
            self.spark, f"{self.root}/live/payment_outcomes", ["order_id"]
        )

    def read(self, name: str) -> DataFrame:
        """Read a bronze, silver or gold table. Later writes don't affect the result."""
        if name in FEEDS:
            return self.bronze(name).read().drop("file_path")
        return self.derived(name).read()

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the current contents of the given tables, keyed by table name."""
        return map_concurrently(self.spark, names, self.read)

    def bronze_state(self) -> str:
        """Return an identifier for the current bronze state, made of each table's batch count."""
        counts = map_concurrently(
            self.spark, FEEDS, lambda feed: self.bronze(feed).batches()
        )
        return "-".join(map(str, counts.values()))

    def read_bronze(self, state: str) -> dict[str, DataFrame]:
        """Read the bronze tables as of a `bronze_state`, ignoring later appends."""
        batch_counts = dict(zip(FEEDS, map(int, state.split("-")), strict=True))

        def read_feed(feed):
            return self.bronze(feed).read_first(batch_counts[feed]).drop("file_path")

        return map_concurrently(self.spark, FEEDS, read_feed)

    def read_stored(self) -> dict[str, DataFrame]:
        """Read all bronze tables and every materialized silver or gold table."""
        materialized = [name for name in DERIVED_TABLES if self.derived(name).labels()]
        return self.read_all([*FEEDS, *materialized])

    def read_consistent(self) -> dict[str, DataFrame]:
        """Read silver, gold and the RFM scores from the latest complete run.

        The current table versions may come from different runs, for example after gate 2 fails.
        """
        labels = self._newest_complete_run()
        if not labels:
            raise TableNotFoundError(
                f"no run has built all of silver and gold under {self.root}"
            )
        return map_concurrently(
            self.spark, labels, lambda name: self.derived(name).read(labels[name])
        )

    def locations(self) -> dict[str, str]:
        """Return the current data directory of each existing bronze, silver and gold table."""
        tables = {name: self.bronze(name) for name in FEEDS}
        tables |= {name: self.derived(name) for name in DERIVED_TABLES}
        return {
            name: path for name, table in tables.items() if (path := table.location())
        }

    def superseded(self) -> list[str]:
        """Return the paths of versions that neither `read` nor `read_consistent` needs."""
        keep_labels = self._newest_complete_run()
        tables = [
            *map(self.report, Folder(self.spark, f"{self.root}/reports").entries()),
            self.tags,
            self.descriptions,
            self.metric_bindings,
            self.merged_orders,
            self.live_daily_revenue,
            self.live_payment_outcomes,
        ]
        paths = (
            self.derived(name).superseded(keep_labels.get(name))
            for name in DERIVED_TABLES
        )
        return [*chain(*paths, *(table.superseded() for table in tables))]

    def _newest_complete_run(self) -> dict[str, str]:
        """Return each table's version label in the latest complete run, or {} if there is none."""
        table_labels = {name: self.derived(name).labels() for name in DERIVED_TABLES}
        for label in reversed(table_labels[RFM_SCORES]):
            labels = dict.fromkeys(table_labels, label) | (
                self.reused_versions.get(label) or {}
            )
            if all(labels[name] in table_labels[name] for name in table_labels):
                return labels
        return {}

    def _appended(self, path: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/{path}", schema)
