"""Change feeds that replicate bronze to a consumer: a full load, then incremental appends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from cupel.operators.frames import union_all
from cupel.sources.feeds import FEEDS
from cupel.sources.warehouse import Warehouse
from cupel.streaming import micro_batches
from cupel.streaming.micro_batches import FILES_PER_BATCH, POLL_INTERVAL


def start_change_feeds(
    warehouse: Warehouse, consumer: Warehouse, every: str | None = POLL_INTERVAL
) -> list[StreamingQuery]:
    """Replicate each bronze table to the consumer's table of the same name.

    Checkpoints are stored with the consumer, so any number of consumers can read independently.
    """

    def start_feed(feed):
        return micro_batches.start(
            warehouse.bronze(feed).read_stream(FILES_PER_BATCH),
            consumer.checkpoint(f"change_feed/{feed}"),
            lambda batch: consumer.bronze(feed).append(batch.rows, batch.label),
            every,
        )

    return [start_feed(feed) for feed in FEEDS]


def summarize_consumer_tables(consumer: Warehouse) -> DataFrame:
    """Return a consumer's row counts and id statistics per feed, to reconcile with the source."""
    return union_all(
        consumer.read(name).agg(
            lit(name).alias("feed"),
            count("*").alias("rows_received"),
            count_if(col(feed.key).isNull()).alias("null_ids"),
            count_distinct(feed.key).alias("distinct_ids"),
            F.max(feed.key).alias("max_id"),
        )
        for name, feed in FEEDS.items()
    )
