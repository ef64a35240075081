"""Streaming aggregations that keep daily revenue and payment outcomes current between refreshes.

Both streams use partial aggregation before the shuffle, and each micro-batch writes only the keys
it changed. Their state never expires, so it is stored in RocksDB rather than executor memory,
unless the session configuration overrides this.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    current_timestamp,
    lit,
    posexplode,
)
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.numbers import amount_sum
from cupel.models import facts, rollups, silver
from cupel.operators.frames import union_all
from cupel.session import default_settings
from cupel.sources.tables import KeyedTable
from cupel.sources.warehouse import Warehouse
from cupel.streaming import micro_batches
from cupel.streaming.micro_batches import FILES_PER_BATCH, POLL_INTERVAL, MicroBatch

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Maps each distinct-count column to the id column it counts.
_DISTINCT_COUNTS = {"total_orders": "order_id", "unique_customers": "customer_id"}
_REVENUE_COLUMNS = ("gross_revenue", "cancelled_revenue", "returned_revenue")


def start_payment_outcomes(
    warehouse: Warehouse,
    every: str | None = POLL_INTERVAL,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Maintain each order's payment attempts, amounts and outcome, allowing out-of-order data."""
    payments_df = silver.clean_payments(
        warehouse.bronze("payments").read_stream(files_per_batch)
    )
    outcomes_df = (
        payments_df.groupBy("order_id")
        .agg(*rollups.payment_aggregates())
        .select(
            "order_id",
            col("payment_count").alias("attempts"),
            "amount_paid",
            "amount_refunded",
            "last_payment_date",
            rollups.payment_outcome().alias("payment_outcome"),
        )
    )
    table = warehouse.live_payment_outcomes
    checkpoint = warehouse.checkpoint("payment_outcomes")
    return _start_upsert_stream(
        table, outcomes_df, lambda batch: batch.rows, checkpoint, every
    )


def start_daily_revenue(
    warehouse: Warehouse,
    every: str | None = POLL_INTERVAL,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Maintain daily revenue and exact distinct counts of orders and customers."""
    orders_df = silver.clean_orders(
        warehouse.bronze("orders").read_stream(files_per_batch)
    )
    table = warehouse.live_daily_revenue
    checkpoint = warehouse.checkpoint("daily_revenue")

    def build_updates(batch):
        return _merge_daily_deltas(batch.rows, table.read() if batch.number else None)

    return _start_upsert_stream(
        table, _compute_daily_deltas(orders_df), build_updates, checkpoint, every
    )


def _start_upsert_stream(
    table: KeyedTable,
    aggregated_df: DataFrame,
    build_updates: Callable[[MicroBatch], DataFrame],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stream that upserts rows built from each micro-batch's updated groups."""

    def write_batch(batch):
        if table.has(batch.label):
            # A replayed batch that was already written must still execute to commit its state.
            batch.rows.write.format("noop").mode("append").save()
        elif batch.number == 0:
            # A new checkpoint reprocesses bronze from the beginning, so replace the whole table.
            table.replace(build_updates(batch), batch.label)
        else:
            table.upsert(build_updates(batch), batch.label)

    with default_settings(aggregated_df.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return micro_batches.start(aggregated_df, checkpoint, write_batch, every)


def _compute_daily_deltas(orders_df: DataFrame) -> DataFrame:
    """Return each batch's daily deltas: every order row's `amount` and flags for first-seen ids.

    The state holds one narrow row per day and id, which distributes a day's ids across all
    partitions. Running revenue needs no streaming state because the target table stores it.
    """
    revenue_date = col("order_date").alias("revenue_date")
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across retries.
    batch_time = current_timestamp().alias("batch_time")
    ids = posexplode(array(*_DISTINCT_COUNTS.values())).alias("kind", "id")
    seen_ids_df = (
        orders_df.select(revenue_date, batch_time, ids)
        .groupBy("revenue_date", "kind", "id")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    amounts_df = orders_df.select(
        revenue_date, "status", col("total_amount").alias("amount")
    )
    return union_all([amounts_df, seen_ids_df.drop("id")])


def _merge_daily_deltas(
    deltas_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Add a batch's deltas to the existing totals and return only the affected days."""
    new_id_counts = (
        count_if(col("is_new") & (col("kind") == kind)).alias(name)
        for kind, name in enumerate(_DISTINCT_COUNTS)
    )
    batch_totals_df = deltas_df.groupBy("revenue_date").agg(
        lit(True).alias("in_batch"),
        *new_id_counts,
        amount_sum("amount").alias("gross_revenue"),
        *facts.revenue_by_status("status", "amount"),
    )
    totals = (
        F.sum(name).alias(name) for name in (*_DISTINCT_COUNTS, *_REVENUE_COLUMNS)
    )
    return (
        (
            batch_totals_df
            if existing_df is None
            else union_all([batch_totals_df, existing_df])
        )
        .groupBy("revenue_date")
        .agg(bool_or("in_batch").alias("in_batch"), *totals)
        .filter("in_batch")
        .drop("in_batch")
        .withColumn("net_revenue", facts.booked_net_revenue())
    )
