"""Refresh silver and gold whenever rows are appended to a bronze table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.numbers import money_sum
from cupel.operators.frames import create_small_dataframe, union_all
from cupel.plans.refresh import refresh
from cupel.quality.gates import ENFORCING_GATES, GateSet
from cupel.run import Run, utc_now
from cupel.sources import schemas
from cupel.sources.feeds import FEEDS
from cupel.sources.tables import TableNotFoundError
from cupel.sources.warehouse import Warehouse
from cupel.streaming import micro_batches
from cupel.streaming.micro_batches import POLL_INTERVAL


def start_refresh_on_change(
    warehouse: Warehouse,
    as_of: date | None = None,
    gates: GateSet = ENFORCING_GATES,
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Run a full refresh from bronze, with quality gates, for each micro-batch with new rows.

    `as_of` defaults to the UTC date of each refresh. Every refresh appends a row to the refresh
    log with new row counts per table, gate statuses, and the resulting silver and gold totals.
    The run id is derived from the bronze state being read, so an interrupted run is resumed, and
    rows already processed by an earlier run don't trigger a rebuild.
    """
    spark = warehouse.spark

    def refresh_batch(batch):
        if warehouse.refresh_log.has(batch.label):
            return
        new_row_counts = dict(batch.rows.groupBy("feed").count().collect())
        if not new_row_counts:
            return
        run = Run.for_state(as_of or utc_now().date(), warehouse.bronze_state())
        outcomes = refresh(warehouse, run, gates)
        log_entry = (
            run.run_id,
            batch.number,
            dict.fromkeys(FEEDS, 0) | new_row_counts,
            *(outcomes[gate].status for gate in ("gate_1", "gate_2", "gate_3")),
            *_aggregate_stored_model(warehouse, "stg_orders", count("*")),
            *_aggregate_stored_model(
                warehouse, "fact_sales", count("*"), money_sum("order_total")
            ),
            run.started_at,
        )
        warehouse.refresh_log.append(
            create_small_dataframe(spark, [log_entry], schemas.REFRESH_LOG_SCHEMA),
            batch.label,
        )

    # No source columns are read because the streams are only used to count new rows per table.
    new_rows_df = union_all(
        warehouse.bronze(feed).read_stream().select(lit(feed).alias("feed"))
        for feed in FEEDS
    )
    return micro_batches.start(
        new_rows_df, warehouse.checkpoint("refresh"), refresh_batch, every
    )


def _aggregate_stored_model(
    warehouse: Warehouse, table: str, *aggregates: Column
) -> Sequence:
    """Compute aggregates over a materialized model, or return nulls if it was never built."""
    try:
        return warehouse.read(table).agg(*aggregates).first()
    except TableNotFoundError:
        return [None] * len(aggregates)
