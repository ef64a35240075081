"""Starting a stream whose micro-batches take effect exactly once."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# How often a running stream looks for new data, unless the caller says otherwise.
POLL_INTERVAL = "1 minute"

# A backlog is worked off in batches of this many files, so that a failure costs only one batch.
FILES_PER_BATCH = 10_000


class MicroBatch(NamedTuple):
    """One micro-batch. Its `label` is the same on a retry and differs from every other batch's."""

    rows: DataFrame
    number: int
    label: str


def start(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[MicroBatch], None],
    every: str | None,
) -> StreamingQuery:
    """Hand each micro-batch to `handle`, which must store its results under the batch's label.

    With an interval for `every` the stream runs until it is stopped. With None it works off
    what is there and ends.
    """
    context = stream.sparkSession.sparkContext

    def labelled(rows, number):
        # The query id lives in the checkpoint, so a new checkpoint never reuses old labels.
        query_id = context.getLocalProperty("sql.streaming.queryId")
        handle(MicroBatch(rows, number, f"{query_id}-{number:08d}"))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(labelled)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait until all streams have ended. If one fails, stop the others and raise its error."""
    running = queries
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
