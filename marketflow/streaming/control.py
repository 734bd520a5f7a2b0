"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketflow.sources.folders import Folder

_POLL_SECONDS = 0.5


def start_stream(
    writer: DataStreamWriter, checkpoint: Folder, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query or resume it from its checkpoint.

    ``every`` is the processing-time trigger interval, such as ``"10 seconds"``. If omitted, the query
    processes all available data and stops.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint.path).start()


def run_concurrently(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate.

    If any fails, or fails to start, the others are stopped and its error is raised.
    """
    running: list[StreamingQuery] = []
    try:
        for query in queries:
            running.append(query)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def batch_name(batch_id: int) -> str:
    """Return a micro-batch's name in a stored table, zero-padded so names sort in batch order."""
    return f"{batch_id:012d}"


def delivery_name(batch: DataFrame, batch_id: int) -> str:
    """Return a micro-batch name that is unique across queries, for use inside ``foreachBatch``.

    The query id is persisted in the checkpoint, so a replayed batch gets the same name.
    """
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}-{batch_name(batch_id)}"
