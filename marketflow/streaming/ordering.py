"""Reorder streams of history records by arrival time, independent of micro-batch boundaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from marketflow.functions.columns import all_not_null
from marketflow.operators.rows import union_all
from marketflow.sources.folders import Folder
from marketflow.sources.replay import (
    END_OF_STREAM_MS,
    ROWS_PER_FILE,
    stream_in_order,
    write_in_order,
)
from marketflow.sources.tables import BatchTable, Snapshots
from marketflow.streaming.control import batch_name, start_stream


class ReorderBuffer:
    """Buffers each record until no record with an earlier arrival time is still expected.

    The watermark is the latest arrival time of the slowest stream, minus ``disorder_ms``. Records ahead
    of it are buffered. A record received behind the watermark can no longer be emitted in order, so it
    is written to ``overtaken``, which can be used to repair stored results.
    """

    def __init__(self, folder: Folder, disorder_ms: int, *streams: DataFrame):
        self.stream = union_all(
            df.withColumn("stream_no", lit(i)) for i, df in enumerate(streams)
        )
        self.overtaken = BatchTable(folder / "overtaken", self.stream.schema)
        # Holds the buffered records, plus one row per stream (null record id) with its latest arrival time.
        self._waiting = Snapshots(folder / "waiting", self.stream.schema)
        self._disorder_ms = disorder_ms
        self._streams = len(streams)

    def release(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, int]:
        """Process a micro-batch of ``stream`` and return the released records and the new watermark."""
        name = batch_name(batch_id)
        arrival = col("arrival_time")
        buffered = self._waiting.read([batch_name(batch_id - 1)] if batch_id else [])
        combined = union_all(
            [batch.withColumn("new", arrival), buffered.withColumn("old", arrival)]
        )
        aggregates = F.max(arrival).alias("arrival_time"), F.max("old"), F.min("new")
        stats = combined.groupBy("stream_no").agg(*aggregates).toArrow()
        _, max_times, prev_max_times, batch_min_times = (
            column.drop_null().to_pylist() for column in stats.columns
        )
        prev_watermark = self._clock(prev_max_times)
        watermark = self._clock(max_times)

        if min(batch_min_times, default=prev_watermark) < prev_watermark:
            self.overtaken.append(batch.where(arrival < prev_watermark), name)
        records = combined.where(all_not_null("record_id")).drop("new", "old")
        progress = batch.sparkSession.createDataFrame(
            stats.select(["stream_no", "arrival_time"])
        ).coalesce(1)
        self._waiting.append(
            union_all([records.where(arrival > watermark), progress]), name
        )
        return (
            records.where(arrival.between(prev_watermark, watermark)).drop("stream_no"),
            watermark,
        )

    def _clock(self, max_times: list[int]) -> int:
        return (
            min(max_times) - self._disorder_ms
            if len(max_times) == self._streams
            else -END_OF_STREAM_MS
        )


class StreamSequencer:
    """Sorts an unordered stream by arrival time, into batches of about ``batch_rows`` rows.

    Watermarked views need ordered input to avoid dropping on-time rows, and bounded batches to keep
    their state small while they catch up. ``records`` should deliver an entire backlog in one batch,
    which is sorted into files under ``folder`` for ``stream`` to read.
    """

    def __init__(
        self,
        records: DataFrame,
        folder: Folder,
        disorder_ms: int,
        batch_rows: int | None = None,
    ):
        self.gate = ReorderBuffer(folder, disorder_ms, records)
        batch_rows = (
            batch_rows or ROWS_PER_FILE * folder.spark.sparkContext.defaultParallelism
        )
        files_per_batch = math.ceil(batch_rows / ROWS_PER_FILE)
        self._file_rows = batch_rows / files_per_batch
        self._ordered = folder / "ordered"
        self.stream = stream_in_order(self._ordered, records.schema, files_per_batch)

    def start(self, checkpoint: Folder, every: str | None = None) -> StreamingQuery:
        """Start or resume sorting."""
        return start_stream(
            self.gate.stream.writeStream.foreachBatch(self._sort), checkpoint, every
        )

    def _sort(self, batch: DataFrame, batch_id: int) -> None:
        target = self._ordered / batch_name(batch_id)
        released, _ = self.gate.release(batch, batch_id)
        if not target.exists() and (row_count := released.count()):
            staging = self._ordered.staging()
            write_in_order(
                released,
                "arrival_time",
                staging,
                math.ceil(row_count / self._file_rows),
            )
            staging.move_to(target)
