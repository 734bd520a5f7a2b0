"""Collector that flattens raw frames into messages and publishes them to each feed's topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from marketflow.feeds import FEEDS, FRAME_ID, Feed, Numbers
from marketflow.ingest.frames import validate_frames, select_frames
from marketflow.ingest.messages import encode
from marketflow.session import scratch_scope
from marketflow.sources.brokers import Publisher
from marketflow.sources.folders import Folder
from marketflow.sources.tables import BatchTable
from marketflow.streaming.control import delivery_name, start_stream


def start_collector(
    frames: DataFrame,
    pairs: DataFrame,
    broker: Publisher,
    checkpoint: Folder,
    *,
    feeds: Sequence[Feed] = FEEDS,
    numbers: Numbers = Numbers.DOUBLE,
    every: str | None = None,
    by_frame: bool = False,
) -> StreamingQuery:
    """Publish one message for each frame in the ``frames`` stream that matches ``pairs`` and ``feeds``.

    Invalid frames go to the rejects topic and never fail the stream. With ``by_frame``, messages include
    their frame id and are deduplicated on it, both within and across batches. An outbox table inside
    ``checkpoint`` tracks the messages that have already been published.
    """
    validated = validate_frames(
        select_frames(frames, pairs, feeds, keep_unreadable=True), feeds, numbers
    )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        delivery_id = delivery_name(batch, batch_id)
        if by_frame:
            outbox = BatchTable(checkpoint / "outbox", batch.schema)
            with scratch_scope():
                outbox.append_unseen(batch.distinct(), "frame_id", delivery_id)
            batch = outbox.read([delivery_id])
        broker.publish(batch, delivery_id)

    if by_frame:
        validated = validated.withColumns(
            {
                feed.channel: col(feed.channel).withField(
                    FRAME_ID.name, col("frame_id")
                )
                for feed in feeds
            }
        )
    messages = encode(
        validated, feeds, "received_at", *(["frame_id"] if by_frame else [])
    )
    return start_stream(
        messages.writeStream.foreachBatch(publish_batch), checkpoint, every
    )
