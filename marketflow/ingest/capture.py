"""Daily capture job: publish each frame in a fixed daily time window once.

A run writes its messages to an outbox, publishes them, then updates the report. Later runs use the
outbox to skip messages that were already sent and to complete any interrupted run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    timestamp_micros,
    unix_micros,
    unix_millis,
    xxhash64,
)

from marketflow.feeds import FEEDS, Feed, Numbers
from marketflow.functions.columns import all_not_null
from marketflow.functions.time import utc_date
from marketflow.ingest.frames import (
    CAPTURE_SECONDS,
    filter_capture_window,
    validate_frames,
    select_frames,
)
from marketflow.ingest.messages import REJECTS_TOPIC, encode
from marketflow.operators.rows import union_all
from marketflow.sources.brokers import Publisher
from marketflow.sources.folders import Folder
from marketflow.sources.tables import BatchTable

_CAPTURE_SCHEMA = "capture_date date, channel string, inventory bigint"
_MESSAGE_SCHEMA = (
    "frame_id bigint, received_at timestamp, topic string, key string, value string"
)
_OUTBOX_SCHEMA = f"{_CAPTURE_SCHEMA}, {_MESSAGE_SCHEMA}, run_no int"
_REPORT_SCHEMA = (
    f"{_CAPTURE_SCHEMA}, frame_count bigint, published bigint, skipped bigint"
)


def run_daily_capture(
    frames: DataFrame,
    pairs: DataFrame,
    broker: Publisher,
    folder: Folder,
    *,
    feeds: Sequence[Feed] = FEEDS,
    start_second: int = 0,
    seconds: int = CAPTURE_SECONDS,
    run_no: int | None = None,
) -> DataFrame:
    """Publish captured frames not yet sent by any run in ``folder``, and return a cumulative report.

    Runs must be sequential, but may cover any feeds, pairs, frames and windows at any time. A frame is
    processed by the first run that covers it. The report has one row per channel and window start date.
    ``run_no`` is stored with this run's frames, for ``count_frames_by_run``.
    """
    outbox = BatchTable(folder / "outbox", _OUTBOX_SCHEMA)
    report = BatchTable(folder / "report", _REPORT_SCHEMA)

    def publish_pending_runs() -> None:
        for pending_run in sorted(set(outbox.batches()) - set(report.batches())):
            broker.publish(
                outbox.read([pending_run]).where(all_not_null("topic")), pending_run
            )
            report.append(_summarize_run(outbox.read([pending_run])), pending_run)

    publish_pending_runs()
    captured = filter_capture_window(frames, start_second, seconds)
    days = _collect_daily_inventory(captured, pairs, feeds, report)
    changed_inventory = [
        {
            "capture_date": day.capture_date,
            "channel": feed.channel,
            "inventory": day.inventory,
        }
        for day in days
        if day.is_open
        for feed in feeds
    ]
    if changed_inventory:
        unsent = filter_capture_window(
            _get_unsent_messages(captured, pairs, feeds, outbox, days),
            start_second,
            seconds,
        )
        unsent = unsent.withColumn("run_no", lit(run_no).cast("int"))
        inventory_df = frames.sparkSession.createDataFrame(
            pa.Table.from_pylist(changed_inventory)
        ).coalesce(1)
        # A deterministic name lets a folder broker detect a repeated run even without its outbox.
        run_name = f"capture-{hashlib.sha256(repr(changed_inventory).encode()).hexdigest()[:32]}"
        outbox.append(union_all([unsent, inventory_df]), run_name)
        publish_pending_runs()

    totals = (
        F.sum(name).alias(name) for name in ("frame_count", "published", "skipped")
    )
    return (
        report.read()
        .where("frame_count > 0")
        .groupBy("capture_date", "channel")
        .agg(*totals)
    )


def count_frames_by_run(folder: Folder) -> DataFrame:
    """Count published and skipped frames in ``folder`` by run, UTC date received and channel."""
    messages = (
        BatchTable(folder / "outbox", _OUTBOX_SCHEMA)
        .read()
        .where(all_not_null("topic"))
    )
    received_date = utc_date(unix_millis("received_at")).alias("capture_date")
    return messages.groupBy("run_no", received_date, "channel").agg(
        *_outcome_aggregates()
    )


def _collect_daily_inventory(
    captured: DataFrame, pairs: DataFrame, feeds: Sequence[Feed], report: BatchTable
) -> list[Row]:
    """Collect one row per day, in date order, with an ``inventory`` checksum of its frames and the pairs.

    ``is_open`` is true unless every feed has been processed with that checksum. Payloads are not read.
    """

    def checksum(*columns: str) -> Column:
        return F.sum(xxhash64(*columns).cast("decimal(20,0)"))

    pairs_checksum = pairs.select(checksum("symbol")).scalar()
    daily_stats = captured.groupBy("capture_date").agg(
        checksum("frame_id", "received_at").alias("frames"),
        unix_micros(F.min("received_at")).alias("first"),
        unix_micros(F.max("received_at")).alias("last"),
    )
    join_keys = ["capture_date", "inventory"]
    processed = (
        report.read().groupBy(*join_keys).agg(collect_set("channel").alias("channels"))
    )
    pending_channels = array_except(
        lit([feed.channel for feed in feeds]), coalesce("channels", array())
    )
    joined = daily_stats.withColumn(
        "inventory", xxhash64("frames", pairs_checksum)
    ).join(processed, join_keys, "left")
    return sorted(joined.withColumn("is_open", size(pending_channels) > 0).collect())


def _open_days_predicate(days: Sequence[Row]) -> Column:
    """Build a ``received_at`` range filter for open days, so Parquet predicate pushdown skips the rest."""
    condition = lit(False)
    for is_open, group in groupby(days, lambda day: day.is_open):
        if is_open:
            open_days = list(group)
            bounds = (
                timestamp_micros(lit(micros))
                for micros in (open_days[0].first, open_days[-1].last)
            )
            condition |= col("received_at").between(*bounds)
    return condition


def _get_unsent_messages(
    captured: DataFrame,
    pairs: DataFrame,
    feeds: Sequence[Feed],
    outbox: BatchTable,
    days: Sequence[Row],
) -> DataFrame:
    """Return messages for open days that are not in the outbox. A frame captured twice is sent twice.

    The capture date is not compared, since a window spanning midnight can assign a frame a different one.
    """
    is_open = _open_days_predicate(days)
    validated = validate_frames(
        select_frames(captured.where(is_open), pairs, feeds), feeds, Numbers.DOUBLE
    )
    messages = encode(validated, feeds, "channel", "frame_id", "received_at")
    if not outbox.batches():
        return messages
    return messages.exceptAll(outbox.read().where(is_open).select(*messages.columns))


def _outcome_aggregates() -> list[Column]:
    is_rejected = col("topic") == REJECTS_TOPIC
    return [
        count_if(~is_rejected).alias("published"),
        count_if(is_rejected).alias("skipped"),
    ]


def _summarize_run(run_df: DataFrame) -> DataFrame:
    return run_df.groupBy("capture_date", "channel").agg(
        F.max("inventory").alias("inventory"),
        count("topic").alias("frame_count"),
        *_outcome_aggregates(),
    )
