"""Quarantine invalid frames, and identify and repair dead-letter messages."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count_if,
    size,
    struct,
    when,
)

from marketflow.feeds import FEEDS, Feed, Field, Numbers
from marketflow.functions import json
from marketflow.functions.columns import all_not_null
from marketflow.ingest.frames import validate_frames, parse_frames, rejected
from marketflow.ingest.messages import message, parse_payload, payload_text
from marketflow.operators.rows import union_all, with_columns_once
from marketflow.sources.folders import Folder
from marketflow.sources.tables import BatchTable


class FrameCounts(NamedTuple):
    """Frame counts by validation outcome. They sum to the batch's row count, including duplicates."""

    valid: int
    rejected: int
    ignored: int


class FrameQuarantine:
    """Stores invalid frames from the five feeds with their rejection reason and original payload."""

    def __init__(self, root: Folder):
        self.table = BatchTable(
            root,
            "frame_id bigint, received_at timestamp, channel string, reason string, payload string",
        )

    def screen(self, frames: DataFrame, batch_id: str) -> FrameCounts | None:
        """Quarantine invalid frames and return the counts, or None if the batch was already processed."""
        if batch_id in self.table:
            return None
        is_valid = col("reason").isNull()
        is_known_channel = col("channel").isin([feed.channel for feed in FEEDS])
        observation = Observation()
        validated = validate_frames(
            parse_frames(frames), FEEDS, Numbers.DOUBLE
        ).observe(
            observation,
            count_if(is_valid & is_known_channel).alias("valid"),
            count_if(~is_valid).alias("rejected"),
            count_if(is_valid & ~is_known_channel).alias("ignored"),
        )
        # Rejected frames are rare, so rebalance to avoid writing one small file per input split.
        self.table.append(rejected(validated).hint("rebalance"), batch_id)
        return FrameCounts(**observation.get)

    def reasons(self) -> DataFrame:
        """Return one row per rejected frame, deduplicating repeated captures."""
        return self.table.read().drop("payload").distinct()


def dead_letters(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the messages in which some or all fields would decode to null.

    ``reason`` is ``malformed`` if the payload cannot be parsed. Otherwise it is ``bad_fields``, and the
    ``bad_fields`` column lists the fields that are missing, null or of the wrong type.
    """
    records, bad_field_arrays = {}, []
    for feed in feeds:
        types = dict(sorted(feed.types(Numbers.DOUBLE).items()))
        records[feed.channel] = when(col("topic") == feed.topic, parse_payload(types))
        record = col(feed.channel)
        values = json.record_fields(record, types)
        bad_names = (
            when(value.isNull(), name).otherwise("")
            for name, value in zip(types, values)
        )
        bad_field_arrays.append(
            when(record.isNotNull(), array_remove(array(*bad_names), ""))
        )

    feed_messages = messages.where(col("topic").isin([feed.topic for feed in feeds]))
    validated = with_columns_once(
        with_columns_once(feed_messages, **records), faults=coalesce(*bad_field_arrays)
    )
    is_malformed = col("faults").isNull()
    return validated.where(is_malformed | (size("faults") > 0)).select(
        *messages.columns,
        when(is_malformed, "malformed").otherwise("bad_fields").alias("reason"),
        coalesce("faults", array()).alias("bad_fields"),
    )


def repair_dead_letters(
    messages: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the dead letters whose fields are all recoverable, with a valid ``key`` and ``value``.

    Only uppercase field names and quoted numbers are repaired. Missing values are never imputed.
    """

    def recover_field(field: Field) -> Column:
        body = col("body")
        paths = (json.variant_path(field.name), json.variant_path(field.name.upper()))
        if field.is_number:
            return coalesce(*(json.number(body, path, "double") for path in paths))
        return coalesce(
            *(
                json.cast_variant(json.get_member(body, path), field.type)
                for path in paths
            )
        )

    def repair_feed(feed: Feed) -> DataFrame:
        values = {field.name: recover_field(field) for field in feed.fields}
        feed_messages = messages.where(col("topic") == feed.topic)
        parsed = with_columns_once(
            feed_messages,
            body=json.parse_object(feed_messages.sparkSession, payload_text()),
        )
        complete = with_columns_once(parsed, **values).where(all_not_null(*values))
        repaired = complete.withColumn(
            "resent", message(feed.topic, col("symbol"), struct(*values))
        )
        return repaired.select(*messages.columns, "resent.key", "resent.value")

    return union_all(map(repair_feed, feeds))
