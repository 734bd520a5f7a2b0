"""Encode and decode topic messages: flat UTF-8 JSON objects with unquoted numbers and explicit nulls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, try_validate_utf8, when

from marketflow.feeds import Feed, Numbers
from marketflow.functions import json
from marketflow.ingest.frames import REJECT_COLUMNS
from marketflow.operators.rows import with_columns_once

REJECTS_TOPIC = "frame_rejects"

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def message(topic: str, key: Column, record: Column) -> Column:
    """Build a struct of ``topic``, ``key`` and ``value``, where ``value`` is ``record`` as JSON."""
    value = to_json(record, _WRITE_OPTIONS)
    return struct(lit(topic).alias("topic"), key.alias("key"), value.alias("value"))


def encode(
    validated: DataFrame, feeds: Sequence[Feed], *passthrough_columns: str
) -> DataFrame:
    """Encode each validated frame of ``feeds`` as one message (``topic``, ``key``, ``value``).

    Valid records go to their feed's topic, keyed by symbol to preserve per-symbol ordering.
    Rejected frames go to ``REJECTS_TOPIC`` with their reason, so a single write covers every frame.
    """
    reject_message = message(REJECTS_TOPIC, col("stream_name"), struct(*REJECT_COLUMNS))
    routed = when(col("reason").isNotNull(), reject_message)
    for feed in feeds:
        record = col(feed.channel)
        routed = routed.when(
            record.isNotNull(), message(feed.topic, record["symbol"], record)
        )
    messages = with_columns_once(validated, message=routed).where(
        col("message").isNotNull()
    )
    return messages.select(*passthrough_columns, "message.*")


def payload_text() -> Column:
    """Return the message payload as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def parse_payload(field_types: Mapping[str, str]) -> Column:
    """Parse the message payload into a record with the given fields; see ``json.parse_record``."""
    return json.parse_record(payload_text(), field_types)


def decode(
    messages: DataFrame, feed: Feed, numeric_type: Numbers, *passthrough_columns: str
) -> DataFrame:
    """Decode each ``payload`` into the feed's typed fields, preceded by ``passthrough_columns``.

    No messages are dropped. Missing fields and type mismatches become null, and all fields are null
    if the payload is not a complete JSON object.
    """
    field_types = feed.types(numeric_type)
    parsed = with_columns_once(messages, record=parse_payload(field_types))
    return parsed.select(
        *passthrough_columns, *json.record_fields(col("record"), field_types)
    )
