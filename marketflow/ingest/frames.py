"""Parse, filter, flatten and validate raw frames.

A frame is a row whose ``payload`` is ``{"stream": "<lower-case symbol>@<channel>", "data": {...}}``.
All functions support both batch and streaming DataFrames, and none of them shuffles the frames.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    isnull,
    lit,
    lower,
    split,
    struct,
    unix_millis,
    when,
)

from marketflow.feeds import TEXT, Feed, Field, Numbers
from marketflow.functions import json
from marketflow.functions.time import SECOND_MS, time_of_day, utc_date
from marketflow.operators.rows import with_columns_once

CAPTURE_SECONDS = 600


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def extract_channel(stream_name: Column) -> Column:
    """Return the text after the first ``@`` in a stream name, or null if there is no ``@``."""
    return get(split(stream_name, "@", 2), 1)


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add the parsed ``envelope``, ``stream_name`` and ``channel`` columns; null if unparseable."""
    parsed = with_columns_once(
        frames, envelope=json.parse_object(frames.sparkSession, col("payload"))
    )
    stream_name = json.cast_variant(
        json.get_member("envelope", json.variant_path("stream")), TEXT
    )
    with_stream_name = with_columns_once(parsed, stream_name=stream_name)
    return with_stream_name.withColumn("channel", extract_channel(col("stream_name")))


def build_stream_names(pairs: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Build a ``stream_name`` for each combination of feed and ``symbol`` in ``pairs``."""
    names = (concat(lower("symbol"), lit(f"@{feed.channel}")) for feed in feeds)
    return pairs.select(explode(array(*names)).alias("stream_name"))


def may_belong_to(feeds: Sequence[Feed]) -> Column:
    """Build a cheap substring prefilter to avoid parsing frames from other feeds.

    A payload with Unicode escapes always passes, since they could encode the channel name.
    """
    substrings = [f"@{feed.channel}" for feed in feeds] + ["\\u"]
    return _any_of(col("payload").contains(substring) for substring in substrings)


def select_frames(
    frames: DataFrame,
    pairs: DataFrame,
    feeds: Sequence[Feed],
    keep_unreadable: bool = False,
) -> DataFrame:
    """Parse the frames and keep those matching a subscription to ``pairs`` and ``feeds``.

    ``keep_unreadable`` also keeps frames that mention one of the channels but have no parseable stream
    name, such as truncated frames, so that they can be rejected rather than silently dropped.
    """
    parsed = parse_frames(frames.where(may_belong_to(feeds)))
    subscriptions = build_stream_names(pairs, feeds).toDF("wanted")
    if keep_unreadable:
        subscriptions = subscriptions.union(frames.sparkSession.sql("SELECT NULL"))
    return parsed.join(
        subscriptions, col("stream_name").eqNullSafe(col("wanted")), "left_semi"
    )


def filter_capture_window(
    frames: DataFrame, start_second: int = 0, seconds: int = CAPTURE_SECONDS
) -> DataFrame:
    """Keep frames received in the daily capture window, starting ``start_second`` into each UTC day.

    ``capture_date`` is the window's start date, even if the window extends past midnight.
    """
    shifted_millis = unix_millis("received_at") - start_second * SECOND_MS
    captured = frames.where(time_of_day(shifted_millis) < seconds * SECOND_MS)
    return captured.withColumn("capture_date", utc_date(shifted_millis))


def field_value(field: Field, numeric_type: Numbers = Numbers.DECIMAL) -> Column:
    """Extract a field from a parsed frame; null if it is missing, of the wrong type or out of range."""
    path = json.variant_path(f"data.{field.path}")
    if field.is_number:
        return json.number("envelope", path, field.type_as(numeric_type))
    return json.cast_variant(json.get_member("envelope", path), field.type)


def normalize(
    parsed: DataFrame, feed: Feed, numeric_type: Numbers = Numbers.DECIMAL
) -> DataFrame:
    """Add the feed's fields to parsed frames as typed columns. Missing or invalid fields are null."""
    columns = {field.name: field_value(field, numeric_type) for field in feed.fields}
    return with_columns_once(parsed, **columns)


def _rejection_reason(feed: Feed) -> Column:
    """Return the rejection reason for a frame of ``feed``. The JSON is rechecked only for null fields."""

    def is_null(field: Field) -> Column:
        return isnull(f"{feed.channel}.{field.name}")

    def is_missing(field: Field, path: str) -> Column:
        return is_null(field) & isnull(
            json.get_member("envelope", json.variant_path(f"data.{path}"))
        )

    level_fields = [field for field in feed.fields if field.key != field.path]
    return (
        when(
            _any_of(is_missing(field, field.key) for field in feed.fields),
            "missing_key",
        )
        .when(
            _any_of(is_missing(field, f"{field.key}[0]") for field in level_fields),
            "empty_side",
        )
        .when(
            _any_of(is_null(field) for field in feed.fields if field.is_number),
            "bad_number",
        )
    )


def validate_frames(
    parsed: DataFrame, feeds: Sequence[Feed], numeric_type: Numbers = Numbers.DECIMAL
) -> DataFrame:
    """Flatten and validate frames from multiple feeds in one pass.

    Adds one struct column per feed, named after its channel and populated for that channel's frames,
    and ``reason``: null, or the first of ``bad_json``, ``missing_key``, ``empty_side`` and
    ``bad_number`` that applies. Null timestamps, IDs and flags are allowed. Frames from other
    channels get neither a record nor a reason.
    """
    record_columns = {}
    reason = when(col("envelope").isNull(), "bad_json")
    reason = reason.when(col("channel").isNull(), "missing_key")
    for feed in feeds:
        matches_channel = col("channel") == feed.channel
        values = (
            field_value(field, numeric_type).alias(field.name) for field in feed.fields
        )
        record_columns[feed.channel] = when(matches_channel, struct(*values))
        reason = reason.when(matches_channel, _rejection_reason(feed))
    return (
        with_columns_once(parsed, **record_columns)
        .withColumn("reason", reason)
        .drop("envelope")
    )


def select_valid_records(
    validated: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns`` followed by the flattened fields of the feed's valid frames."""
    is_valid = (col("channel") == feed.channel) & col("reason").isNull()
    return validated.where(is_valid).select(*passthrough_columns, f"{feed.channel}.*")


REJECT_COLUMNS = ("frame_id", "received_at", "channel", "reason", "payload")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid frames with their rejection reason and original payload."""
    return validated.where(col("reason").isNotNull()).select(*REJECT_COLUMNS)
