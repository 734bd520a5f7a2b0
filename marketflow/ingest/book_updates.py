"""Extract full order book updates from raw depth frames. The depth topic has only their first levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    greatest,
    isnotnull,
    isnull,
    struct,
    transform,
    try_variant_get,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from marketflow.feeds import AMOUNT, DEPTH
from marketflow.functions import json
from marketflow.ingest.frames import field_value, rejected, select_frames
from marketflow.operators.rows import with_columns_once
from marketflow.session import materialize, scratch_scope
from marketflow.sources.dataset import BATCH_COLUMN, SCHEMAS
from marketflow.sources.folders import Folder
from marketflow.sources.tables import BatchTable
from marketflow.streaming.control import delivery_name, start_stream


def book_diffs(frames: DataFrame, pairs: DataFrame) -> DataFrame:
    """Parse each depth frame for ``pairs`` into an update with all its price levels.

    A side that is not an array becomes null, as does a non-numeric price or quantity.
    """
    return select_frames(frames, pairs, [DEPTH]).select(*_update_columns())


class BookRecorder:
    """Appends each valid depth frame once to ``book_diffs`` in ``dataset``, regardless of arrival order.

    A frame with a missing key, a non-array side or a level that does not start with two in-range
    numbers goes to ``rejects`` in full, since a partial update would corrupt the book. Empty sides,
    zeros, negative numbers and duplicate prices are recorded unchanged.
    """

    def __init__(self, dataset: Folder):
        self.updates = BatchTable(dataset / "book_diffs.parquet", SCHEMAS["book_diffs"])
        self.rejects = BatchTable(
            dataset / "book_diff_rejects.parquet",
            f"{SCHEMAS['raw_frames']}, channel string, reason string",
        )

    def start(
        self,
        frames: DataFrame,
        pairs: DataFrame,
        checkpoint: Folder,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume recording the stream ``frames`` for ``pairs``."""
        validated = _validate_depth_frames(
            select_frames(frames, pairs, [DEPTH], keep_unreadable=True)
        )
        return start_stream(
            validated.writeStream.foreachBatch(self._record), checkpoint, every
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{BATCH_COLUMN}={delivery_name(batch_df, batch_id)}"
        with scratch_scope():
            deduplicated = materialize(batch_df.distinct())
            self.updates.append_unseen(
                deduplicated.where("reason IS NULL").select("update.*"),
                "record_id",
                batch_name,
            )
            self.rejects.append_unseen(rejected(deduplicated), "frame_id", batch_name)


def _update_columns() -> list[Column]:
    def parse_levels(key: str) -> Column:
        raw_levels = try_variant_get(
            "envelope", json.variant_path(f"data.{key}"), "array<variant>"
        )
        return transform(
            raw_levels,
            lambda level: struct(
                json.number(level, "$[0]", AMOUNT).alias("price"),
                json.number(level, "$[1]", AMOUNT).alias("qty"),
            ),
        )

    return [
        col("frame_id").alias("record_id"),
        *(
            field_value(field).alias(field.name)
            for field in DEPTH.fields
            if not field.is_number
        ),
        parse_levels("b").alias("bids"),
        parse_levels("a").alias("asks"),
        unix_millis("received_at").alias("arrival_time"),
    ]


def _validate_depth_frames(parsed: DataFrame) -> DataFrame:
    """Return each frame's ``update`` and rejection ``reason``, if any. Only rejects keep their payload."""
    required_keys = dict.fromkeys(field.key for field in DEPTH.fields)
    missing_key_checks = (
        isnull(json.get_member("envelope", json.variant_path(f"data.{key}")))
        for key in required_keys
    )
    levels = concat("update.bids", "update.asks")
    reason = (
        when(isnull("envelope"), "bad_json")
        .when(greatest(isnull("channel"), *missing_key_checks), "missing_key")
        .when(levels.isNull(), "bad_side")
        .when(
            exists(
                levels, lambda level: level["price"].isNull() | level["qty"].isNull()
            ),
            "bad_number",
        )
    )
    validated = with_columns_once(parsed, update=struct(*_update_columns())).withColumn(
        "reason", reason
    )
    payload = when(isnotnull("reason"), col("payload")).alias("payload")
    return validated.select(
        "frame_id", "received_at", "channel", "reason", payload, "update"
    )
