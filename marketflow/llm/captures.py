"""Assemble the records of WARC archives into captures.

The records of one exchange may appear in any order and in different files. They are linked only by
their ``WARC-Concurrent-To`` ids, and crawlers write these references in either direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    struct,
    when,
)

from marketflow.session import materialize

_MAIN_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of ``warc.read_records`` into one nested row per capture.

    The columns are ``capture_id``, ``url``, ``response`` (the response, revisit or resource record),
    the arrays ``requests`` and ``metadata``, and ``original``. For a revisit, ``original`` holds the
    ``response`` and ``metadata`` of the capture containing its payload, or null if that is missing.

    A request or metadata record is assigned to the response that it references or is referenced by,
    using the lowest id if several match. An unmatched record becomes a capture with a null ``response``.
    Records are deduplicated by id and other record types are dropped. Empty input returns no rows.
    """
    materialized = materialize(
        records.where(col("record_type").isin(*_MAIN_TYPES, *_COMPANION_TYPES))
    )
    nested = materialized.select(
        "record_id", struct(*materialized.drop("concurrent_to").columns).alias("record")
    )
    is_main = col("record.record_type").isin(*_MAIN_TYPES)

    responses = (
        nested.where(is_main)
        .dropDuplicates(["record_id"])
        .toDF("capture_id", "response")
    )
    companions = (
        nested.where(~is_main)
        .dropDuplicates(["record_id"])
        .join(_resolve_capture_ids(materialized), "record_id", "left")
        .groupBy(coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            _records_of_type("request").alias("requests"),
            _records_of_type("metadata").alias("metadata"),
        )
    )
    fallback_urls = (get(name, 0)["url"] for name in ("requests", "metadata"))
    captures = responses.join(companions, "capture_id", "full").select(
        "capture_id",
        coalesce("response.url", *fallback_urls).alias("url"),
        "response",
        *(coalesce(name, array()).alias(name) for name in ("requests", "metadata")),
    )
    return _resolve_revisits(materialize(captures))


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Return the ``capture_id`` of each record that references, or is referenced by, a response."""
    is_main = col("record_type").isin(*_MAIN_TYPES)
    responses = records.where(is_main).select(
        col("record_id").alias("capture_id"), "concurrent_to"
    )
    outgoing_refs = responses.select(
        explode("concurrent_to").alias("record_id"), "capture_id"
    )
    incoming_refs = records.where(~is_main).select(
        "record_id", explode("concurrent_to").alias("capture_id")
    )
    links = outgoing_refs.union(
        incoming_refs.join(responses, "capture_id", "left_semi").select(
            "record_id", "capture_id"
        )
    )
    return links.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))


def _records_of_type(record_type: str) -> Column:
    def compare_by_id(left: Column, right: Column) -> Column:
        return when(left["record_id"] < right["record_id"], -1).otherwise(1)

    record = when(col("record.record_type") == record_type, col("record"))
    return array_sort(collect_list(record), compare_by_id)


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join only the revisits to their originals. Spark can split partitions skewed by a frequently revisited page."""
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    non_revisits = captures.where(~is_revisit)
    originals = non_revisits.select("capture_id", struct("response", "metadata")).toDF(
        "target", "original"
    )
    revisits = captures.where(is_revisit).withColumn(
        "target", col("response.refers_to")
    )
    resolved = revisits.join(originals, "target", "left").drop("target")
    return resolved.unionByName(non_revisits, allowMissingColumns=True)
