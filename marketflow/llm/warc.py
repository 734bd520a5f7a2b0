"""Write web pages as WARC 1.1 archives and read WARC records into DataFrames."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, sha2, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from marketflow.llm.arrays import CHUNK_BYTES, slice_texts
from marketflow.llm.corpus import broadcast_if_small, text_or_empty, use_small_batches
from marketflow.llm.files import create_output_dir, create_file, open_file
from marketflow.session import materialize

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7F<>]")
_URL_PARTS = re.compile(r"(?:[^:/?#]+:)?(?://(?P<host>[^/?#]*))?/?(?P<target>[^#]*)")
_FIELD = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC captures to the new directory ``path``.

    A capture consists of a request, a response and a metadata record with the ``page-id``. Each record
    is a separate gzip member, linked to the previous one by ``WARC-Concurrent-To``. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID gets the response,
    and the others get a revisit record referring to it. Pages are written from their input partitions,
    so a large duplicate group is never shuffled to one task. Returns each ``file`` and its number of
    ``captures``.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and control
    characters and spaces in URLs are percent-encoded. Null IDs rank lowest. Every row is written; among
    tied or duplicate rows, one gets the response. Empty input produces no files. Other columns are ignored.
    """
    create_output_dir(pages.sparkSession, path)
    use_small_batches(pages.sparkSession)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    crawl_id = uuid.uuid4()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        chunks = (
            batch[rows] for batch in batches for rows in slice_texts(batch["payload"])
        )
        page_iter = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        if first_page := next(page_iter, None):
            with create_file(path, filename) as stream:
                for count, page in enumerate(chain([first_page], page_iter), 1):
                    for record in _build_capture_records(
                        page, crawl_id, f"{filename}/{count}", date
                    ):
                        stream.write(gzip.compress(record, compresslevel=1, mtime=0))
            yield pa.record_batch({"file": [filename], "captures": [count]})

    marked_pages = _mark_revisits(pages, min_revisit_bytes)
    return materialize(
        marked_pages.mapInArrow(write_partition, "file string, captures long")
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``is_revisit`` flag and, for duplicate payloads, their ``shared_digest``."""
    rows = pages.select(
        col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumns(
        {"digest": sha2("payload", 256), "rank": struct("page_id", xxhash64("url"))}
    )
    rank_counts = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest", "rank")
        .count()
    )
    groups = rank_counts.groupBy(col("digest").alias("shared_digest")).agg(
        F.max(struct("rank", "count")).alias("largest"), F.sum("count").alias("copies")
    )
    duplicate_groups = broadcast_if_small(groups.where("copies > 1"))

    # Only rows tied for the top rank need a shuffle, to choose which one gets the response record.
    same_payload = col("digest") == col("shared_digest")
    is_top_rank = col("rank") == col("largest.rank")
    is_tied = coalesce(is_top_rank & (col("largest.count") > 1), lit(False))
    untied = rows.join(duplicate_groups, same_payload, "left").where(~is_tied)
    tied = rows.join(
        duplicate_groups.where("largest.count > 1"), same_payload & is_top_rank
    )
    columns = ["page_id", "url", "payload", "shared_digest"]
    tied_responses = tied.select(*columns).distinct()
    tied_revisits = tied.select(*columns).exceptAll(tied_responses).hint("rebalance")
    return (
        untied.select(
            *columns, (isnotnull("shared_digest") & ~is_top_rank).alias("is_revisit")
        )
        .union(tied_responses.withColumn("is_revisit", lit(False)))
        .union(tied_revisits.withColumn("is_revisit", lit(True)))
    )


def _build_capture_records(
    page: dict, crawl_id: uuid.UUID, capture_key: str, date: str
) -> Iterator[bytes]:
    """Yield the request, response (or revisit) and metadata records for a page.

    A shared response's ID is derived from its payload digest, so revisits can compute it independently.
    """

    def make_record_id(name: str) -> str:
        return f"<{uuid.uuid5(crawl_id, name).urn}>"

    def build_record(
        warc_type: str, record_id: str, fields: Mapping[str, str], block: bytes
    ) -> bytes:
        common = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
        }
        return (
            _format_headers(
                "WARC/1.1", {**common, **fields, "Content-Length": len(block)}
            )
            + block
            + b"\r\n\r\n"
        )

    url = (
        _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), page["url"])
        or _PLACEHOLDER_URL
    )
    url_parts = _URL_PARTS.match(url)
    payload = page["payload"]
    request_id = make_record_id(f"{capture_key}/request")
    request = _format_headers(
        f"GET /{url_parts['target']} HTTP/1.1", {"Host": url_parts["host"] or ""}
    )
    yield build_record(
        "request",
        request_id,
        {"Content-Type": "application/http; msgtype=request"},
        request,
    )

    http_head = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": _HTML_CONTENT_TYPE, "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Concurrent-To": request_id,
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["is_revisit"]:
        response_id = make_record_id(capture_key)
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["shared_digest"]),
        }
        yield build_record("revisit", response_id, fields, http_head)
    else:
        response_id = make_record_id(page["shared_digest"] or capture_key)
        yield build_record("response", response_id, fields, http_head + payload)

    metadata = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    fields = {
        "WARC-Concurrent-To": response_id,
        "Content-Type": "application/warc-fields",
    }
    yield build_record(
        "metadata", make_record_id(f"{capture_key}/metadata"), fields, metadata.encode()
    )


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    return "\r\n".join(
        [first_line, *(f"{name}: {value}" for name, value in fields.items()), "", ""]
    ).encode()


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    Each file is streamed by one task. ``payload`` is the body after ``http_head``, or the whole block
    for non-HTTP records. Its size and base32 SHA-1 are computed rather than read from the header, and
    are included even if ``payloads`` is false. ``fields`` holds a WARC fields block keyed by lowercase
    name, with repeated values joined by newlines. A truncated file ends with a ``damaged`` record.
    """
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        for records in _batch_records(
            chain.from_iterable(map(_read_file_records, files))
        ):
            yield pa.RecordBatch.from_pylist(records, schema)

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return listing.select("path").mapInArrow(read_partition, from_arrow_schema(schema))


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += 1024 + record.get("payload_bytes", 0)
        if batch_bytes >= 4 * CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _read_file_records(uri: str) -> Iterator[dict]:
    with open_file(uri) as file:
        is_gzipped = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        file.seek(0)
        stream = io.BufferedReader(
            pa.CompressedInputStream(file, "gzip") if is_gzipped else file, 2**16
        )
        record_count = 0
        try:
            while record := _read_next_record(stream):
                record_count += 1
                yield {
                    **record,
                    "file": uri,
                    "record_id": record["record_id"] or f"{uri}#{record_count}",
                }
        except (OSError, ValueError):
            yield {
                "file": uri,
                "record_id": f"{uri}#{record_count + 1}",
                "record_type": "damaged",
            }


def _read_next_record(stream: io.BufferedReader) -> dict | None:
    version = next((line for line in stream if line.strip()), None)
    if version is None:
        return None
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    header = _parse_headers(b"".join(lines))
    length = int(header.get("content-length", "-1"))
    if (
        not version.startswith(b"WARC/")
        or length < 0
        or len(block := stream.read(length)) < length
    ):
        raise ValueError("incomplete WARC record")

    media_type = header.get("content-type", "")
    http_head = None
    payload = block
    if media_type.startswith("application/http"):
        head, *body = _BLANK_LINE.split(block, 1)
        http_head = head.decode(errors="replace")
        payload = b"".join(body)
    return {
        "record_id": header.get("warc-record-id"),
        "record_type": header.get("warc-type"),
        "date": header.get("warc-date"),
        "url": header.get("warc-target-uri"),
        "concurrent_to": header.get("warc-concurrent-to", "").split(),
        "refers_to": header.get("warc-refers-to"),
        "http_head": http_head,
        "fields": (
            _parse_headers(block)
            if media_type.startswith("application/warc-fields")
            else None
        ),
        "payload_bytes": len(payload),
        "payload_digest": _payload_digest(payload),
        "payload": payload,
    }


def _parse_headers(block: bytes) -> dict[str, str]:
    unfolded = (
        block.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields: dict[str, str] = {}
    for name, value in _FIELD.findall(unfolded):
        name = name.lower()
        fields[name] = f"{fields[name]}\n{value}" if name in fields else value
    return fields
