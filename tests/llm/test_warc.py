"""All pages and archives in this module are synthetic test data."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter, defaultdict

from marketflow.llm.captures import assemble_captures
from marketflow.llm.queries import archived_pages
from marketflow.llm.warc import read_records, write_archives
from tests.llm.support import row_counts, sample_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"


def test_pages_round_trip_and_duplicate_payloads_become_revisits(spark, tmp_path):
    rows = [
        *sample_rows("pages", "page_id", "url", "html"),
        *(
            (i, f"https://example.org/{i}", "<p>copied é</p>")
            for i in range(1_000, 1_200)
        ),
        (-1, None, None),
        (-2, "", ""),
        (None, "https://example.org/a b\r\nWARC-Type: forged", ""),
        *[(None, "https://example.org/", "no id")] * 2,
        *[(-3, "https://example.org/ü", "tied")] * 3,
        (-3, "https://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
        (-4, "https://example.org/", "long " * 1_000_000),
    ]
    table(spark, PAGES_SCHEMA, rows).repartition(5).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    ids_by_payload = defaultdict(list)
    expected = Counter()
    for page_id, _, html in rows:
        ids_by_payload[(html or "").encode()].append(page_id)
    for payload, ids in ids_by_payload.items():
        *revisit_ids, max_id = sorted(
            ids, key=lambda page_id: (page_id is not None, page_id or 0)
        )
        size_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        expected[max_id, *size_and_digest, "response", None, 1] += 1
        expected.update(
            (page_id, *size_and_digest, "revisit", max_id, 1) for page_id in revisit_ids
        )
    assert row_counts(archived_pages(spark, str(tmp_path)).drop("url"), "*") == expected


def test_writes_standard_warc_and_skips_revisits_for_small_payloads(spark, tmp_path):
    rows = [
        (1, "http://example.org/p?q#f", "ab"),
        (2, None, "ab"),
        (3, None, "abc"),
        (4, None, "abc"),
    ]
    manifest = write_archives(
        table(spark, PAGES_SCHEMA, rows), str(tmp_path), min_revisit_bytes=3
    ).collect()
    assert sum(row.captures for row in manifest) == 4
    content = b"".join(
        gzip.decompress((tmp_path / row.file).read_bytes()) for row in manifest
    )
    assert (
        content.count(b"WARC/1.1\r\n") == 12
        and content.count(b"\r\n\r\nabc\r\n\r\n") == 1
    )
    assert b"GET /p?q HTTP/1.1\r\nHost: example.org\r\n\r\n" in content

    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    assert row_counts(
        captures_df,
        "response.record_type",
        "response.payload",
        "original.response.payload",
    ) == {
        ("response", b"ab", None): 2,
        ("response", b"abc", None): 1,
        ("revisit", b"", b"abc"): 1,
    }


def record(record_type: str, record_id: str, *headers: str, block: str = "") -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
    ]
    return "\r\n".join(
        [*lines, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


def test_records_from_other_crawlers_are_assembled_across_files(spark, tmp_path):
    def concurrent_to(target_id: str) -> str:
        return f"WARC-Concurrent-To: <{target_id}>"

    duplicates = record("response", "a", block="body") * 2
    plain_records = [
        record("warcinfo", "info"),
        duplicates,
        record("response", "b", concurrent_to("q2"), concurrent_to("m3")),
    ]
    gzip_records = [
        record("metadata", "m2", concurrent_to("a")),
        record("metadata", "m1", concurrent_to("q1"), "WARC-Concurrent-To:\r\n <a>"),
        record("request", "q1", concurrent_to("a")),
        record("request", "q2"),
        record("metadata", "m3"),
        record("request", "orphan", concurrent_to("lost")),
        record("revisit", "c", "WARC-Refers-To: <lost>"),
    ]
    # Deliberately truncate the first file.
    (tmp_path / "one.warc").write_bytes(
        b"".join(plain_records) + record("response", "cut", block="x" * 50)[:-30]
    )
    (tmp_path / "two files.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )

    records_df = read_records(spark, str(tmp_path))
    assert records_df.where("record_type = 'damaged'").count() == 1
    columns = [
        "response.record_id",
        "requests.record_id",
        "metadata.record_id",
        "original",
    ]
    captures = assemble_captures(records_df).select("capture_id", *columns).collect()
    assert {row[0]: row[1:] for row in captures} == {
        "<a>": ("<a>", ["<q1>"], ["<m1>", "<m2>"], None),
        "<b>": ("<b>", ["<q2>"], ["<m3>"], None),
        "<c>": ("<c>", [], [], None),
        "<orphan>": (None, ["<orphan>"], [], None),
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0
