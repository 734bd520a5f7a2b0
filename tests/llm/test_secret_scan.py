"""All credentials in this module are fake test values."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from marketflow.llm.queries import secret_findings
from marketflow.llm.secret_scan import (
    ENTROPY_RULES,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.support import (
    row_counts,
    documents,
    edge_case_documents,
    get_physical_plan,
    sample_rows,
)

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zp2Lx9Wm4Tk8Rv1Yn6Hs3Jg5Uo0Xi"


def expected_secret_spans(text: str) -> list[tuple]:
    candidates = [
        *(
            (match, 2, 0, "assign", 12)
            for match in re.finditer(
                SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII
            )
        ),
        *((match, 0, 1, "access", 18) for match in re.finditer("AKIA[A-Z0-9]+", text)),
        *((match, 0, 2, "hex", 16) for match in re.finditer("[0-9a-f]+", text)),
    ]
    spans = [
        (match.start(), rank, match.end(), kind)
        for match, group, rank, kind, min_length in candidates
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def generate_fuzz_rows() -> list[tuple]:
    rng = random.Random(6)
    fragments = [
        *(
            "Token",
            "api_key",
            "secret",
            "PASSWD",
            "ſecret",
            "=",
            " : ",
            '"',
            " ",
            "\n",
            "😀",
            "\ufeff",
            "x",
        ),
        *("AKIA", "QRSTUVW", "deadbeef", "0a1b2c3d4e5f", RANDOM_KEY),
    ]
    return [(1_000 + i, "".join(rng.choices(fragments, k=40))) for i in range(300)]


def test_secret_findings_match_regex_reference(spark, tmp_path):
    many_secrets_row = (-8, "é deadbeefdeadbeef " * 20_000)
    rows = [
        *sample_rows("documents", "doc_id", "text"),
        *edge_case_documents(),
        *generate_fuzz_rows(),
        many_secrets_row,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter()
    for doc_id, text in rows:
        spans = expected_secret_spans(text or "")
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected[
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
        ] += 1
    findings_df = secret_findings(spark, str(tmp_path))
    assert row_counts(findings_df.drop("spans"), "*") == expected
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(findings_df))


def test_assignment_span_includes_name_but_length_check_and_redaction_use_value(
    spark, tmp_path
):
    # Fake credentials.
    expected = {
        "token=zzzzzzzzzzzz": ("assign:0:18", "token=[SECRET]"),
        "password = zzzzzzzzzzz": ("", "password = zzzzzzzzzzz"),
        '😀 "API_Key" : "deadbeefdeadbeef"': (
            "assign:3:31,hex:15:31",
            '😀 "API_Key" : "[SECRET]"',
        ),
        "AKIAZZZZZZZZZTOKEN=zzzzzzzzzzzz": (
            "access:0:18,assign:13:31",
            "[SECRET]=[SECRET]",
        ),
        f"token={RANDOM_KEY}": ("assign:0:37", "token=[SECRET]"),
    }
    input_df = documents(spark, enumerate(expected))
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    findings = secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    redacted_rows = redact_secrets(input_df).orderBy("doc_id").collect()
    assert [
        (row.spans, redacted.text) for row, redacted in zip(findings, redacted_rows)
    ] == list(expected.values())
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in findings
    )


@pytest.mark.parametrize("characters", ENTROPY_RULES, ids=lambda rule: rule.kind)
def test_incremental_window_entropy_matches_brute_force(spark, characters):
    rng = random.Random(8)
    window_size = characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[:size], k=window_size + size - 1))
        for size in range(1, 60)
    ]
    entropy_df = documents(spark, enumerate(texts)).select(
        "text", max_window_entropy(col("text"), characters)
    )
    for text, max_entropy in entropy_df.collect():
        expected = max(
            entropy(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        )
        assert max_entropy == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_strings_unless_allowlisted(spark):
    expected = {
        f"😀 {RANDOM_KEY}.": [("entropy_base64", 2, 33)],
        "z" * 300 + RANDOM_KEY + "z" * 300: [("entropy_base64", 0, 631)],
        "9F3A7C1E5B0D8264AF17C93E": [("entropy_hex", 0, 24)],
        "K5QW4ZDPNVJXE2LOM5TG64T3": [("entropy_base32", 0, 24)],
        f"token={RANDOM_KEY}": [("assign", 6, 37)],
        f"{RANDOM_KEY}EXAMPLE": [],
        "1f3a7c9e-5b0d-4264-af17-c93e8b2d60f5": [],
        string.ascii_letters: [],
        "JumpingFoxesQuicklyVexWizards src/quickly/jumping_foxes-v2/wizard": [],
        "Zylinderkopfdichtungsbauwerk " + "xy" * 50_000: [],
    }
    findings = (
        find_secrets(documents(spark, enumerate(expected))).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.spans)) for row in findings] == list(expected.values())


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=40))
        for _ in range(500)
    ]
    assert (
        find_secrets(documents(spark, enumerate(keys))).where("size(spans) > 0").count()
        >= 495
    )


def test_redaction_masks_exactly_the_detected_spans(spark):
    rows = [*edge_case_documents(), *generate_fuzz_rows()]
    input_df = documents(spark, rows).withColumn("n_chars", lit(-1).cast("long"))
    spans_by_text = find_secrets(input_df.withColumn("doc_id", col("text"))).collect()
    expected_by_text = {}
    for text, spans in spans_by_text:
        parts, max_end = [], 0
        for _, start, end in spans:
            parts += [text[max_end:start], "[SECRET]"] if start >= max_end else []
            max_end = max(max_end, end)
        redacted_text = "".join([*parts, text[max_end:]]) if spans else text
        expected_by_text[text] = (redacted_text, len(redacted_text) if spans else -1)

    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    expected = Counter((doc_id, *expected_by_text[text]) for doc_id, text in rows)
    assert row_counts(redacted_df, "doc_id", "text", "n_chars") == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(documents(spark, [])).count()
        == redact_secrets(documents(spark, [])).count()
        == 0
    )
