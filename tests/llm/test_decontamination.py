from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from marketflow.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from marketflow.llm.queries import benchmark_overlap
from tests.llm.support import (
    row_counts,
    documents,
    edge_case_documents,
    generate_text,
    sample_rows,
    table,
)
from tests.support import dataset

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hits = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        ids_csv = ",".join(sorted(map(str, matched_ids - {None})))
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                ids_csv,
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return results


def test_sample_corpus_matches_brute_force(spark):
    rows = sample_rows("documents", "doc_id", "text")
    items = sample_rows("benchmark", "item_id", "text")
    expected = Counter()
    for *counts, ids_csv, contaminated in brute_force_contamination(rows, items):
        n_items = len(ids_csv.split(",")) if ids_csv else 0
        expected[
            *counts, n_items, hashlib.sha256(ids_csv.encode()).hexdigest(), contaminated
        ] += 1
    assert any(row[-1] for row in expected)
    assert row_counts(benchmark_overlap(spark, dataset("sf0.01")), "*") == expected


def test_edge_case_documents_and_items_match_brute_force(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 30).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:20])),
        (9, " ".join(passage[5:20])),
        (1, "Ka!"),
        (2, "lo, mi"),
        (3, "a a a a a a a a a a a a a a"),
        (4, "one two three four"),
        (None, "ΣΑΣ"),
        (5, None),
        (6, "..."),
    ]
    rows = [
        *edge_case_documents(),
        (1, "-\n".join(passage).upper().replace("É", "é")),
        (2, " ".join(passage[:12])),
        (3, " ".join(passage[:13] + ["q"] * 247)),
        (4, " ".join(["q"] * 2_480 + passage[-13:])),
        (5, "a " * 40),
        (6, "one two"),
        (7, "three four"),
        (8, "lo mi"),
    ]
    input_df = documents(spark, rows)
    benchmark = table(spark, ITEMS_SCHEMA, items)
    result_df = find_contamination(input_df, benchmark).selectExpr(
        "*", "array_join(item_ids, ',') AS listed"
    )
    expected = brute_force_contamination(rows, items)
    assert row_counts(
        result_df, "doc_id", "n_words", "n_hit", "listed", "contaminated"
    ) == Counter(expected)

    clean_df = drop_contaminated(input_df, benchmark)
    assert clean_df.columns == input_df.columns
    assert row_counts(clean_df, "doc_id", "text") == Counter(
        row for row, (*_, contaminated) in zip(rows, expected) if not contaminated
    )


def test_lower_containment_threshold_tolerates_one_substitution_at_any_position(spark):
    words = [f"w{i}" for i in range(13)]
    rows = [
        (pos, " ".join(["before", *words[:pos], "other", *words[pos + 1 :]]))
        for pos in range(13)
    ]
    rows.append((99, " ".join(words).replace("w3", "other").replace("w9", "other")))
    benchmark = table(spark, ITEMS_SCHEMA, [(1, " ".join(words))])
    result_df = find_contamination(
        documents(spark, rows), benchmark, MatchConfig(min_containment=0.7)
    )
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in result_df.collect()}
    assert spans == {**dict.fromkeys(range(13), [(1, 14)]), 99: []}


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), table(spark, ITEMS_SCHEMA, [])
    )
    assert row_counts(result_df, "n_words", "n_hit", "contaminated") == Counter(
        [(2, 0, False)]
    )
