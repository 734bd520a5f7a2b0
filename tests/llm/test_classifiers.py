"""Tests for the toxicity and quality classifiers. All toxic and low-quality texts are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import crc32

from marketflow.llm.corpus import read_corpus, sample_training_examples
from marketflow.llm.quality_classifier import fit_quality_model, predict_knn
from marketflow.llm.queries import quality_scores, toxicity_scores
from marketflow.llm.toxicity import Lexicon, fit_toxicity, extract_toxicity_features
from tests.llm.support import (
    row_counts,
    documents,
    edge_case_documents,
    get_physical_plan,
    generate_text,
    table,
)
from tests.support import dataset

LABELS_SCHEMA = "doc_id long, toxic int, quality int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels; a quarter contain synthetic insults and another quarter are all-caps spam."""
    rng = random.Random(11)
    rows = []
    labels = [(None, 1, 1), (-1, None, None), (-4, 0, 0), (-4, 1, 1)]
    for doc_id in range(400):
        words = generate_text(rng, rng.randint(40, 120)).split()
        if doc_id % 4 == 0:
            words += rng.choices(["grubnik", "grubniks", "zwerfel", "plonx"], k=3)
        rows.append(
            (doc_id, "!! ".join(words).upper() if doc_id % 4 == 1 else " ".join(words))
        )
        labels.append((doc_id, int(doc_id % 4 == 0), int(doc_id % 4 != 1)))
    return documents(spark, [*rows, *edge_case_documents()]), table(
        spark, LABELS_SCHEMA, labels
    )


@pytest.mark.parametrize(
    ("query", "label", "cut"),
    [(toxicity_scores, "toxic", 0.5), (quality_scores, "quality", 0.3)],
)
def test_classifies_held_out_documents_accurately(spark, query, label, cut):
    labels = read_corpus(spark, dataset("sf0.1"), "labels")
    rows = query(spark, dataset("sf0.1")).join(labels, "doc_id", "left").collect()
    assert len(rows) == read_corpus(spark, dataset("sf0.1"), "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= cut) for row in rows
    )
    holdout = [row for row in rows if row.held_out and row[label] is not None]
    # Many low-quality documents in this sample are labelled toxic even though they contain no insults.
    unambiguous = [
        row for row in holdout if label == "quality" or row.quality or not row.toxic
    ]
    for value in (0, 1):
        assert (
            np.mean([row.predicted == value for row in holdout if row[label] == value])
            >= 0.9
        )
        assert (
            np.mean(
                [row.predicted == value for row in unambiguous if row[label] == value]
            )
            >= 0.98
        )
    assert np.mean([(row.score - row[label]) ** 2 for row in holdout]) <= 0.01


def check_edge_case_rows(model, spark) -> None:
    input_df = documents(spark, edge_case_documents())
    assert row_counts(model.score(input_df), "doc_id") == row_counts(input_df, "doc_id")
    scores_by_checksum = defaultdict(set)
    for checksum, score in model.score(
        input_df.withColumn("doc_id", crc32("text"))
    ).collect():
        scores_by_checksum[checksum or 0].add(score)
    assert all(
        len(scores) == 1 and 0 <= min(scores) <= 1
        for scores in scores_by_checksum.values()
    )
    assert "Exchange" not in get_physical_plan(model.score(input_df))
    assert model.score(documents(spark, [])).count() == 0


def test_toxicity_model_learns_new_insults_and_detects_obfuscated_variants(
    spark, labelled
):
    model = fit_toxicity(*labelled, n_trees=5)
    clean = generate_text(random.Random(12), 80)
    rows = [
        (1, clean),
        (2, f"{clean} ZWERFEL “plonx” grubnikish"),
        (3, f"{clean} zw3rf3l pl0nx grubn1k"),
    ]
    input_df = documents(spark, [*rows, *edge_case_documents()])
    filtered_df = model.drop_toxic(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert row_counts(filtered_df, "doc_id", "text") == Counter(
        [rows[0], *edge_case_documents()]
    )
    check_edge_case_rows(model, spark)


def test_toxicity_features_match_hand_computed_values():
    texts = pa.array(["YOU 1diot!", "idiot a b c d e f you", ""])
    features = extract_toxicity_features(
        texts, Lexicon(np.empty(0, np.int64), np.empty(0))
    )
    assert features["insult_density"].tolist() == [1 / 2, 1 / 8, 0]
    assert features["second_person_proximity"].tolist() == [1, 0, 0]
    assert features["obfuscation_rate"].tolist() == [1 / 2, 0, 0]
    assert features["capital_rate"].tolist() == [3 / 10, 0, 0]
    assert features["emphasis_rate"].tolist() == [1 / 10, 0, 0]


def test_quality_scores_match_nearest_neighbour_labels(spark, labelled):
    model = fit_quality_model(*labelled, max_examples=200)
    words = generate_text(random.Random(13), 90).split()
    assert len(model.vectors) == 200
    scored = model.score(
        documents(
            spark, [(1, " ".join(words)), (2, "!! ".join(words).upper()), (3, "")]
        )
    )
    assert dict(scored.collect()) == {
        1: 1.0,
        2: 0.0,
        3: pytest.approx(model.labels.mean()),
    }
    check_edge_case_rows(model, spark)


def test_batched_knn_matches_per_query_predictions():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(9_000, 6))
    queries = rng.normal(size=(300, 6))
    labels, expected = rng.integers(0, 2, 9_000), []
    for query in queries:
        nearest = np.argsort(vectors @ query)[-5:]
        expected.append(np.average(labels[nearest], weights=vectors[nearest] @ query))
    assert predict_knn(queries, vectors, labels, 5) == pytest.approx(expected, abs=1e-8)


def test_knn_includes_tied_neighbours_and_ignores_negative_similarity():
    vectors = np.array([[0.6, 0.8], [0.6, -0.8], [-1.0, 0.0]])
    labels = np.array([1, 0, 1])
    assert [
        predict_knn(np.array([[1.0, 0.0]]), vectors, labels, k)[0] for k in (1, 9)
    ] == [0.5, 0.5]


def test_training_examples_are_deduplicated_and_exclude_conflicting_labels(spark):
    input_df = documents(
        spark,
        [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, "c"), (6, None), (None, "d")],
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 1),
        (5, 0),
        (5, 1),
        (6, 0),
        (None, 1),
        (7, 1),
    ]
    examples = sample_training_examples(
        input_df, table(spark, "doc_id long, toxic int", label_rows), "toxic", 10
    )
    assert row_counts(examples, "text", "label") == Counter([("a", 1), ("", 0)])


def test_scores_are_constant_without_labels(spark):
    input_df = documents(spark, [(1, "some text"), (2, None)])
    labels = table(spark, LABELS_SCHEMA, [])
    assert row_counts(fit_toxicity(input_df, labels).score(input_df), "score") == {
        (0.0,): 2
    }
    assert row_counts(fit_quality_model(input_df, labels).score(input_df), "score") == {
        (0.5,): 2
    }
    assert (
        fit_quality_model(documents(spark, []), labels)
        .score(documents(spark, []))
        .count()
        == 0
    )
