"""Tests for the corpus pipeline. The injected insults and credential are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from marketflow.llm.__main__ import main
from marketflow.session import materialize
from tests.llm.support import (
    row_counts,
    documents,
    edge_case_documents,
    generate_text,
    sample_rows,
)
from tests.support import dataset


def test_each_stage_handles_its_target_documents_and_preserves_others(spark):
    rng = random.Random(21)
    clean = generate_text(rng, 300)
    injected_docs = {
        9_000: clean,
        9_001: f"{generate_text(rng, 60)} idiot {generate_text(rng, 60)} moron {generate_text(rng, 60)} loser",
        9_002: clean,
        9_003: f"{clean} and a new ending",
        9_004: f"{generate_text(rng, 100)} {sample_rows('benchmark', 'text')[0][0]}",
        9_005: f"{generate_text(rng, 100)} password=madeUpForThisTest",
    }
    docs = documents(
        spark,
        [
            *sample_rows("documents", "doc_id", "text"),
            *edge_case_documents(),
            *injected_docs.items(),
        ],
    )
    remaining_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, dataset("sf0.01")))
        assert result_df.dtypes == docs.dtypes
        remaining_by_stage.append(
            sorted(
                row.doc_id - 9_000
                for row in result_df.where("doc_id >= 9000").collect()
            )
        )
        docs = result_df
    assert remaining_by_stage == [[0, 2, 3, 4, 5], [0, 4, 5], [0, 5], [0, 5]]
    assert docs.where("doc_id = 9005").first().text.endswith(" password=[SECRET]")
    assert row_counts(
        docs.where("doc_id < 0 OR doc_id IS NULL"), "doc_id", "text"
    ) == Counter(set(edge_case_documents()))

    packed = corpus_pipeline.pack_sequences(spark, docs, dataset("sf0.01"))
    assert row_counts(packed.where("piece = 0"), "doc_id") == row_counts(docs, "doc_id")


def test_end_to_end_pipeline_packs_most_documents(spark):
    assert (
        120
        <= corpus_pipeline.run(spark, dataset("sf0.001")).where("piece = 0").count()
        < 200
    )


def test_every_stage_handles_empty_input(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), dataset("sf0.001")).count() == 0


def test_job_runs_from_command_line(spark, tmp_path):
    main(
        [
            "secret_findings",
            "--data",
            dataset("sf0.001"),
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 200
