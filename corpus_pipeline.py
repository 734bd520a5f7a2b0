"""Prepare a training corpus: filter, deduplicate, decontaminate, redact secrets and pack sequences.

Each stage takes the session, the previous stage's output and the dataset directory. All stages except
the last preserve their input columns, including extra ones. Null or empty text is never flagged as a
duplicate, as contaminated or as containing secrets, and is packed as a single EOS token. Null IDs are
kept, duplicate rows that contain words are deduplicated in the second stage, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.llm.corpus import read_corpus
from marketflow.llm.decontamination import drop_contaminated
from marketflow.llm.jaccard import SimilarityConfig, drop_near_duplicates
from marketflow.llm.queries import sequence_layout, training_labels
from marketflow.llm.secret_scan import redact_secrets
from marketflow.llm.toxicity import fit_toxicity
from marketflow.session import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled data and drop documents with a toxicity probability above 0.5."""
    model = fit_toxicity(
        read_corpus(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles at a Jaccard threshold of 0.8, keeping each cluster's lowest ID."""
    return drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, min_jaccard=0.8)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document's text. No documents are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 1,024 tokens."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents``, writing each output to Parquet for the next stage.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    output_dir = create_scratch_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet((output_dir / name).path)
        docs = spark.read.parquet((output_dir / name).path)
    return docs
