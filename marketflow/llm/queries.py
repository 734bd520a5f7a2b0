"""Predefined corpus jobs over a dataset directory, each taking ``(spark, data_dir)``.

Each job applies one operator with its standard parameters to a full table and returns per-row
results. Large outputs are reported as sizes and digests. Files are written to a new directory under
``spark.checkpoint.dir`` and retained until the application ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    transform,
)

from marketflow.llm.captures import assemble_captures
from marketflow.llm.corpus import held_out, read_corpus
from marketflow.llm.decontamination import find_contamination
from marketflow.llm.jaccard import SimilarityConfig, find_similarity_groups
from marketflow.llm.packing import pack_documents
from marketflow.llm.quality_classifier import fit_quality_model
from marketflow.llm.quality_rules import apply_quality_rules
from marketflow.llm.secret_scan import SECRET_PATTERNS, SecretScanner, find_secrets
from marketflow.llm.token_store import read_token_store, write_token_store
from marketflow.llm.tokenizer import Vocabulary, tokenize
from marketflow.llm.toxicity import fit_toxicity
from marketflow.llm.warc import read_records, write_archives
from marketflow.session import create_scratch_folder

END_ID = 2
SEQUENCE_LENGTH = 1_024


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training labels."""
    documents = read_corpus(spark, data_dir, "documents")
    return _select_predictions(
        fit_toxicity(documents, training_labels(spark, data_dir)).score(documents), 0.5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN model fitted on the training labels."""
    documents = read_corpus(spark, data_dir, "documents")
    return _select_predictions(
        fit_quality_model(documents, training_labels(spark, data_dir)).score(documents),
        0.3,
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and its language's cutoffs."""
    results = apply_quality_rules(
        read_corpus(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("broken_rules", ",").alias("broken_rules")
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's capture metadata."""
    archive_dir = create_scratch_folder(spark, "archives").path
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    captures = assemble_captures(read_records(spark, archive_dir, payloads=False))

    def extract_page_id(metadata_column: str) -> Column:
        return get(metadata_column, 0)["fields"]["page-id"].cast("long")

    payload_response = coalesce("original.response", "response")
    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        payload_response["payload_bytes"].alias("payload_bytes"),
        payload_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        "url",
        size("requests").alias("n_requests"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    groups = find_similarity_groups(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(3, 0.9)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, token count and checksum."""
    store_dir = create_scratch_folder(spark, "tokens").path
    vocabulary = Vocabulary.load("word_bpe_49k.json", END_ID)
    write_token_store(read_corpus(spark, data_dir, "documents"), store_dir, vocabulary)
    stored_tokens = read_token_store(spark, store_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, with a count and digest of matched items."""
    documents, benchmark = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return sequence_layout(read_corpus(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the pattern-based findings.

    Pattern-based spans cover the full match, so an assignment's span starts at the key name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(
        read_corpus(spark, data_dir, "documents"), SecretScanner(whole_matches=True)
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's labels, excluding the holdout set."""
    return read_corpus(spark, data_dir, "labels").where(~held_out())


def sequence_layout(documents: DataFrame) -> DataFrame:
    """Pack documents with the standard tokenizer and length, keeping each chunk's checksum but not its token ids."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json", END_ID)
    return pack_documents(tokenize(documents, vocabulary), SEQUENCE_LENGTH).drop("ids")


def _select_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
