"""Shared helpers for reading corpus tables, building row keys and sampling training examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from marketflow.session import materialize
from marketflow.sources.dataset import table_path

# Tens of megabytes, assuming each row holds only a few ids and digests.
MAX_BROADCAST_ROWS = 500_000
NUM_FOLDS = 5

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(column_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB and disable Parquet vectored reads, unless already configured.

    Spark's default of 10,000 rows per batch is far too large for documents, and each batch is buffered
    off-heap several times. A vectored read loads all the text in a row group at once, and on a mounted
    disk each reader thread then retains an off-heap buffer of that size.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4000000")
    if all(
        spark.conf.get(prefix + VECTORED_READS_SETTING, None) is None
        for prefix in ("", "spark.hadoop.")
    ):
        spark.conf.set(VECTORED_READS_SETTING, "false")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's own columns."""
    use_small_batches(documents.sparkSession)
    return documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.alias("doc_id"), xxhash64(text_or_empty("text")).alias("text_hash")
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and replace ``doc_id`` with a ``key`` column holding the ``row_key``."""
    return select_texts(documents).select(row_key().alias("key"), "text")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its row count is small. Assumes fixed-width rows."""
    materialized = materialize(df)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def semi_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in the ``key`` column of ``keys``."""
    return _join_keys(documents, keys, "left_semi")


def anti_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the ``key`` column of ``keys``."""
    return _join_keys(documents, keys, "left_anti")


def _join_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_column = unique_column_name(documents, "key")
    join_keys = broadcast_if_small(keys.select(col("key").alias(key_column)))
    return documents.join(join_keys, row_key() == col(key_column), how)


def held_out() -> Column:
    """Return a predicate for the 20% of ids held out for evaluation. Null ids are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0, lit(False)
    )


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping nulls, other values and conflicting labels."""
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col(label_column).isin(0, 1)
    )
    return drop_conflicting_labels(
        valid_labels.select("doc_id", col(label_column).cast("int").alias("label")),
        "doc_id",
    )


def drop_conflicting_labels(labelled: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key, dropping keys with conflicting ``label`` values."""
    label_ranges = labelled.groupBy(*keys).agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.where(col("label") == col("highest")).drop("highest")


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by hash and return their distinct ``text`` and ``label``.

    Texts are deduplicated so that a large group of duplicates cannot dominate the model.
    """
    matched_labels = get_valid_labels(labels, label_column).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = broadcast_if_small(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return materialize(
        drop_conflicting_labels(
            select_texts(documents).join(sampled_labels, "doc_id"), "text"
        )
    )
