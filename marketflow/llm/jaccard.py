"""Group documents by the exact Jaccard similarity of their word shingles.

Documents with identical shingle sets collapse into one node, so duplicates add no comparison cost.
``neighbourhoods`` assigns nodes to initial regions, ``metric_join`` uses pivots to link similar nodes
in each region, and connected components turn links into groups. Shingles are stored as 64-bit hashes:
the collision probability for two documents of a thousand words each is about 1 in 10^13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from marketflow.llm import neighbourhoods
from marketflow.llm.arrays import chunk_text_batches
from marketflow.llm.corpus import (
    broadcast_if_small,
    select_keyed_texts,
    row_key,
    unique_column_name,
    semi_join_keys,
    anti_join_keys,
)
from marketflow.llm.grouping import find_components
from marketflow.llm.metric_join import TASK_LOAD, join_regions, find_oversized_regions
from marketflow.llm.shingles import (
    compute_fingerprints,
    compute_short_hashes,
    build_shingle_sets,
)
from marketflow.operators.rows import aggregate_by_key, with_group_aggregates
from marketflow.session import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle width in words and the minimum Jaccard similarity required to link two documents."""

    shingle_words: int = 5
    min_jaccard: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the similarity is above 0 and at most 1"
            )

    @property
    def threshold(self) -> Fraction:
        """``min_jaccard`` as a fraction, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.min_jaccard).limit_denominator(10_000)


def find_similarity_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    task_load: int = TASK_LOAD,
) -> DataFrame:
    """Group similar rows, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts
    the other rows linked to it directly. The result also includes the row's ``key`` and its group's
    ``first_key``. ``task_load`` bounds per-task memory and does not affect the result. ``documents`` is
    scanned three times and should be materialized.

    A null, empty or blank text has no shingles and no links. Every row is treated as a separate
    document: duplicate rows link to each other, and rows that share only an id do not. Null ids sort
    last, so ``component_id`` is null only if all ids in the group are null. Texts are compared in full.
    Empty input returns no rows, and other columns are ignored.
    """
    corpus = select_keyed_texts(documents)
    fingerprinted = materialize(
        _fingerprint_shingle_sets(corpus, similarity.shingle_words)
    )
    sort_key = struct(col("key.doc_id").isNull().alias("no_id"), "key")
    nodes = materialize(
        fingerprinted.where("n_shingles > 0")
        .groupBy("node", "handle")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
    )
    n_shingles = fingerprinted.agg(F.sum("n_shingles")).first()[0] or 0
    regions = neighbourhoods.partition_by_signatures(
        corpus, similarity.shingle_words, similarity.threshold, n_shingles
    )
    sets = _load_shingle_sets(
        corpus, nodes.join(regions, "handle"), similarity.shingle_words
    )
    edges = _find_similarity_edges(materialize(sets), similarity.threshold, task_load)

    components = find_components(edges.select("node", "leader"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.join(link_counts.join(components, "node"), "node", "left").select(
        "node",
        "first",
        coalesce("component", "node").alias("component"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    linked = materialize(joined.where("n_links > 0"))
    grouped = with_group_aggregates(
        linked, ["component"], first_key=F.min("first")["key"]
    )
    groups = broadcast_if_small(grouped.select("node", "n_links", "first_key"))
    first_key = coalesce("first_key", "key")
    return fingerprinted.join(groups, "node", "left").select(
        "key.doc_id",
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "key",
        first_key.alias("first_key"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_similarity_groups``, with all columns.

    Ties on the id are broken by a hash of the text, and remaining ties arbitrarily. Rows without
    words form singleton groups, so they are all kept.
    """
    grouped = find_similarity_groups(documents, similarity).where("n_links > 0")
    keys = materialize(
        grouped.groupBy("key", (col("key") == col("first_key")).alias("stays")).count()
    )
    unique_rows = anti_join_keys(documents, keys.where("NOT stays OR count > 1"))
    key_column = unique_column_name(documents, "key")
    duplicate_rows = semi_join_keys(
        documents, keys.where("stays AND count > 1")
    ).withColumn(key_column, row_key())
    return unique_rows.union(
        duplicate_rows.dropDuplicates([key_column]).drop(key_column)
    )


def _fingerprint_shingle_sets(corpus: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``key`` with its shingle set's size, fingerprint (``node``) and short hash (``handle``)."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            sets = build_shingle_sets(chunk["text"], shingle_words)
            hash_columns = {
                "node": compute_fingerprints(sets),
                "handle": compute_short_hashes(sets),
            }
            yield pa.record_batch(
                {"key": chunk["key"], "n_shingles": sets.sizes, **hash_columns}
            )

    schema = "key struct<doc_id: long, text_hash: long>, n_shingles long, node binary, handle long"
    return corpus.mapInArrow(fingerprint_batches, schema)


def _load_shingle_sets(
    corpus: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute each node's shingle set (``elements``) from its first document."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            elements = build_shingle_sets(chunk["text"], shingle_words).to_lists()
            yield chunk.drop_columns("text").append_column("elements", elements)

    columns = ["region", "node", "copies"]
    node_keys = broadcast_if_small(nodes.select("first.key", *columns))
    node_texts = (
        corpus.join(node_keys, "key").select(*columns, "text").dropDuplicates(["node"])
    )
    return node_texts.mapInArrow(
        shingle_batches, "region string, node binary, copies long, elements array<long>"
    )


def _find_similarity_edges(
    sets: DataFrame, threshold: Fraction, task_load: int
) -> DataFrame:
    """Run ``join_regions`` after shrinking the regions that are too large for one task.

    Oversized regions are regrouped by their rare shingles, and each class of equivalent sets, such as
    copies of a page that differ in a timestamp, is reduced to one representative (``leader``). The other
    members inherit the leader's links, and links within a class are derived from the set sizes.
    """
    oversized = find_oversized_regions(sets.withColumn("left", lit(True)), task_load)
    sets_to_regroup = sets.join(oversized, "region", "left_semi")
    regrouped = materialize(
        neighbourhoods.partition_by_rare_elements(sets_to_regroup, threshold)
    )
    class_members = with_group_aggregates(
        regrouped, ["size", "profile"], leader=F.min("node"), total=F.sum("copies")
    )

    leaders = broadcast_if_small(
        class_members.where("node = leader").selectExpr(
            "node", "region", "total AS copies"
        )
    )
    leader_sets = sets_to_regroup.select("node", "elements").join(leaders, "node")
    join_input = sets.join(oversized, "region", "left_anti").unionByName(leader_sets)
    edges = materialize(join_regions(join_input, threshold, task_load))

    size, shared = col("size"), col("shared")
    meets_threshold = (
        shared * threshold.denominator >= (2 * size - shared) * threshold.numerator
    )
    class_links = when(meets_threshold, col("total") - col("copies")).otherwise(0)
    inherited_links = coalesce(when(col("node") != col("leader"), col("links")), lit(0))
    leader_links = aggregate_by_key(
        edges, [col("node").alias("leader")], links=F.sum("links")
    )
    member_edges = class_members.join(leader_links, "leader", "left").withColumn(
        "links", class_links + inherited_links
    )
    return edges.union(member_edges.where("links > 0").select(*edges.columns))
