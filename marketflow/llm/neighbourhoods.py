"""Blocking for the metric join: assign initial regions so that similar sets always share a region.

Unrelated documents are all at a Jaccard distance of almost 1 from each other, so pivots cannot
separate them: over a whole corpus, every document would fall in every window. Pivots only help among
overlapping sets. The two exact filters here find such groups without pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from marketflow.llm.arrays import (
    RaggedArray,
    coalesce_batches,
    splitmix64,
    chunk_text_batches,
)
from marketflow.llm.grouping import find_components, find_component_roots
from marketflow.llm.shingles import (
    compute_fingerprints,
    compute_short_hashes,
    build_shingle_sets,
)
from marketflow.session import materialize

VALUES_PER_SHARD = 1_000_000

_SHARD_BATCH_SCHEMA = "shard long, values array<long>, holders array<long>"


def partition_by_signatures(
    texts: DataFrame, shingle_words: int, threshold: Fraction, n_shingles: int
) -> DataFrame:
    """Return the ``handle`` and ``region`` of each set that shares a signature with another set.

    A set's shingles are hashed into buckets, and a signature is the hash of one bucket's contents. Two
    linked sets differ in at most ``d`` shingles, so among the ``d + 1`` largest buckets of each, at least
    one matches. Unlike single shingles, whole buckets do not match by chance, however large the corpus.

    ``n_shingles``, the total over ``texts``, determines the number of signature shards.
    """
    num_shards = _shard_count(texts, n_shingles * (1 / threshold - 1))

    def shard_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            sets = build_shingle_sets(chunk["text"], shingle_words)
            signatures, rows = compute_signatures(sets, threshold)
            yield _build_shard_batch(
                signatures, compute_short_hashes(sets)[rows], num_shards
            )

    return _assign_regions(
        texts.select("text").mapInArrow(shard_signatures, _SHARD_BATCH_SCHEMA)
    )


def compute_signatures(
    sets: RaggedArray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return signatures and their row indices. Any two linked rows share at least one signature.

    Both sets must be bucketed identically, so the bucket count depends on the larger set's size rounded
    up to a power of two. Each set is bucketed once for every power of two that a match could require.
    """

    def max_match_size(size: np.ndarray) -> np.ndarray:
        return size * threshold.denominator // threshold.numerator

    results = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    rows = np.flatnonzero(sets.sizes)
    size_bounds = 2 ** np.ceil(np.log2(sets.sizes[rows])).astype(np.int64)
    while len(rows):
        pending = sets.take(rows)
        # Allocate 25% more buckets than needed so that the smallest, least selective ones go unused.
        num_buckets = (max_match_size(size_bounds) - size_bounds) * 5 // 4 + 1
        signatures = _hash_largest_buckets(
            pending, num_buckets, max_match_size(pending.sizes) - pending.sizes + 1
        )
        results.append((signatures.values, rows[signatures.owners()]))
        exceeds_bound = max_match_size(pending.sizes) > size_bounds
        rows = rows[exceeds_bound]
        size_bounds = 2 * size_bounds[exceeds_bound]
    values, row_indices = zip(*results)
    return np.concatenate(values), np.concatenate(row_indices)


def _hash_largest_buckets(
    sets: RaggedArray, num_buckets: np.ndarray, top_k: np.ndarray
) -> RaggedArray:
    """Hash the ``top_k`` largest buckets of each sorted set, breaking ties by lowest bucket index."""
    buckets = RaggedArray.ranges(0, num_buckets)
    row_indices = sets.owners()
    bucket_ids = ((sets.values >> 33).view(np.int64) * num_buckets[row_indices]) >> 31
    bucket_sizes = np.bincount(
        buckets.offsets[row_indices] + bucket_ids, minlength=len(buckets.values)
    )
    prefix_sums = np.insert(np.cumsum(sets.values), 0, 0)[
        np.insert(np.cumsum(bucket_sizes), 0, 0)
    ]
    salts = (np.repeat(num_buckets, num_buckets) << 32) + buckets.values
    hashes = splitmix64(np.diff(prefix_sums) + splitmix64(salts.view(np.uint64)))
    size_order = np.argsort((buckets.owners() << 32) - bucket_sizes, kind="stable")
    return RaggedArray.of_sizes(
        hashes[size_order[buckets.values < np.repeat(top_k, num_buckets)]], top_k
    )


def partition_by_rare_elements(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``region`` to each row of ``sets`` (``node``, ``copies``, ``elements``) that may have a match.

    Boilerplate makes many unrelated documents share signatures. Prefix filtering costs more, as it counts
    every shingle, but separates them: if up to ``d`` of a set's shingles can be missing from a match, one
    of its ``d + 1`` rarest shingles must also be among that match's rarest.

    ``shared`` counts the elements that also occur in other sets, and ``profile`` is their fingerprint. Sets
    with the same ``size`` and profile are equivalent: every other set is equally similar to all of them.
    """
    num_shards = _shard_count(sets, sets.agg(F.sum(F.size("elements"))).first()[0] or 0)
    partitioned = sets.select(
        "node",
        "copies",
        "elements",
        pmod(F.hash("node"), lit(num_shards)).alias("block"),
    )

    def profile_block(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        members = RaggedArray.of_lists(block["elements"])
        lookup_indices = pc.index_in(
            members.values, pc.list_flatten(frequencies["values"])
        ).fill_null(-1)
        counts = np.append(pc.list_flatten(frequencies["totals"]).to_numpy(), 1)[
            lookup_indices
        ]
        shared = members.where(counts > 1)
        counts = counts[counts > 1]
        # The prefix excludes the ``min_overlap - 1`` most common elements; unshared ones cannot link sets.
        min_overlap = -(-members.sizes * threshold.numerator // threshold.denominator)
        by_frequency = shared.values[
            np.lexsort([shared.values, counts, shared.owners()])
        ]
        prefix_indices = RaggedArray.ranges(
            shared.offsets[:-1], np.maximum(shared.sizes - min_overlap + 1, 0)
        )
        prefixes = RaggedArray(
            by_frequency[prefix_indices.values], prefix_indices.offsets
        ).to_lists()
        columns = [
            block["node"],
            block["copies"],
            members.sizes,
            shared.sizes,
            compute_fingerprints(shared),
            prefixes,
        ]
        return pa.table(
            columns, ["node", "copies", "size", "shared", "profile", "rare"]
        )

    def shard_rare_elements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = RaggedArray.of_lists(batch["rare"])
            yield _build_shard_batch(
                rare.values.view(np.uint64),
                batch["handle"].to_numpy()[rare.owners()],
                num_shards,
            )

    schema = "node binary, copies long, size long, shared long, profile binary, rare array<long>"
    cogrouped = partitioned.groupBy("block").cogroup(
        _count_shared_elements(partitioned.groupBy("block"), num_shards)
    )
    profiles = materialize(
        cogrouped.applyInArrow(profile_block, schema).withColumn(
            "handle", xxhash64("node")
        )
    )
    regions = _assign_regions(
        profiles.select("handle", "rare").mapInArrow(
            shard_rare_elements, _SHARD_BATCH_SCHEMA
        )
    )
    return profiles.join(regions, "handle").drop("handle", "rare")


def _count_shared_elements(blocks: GroupedData, num_shards: int) -> GroupedData:
    """Return each block's elements that occur in at least two sets overall, with their global counts.

    Counts are pre-aggregated, so each distinct element is shuffled only once per block.
    """

    def count_block_elements(block: pa.Table) -> pa.Table:
        values, counts = np.unique(
            RaggedArray.of_lists(block["elements"]).values, return_counts=True
        )
        shard_rows = _pack_by_shard(
            values.view(np.uint64), counts, "counts", num_shards
        )
        return pa.table(shard_rows).append_column(
            "sender", pa.repeat(block["block"][0], len(shard_rows))
        )

    def merge_counts(shard_rows: pa.Table) -> pa.Table:
        elements = RaggedArray.of_lists(shard_rows["values"])
        _, inverse = np.unique(elements.values, return_inverse=True)
        totals = np.bincount(
            inverse, RaggedArray.of_lists(shard_rows["counts"]).values
        ).astype(np.int64)[inverse]
        lists = (
            rows.where(totals > 1).to_lists()
            for rows in (elements, RaggedArray(totals, elements.offsets))
        )
        return pa.table([shard_rows["sender"], *lists], ["sender", "values", "totals"])

    partial = blocks.applyInArrow(
        count_block_elements,
        "shard long, values array<long>, counts array<long>, sender int",
    )
    merged = partial.groupBy("shard").applyInArrow(
        merge_counts, "sender int, values array<long>, totals array<long>"
    )
    return merged.groupBy("sender")


def _shard_count(df: DataFrame, n_values: int | Fraction) -> int:
    return max(
        4 * df.sparkSession.sparkContext.defaultParallelism,
        n_values // VALUES_PER_SHARD,
    )


def _pack_by_shard(
    values: np.ndarray, payloads: np.ndarray, payload_column: str, num_shards: int
) -> pa.RecordBatch:
    """Pack ``values`` and their ``payloads`` into one row per ``shard``, far cheaper than one row per value."""
    shard_ids = (values % num_shards).astype(np.int64)
    order = np.argsort(shard_ids, kind="stable")
    distinct_shards, sizes = np.unique(shard_ids, return_counts=True)
    lists = (
        RaggedArray.of_sizes(column[order], sizes).to_lists()
        for column in (values, payloads)
    )
    return pa.record_batch(
        [distinct_shards, *lists], ["shard", "values", payload_column]
    )


def _build_shard_batch(
    values: np.ndarray, holders: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Shard values and their holders (handles of the sets that contain them) for ``_assign_regions``.

    To avoid skew, a common value is emitted only for its smallest holder. The other holders are
    connected to that one through synthetic keys, each unique to one edge.
    """
    values, holders, edges = _link_to_min_holders(values, holders)
    edge_keys = splitmix64(
        splitmix64(edges[:, 0].view(np.uint64)) + edges[:, 1].view(np.uint64)
    )
    return _pack_by_shard(
        np.append(values, edge_keys.repeat(2)),
        np.append(holders, edges),
        "holders",
        num_shards,
    )


def _assign_regions(shard_rows: DataFrame) -> DataFrame:
    """Assign a ``region`` to each ``handle`` that shares a value with another, using connected components."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = holders = np.empty(0, np.int64)
        for chunk in coalesce_batches(
            batches, VALUES_PER_SHARD, lambda batch: len(batch["values"].flatten())
        ):
            values = np.append(values, RaggedArray.of_lists(chunk["values"]).values)
            holders = np.append(holders, RaggedArray.of_lists(chunk["holders"]).values)
            values, holders, edges = _link_to_min_holders(values, holders)
            yield pa.record_batch({"handle": edges[:, 0], "first": edges[:, 1]})

    # A retried task may connect the same sets with different edges, so materialize them before any shuffle.
    edges = shard_rows.groupBy("shard").applyInArrow(
        build_edges, "handle long, first long"
    )
    return find_components(edges).selectExpr(
        "node AS handle", "hex(component) AS region"
    )


def _link_to_min_holders(
    values: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values, their smallest holders, and an edge from each non-root holder to its root."""
    distinct, inverse = np.unique(values, return_inverse=True)
    min_holders = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_holders, inverse, holders)
    not_min = holders != min_holders[inverse]
    nodes, pairs = np.unique(
        [holders[not_min], min_holders[inverse[not_min]]], return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), pairs.reshape(2, -1).T)]
    return distinct, min_holders, np.column_stack([nodes, roots])[nodes != roots]
