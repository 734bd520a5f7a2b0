from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketflow.llm import metric_join, voronoi
from marketflow.llm.grouping import find_components
from marketflow.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similarity_groups,
)
from marketflow.llm.neighbourhoods import compute_signatures
from marketflow.llm.queries import near_duplicate_groups
from marketflow.llm.shingles import build_shingle_sets
from tests.llm.support import (
    row_counts,
    documents,
    edge_case_documents,
    generate_text,
    sample_rows,
)
from tests.support import dataset

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    def is_similar(left: set, right: set) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        if (
            not min_size
            or min_size * threshold.denominator < max_size * threshold.numerator
        ):
            return False
        intersection_size = len(left & right)
        return intersection_size >= threshold * (
            min_size + max_size - intersection_size
        )

    return [
        pair
        for pair in combinations(range(len(sets)), 2)
        if is_similar(sets[pair[0]], sets[pair[1]])
    ]


def brute_force_components(rows, config: SimilarityConfig) -> Counter:
    sets = [shingles(text, config.shingle_words) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right in find_similar_pairs(sets, config.threshold):
        degrees.update((left, right))
        merged = components[left] | components[right]
        for member in merged:
            components[member] = merged
    ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return Counter(
        (doc_id, len(sets[i]), min(ids[i], default=None), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate a chain of small edits, variants of base texts, prefixes and texts with shared boilerplate."""
    rng = random.Random(seed)

    def apply_random_edits(words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 1)
            ).split()
        return words

    chain = [generate_text(rng, 120).split()]
    for _ in range(150):
        chain.append(apply_random_edits(chain[-1], rng.randint(1, 2)))
    base_texts = [generate_text(rng, size).split() for size in (30, 64, 130)]
    variants = [
        apply_random_edits(base, rng.randint(0, 3))
        for base in base_texts
        for _ in range(40)
    ]
    prefixes = [base_texts[2][:size] for size in range(1, 70)]
    boilerplate = [
        base_texts[1] + generate_text(rng, rng.randint(1, 20)).split()
        for _ in range(40)
    ]
    return [" ".join(words) for words in (*chain, *variants, *prefixes, *boilerplate)]


@pytest.mark.parametrize(
    "threshold", [Fraction(1), Fraction(9, 10), Fraction(4, 5), Fraction(2, 5)]
)
def test_similar_sets_share_a_signature_and_match_in_exactly_one_voronoi_cell(
    threshold,
):
    texts = generate_near_duplicates(threshold.numerator)
    sets = build_shingle_sets(pa.array(texts), 3)
    expected = find_similar_pairs([shingles(text, 3) for text in texts], threshold)

    signatures, row_indices = compute_signatures(sets, threshold)
    signatures_by_row = [
        set(signatures[row_indices == i].tolist()) for i in range(len(texts))
    ]
    assert all(
        signatures_by_row[left] & signatures_by_row[right] for left, right in expected
    )

    all_rows_mask = np.ones(len(texts), np.bool_)
    actual = np.concatenate(
        list(voronoi.links(sets, all_rows_mask, all_rows_mask, threshold))
    )
    assert sorted(map(tuple, np.sort(actual).tolist())) == expected


def test_sample_corpus_matches_brute_force(spark):
    expected = brute_force_components(
        sample_rows("documents", "doc_id", "text"), SimilarityConfig(3, 0.9)
    )
    assert (
        row_counts(near_duplicate_groups(spark, dataset("sf0.01")), *COLUMNS)
        == expected
    )


def test_oversized_regions_are_split_and_tiled_without_losing_pairs(spark, monkeypatch):
    place_calls = []
    original_place = metric_join._place
    monkeypatch.setattr(
        metric_join,
        "_place",
        lambda *args: place_calls.append(args) or original_place(*args),
    )
    short_docs = [(900, "One TWO"), (901, "one\ttwo "), (None, "ONE two")]
    rows = [
        *enumerate(generate_near_duplicates(7)),
        *edge_case_documents(),
        *short_docs,
    ]
    result_df = find_similarity_groups(
        documents(spark, rows), SimilarityConfig(), task_load=30 * metric_join.SET_LOAD
    )
    assert row_counts(result_df, *COLUMNS) == brute_force_components(
        rows, SimilarityConfig()
    )
    assert len(place_calls) > 1


def generate_suffixed_copies(
    rng: random.Random, n_words: int, n_suffix_words: int, n_copies: int
) -> list[str]:
    """Generate copies of one text, each with a unique suffix."""
    text = generate_text(rng, n_words)
    return [f"{text}{f' stamp{i}' * n_suffix_words}" for i in range(n_copies)]


def generate_edited_copies(rng: random.Random, n_copies: int) -> list[str]:
    """Generate copies of one long text, each with a different word replaced."""
    words = generate_text(rng, 4 * n_copies).split()
    return [
        " ".join([*words[:pos], "edit", *words[pos + 1 :]])
        for pos in range(0, len(words), 4)
    ]


def test_skips_pairwise_comparison_within_dense_near_duplicate_clusters(
    spark, monkeypatch
):
    tile_inputs = []
    original_tiles = metric_join._tiles
    monkeypatch.setattr(
        metric_join, "_tiles", lambda df: tile_inputs.append(df) or original_tiles(df)
    )
    rng = random.Random(3)
    # These copies are below the similarity threshold pairwise, but each matches the text without a suffix.
    transitive_matches = generate_suffixed_copies(rng, 24, 4, 60)
    texts = [
        *generate_suffixed_copies(rng, 40, 1, 150),
        *transitive_matches,
        transitive_matches[0].partition(" stamp")[0],
    ]
    rows = list(enumerate([*texts, *texts[::7], *generate_edited_copies(rng, 120)]))
    result_df = find_similarity_groups(
        documents(spark, rows), SimilarityConfig(), task_load=30 * metric_join.SET_LOAD
    )
    assert row_counts(result_df, *COLUMNS) == brute_force_components(
        rows, SimilarityConfig()
    )
    assert tile_inputs and all(
        df.where("left AND right").isEmpty() for df in tile_inputs
    )


@pytest.mark.parametrize("edges_per_task", [10, 1_000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, edges_per_task
):
    chain = random.Random(0).sample(range(80), 80)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 150))]
    result_df = find_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    )
    assert dict(result_df.collect()) == dict.fromkeys(range(80), 0) | dict.fromkeys(
        range(100, 151), 100
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:9])), (3, " ".join(words[2:]))]
    result_df = find_similarity_groups(documents(spark, rows), SimilarityConfig(1, 0.9))
    assert row_counts(result_df, *COLUMNS) == Counter(
        [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(random.Random(9), 200)
    rows = [
        *edge_case_documents(),
        (None, text),
        (8, text),
        (8, text),
        (9, f"{text} more"),
        (-2, ""),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [*set(edge_case_documents()), (8, text), (-2, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_groups(documents(spark, [])).count() == 0
