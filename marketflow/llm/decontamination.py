"""Find benchmark passages in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is represented by its shingles and their offsets. A document span that
contains ``needed`` of those ``n`` shingles must contain at least one of any ``n - needed + 1``, so only
that many are joined. This prefix consists of the shingles that are rarest in the corpus. Length and
position filters then prune candidates where the window does not fit in the document, and the rest are
verified word by word. Hashes are used only for candidate generation, never to confirm a match.

Neither side of the join has to be small. A fixed-size Bloom filter drops non-matching shingles before
the shuffle, and a large benchmark only raises its false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
)

from marketflow.llm.arrays import RaggedArray, chunk_text_batches
from marketflow.llm.corpus import select_keyed_texts, text_or_empty, anti_join_keys
from marketflow.llm.words import WordSpans, byte_class
from marketflow.session import materialize

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_PROBE_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, n_words long, "
    "shingle long, position long, context array<string>, context_start long"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching benchmark windows and flagging contaminated documents.

    Each item is split into sliding windows of ``window_words`` words; a shorter item is a single window.
    A window matches a document span of the same length if at least ``min_containment`` of its shingles
    appear at the same offsets. A value of 1 requires an exact match, and lower values allow word
    substitutions. A document is contaminated if matches cover at least ``min_hit_percent`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    min_containment: float = 1.0
    min_hit_percent: int = 5

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "shingles must fit into windows, and containment must be above 0 and at most 1"
            )


class _BloomFilter:
    """An 8 MB blocked Bloom filter on the ``shingle`` column. Each value sets two bits in one 64-bit block."""

    _CELL_BITS = 20

    def __init__(self, shingles: DataFrame) -> None:
        block_index = shiftrightunsigned("shingle", 64 - self._CELL_BITS).alias("cell")
        bitmask = expr(
            "shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int(shiftright(shingle, 6) & 63))"
        )
        nonzero_blocks = (
            shingles.groupBy(block_index).agg(bit_or(bitmask).alias("bits")).toArrow()
        )
        blocks = np.zeros(2**self._CELL_BITS, np.int64)
        blocks[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        self._cells = shingles.sparkSession.sparkContext.broadcast(
            blocks.view(np.uint64)
        )

    def may_hold(self, shingles: np.ndarray) -> np.ndarray:
        blocks = self._cells.value[(shingles >> (64 - self._CELL_BITS)).view(np.int64)]
        return (blocks >> (shingles & 63)) & (blocks >> (shingles >> 6 & 63)) & 1 > 0


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Compute each document's overlap with the items (``item_id``, ``text``) in ``benchmark``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. The columns are
    ``doc_id``, ``key``, ``n_words``, ``spans`` (``start`` and ``end`` word offsets of each match),
    ``n_hit`` (number of words covered by any span), ``item_ids`` (sorted strings) and ``contaminated``.

    Documents with null or empty text are clean, and items with null or empty text match nothing. Each
    row is evaluated on its own full text, even if its id is null or duplicated. ``item_ids`` is
    deduplicated; an item with a null id produces matches but is not listed. An empty corpus returns no
    rows, and an empty benchmark leaves all documents clean. Other columns are ignored.
    """
    corpus = select_keyed_texts(documents)
    windows = materialize(_build_item_windows(benchmark, config))
    widths = [row["width"] for row in windows.select("width").distinct().collect()]
    prefixes = materialize(_select_prefix_shingles(windows, corpus, widths, config))
    probes = materialize(_build_probes(corpus, _BloomFilter(prefixes), widths, config))
    matches = materialize(_find_occurrences(probes, prefixes))

    spans = matches.groupBy("key").agg(
        array_sort(collect_set(struct("start", "end"))).alias("spans")
    )
    matched_items = (
        matches.select("key", "phrase")
        .distinct()
        .join(windows.select("phrase", "item_id"), "phrase")
    )
    item_ids = matched_items.groupBy("key").agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    doc_matches = probes.where(col("shingle").isNull()).join(
        spans.join(item_ids, "key"), "key", "left"
    )
    report = doc_matches.select(
        "key.doc_id",
        "key",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
    ).withColumn("n_hit", _count_covered_words(col("spans")))
    meets_threshold = 100 * col("n_hit") >= config.min_hit_percent * col("n_words")
    return report.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, preserving all columns."""
    return anti_join_keys(
        documents,
        find_contamination(documents, benchmark, config).where("contaminated"),
    )


def _split_words(chunk: pa.RecordBatch) -> WordSpans:
    return WordSpans.of(RaggedArray.of_bytes(chunk["text"]), _WORD_BYTES)


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per item and window, with its ``phrase`` and hashed ``shingles`` of ``width`` words."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words = _split_words(chunk)
            window_starts = words.runs(config.window_words)
            shingles = words.shingles(config.shingle_words)
            item_indices = window_starts.owners()
            lengths = np.minimum(words.counts[item_indices], config.window_words)
            widths = np.minimum(lengths, config.shingle_words)
            first_shingle = (
                shingles.offsets[item_indices]
                + window_starts.values
                - words.offsets[item_indices]
            )
            shingle_indices = RaggedArray.ranges(first_shingle, lengths - widths + 1)
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(item_indices),
                    "words": words.spelled(window_starts.values, lengths),
                    "width": widths.astype(np.int32),
                    "shingles": RaggedArray(
                        shingles.values[shingle_indices.values], shingle_indices.offsets
                    ).to_lists(),
                }
            )

    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    windows = items.mapInArrow(
        extract_windows,
        "item_id string, words array<string>, width int, shingles array<long>",
    )
    return windows.select(
        "item_id", array_join("words", " ").alias("phrase"), "width", "shingles"
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, widths: Sequence[int], config: MatchConfig
) -> DataFrame:
    """Select the rarest shingles of each distinct window, such that every match contains at least one."""
    n_shingles = size("shingles")
    min_overlap = greatest(ceil(n_shingles * config.min_containment - 1e-9), lit(1))
    window_shingles = (
        windows.drop("item_id")
        .distinct()
        .select(
            "phrase",
            "width",
            min_overlap.alias("needed"),
            (n_shingles - min_overlap + 1).alias("prefix_size"),
            posexplode("shingles").alias("offset", "shingle"),
        )
    )
    with_counts = window_shingles.join(
        _count_corpus_shingles(corpus, _BloomFilter(window_shingles), widths),
        "shingle",
        "left",
    )
    frequency_window = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = with_counts.withColumn("rarity", row_number().over(frequency_window))
    return ranked.where("rarity <= prefix_size").select(
        "shingle", "offset", "phrase", "width", "needed"
    )


def _count_corpus_shingles(
    corpus: DataFrame, bloom_filter: _BloomFilter, widths: Sequence[int]
) -> DataFrame:
    """Return the corpus frequency of each shingle that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(_split_words, chunk_text_batches(batches)):
            for width in widths:
                shingles = words.shingles(width).values
                unique_shingles, counts = np.unique(
                    shingles[bloom_filter.may_hold(shingles)], return_counts=True
                )
                yield pa.record_batch(
                    {"shingle": unique_shingles.view(np.int64), "count": counts}
                )

    partial_counts = corpus.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))


def _build_probes(
    corpus: DataFrame,
    bloom_filter: _BloomFilter,
    widths: Sequence[int],
    config: MatchConfig,
) -> DataFrame:
    """Return each shingle that passes the Bloom filter with its context, plus a null-shingle row per document."""
    column_names = ["key", "n_words", "shingle", "position", "context", "context_start"]

    def build_probe_batch(
        keys: pa.Array, words: WordSpans, width: int
    ) -> pa.RecordBatch:
        shingles = words.shingles(width)
        hit_indices = np.flatnonzero(bloom_filter.may_hold(shingles.values))
        row_indices = np.searchsorted(shingles.offsets, hit_indices, "right") - 1
        position = hit_indices - shingles.offsets[row_indices]
        n_words = words.counts[row_indices]
        # A shingle shorter than shingle_words covers an entire item, so it needs no surrounding context.
        margin = config.window_words - width if width == config.shingle_words else 0
        context_start = np.maximum(position - margin, 0)
        context_end = np.minimum(position + width + margin, n_words)
        context = words.spelled(
            words.offsets[row_indices] + context_start, context_end - context_start
        )
        hit_hashes = shingles.values[hit_indices].view(np.int64)
        return pa.record_batch(
            [
                keys.take(row_indices),
                n_words,
                hit_hashes,
                position,
                context,
                context_start,
            ],
            column_names,
        )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words, null_longs = _split_words(chunk), pa.nulls(len(chunk), pa.int64())
            null_context = pa.nulls(len(chunk), pa.list_(pa.string()))
            yield pa.record_batch(
                [
                    chunk["key"],
                    words.counts,
                    null_longs,
                    null_longs,
                    null_context,
                    null_longs,
                ],
                column_names,
            )
            yield from (
                build_probe_batch(chunk["key"], words, width) for width in widths
            )

    return corpus.mapInArrow(generate_probes, _PROBE_SCHEMA)


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on prefix shingles, apply the length and position filters, and verify the remaining candidates."""
    words, width = col("words"), col("width")
    length = size(words)
    start = col("position") - col("offset")
    candidates = (
        probes.join(prefixes.withColumn("words", split("phrase", " ")), "shingle")
        .where(col("n_words") >= length)
        .where(start.between(0, col("n_words") - length))
    )
    # Spark may evaluate this before the filters above, so clamp the index for rows that fail them.
    candidate_words = F.slice(
        "context",
        greatest(start - col("context_start"), lit(0)).cast("int") + 1,
        length,
    )
    matching_positions = F.filter(
        sequence(lit(1), length - width + 1),
        lambda i: F.slice(candidate_words, i, width) == F.slice(words, i, width),
    )
    verified = candidates.where(
        (candidate_words == words) | (size(matching_positions) >= col("needed"))
    )
    return verified.select(
        "key", "phrase", start.alias("start"), (start + length).alias("end")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["words"] + newly_covered).alias("words"), max_end.alias("reach")
        )

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("words"), zero.alias("reach")), merge_span
    )["words"]
