"""Bin-pack tokenized documents into fixed-length sequences.

Spark counts the pieces of each length, ``patterns`` turns that histogram into numbered slots, and
the n-th piece of a given length is assigned to the n-th slot of that length. The plan covers the
whole corpus, so no capacity is wasted at partition boundaries.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    element_at,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from marketflow.llm.patterns import MAX_CAPACITY, Pattern, plan_packing
from marketflow.llm.tokenizer import ID_TYPE
from marketflow.operators.timeline import RunningAggregate, Timeline
from marketflow.session import materialize

_IDS_PER_PLAIN_ROW = 32
_SLOT_RUN_TYPE = pa.struct(
    dict.fromkeys(
        ["first_rank", "first_sequence", "first_offset", "per_sequence"], pa.int64()
    )
)


def split_documents(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split each document into pieces of ``capacity`` tokens. Only the first piece may be shorter."""
    id_bytes = ID_TYPE.itemsize
    with_counts = tokenized.select(
        "doc_id", "ids", (F.length("ids") / id_bytes).cast("long").alias("n_tokens")
    )
    last_piece = floor((col("n_tokens") - 1) / capacity).cast("int")
    piece_indices = when(col("n_tokens") > 0, sequence(lit(0), last_piece))

    def build_piece(index):
        end = col("n_tokens") - (last_piece - index).cast("long") * capacity
        start = greatest(end - capacity, lit(0))
        ids = substring(
            "ids",
            (start * id_bytes + 1).cast("int"),
            ((end - start) * id_bytes).cast("int"),
        )
        return struct(
            index.alias("piece"),
            start.alias("start"),
            (end - start).alias("length"),
            ids.alias("ids"),
        )

    return with_counts.select("doc_id", inline(transform(piece_indices, build_piece)))


def pack_documents(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Assign each document piece a position in a sequence of at most ``capacity`` token ids.

    ``tokenized`` is the output of ``tokenizer.tokenize``. The result has one row per piece: ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset within the document), ``length``, ``ids_crc32``,
    ``sequence_id`` (consecutive from 0), ``offset`` (from 0, without gaps) and ``ids``.

    Every row is treated as a document, even with a null or duplicate id. Rows without tokens produce
    no pieces. Pieces of equal length are assigned to slots in hash order, so the result does not depend
    on partitioning. Empty input returns no rows. Other columns are ignored.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be between 1 and {MAX_CAPACITY}")
    pieces = split_documents(tokenized, capacity).withColumn("ids_crc32", crc32("ids"))
    pieces = materialize(
        pieces.withColumn("draw", xxhash64("doc_id", "piece", "start", "ids_crc32"))
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    slot_runs = _build_slot_runs(tokenized.sparkSession, plan_packing(histogram))

    # Most pieces are full length, so rank them in slices to avoid one skewed window partition.
    timeline = Timeline.of(
        pieces, ["length"], ["draw"], row_weight=1 + capacity // _IDS_PER_PLAIN_ROW
    )
    ranked = timeline.running(pieces, rank=RunningAggregate.count())
    matching_run = element_at(
        F.filter("runs", lambda run: run["first_rank"] <= col("rank")), -1
    )
    assigned = ranked.join(broadcast(slot_runs), "length").withColumn(
        "run", matching_run
    )
    index_in_run = col("rank") - col("run.first_rank")
    per_sequence = col("run.per_sequence")
    return assigned.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (col("run.first_sequence") + floor(index_in_run / per_sequence)).alias(
            "sequence_id"
        ),
        (col("run.first_offset") + index_in_run % per_sequence * col("length")).alias(
            "offset"
        ),
        "ids",
    )


def _build_slot_runs(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table of the plan's slot runs by piece length. Its size is bounded by the capacity."""
    runs = defaultdict(list)
    slot_counts = Counter()
    first_sequence = 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            runs[length].append(
                (slot_counts[length] + 1, first_sequence, offset, per_sequence)
            )
            slot_counts[length] += per_sequence * repeats
            offset += per_sequence * length
        first_sequence += repeats
    lengths = pa.array(list(runs), pa.int64())
    run_lists = pa.array(list(runs.values()), pa.list_(_SLOT_RUN_TYPE))
    return spark.createDataFrame(pa.table({"length": lengths, "runs": run_lists}))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``pack_documents`` output into sequences of ``ids``, with the ``offsets`` where attention resets."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    grouped = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return grouped.select(
        "sequence_id", col("pieces.offset").alias("offsets"), token_ids.alias("ids")
    )
