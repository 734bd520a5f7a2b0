"""An exact set similarity join using recursive Voronoi partitioning.

Spark recursively splits regions that are too large for one task around pivots. A region that fits
is split further inside its task by the same rule; ``voronoi`` implements the geometry for both. Sets very
close to a pivot are linked without comparison, and those that no pivot separates are compared in tiles.
Each task's load is bounded, and tasks emit one row per linked set instead of one per pair.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    ceil,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from marketflow.llm import voronoi
from marketflow.llm.arrays import RaggedArray
from marketflow.llm.corpus import broadcast_if_small
from marketflow.llm.grouping import find_component_roots
from marketflow.operators.rows import top_n_per_group, union_all, with_group_aggregates
from marketflow.session import materialize

# Fixed overhead added to each set's size, so that a load limit also bounds the number of sets.
SET_LOAD = 1_000
TASK_LOAD = 1_000_000

_SET_COLUMNS = ["node", "copies", "elements"]


def find_oversized_regions(members: DataFrame, task_load: int) -> DataFrame:
    """Return each ``region`` that is too large for one task, with the number of ``blocks`` it needs.

    A block holds half of ``task_load``. Members on the ``left`` side occupy the first ``left_blocks`` blocks.
    """

    def count_blocks(side: Column) -> Column:
        load = F.sum(when(side, size("elements") + SET_LOAD).otherwise(0))
        return least(ceil(2 * load / task_load), count_if(side))

    n_left = count_blocks(col("left"))
    n_other = count_blocks(~col("left"))
    block_counts = members.groupBy("region").agg(
        n_left.alias("left_blocks"), (n_left + n_other).alias("blocks")
    )
    return broadcast_if_small(block_counts.where("blocks > 2"))


def join_regions(
    sets: DataFrame, threshold: Fraction, task_load: int = TASK_LOAD
) -> DataFrame:
    """Link the sets in each region whose Jaccard similarity is at least ``threshold``.

    Each row of ``sets`` has a ``region``, a unique binary ``node``, a number of ``copies`` and distinct
    ``elements``. The result has a few rows per linked node: the ``node``, a partial count of its ``links``
    (matches weighted by their copies) and a ``leader`` that those links connect it to. Every link is counted
    in exactly one of these rows, and the node-to-leader edges form the same components as the links.
    """
    members = sets.select(
        "region", *_SET_COLUMNS, *(lit(True).alias(side) for side in ("left", "right"))
    )
    ready_regions, core_edges = [], []
    while not (oversized := find_oversized_regions(members, task_load)).isEmpty():
        ready_regions.append(members.join(oversized, "region", "left_anti"))
        placed = materialize(_place(members.join(oversized, "region"), threshold))
        splittable = broadcast_if_small(_find_splittable_regions(placed))
        ready_regions.append(_tiles(placed.join(splittable, "region", "left_anti")))
        to_split = placed.join(splittable, "region")
        core_edges.append(_build_core_edges(to_split))
        members = _split_into_subregions(
            to_split, F.filter("cells", lambda cell: bit_get("busy", cell["part"]) == 1)
        )

    def join_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("node")
        pair_batches = voronoi.links(
            RaggedArray.of_lists(region["elements"]),
            *_get_side_masks(region),
            threshold,
        )
        pairs = np.concatenate([np.empty((0, 2), np.int64), *pair_batches])
        link_counts = np.zeros(len(region), np.int64)
        np.add.at(
            link_counts,
            pairs.ravel(),
            region["copies"].to_numpy()[pairs[:, ::-1].ravel()],
        )
        leaders = region["node"].take(find_component_roots(len(region), pairs))
        return pa.table(
            {"node": region["node"], "leader": leaders, "links": link_counts}
        ).filter(link_counts > 0)

    regions = union_all([*ready_regions, members]).groupBy("region")
    return union_all(
        [
            regions.applyInArrow(join_region, "node binary, leader binary, links long"),
            *core_edges,
        ]
    )


def _get_side_masks(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return members["left"].to_numpy(), members["right"].to_numpy()


def _place(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add the Voronoi ``cells`` that each member belongs to or is replicated to, and its ``core``, if any.

    Each region is hash-partitioned into blocks, and its pivots are replicated to every block.
    """
    node_hash = xxhash64("region", "node")
    left_blocks = col("left_blocks")
    right_only_block = left_blocks + pmod(node_hash, col("blocks") - left_blocks)
    block_id = when(col("left"), pmod(node_hash, left_blocks)).otherwise(
        right_only_block
    )
    partitioned = members.withColumn("block", block_id)
    sampled = top_n_per_group(
        members.where("left"), ["region"], [node_hash, "node"], voronoi.NUM_PIVOTS
    )
    pivots = sampled.select(
        col("region").alias("of_region"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("for_block"),
        col("node").alias("pivot"),
        col("elements").alias("pivot_elements"),
    )

    def assign_block_cells(block: pa.Table, pivot_table: pa.Table) -> pa.Table:
        pivot_sets = voronoi.prepend_centroid(
            RaggedArray.of_lists(pivot_table.sort_by("pivot")["pivot_elements"])
        )
        sets = RaggedArray.of_lists(block["elements"]).followed_by(pivot_sets)
        overlap, union = voronoi.compute_overlap_sizes(
            sets, np.arange(len(block)), np.arange(len(block), len(sets))
        )
        distances = 1 - overlap / union
        sides = voronoi.assign_cells(distances, *_get_side_masks(block), threshold)
        left, right, cores = voronoi.split_cell_cores(distances, *sides, threshold)

        in_cell = left | right
        entries = {
            "part": np.nonzero(in_cell)[1],
            "left": left[in_cell],
            "right": right[in_cell],
        }
        offsets = pa.array(np.insert(np.cumsum(in_cell.sum(axis=1)), 0, 0), pa.int32())
        cells = pa.ListArray.from_arrays(
            offsets, pa.record_batch(entries).to_struct_array()
        )
        core = pa.array(cores.argmax(axis=1), mask=~cores.any(axis=1))
        return block.append_column("cells", cells).append_column("core", core)

    input_schema = ", ".join(f"`{name}` {dtype}" for name, dtype in partitioned.dtypes)
    schema = f"{input_schema}, cells array<struct<part: long, left: boolean, right: boolean>>, core long"
    cogrouped = partitioned.groupBy("region", "block").cogroup(
        pivots.groupBy("of_region", "for_block")
    )
    return cogrouped.applyInArrow(assign_block_cells, schema)


def _find_splittable_regions(placed: DataFrame) -> DataFrame:
    """Return the regions where splitting into cells significantly reduces the number of comparisons.

    ``busy`` is a bitmask of the cells that need at least one comparison.
    """
    work = (count_if("left").cast("double") * count_if("right")).alias("work")
    cell_work = (
        placed.select("region", inline("cells")).groupBy("region", "part").agg(work)
    )
    busy_mask = bit_or(expr("shiftleft(bigint(work > 0), int(part))")).alias("busy")
    remaining_work = cell_work.groupBy("region").agg(
        F.sum("work").alias("work_left"), busy_mask
    )
    region_work = placed.groupBy("region").agg(work).join(remaining_work, "region")
    return region_work.where(
        f"work_left <= {voronoi.MAX_REMAINING_WORK_RATIO} * work"
    ).select("region", "busy")


def _build_core_edges(placed: DataFrame) -> DataFrame:
    """Return an edge from each core member to its leader, counting links to all other members of the core."""
    members = placed.where("core IS NOT NULL")
    with_totals = with_group_aggregates(
        members, ["region", "core"], leader=F.min("node"), size=F.sum("copies")
    )
    return with_totals.selectExpr("node", "leader", "size - copies AS links")


def _tiles(placed: DataFrame) -> DataFrame:
    """Split regions into tiles that each compare one block's left side with one block's right side."""
    block, left_blocks, blocks, left, right = map(
        col, ("block", "left_blocks", "blocks", "left", "right")
    )

    def build_tile(
        row: Column, column: Column, on_left: Column, on_right: Column
    ) -> Column:
        return struct(
            (row * blocks + column).alias("part"),
            on_left.alias("left"),
            on_right.alias("right"),
        )

    def build_tile_pair(other_block: Column) -> Column:
        has_candidates = other_block >= when(right, block).otherwise(left_blocks)
        return array(
            build_tile(
                block,
                other_block,
                left & has_candidates,
                left & right & (other_block == block),
            ),
            build_tile(
                other_block,
                block,
                lit(False),
                right & (other_block < least(block, left_blocks)),
            ),
        )

    tiles = flatten(transform(sequence(lit(0), blocks - 1), build_tile_pair))
    return _split_into_subregions(
        placed, F.filter(tiles, lambda tile: tile["left"] | tile["right"])
    )


def _split_into_subregions(placed: DataFrame, parts: Column) -> DataFrame:
    """Replicate each member to its ``parts``, each of which becomes a separate region."""
    exploded = placed.select("region", *_SET_COLUMNS, inline(parts))
    return exploded.select(
        concat_ws("/", "region", "part").alias("region"), *_SET_COLUMNS, "left", "right"
    )
