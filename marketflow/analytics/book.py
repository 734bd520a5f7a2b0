"""Reconstruct order books from incremental updates.

There is no initial snapshot, so a book starts empty and resets at every sequence gap. Each contiguous
run of updates is treated as one book and identified by ``book_id``, the ``last_update_id`` of its
first update. An entry sets the quantity at a price level; a quantity of 0 removes the level.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    posexplode_outer,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from marketflow.feeds import AMOUNT, VOLUME
from marketflow.functions.arrow import (
    decimals_to_unscaled,
    to_bool_list,
    unscaled_to_decimals,
)
from marketflow.functions.columns import all_not_null
from marketflow.functions.numbers import ratio
from marketflow.operators.rows import sort_within_groups, top_n_per_group, union_all
from marketflow.operators.timeline import SLICE_COLUMN, RunningAggregate, Timeline
from marketflow.session import materialize

_LEVEL_KEYS = ("price", "is_bid", "book_id", "symbol")
_TYPICAL_LEVELS_PER_UPDATE = 20


def _filter_valid_diffs(diffs: DataFrame) -> DataFrame:
    valid_diffs = diffs.where(
        all_not_null("symbol", "event_time", "first_update_id", "last_update_id")
    )
    return valid_diffs.withColumn("symbol_no", xxhash64("symbol"))


def _deduplicate_diffs(diffs: DataFrame) -> DataFrame:
    return top_n_per_group(
        _filter_valid_diffs(diffs), ["symbol", "last_update_id"], ["record_id"], 1
    )


def _assign_books_and_slices(diffs: DataFrame) -> DataFrame:
    """Deduplicate updates and assign each a ``book_id`` and slice.

    Rows are ordered by symbol first, so each symbol is split according to its own update volume and
    low-volume symbols stay in one slice.
    """
    order_by = ["symbol_no", "last_update_id"]
    timeline = Timeline.of(
        _filter_valid_diffs(diffs), ["symbol"], order_by, _TYPICAL_LEVELS_PER_UPDATE
    )
    with_previous = timeline.running(
        _deduplicate_diffs(diffs),
        previous=RunningAggregate.max("last_update_id").before(),
    )
    is_new_book = ~col("first_update_id").eqNullSafe(col("previous") + 1)
    updates = timeline.running(
        with_previous,
        book_id=RunningAggregate.max(when(is_new_book, col("last_update_id"))),
    )
    return updates.select(
        "symbol",
        SLICE_COLUMN,
        "book_id",
        "last_update_id",
        "event_time",
        "bids",
        "asks",
    )


def _explode_levels(updates: DataFrame) -> DataFrame:
    """Explode updates to one row per level, indexed by ``entry_no``. Empty updates keep one row."""
    bids, asks = (coalesce(side, array()) for side in ("bids", "asks"))
    passthrough_cols = updates.drop("bids", "asks").columns
    return updates.select(
        *passthrough_cols,
        size(bids).alias("bid_count"),
        (size(bids) + size(asks)).alias("entry_count"),
        posexplode_outer(concat(bids, asks)).alias("entry_no", "level"),
    ).select(
        *passthrough_cols,
        "entry_count",
        coalesce("entry_no", lit(0)).alias("entry_no"),
        coalesce(col("entry_no") < col("bid_count"), lit(False)).alias("is_bid"),
        "level.price",
        "level.qty",
    )


def _is_valid_entry() -> Column:
    return (col("price") > 0) & (col("qty") >= 0)


def _get_latest_quantities(updates: DataFrame, *keys: str) -> DataFrame:
    """Return the latest quantity in ``updates`` for each combination of ``keys``."""
    latest_qty = max_by("qty", struct("last_update_id", "entry_no"))
    return (
        _explode_levels(updates)
        .where(_is_valid_entry())
        .groupBy(*keys)
        .agg(latest_qty.alias("qty"))
    )


def _side_name() -> Column:
    return when(col("is_bid"), "bid").otherwise("ask").alias("side")


def explode_book_levels(diffs: DataFrame) -> DataFrame:
    """Return one row per update, side and level, numbered in input order.

    An update with no levels produces one row with null side and level columns.
    """
    entries = _explode_levels(
        diffs.withColumn("first_ask", coalesce(array_size("bids"), lit(0)))
    )
    level_no = col("entry_no") + 1 - when(col("is_bid"), 0).otherwise(col("first_ask"))
    has_levels = col("entry_count") > 0
    return entries.select(
        *diffs.drop("bids", "asks").columns,
        when(has_levels, _side_name()).alias("side"),
        when(has_levels, level_no).alias("level_no"),
        "price",
        "qty",
    )


def build_latest_ladder(diffs: DataFrame) -> DataFrame:
    """Return each symbol's current levels, best first, with cumulative quantity for a depth chart.

    The last sequence gap is found from the update IDs alone, so only the levels after it are shuffled.
    """
    latest_books = materialize(
        _assign_books_and_slices(diffs)
        .groupBy("symbol")
        .agg(F.max("book_id").alias("book_id"))
    )
    current_diffs = diffs.join(latest_books, "symbol").where(
        col("last_update_id") >= col("book_id")
    )
    levels = materialize(
        _get_latest_quantities(
            _deduplicate_diffs(current_diffs), "symbol", "is_bid", "price"
        )
        .where(col("qty") > 0)
        .withColumn("rank", when(col("is_bid"), -col("price")).otherwise(col("price")))
    )
    ladder = Timeline.of(levels, ["symbol", "is_bid"], ["rank"]).running(
        levels,
        level_no=RunningAggregate.count(),
        cumulative_qty=RunningAggregate.sum("qty"),
    )
    return ladder.select(
        "symbol",
        _side_name(),
        col("level_no").cast("int"),
        "price",
        "qty",
        col("cumulative_qty").cast(VOLUME),
    )


def compute_level_lifetimes(diffs: DataFrame) -> DataFrame:
    """Count added levels and summarize the lifetimes of removed ones, per symbol and side.

    Lifetimes contained in one slice are computed within that slice. This leaves at most three
    transitions per level and slice, which are then merged across slices.
    """
    slice_window = Window.partitionBy(*_LEVEL_KEYS, SLICE_COLUMN).orderBy(
        "last_update_id", "entry_no"
    )
    is_superseded = (
        lead("last_update_id").over(slice_window).eqNullSafe(col("last_update_id"))
    )
    changes = (
        _explode_levels(_assign_books_and_slices(diffs))
        .where(_is_valid_entry())
        .withColumns({"overruled": is_superseded, "rests": col("qty") > 0})
        .where(~col("overruled"))
    )
    transitions = materialize(
        _find_level_transitions(changes, [*_LEVEL_KEYS, SLICE_COLUMN]).where(
            col("rests") | (col("turn_no") <= 2)
        )
    )
    within_slice = col("rests") & (col("turn_no") > 1) & all_not_null("life_ms")
    return (
        union_all(
            [
                transitions.where(within_slice),
                _find_level_transitions(transitions.where(~within_slice), _LEVEL_KEYS),
            ]
        )
        .where("rests")
        .groupBy("symbol", _side_name())
        .agg(
            count("*").alias("started"),
            count("life_ms").alias("ended"),
            avg("life_ms").alias("mean_life_ms"),
            F.max("life_ms").alias("max_life_ms"),
        )
    )


def _find_level_transitions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes that add or remove a level, with the time until the next transition."""
    window = Window.partitionBy(*keys).orderBy("last_update_id")
    is_transition = ~lag("rests").over(window).eqNullSafe(col("rests"))
    return (
        changes.withColumn("flips", is_transition)
        .where("flips")
        .select(
            *_LEVEL_KEYS,
            "last_update_id",
            "event_time",
            "rests",
            row_number().over(window).alias("turn_no"),
            (lead("event_time").over(window) - col("event_time")).alias("life_ms"),
        )
    )


def compute_top_of_book(diffs: DataFrame, depth_levels: int = 5) -> DataFrame:
    """Compute the best bid and ask, depth of the top levels and depth imbalance after each update.

    A snapshot of the resting levels is first computed at the start of each slice. All slices can then
    be replayed in parallel, regardless of the length of the book's history.
    """
    updates = materialize(_assign_books_and_slices(diffs))
    with_snapshots = union_all([updates, _get_opening_levels(updates)])
    sorted_updates = sort_within_groups(
        with_snapshots, ["symbol", SLICE_COLUMN, "book_id"], ["last_update_id"]
    )
    zero = lit(0).cast(AMOUNT)
    replay_events = _explode_levels(sorted_updates).select(
        "symbol",
        "last_update_id",
        "event_time",
        (col("opens") & (col("entry_no") == 0)).alias("clears"),
        "is_bid",
        when(_is_valid_entry(), col("price")).otherwise(zero).alias("price"),
        when(_is_valid_entry(), col("qty")).otherwise(zero).alias("qty"),
        (
            all_not_null("last_update_id") & (col("entry_no") + 1 >= col("entry_count"))
        ).alias("reports"),
    )
    top_of_book = replay_events.mapInArrow(
        partial(_replay_updates, depth_levels=depth_levels),
        "symbol string, last_update_id bigint, event_time bigint, "
        f"best_bid {AMOUNT}, best_ask {AMOUNT}, bid_depth {VOLUME}, ask_depth {VOLUME}",
    )
    bid_depth = col("bid_depth")
    ask_depth = col("ask_depth")
    return top_of_book.withColumn(
        "imbalance", ratio(bid_depth - ask_depth, bid_depth + ask_depth)
    )


def _get_opening_levels(updates: DataFrame) -> DataFrame:
    """Return the resting levels carried into each later slice of a book, as updates with no update ID."""
    multi_slice_books = (
        updates.groupBy("symbol", "book_id")
        .agg(
            F.min(SLICE_COLUMN).alias("first_slice"),
            F.max(SLICE_COLUMN).alias("last_slice"),
        )
        .where(col("first_slice") < col("last_slice"))
    )
    non_final_slices = multi_slice_books.select(
        "symbol",
        "book_id",
        "last_slice",
        explode(sequence("first_slice", col("last_slice") - 1)).alias(SLICE_COLUMN),
    )
    closing_levels = _get_latest_quantities(
        updates.join(non_final_slices, ["symbol", "book_id", SLICE_COLUMN]),
        *_LEVEL_KEYS,
        SLICE_COLUMN,
        "last_slice",
    )
    next_change = lead(SLICE_COLUMN).over(
        Window.partitionBy(*_LEVEL_KEYS).orderBy(SLICE_COLUMN)
    )
    level = array(struct("price", "qty"))
    return (
        closing_levels.withColumn("until", coalesce(next_change, "last_slice"))
        .where(col("qty") > 0)
        .select(
            "symbol",
            "book_id",
            explode(sequence(col(SLICE_COLUMN) + 1, "until")).alias(SLICE_COLUMN),
            when(col("is_bid"), level).alias("bids"),
            when(~col("is_bid"), level).alias("asks"),
        )
    )


class _BookSide:
    """Resting levels on one side of a book. Bids are ranked by negated price so the best sorts first.

    The result of ``top`` is cached and recomputed only after an entry affects the top levels.
    """

    def __init__(self, depth_levels: int) -> None:
        self._depth_levels = depth_levels
        self._ranks: list[int] = []
        self._quantities: dict[int, int] = {}
        self._edge = math.inf
        self._touched = False
        self._top: tuple[int | None, int] = (None, 0)

    def set(self, rank: int, quantity: int) -> None:
        if quantity:
            if rank not in self._quantities:
                insort(self._ranks, rank)
            self._quantities[rank] = quantity
        elif self._quantities.pop(rank, 0):
            del self._ranks[bisect_left(self._ranks, rank)]
        self._touched |= rank <= self._edge

    def top(self) -> tuple[int | None, int]:
        """Return the best price and the total quantity in the top levels."""
        if self._touched:
            top_ranks = self._ranks[: self._depth_levels]
            self._top = abs(top_ranks[0]) if top_ranks else None, sum(
                map(self._quantities.get, top_ranks)
            )
            self._edge = (
                top_ranks[-1] if len(top_ranks) == self._depth_levels else math.inf
            )
            self._touched = False
        return self._top


def _replay_updates(
    batches: Iterator[pa.RecordBatch], depth_levels: int
) -> Iterator[pa.RecordBatch]:
    bids = _BookSide(depth_levels)
    asks = _BookSide(depth_levels)
    for batch in batches:
        flags = (to_bool_list(batch[name]) for name in ("clears", "is_bid", "reports"))
        amounts = (decimals_to_unscaled(batch[name]) for name in ("price", "qty"))
        output_rows = []
        for should_reset, is_bid, should_emit, price, quantity in zip(*flags, *amounts):
            if should_reset:
                bids = _BookSide(depth_levels)
                asks = _BookSide(depth_levels)
            if is_bid:
                bids.set(-price, quantity)
            else:
                asks.set(price, quantity)
            if should_emit:
                (best_bid, bid_depth), (best_ask, ask_depth) = bids.top(), asks.top()
                output_rows.append((best_bid, best_ask, bid_depth, ask_depth))
        if output_rows:
            result = batch.select(["symbol", "last_update_id", "event_time"]).filter(
                batch["reports"]
            )
            precisions = {
                "best_bid": 18,
                "best_ask": 18,
                "bid_depth": 28,
                "ask_depth": 28,
            }
            for (name, precision), unscaled_values in zip(
                precisions.items(), zip(*output_rows)
            ):
                result = result.append_column(
                    name, unscaled_to_decimals(unscaled_values, precision)
                )
            yield result
