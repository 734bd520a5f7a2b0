"""Price alerts: a trade far enough from its symbol's anchor price triggers an alert and resets the anchor.

Each alert depends on the previous one, which would force all of a symbol's trades through one task.
However, for any opening anchor, the first alert in a slice of trades is a running high or low of that
slice. Each slice therefore computes the closing anchor for each such candidate. Only these summaries
are processed sequentially. Given its opening anchor, each slice then emits its alerts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array, col, lit, max_by, when, xxhash64

from marketflow.analytics.records import filter_valid_trades
from marketflow.feeds import AMOUNT
from marketflow.functions.numbers import from_unscaled, to_unscaled
from marketflow.functions.time import SECOND_MS
from marketflow.operators.rows import sort_within_groups
from marketflow.operators.timeline import SLICE_COLUMN, Timeline
from marketflow.session import materialize
from marketflow.streaming.lateness import Lateness, arrived_within
from marketflow.streaming.monitors import Monitor

_ARRIVAL_ORDER = ["arrival_time", "record_id"]
_SLICE_KEY = ["symbol", SLICE_COLUMN]


def compute_alert_bounds(anchors: np.ndarray | int, move: Fraction) -> tuple:
    """Return the lower and upper alert thresholds. Prices strictly between them do not reset the anchor."""
    quotient, remainder = divmod(anchors, move.denominator)
    min_change = quotient * move.numerator - (
        -remainder * move.numerator // move.denominator
    )
    return anchors - min_change, anchors + min_change


def find_first_alert_index(
    prices: np.ndarray, anchor: int | None, move: Fraction
) -> int:
    """Return the index of the first price that resets ``anchor``, or ``len(prices)`` if none does."""
    lower, upper = (0, 0) if anchor is None else compute_alert_bounds(anchor, move)
    return int(np.append((prices <= lower) | (prices >= upper), True).argmax())


def find_next_alert_indices(prices: np.ndarray, move: Fraction) -> np.ndarray:
    """Return the next alert's index for each price as the anchor, or ``len(prices)`` if there is none.

    The search is vectorized over all anchors. It skips aligned blocks of 1, 2, 4, ... prices whose
    minimum and maximum are within the alert bounds, then repeats with decreasing block sizes.
    """
    padding = 2 ** len(prices).bit_length() - len(prices)
    lows = highs = np.append(prices, np.full(padding, np.iinfo(np.int64).max))
    levels = []
    while len(lows) > 1:
        levels.append((len(levels), lows, highs))
        lows, highs = np.minimum(lows[::2], lows[1::2]), np.maximum(
            highs[::2], highs[1::2]
        )

    lower, upper = compute_alert_bounds(prices, move)
    indices = np.arange(1, len(prices) + 1)

    def skip_blocks(
        active_mask: np.ndarray, level: int, lows: np.ndarray, highs: np.ndarray
    ) -> None:
        rows = np.flatnonzero(active_mask)
        block = indices[rows] >> level
        indices[rows[(lows[block] > lower[rows]) & (highs[block] < upper[rows])]] += (
            2**level
        )

    for level, *bounds in levels:
        skip_blocks(indices % 2 ** (level + 1) == 2**level, level, *bounds)
    for level, *bounds in reversed(levels):
        skip_blocks(indices % 2**level == 0, level, *bounds)
    return indices


def summarize_price_extremes(
    prices: np.ndarray, move: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the running highs and lows of ``prices``, and the closing anchor if each were the first alert."""
    next_indices = find_next_alert_indices(prices, move)
    last_indices = np.where(
        next_indices < len(prices), next_indices, np.arange(len(prices))
    )
    while (last_indices != (advanced_indices := last_indices[last_indices])).any():
        last_indices = advanced_indices
    running_range = np.maximum.accumulate(prices) - np.minimum.accumulate(prices)
    is_extreme = np.diff(running_range, prepend=-1) > 0
    return prices[is_extreme], prices[last_indices[is_extreme]]


def find_anchor_indices(
    prices: np.ndarray, opening_anchor: int | None, move: Fraction
) -> np.ndarray:
    """Return the indices of the prices that become the anchor, in order."""
    jumps = np.append(find_next_alert_indices(prices, move), len(prices))
    indices = np.array([find_first_alert_index(prices, opening_anchor, move)])
    while indices[-1] < len(prices):
        indices = np.append(indices, jumps[indices])
        jumps = jumps[jumps]
    return indices[indices < len(prices)]


def _sort_by_arrival(trades: pa.Table) -> pa.Table:
    return trades.sort_by([(name, "ascending") for name in _ARRIVAL_ORDER])


def _propagate_anchors(
    batches: Iterator[pa.RecordBatch], move: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compute each slice's ``opening`` and ``closing`` anchor from the ordered slice summaries."""
    anchor = None
    for batch in batches:
        anchors = {"opening": [], "closing": []}
        for is_group_start, extremes, closings in zip(
            batch["opens"], batch["extremes"], batch["closings"]
        ):
            anchor = None if is_group_start.as_py() else anchor
            anchors["opening"].append(anchor)
            alert_index = find_first_alert_index(
                extremes.values.to_numpy(), anchor, move
            )
            anchor = (
                closings[alert_index].as_py() if alert_index < len(closings) else anchor
            )
            anchors["closing"].append(anchor)
        arrays = {
            name: pa.array(values, pa.int64()) for name, values in anchors.items()
        }
        yield pa.record_batch(
            {"symbol": batch["symbol"], SLICE_COLUMN: batch[SLICE_COLUMN], **arrays}
        )


@dataclass(frozen=True)
class PriceAlertMonitor(Monitor):
    """Alerts when a price's relative change from its symbol's anchor is at least ``move``.

    A symbol's first trade sets its anchor, and anchors never expire. Trades that arrive later than
    ``lateness`` allows are dropped as stale.
    """

    lateness: Lateness = Lateness(5 * SECOND_MS)
    move: Fraction = Fraction(5, 1000)

    memory_schema = f"symbol string, price {AMOUNT}"
    findings_schema = (
        "record_id bigint, symbol string, trade_time bigint, "
        f"price {AMOUNT}, anchor_price {AMOUNT}, direction string"
    )

    def step(
        self, batch: DataFrame, state: DataFrame, now: int
    ) -> tuple[DataFrame, DataFrame]:
        on_time = filter_valid_trades(batch).where(
            arrived_within("trade_time", self.lateness.allowed_ms)
        )
        trades = on_time.withColumns(
            {"symbol_no": xxhash64("symbol"), "units": to_unscaled("price")}
        )
        # Order by symbol first, so each symbol is sliced according to its own row count.
        sliced = Timeline.of(trades, ["symbol"], ["symbol_no", *_ARRIVAL_ORDER]).sliced(
            trades
        )
        slices = sliced.select(
            *_SLICE_KEY, *_ARRIVAL_ORDER, "trade_time", "units"
        ).groupBy(*_SLICE_KEY)
        anchors = materialize(self._anchors(slices, state))

        closing_anchor = (
            from_unscaled(max_by("closing", SLICE_COLUMN)).cast(AMOUNT).alias("price")
        )
        return self._alerts(slices, anchors), anchors.groupBy("symbol").agg(
            closing_anchor
        )

    def _anchors(self, slices: GroupedData, state: DataFrame) -> DataFrame:
        move = self.move

        def summarize(trades: pa.Table) -> pa.Table:
            extremes, closings = summarize_price_extremes(
                _sort_by_arrival(trades)["units"].to_numpy(), move
            )
            keys = {name: trades[name][:1] for name in _SLICE_KEY}
            return pa.table({**keys, "extremes": [extremes], "closings": [closings]})

        key_schema = f"symbol string, {SLICE_COLUMN} int"
        summaries = slices.applyInArrow(
            summarize, f"{key_schema}, extremes array<bigint>, closings array<bigint>"
        )
        # Treat the previous batch's anchor as a single-trade slice that precedes all others.
        state_summaries = state.select(
            "symbol", lit(-1), *[array(to_unscaled("price"))] * 2
        )
        ordered = sort_within_groups(
            summaries.union(state_summaries), ["symbol"], [SLICE_COLUMN]
        )
        return ordered.mapInArrow(
            partial(_propagate_anchors, move=move),
            f"{key_schema}, opening bigint, closing bigint",
        )

    def _alerts(self, slices: GroupedData, anchors: DataFrame) -> DataFrame:
        move = self.move
        passthrough_columns = ["record_id", "symbol", "trade_time"]

        def emit_alerts(trades: pa.Table, slice_anchors: pa.Table) -> pa.Table:
            trades = _sort_by_arrival(trades)
            opening_anchor = slice_anchors["opening"][0].as_py()
            resets = trades.take(
                find_anchor_indices(trades["units"].to_numpy(), opening_anchor, move)
            )
            prev_anchors = pa.chunked_array(
                [*slice_anchors["opening"].chunks, *resets["units"].chunks]
            )[: len(resets)]
            return resets.select([*passthrough_columns, "units"]).append_column(
                "anchor", prev_anchors
            )

        schema = "record_id bigint, symbol string, trade_time bigint, units bigint, anchor bigint"
        anchor_changes = slices.cogroup(anchors.groupBy(*_SLICE_KEY)).applyInArrow(
            emit_alerts, schema
        )
        return anchor_changes.where("anchor IS NOT NULL").select(
            *passthrough_columns,
            from_unscaled("units").cast(AMOUNT).alias("price"),
            from_unscaled("anchor").cast(AMOUNT).alias("anchor_price"),
            when(col("units") > col("anchor"), "up")
            .otherwise("down")
            .alias("direction"),
        )
