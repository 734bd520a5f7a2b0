"""Live views that accept records in any order, after any delay, and keep no streaming state.

A watermark lets ``views`` evict old windows, but only if records are in arrival order. Here each record
is first mapped to a partial aggregate. Partial aggregates can be merged in any grouping, so each batch
is aggregated on its own and then merged into the stored rows of the affected days.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from marketflow.analytics import dashboards
from marketflow.analytics.dashboards import get_top_row_per_group
from marketflow.analytics.records import (
    is_buy,
    is_sell,
    signed_quantity,
    filter_valid_trades,
)
from marketflow.feeds import VOLUME
from marketflow.functions.columns import all_not_null
from marketflow.functions.numbers import double, ratio, sum_or_zero
from marketflow.functions.time import MINUTE_MS, floor_time, utc_date
from marketflow.ingest.enrich import spread, trade_value
from marketflow.operators.rows import union_all
from marketflow.session import materialize, scratch_scope
from marketflow.sources.folders import Folder
from marketflow.sources.tables import StreamingDailyTable
from marketflow.streaming.control import batch_name, start_stream
from marketflow.streaming.lateness import ALLOWED_LATENESS_MS, arrived_within

_DEPTH_TOTALS = ("bid_total", "bid_count", "ask_total", "ask_count")


@dataclass(frozen=True)
class Rollup:
    """A view with one row per symbol, or per symbol and ``time``.

    ``seed`` maps each qualifying record to a partial aggregate, and ``fold`` merges the rows of a key,
    whether new or already aggregated. ``working`` lists intermediate columns used only by later merges.
    """

    seed: Callable[..., DataFrame]
    fold: Callable[[GroupedData], DataFrame]
    time: str | None = None
    working: tuple[str, ...] = ()

    def merged(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key."""
        return self.fold(
            df.groupBy("symbol", self.time) if self.time else df.groupBy("symbol")
        )


class MaterializedRollup:
    """An incrementally updated rollup of ``streams``, stored in ``folder`` alongside its checkpoint."""

    def __init__(self, rollup: Rollup, folder: Folder, *streams: DataFrame):
        self._rollup = rollup
        self._rows = rollup.seed(*streams)
        self._checkpoint = folder / "checkpoint"
        partition_date = utc_date(rollup.time) if rollup.time else lit(None)
        self._table = StreamingDailyTable(
            folder / "rows", rollup.merged(self._rows).schema, partition_date
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume refreshing the view. A batch replayed after a failure is applied only once."""
        return start_stream(
            self._rows.writeStream.foreachBatch(self._refresh), self._checkpoint, every
        )

    def read(self) -> DataFrame:
        """Return the latest view, including incomplete minutes. Its files are retained for one more batch."""
        return self._table.read().drop(*self._rollup.working)

    def _refresh(self, batch: DataFrame, batch_id: int) -> None:
        aggregate = self._rollup.merged
        name = batch_name(batch_id)
        with scratch_scope():
            changes = materialize(aggregate(batch))
            if not changes.isEmpty():
                self._table.merge(
                    changes,
                    name,
                    lambda stored, new: aggregate(stored.unionByName(new)),
                )


def _sum_columns(*names: str) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in names]


def _quantities(*names: str) -> list[Column]:
    return [sum_or_zero(name).cast(VOLUME).alias(name) for name in names]


def _minute_bucket(time_column: str) -> Column:
    return floor_time(time_column, MINUTE_MS).alias("bucket_start")


def _prepare_tickers(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(all_not_null("symbol", "event_time")).withColumn(
        "snapshot_count", lit(1)
    )


def _aggregate_tickers(grouped: GroupedData) -> DataFrame:
    columns = (*dashboards.TICKER_COLUMNS, "record_id")
    latest = get_top_row_per_group(
        grouped, dashboards.TICKER_ORDER, columns, *_sum_columns("snapshot_count")
    )
    return latest.select("symbol", *columns, spread().alias("spread"), "snapshot_count")


def _prepare_depth(updates: DataFrame) -> DataFrame:
    columns = {"bucket_start": _minute_bucket("event_time"), "update_count": lit(1)}
    for side in ("bid", "ask"):
        columns[f"{side}_total"] = double(f"best_{side}_qty")
        columns[f"{side}_count"] = all_not_null(f"best_{side}_qty").cast("int")
    is_on_time = arrived_within("event_time", ALLOWED_LATENESS_MS)
    return updates.where(all_not_null("symbol") & is_on_time).withColumns(columns)


def _aggregate_depth(grouped: GroupedData) -> DataFrame:
    columns = (*dashboards.DEPTH_COLUMNS, "record_id")
    latest = get_top_row_per_group(
        grouped,
        dashboards.DEPTH_ORDER,
        columns,
        *_sum_columns("update_count", *_DEPTH_TOTALS),
    )
    means = (
        ratio(f"{side}_total", f"{side}_count").alias(f"mean_{side}_qty")
        for side in ("bid", "ask")
    )
    return latest.select(
        "symbol", "bucket_start", "update_count", *means, *columns, *_DEPTH_TOTALS
    )


def _prepare_candles(updates: DataFrame) -> DataFrame:
    return updates.where(
        all_not_null("symbol")
        & arrived_within("start_time", MINUTE_MS + ALLOWED_LATENESS_MS)
    )


def _aggregate_candles(grouped: GroupedData, *others: Column) -> DataFrame:
    return get_top_row_per_group(
        grouped,
        dashboards.CANDLE_ORDER,
        (*dashboards.CANDLE_COLUMNS, "record_id"),
        *others,
    )


def _prepare_flow(trades: DataFrame) -> DataFrame:
    on_time = filter_valid_trades(trades).where(
        arrived_within("trade_time", ALLOWED_LATENESS_MS)
    )
    return on_time.select(
        "symbol",
        _minute_bucket("trade_time"),
        lit(1).alias("trade_count"),
        "quantity",
        when(is_buy(), col("quantity")).alias("buy_qty"),
        when(is_sell(), col("quantity")).alias("sell_qty"),
        trade_value().alias("traded_value"),
    )


def _aggregate_flow(grouped: GroupedData) -> DataFrame:
    sums = *_sum_columns("trade_count", "traded_value"), *_quantities(
        "quantity", "buy_qty", "sell_qty"
    )
    return dashboards.derive_flow_metrics(grouped.agg(*sums))


def _prepare_minutes(
    candles: DataFrame, trades: DataFrame, depth: DataFrame
) -> DataFrame:
    def bucket_by_minute(
        df: DataFrame, time_column: str, *columns: Column | str
    ) -> DataFrame:
        return df.where(all_not_null("symbol", time_column)).select(
            "symbol", _minute_bucket(time_column), *columns
        )

    flow_columns = lit(1).alias("trade_count"), signed_quantity().alias("net_qty")
    return union_all(
        [
            bucket_by_minute(
                candles, "start_time", *dashboards.CANDLE_COLUMNS, "record_id"
            ),
            bucket_by_minute(filter_valid_trades(trades), "trade_time", *flow_columns),
            bucket_by_minute(depth, "event_time", lit(1).alias("depth_count")),
        ]
    )


def _aggregate_minutes(grouped: GroupedData) -> DataFrame:
    minutes = _aggregate_candles(
        grouped, *_sum_columns("trade_count", "depth_count"), *_quantities("net_qty")
    )
    activity_columns = ("trade_count", "net_qty", "depth_count")
    return minutes.select(*minutes.drop(*activity_columns).columns, *activity_columns)


# These four produce the same rows and columns as the corresponding functions in ``views``.
TICKER_OVERVIEW = Rollup(_prepare_tickers, _aggregate_tickers, working=("record_id",))
DEPTH_PROFILE = Rollup(
    _prepare_depth, _aggregate_depth, "bucket_start", ("record_id", *_DEPTH_TOTALS)
)
CANDLE_SERIES = Rollup(
    _prepare_candles, _aggregate_candles, "start_time", ("record_id",)
)
TRADE_FLOW = Rollup(_prepare_flow, _aggregate_flow, "bucket_start")

# Top-ranked candle update, trade flow and depth activity per minute, available from its first record.
OPEN_MINUTES = Rollup(
    _prepare_minutes,
    _aggregate_minutes,
    "bucket_start",
    ("event_time", "num_trades", "record_id"),
)
