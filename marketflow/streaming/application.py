"""Run the four dashboards, either upserted to search indices or as a file-based pipeline from raw frames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from marketflow.feeds import VOLUME, Numbers
from marketflow.ingest.history import read_history_streams, start_recording
from marketflow.sources.brokers import FolderBroker
from marketflow.sources.folders import Folder
from marketflow.sources.sinks import KeyedSink
from marketflow.streaming import rollups, views
from marketflow.streaming.collector import start_collector
from marketflow.streaming.control import run_concurrently

_HEADLINE_COLUMN_TYPES = {
    "view_time": "bigint",
    "price": "double",
    "quantity": VOLUME,
    "item_count": "bigint",
}


@dataclass(frozen=True)
class Dashboard:
    """A live view of a history ``table``: ``view`` requires arrival order, ``rollup`` accepts any order.

    ``headline`` names its main time, price, quantity and count columns.
    """

    name: str
    table: str
    view: Callable[[DataFrame], DataFrame]
    rollup: rollups.Rollup
    headline: tuple[str, str, str, str]

    def headlines(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Project the view's rows onto the schema shared by all dashboards."""
        metrics = (
            col(source_column).cast(sql_type).alias(name)
            for source_column, (name, sql_type) in zip(
                self.headline, _HEADLINE_COLUMN_TYPES.items()
            )
        )
        return df.select(
            lit(self.name).alias("view_name"), *extra_columns, "symbol", *metrics
        )


DASHBOARDS = (
    Dashboard(
        "live_ticker_overview",
        "ticker_snapshots",
        views.ticker_overview,
        rollups.TICKER_OVERVIEW,
        ("event_time", "close", "volume", "snapshot_count"),
    ),
    Dashboard(
        "live_depth_profile",
        "depth_updates",
        views.depth_profile,
        rollups.DEPTH_PROFILE,
        ("bucket_start", "best_bid_price", "best_bid_qty", "update_count"),
    ),
    Dashboard(
        "live_candle_series",
        "candle_updates",
        views.candle_series,
        rollups.CANDLE_SERIES,
        ("start_time", "close", "volume", "num_trades"),
    ),
    Dashboard(
        "live_trade_flow",
        "trades",
        views.trade_flow,
        rollups.TRADE_FLOW,
        ("bucket_start", "vwap", "net_qty", "trade_count"),
    ),
)


def start_deliveries(
    records: Mapping[str, DataFrame],
    sink: KeyedSink,
    checkpoints: Folder,
    every: str | None = None,
) -> Iterator[StreamingQuery]:
    """Upsert each dashboard into the index of the same name. Input streams must be in arrival order."""
    for dashboard in DASHBOARDS:
        view = dashboard.view(records[dashboard.table])
        yield views.start_updates(
            view, sink, dashboard.name, checkpoints / dashboard.name, every
        )


class Application:
    """Runs the collector, recorder and dashboards in one ``folder``, with no external services.

    Each frame id is published once to ``topics``, written to ``dataset`` as the record id, and aggregated
    into the materialized ``views``. Frames may arrive in any order and across any number of runs.
    """

    def __init__(self, folder: Folder):
        self.topics = FolderBroker(folder / "topics")
        self.dataset = folder / "dataset"
        self._checkpoints = folder / "checkpoints"
        self._records = read_history_streams(self.topics, by_frame=True)
        self.views = {
            dashboard: rollups.MaterializedRollup(
                dashboard.rollup,
                folder / dashboard.name,
                self._records[dashboard.table],
            )
            for dashboard in DASHBOARDS
        }

    def start(
        self, frames: DataFrame, pairs: DataFrame, every: str | None = None
    ) -> Iterator[StreamingQuery]:
        """Start or resume all streams. Without ``every``, the consumers wait for the collector to finish."""
        checkpoint = self._checkpoints / "collector"
        collector_query = start_collector(
            frames,
            pairs,
            self.topics,
            checkpoint,
            numbers=Numbers.DECIMAL,
            every=every,
            by_frame=True,
        )
        yield collector_query
        if not every:
            collector_query.awaitTermination()
        yield from (view.start(every) for view in self.views.values())
        yield from start_recording(
            self._records, self.dataset, self._checkpoints, every
        )

    def run(
        self, frames: DataFrame, pairs: DataFrame, every: str | None = None
    ) -> None:
        """Start all streams and wait for them to terminate, raising if any fails."""
        run_concurrently(self.start(frames, pairs, every))
