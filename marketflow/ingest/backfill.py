"""Idempotent batch loads of archived frames into typed tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from marketflow.feeds import AMOUNT, FEEDS, TRADE, TRADE_ID, Feed, Numbers
from marketflow.functions.columns import all_not_null
from marketflow.ingest import frames as raw
from marketflow.ingest.enrich import enrich
from marketflow.operators.rows import top_n_per_group
from marketflow.session import materialize
from marketflow.sources.folders import Folder
from marketflow.sources.tables import BatchTable

QUARANTINE_TABLE = "quarantine"


def backfill_feeds(
    frames: DataFrame, pairs: DataFrame, root: Folder, feeds: Sequence[Feed] = FEEDS
) -> dict[str, BatchTable]:
    """Load each frame once into its feed's enriched table, using exact decimals, or into quarantine.

    Returns the tables under ``root``, keyed by name. The archive is parsed once for all tables.
    """
    validated = raw.validate_frames(raw.select_frames(frames, pairs, feeds), feeds)
    # Only rejected frames need their payload, so null it out for valid frames before the shuffle.
    payload = when(col("reason").isNotNull(), col("payload"))
    deduplicated = materialize(
        validated.withColumn("payload", payload).drop("stream_name").distinct()
    )

    dfs_by_table = {
        feed.table: enrich(
            raw.select_valid_records(deduplicated, feed, "frame_id"), feed
        )
        for feed in feeds
    }
    dfs_by_table[QUARANTINE_TABLE] = raw.rejected(deduplicated)
    tables = {
        name: BatchTable(root / name, df.schema) for name, df in dfs_by_table.items()
    }
    batch_name = f"load-{uuid.uuid4().hex}"

    @inheritable_thread_target(frames.sparkSession)
    def write_table(name: str) -> None:
        tables[name].append_unseen(dfs_by_table[name], "frame_id", batch_name)

    with ThreadPoolExecutor(len(dfs_by_table)) as pool:
        list(pool.map(write_table, dfs_by_table))
    return tables


class PairTradeTable:
    """Flattened trades for a list of pairs that can be extended later. Each frame is stored once."""

    def __init__(self, root: Folder):
        self.table = BatchTable(
            root,
            "frame_id bigint, stream_name string, symbol string, price double, quantity double, "
            "trade_time bigint, buyer_is_maker boolean, load_no int",
        )

    def load(self, frames: DataFrame, pairs: DataFrame) -> None:
        """Append the trade frames for ``pairs`` that are not yet stored. Loads are numbered from 1."""
        load_no = len(self.table.batches()) + 1
        validated = raw.validate_frames(
            raw.select_frames(frames, pairs, [TRADE]), [TRADE], Numbers.DOUBLE
        )
        trades = raw.select_valid_records(
            validated, TRADE, "frame_id", "stream_name"
        ).distinct()
        with_load_no = trades.withColumn("load_no", lit(load_no))
        self.table.append_unseen(with_load_no, "frame_id", f"load-{load_no:08d}")


class DeduplicatedTradeTable:
    """Trades deduplicated by symbol and exchange trade ID. Distinct trades with equal values are kept."""

    KEY = ["symbol", "trade_id"]

    def __init__(self, root: Folder):
        self.table = BatchTable(
            root,
            f"symbol string, trade_id bigint, price {AMOUNT}, quantity {AMOUNT}, "
            "trade_time bigint, buyer_is_maker boolean, received_at timestamp",
        )

    def merge(self, frames: DataFrame, batch_name: str) -> None:
        """Insert new trades from a batch of frames, keeping the earliest frame for each trade."""
        self.insert(self.trades_of(frames), batch_name)

    def trades_of(self, frames: DataFrame) -> DataFrame:
        """Extract trades with a non-null key, price and quantity, dropping the raw payloads."""
        parsed = raw.parse_frames(frames.where(raw.may_belong_to([TRADE])))
        trade_frames = parsed.where(col("stream_name").endswith(f"@{TRADE.channel}"))
        trades = raw.normalize(trade_frames, TRADE.with_fields(TRADE_ID))
        valid_trades = trades.where(all_not_null(*self.KEY, "price", "quantity"))
        value_columns = ["price", "quantity", "trade_time", "buyer_is_maker"]
        return valid_trades.select(*self.KEY, *value_columns, "received_at", "frame_id")

    def insert(self, trades: DataFrame, batch_name: str) -> None:
        """Deduplicate the output of ``trades_of`` and insert the trades that are not yet stored."""
        earliest = top_n_per_group(
            trades, self.KEY, ["received_at", "frame_id"], 1
        ).drop("frame_id", "rank_no")
        self.table.append_unseen(earliest, "trade_id", batch_name, per=["symbol"])
