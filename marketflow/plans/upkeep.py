"""Table maintenance plans that handle late-arriving and duplicate data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.columns import all_not_null
from marketflow.functions.time import MINUTE_MS
from marketflow.ingest.upkeep import CandleTable, TradeArchive, TradeFlowTable
from marketflow.session import create_run_folder
from marketflow.sources.dataset import read_table
from marketflow.sources.replay import split_by_time
from marketflow.streaming.lateness import ALLOWED_LATENESS_MS, arrived_within


def candle_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert candle updates in batches, replay the last batch, and return the current candles."""
    candle_table = CandleTable(create_run_folder(spark, "candle-table"))
    updates = read_table(spark, data_dir, "candle_updates")
    batches = split_by_time(updates, "arrival_time", at_least=3)
    for batch_id, batch in enumerate([*batches, batches[-1]]):
        candle_table.upsert(batch, f"updates-{batch_id}")
    return candle_table.read()


def trade_flow_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trades that exceeded the allowed lateness and return the corrected trade flow minutes."""
    trades = read_table(spark, data_dir, "trades")
    is_on_time = arrived_within("trade_time", ALLOWED_LATENESS_MS)
    flow_table = TradeFlowTable(create_run_folder(spark, "trade-flow"))
    flow_table.add(trades.where(is_on_time), "on-time")
    flow_table.add(trades.where(~is_on_time), "late", late=True)
    return flow_table.corrections()


def trade_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive trades by day, merge in those over a minute late, and return the archive's manifest."""
    trades = read_table(spark, data_dir, "trades")
    is_late = all_not_null("trade_time") & ~arrived_within("trade_time", MINUTE_MS)
    archive = TradeArchive(create_run_folder(spark, "trade-archive"))
    archive.load(trades.where(~is_late), "on-time")
    archive.load(trades.where(is_late), "late")
    return archive.manifest(is_late)
