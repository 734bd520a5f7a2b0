"""Tests for table storage with retries, failures and late data."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, raise_error, timestamp_seconds

from marketflow.feeds import FEEDS, TRADE
from marketflow.functions.time import DAY_MS
from marketflow.ingest.backfill import (
    QUARANTINE_TABLE,
    PairTradeTable,
    DeduplicatedTradeTable,
    backfill_feeds,
)
from marketflow.ingest.capture import count_frames_by_run, run_daily_capture
from marketflow.ingest.frames import select_frames
from marketflow.ingest.messages import REJECTS_TOPIC
from marketflow.ingest.upkeep import CandleTable, TradeArchive, TradeFlowTable
from marketflow.operators.rows import union_all
from marketflow.session import CHECKPOINT_DIR, materialize, get_shared_folder
from marketflow.sources.brokers import FolderBroker
from marketflow.sources.dataset import read_table, subscribed_pairs
from marketflow.sources.tables import BatchTable
from tests.support import dataset, make_table


@pytest.fixture(scope="module")
def frames(spark):
    return read_table(spark, dataset("sf0.01"), "raw_frames")


@pytest.fixture(scope="module")
def pairs(spark):
    return subscribed_pairs(spark, dataset("sf0.01"))


def trade(record_id, day, **overrides):
    defaults = {
        "symbol": "",
        "price": 2,
        "quantity": 3,
        "trade_time": day * DAY_MS,
        "arrival_time": 0,
    }
    return {"record_id": record_id, **defaults, **overrides}


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).path.removeprefix("file:") in file for file in files
    )


def test_materialized_table_is_readable_after_filesystem_handle_is_closed(spark):
    materialized_df = materialize(spark.range(3))
    path = spark._jvm.org.apache.hadoop.fs.Path(get_shared_folder(spark).path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).close()
    assert materialized_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_capture_retry_does_not_publish_duplicates(frames, pairs, folder):
    broker = FolderBroker(folder / "topics")
    report = sorted(
        run_daily_capture(frames, pairs, broker, folder / "report").collect()
    )
    assert (
        sorted(run_daily_capture(frames, pairs, broker, folder / "report").collect())
        == report
    )
    # A new report folder simulates a crash after publishing but before writing the report.
    run_daily_capture(frames, pairs, broker, folder / "lost-report")
    for feed in FEEDS:
        expected_count = sum(
            row.published for row in report if row.channel == feed.channel
        )
        assert broker.read(feed.topic).count() == expected_count > 0
    assert broker.read(REJECTS_TOPIC).count() == sum(row.skipped for row in report) > 0


def topic_contents(broker):
    topics = [REJECTS_TOPIC, *(feed.topic for feed in FEEDS)]
    messages = union_all(
        broker.read(topic).withColumn("topic", lit(topic)) for topic in topics
    ).collect()
    assert len(
        {(row.topic, row.partition_no, row.offset_no) for row in messages}
    ) == len(messages)
    return Counter((row.topic, row.broker_time, bytes(row.payload)) for row in messages)


@pytest.mark.parametrize(
    "first_run", ["one feed", "half the window", "one pair", "failing broker"]
)
def test_full_capture_after_partial_capture_matches_clean_run(
    frames, pairs, folder, first_run
):
    baseline_broker = FolderBroker(folder / "clean")
    broker = FolderBroker(folder / "topics")
    report = sorted(
        run_daily_capture(
            frames, pairs, baseline_broker, folder / "clean-runs"
        ).collect()
    )

    if first_run == "failing broker":
        with pytest.raises(AttributeError):
            run_daily_capture(
                frames.where("frame_id % 2 = 0"), pairs, None, folder / "runs"
            )
    else:
        first_half_df = frames.where("unix_seconds(received_at) % 600 < 300")
        run_daily_capture(
            first_half_df if first_run == "half the window" else frames,
            pairs.where("symbol = 'KOVRUQUSX'") if first_run == "one pair" else pairs,
            broker,
            folder / "runs",
            feeds=[TRADE] if first_run == "one feed" else FEEDS,
        )
        assert (
            0 < topic_contents(broker).total() < topic_contents(baseline_broker).total()
        )
    assert (
        sorted(run_daily_capture(frames, pairs, broker, folder / "runs").collect())
        == report
    )
    assert topic_contents(broker) == topic_contents(baseline_broker)


def test_capture_window_spanning_midnight_skips_already_published_frames(spark, folder):
    # Synthetic frames: a duplicated valid frame at midnight, and one valid and one incomplete just before it.
    valid_payload = (
        '{"stream":"a@trade","data":{"s":"A","p":"1","q":"2","T":3,"m":true}}'
    )
    midnight = DAY_MS * 1_000
    records = [(1, midnight, valid_payload)] * 2 + [
        (2, midnight - 1, valid_payload),
        (3, midnight - 1, '{"stream":"a@trade"}'),
    ]
    rows = [
        dict(zip(["frame_id", "received_at", "payload"], record)) for record in records
    ]
    frames_df = make_table(spark, "raw_frames", rows)
    pairs_df = make_table(spark, "trading_pairs", [{"symbol": "A"}])
    broker = FolderBroker(folder / "topics")
    runs_folder = folder / "runs"
    for run_no, start in ((1, 0), (2, 86_100)):
        run_daily_capture(
            frames_df,
            pairs_df,
            broker,
            runs_folder,
            feeds=[TRADE],
            start_second=start,
            run_no=run_no,
        )
    assert sorted(count_frames_by_run(runs_folder).collect()) == [
        (1, date(1970, 1, 2), "trade", 2, 0),
        (2, date(1970, 1, 1), "trade", 1, 1),
    ]
    assert (broker.read(TRADE.topic).count(), broker.read(REJECTS_TOPIC).count()) == (
        3,
        1,
    )


def test_incremental_capture_reads_only_changed_days(
    spark, frames, pairs, folder, monkeypatch, capsys
):
    archive_path = (folder / "frames").path
    broker = FolderBroker(folder / "topics")
    frames.write.parquet(archive_path)
    run_daily_capture(spark.read.parquet(archive_path), pairs, broker, folder / "runs")
    new_year_2030 = timestamp_seconds(lit(1_893_456_000))
    frames.limit(1).withColumn("received_at", new_year_2030).write.parquet(
        archive_path, "append"
    )

    monkeypatch.setattr(
        BatchTable, "append", lambda self, df, batch: df.explain("formatted")
    )
    run_daily_capture(spark.read.parquet(archive_path), pairs, broker, folder / "runs")
    (scan,) = (
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "payload:string" in node
    )
    assert "GreaterThanOrEqual(received_at,20" in scan and "2025-" not in scan


def test_backfill_is_idempotent(frames, pairs, folder):
    backfill_feeds(frames, pairs, folder)
    tables = backfill_feeds(frames, pairs, folder)
    stored_ids = [
        row.frame_id for table in tables.values() for row in table.read().collect()
    ]
    expected_ids = {
        row.frame_id
        for row in select_frames(frames, pairs, FEEDS).select("frame_id").collect()
    }
    assert sorted(stored_ids) == sorted(expected_ids)
    assert tables[TRADE.table].read().columns == ["frame_id", *TRADE.columns]
    assert (
        tables[QUARANTINE_TABLE]
        .read()
        .where("payload IS NULL OR reason IS NULL")
        .isEmpty()
    )


def test_adding_pairs_preserves_existing_files(spark, frames, pairs, folder):
    trades = PairTradeTable(folder)
    all_pairs_df = read_table(spark, dataset("sf0.01"), "trading_pairs")
    trades.load(frames, pairs)
    initial_files = set(trades.table.read().inputFiles())
    trades.load(frames, all_pairs_df)
    trades.load(frames, all_pairs_df)
    assert initial_files < set(trades.table.read().inputFiles())
    assert {row.load_no for row in trades.table.read().collect()} == {1, 2}


def test_merge_is_idempotent_regardless_of_batch_name(frames, folder):
    trades = DeduplicatedTradeTable(folder)
    trades.merge(frames, "first")
    initial_count = trades.table.read().count()
    trades.merge(frames, "first")
    trades.merge(frames, "second")
    assert trades.table.read().count() == initial_count > 0


def test_merge_reads_only_batches_with_overlapping_id_ranges(spark, folder):
    def make_ids(start, end):
        return spark.range(start, end).select(lit("A").alias("symbol"), "id")

    table = BatchTable(folder, "symbol string, id bigint")
    table.append_unseen(make_ids(0, 5_000), "id", "old", per=["symbol"])
    table.append_unseen(make_ids(5_000, 10_000), "id", "recent", per=["symbol"])
    # Corrupt the old batch's files so that any attempt to read them fails.
    for file in Path(folder.path, "old").glob("*.parquet"):
        file.write_text("not Parquet")
    table.append_unseen(make_ids(9_000, 11_000), "id", "new", per=["symbol"])
    assert table.read(["new"]).agg(F.min("id"), count("*")).first() == (10_000, 1_000)


def test_candle_upsert_is_atomic_and_ignores_stale_updates(spark, folder):
    def make_update(record_id, close, is_closed):
        row = {
            "record_id": record_id,
            "symbol": "A",
            "start_time": 0,
            "close": close,
            "is_closed": is_closed,
        }
        return make_table(
            spark,
            "candle_updates",
            [{**row, "event_time": record_id, "arrival_time": 0}],
        )

    candles = CandleTable(folder)
    candles.upsert(make_update(1, 10, True), "closed")
    with pytest.raises(Exception, match="made-up failure"):
        error_expr = raise_error(lit("made-up failure")).cast("decimal(18,8)")
        candles.upsert(make_update(2, 9, False).withColumn("open", error_expr), "stale")
    assert candles.read().select("close", "update_count").collect() == [(10, 1)]
    for _ in range(2):
        candles.upsert(make_update(2, 9, False), "stale")
    candles.upsert(
        make_update(1, 10, True).union(make_update(2, 9, False)), "overlapping"
    )
    assert CandleTable(folder).read().select("close", "update_count").collect() == [
        (10, 2)
    ]


def test_late_trades_are_counted_once_and_rewrite_only_affected_partitions(
    spark, folder
):
    flow = TradeFlowTable(folder)
    flow.add(make_table(spark, "trades", [trade(1, 0), trade(2, 1)]), "live")
    first_day_files = flow.table.read([date(1970, 1, 1)]).inputFiles()
    for _ in range(2):
        flow.add(
            make_table(spark, "trades", [trade(3, 1), trade(4, 2)]), "repair", late=True
        )
    flow.add(
        make_table(spark, "trades", [trade(2, 1), trade(4, 2)]),
        "overlapping",
        late=True,
    )
    corrections_df = flow.corrections().select("bucket_start", "trade_count", "change")
    assert sorted(corrections_df.collect()) == [
        (DAY_MS, 2, "updated"),
        (2 * DAY_MS, 1, "inserted"),
    ]
    assert flow.table.read([date(1970, 1, 1)]).inputFiles() == first_day_files


def test_archive_compacts_partitions_and_stores_or_quarantines_each_trade_once(
    spark, folder
):
    archive = TradeArchive(folder)
    initial_trades = [
        trade(1, 0),
        trade(2, 1),
        trade(3, 1, symbol=None),
        trade(4, 1, trade_time=None),
    ]
    archive.load(make_table(spark, "trades", initial_trades), "early")
    for batch_name in ("late", "late-again"):
        archive.load(
            make_table(spark, "trades", [trade(5, 1), initial_trades[2]]), batch_name
        )

    second_day_df = archive.days.read([date(1970, 1, 2)])
    assert sorted(second_day_df.select("record_id", "symbol").collect()) == [
        (2, ""),
        (5, ""),
    ]
    assert len(second_day_df.inputFiles()) == 1
    assert {Path(path).name for path in archive.days.superseded()} == {"day=1970-01-02"}
    assert archive.days.read().count() == 3
    assert sorted(row.record_id for row in archive.quarantine.read().collect()) == [
        3,
        4,
    ]
