"""Tests for streaming queries with restarts, replayed batches, failures and rows on window boundaries."""

from __future__ import annotations

import shutil
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from marketflow.feeds import QUOTE, TRADE
from marketflow.session import session_settings, get_shared_folder
from marketflow.sources.brokers import FolderBroker, KafkaBroker, MessageArchive
from marketflow.sources.dataset import (
    SCHEMAS,
    read_table,
    stream_table,
    subscribed_pairs,
    table_path,
)
from marketflow.sources.folders import Folder
from marketflow.sources.replay import Replay
from marketflow.sources.sinks import ParquetSink, SearchIndexSink
from marketflow.sources.tables import Snapshots
from marketflow.streaming import views
from marketflow.streaming.alerts import (
    PriceAlertMonitor,
    find_anchor_indices,
    find_first_alert_index,
    summarize_price_extremes,
)
from marketflow.streaming.collector import start_collector
from marketflow.streaming.indexer import Indexer
from marketflow.streaming.lateness import Lateness
from marketflow.streaming.monitors import (
    BurstMonitor,
    QuoteCleaner,
    QuoteResponseMonitor,
    SilenceMonitor,
)
from tests.support import dataset, make_table

T0 = 1_700_000_040_000


def trade(offset_ms, delay_ms=0, price=1):
    values = {"symbol": "A", "price": price, "quantity": 1, "buyer_is_maker": False}
    return {
        **values,
        "trade_time": T0 + offset_ms,
        "arrival_time": T0 + offset_ms + delay_ms,
    }


def quote(offset_ms, symbol="A"):
    return {
        "symbol": symbol,
        "best_bid_price": 1,
        "best_ask_price": 2,
        "arrival_time": T0 + offset_ms,
    }


def copy_checkpoint_without_commits(checkpoint: Folder) -> Folder:
    """Copy a checkpoint without its commit log to simulate a crash between writing and committing."""
    copy_path = Path(f"{checkpoint.path}-crashed")
    shutil.copytree(
        checkpoint.path, copy_path, ignore=shutil.ignore_patterns("commits")
    )
    return Folder(checkpoint.spark, str(copy_path))


def run_view_with_restart(folder, build_view, num_batches, **tables):
    """Replay the tables through a view and return its final output and its row counts at restart."""
    input_dfs = {
        name: make_table(folder.spark, name, rows) for name, rows in tables.items()
    }
    replay = Replay(input_dfs, num_batches)
    sink = ParquetSink(folder)
    row_counts = []
    view_df = build_view(*map(replay.stream, tables))

    def start_query():
        if (folder / "view").exists():
            row_counts.append(sink.read("view", view_df.schema).count())
        return views.start_view(view_df, sink, "view", folder / "checkpoint")

    replay.run(start_query)
    return sink.read("view", view_df.schema), row_counts


def test_replayed_batch_is_published_and_indexed_exactly_once(spark, folder):
    data_dir = dataset("sf0.001")
    broker = FolderBroker(folder / "topics")
    sink = ParquetSink(folder)

    def run_collector(checkpoint):
        frames_df = stream_table(spark, data_dir, "raw_frames")
        pairs_df = subscribed_pairs(spark, data_dir)
        start_collector(
            frames_df, pairs_df, broker, checkpoint, feeds=[TRADE]
        ).awaitTermination()
        return broker.read(TRADE.topic).count()

    def run_indexer(checkpoints):
        indexer = Indexer(broker, sink, checkpoints)
        indexer.run([TRADE])
        return sink.read(TRADE.table, indexer.rows(TRADE).schema).count()

    published_count = run_collector(folder / "collector")
    assert (
        run_collector(copy_checkpoint_without_commits(folder / "collector"))
        == published_count
        > 0
    )
    assert (
        run_indexer(folder / "indexer")
        == run_indexer(copy_checkpoint_without_commits(folder / "indexer"))
        == published_count
    )


def test_running_queries_process_newly_arrived_frames(spark, folder):
    data_dir = dataset("sf0.001")
    broker = FolderBroker(folder / "topics")
    sink = ParquetSink(folder)
    input_folder = Folder(spark, table_path(folder.path, "raw_frames"))
    input_folder.create()
    frames_df = stream_table(spark, folder.path, "raw_frames")
    pairs_df = subscribed_pairs(spark, data_dir)
    indexer = Indexer(broker, sink, folder / "indexer", every="1 second")
    indexer_query = indexer.start(TRADE)
    collector_query = start_collector(
        frames_df,
        pairs_df,
        broker,
        folder / "collector",
        feeds=[TRADE],
        every="1 second",
    )
    row_counts = []
    try:
        for _ in range(2):
            read_table(spark, data_dir, "raw_frames").write.mode("append").parquet(
                input_folder.path
            )
            # A trigger that listed its input just before the write also reports "idle", so wait twice.
            for query in (
                collector_query,
                collector_query,
                indexer_query,
                indexer_query,
            ):
                query.processAllAvailable()
            row_counts.append(
                sink.read(TRADE.table, indexer.rows(TRADE).schema).count()
            )
    finally:
        collector_query.stop()
        indexer_query.stop()
    assert row_counts[1] == 2 * row_counts[0] > 0


def test_replayed_batches_leave_snapshots_and_monitors_unchanged(spark, folder):
    view_df = views.ticker_overview(
        stream_table(spark, dataset("sf0.001"), "ticker_snapshots")
    )
    quotes_df = stream_table(spark, dataset("sf0.001"), "best_quotes")
    snapshots = Snapshots(folder / "view", view_df.schema)
    deduplicator = QuoteCleaner(folder / "clean")

    def run_queries(checkpoints):
        views.start_snapshots(
            view_df, snapshots, checkpoints / "view"
        ).awaitTermination()
        deduplicator.start(
            quotes_df, checkpoint=checkpoints / "clean"
        ).awaitTermination()
        return set(snapshots.read_last().collect()), deduplicator.read().count()

    assert run_queries(folder / "checkpoints") == run_queries(
        copy_checkpoint_without_commits(folder / "checkpoints")
    )


def test_feed_failure_stops_all_queries_and_propagates(spark, folder):
    class FailingSource(MessageArchive):
        def stream(self, topic):
            messages_df = super().stream(topic)
            error_expr = raise_error(lit("made-up failure")).cast("binary")
            return (
                messages_df.withColumn("payload", error_expr)
                if topic == QUOTE.topic
                else messages_df
            )

    source = FailingSource(spark, table_path(dataset("sf0.001"), "topic_messages"))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        Indexer(
            source, ParquetSink(folder), folder / "checkpoints", every="1 second"
        ).run([TRADE, QUOTE])
    assert not spark.streams.active


def test_lateness_is_evaluated_per_row_after_far_future_timestamp(folder):
    microsecond_trade = {**trade(0), "trade_time": T0 * 1000}
    later_trades = [trade(minute * 60_000) for minute in range(2, 24, 2)]
    trades = [
        microsecond_trade,
        trade(1),
        trade(59_999, 120_000),
        trade(59_999, 120_001),
        *later_trades,
    ]
    flow_df, row_counts = run_view_with_restart(
        folder, views.trade_flow, 8, trades=trades
    )
    counts_by_minute = dict(flow_df.select("bucket_start", "trade_count").collect())
    assert counts_by_minute == {
        T0: 2,
        T0 * 1000: 1,
        **{row["trade_time"]: 1 for row in later_trades},
    }
    assert 0 < row_counts[-1] < len(counts_by_minute)


def test_view_keeps_out_of_order_rows_within_tolerance(spark, folder):
    input_folder = folder / "inbox"
    sink = ParquetSink(folder)
    input_folder.create()
    stream_df = spark.readStream.schema(SCHEMAS["trades"]).parquet(input_folder.path)
    view_df = views.trade_flow(stream_df, lateness=Lateness(disorder_ms=300_000))
    for offset_ms in (300_000, 0, 900_000):
        make_table(spark, "trades", [trade(offset_ms)]).write.mode("append").parquet(
            input_folder.path
        )
        views.start_view(
            view_df, sink, "view", folder / "checkpoint"
        ).awaitTermination()
    assert {
        row.bucket_start for row in sink.read("view", view_df.schema).collect()
    } == {T0, T0 + 300_000}


def run_monitor_with_restart(monitor, num_batches, **tables):
    """Replay the tables through a monitor and return its output at startup, restart and completion."""
    folder, snapshots = monitor.folder, []
    input_dfs = {
        name: make_table(folder.spark, name, rows) for name, rows in tables.items()
    }
    replay = Replay(input_dfs, num_batches)

    def start_query():
        snapshots.append(monitor.read().collect())
        return monitor.start(
            *map(replay.stream, tables), checkpoint=folder / "checkpoint"
        )

    replay.run(start_query)
    return [*snapshots, monitor.read().collect()]


def test_late_trade_merges_adjacent_bursts(folder):
    trades = [
        trade(0),
        trade(1000),
        trade(3000),
        trade(4000),
        trade(5001),
        trade(121_999),
    ]
    trades += [trade(2000, 120_000), trade(200_000), trade(300_000)]
    *_, bursts = run_monitor_with_restart(BurstMonitor(folder), 3, trades=trades)
    assert [burst[1:4] for burst in bursts] == [(T0, T0 + 4000, 5)]


def test_quote_join_has_inclusive_bounds_and_keeps_final_unmatched_trade(folder):
    trades = [trade(1500, 120_000), trade(400_000)]
    quotes = [
        quote(offset_ms) for offset_ms in (1499, 1500, 2500, 2501, 100_000, 121_499)
    ]
    *_, matches = run_monitor_with_restart(
        QuoteResponseMonitor(folder), 3, trades=trades, best_quotes=quotes
    )
    assert sorted((row.trade_record_id, row.delay_ms) for row in matches) == [
        (0, 0),
        (0, 1000),
        (1, None),
    ]


def test_alerts_fire_at_exactly_half_a_percent_across_restarts(folder):
    prices = [200, "200.99999999", 201, "199.99500001", "199.995", 200]
    trades = [trade(index * 200_000, price=price) for index, price in enumerate(prices)]
    *_, alerts = run_monitor_with_restart(
        PriceAlertMonitor(folder), 3, trades=[*trades, trade(1, 5001, price=900)]
    )
    actual = [
        (alert.record_id, alert.anchor_price, alert.direction) for alert in alerts
    ]
    assert sorted(actual) == [(2, 200, "up"), (4, 201, "down")]


@given(
    st.none() | st.integers(80, 120),
    st.lists(st.integers(90, 110), min_size=1),
    st.integers(1, 15),
)
def test_anchor_indices_and_slice_summary_match_sequential_scan(
    initial_anchor, prices, threshold_pct
):
    anchor, expected_indices = initial_anchor, []
    for index, price in enumerate(prices):
        if anchor is None or 100 * abs(price - anchor) >= threshold_pct * anchor:
            anchor = price
            expected_indices.append(index)

    threshold = Fraction(threshold_pct, 100)
    assert (
        find_anchor_indices(np.array(prices), initial_anchor, threshold).tolist()
        == expected_indices
    )
    extremes, final_anchors = summarize_price_extremes(np.array(prices), threshold)
    assert [*final_anchors, initial_anchor][
        find_first_alert_index(extremes, initial_anchor, threshold)
    ] == anchor


def test_alerts_for_skewed_symbol_are_distributed_across_partitions(
    sliced_spark, folder
):
    trades_df = make_table(
        sliced_spark,
        "trades",
        [trade(offset_ms, price=1 + offset_ms % 2) for offset_ms in range(2_000)],
    )
    monitor = PriceAlertMonitor(Folder(sliced_spark, folder.path))
    with session_settings(
        sliced_spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        alerts_df, state_df = monitor.step(trades_df, monitor.memory.read(), T0)
        partition_sizes = [
            count
            for _, count in alerts_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 1_999 and max(partition_sizes) < 1_000
    assert state_df.collect() == [("A", 2)]
    assert len(summarize_price_extremes(np.array([1, 2] * 500), monitor.move)[0]) == 2


def create_input_streams(folder, *tables):
    """Return a function that appends rows to a table, followed by a streaming DataFrame for each table."""

    def append_rows(table, rows):
        make_table(folder.spark, table, rows).write.mode("append").parquet(
            (folder / table).path
        )

    def create_stream(table):
        (folder / table).create()
        return folder.spark.readStream.schema(SCHEMAS[table]).parquet(
            (folder / table).path
        )

    return append_rows, *map(create_stream, tables)


def test_lagging_quote_stream_does_not_produce_unmatched_trades(folder):
    append_rows, *streams = create_input_streams(folder, "trades", "best_quotes")
    monitor = QuoteResponseMonitor(folder / "monitor")
    append_rows("trades", [trade(10_000), trade(900_000)])
    for quotes, expected_delays in (
        ([], []),
        ([quote(0)], []),
        ([quote(10_400), quote(20_000)], [400]),
    ):
        append_rows("best_quotes", quotes)
        monitor.start(*streams, checkpoint=folder / "checkpoint").awaitTermination()
        assert [row.delay_ms for row in monitor.read().collect()] == expected_delays


def test_monitor_reorders_within_tolerance_and_stores_late_rows_separately(
    spark, folder
):
    append_rows, stream_df = create_input_streams(folder, "trades")
    monitor = PriceAlertMonitor(folder / "monitor", Lateness(disorder_ms=1_000))
    for offset_ms, price in ((5_000, 2), (4_000, 1), (3_999, 9), (7_000, 2)):
        append_rows("trades", [trade(offset_ms, price=price)])
        monitor.start(stream_df, checkpoint=folder / "checkpoint").awaitTermination()
    assert monitor.read().select("anchor_price", "price").collect() == [(1, 2)]
    assert spark.read.parquet(f"{folder.path}/monitor/overtaken/*").select(
        "price"
    ).collect() == [(9,)]


def test_twenty_batch_replay_restarts_once_and_cleans_up_temp_files(spark, tmp_path):
    session = spark.newSession()
    trades_df = make_table(
        session, "trades", [trade(index * 900) for index in range(100)]
    )
    replay = Replay({"trades": trades_df}, 20)
    monitor = BurstMonitor(Folder(session, str(tmp_path)))
    queries = []
    initial_entries = get_shared_folder(session).names()

    def start_query():
        queries.append(
            monitor.start(
                replay.stream("trades"), checkpoint=monitor.folder / "checkpoint"
            )
        )
        return queries[-1]

    replay.run(start_query)
    assert len(queries) == 2 and len(monitor.findings.batches()) == 20
    assert [burst.trade_count for burst in monitor.read().collect()] == [100]
    assert get_shared_folder(session).names() == initial_entries
    assert len(monitor.memory.batches()) == 2 and not list(tmp_path.rglob("_staging-*"))


def test_upserted_view_emits_open_candle_immediately(folder):
    append_rows, stream_df = create_input_streams(folder, "candle_updates")
    view_df = views.candle_series(stream_df)
    sink = ParquetSink(folder)
    for offset_ms, close, is_closed, expected_close in (
        (2_000, 5, False, 5),
        (60_000, 7, True, 7),
        (61_000, 6, False, 7),
    ):
        update = {
            "symbol": "A",
            "start_time": T0,
            "close": close,
            "is_closed": is_closed,
        }
        append_rows(
            "candle_updates",
            [{**update, "event_time": T0 + offset_ms, "arrival_time": T0 + offset_ms}],
        )
        views.start_updates(
            view_df, sink, "view", folder / "checkpoint"
        ).awaitTermination()
        (candle,) = sink.read_current(
            "view", view_df.schema, views.get_key_columns(view_df)
        ).collect()
        assert candle.close == expected_close


def test_view_rows_with_same_key_share_document_id(spark):
    view_df = spark.sql(
        "SELECT 'A' AS symbol, 60000L AS start_time, explode(array(1.5, 2.5)) AS close"
    )
    documents_df = SearchIndexSink.as_documents(view_df, views.get_key_columns(view_df))
    assert documents_df.select("document_id").distinct().collect() == [
        ('{"symbol":"A","start_time":60000}',)
    ]


def test_quote_gap_is_reported_while_open_and_closed_when_quotes_resume(folder):
    quotes = [quote(0), quote(0, "B"), quote(60_000, "B"), quote(70_000, "B")]
    quotes += [quote(offset_ms) for offset_ms in (90_000, 91_000, 92_000)]
    assert run_monitor_with_restart(SilenceMonitor(folder), 2, best_quotes=quotes) == [
        [],
        [("A", T0, None, 70_000)],
        [("A", T0, T0 + 90_000, 90_000)],
    ]


def test_connector_options_and_columns(spark):
    options = KafkaBroker(
        spark, "broker.invalid:9092", client_settings={"acks": "all"}
    ).read_options("t")
    assert options.items() >= {
        ("kafka.bootstrap.servers", "broker.invalid:9092"),
        ("kafka.acks", "all"),
        ("subscribe", "t"),
        ("failOnDataLoss", "false"),
    }
    records_df = spark.sql(
        "SELECT 2 AS partition, 7L AS offset, now() AS timestamp, X'7B7D' AS value"
    )
    sink = SearchIndexSink("search.invalid")
    documents_df = sink.as_documents(KafkaBroker.as_messages(records_df))
    assert documents_df.select("document_id", "payload").collect() == [("2-7", b"{}")]
    assert (
        sink.write_options(documents_df, TRADE.table)["es.mapping.id"] == "document_id"
    )
    assert "es.mapping.id" not in sink.write_options(
        sink.as_documents(records_df), TRADE.table
    )
