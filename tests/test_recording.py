"""Test recorders, rollups and indices across restarts and crashes. All frames and messages are synthetic."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from marketflow.analytics.book import build_latest_ladder
from marketflow.feeds import TRADE
from marketflow.functions.time import DAY_MS
from marketflow.ingest.book_updates import BookRecorder
from marketflow.operators.rows import union_all
from marketflow.plans import plan_sql
from marketflow.sources.brokers import MessageArchive
from marketflow.sources.dataset import (
    read_table,
    stream_table,
    subscribed_pairs,
    table_path,
)
from marketflow.sources.folders import Folder
from marketflow.sources.sinks import FolderIndex, ParquetSink, SearchIndexSink
from marketflow.sources.tables import StreamingDailyTable
from marketflow.streaming.application import Application
from marketflow.streaming.indexer import Indexer
from marketflow.streaming.positions import MissingOffsetsError
from marketflow.streaming.rollups import TRADE_FLOW, MaterializedRollup
from tests.support import assert_same_rows, dataset, make_table, run_sql


def append_and_read_stream(folder, table, rows):
    """Append rows to a dataset table in ``folder`` and return the table as a streaming DataFrame."""
    make_table(folder.spark, table, rows).coalesce(1).write.parquet(
        table_path(folder.path, table), "append"
    )
    return stream_table(folder.spark, folder.path, table)


def copy_job_without_commits(job_dir: Folder) -> Folder:
    """Copy a job directory without its commit logs to simulate a crash between write and commit."""
    copy_path = shutil.copytree(
        job_dir.path,
        f"{job_dir.path}-crashed",
        ignore=shutil.ignore_patterns("commits"),
    )
    return Folder(job_dir.spark, copy_path)


def make_depth_frame(update_id, **sides):
    envelope = {
        "stream": "a@depth",
        "data": {"s": "A", "E": 1, "U": update_id, "u": update_id, **sides},
    }
    return {
        "frame_id": update_id,
        "received_at": 1_999,
        "payload": json.dumps(envelope),
    }


def messages(partition, *offsets):
    base_message = {
        "topic": TRADE.topic,
        "partition_no": partition,
        "broker_time": 0,
        "payload": b"{}",
    }
    return [{**base_message, "offset_no": offset} for offset in offsets]


def test_book_updates_are_recorded_atomically_and_exactly_once(spark, folder):
    pairs = make_table(spark, "trading_pairs", [{"symbol": "A"}])

    def run_recorder(job_dir, *frames):
        stream = append_and_read_stream(folder, "raw_frames", frames)
        BookRecorder(job_dir).start(
            stream, pairs, job_dir / "checkpoint"
        ).awaitTermination()
        return job_dir

    first_frame = make_depth_frame(1, b=[["2", "1e1"], [1, "0.000000005"]], a=[])
    missing_asks = make_depth_frame(3, b=[])
    job_dir = copy_job_without_commits(
        run_recorder(folder / "job", first_frame, first_frame, missing_asks)
    )
    invalid_frames = make_depth_frame(4, b=None, a=[]), make_depth_frame(
        5, b=[["1", "1"], ["1e10", "1"]], a=[]
    )
    run_recorder(
        job_dir,
        first_frame,
        missing_asks,
        make_depth_frame(2, b=[["2", "0"]], a=[["3", "4", "extra"]]),
        *invalid_frames,
    )

    updates = read_table(spark, job_dir.path, "book_diffs")
    assert updates.columns == make_table(spark, "book_diffs", []).columns
    assert sorted(updates.select("record_id", "arrival_time").collect()) == [
        (1, 1),
        (2, 1),
    ]
    ladder = build_latest_ladder(updates).selectExpr(
        "side", "double(price)", "double(qty)"
    )
    assert sorted(ladder.collect()) == [("ask", 3, 4), ("bid", 1, 1e-8)]
    reasons = (
        BookRecorder(job_dir)
        .rejects.read()
        .where("payload IS NOT NULL")
        .select("frame_id", "reason")
    )
    assert sorted(reasons.collect()) == [
        (3, "missing_key"),
        (4, "bad_side"),
        (5, "bad_number"),
    ]


def index(folder, rows, **options):
    """Append messages, run the trade indexer, and return its offset reconciliation for each partition."""
    append_and_read_stream(folder, "topic_messages", rows)
    source = MessageArchive(folder.spark, table_path(folder.path, "topic_messages"))
    sink = ParquetSink(folder)
    indexer = Indexer(source, sink, folder / "checkpoints", **options)
    indexer.run([TRADE])
    written_offsets = sink.read(TRADE.table, "partition_no bigint, offset_no bigint")
    return sorted(indexer.backlog(TRADE).account(written_offsets).collect())


def test_backlog_is_skipped_once_and_later_offset_gaps_are_data_loss(folder):
    strict_options = {"from_latest": True, "fail_on_lost_offsets": True}
    assert index(folder, messages(0, 1, 4), **strict_options) == [
        (0, 4, 2, 0, None, None, 0)
    ]
    with pytest.raises(
        MissingOffsetsError, match="partition 0 of trade_automation lacks 2"
    ):
        index(folder, messages(0, 3, 6, 8) + messages(1, 2, 3), **strict_options)
    assert index(folder, []) == [(0, 4, 2, 2, 6, 8, 2), (1, None, 0, 2, 2, 3, 0)]


def test_existing_checkpoint_overrides_from_latest(folder):
    index(folder, messages(0, 0))
    assert index(folder, messages(0, 1), from_latest=True) == [(0, None, 0, 2, 0, 1, 0)]


def test_rollup_is_idempotent_on_replay_and_merges_late_data(folder):
    def refresh_rollup(job_dir, *times):
        base_trade = {"symbol": "", "price": 2, "quantity": 3, "buyer_is_maker": True}
        trades = append_and_read_stream(
            folder,
            "trades",
            [{**base_trade, "trade_time": ts, "arrival_time": ts} for ts in times],
        )
        view = MaterializedRollup(TRADE_FLOW, job_dir, trades)
        view.start().awaitTermination()
        return sorted(
            view.read()
            .select("bucket_start", "trade_count", "net_qty", "vwap")
            .collect()
        )

    assert refresh_rollup(folder / "job", 5, DAY_MS) == [
        (0, 1, -3, 2),
        (DAY_MS, 1, -3, 2),
    ]
    assert refresh_rollup(copy_job_without_commits(folder / "job"), 59_999) == [
        (0, 2, -6, 2),
        (DAY_MS, 1, -3, 2),
    ]


def test_streaming_table_retains_two_versions_per_day_and_preserves_prior_runs(
    spark, folder
):
    def merge_batch(table, batch_id):
        table.merge(
            spark.range(batch_id, batch_id + 1, 1, 1),
            str(batch_id),
            lambda old, new: old.union(new),
        )

    merge_batch(StreamingDailyTable(folder, "id bigint", lit("today")), 0)
    table = StreamingDailyTable(folder, "id bigint", lit("today"))
    for batch_id in (1, 2, 3, 4, 4):
        merge_batch(table, batch_id)
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]
    assert sorted(path.name[-1] for path in Path(folder.path).iterdir()) == [
        "0",
        "3",
        "4",
    ]


def test_upsert_replaces_documents_by_exact_key(spark, folder):
    sink = FolderIndex(folder)
    symbols = ["", " ", "a", "A", 'é"\n']
    for revision, updated_symbols in enumerate([symbols, ["a"], ["a"]]):
        updates_df = make_table(
            spark,
            "trades",
            [{"symbol": name, "trade_time": revision} for name in updated_symbols],
        )
        sink.upsert(updates_df, "view", ["symbol"], revision)
    documents = SearchIndexSink.as_documents(
        sink.documents("view"), ["symbol"]
    ).collect()
    assert sorted((row.symbol, row.trade_time) for row in documents) == sorted(
        (name, 2 if name == "a" else 0) for name in symbols
    )
    assert all(row.doc_id == row.document_id for row in documents)


def test_application_processes_frames_arriving_after_startup(spark, folder):
    data_dir = dataset("sf0.001")
    application = Application(folder / "application")
    frames = append_and_read_stream(folder, "raw_frames", [])
    pairs = subscribed_pairs(spark, data_dir)
    queries = list(application.start(frames, pairs, every="1 second"))
    try:
        read_table(spark, data_dir, "raw_frames").write.parquet(
            table_path(folder.path, "raw_frames"), "append"
        )
        # A trigger that listed its input just before the write also reports "idle", so wait twice.
        for query in queries[: 1 + len(application.views)]:
            query.processAllAvailable()
            query.processAllAvailable()
        actual = union_all(
            dashboard.headlines(view.read())
            for dashboard, view in application.views.items()
        )
        assert_same_rows(
            actual.toArrow(), run_sql(plan_sql("frames_to_live_dashboards"), data_dir)
        )
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
