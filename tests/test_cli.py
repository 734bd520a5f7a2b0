"""Tests for the CLI, run in-process against the test Spark session."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from marketflow.cli import main, open_sink, open_source
from marketflow.feeds import TRADE
from marketflow.plans import all_plans
from marketflow.sources.brokers import POSITION_COLUMNS, FolderBroker, KafkaBroker
from marketflow.sources.dataset import read_table, table_path
from marketflow.sources.sinks import SearchIndexSink
from marketflow.streaming.application import Application
from tests.support import dataset


def test_all_plans_are_listed_and_documented(capsys):
    main(["plans"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(all_plans())
    assert all(line.endswith(".") for line in lines)
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_plans() if f"`{name}`" not in plan_docs] == []


def test_uri_scheme_selects_source_and_sink(spark):
    servers = "a.invalid:1,b.invalid:2"
    broker = open_source(spark, f"kafka://{servers}?acks=all")
    assert broker == KafkaBroker(spark, servers, client_settings={"acks": "all"})
    sink = open_sink(spark, "es://search.invalid?es.nodes.wan.only=true")
    assert sink == SearchIndexSink(
        "search.invalid", 9200, {"es.nodes.wan.only": "true"}
    )


def test_rerunning_collect_and_index_writes_each_message_once(spark, folder):
    topics_path = (folder / "topics").path
    tables_path = (folder / "tables").path
    common_args = ["--name", uuid.uuid4().hex, "--feeds", "trade"]
    for _ in range(2):
        main(
            [
                "collect",
                "--data",
                dataset("sf0.001"),
                "--symbols",
                "KOVRUQUSX",
                "--broker",
                topics_path,
                *common_args,
            ]
        )
        main(["index", "--source", topics_path, "--output", tables_path, *common_args])
    indexed_df = spark.read.parquet(f"{tables_path}/{TRADE.table}")
    assert indexed_df.columns == [*TRADE.columns, *POSITION_COLUMNS, "broker_date"]
    assert (
        indexed_df.count()
        == FolderBroker(folder / "topics").read(TRADE.topic).count()
        > 0
    )


def test_index_from_latest_skips_existing_messages(spark, folder):
    broker = FolderBroker(folder / "topics")
    tables_path = (folder / "tables").path
    collect_args = [
        "collect",
        "--data",
        dataset("sf0.001"),
        "--broker",
        broker.root.path,
        "--feeds",
        "trade",
    ]
    index_args = [
        "index",
        "--source",
        broker.root.path,
        "--output",
        tables_path,
        "--name",
        uuid.uuid4().hex,
    ]
    for _ in range(2):
        main([*collect_args, "--name", uuid.uuid4().hex])
        main([*index_args, "--feeds", "trade", "--from-latest"])
    assert (
        2 * spark.read.parquet(f"{tables_path}/{TRADE.table}").count()
        == broker.read(TRADE.topic).count()
        > 0
    )


def test_dashboards_job_populates_all_four_views(spark, folder):
    main(["dashboards", "--data", dataset("sf0.001"), "--output", folder.path])
    assert [view.read().isEmpty() for view in Application(folder).views.values()] == [
        False
    ] * 4


def test_live_view_is_subset_of_batch_result(spark, folder):
    source = f"archive:{table_path(dataset('sf0.01'), 'topic_messages')}"
    common_args = [
        "--source",
        source,
        "--output",
        folder.path,
        "--name",
        uuid.uuid4().hex,
    ]
    main(["record", *common_args])
    main(
        [
            "run",
            "trade_flow",
            "--data",
            folder.path,
            "--output",
            (folder / "batch").path,
        ]
    )
    main(["live", "trade_flow", "--lateness-ms", "86400000", *common_args])
    live_rows, batch_rows = (
        spark.read.parquet((folder / name).path).collect()
        for name in ("trade_flow", "batch")
    )
    assert live_rows and set(live_rows) < set(batch_rows)


def live(spark, folder, view, source, *options):
    """Run a live view under a new job name and return its sorted output rows."""
    name = uuid.uuid4().hex
    main(
        [
            "live",
            view,
            "--source",
            source,
            "--output",
            (folder / name).path,
            "--name",
            name,
            *options,
        ]
    )
    return sorted(
        spark.read.parquet(
            (folder / name / view).path, recursiveFileLookup=True
        ).collect()
    )


def test_live_view_of_unordered_files_is_independent_of_batch_size(spark, folder):
    messages = read_table(spark, dataset("sf0.01"), "topic_messages")
    messages.repartition(4).write.parquet((folder / "archive").path)
    source = f"archive:{(folder / 'archive').path}"
    batch_size = messages.where(f"topic = '{TRADE.topic}'").count() // 6
    single_batch = live(spark, folder, "trade_flow", source)
    assert (
        single_batch
        and live(spark, folder, "trade_flow", source, "--batch-rows", str(batch_size))
        == single_batch
    )


def test_folder_broker_feeds_live_views_and_full_history(spark, folder):
    data_dir = dataset("sf0.001")
    topics_path = (folder / "topics").path
    history_path = (folder / "history").path
    for feed in ("trade", "kline_1m"):
        main(
            [
                "collect",
                "--data",
                data_dir,
                "--broker",
                topics_path,
                "--feeds",
                feed,
                "--name",
                uuid.uuid4().hex,
            ]
        )
    main(
        [
            "record",
            "--source",
            topics_path,
            "--data",
            data_dir,
            "--output",
            history_path,
            "--name",
            uuid.uuid4().hex,
        ]
    )

    emit_all_args = ["--open-windows", "--disorder-ms=0", "--lateness-ms=86400000"]
    live_rows = [
        row[:-1]
        for row in live(spark, folder, "trade_flow", topics_path, *emit_all_args)
    ]
    assert live_rows and live_rows == sorted(
        all_plans()["trade_flow"](spark, history_path).collect()
    )
    assert not all_plans()["order_book_history"](spark, history_path).isEmpty()


@pytest.mark.parametrize(
    "options",
    [
        ["clean_quotes", "--lateness-ms", "0"],
        ["ticker_overview", "--disorder-ms", "5"],
        ["sliding_vwap", "--open-windows"],
        ["trade_flow", "--from-latest"],
    ],
)
def test_inapplicable_options_are_rejected(options, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "live",
                *options,
                "--source",
                "topics",
                "--output",
                "views",
                "--name",
                "refused",
            ]
        )
    assert options[1] in capsys.readouterr().err.splitlines()[-1]
