"""The command line: ``python -m marketflow <job> ...``. Run any job with ``--help`` for details."""

from __future__ import annotations

import argparse
from collections.abc import Iterator, Sequence
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, lit
from pyspark.sql.streaming import StreamingQuery

from marketflow.feeds import CANDLE, DEPTH, FEEDS, QUOTE, TICKER, TRADE, Feed, Numbers
from marketflow.ingest.backfill import backfill_feeds
from marketflow.ingest.book_updates import BookRecorder
from marketflow.ingest.capture import run_daily_capture
from marketflow.ingest.frames import CAPTURE_SECONDS
from marketflow.ingest.history import (
    parse_history_records,
    read_history_streams,
    start_recording,
)
from marketflow.plans import all_plans
from marketflow.session import build_session, get_shared_folder
from marketflow.sources.brokers import (
    FolderBroker,
    KafkaBroker,
    MessageArchive,
    TopicSource,
)
from marketflow.sources.dataset import (
    SCHEMAS,
    read_table,
    stream_table,
    subscribed_pairs,
)
from marketflow.sources.folders import Folder
from marketflow.sources.sinks import ParquetSink, SearchIndexSink, Sink
from marketflow.sources.tables import Snapshots
from marketflow.streaming import monitors, views
from marketflow.streaming.alerts import PriceAlertMonitor
from marketflow.streaming.application import Application
from marketflow.streaming.collector import start_collector
from marketflow.streaming.control import run_concurrently
from marketflow.streaming.indexer import Indexer
from marketflow.streaming.lateness import Lateness
from marketflow.streaming.ordering import StreamSequencer

_KAFKA_PREFIX = "kafka://"
_ARCHIVE_PREFIX = "archive:"
_ELASTICSEARCH_PREFIX = "es://"

# Each live job with the feeds that it reads.
_VIEWS = {
    "depth_profile": (views.depth_profile, DEPTH),
    "candle_series": (views.candle_series, CANDLE),
    "trade_flow": (views.trade_flow, TRADE),
    "sliding_vwap": (views.sliding_vwap, TRADE),
}
_MONITORS = {
    "clean_quotes": (monitors.QuoteCleaner, [QUOTE]),
    "quote_silences": (monitors.SilenceMonitor, [QUOTE]),
    "price_alerts": (PriceAlertMonitor, [TRADE]),
    "trade_bursts": (monitors.BurstMonitor, [TRADE]),
    "quote_responses": (monitors.QuoteResponseMonitor, [TRADE, QUOTE]),
}
_OVERVIEW_VIEW = "ticker_overview"
# The live jobs for which each option has a meaning. Quotes have no time by which they could be late.
_LIVE_OPTIONS = {
    "lateness_ms": {*_VIEWS, *_MONITORS} - {"clean_quotes", "quote_silences"},
    "disorder_ms": {*_VIEWS, *_MONITORS},
    "batch_rows": set(_VIEWS),
    "open_windows": set(_VIEWS) - {"sliding_vwap"},
}
_DEFAULT_DISORDER_MS = 30_000


def open_broker(
    spark: SparkSession, address: str, **kafka_options
) -> KafkaBroker | FolderBroker:
    """``kafka://host:port[,host:port][?setting=value]``, or the path of a folder of topics."""
    if address.startswith(_KAFKA_PREFIX):
        cluster = urlsplit(address)
        settings = dict(parse_qsl(cluster.query))
        return KafkaBroker(
            spark, cluster.netloc, client_settings=settings, **kafka_options
        )
    return FolderBroker(Folder(spark, address))


def open_source(spark: SparkSession, address: str, **kafka_options) -> TopicSource:
    """A broker's address, or ``archive:<path>`` for Parquet files of archived messages."""
    if address.startswith(_ARCHIVE_PREFIX):
        return MessageArchive(spark, address.removeprefix(_ARCHIVE_PREFIX))
    return open_broker(spark, address, **kafka_options)


def open_sink(spark: SparkSession, address: str) -> Sink:
    """``es://host[:port][?setting=value]`` for a search index, or the path of a folder of Parquet tables."""
    if address.startswith(_ELASTICSEARCH_PREFIX):
        node = urlsplit(address)
        return SearchIndexSink(
            node.hostname,
            node.port or SearchIndexSink.port,
            dict(parse_qsl(node.query)),
        )
    return ParquetSink(Folder(spark, address))


def _select_feeds(args: argparse.Namespace) -> list[Feed]:
    return [feed for feed in FEEDS if feed.channel in args.feeds]


def _load_pairs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.symbols:
        return spark.range(1).select(explode(lit(args.symbols)).alias("symbol"))
    return subscribed_pairs(spark, args.data)


def _open_topic_source(spark: SparkSession, args: argparse.Namespace) -> TopicSource:
    start = "latest" if args.from_latest else "earliest"
    return open_source(
        spark,
        args.source,
        starting_offsets=start,
        fail_on_lost_offsets=args.fail_on_loss,
    )


def _checkpoint(spark: SparkSession, args: argparse.Namespace) -> Folder:
    return get_shared_folder(spark) / args.job / args.name


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish raw frames as flat messages."""
    start_collector(
        stream_table(spark, args.data, "raw_frames"),
        _load_pairs(spark, args),
        open_broker(spark, args.broker),
        _checkpoint(spark, args),
        feeds=_select_feeds(args),
        numbers=Numbers(args.numbers),
        every=args.every,
    ).awaitTermination()


def _capture(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the frames of the daily capture windows that have not been published yet."""
    report = run_daily_capture(
        read_table(spark, args.data, "raw_frames"),
        _load_pairs(spark, args),
        open_broker(spark, args.broker),
        Folder(spark, args.report),
        feeds=_select_feeds(args),
        start_second=args.start_second,
        seconds=args.seconds,
    )
    report.orderBy(desc("capture_date"), "channel").show()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a frame archive straight into exact feed tables."""
    frames = read_table(spark, args.data, "raw_frames")
    backfill_feeds(
        frames,
        _load_pairs(spark, args),
        Folder(spark, args.output),
        _select_feeds(args),
    )


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each topic's enriched messages to its table or search index."""
    source = _open_topic_source(spark, args)
    sink = open_sink(spark, args.output)
    in_files = not isinstance(source, KafkaBroker)
    Indexer(
        source,
        sink,
        _checkpoint(spark, args),
        Numbers(args.numbers),
        args.every,
        from_latest=in_files and args.from_latest,
        fail_on_lost_offsets=in_files and args.fail_on_loss,
    ).run(_select_feeds(args))


def _record(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the topics to a dataset's history tables, on which the plans run."""
    dataset = Folder(spark, args.output)
    checkpoints = _checkpoint(spark, args)

    def queries() -> Iterator[StreamingQuery]:
        yield from start_recording(
            read_history_streams(_open_topic_source(spark, args)),
            dataset,
            checkpoints,
            args.every,
        )
        if args.data:
            frames = stream_table(spark, args.data, "raw_frames")
            pairs = _load_pairs(spark, args)
            yield BookRecorder(dataset).start(
                frames, pairs, checkpoints / "book_diffs", args.every
            )

    run_concurrently(queries())


def _dashboards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect and record raw frames and keep all four dashboards current, in one folder."""
    frames = stream_table(spark, args.data, "raw_frames")
    Application(Folder(spark, args.output)).run(
        frames, _load_pairs(spark, args), args.every
    )


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a view or monitor current from the topics."""
    source = _open_topic_source(spark, args)
    checkpoint = _checkpoint(spark, args) / args.view
    sink = open_sink(spark, args.output)
    folder = Folder(spark, args.output) / args.view

    def records(feed: Feed) -> DataFrame:
        return parse_history_records(
            source.stream(feed.topic, bounded=args.view == _OVERVIEW_VIEW), feed
        )

    def lateness(usual: Lateness) -> Lateness:
        allowed_ms = usual.allowed_ms if args.lateness_ms is None else args.lateness_ms
        return Lateness(
            allowed_ms,
            _DEFAULT_DISORDER_MS if args.disorder_ms is None else args.disorder_ms,
        )

    def queries() -> Iterator[StreamingQuery]:
        if args.view in _MONITORS:
            kind, feeds = _MONITORS[args.view]
            monitor = kind(folder, lateness(kind.lateness))
            yield monitor.start(
                *map(records, feeds), checkpoint=checkpoint, every=args.every
            )
        elif args.view in _VIEWS:
            (build, feed), rule = _VIEWS[args.view], lateness(Lateness())
            sequencer = StreamSequencer(
                records(feed), checkpoint / "records", rule.disorder_ms, args.batch_rows
            )
            yield (sorting := sequencer.start(checkpoint / "sorting", args.every))
            if not args.every:
                sorting.awaitTermination()
            view = build(sequencer.stream, lateness=Lateness(rule.allowed_ms))
            start = views.start_updates if args.open_windows else views.start_view
            yield start(view, sink, args.view, checkpoint / "view", args.every)
        else:
            view = views.ticker_overview(records(TICKER))
            if isinstance(sink, SearchIndexSink):
                yield views.start_updates(view, sink, args.view, checkpoint, args.every)
            else:
                yield views.start_snapshots(
                    view, Snapshots(folder, view.schema), checkpoint, args.every
                )

    run_concurrently(queries())


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan on a dataset, and store its result or show the first rows."""
    result = all_plans()[args.plan](spark, args.data)
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketflow", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(action, *groups) -> argparse.ArgumentParser:
        options = jobs.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for add_group in groups:
            add_group(options)
        return options

    def data(options: argparse.ArgumentParser) -> None:
        tables = ", ".join(SCHEMAS)
        options.add_argument(
            "--data", required=True, help=f"folder of <table>.parquet: {tables}"
        )

    def symbols(options: argparse.ArgumentParser) -> None:
        options.add_argument(
            "--symbols", nargs="+", help="default: the subscribed trading pairs"
        )

    def feeds(options: argparse.ArgumentParser) -> None:
        channels = [feed.channel for feed in FEEDS]
        options.add_argument("--feeds", nargs="+", choices=channels, default=channels)

    def broker(options: argparse.ArgumentParser) -> None:
        options.add_argument("--broker", required=True, help=open_broker.__doc__)

    def source(options: argparse.ArgumentParser) -> None:
        options.add_argument("--source", required=True, help=open_source.__doc__)
        options.add_argument(
            "--from-latest",
            action="store_true",
            help="skip the backlog on the first run",
        )
        options.add_argument(
            "--fail-on-loss", action="store_true", help="stop if offsets are lost"
        )

    def output(options: argparse.ArgumentParser) -> None:
        places = "a folder; the indexer and the live views also take es://host[:port]"
        options.add_argument("--output", required=True, help=places)

    def pace(options: argparse.ArgumentParser) -> None:
        options.add_argument(
            "--every", help="such as '10 seconds'; default: catch up, then stop"
        )

    def stream(options: argparse.ArgumentParser) -> None:
        options.add_argument(
            "--name", required=True, help="runs of one name share a checkpoint"
        )
        pace(options)

    numbers = [kind.value for kind in Numbers]
    collect = job(_collect, data, symbols, feeds, broker, stream)
    collect.add_argument("--numbers", choices=numbers, default=Numbers.DOUBLE.value)

    capture = job(_capture, data, symbols, feeds, broker)
    capture.add_argument(
        "--report", required=True, help="folder that records what has been sent"
    )
    capture.add_argument(
        "--start-second", type=int, default=0, help="after midnight UTC"
    )
    capture.add_argument("--seconds", type=int, default=CAPTURE_SECONDS)

    job(_backfill, data, symbols, feeds, output)

    index = job(_index, source, feeds, output, stream)
    index.add_argument("--numbers", choices=numbers, default=Numbers.FLOAT.value)

    record = job(_record, source, symbols, output, stream)
    record.add_argument(
        "--data", help="a dataset from whose raw frames to record book_diffs too"
    )

    job(_dashboards, data, symbols, output, pace)

    live = job(_live, source, output, stream)
    live.add_argument("view", choices=[_OVERVIEW_VIEW, *_VIEWS, *_MONITORS])
    live.add_argument(
        "--lateness-ms", type=int, help="how long after its event a record may arrive"
    )
    live.add_argument(
        "--disorder-ms",
        type=int,
        help=f"between partitions; default: {_DEFAULT_DISORDER_MS}",
    )
    live.add_argument(
        "--batch-rows",
        type=int,
        help="per step while catching up; never changes the result",
    )
    live.add_argument(
        "--open-windows",
        action="store_const",
        const=True,
        help="upsert open windows too",
    )

    run = job(_run, data)
    run.add_argument(
        "plan", choices=sorted(all_plans()), metavar="plan", help="see 'plans'"
    )
    run.add_argument("--output", help="a folder that does not exist yet")
    run.add_argument("--format", default="parquet")

    jobs.add_parser("plans", help="List the plans.")
    return parser


def _find_ignored_options(args: argparse.Namespace) -> Iterator[str]:
    """Options that were given although they would have no effect."""
    if "source" in args and not args.source.startswith(_KAFKA_PREFIX):
        if args.job != "index" and (args.from_latest or args.fail_on_loss):
            yield f"--from-latest and --fail-on-loss need a Kafka source in {args.job}"
        # Folder topics have holes by design, and an archive is checked only when a run starts.
        elif args.fail_on_loss and (
            args.every or not args.source.startswith(_ARCHIVE_PREFIX)
        ):
            yield "--fail-on-loss needs a Kafka source, or an archive without --every"
    if args.job == "live":
        for option, jobs in _LIVE_OPTIONS.items():
            if getattr(args, option) is not None and args.view not in jobs:
                yield f"--{option.replace('_', '-')} does not apply to {args.view}"
        if args.view in _MONITORS and args.output.startswith(_ELASTICSEARCH_PREFIX):
            yield f"{args.view} writes to a folder"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if misuses := list(_find_ignored_options(args)):
        parser.error("; ".join(misuses))
    if args.job == "plans":
        for name, plan in sorted(all_plans().items()):
            print(f"{name:30} {plan.__doc__}")
    else:
        args.action(build_session(f"marketflow {args.job}"), args)
