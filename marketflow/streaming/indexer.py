"""Indexer that consumes each feed's topic and writes enriched rows to its table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from marketflow.feeds import FEEDS, Feed, Numbers
from marketflow.ingest.enrich import enrich
from marketflow.ingest.messages import decode
from marketflow.sources.brokers import POSITION_COLUMNS, TopicSource
from marketflow.sources.folders import Folder
from marketflow.sources.sinks import Sink
from marketflow.streaming.control import run_concurrently, start_stream
from marketflow.streaming.positions import Backlog


@dataclass(frozen=True)
class Indexer:
    """Appends one row per message, including late, duplicate and malformed ones, without a shuffle.

    Each feed has its own checkpoint under ``checkpoints``. The streams are stateless, so they can
    be restarted with a wider schema. ``labels`` are constant columns added to every row written.

    Two options apply to file-based topics; ``KafkaBroker`` has its own. With ``from_latest``, a feed's first
    run skips the messages already in its topic. Later runs resume from the checkpoint regardless of it.
    With ``fail_on_lost_offsets``, a feed fails to start if offsets are missing after that backlog.
    """

    source: TopicSource
    sink: Sink
    checkpoints: Folder
    numbers: Numbers = Numbers.FLOAT
    every: str | None = None
    labels: Mapping[str, int | str] = field(default_factory=dict)
    from_latest: bool = False
    fail_on_lost_offsets: bool = False

    def backlog(self, feed: Feed) -> Backlog:
        """Return the backlog skipped on the feed's first run."""
        return Backlog(self.checkpoints / feed.table)

    def rows(self, feed: Feed) -> DataFrame:
        """Return a stream of the feed's table rows, with broker position columns if the source has them."""
        messages = self.backlog(feed).after(self.source.stream(feed.topic))
        position_columns = [
            name for name in POSITION_COLUMNS if name in messages.columns
        ]
        enriched = enrich(decode(messages, feed, self.numbers, *position_columns), feed)
        labels = (lit(value).alias(name) for name, value in self.labels.items())
        return enriched.select(*feed.columns, *position_columns, *labels)

    def start(self, feed: Feed) -> StreamingQuery:
        """Start indexing one feed, or resume from its checkpoint."""
        if self.from_latest:
            self.backlog(feed).skip(self.source.read(feed.topic))
        if self.fail_on_lost_offsets:
            self.backlog(feed).require_complete(
                self.source.read(feed.topic), feed.topic
            )
        writer = self.sink.writer(self.rows(feed), feed.table)
        return start_stream(writer, self.checkpoints / feed.table, self.every)

    def run(self, feeds: Sequence[Feed] = FEEDS) -> None:
        """Index the feeds concurrently until all queries terminate, raising if any fails."""
        run_concurrently(self.start(feed) for feed in feeds)
