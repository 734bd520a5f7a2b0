"""Replay historical data in arrival order as input for batch and streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketflow.operators.rows import union_all
from marketflow.session import create_scratch_folder, session_settings
from marketflow.sources.folders import Folder
from marketflow.streaming.control import run_concurrently

# Arrival time of the end-of-stream marker, close to Spark's maximum timestamp.
END_OF_STREAM_MS = 9 * 10**15

MIN_BATCHES_SETTING = "spark.marketflow.replay.minBatches"
ROWS_PER_FILE = 500_000
ROWS_PER_STATE_PARTITION = 25_000


def write_in_order(
    df: DataFrame, time_col: str, folder: Folder, max_files: int
) -> list[Folder]:
    """Write ``df`` as up to ``max_files`` files, range-partitioned by ``time_col``.

    Rows with equal timestamps share a file. The file source reads the oldest files first, so
    modification times are set in partition order.
    """
    df.repartitionByRange(max(max_files, 1), time_col).write.parquet(folder.path)
    files = [
        folder / name
        for name in sorted(folder.names(), key=lambda name: int(name.split("-")[1]))
    ]
    for file in files:
        file.touch()
    return files


def stream_in_order(
    folder: Folder, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream existing and future ``write_in_order`` output from ``folder`` and its subfolders."""
    folder.create()
    reader = folder.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("recursiveFileLookup", "true").parquet(folder.path)


def _plan_batches(
    spark: SparkSession, row_count: int, at_least: int
) -> tuple[int, int]:
    """Return the number of batches and the number of files per batch (at most one per core)."""
    capacity = ROWS_PER_FILE * spark.sparkContext.defaultParallelism
    num_batches = max(
        at_least,
        int(spark.conf.get(MIN_BATCHES_SETTING, "1")),
        math.ceil(row_count / capacity),
    )
    return num_batches, max(math.ceil(row_count / num_batches / ROWS_PER_FILE), 1)


def split_by_time(df: DataFrame, time_col: str, at_least: int) -> list[DataFrame]:
    """Split ``df`` into consecutive batches of similar size, ordered by ``time_col``."""
    spark = df.sparkSession
    num_batches, batch_size = _plan_batches(spark, df.count(), at_least)
    files = write_in_order(
        df,
        time_col,
        create_scratch_folder(spark, "batches") / "rows",
        num_batches * batch_size,
    )
    batch_paths = (
        [file.path for file in files[i * batch_size :][:batch_size]]
        for i in range(num_batches)
    )
    return [spark.read.schema(df.schema).parquet(*paths) for paths in batch_paths]


class Replay:
    """Replay history tables as streams synchronized on ``arrival_time``.

    The tables are copied once in time order, so pass only the rows and columns that the job needs.
    Each stream ends with a marker row whose only non-null value is an ``arrival_time`` of
    ``END_OF_STREAM_MS``, which lets the job flush its remaining state.

    The job stops once and resumes from its checkpoint: either halfway, or after processing exactly
    the rows that arrived by ``stop_at_ms``.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        at_least: int = 2,
        stop_at_ms: int | None = None,
    ):
        self._tables = tables
        df = union_all(
            table.withColumn("table", lit(name)) for name, table in tables.items()
        )
        spark, row_count = df.sparkSession, df.count()
        num_batches, batch_size = _plan_batches(spark, row_count, at_least)
        self._batch_rows = row_count / num_batches

        table_names = explode(lit(list(tables))).alias("table")
        markers = spark.range(0, 1, 1, 1).select(
            table_names, lit(END_OF_STREAM_MS).alias("arrival_time")
        )
        folder = create_scratch_folder(spark, "replay")

        def stage(name: str, *dfs: DataFrame) -> list[Folder]:
            return write_in_order(
                union_all(dfs), "arrival_time", folder / name, num_batches * batch_size
            )

        if stop_at_ms is None:
            files = stage("waiting", df, markers)
            split_index = min(num_batches // 2 * batch_size, len(files) - 1)
            self._halves = files[:split_index], files[split_index:]
        else:
            is_early = col("arrival_time") <= stop_at_ms
            self._halves = stage("early", df.where(is_early)), stage(
                "late", df.where(~is_early), markers
            )
        self._inbox = folder / "inbox"
        self._stream = stream_in_order(self._inbox, df.schema, batch_size)

    def stream(self, name: str) -> DataFrame:
        """Return the stream for the named table."""
        return self._stream.where(col("table") == name).select(
            *self._tables[name].columns
        )

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Replay all batches through the query from ``start_query``, which must terminate when idle."""
        self.run_to_stop(lambda: [start_query()])
        self.run_to_end(lambda: [start_query()], flush=True)

    def run_to_stop(
        self, start_queries: Callable[[], Iterable[StreamingQuery]]
    ) -> None:
        """Replay the batches before the stop point through all queries from ``start_queries``."""
        run_concurrently(self._offer(self._halves[0], start_queries, flush=False))

    def run_to_end(
        self, start_queries: Callable[[], Iterable[StreamingQuery]], flush: bool = False
    ) -> None:
        """Replay the remaining batches. ``flush`` adds a no-data micro-batch to emit the final windows."""
        run_concurrently(self._offer(self._halves[1], start_queries, flush))

    def _offer(
        self,
        files: Iterable[Folder],
        start_queries: Callable[[], Iterable[StreamingQuery]],
        flush: bool,
    ) -> Iterator[StreamingQuery]:
        for file in files:
            file.move_to(self._inbox / file.path.rpartition("/")[2])
        with session_settings(self._inbox.spark, self._settings(flush)):
            yield from start_queries()

    def _settings(self, flush: bool) -> dict[str, str]:
        """Scale state partitions to the rows per batch, since streams do not repartition adaptively."""
        cores = self._inbox.spark.sparkContext.defaultParallelism
        num_partitions = min(
            cores, int(self._batch_rows // ROWS_PER_STATE_PARTITION) + 1
        )
        return {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(flush).lower(),
        }
