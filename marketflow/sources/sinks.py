"""Streaming sinks: Parquet tables, Elasticsearch indices and a file-based search index substitute."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, desc, lit, struct, to_json, unix_millis
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from marketflow.functions.numbers import double
from marketflow.functions.time import utc_date
from marketflow.operators.rows import top_n_per_group
from marketflow.sources.folders import Folder
from marketflow.sources.tables import BatchTable

_SEARCH_FORMAT = "org.elasticsearch.spark.sql"


def document_id(keys: Sequence[str]) -> Column:
    """Build a deterministic ID from the key columns that is unique per key, even for empty symbols."""
    return to_json(struct(*keys))


class KeyedSink(Protocol):
    def upsert(
        self, df: DataFrame, table: str, keys: Sequence[str], revision: int
    ) -> None:
        """Upsert ``df``, replacing rows with the same ``keys`` and a lower ``revision``."""


class Sink(KeyedSink, Protocol):
    def writer(
        self, df: DataFrame, table: str, keys: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Return a writer that appends the stream to ``table``, creating it on first use.

        ``keys`` are the columns that uniquely identify a row, if any.
        """


@dataclass(frozen=True)
class ParquetSink:
    """Sink that writes one Parquet folder per table. Spark's commit log makes appends exactly-once.

    Rows with a broker time are partitioned by its UTC date, ``broker_date``, so days can be read or
    expired independently. Unlike the symbol or event time, broker time is never missing or malformed.
    """

    root: Folder

    def writer(
        self, df: DataFrame, table: str, keys: Sequence[str] = ()
    ) -> DataStreamWriter:
        broker_date = utc_date(unix_millis("broker_time"))
        partition_cols = (
            {"broker_date": broker_date} if "broker_time" in df.columns else {}
        )
        writer = df.withColumns(partition_cols).writeStream.partitionBy(*partition_cols)
        return writer.format("parquet").option("path", (self.root / table).path)

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the table's committed rows. Columns missing from older files are read as null."""
        return self.root.spark.read.schema(schema).parquet((self.root / table).path)

    def upsert(
        self, df: DataFrame, table: str, keys: Sequence[str], revision: int
    ) -> None:
        batch_df = df.withColumn("revision", lit(revision).cast("bigint"))
        batch_id = f"{revision:012d}"
        changelog = BatchTable(self.root / table, batch_df.schema)
        if batch_id in changelog:
            # A replayed batch must still be computed, or its state would not be committed.
            df.write.format("noop").mode("append").save()
        changelog.append(batch_df, batch_id)

    def read_current(
        self, table: str, schema: StructType, keys: Sequence[str]
    ) -> DataFrame:
        """Read the latest revision per key from a table written by ``upsert``."""
        changelog = BatchTable(
            self.root / table, f"{schema.toNullable().toDDL()}, revision bigint"
        ).read()
        return top_n_per_group(changelog, keys, [desc("revision")], 1).select(
            *schema.names
        )


@dataclass(frozen=True)
class SearchIndexSink:
    """Sink that writes one Elasticsearch index per table. Requires the connector on the classpath.

    The document ID is derived from a row's keys, falling back to its partition and offset, so a
    replayed batch overwrites its documents instead of duplicating them.
    """

    nodes: str
    port: int = 9200
    settings: Mapping[str, str] = field(default_factory=dict)

    def writer(
        self, df: DataFrame, table: str, keys: Sequence[str] = ()
    ) -> DataStreamWriter:
        documents = self.as_documents(df, keys)
        return documents.writeStream.format(_SEARCH_FORMAT).options(
            **self.write_options(documents, table)
        )

    def upsert(
        self, df: DataFrame, table: str, keys: Sequence[str], revision: int
    ) -> None:
        documents = self.as_documents(df, keys)
        documents.write.save(
            format=_SEARCH_FORMAT, mode="append", **self.write_options(documents, table)
        )

    def write_options(self, documents: DataFrame, table: str) -> dict[str, str]:
        options = {
            "es.nodes": self.nodes,
            "es.port": str(self.port),
            "es.resource": table,
            "es.index.auto.create": "true",
        }
        if "document_id" in documents.columns:
            options |= {
                "es.mapping.id": "document_id",
                "es.mapping.exclude": "document_id",
            }
        return options | dict(self.settings)

    @staticmethod
    def as_documents(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Add a ``document_id`` if possible and cast decimals, which the connector rejects, to double."""
        decimal_cols = [
            name for name, sql_type in df.dtypes if sql_type.startswith("decimal")
        ]
        df = df.withColumns({name: double(name) for name in decimal_cols})
        if keys:
            return df.withColumn("document_id", document_id(keys))
        if "offset_no" not in df.columns:
            return df
        return df.withColumn("document_id", concat_ws("-", "partition_no", "offset_no"))


@dataclass(frozen=True)
class FolderIndex:
    """File-based substitute for search indices: ``<root>/<index>/<delivery>/``, created on first use.

    Documents get the same IDs as in ``SearchIndexSink``. Like a search index, it accepts every
    delivery, including duplicates, and the latest document for each ID supersedes earlier ones.
    """

    root: Folder

    def upsert(
        self, df: DataFrame, table: str, keys: Sequence[str], revision: int
    ) -> None:
        self.deliver(df.withColumn("doc_id", document_id(keys)), table)

    def deliver(self, documents: DataFrame, index: str) -> None:
        """Append a delivery of documents, each with a unique ``doc_id``."""
        deliveries = BatchTable(self.root / index, documents.schema)
        delivery_no = len(deliveries.batches())
        deliveries.append(
            documents.withColumn("delivery_no", lit(delivery_no)), f"{delivery_no:012d}"
        )

    def last_delivery(self, index: str) -> DataFrame:
        """Return the documents from the index's most recent delivery."""
        folder = self.root / index
        return self._read(folder / folder.names()[-1]).drop("delivery_no")

    def documents(self, index: str) -> DataFrame:
        """Return the latest document for each ``doc_id``."""
        latest = top_n_per_group(
            self._read(self.root / index), ["doc_id"], [desc("delivery_no")], 1
        )
        return latest.drop("delivery_no", "rank_no")

    @staticmethod
    def _read(folder: Folder) -> DataFrame:
        return folder.spark.read.option("recursiveFileLookup", "true").parquet(
            folder.path
        )
