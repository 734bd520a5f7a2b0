"""On-disk token storage: fixed-size blocks of ids, transposed into planes and compressed with zstandard.

The high bits of token ids are far more predictable than the low bits. Storing byte or bit planes
separately gives each its own entropy tables, and planes that are all zero within a block are omitted.

A store is a directory of shard files plus a Parquet ``manifest``, which is written last and acts as
the commit marker. Shards have the following format, with all numbers little-endian::

    planes of chunk 0, planes of chunk 1, ...    one zstandard frame each, least significant first
    chunk index                                  frame size per chunk and plane (0 if all zero)
    document table                               id and token count per document
    trailer                                      layout, chunk count, document count and magic bytes
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from marketflow.llm.arrays import RaggedArray, slice_by_size
from marketflow.llm.corpus import select_texts
from marketflow.llm.files import create_output_dir, create_file, open_file
from marketflow.llm.tokenizer import ID_TYPE, SharedEncoder, Vocabulary
from marketflow.operators.timeline import RunningAggregate, Timeline

_MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<IIQQ8s"
_FRAME_SIZE_DTYPE = np.dtype("<u4")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")]
)
_MANIFEST_SCHEMA = "task int, part int, file string, n_documents long, n_tokens long"
_IDS_PER_READ = 2**21


@dataclass(frozen=True)
class ShardLayout:
    """Shard format settings: the number of token ids per block and the plane width (1 or 8 bits)."""

    block_ids: int = 2**16
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "planes have 1 or 8 bits, and a block holds at least one id"
            )

    @property
    def planes(self) -> int:
        return 8 * ID_TYPE.itemsize // self.plane_bits

    def split(self, block: np.ndarray) -> Iterator[np.ndarray]:
        """Transpose a block of token ids into planes, least significant first."""
        for byte_plane in np.ascontiguousarray(
            block.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
        ):
            if self.plane_bits == 8:
                yield byte_plane
            else:
                yield from (np.packbits(byte_plane & (1 << bit)) for bit in range(8))

    def merge(self, planes: dict[int, bytes], count: int) -> np.ndarray:
        """Reconstruct a block of ``count`` token ids from its nonzero planes."""
        block = np.zeros((count, ID_TYPE.itemsize), np.uint8)
        for plane_index, data in planes.items():
            plane = np.frombuffer(data, np.uint8)
            if self.plane_bits == 8:
                block[:, plane_index] = plane
            else:
                block[:, plane_index // 8] |= np.unpackbits(plane, count=count) << (
                    plane_index % 8
                )
        return block.view(ID_TYPE).ravel()


class ShardReader:
    """Shard file reader that uses the chunk index for random access to ranges of token ids."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        block_ids, plane_bits, n_chunks, n_documents, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self.layout = ShardLayout(block_ids, plane_bits)
        table_offset = trailer_offset - n_documents * _DOCUMENT_DTYPE.itemsize
        index_offset = (
            table_offset - n_chunks * self.layout.planes * _FRAME_SIZE_DTYPE.itemsize
        )
        self.documents = np.frombuffer(
            file.read_at(trailer_offset - table_offset, table_offset), _DOCUMENT_DTYPE
        )
        self.n_tokens = int(self.documents["n_tokens"].sum())
        sizes = np.frombuffer(
            file.read_at(table_offset - index_offset, index_offset), _FRAME_SIZE_DTYPE
        ).astype(np.int64)
        self._frames = np.column_stack([sizes, np.cumsum(sizes) - sizes]).reshape(
            n_chunks, -1, 2
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)`` of the shard."""
        if not 0 <= start < end <= self.n_tokens:
            raise IndexError(
                f"{start}:{end} is not a range within the shard's {self.n_tokens} ids"
            )
        block_size = self.layout.block_ids
        blocks = [
            self._block(block_index)
            for block_index in range(start // block_size, (end - 1) // block_size + 1)
        ]
        return np.concatenate(blocks)[start % block_size :][: end - start]

    def _block(self, block_index: int) -> np.ndarray:
        planes = {
            plane_index: self._decompressor.decompress(
                self._file.read_at(frame_size, offset)
            )
            for plane_index, (frame_size, offset) in enumerate(
                self._frames[block_index].tolist()
            )
            if frame_size
        }
        block_size = self.layout.block_ids
        return self.layout.merge(
            planes, min(block_size, self.n_tokens - block_index * block_size)
        )


def _write_shard(
    stream: pa.NativeFile,
    encoded_chunks: Iterable[tuple[pa.Array, RaggedArray]],
    layout: ShardLayout,
    shard_ids: int,
) -> dict[str, int]:
    """Write documents until the input is exhausted or the shard holds at least ``shard_ids`` token ids."""
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frame_sizes, doc_tables, n_tokens = [], [], 0

    def write_blocks(token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), layout.block_ids):
            for plane in layout.split(token_ids[start : start + layout.block_ids]):
                frame_sizes.append(
                    stream.write(compressor.compress(plane)) if plane.any() else 0
                )

    buffer = np.empty(0, ID_TYPE)
    for doc_ids, token_ids in encoded_chunks:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            np.asarray(doc_ids.is_null()),
            token_ids.sizes,
        ]
        doc_tables.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        buffer = np.concatenate([buffer, token_ids.values])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % layout.block_ids]
        )
        write_blocks(full_blocks)
        n_tokens += len(token_ids.values)
        if n_tokens >= shard_ids:
            break
    write_blocks(buffer)

    doc_table = np.concatenate(doc_tables)
    n_chunks = len(frame_sizes) // layout.planes
    stream.write(np.array(frame_sizes, _FRAME_SIZE_DTYPE).tobytes())
    stream.write(doc_table.tobytes())
    stream.write(
        struct.pack(
            _TRAILER_FORMAT,
            layout.block_ids,
            layout.plane_bits,
            n_chunks,
            len(doc_table),
            _MAGIC,
        )
    )
    return {"n_documents": len(doc_table), "n_tokens": n_tokens}


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    layout: ShardLayout = ShardLayout(),
    shard_ids: int = 2**27,
) -> None:
    """Tokenize ``documents`` and write the token ids, sorted by ``doc_id``, to the new directory ``path``.

    Documents are range-partitioned, and each task starts a new shard after about ``shard_ids`` token ids.
    Every row is written, including duplicates. Null document ids sort first, and ties are broken by
    text hash. A null or empty text is encoded as just the end id; a long text can span any number of
    blocks. Empty input produces a store with no shards. Other columns are ignored.
    """
    create_output_dir(documents.sparkSession, path)
    encoder = SharedEncoder(documents.sparkSession, vocabulary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_chunks = encoder.encode(batches)
        for part, first_chunk in enumerate(encoded_chunks):
            file_name = f"shard-{partition_id:06d}-{part:04d}.planes"
            with create_file(path, file_name) as stream:
                counts = _write_shard(
                    stream, chain([first_chunk], encoded_chunks), layout, shard_ids
                )
            entry = {
                "task": np.int32(partition_id),
                "part": np.int32(part),
                "file": file_name,
                **counts,
            }
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = ["doc_id", "text_hash"]
    hashed_df = select_texts(documents).withColumn("text_hash", xxhash64("text"))
    sorted_df = hashed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt plane fails checksum validation.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{path}/{entry['file']}") as file:
                yield from _read_document_batches(ShardReader(file), entry["start"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    offsets_df = Timeline.of(manifest, [], ["task", "part"]).running(
        manifest, end=RunningAggregate.sum("n_tokens")
    )
    shards_df = offsets_df.select("file", (col("end") - col("n_tokens")).alias("start"))
    repartitioned_df = shards_df.repartition(max(manifest.count(), 1))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_document_batches(
    shard: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    token_counts = shard.documents["n_tokens"].copy()
    doc_offsets = np.cumsum(token_counts) - token_counts
    for rows in slice_by_size(token_counts, _IDS_PER_READ):
        doc_table = shard.documents[rows]
        batch_start = int(doc_offsets[rows.start])
        token_ids = shard.ids(batch_start, batch_start + int(token_counts[rows].sum()))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_table["doc_id"].copy(), mask=doc_table["id_is_null"].copy()
                ),
                "start": shard_start + doc_offsets[rows],
                "n_tokens": token_counts[rows],
                "ids": RaggedArray.of_sizes(token_ids, token_counts[rows]).to_binary(),
            }
        )
