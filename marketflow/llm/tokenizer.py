"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are split at boundaries the tokenizer would use anyway.
Each distinct fragment is encoded once per worker and cached, and the ids are reassembled with Arrow.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from marketflow.llm.arrays import (
    RaggedArray,
    release_freed_memory,
    split_bytes,
    slice_by_size,
    chunk_text_batches,
)
from marketflow.llm.corpus import select_texts
from marketflow.llm.words import byte_class, in_class

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 64 * 2**20
_BLOCK_BYTES = 2**20
_BYTES_PER_CALL = 8_192
_ID_LIST = pa.list_(pa.uint32())
_CACHE_SCHEMA = pa.schema({"fragment": pa.large_binary(), "ids": _ID_LIST})
_VISIBLE = byte_class(rb"[!-~]")
# UTF-8 lead bytes that never start a whitespace or control character.
_STARTS_VISIBLE = byte_class(rb"[!-~\xC3-\xE0\xE4-\xF4]")
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[.,!?;:]")
# Texts that put every kind of split boundary next to characters that tokenizers treat specially.
_PROBE_TEXTS = [
    "".join(parts)
    for parts in product(
        ["of", "It's", "a.", "12", "é", "x\u00a0", ""],
        [" ", "  ", "\n", "\n\n", " \n ", ", ", ".\n", "...", ":"],
        ["the", "'s", "The", "34", "\u0301", "(", ""],
    )
]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its end-of-document token id. Tasks do not need the original file.

    Special token strings that appear in a text are encoded as ordinary text.
    """

    definition: str
    end_id: int
    cuts_at_words: bool

    @classmethod
    def load(cls, name: str, end_id: int, directory: str | None = None) -> Vocabulary:
        """Load file ``name`` from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

        Word splitting is disabled if the probe texts show that the tokenizer merges tokens across words.
        """
        definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        split = cls(definition, end_id, True)
        unsplit = cls(definition, end_id, False)
        split_ids, unsplit_ids = (
            Encoder(vocab).encode(pa.array(_PROBE_TEXTS)).to_binary()
            for vocab in (split, unsplit)
        )
        return split if split_ids.equals(unsplit_ids) else unsplit


class Encoder:
    """Encodes valid UTF-8 texts, keeping the token ids of fragments in a bounded cache."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._blocks: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, followed by the end id. Nulls are treated as empty strings."""
        data = RaggedArray.of_bytes(texts)
        bounds = (
            _find_word_boundaries(data)
            if self._vocabulary.cuts_at_words
            else np.unique(data.offsets)
        )
        fragments = split_bytes(data.values, bounds).dictionary_encode()
        token_ids = RaggedArray.of_lists(
            self._look_up(fragments.dictionary).take(fragments.indices)
        )
        doc_offsets = token_ids.offsets[np.searchsorted(bounds, data.offsets)]
        values = np.insert(
            token_ids.values, doc_offsets[1:], self._vocabulary.end_id
        ).astype(ID_TYPE, copy=False)
        return RaggedArray(values, doc_offsets + np.arange(len(doc_offsets)))

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        if sum(block.nbytes for block in self._blocks) > _CACHE_BYTES:
            self._blocks = []
        cache = pa.Table.from_batches(self._blocks, _CACHE_SCHEMA)
        hit_indices = pc.index_in(cache["fragment"], fragments)
        positions = [hit_indices.drop_null().to_numpy()]
        token_ids = cache["ids"].filter(hit_indices.is_valid()).chunks
        misses = np.delete(np.arange(len(fragments)), positions[0])
        can_concat = (
            _is_word_start(fragments.take(misses)) & self._vocabulary.cuts_at_words
        )

        for indices, encode_fn in (
            (misses[can_concat], self._in_one_text),
            (misses[~can_concat], self._singly),
        ):
            if len(uncached := fragments.take(indices)):
                slices = slice_by_size(
                    pc.binary_length(uncached).to_numpy(), _BYTES_PER_CALL
                )
                positions.append(indices)
                token_ids.append(
                    pa.concat_arrays(
                        [
                            encode_fn(_decode_fragments(uncached[rows]))
                            for rows in slices
                        ]
                    )
                )
                self._remember(
                    pa.record_batch([uncached, token_ids[-1]], schema=_CACHE_SCHEMA)
                )
        return (
            pa.chunked_array(token_ids, _ID_LIST)
            .combine_chunks()
            .take(np.argsort(np.concatenate(positions)))
        )

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Append entries to the last cache block or start a new one, to avoid copying the whole cache."""
        if self._blocks and self._blocks[-1].nbytes < _BLOCK_BYTES:
            entries = pa.concat_batches([self._blocks.pop(), entries])
        self._blocks.append(entries)

    def _in_one_text(self, words: list[str]) -> pa.Array:
        """Encode the concatenated words and split by token offset, which is much faster than encoding each."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        bounds = np.searchsorted(token_starts, np.cumsum([0, *map(len, words)]))
        return RaggedArray(np.array(encoding.ids, np.uint32), bounds).to_lists()

    def _singly(self, fragments: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            fragments, add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST)


def _decode_fragments(fragments: pa.Array) -> list[str]:
    return fragments.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def _is_word_start(fragments: pa.Array) -> np.ndarray:
    """Flag fragments that start with a space and a visible character, which makes them safe to concatenate."""
    data = RaggedArray.of_bytes(fragments)
    first_byte, second_byte = (
        np.append(data.values, np.uint8(0))[data.offsets[:-1] + offset]
        for offset in (0, 1)
    )
    return (
        (data.sizes > 1)
        & (first_byte == ord(" "))
        & in_class(second_byte.tobytes(), _STARTS_VISIBLE)
    )


def _find_word_boundaries(data: RaggedArray) -> np.ndarray:
    """Return the byte offsets that no token spans, including text boundaries.

    Boundaries fall before a space adjacent to a visible character, on both sides of a single newline,
    and between a letter and a following punctuation mark.
    """
    raw = data.values.tobytes()
    is_visible = in_class(raw, _VISIBLE)
    is_space = data.values == ord(" ")
    is_boundary = np.zeros(len(raw) + 1, np.bool_)
    is_boundary[data.offsets] = True
    is_leading_space = (
        is_space[:-1] & in_class(raw, _STARTS_VISIBLE)[1:] & ~is_boundary[1:-1]
    )
    is_single_newline = (
        is_visible[:-2] & (data.values[1:-1] == ord("\n")) & is_visible[2:]
    )
    is_boundary[:-2] |= is_leading_space
    is_boundary[1:-1] |= is_visible[:-1] & is_space[1:]
    is_boundary[1:-1] |= in_class(raw, _LETTER)[:-1] & in_class(raw, _PUNCTUATION)[1:]
    is_boundary[1:-2] |= is_single_newline
    is_boundary[2:-1] |= is_single_newline
    return np.flatnonzero(is_boundary)


class _WorkerEncoder:
    """An ``Encoder`` wrapper that releases freed memory to the OS after each call and on deletion."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encoder = Encoder(vocabulary)

    def encode(self, texts: pa.Array) -> RaggedArray:
        token_ids = self._encoder.encode(texts)
        release_freed_memory()
        return token_ids

    def __del__(self) -> None:
        self._encoder = None
        release_freed_memory()


class SharedEncoder:
    """Keeps one ``Encoder`` per Python worker so that its cache is reused across tasks.

    The encoder lives in a broadcast variable and is freed with it when the worker starts a task that
    does not use that broadcast.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        self._state = spark.sparkContext.broadcast({"vocabulary": astuple(vocabulary)})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Yield the ``doc_id`` values and token ids for each chunk of a task's documents."""
        state = self._state.value
        if "encoder" not in state:
            # Disable tokenizer parallelism by default because Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = _WorkerEncoder(Vocabulary(*state["vocabulary"]))
        for chunk in chunk_text_batches(batches):
            yield chunk["doc_id"], state["encoder"].encode(chunk["text"])


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` with its token ``ids`` packed as little-endian unsigned 32-bit integers.

    The end id is appended to every text, so a null or empty text produces only that id.
    """
    encoder = SharedEncoder(documents.sparkSession, vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids in encoder.encode(batches):
            yield pa.record_batch({"doc_id": doc_ids, "ids": token_ids.to_binary()})

    return select_texts(documents).mapInArrow(
        encode_partition, "doc_id long, ids binary"
    )
