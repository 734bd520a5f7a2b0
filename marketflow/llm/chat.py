"""Render conversations as training text with a loss mask, and parse that text for auditing."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketflow.llm.arrays import chunk_text_batches
from marketflow.llm.corpus import broadcast_if_small, text_or_empty, use_small_batches
from marketflow.llm.template import CompiledTemplate, compile_template
from marketflow.operators.timeline import RunningAggregate, Timeline

TURNS_PER_PART = 1_024

DELIMITED_TURNS_TEMPLATE = """
{%- for message in messages -%}
    {{ turn_start }}{{ message.role | escape }}{{ text_start }}
    {%- if message.role == trained_role -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    {{ turn_end ~ "\\n" }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ trained_role ~ text_start }}{% endif -%}
"""

_ESCAPE_PATTERN = re.compile(r"\\([0-9a-f]+);")
_RENDERED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template with its control strings and options, which are exposed as template variables.

    The ``escape`` filter prevents message text from injecting a turn. It replaces each backslash, and the
    first character of each control string, with a backslash, the hexadecimal code point and a semicolon.
    """

    source: str = DELIMITED_TURNS_TEMPLATE
    controls: Mapping[str, str] = field(
        default_factory=lambda: {
            "turn_start": "<turn>",
            "text_start": "<text>",
            "turn_end": "</turn>",
        }
    )
    options: Mapping[str, object] = field(
        default_factory=lambda: {
            "trained_role": "assistant",
            "add_generation_prompt": False,
        }
    )

    def __post_init__(self) -> None:
        if any(
            re.search(r"^$|^[0-9a-f;]|\\", control)
            for control in self.controls.values()
        ):
            raise ValueError(
                "a control string must not be empty or be able to overlap an escape"
            )

    def compile(self) -> CompiledTemplate:
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls.values()
        )
        unsafe_pattern = re.compile("|".join([r"\\", *control_patterns]))

        def escape(text: str) -> str:
            return unsafe_pattern.sub(lambda match: f"\\{ord(match[0]):x};", text)

        return compile_template(
            self.source, {**self.controls, **self.options}, {"escape": escape}
        )


def unescape(text: str) -> str:
    """Decode the escape sequences produced by the ``escape`` filter."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation, ordered by turn.

    Each template message has ``role`` and ``content``. The result has ``conv_id``, ``part`` (zero-based),
    ``n_parts``, ``text`` and ``loss_spans`` (the ``start`` and ``end`` code point offsets of each
    ``generation`` block in ``text``). A conversation of up to ``turns_per_part`` turns produces one row.
    Longer ones are split into parts that are rendered in parallel and concatenate to the full text.

    A null role or text is treated as an empty string. Rows with a null ``conv_id`` form one conversation.
    Null turns sort last, ties are broken by a hash of role and text, and duplicate rows are preserved.
    Empty input returns no rows. Other columns are ignored.
    """
    template = chat_format.compile()
    use_small_batches(turns.sparkSession)

    @arrow_udf("text string, loss_spans array<struct<start: long, end: long>>")
    def render(
        messages: pa.Array, turn_offset: pa.Array, total_turns: pa.Array
    ) -> pa.Array:
        parts = (
            template.render(*(value.as_py() for value in row))
            for row in zip(messages, turn_offset, total_turns)
        )
        return pa.array([(part.text, part.spans) for part in parts], _RENDERED_TYPE)

    message = struct(
        text_or_empty("role").alias("role"), text_or_empty("text").alias("content")
    )
    normalized_turns = turns.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        xxhash64(message).alias("draw"),
        message.alias("message"),
    )
    sorted_messages = sort_array(collect_list(struct("turn", "draw", "message")))[
        "message"
    ]
    parts = (
        _assign_parts(normalized_turns, turns_per_part)
        .groupBy("conversation", "part", "n_parts", "total")
        .agg(sorted_messages.alias("messages"))
    )
    turn_offset = col("part") * turns_per_part
    total_turns = coalesce("total", size("messages"))
    rendered = parts.withColumn(
        "rendered", render("messages", turn_offset, total_turns)
    )
    return rendered.select("conversation.conv_id", "part", "n_parts", "rendered.*")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``, plus the ``total`` turn count for multi-part conversations."""
    turn_counts = turns.groupBy("conversation").agg(count("*").alias("total"))
    long_conversations = broadcast_if_small(
        turn_counts.where(col("total") > turns_per_part)
    )
    single_part = turns.join(
        long_conversations, "conversation", "left_anti"
    ).selectExpr("*", "0 AS part", "1 AS n_parts")

    turns_to_split = turns.join(long_conversations, "conversation")
    numbered = Timeline.of(turns_to_split, ["conversation"], ["turn", "draw"]).running(
        turns_to_split, position=RunningAggregate.count()
    )
    multi_part = numbered.select(
        *turns_to_split.columns,
        floor((col("position") - 1) / turns_per_part).alias("part"),
        ceil(col("total") / turns_per_part).alias("n_parts"),
    )
    return single_part.unionByName(multi_part, allowMissingColumns=True)


def audit_formatted(
    formatted: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Parse and hash text in the ``DELIMITED_TURNS_TEMPLATE`` layout to check that formatting is lossless.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text and
    newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and
    ``formatted_chars``. Hashing is order-dependent, so the parts of a long conversation are streamed
    through a single task. Single-part conversations are not shuffled.
    """
    delimiters = (
        re.escape(chat_format.controls[name])
        for name in ("turn_start", "text_start", "turn_end")
    )
    turn_pattern = re.compile("(.*?)".join(delimiters), re.DOTALL)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in chunk_text_batches(batches)
        )
        conversations = groupby(rows, lambda row: row["conv_id"])
        audits = (
            {"conv_id": conv_id, **_compute_digests(parts, turn_pattern)}
            for conv_id, parts in conversations
        )
        while batch_rows := list(islice(audits, 10_000)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    audit_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = StructType.fromDDL(
        f"conv_id {dict(formatted.dtypes)['conv_id']}, {audit_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)
    multi_part = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted.where("n_parts = 1")
        .mapInArrow(audit_partition, schema)
        .union(multi_part.mapInArrow(audit_partition, schema))
    )


def _compute_digests(
    parts: Iterable[dict], turn_pattern: re.Pattern
) -> dict[str, object]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, content in turn_pattern.findall(part["text"]):
            turns_hash.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
