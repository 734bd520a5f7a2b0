"""Detect and redact credentials in text, using only built-in Spark functions.

Regex patterns detect secrets with known formats, and entropy checks detect the rest. Every long run
of one character class is a candidate. It is flagged if the entropy of any sliding window is close to
that of random text from the class and it does not match the allow-list. The scan is a single
expression per row, so there is no shuffle and no risk of key skew.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    explode,
    get,
    greatest,
    instr,
    least,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from marketflow.functions.columns import let
from marketflow.llm.corpus import text_or_empty, unique_column_name
from marketflow.llm.expressions import running


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose ``group`` captures a secret of at least ``min_length`` characters and must end the match."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


@dataclass(frozen=True)
class EntropyRule:
    """Flags runs of ``alphabet`` where any ``window`` consecutive characters reach ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Each threshold is about two standard deviations below the mean entropy of a random window.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 24, 3.1),
    EntropyRule("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    EntropyRule(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.95
    ),
)

ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # a UUID
    r"^sha(1|256|384|512)-",  # an integrity hash
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefgh|01234567",  # sequential characters
    r"^[0-9]++$|^[A-Z_-]++$",  # a number or a constant name
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,5}(?![a-z])|(?:(?<![^_/-])[A-Za-z])?[0-9]*+(?:[_/+-]|$))++$",  # words
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by pattern and entropy. The allow-list suppresses only entropy-based findings.

    By default, a pattern's span covers only the secret, which suits masking. With ``whole_matches`` it
    covers the full match, such as ``token=`` and the value. Either way, ``min_length`` applies to the secret.
    """

    forms: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[EntropyRule] = ENTROPY_RULES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: Column) -> Column:
        """Return the findings as an array of ``(kind, start, end)`` structs.

        Offsets are zero-based code points, with ``end`` exclusive. Spans are sorted by start, then by rule
        order. Different kinds may overlap, but entropy spans contained in an earlier span are dropped.
        """
        spans_by_rule = [
            *(
                _find_pattern_spans(text, rule, self.whole_matches)
                for rule in self.forms
            ),
            *(self._random_spans(text, rule) for rule in self.classes),
        ]
        kinds = lit([rule.kind for rule in (*self.forms, *self.classes)])

        def tag_spans(rule_index: int) -> Column:
            rule = lit(rule_index).alias("rule")
            return transform(
                spans_by_rule[rule_index],
                lambda span: struct(span["start"], rule, span["end"]),
            )

        def drop_contained_spans(spans: Column, max_ends: Column) -> Column:
            n_patterns = len(self.forms)
            return F.filter(
                spans,
                lambda span, index: (span["rule"] < n_patterns)
                | (span["end"] > max_ends[index]),
            )

        def resolve_kind(span: Column) -> Column:
            return struct(kinds[span["rule"]].alias("kind"), span["start"], span["end"])

        sorted_spans = sort_array(concat(*map(tag_spans, range(len(spans_by_rule)))))
        return transform(
            _with_running_max_end(sorted_spans, drop_contained_spans), resolve_kind
        )

    def redacted(self, text: Column, mask: str) -> Column:
        """Replace each secret in ``text`` with ``mask``, merging overlapping spans."""

        def replace_spans(
            spans: Column, max_ends: Column, utf32_bytes: Column
        ) -> Column:
            def mask_span(span: Column, index: Column) -> Column:
                gap = _slice_utf32(utf32_bytes, max_ends[index], span["start"])
                return when(span["start"] >= max_ends[index], concat(gap, lit(mask)))

            tail = _slice_utf32(utf32_bytes, element_at(max_ends, -1), F.length(text))
            return concat(array_join(transform(spans, mask_span), ""), tail)

        def redact_text(spans: Column, max_ends: Column) -> Column:
            encoded = encode(make_valid_utf8(text), "UTF-32")
            masked = let(
                encoded, lambda utf32_bytes: replace_spans(spans, max_ends, utf32_bytes)
            )
            return when(size(spans) > 0, masked).otherwise(text)

        return _with_running_max_end(self.spans(text), redact_text)

    def _random_spans(self, text: Column, rule: EntropyRule) -> Column:
        def get_secret_length(candidate: Column) -> Column:
            is_allowed = lit(False)
            for pattern in self.allow_list:
                is_allowed = is_allowed | candidate.rlike(pattern)
            is_high_entropy = max_window_entropy(candidate, rule) >= rule.min_bits
            return when(~is_allowed & is_high_entropy, F.length(candidate))

        char_class = f"[{re.escape(rule.alphabet)}]"
        return _find_match_spans(
            text, f"(?<!{char_class}){char_class}{{{rule.window},}}", get_secret_length
        )


def max_window_entropy(candidate: Column, rule: EntropyRule) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``candidate``.

    The entropy of a window of ``w`` characters is ``log2(w) - sum(c * log2(c)) / w`` over their counts
    ``c``. Each step changes at most two counts, so the sum is updated incrementally.
    """
    window_size = rule.window
    terms = lit([count * math.log2(max(count, 1)) for count in range(window_size + 2)])

    def slide_window(symbols: Column, state: Column, index: Column) -> Column:
        # Symbol 0 is padding that fills the initial window.
        entering = symbols[index]
        leaving = coalesce(get(symbols, index - window_size), lit(0))
        counts = state["counts"]
        increase = terms[counts[entering] + 1] - terms[counts[entering]]
        decrease = terms[counts[leaving]] - terms[counts[leaving] - 1]
        total = state["total"] + when(
            entering != leaving, increase - decrease
        ).otherwise(0.0)
        updated_counts = transform(
            counts,
            lambda count, symbol: count
            + (symbol == entering).cast("int")
            - (symbol == leaving).cast("int"),
        )
        min_total = when(
            index >= window_size - 1, least(state["least"], total)
        ).otherwise(state["least"])
        return struct(
            updated_counts.alias("counts"),
            total.alias("total"),
            min_total.alias("least"),
        )

    def scan_windows(symbols: Column) -> Column:
        counts = lit([window_size] + [0] * len(rule.alphabet))
        return aggregate(
            sequence(lit(0), size(symbols) - 1),
            struct(
                counts.alias("counts"),
                terms[window_size].alias("total"),
                terms[window_size].alias("least"),
            ),
            lambda state, index: slide_window(symbols, state, index),
            lambda state: math.log2(window_size) - state["least"] / window_size,
        )

    alphabet = lit(rule.alphabet)
    return let(
        transform(split(candidate, ""), lambda char: instr(alphabet, char)),
        scan_windows,
    )


def _find_pattern_spans(
    text: Column, rule: SecretPattern, whole_matches: bool
) -> Column:
    def get_secret_length(match: Column) -> Column:
        length = F.length(
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return when(
            length >= rule.min_length, F.length(match) if whole_matches else length
        )

    return _find_match_spans(text, rule.pattern, get_secret_length)


def _find_match_spans(
    text: Column, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return the span of the last ``get_secret_length(match)`` characters of each match, skipping null lengths.

    Spark does not expose match offsets, so they are derived from a running sum of match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        return struct((end - get_secret_length(match)).alias("start"), end.alias("end"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(
            matches,
            running(segment_lengths, lambda acc, length: acc + length),
            build_span,
        )
        valid_spans = F.filter(spans, lambda span: span["start"].isNotNull())
        return when(size(matches) > 0, valid_spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _with_running_max_end(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Return ``body(spans, max_ends)``, where ``max_ends[i]`` is the maximum end of the spans before span ``i``."""

    def compute_max_ends(bound_spans: Column) -> Column:
        return array_prepend(running(bound_spans["end"], greatest), 0)

    return let(
        spans,
        lambda bound_spans: let(
            compute_max_ends(bound_spans), lambda ends: body(bound_spans, ends)
        ),
    )


def _slice_utf32(utf32_bytes: Column, start: Column, end: Column) -> Column:
    """Decode a slice of fixed-width UTF-32 text. Slicing a string would rescan it from the start every time."""
    byte_order_mark = lit("\ufeff".encode("utf-32-be"))
    return decode(
        concat(
            byte_order_mark, substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that ``SecretScanner.spans`` finds in its full text.

    Null or empty texts have no spans. Rows with null or duplicate ids are scanned normally. Empty
    input returns no rows. Other columns are ignored.
    """
    # Wrap the scan in a generator (explode) so Spark does not re-evaluate it for every downstream reference.
    return documents.select(
        "doc_id", explode(array(scanner.spans(text_or_empty("text")))).alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Mask the secrets in ``text``, preserving all rows and columns of ``documents``.

    If ``n_chars`` exists, it is recomputed for rows whose text changed. Null texts stay null.
    """
    redacted_column = unique_column_name(documents, "clean")
    text = col("text").cast("string")
    updates = {"text": col(redacted_column)}
    if "n_chars" in documents.columns:
        length = F.length(redacted_column).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = when(col(redacted_column) != text, length).otherwise(
            col("n_chars")
        )
    scanned = documents.withColumn(
        redacted_column, explode(array(scanner.redacted(text, mask)))
    )
    return scanned.withColumns(updates).drop(redacted_column)
