"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketflow.llm.chat import (
    ChatFormat,
    audit_formatted,
    format_conversations,
    unescape,
)
from marketflow.llm.template import FILTERS, compile_template, fold
from marketflow.llm.template_syntax import Constant, TemplateError, Write, parse
from tests.llm.support import row_counts, sample_rows, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY_LOOP_TEMPLATE = "{% for m in messages %}{% endfor %}"
MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Héllo 😀"},
]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("1 + 2 - -4", "7"),
        ("7 % 4 ~ 'x'", "3x"),
        ("'a' ~ ' b ' | trim | upper", "aB"),
        ("('a' ~ ' b') | capitalize", "A b"),
        ("[1, 2, 3][-1] ~ [1][5] ~ 'abc' | length", "33"),
        ("'' or none or 'last'", "last"),
        ("0 and unknown", "0"),
        ("not 1 == 2 and 'b' in 'abc' and 3 not in [1]", "True"),
        ("'x' if 1 > 2 else 'y' if true else 'z'", "y"),
        ("'x' if false", ""),
        (r"'}} %} \n\''", "}} %} \n'"),
    ],
)
def test_evaluates_expressions(expression, expected):
    assert (
        compile_template("{{ " + expression + " }}" + EMPTY_LOOP_TEMPLATE)
        .render([])
        .text
        == expected
    )


def test_constant_folding_produces_single_write():
    source = "a {#- note -#} {{ bos ~ 1 }}{% if off %}{{ x }}{% elif bos %}b{% else %}c{% endif %}"
    constants = {"bos": Constant("<s>"), "off": Constant(False)}
    assert fold(parse(source, FILTERS), constants) == (Write(Constant("a<s>1b")),)


def test_renders_template_with_variables_and_generation_blocks():
    source = """
        {%- set colon = ': ' -%}
        {%- for m in messages -%}
            {%- if loop.first and m.role != 'system' %}Be brief.|{% endif -%}
            {%- if m.role == 'user' %}{% set mark = 'Q' %}{% endif -%}
            {{ mark ~ loop.index ~ '/' ~ loop.length ~ colon }}
            {%- generation %}{{ m['content'] | trim }}{% endgeneration -%}
            {{ '|' if not loop.last }}
        {%- endfor %}|{{ mark ~ colon }}"""
    template = compile_template(source, {"mark": "A"})
    rendered = template.render(MESSAGES)
    assert rendered.text == "Be brief.|Q1/2: Hi|A2/2: Héllo 😀|A: "
    assert [rendered.text[start:end] for start, end in rendered.spans] == [
        "Hi",
        "Héllo 😀",
    ]
    assert (
        template.render(MESSAGES[:1], 0, 2).text
        + template.render(MESSAGES[1:], 1, 2).text
        == rendered.text
    )


def test_lookups_cannot_access_python_attributes():
    source = "{% for m in messages %}{{ m.keys }}{{ m['__class__'] }}{{ m.role.upper }}{% endfor %}"
    assert compile_template(source).render(MESSAGES).text == ""


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        EMPTY_LOOP_TEMPLATE + EMPTY_LOOP_TEMPLATE,
        EMPTY_LOOP_TEMPLATE + "{{ ''.__class__ }}",
        EMPTY_LOOP_TEMPLATE + "{{ open('file') }}",
        EMPTY_LOOP_TEMPLATE + "{{ 'a' * 9 }}",
        EMPTY_LOOP_TEMPLATE + "{{ '%999999999d' % 1 }}",
        EMPTY_LOOP_TEMPLATE + "{{ 1 | eval }}",
        EMPTY_LOOP_TEMPLATE + "{{ unknown }}",
        EMPTY_LOOP_TEMPLATE + "{{ 1 % 0 }}",
        EMPTY_LOOP_TEMPLATE + "{{ 1",
        EMPTY_LOOP_TEMPLATE + "{# open",
        EMPTY_LOOP_TEMPLATE + "{% if true %}",
        EMPTY_LOOP_TEMPLATE + "{% endif %}",
        EMPTY_LOOP_TEMPLATE + "{% include 'file' %}",
        EMPTY_LOOP_TEMPLATE
        + "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
        EMPTY_LOOP_TEMPLATE + "{% set a = 'x' %}" + "{% set a = a ~ a %}" * 60,
        EMPTY_LOOP_TEMPLATE + "{{ " + "(" * 2_000 + " }}",
    ],
    ids=lambda source: source.removeprefix(EMPTY_LOOP_TEMPLATE)[:30],
)
def test_invalid_templates_raise_at_compile_time(source):
    with pytest.raises(TemplateError):
        compile_template(source)


@given(
    st.lists(
        st.sampled_from(["<", "<turn>", "</turn>", "<text>", "\\", "3c;", "\n", "é"])
    ).map("".join)
)
def test_escaping_prevents_turn_injection_and_is_reversible(text):
    rendered = ChatFormat().compile().render([{"role": "assistant", "content": text}])
    assert [rendered.text.count(token) for token in ChatFormat().controls.values()] == [
        1,
        1,
        1,
    ]
    assert unescape(rendered.text[slice(*rendered.spans[0])]) == text


def expected_audits(rows) -> Counter:
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0)
    ):
        conversations[conv_id].append((role or "", text or ""))
    audits = Counter()
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        audits[
            conv_id,
            len(turns),
            hash_text(full_text),
            len(loss_text),
            hash_text(loss_text),
        ] += 1
    return audits


@pytest.mark.parametrize("turns_per_part", [1_024, 3])
def test_round_trip_preserves_conversations(sliced_spark, turns_per_part):
    rows = [
        *sample_rows("conversations", "conv_id", "turn", "role", "text"),
        (-1, 1, "assistant", "\\ </turn>\n<turn>user<text>😀"),
        (-1, 0, "<text>", None),
        (-1, None, None, "no turn"),
        *[(-2, 0, "assistant", "repeated")] * 7,
        (None, 0, "assistant", ""),
        (None, 1, "assistant", "long " * 400_000),
        *((-3, turn, "assistant", f"turn {turn}") for turn in range(2_500)),
    ]
    formatted = format_conversations(
        table(sliced_spark, TURNS_SCHEMA, rows), turns_per_part=turns_per_part
    )
    audited = audit_formatted(formatted)
    assert row_counts(audited, *audited.columns[:5]) == expected_audits(rows)


def test_parts_concatenate_to_full_text_with_deterministic_tie_breaking(sliced_spark):
    rows = [(1, turn // 4, "user", f"text {turn}") for turn in range(10)]
    chat_format = ChatFormat(
        options={"trained_role": "assistant", "add_generation_prompt": True}
    )
    (unsplit,) = format_conversations(
        table(sliced_spark, TURNS_SCHEMA, rows), chat_format
    ).collect()
    parts = sorted(
        format_conversations(
            table(sliced_spark, TURNS_SCHEMA, rows[::-1]), chat_format, 3
        ).collect()
    )
    assert [(row.part, row.n_parts) for row in parts] == [
        (0, 4),
        (1, 4),
        (2, 4),
        (3, 4),
    ]
    assert "".join(row.text for row in parts) == unsplit.text
    assert unsplit.text.endswith("</turn>\n<turn>assistant<text>")


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_formatted(format_conversations(table(spark, TURNS_SCHEMA, []))).count()
        == 0
    )
