"""Lexer and parser for chat templates, which use a small, sandboxed subset of Jinja syntax.

``{{ expression }}`` renders a value and ``{# ... #}`` is a comment. Supported statements are ``if`` with
``elif`` and ``else``, ``set``, ``for message in messages`` and ``generation``, which marks the text that
a model is trained on. A ``-`` just inside a tag strips the adjacent whitespace.

Expressions support strings, integers, lists, ``true``, ``false``, ``none``, names, ``a.b``, ``a[b]``,
``a | filter``, ``%``, ``+``, ``-``, ``~``, comparisons, ``in``, ``not``, ``and``, ``or`` and
``a if b else c``. Function calls are not supported, and lookups access only items, never Python attributes.
"""

from __future__ import annotations

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template has invalid syntax or violates the sandbox rules."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator, filter or lookup. All are pure functions, which allows constant folding."""

    function: Callable
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression. ``and`` and ``or`` omit one branch, which evaluates to the value of ``test``."""

    test: Expression
    then: Expression | None
    otherwise: Expression | None


@dataclass(frozen=True)
class Write:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class MessageLoop:
    name: str
    body: Block


@dataclass(frozen=True)
class Generation:
    body: Block


Expression = Constant | Name | Apply | Conditional
Statement = Write | Assign | If | MessageLoop | Generation
Block = tuple[Statement, ...]


def as_text(value: object) -> str:
    """Render a value as a string. ``none`` renders as the empty string."""
    return "" if value is None else str(value)


def _look_up(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key) if isinstance(key, str) else None
    if isinstance(container, (str, list)) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    return None


_LITERALS = {"true": True, "false": False, "none": None}
_KEYWORDS = {"and", "or", "not", "in", "if", "else", *_LITERALS}
# Binary operators, from lowest to highest precedence.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, container: item in container,
        "not in": lambda item, container: item not in container,
    },
    {"+": operator.add, "-": operator.sub},
    {"~": lambda left, right: as_text(left) + as_text(right)},
    {"%": lambda number, divisor: operator.index(number) % divisor},
)
_TAG_START = re.compile(r"\{([{%#])(-?)")
_COMMENT_END = re.compile(r"-#\}\s*|#\}")
_TOKEN = re.compile(
    r"""\s*(?:
        -(?P<stripping_end>[%}]\})\s* | (?P<end>[%}]\})
      | (?P<literal>"(?:[^"\\\n]|\\.)*" | '(?:[^'\\\n]|\\.)*' | 0 | [1-9][0-9]{0,17})
      | (?P<sign>not\ in\b | [=!<>]= | [-+~%<>=|.,()\[\]])
      | (?P<word>[A-Za-z]\w*)
    )""",
    re.VERBOSE,
)


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Tokenize ``source`` into ``(kind, text)`` pairs."""
    pos = 0
    while tag := _TAG_START.search(source, pos):
        yield "text", (
            source[pos : tag.start()].rstrip() if tag[2] else source[pos : tag.start()]
        )
        if tag[1] == "#":
            token = _COMMENT_END.search(source, tag.end())
        else:
            yield "sign", "{" + tag[1]
            token = tag
            while token := _TOKEN.match(source, token.end()):
                yield token.lastgroup, token[token.lastgroup]
                if token.lastgroup.endswith("end"):
                    break
        if not token:
            raise TemplateError(
                f"cannot read the tag at {source[tag.start() : tag.start() + 40]!r}"
            )
        pos = token.end()
    yield "text", source[pos:]
    yield "sign", "the end"


def parse(source: str, filters: Mapping[str, Callable]) -> Block:
    """Parse a template into a syntax tree, allowing only the given ``filters``."""
    return _Parser(source, filters).block("the end")[0]


class _Parser:
    """Recursive descent parser with one method per precedence level."""

    def __init__(self, source: str, filters: Mapping[str, Callable]) -> None:
        self._tokens = deque(_tokens(source))
        self._filters = filters

    def block(self, *terminators: str) -> tuple[Block, str]:
        """Parse statements up to one of ``terminators`` and return them with the matched terminator."""
        statements = []
        while True:
            if self._tokens[0][0] == "text":
                statements.append(Write(Constant(self._tokens.popleft()[1])))
            elif self._accept("{{"):
                statements.append(Write(self._expression_before("}}")))
            elif "the end" in terminators and self._accept("the end"):
                return tuple(statements), "the end"
            else:
                self._expect("{%")
                keyword = self._expect(*terminators, "if", "for", "set", "generation")
                if keyword in terminators:
                    return tuple(statements), keyword
                statements.append(self._statement(keyword))

    def _statement(self, keyword: str) -> Statement:
        if keyword == "set":
            return Assign(self._name_before("="), self._expression_before("%}"))
        if keyword == "for":
            name = self._name_before("in")
            self._expect("messages")
            return MessageLoop(name, self._body("endfor"))
        if keyword == "generation":
            return Generation(self._body("endgeneration"))
        test = self._expression_before("%}")
        then, terminator = self.block("elif", "else", "endif")
        if terminator == "endif":
            self._expect("%}")
            return If(test, then, ())
        return If(
            test,
            then,
            (self._statement("if"),) if terminator == "elif" else self._body("endif"),
        )

    def _body(self, terminator: str) -> Block:
        self._expect("%}")
        body, _ = self.block(terminator)
        self._expect("%}")
        return body

    def _expression(self) -> Expression:
        value = self._either()
        if not self._accept("if"):
            return value
        return Conditional(
            self._either(),
            value,
            self._expression() if self._accept("else") else Constant(None),
        )

    def _either(self) -> Expression:
        value = self._both()
        return Conditional(value, None, self._either()) if self._accept("or") else value

    def _both(self) -> Expression:
        value = self._negation()
        return Conditional(value, self._both(), None) if self._accept("and") else value

    def _negation(self) -> Expression:
        return (
            Apply(operator.not_, (self._negation(),))
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> Expression:
        if precedence == len(_OPERATORS):
            return self._suffixed(self._atom())
        value = self._binary(precedence + 1)
        while op := self._accept(*_OPERATORS[precedence]):
            value = Apply(
                _OPERATORS[precedence][op], (value, self._binary(precedence + 1))
            )
        return value

    def _suffixed(self, value: Expression) -> Expression:
        while op := self._accept(".", "[", "|"):
            if op == "|":
                value = Apply(self._filters[self._expect(*self._filters)], (value,))
            else:
                key = (
                    Constant(self._name())
                    if op == "."
                    else self._expression_before("]")
                )
                value = Apply(_look_up, (value, key))
        return value

    def _atom(self) -> Expression:
        if self._tokens[0][0] == "literal":
            return Constant(ast.literal_eval(self._tokens.popleft()[1]))
        if keyword := self._accept(*_LITERALS):
            return Constant(_LITERALS[keyword])
        if self._accept("-"):
            return Apply(operator.neg, (self._suffixed(self._atom()),))
        if self._accept("("):
            return self._expression_before(")")
        if not self._accept("["):
            return Name(self._name())
        items = []
        while not self._accept("]"):
            if items:
                self._expect(",")
            items.append(self._expression())
        return Apply(lambda *values: list(values), tuple(items))

    def _name(self) -> str:
        kind, text = self._tokens.popleft()
        if kind != "word" or text in _KEYWORDS:
            raise TemplateError(f"expected a name but found {text!r}")
        return text

    def _name_before(self, delimiter: str) -> str:
        name = self._name()
        self._expect(delimiter)
        return name

    def _expression_before(self, delimiter: str) -> Expression:
        value = self._expression()
        self._expect(delimiter)
        return value

    def _accept(self, *expected: str) -> str | None:
        kind, text = self._tokens[0]
        return (
            self._tokens.popleft()[1] if kind != "text" and text in expected else None
        )

    def _expect(self, *expected: str) -> str:
        if matched := self._accept(*expected):
            return matched
        raise TemplateError(
            f"expected {' or '.join(expected)} but found {self._tokens[0][1]!r}"
        )
