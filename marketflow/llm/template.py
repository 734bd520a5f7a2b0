"""Compile a chat template into Python closures.

The syntax tree is constant-folded first: special tokens and options are known at compile time, so
operations on them are evaluated, dead branches are eliminated and adjacent text literals are merged.
Each remaining node is then compiled to a closure. No source code is generated or evaluated.

A template has exactly one loop over ``messages``, at its top level, and variables ``set`` inside it
are scoped to one message. Each turn can therefore be rendered independently, which lets Spark
distribute a very long conversation across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from marketflow.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Conditional,
    Constant,
    MessageLoop,
    Expression,
    Generation,
    If,
    Name,
    Statement,
    TemplateError,
    Write,
    as_text,
    parse,
)

FILTERS = {
    "trim": lambda value: as_text(value).strip(),
    "lower": lambda value: as_text(value).lower(),
    "upper": lambda value: as_text(value).upper(),
    "capitalize": lambda value: as_text(value).capitalize(),
    "length": len,
}
# Maximum number of operands a variable may expand to. Without a limit, repeated doubling exhausts memory.
MAX_OPERANDS = 1_000

Scope = dict[str, object]


@dataclass
class RenderResult:
    """Rendered text and the spans of its ``generation`` blocks, as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    @property
    def text(self) -> str:
        return "".join(self.pieces)


RenderStep = Callable[[Scope, RenderResult], None]


@dataclass(frozen=True)
class CompiledTemplate:
    """Closures that render a template's prefix, per-message body and suffix."""

    head: RenderStep
    turn: RenderStep
    tail: RenderStep
    message_name: str
    constants: Mapping[str, object]

    def render(
        self, messages: Sequence[dict], offset: int = 0, total: int | None = None
    ) -> RenderResult:
        """Render ``messages`` as the slice starting at ``offset`` in a conversation of ``total`` messages.

        Defaults to the full conversation. Concatenating the output of consecutive slices gives the full text.
        """
        total = offset + len(messages) if total is None else total
        scope = dict(self.constants)
        output = RenderResult()
        self.head(scope, RenderResult() if offset else output)
        for index, message in enumerate(messages, offset + 1):
            loop = dict(
                index=index,
                index0=index - 1,
                first=index == 1,
                last=index == total,
                length=total,
            )
            self.turn({**scope, self.message_name: message, "loop": loop}, output)
        if offset + len(messages) == total:
            self.tail(scope, output)
        return output


def compile_template(
    source: str,
    constants: Mapping[str, object] | None = None,
    filters: Mapping[str, Callable] | None = None,
) -> CompiledTemplate:
    """Parse, validate, constant-fold and compile a template.

    Invalid templates raise ``TemplateError`` before any job runs.
    """
    constants = dict(constants or {})
    try:
        tree = parse(source, {**FILTERS, **(filters or {})})
        _check_operand_count(tree, {})
        tree = fold(tree, {name: Constant(value) for name, value in constants.items()})
    except (ArithmeticError, RecursionError, SyntaxError, TypeError) as error:
        raise TemplateError(str(error)) from error
    for index, node in enumerate(tree):
        if isinstance(node, MessageLoop):
            head, turn, tail = map(
                _compile_block, (tree[:index], node.body, tree[index + 1 :])
            )
            return CompiledTemplate(head, turn, tail, node.name, constants)
    raise TemplateError("the template has no loop over messages at its top level")


def _check_operand_count(node: object, operand_counts: dict[str, int]) -> int:
    """Count the operands of ``node``, updating per-variable ``operand_counts`` and enforcing ``MAX_OPERANDS``."""
    match node:
        case Constant():
            return 1
        case Name(name):
            return operand_counts.get(name, 1)
        case Assign(name, value):
            operand_counts[name] = max(
                operand_counts.get(name, 1), _check_operand_count(value, operand_counts)
            )
            if operand_counts[name] > MAX_OPERANDS:
                raise TemplateError(
                    f"{name} is built from more than {MAX_OPERANDS} values"
                )
        case tuple():
            return sum(_check_operand_count(child, operand_counts) for child in node)
        case Apply() | Conditional() | If() | MessageLoop() | Generation():
            return _check_operand_count(tuple(vars(node).values()), operand_counts)
    return 0


def fold(block: Block, bindings: dict[str, Expression]) -> Block:
    """Constant-fold ``block``.

    ``bindings`` maps each defined name to its constant, or to itself if not constant, and is updated in place.
    """
    folded: list[Statement] = []
    for statement in block:
        for simplified in _fold_statement(statement, bindings):
            match folded[-1:], simplified:
                case _, Write(Constant("" | None)):
                    pass
                case [Write(Constant(first))], Write(Constant(second)):
                    folded[-1] = Write(Constant(as_text(first) + as_text(second)))
                case _:
                    folded.append(simplified)
    return tuple(folded)


def _fold_statement(
    statement: Statement, bindings: dict[str, Expression]
) -> Iterator[Statement]:
    match statement:
        case Write(value):
            yield Write(_fold_expression(value, bindings))
        case Assign(name, value):
            value = _fold_expression(value, bindings)
            bindings[name] = value if isinstance(value, Constant) else Name(name)
            yield Assign(name, value)
        case Generation(body):
            yield Generation(fold(body, bindings))
        case MessageLoop(name, body):
            yield MessageLoop(
                name, fold(body, {**bindings, name: Name(name), "loop": Name("loop")})
            )
        case If(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                yield from fold(then if test.value else otherwise, bindings)
                return
            then_bindings = dict(bindings)
            else_bindings = dict(bindings)
            yield If(test, fold(then, then_bindings), fold(otherwise, else_bindings))
            for name in then_bindings | else_bindings:
                if then_bindings.get(name) is not else_bindings.get(name):
                    bindings[name] = Name(name)


def _fold_expression(
    node: Expression | None, bindings: Mapping[str, Expression]
) -> Expression | None:
    match node:
        case Name(name):
            if name not in bindings:
                raise TemplateError(f"unknown name {name}")
            return bindings[name]
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, bindings) for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(function(*(argument.value for argument in arguments)))
            return Apply(function, arguments)
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return (
                    _fold_expression(then if test.value else otherwise, bindings)
                    or test
                )
            return Conditional(
                test,
                _fold_expression(then, bindings),
                _fold_expression(otherwise, bindings),
            )
    return node


def _compile_block(block: Block, generating: bool = False) -> RenderStep:
    steps = [_compile_statement(statement, generating) for statement in block]

    def run_steps(scope: Scope, output: RenderResult) -> None:
        for step in steps:
            step(scope, output)

    return steps[0] if len(steps) == 1 else run_steps


def _compile_statement(statement: Statement, generating: bool) -> RenderStep:
    match statement:
        case Write(value):
            return _make_write_step(_compile_expression(value))
        case Assign(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, output: scope.update({name: evaluate(scope)})
        case If(test, then, otherwise):
            condition = _compile_expression(test)
            on_true = _compile_block(then, generating)
            on_false = _compile_block(otherwise, generating)
            return lambda scope, output: (on_true if condition(scope) else on_false)(
                scope, output
            )
        case Generation(body):
            if generating:
                raise TemplateError("generation blocks cannot be nested")
            return _make_generation_step(_compile_block(body, True))
    raise TemplateError(
        "the loop over messages must be the only one, and at the top level"
    )


def _make_write_step(evaluate: Callable[[Scope], object]) -> RenderStep:
    def write(scope: Scope, output: RenderResult) -> None:
        text = as_text(evaluate(scope))
        output.pieces.append(text)
        output.length += len(text)

    return write


def _make_generation_step(body: RenderStep) -> RenderStep:
    def render_and_record_span(scope: Scope, output: RenderResult) -> None:
        start = output.length
        body(scope, output)
        output.spans.append((start, output.length))

    return render_and_record_span


def _compile_expression(node: Expression | None) -> Callable[[Scope], object] | None:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Apply(function, arguments):
            evaluators = [_compile_expression(argument) for argument in arguments]
            return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])
        case Conditional(test, then, otherwise):
            condition = _compile_expression(test)
            on_true = _compile_expression(then)
            on_false = _compile_expression(otherwise)

            def evaluate_conditional(scope: Scope) -> object:
                condition_value = condition(scope)
                branch = on_true if condition_value else on_false
                return branch(scope) if branch else condition_value

            return evaluate_conditional
    return None
