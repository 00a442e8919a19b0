"""Chat template compiler: parses source into a syntax tree, folds constants and generates Python closures.

A template is text with tags. It has exactly one top-level loop, and the text before and after the
loop opens and closes the conversation::

    {{ expression }}                                   prints a value
    {% for message in messages %} ... {% endfor %}     loops over the turns
    {% if e %} ... {% elif e %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}           marks the text the model is trained to generate
    {# comment #}

A ``-`` just inside a tag's delimiter strips the whitespace on that side. Expressions use Python
syntax, restricted to literals, lists of literals, the constants passed to the compiler, ``+`` for string
concatenation, ``-`` and ``%`` on numbers, comparisons, ``in``, ``and``, ``or``, ``not``, ``a if c else b``
and the `FUNCTIONS`. Inside the loop, the message also exposes ``role`` and ``text``, and ``loop``
exposes ``index``, ``index0``, ``first``, ``last`` and ``length``.

These restrictions are the entire sandbox: nothing is passed to ``eval``, Python object attributes are
inaccessible, and output size is linear in the sizes of the template and the conversation. All
non-constant output is escaped, so a message cannot inject the template's markers.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from typing import Any, NamedTuple

TAG_PATTERN = re.compile(r"\{([{%#])(-?)(.*?)(-?)([}%#])\}", re.DOTALL)
LOOP_PATTERN = re.compile(r"(\w+)\s+in\s+messages")
MESSAGE_FIELDS = ("role", "text")
LOOP_FIELDS = ("index", "index0", "first", "last", "length")

FUNCTIONS = {
    "capitalize": str.capitalize,
    "length": len,
    "lower": str.lower,
    "trim": str.strip,
    "upper": str.upper,
}
OPERATORS = {
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Sub: operator.sub,
    # Require an integer: on a string, % would apply formatting, which can produce unbounded output.
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class Constant:
    """A compile-time constant."""

    value: Any


@dataclass(frozen=True)
class Field:
    """A reference to a field of the current turn."""

    name: str


@dataclass(frozen=True)
class Call:
    """A call to a built-in operator or function."""

    function: Callable
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """A ternary expression: ``then if condition else otherwise``."""

    condition: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class ShortCircuit:
    """An ``or`` (``decisive=True``) or ``and``: ``first`` if its truthiness equals ``decisive``, else ``rest``."""

    decisive: bool
    first: Expression
    rest: Expression


@dataclass(frozen=True)
class Print:
    """A statement that writes a value. Literal text between tags is printed as a constant."""

    value: Expression


@dataclass(frozen=True)
class Branch:
    """An if/else statement."""

    condition: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class Generation:
    """A block whose output is recorded as a generation span."""

    body: Block


Expression = Constant | Field | Call | Conditional | ShortCircuit
Block = tuple[Print | Branch | Generation, ...]
Turn = Mapping[str, Any]


class SyntaxTree(NamedTuple):
    """A parsed template: the blocks before, inside and after the message loop."""

    opening: Block
    turn: Block
    closing: Block


class OutputBuffer:
    """Accumulates rendered text and its generation spans."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.parts.append(text)
        self.length += len(text)


Writer = Callable[[Turn, OutputBuffer], None]


def compile_template(
    source: str, constants: Mapping[str, Any], escape: Callable[[str], str]
) -> list[Writer]:
    """Compile a template into writers for the conversation's opening, a single turn and the closing."""
    return [
        _compile_block(fold_constants(block), escape)
        for block in parse(source, constants)
    ]


def parse(source: str, constants: Mapping[str, Any]) -> SyntaxTree:
    """Parse a template into a syntax tree with names resolved. Raises `TemplateError` if it is invalid."""
    tokens = _tokenize(source)

    def parse_block(loop_var: str | None, *end_keywords: str) -> tuple[Block, str, str]:
        """Parse up to one of ``end_keywords``, returning the statements and the end tag's keyword and content."""
        statements = []
        for keyword, content in tokens:
            if keyword in end_keywords:
                return tuple(statements), keyword, content
            if keyword == "<text>":
                statements.append(Print(Constant(content)))
            elif keyword == "<print>":
                statements.append(
                    Print(_parse_expression(content, constants, loop_var))
                )
            elif keyword == "if":
                statements.append(parse_branch(content, loop_var))
            elif keyword == "generation":
                statements.append(Generation(parse_block(loop_var, "endgeneration")[0]))
            else:
                break
        raise TemplateError(
            f"Expected {' or '.join(end_keywords)}, but found {keyword}."
        )

    def parse_branch(condition: str, loop_var: str | None) -> Branch:
        then, end_keyword, content = parse_block(loop_var, "elif", "else", "endif")
        otherwise = (
            (parse_branch(content, loop_var),)
            if end_keyword == "elif"
            else parse_block(loop_var, "endif")[0] if end_keyword == "else" else ()
        )
        return Branch(
            _parse_expression(condition, constants, loop_var), then, otherwise
        )

    opening, _, loop_header = parse_block(None, "for")
    loop_match = LOOP_PATTERN.fullmatch(loop_header)
    if not loop_match:
        raise TemplateError(f"A loop runs over messages, unlike {loop_header!r}.")
    return SyntaxTree(
        opening, parse_block(loop_match[1], "endfor")[0], parse_block(None, "<end>")[0]
    )


def fold_constants(block: Block) -> Block:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text literals."""
    folded: list = []
    for statement in (
        simplified for statement in block for simplified in _fold_statement(statement)
    ):
        match folded[-1:], statement:
            case _, Print(Constant("")):
                pass
            case [Print(Constant(previous_text))], Print(Constant(text)):
                folded[-1] = Print(Constant(previous_text + text))
            case _:
                folded.append(statement)
    return tuple(folded)


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield a ``(keyword, content)`` token for each text segment and non-comment tag."""
    position, trim_next = 0, False
    for tag in [*TAG_PATTERN.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if (
            re.search(r"\{[{%#]", text)
            or tag
            and tag[1] + tag[5] not in ("{}", "%%", "##")
        ):
            raise TemplateError(f"A tag after character {position} is not closed.")
        text = text.lstrip() if trim_next else text
        yield "<text>", text.rstrip() if tag and tag[2] else text
        if not tag:
            yield "<end>", ""
            return
        if tag[1] == "{":
            yield "<print>", tag[3]
        elif tag[1] == "%":
            keyword, content, *_ = *tag[3].strip().split(maxsplit=1), "", ""
            yield keyword, content
        position, trim_next = tag.end(), bool(tag[4])


def _concat(left: Any, right: Any) -> str:
    return f"{left}{right}"


def _parse_expression(
    source: str, constants: Mapping[str, Any], loop_var: str | None
) -> Expression:
    allowed_fields = {loop_var: MESSAGE_FIELDS, "loop": LOOP_FIELDS} if loop_var else {}

    def convert(node: ast.expr) -> Expression:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if isinstance(constants.get(name), str | int):
                return Constant(constants[name])
            case ast.Attribute(ast.Name(variable), name) if name in allowed_fields.get(
                variable, ()
            ):
                return Field(name)
            case ast.List(items) | ast.Tuple(items):
                return Call(lambda *values: values, tuple(map(convert, items)))
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return Call(FUNCTIONS[name], (convert(argument),))
            case ast.BinOp(left, ast.Add(), right):
                return Call(_concat, (convert(left), convert(right)))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in OPERATORS
            ):
                return Call(OPERATORS[type(op)], (convert(left), convert(right)))
            case ast.UnaryOp(op, operand) if type(op) in OPERATORS:
                return Call(OPERATORS[type(op)], (convert(operand),))
            case ast.IfExp(condition, then, otherwise):
                return Conditional(
                    convert(condition), convert(then), convert(otherwise)
                )
            case ast.BoolOp(op, [first, *others]):
                rest = ast.BoolOp(op, others) if others[1:] else others[0]
                return ShortCircuit(
                    isinstance(op, ast.Or), convert(first), convert(rest)
                )
        raise TemplateError(f"Templates cannot use {ast.unparse(node)!r} here.")

    try:
        return convert(ast.parse(f"({source.strip() or '?'})", mode="eval").body)
    except (SyntaxError, RecursionError) as error:
        raise TemplateError(f"{source.strip()!r} is no expression.") from error


def _fold_expression(expression: Expression) -> Expression:
    match expression:
        case Call(function, arguments):
            arguments = tuple(map(_fold_expression, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return _check_call_types(Call(function, arguments))
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(
                    f"A constant cannot be computed: {error}"
                ) from error
        case Conditional(condition, then, otherwise):
            condition = _fold_expression(condition)
            if isinstance(condition, Constant):
                return _fold_expression(then if condition.value else otherwise)
            return Conditional(
                condition, _fold_expression(then), _fold_expression(otherwise)
            )
        case ShortCircuit(short_circuit_on, first, rest):
            first = _fold_expression(first)
            if isinstance(first, Constant):
                return (
                    first
                    if bool(first.value) == short_circuit_on
                    else _fold_expression(rest)
                )
            return ShortCircuit(short_circuit_on, first, _fold_expression(rest))
    return expression


def _check_call_types(call: Call) -> Call:
    """Evaluate a call on a dummy turn, so that string/number type errors fail at compile time rather than mid-job."""
    try:
        with suppress(ZeroDivisionError):
            _compile_expression(call)(
                dict.fromkeys(MESSAGE_FIELDS, "text") | dict.fromkeys(LOOP_FIELDS, 1)
            )
    except TypeError as error:
        raise TemplateError(f"Texts and numbers are mixed up: {error}") from error
    return call


def _fold_statement(statement: Print | Branch | Generation) -> Block:
    match statement:
        case Generation(body):
            return (Generation(fold_constants(body)),)
        case Branch(condition, then, otherwise):
            condition = _fold_expression(condition)
            if isinstance(condition, Constant):
                return fold_constants(then if condition.value else otherwise)
            return (Branch(condition, fold_constants(then), fold_constants(otherwise)),)
    # Split concatenations and conditionals into statements so that their constant parts are printed unescaped.
    match _fold_expression(statement.value):
        case Constant(value):
            return (Print(Constant(str(value))),)
        case Call(function, operands) if function is _concat:
            return fold_constants(tuple(map(Print, operands)))
        case Conditional(condition, then, otherwise):
            return (
                Branch(
                    condition,
                    fold_constants((Print(then),)),
                    fold_constants((Print(otherwise),)),
                ),
            )
        case value:
            return (Print(value),)


def _compile_expression(expression: Expression) -> Callable[[Turn], Any]:
    match expression:
        case Constant(value):
            return lambda turn: value
        case Field(name):
            return operator.itemgetter(name)
        case Call(function, arguments):
            evaluators = [_compile_expression(argument) for argument in arguments]
            return lambda turn: function(*[evaluate(turn) for evaluate in evaluators])
        case Conditional():
            predicate, then, otherwise = map(
                _compile_expression,
                (expression.condition, expression.then, expression.otherwise),
            )
            return lambda turn: then(turn) if predicate(turn) else otherwise(turn)
        case ShortCircuit(short_circuit_on):
            first = _compile_expression(expression.first)
            rest = _compile_expression(expression.rest)
            return lambda turn: (
                value if bool(value := first(turn)) == short_circuit_on else rest(turn)
            )


def _compile_block(block: Block, escape: Callable[[str], str]) -> Writer:
    match block:
        case (Print(Constant(text)),):
            return lambda turn, output: output.write(text)
        case (Print(value),):
            evaluate = _compile_expression(value)
            return lambda turn, output: output.write(escape(str(evaluate(turn))))
        case (Branch(condition, then, otherwise),):
            predicate = _compile_expression(condition)
            write_then = _compile_block(then, escape)
            write_otherwise = _compile_block(otherwise, escape)
            return lambda turn, output: (
                write_then if predicate(turn) else write_otherwise
            )(turn, output)
        case (Generation(body),):
            write_body = _compile_block(body, escape)

            def write_generation(turn: Turn, output: OutputBuffer) -> None:
                start = output.length
                num_prior_spans = len(output.spans)
                write_body(turn, output)
                output.spans[num_prior_spans:] = [(start, output.length)]

            return write_generation
    writers = [_compile_block((statement,), escape) for statement in block]

    def write_all(turn: Turn, output: OutputBuffer) -> None:
        for write in writers:
            write(turn, output)

    return write_all
