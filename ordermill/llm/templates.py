"""Chat template compiler: parses source into an AST, folds constants and compiles it to closures.

The language is the subset of Jinja that chat formats need. A template has one loop over `messages`,
with text before and after it:

    {{ expression }}                            writes a value
    {% for message in messages %} ... {% endfor %}
    {% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}    marks text the model is trained to generate
    {# comment #}                               a `-` inside any delimiter strips adjacent whitespace

Expressions support quoted strings, integers, `true`, `false`, named constants, `message.role`,
`message.content`, `loop.index`, `loop.index0`, `loop.length`, `loop.first`, `loop.last`, the
filters `trim`, `lower`, `upper` and `length`, and `~ + % == != < <= > >= in not and or`.

Templates are sandboxed by construction. Every name is resolved against these allowlists at compile
time, values are limited to strings, integers and booleans, and there is no syntax for function
calls, indexing or repetition.
"""

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

Value = str | int | bool


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class Turn(NamedTuple):
    """A message and its zero-based index (`place`) in a conversation of `total` messages."""

    role: str
    content: str
    place: int
    total: int


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point spans written by generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Renderer = Callable[[Turn | None, RenderBuffer], None]


class Constant(NamedTuple):
    value: Value


class Field(NamedTuple):
    name: str


class Operation(NamedTuple):
    name: str
    operands: tuple


class Write(NamedTuple):
    value: Constant | Field | Operation


class Branch(NamedTuple):
    condition: Constant | Field | Operation
    then: list
    otherwise: list


class Generation(NamedTuple):
    body: list


class Program(NamedTuple):
    """The sections of a template before, inside and after the message loop."""

    opening: list | Renderer
    turn: list | Renderer
    closing: list | Renderer


_FIELDS: dict[str, Callable[[Turn], Value]] = {
    "message.role": lambda turn: turn.role,
    "message.content": lambda turn: turn.content,
    "loop.index": lambda turn: turn.place + 1,
    "loop.index0": lambda turn: turn.place,
    "loop.length": lambda turn: turn.total,
    "loop.first": lambda turn: turn.place == 0,
    "loop.last": lambda turn: turn.place == turn.total - 1,
}
_FILTERS: dict[str, Callable[..., Value]] = {
    "trim": lambda value: str(value).strip(),
    "lower": lambda value: str(value).lower(),
    "upper": lambda value: str(value).upper(),
    "length": lambda value: len(str(value)),
}
_OPERATIONS: dict[str, Callable[..., Value]] = {
    "or": lambda left, right: left or right,
    "and": lambda left, right: left and right,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda left, right: str(left) in str(right),
    "+": operator.add,
    "~": lambda left, right: f"{left}{right}",
    # Require an integer so that templates cannot use Python's % string formatting.
    "%": lambda left, right: operator.index(left) % right,
    **_FILTERS,
}
# Ordered from lowest to highest precedence.
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+",),
    ("~",),
    ("%",),
)
_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_PATTERN = re.compile(
    rf"""\{{\{{(?:{_STRING_PATTERN}|[^'"])*?\}}\}}|\{{%(?:{_STRING_PATTERN}|[^'"])*?%\}}|\{{\#.*?\#\}}""",
    re.S,
)
_TOKEN_PATTERN = re.compile(
    rf"{_STRING_PATTERN}|\d+|[A-Za-z_][\w.]*|[=!<>]=|\S", re.S | re.A
)


def compile_template(source: str, constants: Mapping[str, Value]) -> Program:
    """Compile a template into three closures that append to a `RenderBuffer`.

    Only the second one, the loop body, requires a `Turn`.
    """
    return Program(*map(_compile_block, parse_template(source, constants)))


def parse_template(source: str, constants: Mapping[str, Value]) -> Program:
    """Parse a template into statements and apply constant folding."""
    if not all(isinstance(value, Value) for value in constants.values()):
        raise TemplateError("constants must be strings, integers or booleans")
    parser = _Parser(source, {"true": True, "false": False, **constants})
    try:
        return Program(*map(_fold_block, parser.program()))
    except (TypeError, ZeroDivisionError, SyntaxError, RecursionError) as error:
        raise TemplateError(f"the template cannot be worked out: {error}") from error


def _pieces(source: str) -> Iterator[tuple[str, str | list[str]]]:
    """Yield `("text", text)` for literal text and `(keyword, remaining tokens)` for each tag."""
    tags = ["", *_TAG_PATTERN.findall(source), ""]
    for previous_tag, text, tag in zip(tags, _TAG_PATTERN.split(source), tags[1:]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield "text", text.rstrip() if tag[2:3] == "-" else text
        tokens = _TOKEN_PATTERN.findall(tag[2:-2].strip("-"))
        if tag.startswith("{{"):
            yield "value", tokens
        elif tag.startswith("{%"):
            yield f"%{''.join(tokens[:1])}", tokens[1:]
    yield "end", []


class _Parser:
    def __init__(self, source: str, constants: Mapping[str, Value]):
        self._pieces = _pieces(source)
        self._tokens: deque[str] = deque()
        self._names: dict = {name: Constant(value) for name, value in constants.items()}

    def program(self) -> Program:
        opening, _ = self._block("%for")
        loop_var, outer_scope = self._take(), self._names
        self._take("in")
        self._take("messages")
        loop_scope = {
            name.replace("message", loop_var): Field(name) for name in _FIELDS
        }
        self._names = outer_scope | loop_scope
        loop_body, _ = self._block("%endfor")
        self._names = outer_scope
        return Program(opening, loop_body, self._block("end")[0])

    def _block(self, *end_tags: str, marked: bool = False) -> tuple[list, str]:
        """Parse up to one of `end_tags` and return the statements and the matched tag.

        That tag's tokens are left unconsumed. `marked` is true inside a generation block.
        """
        body = []
        while True:
            if self._tokens:
                raise TemplateError(f"unexpected {self._tokens[0]!r}")
            kind, content = next(self._pieces)
            if kind == "text":
                body.append(Write(Constant(content)))
                continue
            self._tokens = deque(content)
            if kind in end_tags:
                return body, kind
            if kind == "value":
                body.append(Write(self._expression()))
            elif kind == "%if":
                body.append(self._branch(marked))
            elif kind == "%generation" and not marked:
                body.append(Generation(self._block("%endgeneration", marked=True)[0]))
            else:
                raise TemplateError(f"found {kind!r} where one of {end_tags} was due")

    def _branch(self, marked: bool) -> Branch:
        condition = self._expression()
        then_body, end_tag = self._block("%elif", "%else", "%endif", marked=marked)
        if end_tag == "%elif":
            return Branch(condition, then_body, [self._branch(marked)])
        else_body = (
            self._block("%endif", marked=marked)[0] if end_tag == "%else" else []
        )
        return Branch(condition, then_body, else_body)

    def _expression(self, level: int = 0):
        if level == len(_PRECEDENCE):
            return self._filtered()
        if _PRECEDENCE[level] == ("not",):
            if self._next_is("not"):
                return Operation(self._take(), (self._expression(level),))
            return self._expression(level + 1)
        left = self._expression(level + 1)
        while self._next_is(*_PRECEDENCE[level]):
            left = Operation(self._take(), (left, self._expression(level + 1)))
        return left

    def _filtered(self):
        value = self._atom()
        while self._next_is("|"):
            self._take()
            value = Operation(self._take(*_FILTERS), (value,))
        return value

    def _atom(self):
        token = self._take()
        if token == "(":
            inner = self._expression()
            self._take(")")
            return inner
        if re.fullmatch(rf"{_STRING_PATTERN}|[0-9]+", token, re.S):
            return Constant(ast.literal_eval(token.replace("\n", r"\n")))
        if token not in self._names:
            raise TemplateError(f"{token!r} is not known here")
        return self._names[token]

    def _next_is(self, *expected: str) -> bool:
        return bool(self._tokens) and self._tokens[0] in expected

    def _take(self, *expected: str) -> str:
        if not self._tokens or (expected and not self._next_is(*expected)):
            raise TemplateError(f"expected {' or '.join(expected) or 'more'} in a tag")
        return self._tokens.popleft()


def _fold_expression(expression):
    if not isinstance(expression, Operation):
        return expression
    name = expression.name
    operands = tuple(map(_fold_expression, expression.operands))
    if all(isinstance(operand, Constant) for operand in operands):
        return Constant(_OPERATIONS[name](*(operand.value for operand in operands)))
    if name in ("and", "or") and isinstance(operands[0], Constant):
        return (
            operands[1] if bool(operands[0].value) == (name == "and") else operands[0]
        )
    return Operation(name, operands)


def _fold_block(block: list) -> list:
    """Constant-fold each statement and merge adjacent constant writes."""
    folded: list = []
    for statement in (
        simplified for original in block for simplified in _fold_statement(original)
    ):
        match folded[-1:], statement:
            case _, Write(Constant("")):
                pass
            case [Write(Constant(previous_text))], Write(Constant(text)):
                folded[-1] = Write(Constant(f"{previous_text}{text}"))
            case _:
                folded.append(statement)
    return folded


def _fold_statement(statement) -> list:
    if isinstance(statement, Generation):
        return [Generation(_fold_block(statement.body))]
    if isinstance(statement, Branch):
        condition = _fold_expression(statement.condition)
        if isinstance(condition, Constant):
            return _fold_block(
                statement.then if condition.value else statement.otherwise
            )
        return [
            Branch(
                condition, _fold_block(statement.then), _fold_block(statement.otherwise)
            )
        ]
    value = _fold_expression(statement.value)
    if isinstance(value, Operation) and value.name == "~":
        return _fold_block([Write(operand) for operand in value.operands])
    return [Write(value)]


def _compile_expression(expression) -> Callable[[Turn | None], Value]:
    if isinstance(expression, Constant):
        return lambda turn: expression.value
    if isinstance(expression, Field):
        return _FIELDS[expression.name]
    func = _OPERATIONS[expression.name]
    left, *rest = map(_compile_expression, expression.operands)
    if not rest:
        return lambda turn: func(left(turn))
    right = rest[0]
    if expression.name == "and":
        return lambda turn: left(turn) and right(turn)
    if expression.name == "or":
        return lambda turn: left(turn) or right(turn)
    return lambda turn: func(left(turn), right(turn))


def _compile_block(block: list) -> Renderer:
    renderers = [_compile_statement(statement) for statement in block]

    def render(turn: Turn | None, out: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(turn, out)

    return renderers[0] if len(renderers) == 1 else render


def _compile_statement(statement) -> Renderer:
    if isinstance(statement, Write):
        evaluate = _compile_expression(statement.value)
        return lambda turn, out: out.write(str(evaluate(turn)))
    if isinstance(statement, Branch):
        predicate = _compile_expression(statement.condition)
        render_then = _compile_block(statement.then)
        render_else = _compile_block(statement.otherwise)
        return lambda turn, out: (render_then if predicate(turn) else render_else)(
            turn, out
        )
    render_body = _compile_block(statement.body)

    def render_generation(turn: Turn | None, out: RenderBuffer) -> None:
        start = out.length
        render_body(turn, out)
        out.spans.append((start, out.length))

    return render_generation
