"""Formatting conversations for training with a small template language.

A template is compiled once: parsed into a syntax tree, constants folded, and
turned into Python closures that yield pieces of text as turns arrive.  Text
between ``{% generation %}`` and ``{% endgeneration %}`` is what a model learns
to produce (the loss mask).  The language can only read the values it is given:
it has names, fields, strings, ``+``, comparisons, ``and``/``or``/``not``,
filters, ``for`` and ``if``; no calls, no attributes of Python objects.

Turns stream through in order, so a conversation of any length takes little
memory.  Control strings inside texts are escaped and can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.sources import read_table

CHAT_TEMPLATE = (
    "{% for message in messages %}"
    "{{ '<|im_start|>' + message.role | escape_line + '\n' }}"
    "{% if message.role == 'assistant' %}"
    "{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}"
    "{{ '<|im_end|>' + '\n' }}"
    "{% endfor %}")

Piece = tuple[str, bool]  # text, and whether it is under the loss mask


def escape(text: str) -> str:
    r"""Break control strings: ``<|`` becomes ``<\|`` and ``\`` is doubled."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_line(text: str) -> str:
    """As ``escape``, and line ends are written as backslash and n."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "escape_line": escape_line, "trim": str.strip, "lower": str.lower, "upper": str.upper}

BLOCK = re.compile(r"(\{%.*?%\}|\{\{.*?\}\})", re.S)
TOKEN = re.compile(r"""\s*(?:('(?:[^'])*'|"(?:[^"])*")|([A-Za-z_]\w*)|(==|!=|[.+|()]))""", re.S)


class TemplateError(ValueError):
    """The template is not valid."""


class Expression:
    """Parses one expression into nested tuples, folding constants.

    Nodes: ("text", s), ("name", n), ("field", node, n), ("filter", node, n)
    and (operator, node, node) or ("not", node).
    """

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:at + 10]!r}")
            self.tokens.append(next(filter(None, found.groups())))
            at = found.end()
        self.tokens.append("")
        self.at = 0
        self.tree = self.either()
        if self.tokens[self.at]:
            raise TemplateError(f"unexpected {self.tokens[self.at]!r}")

    def take(self, *wanted: str) -> str:
        token = self.tokens[self.at]
        if token and token in wanted:
            self.at += 1
            return token
        return ""

    def chain(self, operators: tuple[str, ...], operand: Callable) -> tuple:
        left = operand()
        while operator := self.take(*operators):
            left = fold((operator, left, operand()))
        return left

    def either(self) -> tuple:
        return self.chain(("or",), lambda: self.chain(("and",), self.negated))

    def negated(self) -> tuple:
        return fold(("not", self.negated())) if self.take("not") else self.chain(("==", "!="), self.joined)

    def joined(self) -> tuple:
        return self.chain(("+",), self.filtered)

    def filtered(self) -> tuple:
        node = self.value()
        while self.take("|"):
            name = self.tokens[self.at]
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            self.at += 1
            node = fold(("filter", node, name))
        return node

    def value(self) -> tuple:
        token = self.tokens[self.at]
        self.at += 1
        if token == "(":
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
            return node
        if token[:1] in ("'", '"') and token:
            return "text", token[1:-1]
        node = "name", self.name(token)
        while self.take("."):
            node = "field", node, self.name(self.tokens[self.at])
            self.at += 1
        return node

    @staticmethod
    def name(token: str) -> str:
        if not re.fullmatch(r"[A-Za-z_]\w*", token):
            raise TemplateError(f"unexpected {token or 'end'!r}")
        return token


def fold(node: tuple) -> tuple:
    """A node whose operands are all constants becomes a constant."""
    operands = node[1:2] if node[0] in ("not", "filter") else node[1:]
    if all(x[0] in ("text", "truth") for x in operands):
        value = compile_expression(node)({})
        return ("text" if isinstance(value, str) else "truth"), value
    return node


def compile_expression(node: tuple) -> Callable[[dict], object]:
    """A closure that gives the expression's value for a scope of names."""
    kind = node[0]
    if kind in ("text", "truth"):
        return lambda scope, value=node[1]: value
    if kind == "name":
        return lambda scope, name=node[1]: scope.get(name, "")
    first = compile_expression(node[1])
    if kind == "field":
        return lambda scope, name=node[2]: first(scope).get(name) or ""
    if kind == "filter":
        return lambda scope, change=FILTERS[node[2]]: change(first(scope))
    if kind == "not":
        return lambda scope: not first(scope)
    second = compile_expression(node[2])
    return {
        "+": lambda scope: first(scope) + second(scope),
        "==": lambda scope: first(scope) == second(scope),
        "!=": lambda scope: first(scope) != second(scope),
        "and": lambda scope: first(scope) and second(scope),
        "or": lambda scope: first(scope) or second(scope),
    }[kind]


class Template:
    """A compiled template; ``render`` yields (text, learned) pieces lazily."""

    def __init__(self, source: str):
        self.source = source
        self.parts = [p for p in BLOCK.split(source) if p]
        self.at = 0
        tree, end = self.body()
        if end:
            raise TemplateError(f"{end!r} closes nothing")
        self.run = compile_body(tree)

    def __reduce__(self):
        return Template, (self.source,)

    def body(self, *ends: str) -> tuple[list, str]:
        """Statements up to one of ``ends``; neighbouring constants are joined."""
        nodes: list = []
        while self.at < len(self.parts):
            part = self.parts[self.at]
            self.at += 1
            if part.startswith("{%"):
                words = part[2:-2].strip()
                word = words.split(None, 1)[0] if words else ""
                if word in ends:
                    return nodes, words
                nodes.extend(self.statement(word, words[len(word):].strip()))
                continue
            node = ("put", Expression(part[2:-2]).tree if part.startswith("{{") else ("text", part))
            if nodes and nodes[-1][0] == "put" and nodes[-1][1][0] == node[1][0] == "text":
                node = ("put", ("text", nodes.pop()[1][1] + node[1][1]))
            nodes.append(node)
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return nodes, ""

    def statement(self, word: str, rest: str) -> list:
        if word == "generation":
            return [("learn", self.body("endgeneration")[0])]
        if word == "for":
            found = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)
            if not found:
                raise TemplateError(f"'for {rest}' is not a loop")
            return [("for", found[1], Expression(found[2]).tree, self.body("endfor")[0])]
        if word == "if":
            condition = Expression(rest).tree
            then, end = self.body("elif", "else", "endif")
            other: list = []
            if end.startswith("elif"):
                other = self.statement("if", end[4:].strip())
            elif end == "else":
                other = self.body("endif")[0]
            if condition[0] in ("text", "truth"):
                return then if condition[1] else other
            return [("if", condition, then, other)]
        raise TemplateError(f"unknown statement {word!r}")

    def render(self, **scope) -> Iterator[Piece]:
        return self.run(scope, False)


def compile_body(nodes: list) -> Callable[[dict, bool], Iterator[Piece]]:
    steps = [compile_statement(node) for node in nodes]

    def run(scope: dict, learned: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope, learned)
    return run


def compile_statement(node: tuple) -> Callable[[dict, bool], Iterator[Piece]]:
    if node[0] == "put":
        value = compile_expression(node[1])
        return lambda scope, learned: ((value(scope), learned),)
    if node[0] == "learn":
        inner = compile_body(node[1])
        return lambda scope, learned: inner(scope, True)
    if node[0] == "if":
        condition, then, other = compile_expression(node[1]), compile_body(node[2]), compile_body(node[3])
        return lambda scope, learned: (then if condition(scope) else other)(scope, learned)
    _, name, items, body = node
    items, body = compile_expression(items), compile_body(body)

    def loop(scope: dict, learned: bool) -> Iterator[Piece]:
        for item in items(scope):
            yield from body(scope | {name: item}, learned)
    return loop


FORMATTED = "conv_id long, piece long, text string, learned boolean"
ROWS_PER_BATCH = 1000
BYTES_PER_BATCH = 1 << 22


def batched(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size from tuples."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) >= ROWS_PER_BATCH or size >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_PER_BATCH):
            part = batch.slice(first, ROWS_PER_BATCH)
            yield from zip(*(column.to_pylist() for column in part.columns))


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render each conversation with the template.

    ``turns`` needs conv_id, turn, role and text.  Turns are ordered by turn
    (null first), then role and text, so repeated turn numbers have a fixed
    order; repeated rows are turns of their own; null roles and texts are
    empty; rows without conv_id form one conversation.

    Returns the formatted text in pieces: conv_id, piece (their order), text
    and learned (whether the piece is under the loss mask).  A conversation's
    pieces stay together and in order within a partition.
    """
    compiled = Template(template)

    def render(batches):
        def pieces():
            for conv_id, rows in groupby(rows_of(batches), key=lambda row: row[0]):
                messages = ({"role": role or "", "text": text or ""} for _, _, role, text in rows)
                for i, (text, learned) in enumerate(compiled.render(messages=messages)):
                    yield conv_id, i, text, learned
        return batched(pieces(), ["conv_id", "piece", "text", "learned"],
                       [pa.int64(), pa.int64(), pa.string(), pa.bool_()])

    wanted = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ordered = wanted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, FORMATTED)


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")
TURN = re.compile(r"<\|im_start\|>|<\|im_end\|>\n")


def read_back(pieces: Iterable[tuple]) -> tuple:
    """Read a formatted conversation: counts and digests of its turns and of
    the text under the loss mask.  A turn is held at a time."""
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = chars = 0
    held = ""
    for _, _, text, learned in pieces:
        chars += len(text)
        if learned:
            plain = unescape(text)
            loss_chars += len(plain)
            loss.update(plain.encode())
        held += text
        if text.endswith("<|im_end|>\n"):
            for turn in filter(None, TURN.split(held)):
                role, _, said = turn.partition("\n")
                turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                n_turns += 1
            held = ""
    return n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from ``format_conversations``."""
    def digest(batches):
        found = ((conv_id, *read_back(pieces)) for conv_id, pieces in
                 groupby(rows_of(batches), key=lambda row: row[0]))
        return batched(found, [f.split()[0] for f in DIGESTS.split(", ")],
                       [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])
    return formatted.mapInArrow(digest, DIGESTS)
