"""Chat formatting with compiled templates.

The template language has text, ``{{ value | filter }}``, ``{% for x in list %}``,
``{% if a == b %}`` with ``{% else %}``, and ``{% generation %}`` around what a model
learns to write. Values are names, fields (``turn.text``) and quoted strings; there
are no calls and no attribute access, so a template can only read what it is given.
A template is parsed into a syntax tree, constant parts are folded, and the rest
becomes Python closures.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns in tags; backslashes escape the characters that tags are made of.
TURN_TEMPLATE = (
    "{% for turn in turns %}<turn {{ turn.role | escape }}>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}")

_TOKEN = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_VALUE = re.compile(r"""\s*(?:'([^']*)'|"([^"]*)"|([A-Za-z_][\w.]*))\s*((?:\|\s*\w+\s*)*)$""")
_TURN = re.compile(r"<turn ((?:\\.|[^\\<>])*+)>((?:\\.|[^\\<>])*+)</turn>\n", re.S)
_END = {"for": "endfor", "if": "endif", "generation": "endgeneration"}


def escape(text: str) -> str:
    """Put a backslash before every backslash and angle bracket."""
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper,
                                            "lower": str.lower}

#: A closure gets the names' values and the output: a list of (text, learned).
Step = Callable[[dict, list, bool], None]


def _value(source: str) -> tuple:
    """('text', constant) or ('name', fields, filters)."""
    match = _VALUE.match(source)
    if not match:
        raise ValueError(f"not a value: {source.strip()!r}")
    filters = [name.strip() for name in match[4].split("|")[1:]]
    if unknown := [name for name in filters if name not in FILTERS]:
        raise ValueError(f"unknown filter: {unknown[0]}")
    if match[3]:
        return "name", match[3].split("."), filters
    text = match[1] if match[1] is not None else match[2]
    for name in filters:
        text = FILTERS[name](text)
    return "text", text


def parse(template: str) -> list[tuple]:
    """The syntax tree: text, name, for, if and generation nodes."""
    parts, at = [], 0
    for match in _TOKEN.finditer(template):
        parts += [("text", template[at:match.start()]),
                  _value(match[1]) if match[1] is not None else ("tag", match[2].strip())]
        at = match.end()
    parts = [part for part in [*parts, ("text", template[at:])] if part != ("text", "")]

    def body(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nodes = []
        while parts:
            part = parts.pop(0)
            if part[0] != "tag":
                nodes.append(part)
                continue
            word, _, rest = part[1].partition(" ")
            if word in ends:
                return nodes, word
            if word not in _END:
                raise ValueError(f"unexpected tag: {part[1]}")
            inner, end = body((_END[word], "else") if word == "if" else (_END[word],))
            if word == "for":
                name, _, source = rest.partition(" in ")
                nodes.append(("for", name.strip(), _value(source), inner))
            elif word == "if":
                left, _, right = rest.partition("==")
                other = body((_END[word],))[0] if end == "else" else []
                nodes.append(("if", _value(left), _value(right), inner, other))
            else:
                nodes.append(("generation", inner))
        if ends:
            raise ValueError(f"missing tag: {ends[0]}")
        return nodes, ""
    return body(())[0]


def fold(nodes: list[tuple]) -> list[tuple]:
    """Join neighbouring texts and decide comparisons of constants."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "for":
            node = (*node[:3], fold(node[3]))
        elif node[0] == "generation":
            node = ("generation", fold(node[1]))
        elif node[0] == "if":
            if node[1][0] == node[2][0] == "text":
                for inner in fold(node[3] if node[1] == node[2] else node[4]):
                    out = [*out[:-1], ("text", out[-1][1] + inner[1])] if inner[0] == "text" and out and \
                        out[-1][0] == "text" else [*out, inner]
                continue
            node = (*node[:3], fold(node[3]), fold(node[4]))
        if node[0] == "text" and out and out[-1][0] == "text":
            node = ("text", out.pop()[1] + node[1])
        out.append(node)
    return out


def _reader(value: tuple) -> Callable[[dict], object]:
    if value[0] == "text":
        return lambda names: value[1]
    fields, filters = value[1], [FILTERS[name] for name in value[2]]

    def read(names: dict) -> object:
        found = names
        for field in fields:
            found = found[field]
        for change in filters:
            found = change(found)
        return found
    return read


def _steps(nodes: list[tuple]) -> Step:
    steps = [_step(node) for node in nodes]

    def run(names: dict, out: list, learned: bool) -> None:
        for step in steps:
            step(names, out, learned)
    return run


def _step(node: tuple) -> Step:
    if node[0] in ("text", "name"):
        read = _reader(node)
        return lambda names, out, learned: out.append((read(names), learned))
    if node[0] == "generation":
        inner = _steps(node[1])
        return lambda names, out, learned: inner(names, out, True)
    if node[0] == "for":
        items, inner = _reader(node[2]), _steps(node[3])

        def loop(names: dict, out: list, learned: bool) -> None:
            for item in items(names):
                inner({**names, node[1]: item}, out, learned)
        return loop
    left, right, then, other = _reader(node[1]), _reader(node[2]), _steps(node[3]), _steps(node[4])
    return lambda names, out, learned: (then if left(names) == right(names) else other)(names, out, learned)


@lru_cache(maxsize=8)
def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from turns (role, text) to the formatted text and the spans of it that are learned."""
    run = _steps(fold(parse(template)))

    def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out: list[tuple[str, bool]] = []
        run({"turns": turns}, out, False)
        spans, at = [], 0
        for text, learned in out:
            if learned and text:
                spans.append((at, at + len(text)))
            at += len(text)
        return "".join(text for text, _ in out), spans
    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation formatted with TURN_TEMPLATE."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """(conv_id, formatted, loss_spans) for every conversation of ``turns`` (conv_id, turn, role, text).

    Turns come in the order of turn, then role and text where it repeats, and those
    without a number last; a null role or text is empty. loss_spans are start and end (in code points) of what a model
    learns to write. An empty table has no conversations.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            out = [render(turns) for turns in batch.column("turns").to_pylist()]
            yield pa.record_batch(
                [batch.column("conv_id"), pa.array([text for text, _ in out], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in out],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "formatted", "loss_spans"])
    return whole.mapInArrow(run, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say when they are read back.

    turns_sha256 covers role and text of every turn, each followed by a line feed;
    loss_chars and loss_sha256 the unescaped text inside the loss spans.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digest(text: str) -> str:
            return hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                loss = "".join(unescape(row["formatted"][s["start"]:s["end"]]) for s in row["loss_spans"])
                rows.append({"conv_id": row["conv_id"], "n_turns": len(turns),
                             "turns_sha256": digest("".join(f"{role}\n{text}\n" for role, text in turns)),
                             "loss_chars": len(loss), "loss_sha256": digest(loss),
                             "formatted_chars": len(row["formatted"])})
            yield from pa.Table.from_pylist(rows, pa.schema(
                [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                 ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])).to_batches()
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")
