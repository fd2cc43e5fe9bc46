"""Bring conversations in many layouts into canonical turns, and format these for training.

Instruction data comes as lists of messages, prompt and response pairs, instructions with an
input, or one row per turn. A record's *fingerprint* is a hash of its nested field paths. It
selects a declarative mapping from fields to turns, so a new layout is a new entry in a table
and a record in an unknown layout is reported, not guessed at.

The template marks where turns start and end. A text that holds such a mark is escaped so that it
can't end its turn early, and reading back restores it exactly.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

START, END = "<|im_start|>", "<|im_end|>"
#: The template's marks and those of other common chat templates, which tokenizers may treat as control.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
_MARK = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


@dataclass(frozen=True)
class Layout:
    """How the fields of a record become turns.

    With ``messages``, that list's elements are turns, and ``role`` and ``text`` name their fields.
    A layout with ``role`` and no list is a single turn. Otherwise ``parts`` gives each turn's role
    and the fields whose texts make it up, joined by an empty line. ``optional`` fields may be absent.
    """

    name: str
    messages: str | None = None
    role: str | None = None
    text: str | None = None
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def fingerprints(self) -> Iterator[str]:
        """Of all records in this layout: with and without optional fields, and with no messages."""
        if self.messages:
            item = [f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"]
            needed = [[f"{self.messages}[]"], [f"{self.messages}[]", *item]]
        elif self.role:
            needed = [[self.role, self.text]]
        else:
            needed = [[f for _, fields in self.parts for f in fields if f not in self.optional]]
        for n in range(len(self.optional) + 1):
            for more in itertools.combinations(self.optional, n):
                for paths in needed:
                    yield fingerprint_of({*paths, *more})

    def turns(self, record: dict) -> list[tuple[str | None, str]]:
        if self.messages or self.role:
            names = dict(self.roles)
            items = record[self.messages] or [] if self.messages else [record]
            found = [(item[self.role], item[self.text]) for item in items]
            return [(None if role is None else names.get(str(role), str(role)), as_text(text)) for role, text in found]
        turns = []
        for role, fields in self.parts:
            texts = [as_text(record[f]) for f in fields if f in record and (f not in self.optional or record[f])]
            if texts:
                turns.append((role, "\n\n".join(texts)))
        return turns


LAYOUTS = (
    Layout("turn", role="role", text="text"),
    Layout("messages", messages="messages", role="role", text="content"),
    Layout("from and value", messages="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("instruction", parts=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), optional=("system", "input")),
    Layout("prompt and response", parts=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("prompt and completion", parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("question and answer", parts=(("user", ("context", "question")), ("assistant", ("answer",))), optional=("context",)),
)


def as_text(value) -> str:
    """Null is empty; what is not text stays as JSON."""
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def field_paths(value, at: str = "") -> set[str]:
    """Paths of all fields; a list and what its elements hold have ``[]`` in theirs."""
    if isinstance(value, dict):
        own = {at} if at and not at.endswith("[]") else set()
        return own.union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return {f"{at}[]"}.union(*(field_paths(v, f"{at}[]") for v in value))
    return {at} if at and not at.endswith("[]") else set()


def fingerprint_of(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (array of role and text) to JSON records.

    Each row is treated on its own and keeps its other columns, but for those that have one of the three names:
    these are replaced. ``layout`` and ``turns`` are null
    where no layout fits; all three are null for a null record or one that is no JSON object.
    """
    known = {print_: layout for layout in reversed(layouts) for print_ in layout.fingerprints()}
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    added = StructType.fromDDL("fingerprint string, layout string, turns array<struct<role:string,text:string>>")
    kept = [c for c in records.columns if c not in added.names]
    source = records.select(F.col(record).alias("_record"), *(F.col(f"`{c}`") for c in kept))

    def convert(text: str | None) -> tuple:
        try:
            value = json.loads(text) if text is not None else None
        except (ValueError, RecursionError):
            value = None
        if not isinstance(value, dict):
            return None, None, None
        print_ = fingerprint_of(field_paths(value))
        layout = known.get(print_)
        return print_, layout and layout.name, layout and [{"role": r, "text": t} for r, t in layout.turns(value)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(convert(r) for r in batch.column(0).to_pylist()))) or [()] * 3
            new = [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.string(), turns))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new], names)

    schema = StructType([*source.schema[1:], *added])
    names = schema.names
    return source.mapInArrow(read, schema)


def escaped(text: str) -> str:
    """Put a backslash into every control string, and one more where there are some already."""
    return _MARK.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def formatted_turn(role: str | None, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its loss-bearing text starts and ends (code points)."""
    head = f"{START}{escaped(role or '').replace('%', '%25').replace(chr(10), '%0A')}\n"
    body = escaped(text)
    bears = role == "assistant"
    return f"{head}{body}{END}\n", len(head), len(head) + len(body) * bears


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    head, _, body = formatted.removeprefix(START).partition("\n")
    role = unescaped(head.replace("%0A", "\n").replace("%25", "%"))
    return role, unescaped(body.removesuffix(f"{END}\n"))


def format_turns(turns: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """Format each canonical turn; a conversation is its ``formatted`` texts in ``order``, joined.

    Columns: ``key``, ``order``, ``formatted``, ``loss_start`` and ``loss_end`` (code points in
    ``formatted`` that training learns from: the text of assistant turns, else nothing).

    Null roles and texts are empty. Turns stay single rows, so a conversation may be of any length.
    """
    source = turns.select(F.col(key).alias("key"), F.col(order).alias("order"), "role", "text")
    kinds = [f.dataType.simpleString() for f in source.schema[:2]]
    names = [key, order, "formatted", "loss_start", "loss_end"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [formatted_turn(r, t or "") for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
            columns = list(zip(*rows)) or [()] * 3
            new = [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("order"), *new], names)

    schema = f"`{key}` {kinds[0]}, `{order}` {kinds[1]}, formatted string, loss_start long, loss_end long"
    return source.mapInArrow(write, schema)


def read_back(formatted: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """Read formatted conversations again; one row each, to compare with what went in.

    ``n_turns``; ``turns_sha256`` of role, newline, text, newline for each turn; ``loss_chars`` and
    ``loss_sha256`` of all text under the loss mask; ``formatted_chars``. Turns with the same
    place are taken in the order of their text; a null key is one conversation.

    A task reads its conversations turn by turn, so none of them has to fit into memory.
    """
    source = formatted.select(F.col(key).alias("key"), F.col(order).alias("order"), "formatted", "loss_start", "loss_end")
    kind = source.schema[0].dataType.simpleString()
    names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done, key_type = None, None, [], None

        def close() -> None:
            if state is not None:
                turns, text, chars, loss, size = state
                done.append((now, turns, text.hexdigest(), chars, loss.hexdigest(), size))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            key_type = batch.schema.field("key").type
            columns = (batch.column(c).to_pylist() for c in ("key", "formatted", "loss_start", "loss_end"))
            for key, text, start, end in zip(*columns):
                if state is None or key != now:
                    close()
                    now, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, body = read_turn(text)
                learnt = unescaped(text[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{body}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(text)
            if done:
                yield batch_of(done)
                done.clear()
        close()
        if done:
            yield batch_of(done)

    schema = f"`{key}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return source.repartition("key").sortWithinPartitions("key", "order", "formatted").mapInArrow(read, schema)
