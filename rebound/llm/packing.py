"""Pack examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments and loss-bearing tokens. Each example is a
vector of what it takes of the three. A sequence is filled by the dot-product heuristic of
vector bin packing: of the waiting examples that fit, take the one whose vector has the
largest dot product with the room that is left, so that an example which needs much of what
is plentiful comes first.

Every Spark task packs its own rows as it reads them, with a bounded number of examples
waiting. Nothing is shuffled, and a task that runs again replaces all of its sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.tokens import token_ids

#: Examples that wait for a place in a task.
WAITING = 1024


@dataclass(frozen=True)
class Limits:
    """What a sequence has room for."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


class _Packer:
    """Waiting pieces of examples and the sequences made of them.

    A piece is (example number, first token, tokens, tokens before the loss-bearing part).
    """

    def __init__(self, limits: Limits, cut: bool):
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        self.cut = cut
        self.pieces = np.zeros((2 * WAITING, 4), np.int64)
        self.needs = np.zeros((2 * WAITING, 3), np.int64)  # of tokens, segments, loss-bearing tokens
        self.n = 0

    def _set(self, at: int, example: int, start: int, length: int, prompt: int) -> None:
        self.pieces[at] = example, start, length, prompt
        self.needs[at] = length, 1, start + length - min(max(start, prompt), start + length)

    def add(self, example: int, start: int, length: int, prompt: int) -> None:
        self._set(self.n, example, start, length, prompt)
        self.n += 1

    def _take(self, at: int) -> tuple[int, int, int]:
        example, start, length, _ = self.pieces[at].tolist()
        self.n -= 1
        self.pieces[at], self.needs[at] = self.pieces[self.n], self.needs[self.n]
        return example, start, length

    def _head(self, at: int, length: int) -> tuple[int, int, int]:
        """Take the first tokens of a piece; the rest of it goes on waiting."""
        example, start, whole, prompt = self.pieces[at].tolist()
        self._set(at, example, start + length, whole - length, prompt)
        return example, start, length

    def fill(self) -> list[tuple[int, int, int]]:
        """One sequence, as (example number, first token, tokens) in order."""
        left, taken = self.room.copy(), []
        while self.n and left[0]:
            needs = self.needs[: self.n]
            scores = needs @ (left / self.room**2)
            scores[(needs > left).any(1)] = -1
            best = int(scores.argmax())
            if scores[best] < 0:
                break
            left -= self.needs[best]
            taken.append(self._take(best))
        if self.cut and self.n and left[0] and left[1] and left[2]:
            # No whole piece fits: the longest one fills the gap.
            best = int(self.needs[: self.n, 0].argmax())
            _, start, _, prompt = self.pieces[best].tolist()
            length = min(int(left[0]), max(prompt - start, 0) + int(left[2]))
            if length < self.needs[best, 0]:
                left[0] -= length
                taken.append(self._head(best, length))
        if not taken:  # an example over the limits that may not be cut is a sequence of its own
            return [self._take(int(self.needs[: self.n, 0].argmax()))]
        if self.cut and left[0]:
            taken = self._to_power_of_two(taken)
        return taken

    def _to_power_of_two(self, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Cut a sequence that can't be filled back to a length that needs no padding."""
        total = sum(length for *_, length in taken)
        over = total - (1 << (total.bit_length() - 1))
        while over:
            example, start, length = taken.pop()
            back = min(over, length)
            self.add(example, start + length - back, back, self.prompts[example])
            if back < length:
                taken.append((example, start, length - back))
            over -= back
        return taken


def pack_examples(
    examples: DataFrame,
    vocabulary: str,
    limits: Limits = Limits(),
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    cut: bool = True,
    end_id: int = 0,
) -> DataFrame:
    """Encode examples and lay them out in sequences; one row per piece of an example.

    Columns: ``key``, ``start`` (tokens of the example before the piece), ``length``, ``ids``
    (unsigned little-endian 32-bit token ids), ``doc_tokens`` (of the whole example, with the
    end id), ``loss_tokens``, ``sequence_id`` and ``offset`` (place in the sequence, without gaps).

    With ``prompt``, that column's tokens come first and bear no loss. With ``cut``, examples
    are cut to fill sequences, and a sequence that can't be filled has a power of two of
    tokens, so it needs no padding where such lengths are trained as they are. Without it,
    examples stay whole, and one over the limits gets a sequence of its own.

    A null or empty text is the end id alone. Repeated rows and keys are packed as often as
    they come; a null key stays null; other columns are ignored. No rows give no rows.
    """
    columns = [F.col(key).alias("key"), F.col(text).cast("string").alias("text")]
    if prompt is not None:
        columns.append(F.col(prompt).cast("string").alias("prompt"))
    key_type = examples.select(columns[0]).schema[0].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        packer, waiting, made, number = _Packer(limits, cut), {}, 0, 0
        packer.prompts = {}
        rows: list[tuple] = []
        out_type = None

        def place(sequence: list[tuple[int, int, int]]) -> None:
            nonlocal made
            offset = 0
            for example, start, length in sequence:
                key, ids, held = waiting[example]
                before = packer.prompts[example]
                rows.append((key, start, length, ids[start : start + length].tobytes(), len(ids),
                             start + length - min(max(start, before), start + length), first + made, offset))
                offset += length
                if held == length:
                    del waiting[example], packer.prompts[example]
                else:
                    waiting[example] = key, ids, held - length
            made += 1

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 8
            rows.clear()
            kinds = [out_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        for incoming in batches:
            out_type = incoming.schema.field("key").type
            keys = incoming.column("key").to_pylist()
            before = token_ids(incoming.column("prompt"), vocabulary) if prompt is not None else None
            prompts = [ids for _, part in before for ids in part] if before else None
            for at, texts in token_ids(incoming.column("text"), vocabulary):
                for row, ids in enumerate(texts, at):
                    head = prompts[row] if prompts else ids[:0]
                    ids = np.concatenate([head, ids, np.array([end_id], np.uint32)])
                    waiting[number], packer.prompts[number] = (keys[row], ids, len(ids)), len(head)
                    start = 0
                    if cut and not len(head) and limits.loss_tokens >= limits.tokens:
                        while len(ids) - start >= limits.tokens:  # these fill a sequence each
                            place([(number, start, limits.tokens)])
                            start += limits.tokens
                    if start < len(ids):
                        packer.add(number, start, len(ids) - start, len(head))
                    number += 1
                    while packer.n > WAITING:
                        place(packer.fill())
                if rows:
                    yield batch()
        while packer.n:
            place(packer.fill())
        if rows:
            yield batch()

    names = [key, "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
    schema = f"`{key}` {key_type}, start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"
    return examples.select(columns).mapInArrow(pack, schema)
