"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two unit bounds into prefix, middle and suffix. The model reads the first and the
last part and learns to write the middle. Where to cut and in which order the parts come depends on
the document's key alone, so every run gives the same result.

Units are found by one match of the whole text with a repeated group. The ``regex`` library keeps
every repetition of a group, so the ends of its captures are all places where a text can be cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.llm.text import slices

#: A line with its end, or the last one without.
LINE = r"[^\n]*\n|[^\n]+"
#: What stands before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


def cut_ends(unit: regex.Pattern, text: str) -> list[int]:
    """Where each unit of the text ends. ``unit`` is the pattern of :func:`repeated`."""
    match = unit.fullmatch(text)
    if match is None:
        raise ValueError("the units don't make up every text")
    return match.ends(1)


def repeated(unit: str) -> regex.Pattern:
    return regex.compile(f"({unit})*")


def fill_in_middle(
    documents: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first: int = 50,
    unit: str = LINE,
    marks: tuple[str, str, str] = MARKS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``key``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``percent`` of the documents are rearranged, of these ``suffix_first`` percent as ``spm`` (suffix,
    prefix, middle) and the others as ``psm``. A text that is empty or holds a mark stays ``plain``,
    with null lengths, so that :func:`restored` gives back every text exactly. A part may be empty.

    The SHA-256 of ``seed:key`` gives four numbers: two places to cut, whether to rearrange, and the
    form. Rows that repeat a key are cut by the same numbers; a null key counts as empty. A null text is
    an empty one. Other columns are ignored; no documents give no rows.
    """
    first = {mark[:1] for mark in marks}
    if len(set(marks)) < 3 or "" in first or any(c in mark[1:] for c in first for mark in marks):
        raise ValueError("marks must differ and start with a character that they hold nowhere else")
    prefix_mark, suffix_mark, middle_mark = marks
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.sha2(name, 256).alias("draw"))
    kind = rows.schema["key"].dataType.simpleString()
    names = [key, "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.large_string()]

    def rearranged(units: regex.Pattern, text: str, draw: str) -> tuple:
        ends = [0, *cut_ends(units, text)]
        n = len(ends) - 1
        cut_a, cut_b, use, form = (int(draw[i : i + 8], 16) for i in range(0, 32, 8))
        if not text or use % 100 >= percent or any(mark in text for mark in marks):
            return n, "plain", None, None, text
        a, b = sorted((ends[cut_a % (n + 1)], ends[cut_b % (n + 1)]))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if form % 100 < suffix_first:
            return n, "spm", a, b - a, f"{suffix_mark}{suffix}{prefix_mark}{prefix}{middle_mark}{middle}"
        return n, "psm", a, b - a, f"{prefix_mark}{prefix}{suffix_mark}{suffix}{middle_mark}{middle}"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = repeated(unit)
        for batch in batches:
            for a, z in slices(batch.column("text")):
                part = batch.slice(a, z - a)
                found = [rearranged(units, t or "", d) for t, d in zip(part.column("text").to_pylist(), part.column("draw").to_pylist())]
                columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("key"), *columns], names)

    schema = f"`{key}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(each, schema)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    prefix_mark, suffix_mark, middle_mark = marks
    head, middle = F.substring_index(output, middle_mark, 1), F.substring_index(output, middle_mark, -1)

    def parts(one: str, other: str) -> tuple[Column, Column]:
        before = F.substring_index(head, other, 1)
        return F.substring(before, len(one) + 1, 2**31 - 1), F.substring_index(head, other, -1)

    prefix, suffix = parts(prefix_mark, suffix_mark)
    psm = F.concat(prefix, middle, suffix)
    suffix, prefix = parts(suffix_mark, prefix_mark)
    return F.when(form == "psm", psm).when(form == "spm", F.concat(prefix, middle, suffix)).otherwise(output)
