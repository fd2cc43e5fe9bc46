"""Scalar column functions.

All of them build JVM-side expressions, so they stay inside whole-stage code generation
and never depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    A report's hours are credited to this one day; they are never split at midnight.
    """
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_date(ts))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(col_(end)) - F.unix_micros(col_(start))) / F.lit(float(MICROS_PER_HOUR))


def seven_day_week(date: str | Column) -> Column:
    """Seven-day block of the year counted from 1 January (1-7 January is week 1).

    This is not the ISO week: 2021-01-01 is week 1 here, where ``weekofyear`` gives 53.
    """
    return (F.floor((F.dayofyear(col_(date)) - 1) / 7) + 1).cast("int")


def calendar_parts(df: DataFrame, date: str = "date") -> DataFrame:
    """Add one-based ``yday``, ``month``, ``year`` and the seven-day ``week`` of a date."""
    d = F.col(date)
    return df.withColumns(
        {
            "yday": F.dayofyear(d).cast("int"),
            "month": F.month(d).cast("int"),
            "year": F.year(d).cast("int"),
            "week": seven_day_week(d),
        }
    )


def if_else(cond: Column, yes, no) -> Column:
    """Conditional that is null when the condition is null (no ``otherwise`` branch)."""
    yes_c = yes if isinstance(yes, Column) else F.lit(yes)
    no_c = no if isinstance(no, Column) else F.lit(no)
    return F.when(cond, yes_c).when(~cond, no_c)


def recode_species(label: str | Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map a reported species label to its group by exact match; anything else is ``default``."""
    src = col_(label)
    expr = None
    for key, group in mapping.items():
        expr = F.when(src == key, group) if expr is None else expr.when(src == key, group)
    return F.lit(default) if expr is None else expr.otherwise(default)


def level_order(c: str | Column, levels: Sequence[str]) -> Column:
    """One-based position of a category in its level order (0 when not a level)."""
    return F.array_position(F.array(*[F.lit(v) for v in levels]), col_(c)).cast("int")


def series_key(*cols: str | Column) -> Column:
    """Series label of a figure: the parts joined by one space."""
    return F.concat_ws(" ", *[col_(c) for c in cols])


def cap_day(day: str | Column, last: int) -> Column:
    """Smaller of a day and ``last``; a null day gives ``last``."""
    return F.least(col_(day), F.lit(last))


def row_sum(cols: Iterable[str | Column]) -> Column:
    """Sum of columns across a row; null as soon as any term is null."""
    cols = [col_(c) for c in cols]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


class Contains(str):
    """Marks an item of ``select_columns`` as a case-insensitive name pattern."""


def select_columns(df: DataFrame, spec: Sequence[str], drop: Sequence[str] = ()) -> DataFrame:
    """Keep columns in the order of ``spec``.

    A plain item is a column name (ignoring case); a ``Contains`` item adds every column
    whose name contains the pattern (ignoring case). A column matched twice appears once,
    and columns named in ``drop`` are left out.
    """
    chosen: list[str] = []
    for item in spec:
        if isinstance(item, Contains):
            matches = [c for c in df.columns if item.lower() in c.lower()]
        else:
            matches = [c for c in df.columns if c.lower() == item.lower()]
            if not matches:
                raise ValueError(f"missing column {item!r}; have {df.columns}")
        chosen.extend(c for c in matches if c not in chosen)
    dropped = {d.lower() for d in drop}
    return df.select(*[c for c in chosen if c.lower() not in dropped])


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into null so that comparisons such as ``fit >= 0`` stay false."""
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating two nulls as equal, keeping one copy of each key column.

    Series keys such as a vessel's state or home port may be null, and a null-keyed series is
    a series like any other. ``<=>`` conditions still plan as equi-join keys, so Spark keeps
    its hash and sort-merge strategies.
    """
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
        *[c for c in right.columns if c not in keys],
    )
    cond = [left[k].eqNullSafe(renamed[f"_key_{i}"]) for i, k in enumerate(keys)]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_key_{i}" for i in range(len(keys))])
