"""Restricted cubic spline knots and basis as Spark column expressions.

Knots follow the usual default rule for restricted cubic splines (Harrell, *Regression
Modeling Strategies*, 2.4.5): type-7 quantiles at ``k`` equally spaced probabilities from
``a`` to ``1 - a``; with fewer than 100 values the outer knots are the 5th smallest and 5th
largest values; knots are then sorted and de-duplicated. The basis is ``x`` followed by
``k - 2`` truncated-power terms that make the curve linear beyond the outer knots,
normalised by the squared knot range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def outer_probability(k: int) -> float:
    """Tail probability ``a`` of the knot rule for ``k`` knots."""
    if k == 3:
        return 0.10
    if k <= 6:
        return 0.05
    return 0.025


def knot_probabilities(k: int) -> list[float]:
    """``k`` equally spaced probabilities from ``a`` to ``1 - a`` (ends exact)."""
    a = outer_probability(k)
    lo, hi = a, 1.0 - a
    step = (hi - lo) / (k - 1)
    return [lo] + [lo + i * step for i in range(1, k - 1)] + [hi]


def type7_quantile(xs: Column, n: Column, p: float) -> Column:
    """Linearly interpolated (type 7) quantile of a sorted array ``xs`` of length ``n``."""
    index = (n - 1).cast("double") * F.lit(p)
    lo = F.floor(index).cast("int")
    hi = F.least(F.ceil(index).cast("int"), n - 1)
    x_lo = F.element_at(xs, lo + 1).cast("double")
    x_hi = F.element_at(xs, hi + 1).cast("double")
    h = index - lo
    return F.when(x_hi == x_lo, x_lo).otherwise((F.lit(1.0) - h) * x_lo + h * x_hi)


def knots_expr(xs: Column, k: int, small_sample: int = 100, outer_rank: int = 5) -> Column:
    """Sorted distinct knots for ``k`` candidates from a sorted array of values ``xs``."""
    n = F.size(xs)
    qs = [type7_quantile(xs, n, p) for p in knot_probabilities(k)]
    first = F.element_at(xs, F.least(F.lit(outer_rank), n)).cast("double")
    last = F.element_at(xs, F.greatest(n - (outer_rank - 1), F.lit(1))).cast("double")
    small = n < small_sample
    qs[0] = F.when(small, first).otherwise(qs[0])
    qs[-1] = F.when(small, last).otherwise(qs[-1])
    return F.array_sort(F.array_distinct(F.array(*qs)))


def _cube_pos(u: Column) -> Column:
    return F.pow(F.greatest(u, F.lit(0.0)), 3)


def basis_expr(x: Column, knots: Column) -> Column:
    """Restricted cubic spline basis of ``x`` (an array of ``m - 1`` values for ``m`` knots)."""
    m = F.size(knots)
    t_first = F.element_at(knots, 1)
    t_last = F.element_at(knots, m)
    t_prev = F.element_at(knots, F.greatest(m - 1, F.lit(1)))
    scale = F.pow(t_last - t_first, 2)
    gap = t_last - t_prev
    xd = x.cast("double")

    def term(tj: Column) -> Column:
        return (
            _cube_pos(xd - tj)
            - _cube_pos(xd - t_prev) * (t_last - tj) / gap
            + _cube_pos(xd - t_last) * (t_prev - tj) / gap
        ) / scale

    inner = F.transform(F.slice(knots, 1, F.greatest(m - 2, F.lit(0))), term)
    return F.concat(F.array(xd), inner)
