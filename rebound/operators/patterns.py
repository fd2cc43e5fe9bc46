"""Groups of vessels by the course of their activity after the shock."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.config import StudyConfig, TOTAL
from rebound.session import cut_lineage


def weekly_changes(activity: DataFrame, vessels: DataFrame, config: StudyConfig = TOTAL) -> DataFrame:
    """``vessel_rnpa`` and ``steps``: its change in days at sea for each seven days after the shock.

    A change is the vessel's days in the shock year minus their mean over its other years. It is counted in
    ``parts_of_a_day(config)`` parts of a day, which makes it a whole number however many other years there are.
    """
    (lo, hi), parts = config.years, parts_of_a_day(config)
    blocks = range((config.season[1] - config.shock_yday + 1) // 7)
    block = F.floor((F.col("yday") - config.shock_yday) / 7)
    known = vessels.select("vessel_rnpa").distinct()
    yearly = activity.where(F.col("year").between(lo, hi)).join(known, "vessel_rnpa", "left_semi").groupBy("vessel_rnpa", "year")
    yearly = yearly.agg(*(F.count(F.when(block == b, 1)).alias(f"d{b}") for b in blocks))
    shock = F.col("year") == config.treated_year
    others = F.count(F.when(~shock, 1))
    change = lambda day: parts * F.max(F.when(shock, F.col(day))) - F.sum(F.when(~shock, F.col(day))) * F.try_divide(F.lit(parts), others)
    return (
        yearly.groupBy("vessel_rnpa")
        .agg(F.array(*(F.round(change(f"d{b}")).cast("long") for b in blocks)).alias("steps"))
        .where("steps[0] is not null")
    )


def parts_of_a_day(config: StudyConfig) -> int:
    """Smallest number that every possible count of other years divides."""
    return math.lcm(*range(1, config.years[1] - config.years[0] + 1))


def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row, the first of equally near ones, and its squared distance."""
    gaps = np.stack([((x - c) ** 2).sum(1) for c in centres], 1)
    own = gaps.argmin(1)
    return own, gaps[np.arange(len(x)), own]


def _settle(x: np.ndarray, weight: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """Divide rows until no row can change its pattern and lower the sum of squares; that sum, and the centres.

    Rows first go to the nearest centre all at once. When that changes nothing more, single rows move, as leaving a
    small pattern also shifts its centre.
    """
    own = nearest(x, centres)[0]
    each = np.arange(len(x))
    before = np.inf
    while True:
        member = (own[:, None] == np.arange(len(centres))) * weight[:, None]
        size = member.sum(0)
        centres = np.where(size[:, None] > 0, (member.T @ x) / np.maximum(size, 1)[:, None], centres)
        gaps = np.stack([((x - c) ** 2).sum(1) for c in centres], 1)
        left = float(gaps[each, own] @ weight)
        if left >= before * (1 - 1e-12):
            return left, centres
        before = left
        closest = gaps.argmin(1)
        if (gaps[each, closest] < gaps[each, own]).any():
            own = closest
            continue
        stays = size[own] - weight
        leaving = np.where(stays > 0, gaps[each, own] * size[own] / np.where(stays > 0, stays, 1), 0)
        joining = gaps * size / (size + weight[:, None])
        joining[each, own] = np.inf
        gain = weight * (leaving - joining.min(1))
        row = gain.argmax()
        if gain[row] > 0:
            own[row] = joining[row].argmin()


def first_centres(x: np.ndarray, weight: np.ndarray, patterns: int, tries: int, keep: int) -> np.ndarray:
    """The ``keep`` best of ``tries`` divisions of different rows ``x``, each from rows picked far from each other."""
    rng = np.random.default_rng(7)
    found = []
    for _ in range(tries):
        picked = [int(rng.choice(len(x), p=weight / weight.sum()))]
        while len(picked) < patterns:
            far = nearest(x, x[picked])[1] * weight
            picked.append(int(rng.choice(len(x), p=far / far.sum())))
        found.append(_settle(x, weight, x[picked].astype(float)))
    found.sort(key=lambda f: f[0])
    return np.stack([centres for _, centres in found[:keep]])


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("steps")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def settled_centres(changes: DataFrame, starts: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """Centres that are the means of the rows nearest to them, over all of ``changes``: the best from any start.

    All starts share one pass over the table for each step. Tasks return whole-number sums per pattern, so the
    outcome doesn't depend on how the rows are dealt out. A pattern that lost all rows moves to the
    row of ``spare`` that is farthest from the others.
    """
    width = starts.shape[2]
    before = np.full(len(starts), np.inf)
    while True:
        now = starts

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, sizes = np.zeros(now.shape, np.int64), np.zeros(now.shape[:2], np.int64)
            for x in map(_vectors, batches):
                for s, centres in enumerate(now):
                    own = nearest(x, centres)[0]
                    for p in range(len(centres)):
                        sums[s, p] += x[own == p].sum(0)
                        sizes[s, p] += np.count_nonzero(own == p)
            rows = [{"start": s, "pattern": p, "n": int(sizes[s, p]), "sums": sums[s, p].tolist()} for s, p in np.argwhere(sizes).tolist()]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

        parts = changes.select("steps").mapInArrow(add_up, "start long, pattern long, n long, sums array<long>")
        totals = parts.groupBy("start", "pattern").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
        starts, gain, full = now.copy(), np.zeros(len(now)), np.zeros(now.shape[:2], bool)
        for r in sorted(totals.collect()):  # a row for each start and pattern
            sums = np.array(r.sums, float)
            starts[r.start, r.pattern], full[r.start, r.pattern] = sums / r.n, True
            gain[r.start] += sums @ sums / r.n
        for s, p in np.argwhere(~full):
            starts[s, p] = spare[nearest(spare, starts[s][full[s]])[1].argmax()]
            full[s, p] = True
        # The sum of squares is a constant less the gain, and falls as long as a centre moves.
        falls = (starts != now).any((1, 2)) & (-gain < before)
        before = -gain
        if not falls.any():
            return starts[before.argmin()]


def return_patterns(
    activity: DataFrame, vessels: DataFrame, config: StudyConfig = TOTAL, patterns: int = 4, sample: int = 2000, tries: int = 60
) -> DataFrame:
    """Vessels in ``patterns`` groups of alike changes in days at sea after the shock, week by week.

    Pattern 1 lost most days. ``distance`` is that from the mean of the vessel's pattern. Only vessels with activity in
    the shock year and in another study year have a row. There are fewer patterns if there are fewer different courses.

    The search starts from divisions of at most ``sample`` different courses, and goes on over all vessels.
    """
    changes = cut_lineage(weekly_changes(activity, vessels, config))
    chosen = changes.groupBy("steps").agg(F.count(F.lit(1)).alias("n")).orderBy(F.xxhash64("steps"), "steps").limit(sample).collect()
    parts = parts_of_a_day(config)
    result = "vessel_rnpa string, changes array<double>, pattern int, distance double"
    if not chosen:
        return changes.sparkSession.createDataFrame([], result)
    x, weight = np.array([r.steps for r in chosen]), np.array([r.n for r in chosen], float)
    centres = settled_centres(changes, first_centres(x, weight, min(patterns, len(x)), tries, keep=4), x)
    rank = np.empty(len(centres), np.int32)
    rank[sorted(range(len(centres)), key=lambda p: (centres[p].sum(), *centres[p]))] = np.arange(1, len(centres) + 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _vectors(batch)
            own, gap = nearest(steps, centres)
            columns = [batch.column("vessel_rnpa"), pa.array(list(steps / parts)), pa.array(rank[own]), pa.array(np.sqrt(gap) / parts)]
            yield pa.RecordBatch.from_arrays(columns, ["vessel_rnpa", "changes", "pattern", "distance"])

    return changes.select("vessel_rnpa", "steps").mapInArrow(place, result)
