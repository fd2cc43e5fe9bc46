"""Group documents that are copies of each other, exact or nearly so.

The signature is Order MinHash. A text is the sequence of its runs of five words, each labelled
with how often it came before. A sketch takes the two of them that a random order puts first and
keeps them in the order of the text. Two texts agree in a sketch as often as their runs *and the
order of these* agree, so it follows edit similarity, not just shared words. Texts that agree in
all sketches of a band are candidates, and a banded alignment of their runs decides.

No step compares all members of a group. Texts that meet many others are *central*: they have few
changes of their own, so most of their group is similar to them. Each text is first compared with
the most central one that it meets, and buckets whose texts are then all near the same one are
done. In the others, all texts that this doesn't link are compared: pair by pair where few meet, and
with the most central ones where many do. Texts of large buckets that are in different classes even
then are matched by their rarest runs, which leaves out no pair that is similar enough. Exact copies
are one text from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.llm.leaks import plain_words
from rebound.llm.sieve import marked
from rebound.llm.text import mixed, slices, window_hashes
from rebound.session import cut_lineage

#: Words in a run.
RUN = 5
#: Bands, and sketches in each. Texts with a similarity of 0.8 meet in some band 99.7 % of the time.
BANDS, ROWS = 20, 3
#: Texts in a bucket that are compared pair by pair.
FEW = 16
#: Central texts of a larger bucket that the others are compared with first.
CENTRAL = 8
#: Places by which the first try of an alignment lets runs be apart; each further one doubles it.
NARROW = 256

_SALTS = np.random.default_rng(20190705).integers(1, 1 << 63, (2, BANDS * ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def labelled_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of words with their occurrence numbers, and each text's first run.

    Words are in lower case without signs. A text of fewer words is one run.
    """
    words, first = plain_words(texts)
    sizes = np.diff(first)
    hashes, at = window_hashes(words, first, RUN)
    doc = np.searchsorted(first, at, "right") - 1
    short = np.flatnonzero((sizes > 0) & (sizes < RUN))
    if len(short):
        own = [window_hashes(words[first[d] : first[d + 1]], np.array([0, sizes[d]]), int(sizes[d]))[0][0] for d in short]
        doc = np.concatenate([doc, short])
        hashes = np.concatenate([hashes, np.array(own, np.uint64)])
        order = np.argsort(doc, kind="stable")
        doc, hashes = doc[order], hashes[order]
    # The second and later occurrences of a run in a text are runs of their own.
    inside = hashes ^ mixed(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(inside, kind="stable")
    new = np.diff(inside[order], prepend=~inside[order[:1]]) != 0
    begin = np.flatnonzero(new)
    times = np.arange(len(order)) - np.repeat(begin, np.diff(np.append(begin, len(order))))
    again = times > 0
    hashes = hashes.copy()
    hashes[order[again]] = mixed(hashes[order[again]] + times[again].astype(np.uint64))
    return hashes, np.searchsorted(doc, np.arange(len(texts) + 1))


def band_keys(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` hashes for each text that has a run, in their order."""
    full = np.flatnonzero(np.diff(first))
    begin = first[full]
    sizes = np.diff(np.append(begin, len(runs)))
    keys = np.zeros((len(full), BANDS), np.uint64)
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    for k in range(BANDS * ROWS):
        rank = (runs ^ _SALTS[0, k]) * _SALTS[1, k]
        rank ^= rank >> np.uint64(31)
        pair = []
        for _ in range(2):
            least = np.minimum.reduceat(rank, begin)
            at = np.flatnonzero(rank == np.repeat(least, sizes))
            owner = np.searchsorted(begin, at, "right") - 1
            at = at[np.unique(owner, return_index=True)[1]]
            pair.append(at)
            rank[at] = top
        a, b = np.minimum(*pair), np.maximum(*pair)
        keys[:, k // ROWS] = mixed(keys[:, k // ROWS] * np.uint64(31) + mixed(runs[a]) * np.uint64(3) + runs[b])
    return keys


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Runs that an alignment of both sequences matches, as a share of all runs of both.

    A sequence holds each labelled run once. The result is 0 if it would be below ``least``. The
    alignment first leaves out pairs of places that lie far apart. If it matches too few, that bound is
    doubled, up to what texts of this similarity allow. So the time for nearly equal texts grows with their
    length, and the result for texts with long moved parts may be a little low, but never below ``least`` by that.
    """
    n, m = len(a), len(b)
    need = math.ceil(least / (1 + least) * (n + m) - 1e-9)  # matches for that similarity
    if min(n, m) < need:
        return 0.0
    if n == m and (a == b).all():
        return 1.0
    if len(np.intersect1d(a, b)) < need:
        return 0.0
    short = min(n, m)
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[::-1][: short - head] != b[::-1][: short - head])
    tail = int(differ[0]) if len(differ) else short - head
    a, b = a[head : n - tail], b[head : m - tail]
    places = {run: i for i, run in enumerate(a.tolist())}
    at = [places.get(run, -1) for run in b.tolist()]
    widest = int(max(n, m) - need) + 1
    band = min(NARROW, widest)
    while (matched := head + tail + _banded_matches(at, band)) < need and band < widest:
        band = min(2 * band, widest)
    return matched / (n + m - matched) if matched >= need else 0.0


def _banded_matches(at: list[int], band: int) -> int:
    """Length of the longest common subsequence, given where each element of the one sequence is in the other.

    Places may differ by ``band`` at most. This is the bit-parallel method, which treats a row of the alignment
    as one number, with a cleared bit for each match. A row only holds the places that are inside the band.
    """
    width = 2 * band + 1
    row = whole = (1 << width) - 1  # bit i is place j - band + i
    matched = 0
    for j, place in enumerate(at):
        if place >= 0 and 0 <= (i := place - j + band) < width:
            kept = row & (1 << i)
            row = ((row + kept) | (row - kept)) & whole
        matched += not row & 1
        row = row >> 1 | 1 << (width - 1)
    return matched + width - row.bit_count()


def _by_text(texts: DataFrame, schema: str, describe) -> DataFrame:
    """Rows of ``describe`` (from texts to columns, and which texts have any), about once per ``id``.

    A task leaves out texts that it has just seen, so that those with very many copies hardly count.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            ids = batch.column("id").to_pylist()
            new = [i for i, key in enumerate(ids) if key not in seen and not seen.add(key)]
            if len(seen) > 200_000:
                seen.clear()
            batch = batch.take(pa.array(new, pa.int64()))
            for a, z in slices(batch.column("text")):
                part = batch.slice(a, z - a)
                runs, first = labelled_runs(part.column("text"))
                if len(runs):
                    full = pa.array(np.flatnonzero(np.diff(first)))
                    yield pa.RecordBatch.from_arrays([part.column("id").take(full), describe(runs, first)], ["id", "value"])

    return texts.mapInArrow(each, f"id binary, value {schema}").groupBy("id").agg(F.first("value").alias("value"))


def _bands(runs: np.ndarray, first: np.ndarray) -> pa.Array:
    keys = band_keys(runs, first).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())


def _all_runs(runs: np.ndarray, first: np.ndarray) -> pa.Array:
    ends = np.unique(first).astype(np.int32)  # texts without runs have no row
    return pa.ListArray.from_arrays(ends, runs.view(np.int64))


def _linked(pairs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar enough."""
    both = pairs.join(runs.withColumnsRenamed({"id": "a", "runs": "runs_a"}), "a")
    both = both.join(runs.withColumnsRenamed({"id": "b", "runs": "runs_b"}), "b").select("a", "b", "runs_a", "runs_b")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column("runs_a"), batch.column("runs_b")
            good = [
                i
                for i in range(len(batch))
                if aligned_similarity(x[i].values.to_numpy(), y[i].values.to_numpy(), similarity)
            ]
            yield batch.select(["a", "b"]).take(pa.array(good, pa.int64()))

    return both.mapInArrow(align, "a binary, b binary")


def _components(links: DataFrame) -> DataFrame:
    """``id`` and ``class`` (the lowest id) of all ends of links.

    Every text moves its links to the lowest text it knows of, first those to higher texts, then
    those to lower ones, until each class is a star around its lowest text.
    """

    def star(edges: DataFrame, higher: bool) -> DataFrame:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        if higher:
            lowest = lowest.select("a", F.least("a", "low").alias("low"))
            moved = edges.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = edges.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        return moved.where("a != b").distinct()

    def size(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = cut_lineage(star(star(both, higher=True), higher=False))
        if (now := size(edges)) == before:
            break
        before = now
    edges = edges.withColumnsRenamed({"a": "id", "b": "class"})
    return edges.unionByName(edges.select(F.col("class").alias("id"), "class").distinct())


def _rare_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of ``texts`` (``id``, ``class``, ``runs``) in different classes that may be similar enough.

    All texts put their runs in one order, rare ones first. Two texts can only have as many runs in
    common as each has left from the first common one on. So similar texts have a common run near the
    start of both, and nearer in the shorter one. This holds in any order; with rare runs first, texts
    that share just a common passage hardly meet.
    """
    share = similarity / (1 + similarity)
    single = texts.select("id", "class", F.size("runs").cast("long").alias("size"), F.explode("runs").alias("run"))
    often = cut_lineage(single.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    # Runs that only one text has come first. They match nothing, so it is enough to know how many there are.
    common = marked(single, often, "run").where("_may").drop("_may").join(often, "run")
    own = Window.partitionBy("id")
    place = F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("n", "run")) - 1
    rare = common.withColumn("left", F.col("size") - place).where(F.col("left") >= similarity * F.col("size") - 1e-6).drop("n")
    rare = cut_lineage(rare.withColumn("early", F.col("left") >= 2 * share * F.col("size") - 1e-6))
    # Texts of the class that most texts with a run are in are only compared with the others.
    usual = F.mode(F.xxhash64("class"), deterministic=True).alias("usual")
    useful = rare.groupBy("run").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.max("early").alias("any"), usual)
    useful = useful.where("low != high and any").select("run", "usual")
    rare = rare.join(useful, "run").withColumn("other", F.xxhash64("class") != F.col("usual")).drop("usual")
    rare = cut_lineage(rare)

    def meet(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        x, y = shorter.alias("x"), longer.alias("y")
        enough = share * (F.col("x.size") + F.col("y.size")) - 1e-6
        fits = (F.col("x.size") <= F.col("y.size")) & (F.least("x.left", "y.left") >= enough)
        both = x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.class") != F.col("y.class")) & fits)
        return both.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))

    early = rare.where("early")
    return meet(early.where("other"), rare).unionByName(meet(early.where("not other"), rare.where("other"))).distinct()


def text_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``id`` (MD5 of the text) and ``class`` of each distinct text that is nearly another one."""
    texts = documents.where("id is not null")
    bands = cut_lineage(_by_text(texts, "array<long>", _bands))
    members = bands.select("id", F.posexplode("value")).select("id", F.xxhash64("pos", "col").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = cut_lineage(members.join(shared, "bucket"))
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    members = cut_lineage(members.join(weights, "id"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("weight"), "id"))
    central = members.withColumn("place", place).where(F.col("place") <= CENTRAL)
    central = cut_lineage(central.select("bucket", "place", F.struct("weight", "id").alias("hub")))
    # Texts that meet no other are left out before their runs are moved.
    meeting = cut_lineage(weights.select("id"))
    runs = _by_text(marked(texts, meeting, "id").where("_may"), "array<long>", _all_runs).withColumnRenamed("value", "runs")
    runs = cut_lineage(runs.join(meeting, "id", "left_semi"))

    # First each text with the most central one that it meets.
    first = members.join(central.where("place = 1"), "bucket").groupBy("id").agg(F.max("hub").alias("hub"))
    tried = cut_lineage(first.select("id", F.col("hub.id").alias("hub")).where("id != hub"))
    near = cut_lineage(_linked(tried.select(F.col("id").alias("a"), F.col("hub").alias("b")), runs, similarity))

    # Then texts that are not both near the same central one, or one near the other.
    placed = members.select("bucket", "id", "n").join(near.select(F.col("a").alias("id"), F.col("b").alias("class")), "id", "left")
    placed = placed.withColumn("class", F.coalesce("class", "id"))
    several = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    placed = cut_lineage(placed.join(several.select("bucket"), "bucket", "left_semi"))
    few = placed.where(F.col("n") <= FEW).select("bucket", F.col("id").alias("b"), F.col("class").alias("class_b"))
    hubs = placed.where(F.col("n") > FEW).join(central.select("bucket", F.col("hub.id").alias("id")), ["bucket", "id"])
    others = few.unionByName(hubs.select("bucket", F.col("id").alias("b"), F.col("class").alias("class_b")))
    pairs = placed.join(others, "bucket").where("class != class_b")
    pairs = cut_lineage(pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct())
    classes = _components(near.unionByName(_linked(pairs, runs, similarity)))

    # Last, texts of large buckets that are in different classes even now.
    crowded = placed.where(F.col("n") > FEW).select("bucket", "id").join(classes, "id", "left")
    crowded = crowded.withColumn("class", F.coalesce("class", "id"))
    several = crowded.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    crowded = cut_lineage(crowded.join(several, "bucket", "left_semi").select("id", "class").distinct())
    if crowded.isEmpty():
        return classes
    pairs = cut_lineage(_rare_pairs(cut_lineage(crowded.join(runs, "id")), similarity))
    links = cut_lineage(_linked(pairs, runs, similarity))
    if links.isEmpty():
        return classes
    known = classes.where("id != class").select(F.col("id").alias("a"), F.col("class").alias("b"))
    return _components(known.unionByName(links))


def near_copies(documents: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with the class of copies it belongs to; one row per row of ``documents``.

    ``class_id`` is the lowest key in the class, and ``copies`` the number of rows in it.
    ``first_copy`` is true for one row with that key, also where rows repeat.

    Texts are in a class if a chain of texts links them, each similar to the next. A text without
    words is like no other: null, empty or blank, each row is a class of its own, with
    ``class_id`` its own key. A null key is the lowest only where a class has no other. No documents give no rows.
    """
    row = F.monotonically_increasing_id()
    blank = ~F.col("text").rlike(r"[^\x00-\x20]")
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    rows = rows.withColumn("id", F.when(~blank, F.unhex(F.md5("text"))))
    classes = text_classes(rows.select("id", "text"), similarity)
    placed = rows.select("key", "id", row.alias("row")).join(classes, "id", "left")
    # A text that is nearly no other is its own class.
    placed = cut_lineage(placed.select("key", "row", F.coalesce("class", "id").alias("class")))
    best = F.min(F.struct(F.col("key").isNull().alias("none"), "key", "row")).alias("best")
    heads = placed.where("class is not null").groupBy("class").agg(best, F.count(F.lit(1)).alias("copies"))
    grouped = placed.join(heads, "class", "left")
    alone = F.col("class").isNull()
    return grouped.select(
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("best.key")).alias("class_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("copies"),
        (alone | (F.col("row") == F.col("best.row"))).alias("first_copy"),
    )
