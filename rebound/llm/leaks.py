"""Find test items that training documents contain.

The test items are the indexed side: an inverted index with BM25 scores. Every passage of every
training document is a query against it. An item's score is a share of what the item scores
against itself, so one threshold fits short and long items, and all items above it count, not
the best few.

Block-max WAND keeps this cheap. The index has, for each term, its highest score in each block of
items. A passage whose terms can't reach the threshold even with these is passed over; of the
others, only the blocks that can are scored. Nothing above the threshold is missed.

Items found this way are compared with the text: the question and the answer must both be there.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.text import WORD_BREAKS, as_bytes, byte_values, slices, span_hashes, window_hashes, word_spans
from rebound.session import cut_lineage

#: Words between the starts of passages; a passage has twice as many, so every run of this many lies in one.
STEP = 32
#: Parts of items in a block.
BLOCK = 8
#: Characters of test items in one index (tens of MB); more items make more indexes and passes.
INDEX_CHARS = 500_000
K1, B = 1.2, 0.75

_ANSWER = re.compile(r"\n\s*(?:answer|a)\s*:\s*", re.IGNORECASE)
_SENTENCE = re.compile(r"(?<=[.?!])\s+(?=\S)")
#: Signs of ASCII part words as white space does.
_BREAKS = np.zeros(256, bool)
_BREAKS[[*WORD_BREAKS, *(i for i in range(33, 127) if not chr(i).isalnum())]] = True


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case without signs, and the first word of each text (plus the end)."""
    data, offsets = as_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    start, end, first = word_spans(data, offsets, _BREAKS)
    return span_hashes(byte_values(data), start, end), first


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item: at a line that starts the answer, else before its last sentence or last third."""
    if (mark := _ANSWER.search(text)) and text[: mark.start()].strip():
        return text[: mark.start()], text[mark.end() :]
    ends = [m.end() for m in _SENTENCE.finditer(text)]
    if ends:
        return text[: ends[-1]], text[ends[-1] :]
    words = text.split()
    cut = max(1, 2 * len(words) // 3)
    return " ".join(words[:cut]), " ".join(words[cut:])


@dataclass
class ItemIndex:
    """BM25 postings of item parts, with the highest score of each term in each block."""

    ids: pa.Array
    questions: list[np.ndarray]  # word hashes
    answers: list[np.ndarray]
    terms: np.ndarray  # sorted hashes
    item_of_part: np.ndarray
    most: np.ndarray  # of each term anywhere
    block_most: np.ndarray  # of each term in each block
    first_posting: np.ndarray  # of each (term, block)
    part: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class ItemStatistics:
    """What BM25 has to know about all items, also where these are spread over several indexes."""

    parts: int
    words: int
    found_in: dict[int, int]  # parts that hold a term


def item_parts(texts: list[str]) -> tuple[list[list[np.ndarray]], list[tuple[int, np.ndarray]]]:
    """Word hashes of all questions and answers, and items as parts of at most ``STEP`` words."""
    halves = [question_and_answer(text or "") for text in texts]
    hashes = []
    for side in (0, 1):
        words, first = plain_words(pa.array([h[side] for h in halves], pa.string()))
        hashes.append([words[a:b] for a, b in zip(first[:-1], first[1:])])
    parts: list[tuple[int, np.ndarray]] = []
    for item, (question, answer) in enumerate(zip(*hashes)):
        words = np.concatenate([question, answer])
        if len(words):
            parts += [(item, p) for p in np.array_split(words, math.ceil(len(words) / STEP))]
    return hashes, parts


def build_index(ids: pa.Array, texts: list[str], over_all: ItemStatistics | None = None) -> ItemIndex:
    """Index items by parts, so that a passage can hold each part whole.

    ``over_all`` describes all items, if these are only some of them.
    """
    hashes, parts = item_parts(texts)
    counts = [Counter(p.tolist()) for _, p in parts]
    if over_all is None:
        over_all = ItemStatistics(len(parts), sum(len(p) for _, p in parts), Counter(t for c in counts for t in c))
    found_in = over_all.found_in
    terms = np.array(sorted({t for c in counts for t in c}), np.uint64)
    n, usual = max(over_all.parts, 1), over_all.words / max(over_all.parts, 1)
    n_blocks = max(1, math.ceil(len(parts) / BLOCK))
    rows = []
    for part, count in enumerate(counts):
        size = K1 * (1 - B + B * len(parts[part][1]) / usual)
        scores = {t: math.log(1 + (n - found_in[t] + 0.5) / (found_in[t] + 0.5)) * c * (K1 + 1) / (c + size) for t, c in count.items()}
        own = sum(scores.values())
        rows += [(t, part, s / own) for t, s in scores.items()]
    term = np.searchsorted(terms, np.array([r[0] for r in rows], np.uint64))
    part = np.array([r[1] for r in rows], np.int64)
    score = np.array([r[2] for r in rows])
    cell = term * n_blocks + part // BLOCK
    order = np.argsort(cell, kind="stable")
    block_most = np.zeros(len(terms) * n_blocks, np.float32)
    np.maximum.at(block_most, cell, np.nextafter(score.astype(np.float32), np.float32(2)))
    block_most = block_most.reshape(len(terms), n_blocks)
    return ItemIndex(
        ids, hashes[0], hashes[1], terms, np.array([i for i, _ in parts], np.int64), block_most.max(1, initial=0), block_most,
        np.searchsorted(cell[order], np.arange(len(terms) * n_blocks + 1)), part[order], score[order],
    )


def retrieve(index: ItemIndex, words: np.ndarray, first: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """All (document, first word of the passage, item, score) with a score of at least the threshold."""
    nothing = tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, float))
    if not len(index.terms) or not len(words):
        return nothing
    term = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[term] == words)
    # Steps are numbered through all documents; a passage is a step and the next one of its document.
    sizes = np.diff(first)
    steps = -(-sizes // STEP)
    first_step = np.cumsum(steps) - steps
    doc = np.repeat(np.arange(len(sizes)), sizes)[known]
    step = first_step[doc] + (known - first[doc]) // STEP
    n_terms = len(index.terms)
    term, later = term[known], step > first_step[doc]
    # Each distinct term of a passage counts once.
    pairs = np.unique(np.concatenate([step * n_terms + term, (step[later] - 1) * n_terms + term[later]]))
    passage, term = np.divmod(pairs, n_terms)
    n_steps = int(steps.sum())
    could = np.bincount(passage, index.most[term], n_steps) >= threshold
    keep = could[passage]
    passage, term = passage[keep], term[keep]
    if not len(passage):
        return nothing
    begins = np.flatnonzero(np.diff(passage, prepend=-1))
    n_blocks = index.block_most.shape[1]
    found = []
    for at in range(0, len(begins), 4096):
        cut = begins[at : at + 4096]
        stop = begins[at + 4096] if at + 4096 < len(begins) else len(passage)
        bounds = np.add.reduceat(index.block_most[term[cut[0] : stop]], cut - cut[0], axis=0)
        query, block = np.nonzero(bounds >= threshold)
        if not len(query):
            continue
        # The postings of the passage's terms in these blocks.
        size = np.diff(np.append(cut, stop))[query]
        which = np.repeat(np.arange(len(query)), size)
        entry = cut[query][which] + np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
        cell = term[entry] * n_blocks + block[which]
        size = index.first_posting[cell + 1] - index.first_posting[cell]
        owner = np.repeat(which, size)
        posting = np.repeat(index.first_posting[cell] - (np.cumsum(size) - size), size) + np.arange(len(owner))
        scores = np.bincount(owner * BLOCK + index.part[posting] % BLOCK, index.score[posting], len(query) * BLOCK)
        good = np.flatnonzero(scores >= threshold)
        q = good // BLOCK
        found.append((passage[cut[query[q]]], index.item_of_part[block[q] * BLOCK + good % BLOCK], scores[good]))
    if not found:
        return nothing
    passage, item, score = map(np.concatenate, zip(*found))
    doc = np.searchsorted(first_step, passage, "right") - 1
    return doc, (passage - first_step[doc]) * STEP, item, score


def share_found(words: np.ndarray, text: np.ndarray, run: int = 5) -> float:
    """Share of words that lie in runs of ``run`` words (all of them, if fewer) that the text has too."""
    run = min(run, len(words))
    if not run:
        return 1.0
    own, at = window_hashes(words, np.array([0, len(words)]), run)
    there, _ = window_hashes(text, np.array([0, len(text)]), run)
    covered = np.zeros(len(words), bool)
    for start in at[np.isin(own, there)].tolist():
        covered[start : start + run] = True
    return float(covered.mean())


def _indexes(items: DataFrame, text: str, index_chars: int) -> list:
    """Broadcast indexes over all different items, each of at most about ``index_chars`` characters or a single longer item.

    Equal items are one, known by the hash ``item_id`` of :func:`_text_id`. Terms are counted over all items in Spark, so a
    score doesn't depend on how many indexes there are.
    """
    texts = items.select(F.col(text).cast("string").alias("text")).where("text is not null").distinct()
    n = math.ceil((texts.agg(F.sum(F.char_length("text"))).first()[0] or 0) / index_chars) or 1
    texts = texts.withColumn("index", F.pmod(F.xxhash64("text"), F.lit(n)))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = batch.column("index").to_pylist()
            parts = item_parts(batch.column("text").to_pylist())[1]
            found = [np.unique(words).view(np.int64) for _, words in parts]
            columns = [index[item] for item, _ in parts], [len(words) for _, words in parts], found
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64())))], ["index", "words", "terms"])

    parts = cut_lineage(texts.mapInArrow(terms, "index long, words long, terms array<long>"))
    n_parts, n_words = parts.agg(F.count(F.lit(1)), F.coalesce(F.sum("words"), F.lit(0))).first()
    single = parts.select("index", F.explode("terms").alias("term"))
    often = single.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    made = []
    for k in range(n):  # one index at a time passes through the driver
        rows = texts.where(F.col("index") == k).select(_text_id("text"), "text").orderBy("text").collect()
        counts = single.where(F.col("index") == k).select("term").distinct().join(often, "term").toArrow()
        found_in = dict(zip(counts["term"].to_numpy().view(np.uint64).tolist(), counts["n"].to_pylist()))
        ids = pa.array([r[0] for r in rows], pa.string())
        index = build_index(ids, [r[1] for r in rows], ItemStatistics(n_parts, n_words, found_in))
        made.append(items.sparkSession.sparkContext.broadcast(index))
    return made


def _text_id(text: str):
    return F.md5(F.col(text).cast("string"))


def _found(texts: pa.Array, index: ItemIndex, threshold: float, min_overlap: float) -> Iterator[tuple]:
    """(row, item, score, first word of the best passage, overlap of question and of answer)."""
    for a, z in slices(texts):
        words, first = plain_words(texts.slice(a, z - a))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for doc, word, item, score in zip(*(x.tolist() for x in retrieve(index, words, first, threshold))):
            sides = index.questions[item], index.answers[item]
            # An item of several parts may start before this passage and end after it.
            around = sum(map(len, sides))
            begin = first[doc] + word
            near = words[max(first[doc], begin - around) : min(first[doc + 1], begin + 2 * STEP + around)]
            shares = tuple(share_found(side, near) for side in sides)
            if min(shares) >= min_overlap:
                best[doc, item] = max(best.get((doc, item), (0.0, 0)), (score, -word, *shares))
        for (doc, item), (score, word, *shares) in best.items():
            yield a + doc, item, score, -word, *shares


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.5,
    min_overlap: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Documents that contain a test item: one row per row of ``documents`` and item found in it.

    ``score``: best BM25 score of a passage, as a share of the item's own; ``word``: where that
    passage starts; ``question_overlap`` and ``answer_overlap``: shares of their words that
    the text around it has in common runs of five, both at least ``min_overlap``.

    Null or empty texts and items without words match nothing. Repeated documents and items
    each give their rows; null keys stay null; other columns are ignored.
    """
    if key == item_key:
        raise ValueError("documents and items need different key names")
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    key_type = source.schema[0].dataType.simpleString()
    names = ["key", "item", "score", "word", "question_overlap", "answer_overlap"]
    schema = f"key {key_type}, item string, score double, word long, question_overlap double, answer_overlap double"

    def against(shared) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if rows := list(_found(batch.column("text"), shared.value, threshold, min_overlap)):
                    doc, item, *rest = zip(*rows)
                    keys = batch.column("key").take(pa.array(doc, pa.int64()))
                    ids = shared.value.ids
                    yield pa.RecordBatch.from_arrays([keys, ids.take(pa.array(item, pa.int64())), *map(pa.array, rest)], names)

        return source.mapInArrow(search, schema)

    found = functools.reduce(DataFrame.unionByName, map(against, _indexes(items, item_text, index_chars)))
    named = items.select(_text_id(item_text).alias("item"), F.col(item_key).alias("name"))
    return found.join(named, "item").select(F.col("key").alias(key), F.col("name").alias(item_key), *names[2:])


def without_leaks(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.5,
    min_overlap: float = 0.8,
    text: str = "text",
    item_text: str = "text",
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """The rows of ``documents`` in which :func:`find_leaks` finds nothing, with all their columns."""
    place = documents.columns.index(text)

    def against(rows: DataFrame, shared) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, *_ in _found(batch.column(place), shared.value, threshold, min_overlap)]] = False
                yield batch.filter(pa.array(clean))

        return rows.mapInArrow(keep, documents.schema)

    return functools.reduce(against, _indexes(items, item_text, index_chars), documents)
