"""Quality rules over whole texts: counts that must hold, and labelled lines.

A linear-chain conditional random field labels every line of a text as content or boilerplate,
looking at the line and at its neighbours; Viterbi decoding finds the most likely labels. A
document stays if enough of its words are content.

The field is fitted here on documents that are known to be good or bad. Only whole documents
are labelled, and a bad one also has ordinary lines. So a classifier of single lines comes
first: lines of bad documents that it takes for ordinary count as content when the field is fitted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.text import as_bytes, byte_span_hashes, counts_within, mixed, slices, window_hashes, word_spans

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Words in a repeated window.
WINDOW = 5
#: Lines of one document that a fit looks at together; a longer document gives several runs.
RUN = 32

FEATURES = (
    "always", "symbols per word", "capitals", "digits", "marks", "repeated words", "repeated line",
    "short line", "long line", "long words", "words ending in a letter",
)

_SYMBOL, _CAPITAL, _DIGIT, _MARK, _LETTER, _HEAD = np.zeros((6, 256), bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_CAPITAL[ord("A") : ord("Z") + 1] = True
_DIGIT[ord("0") : ord("9") + 1] = True
_MARK[[ord(c) for c in "!?:;=_/\\{}[]()@^~+"]] = True
_LETTER[ord("a") : ord("z") + 1] = True
_LETTER[ord("A") : ord("Z") + 1] = True
_LETTER[0x80:] = True
_HEAD[:0x80] = _HEAD[0xC0:] = True  # first byte of a code point


@dataclass
class Lines:
    """A slice of documents as arrays: counts per document, and the lines that hold a word."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    first: np.ndarray  # first line of each document, and the end
    words: np.ndarray  # of each line
    features: np.ndarray


def _totals(flags: np.ndarray) -> np.ndarray:
    """How many flags come before each place."""
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def _repeated_words(hashes: np.ndarray, first_word: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which words are within windows that the same document holds twice or more."""
    windows, at = window_hashes(hashes, first_word, WINDOW)
    windows ^= np.repeat(own, np.diff(np.searchsorted(at, first_word)))
    ranked = np.sort(windows)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    covers = np.zeros(len(hashes) + WINDOW + 1, np.int8)
    if len(twice):
        at = at[twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows]
        covers[at] += 1
        covers[at + WINDOW] -= 1
    return np.cumsum(covers, dtype=np.int8)[: len(hashes)] > 0


def read_lines(texts: pa.Array) -> Lines:
    data, offsets = as_bytes(texts)
    start, end, first_word = word_spans(data, offsets)
    n_docs, n_words = len(texts), len(start)
    own = mixed(np.arange(1, n_docs + 1, dtype=np.uint64))  # keeps equal lines of two documents apart
    chars = _totals(counts_within(_HEAD, data, start, end))
    repeated = _totals(_repeated_words(byte_span_hashes(data, start, end), first_word, own))

    # Lines end at \n or with the text; those without a word are left out.
    line_start = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets[:-1])
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    doc_end = offsets[np.searchsorted(offsets, line_start, "right")]
    line_end = np.minimum(line_end, doc_end)
    line_end -= (data[line_end - 1] == 0x0A) & (line_end > line_start)
    w0, w1 = np.searchsorted(start, line_start), np.searchsorted(start, line_end)
    full = w1 > w0
    line_start, line_end, w0, w1 = line_start[full], line_end[full], w0[full], w1[full]
    first = np.searchsorted(w0, first_word)
    again = np.ones(len(w0), bool)
    again[np.unique(byte_span_hashes(data, line_start, line_end) ^ np.repeat(own, np.diff(first)), return_index=True)[1]] = False

    words = w1 - w0
    n_chars = np.maximum(chars[w1] - chars[w0], 1)

    held = lambda kind: counts_within(kind, data, line_start, line_end)
    ends = _totals(_LETTER[data[end - 1]]) if n_words else np.zeros(1, np.int64)
    features = np.stack(
        [
            np.ones(len(words)),
            np.minimum(held(_SYMBOL) / words, 2),
            held(_CAPITAL) / n_chars,
            held(_DIGIT) / n_chars,
            np.minimum(4 * (held(_MARK) / n_chars), 1),
            (repeated[w1] - repeated[w0]) / words,
            again,
            words < 4,
            words > 40,
            np.minimum(n_chars / words / 20, 1),
            (ends[w1] - ends[w0]) / words,
        ],
        1,
    ).astype(np.float32)
    per_doc = lambda before: np.diff(before[first_word])
    return Lines(
        np.diff(first_word), per_doc(chars), counts_within(_SYMBOL, data, offsets[:-1], offsets[1:]), np.diff(_totals(again)[first]),
        per_doc(repeated), first, words, features,
    )


@dataclass(frozen=True)
class LineField:
    """A fitted field: feature weights towards boilerplate, and scores of staying and switching.

    ``move[a][b]``: score of label b after label a; 0 is content, 1 is boilerplate.
    """

    weights: tuple[float, ...]
    move: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """True for each boilerplate line, by Viterbi decoding of each document.

        With two labels, all that counts of the way to a line is the lead of boilerplate over content there.
        """
        (cc, cb), (bc, bb) = self.move
        score = (features @ np.array(self.weights)).tolist()
        out = np.zeros(len(score), bool)
        for a, z in itertools.pairwise(first.tolist()):
            if a == z:
                continue
            leads = [score[a]]
            for s in score[a + 1 : z]:
                to_content, to_boiler = leads[-1] + bc, leads[-1] + bb
                leads.append(s + (to_boiler if to_boiler > cb else cb) - (to_content if to_content > cc else cc))
            label = leads.pop() > 0
            labels = [label]
            for lead in reversed(leads):
                label = lead + bb > cb if label else lead + bc > cc
                labels.append(label)
            out[a:z] = labels[::-1]
        return out


#: Used when nothing is labelled: every line is content.
NO_FIELD = LineField((-1.0, *[0.0] * (len(FEATURES) - 1)), ((0.0, 0.0), (0.0, 0.0)))


def fit_field(features: np.ndarray, first: np.ndarray, bad: np.ndarray, steps: int = 150) -> LineField:
    """Fit the field on documents known as good or bad, by gradient ascent on the likelihood."""
    lines = np.repeat(bad, np.diff(first))
    if not lines.any() or lines.all():
        return NO_FIELD
    # Single lines first. Both kinds of document count alike.
    weights = np.zeros(features.shape[1])
    balance = np.where(lines, 0.5 / lines.mean(), 0.5 / (1 - lines.mean())) / len(lines)
    for _ in range(4 * steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        weights += 2.0 * (features.T @ ((lines - p) * balance) - 1e-4 * weights)
    labels = lines & (features @ weights > 0)

    # Runs of lines, padded to equal length, go through the field side by side.
    runs = [(a, min(a + RUN, z)) for s, z in zip(first[:-1], first[1:]) for a in range(s, z, RUN)]
    at = np.zeros((len(runs), RUN), np.int64)
    real = np.zeros((len(runs), RUN), bool)
    for r, (a, z) in enumerate(runs):
        at[r, : z - a], real[r, : z - a] = range(a, z), True
    x, y = features[at], labels[at] & real
    both = real[:, 1:] & real[:, :-1]
    seen = np.array([[(both & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    move = np.zeros((2, 2))
    speed = [np.zeros_like(weights), np.zeros_like(move)]
    for _ in range(steps):
        score = np.stack([np.zeros(x.shape[:2]), x @ weights], 2)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, RUN):
            into = np.logaddexp(forward[:, t - 1, :1] + move[0], forward[:, t - 1, 1:] + move[1])
            forward[:, t] = np.where(real[:, t, None], into + score[:, t], forward[:, t - 1])
        for t in range(RUN - 2, -1, -1):
            later = backward[:, t + 1] + score[:, t + 1]
            out = np.logaddexp(later[:, :1] + move[:, 0], later[:, 1:] + move[:, 1])
            backward[:, t] = np.where(real[:, t + 1, None], out, 0)
        whole = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        boiler = np.exp(forward[..., 1] + backward[..., 1] - whole[:, None]) * real
        later = score[:, 1:] + backward[:, 1:]
        pairs = np.exp(forward[:, :-1, :, None] + move + later[:, :, None, :] - whole[:, None, None, None])
        expected = (pairs * both[..., None, None]).sum((0, 1))
        for k, (value, gradient) in enumerate(
            ((weights, np.einsum("rt,rtf->f", y - boiler, x)), (move, seen - expected))
        ):
            speed[k] = 0.9 * speed[k] + 0.5 * (gradient / real.sum() - 1e-4 * value)
            value += speed[k]
    return LineField(tuple(weights.tolist()), tuple(map(tuple, move.tolist())))


def learn_field(documents: DataFrame, labels: DataFrame, sample: int = 1000) -> LineField:
    """Fit the field on at most ``sample`` good and ``sample`` bad documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 for a bad document). The sample is the same in
    every run: the documents whose ids hash lowest. Only the features of their lines leave Spark.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * sample rows of two numbers
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, z in slices(batch.column("text")):
                part = read_lines(batch.column("text").slice(a, z - a))
                rows = [part.features[i:j].tobytes() for i, j in zip(part.first[:-1], part.first[1:])]
                quality = batch.column("quality").slice(a, z - a)
                ids = batch.column("doc_id").slice(a, z - a).cast(pa.string())
                yield pa.RecordBatch.from_arrays([ids, quality.cast(pa.int32()), pa.array(rows, pa.binary())], ["doc_id", "quality", "lines"])

    rows = texts.select("doc_id", "text", "quality").mapInArrow(features, "doc_id string, quality int, lines binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.lines))
    if not rows:
        return NO_FIELD
    lines = [np.frombuffer(r.lines, np.float32).reshape(-1, len(FEATURES)) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(x) for x in lines])])
    return fit_field(np.concatenate(lines), first, np.array([r.quality == 0 for r in rows]))


@dataclass(frozen=True)
class Rules:
    """What a document must hold to stay."""

    min_words: int = 10
    max_repeated_percent: int = 20
    min_content: float = 0.5


def _verdicts(texts: pa.Array, field: LineField, rules: Rules) -> Iterator[list[np.ndarray]]:
    """Counts, share of content, failure of the counts and the verdict for each text, slice by slice."""
    for a, z in slices(texts):
        part = read_lines(texts.slice(a, z - a))
        content = _totals(part.words * ~field.decode(part.features, part.first))
        share = np.diff(content[part.first]) / np.maximum(part.n_words, 1)
        failed = (part.n_words < rules.min_words) | (100 * part.n_repeat_words > rules.max_repeated_percent * part.n_words)
        counts = part.n_words, part.word_chars, part.n_symbols, part.n_dup_lines, part.n_repeat_words
        yield [*counts, share, failed, ~failed & (share >= rules.min_content)]


def judge_documents(
    documents: DataFrame, field: LineField, rules: Rules = Rules(), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Counts over every whole text, its share of content, and whether it stays; a row per document.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_dup_lines`` (lines with
    a word that equal an earlier line); ``n_repeat_words`` (words in windows of five that the
    text holds twice or more); ``content_share`` (of words, 0 if there are none); ``base_failed``
    (too few words, or too many of them repeated); ``kept``.

    A null or empty text has no words and fails. Repeated rows and null keys are judged like
    any other. Other columns are ignored, and no documents give no rows.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    key_type = source.schema[0].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names = [key, *counts, "content_share", "base_failed", "kept"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_verdicts(batch.column("text"), field, rules))
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array(np.concatenate(c)) for c in zip(*found))], names)

    return source.mapInArrow(
        judge, f"`{key}` {key_type}, {', '.join(f'{c} long' for c in counts)}, content_share double, base_failed boolean, kept boolean"
    )


def good_documents(documents: DataFrame, field: LineField, rules: Rules = Rules(), text: str = "text") -> DataFrame:
    """The rows of ``documents`` that stay by :func:`judge_documents`, with all their columns."""
    place = documents.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if kept := [v[-1] for v in _verdicts(batch.column(place), field, rules)]:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return documents.mapInArrow(keep, documents.schema)
