"""Counts over whole texts and the line field."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rebound.llm.quality import NO_FIELD, LineField, good_documents, judge_documents, learn_field, read_lines
from rebound.llm.text import SLICE_BYTES, byte_span_hashes, byte_values, span_hashes, word_spans
from tests.llm.conftest import odd_rows, prose


def plain_counts(text: str | None) -> tuple:
    """The counts word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 1000 else set()
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice)


def test_counts_of_whole_texts(spark, odd):
    judged = judge_documents(odd, NO_FIELD).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in judged))) == sorted(repr((k, *plain_counts(t))) for k, t, *_ in odd_rows())
    texts = ["a b c d e f a b c d e", "a a a a a a a", "\n\nx\n x\nx\n\n", "a b c d e\na b c d e\r\na b c d e\n", "#|<> a|b &", "a\x0bb\x0cc\x85d e", "\n", "x\n", "é é é é é é\n" * 4]
    found = judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), NO_FIELD).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_counts_of_a_text_in_several_parts():
    rng = np.random.default_rng(4)
    words = np.array(["é", "ab", "#1", "Zeta|", "x" * 30, "naïve", "$"])[rng.integers(0, 7, 400_000)].tolist()
    text = "".join(w + ("\n" if i % 9 == 0 else " ") for i, w in enumerate(words))
    data = np.frombuffer(text.encode(), np.uint8)
    assert len(data) > 2 * SLICE_BYTES
    start, end, _ = word_spans(data, np.array([0, len(data)]))
    assert (byte_span_hashes(data, start, end) == span_hashes(byte_values(data), start, end)).all()
    found = read_lines(pa.array(["one | two", text, None, text[:50]]))
    times = Counter(zip(*(words[k:] for k in range(5))))
    repeated = {i + k for i, w in enumerate(zip(*(words[k:] for k in range(5)))) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip()]
    counts = found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    assert tuple(c[1] for c in counts) == (400_000, sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
    assert [tuple(c[i] for c in counts) for i in (0, 2, 3)] == [plain_counts(t) for t in ("one | two", None, text[:50])]


def test_base_rules(spark):
    ten = " ".join(map(str, range(10)))
    rows = [(0, ten), (1, ten[:-2]), (2, ten + " " + ten), (3, None)]
    documents = spark.createDataFrame(rows, "doc_id int, text string")
    assert {r.doc_id: r.kept for r in judge_documents(documents, NO_FIELD).collect()} == {0: True, 1: False, 2: False, 3: False}
    assert good_documents(documents, NO_FIELD).collect() == [documents.first()]


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(1)
    field = LineField((1.0, -0.5), ((0.8, -0.3), (-0.6, 0.4)))
    sizes = [0, 1, 7, 3, 0, 9]
    first = np.cumsum([0, *sizes])
    features = rng.normal(size=(first[-1], 2))
    labels = field.decode(features, first)
    for a, z in zip(first[:-1], first[1:]):
        score = features[a:z] @ field.weights
        value = lambda y: sum(s for s, b in zip(score, y) if b) + sum(field.move[p][q] for p, q in itertools.pairwise(y))
        assert value(tuple(labels[a:z].astype(int))) == pytest.approx(max(map(value, itertools.product((0, 1), repeat=z - a))))


def test_field_learns_boilerplate(spark, none, odd):
    # Made-up documents: bad ones are lists of links with a line of prose in between.
    def bad(i: int) -> str:
        return "\n".join([prose(i, 12).replace("\n", " ")] + [f"{w} | " * 6 for w in prose(-i, 9).split()])

    rows = [(i, bad(i) if i % 3 == 0 else prose(i, 150), int(i % 3 > 0)) for i in range(240)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    known = documents.where("doc_id < 120").select("doc_id", "quality")
    field = learn_field(documents.select("doc_id", "text"), known)
    unseen = documents.where("doc_id >= 120")
    judged = {r.doc_id: r.kept for r in judge_documents(unseen, field).collect()}
    assert np.mean([judged[i] == bool(q) for i, _, q in rows[120:]]) > 0.97
    assert learn_field(none, known) == NO_FIELD
    assert judge_documents(none, field).count() == 0
    assert good_documents(odd, field).columns == odd.columns
