"""Near copies and test items in documents."""

from __future__ import annotations

import math
import random
import time
from collections import Counter, defaultdict
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pytest

from rebound.llm.leaks import STEP, build_index, find_leaks, plain_words, question_and_answer, retrieve, without_leaks
from rebound.llm.near_copies import aligned_similarity, near_copies
from tests.llm.conftest import odd_rows, prose


def common_subsequence(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_alignment_equals_the_full_table():
    rng = random.Random(4)
    seen = 0
    for _ in range(400):
        a = rng.sample(range(1000), rng.randint(1, 60))
        b = [x for x in a if rng.random() > 0.05]
        for k in range(rng.randint(0, 4)):  # moved and new ones
            moved = b.pop(rng.randrange(len(b))) if k % 2 and b else 1000 + k
            b.insert(rng.randint(0, len(b)), moved)
        match = common_subsequence(a, b)
        exact = match / (len(a) + len(b) - match)
        found = aligned_similarity(np.array(a, np.uint32), np.array(b, np.uint32), 0.6)
        assert found == pytest.approx(exact if exact >= 0.6 else 0)
        seen += exact >= 0.6
    assert seen > 100


def test_similarity_at_the_limit_counts():
    for size in range(9, 1800, 9):  # 8 of 9 runs in common are 8 of 10 in all
        a = np.arange(size, dtype=np.uint32)
        b = np.where(a % 9 == 4, a + 10_000, a).astype(np.uint32)
        assert aligned_similarity(a, b, 0.8) == 0.8


def test_very_long_near_copies_are_aligned_fast():
    rng = np.random.default_rng(3)
    a = rng.permutation(300_000)
    b = np.delete(a, rng.integers(0, len(a), 90))
    b[rng.integers(0, len(b), 8_000)] = -1 - np.arange(8_000)
    begin = time.process_time()
    assert aligned_similarity(a, b, 0.8) == pytest.approx(len(np.intersect1d(a, b)) / len(np.union1d(a, b)))
    assert time.process_time() - begin < 10  # all places against all others take minutes


def edited(text: str, seed: int, edits: int) -> str:
    words = text.split(" ")
    rng = random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def similarity(a: str, b: str) -> float:
    hashes = [plain_words(pa.array([t]))[0].tolist() for t in (a, b)]
    x, y = ([tuple(h[i : i + 5]) for i in range(max(1, len(h) - 4))] for h in hashes)
    match = sum(m.size for m in SequenceMatcher(None, x, y, autojunk=False).get_matching_blocks())
    return match / (len(x) + len(y) - match)


def test_classes_equal_those_of_all_pairs(spark):
    texts = []
    for group in range(25):
        base = prose(100 + group, 150 + 10 * group)
        texts += [base] * (1 + group % 3) + [edited(base, i, 1 + i % 6) for i in range(group % 9)]
    common = prose(7, 60)  # a passage that many texts share
    texts += [f"{common}\n{prose(1000 + i, 120)}" for i in range(40)]
    texts += ["one two", "One, two!", "one three", *[edited(prose(50, 400), i, 3) for i in range(60)]]
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if root(i) != root(j) and texts[i][:1].lower() and similarity(texts[i], texts[j]) >= 0.8:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    wanted = [root(i) for i in range(len(texts))]
    rows = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)).collect()
    found = {r.doc_id: r.class_id for r in rows}
    assert [found[i] for i in range(len(texts))] == wanted
    sizes = Counter(wanted)
    assert all(r.copies == sizes[r.class_id] and r.first_copy == (r.doc_id == r.class_id) for r in rows)


def test_pairs_in_a_large_family_are_found(spark):
    # All texts share a passage and are alike at less than 0.8; every two of them are nearer.
    passage = prose(11, 250)
    texts = [f"{passage} {prose(5000 + i // 2, 20)} {prose(9000 + i, 20)}" for i in range(600)]
    assert similarity(texts[0], texts[2]) < 0.8 < similarity(texts[0], texts[1])
    rows = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def test_copies_among_odd_rows(odd, none):
    rows = near_copies(odd).collect()
    assert len(rows) == len(odd_rows())
    classes = defaultdict(list)
    for r in rows:
        classes[r.class_id].append(r.doc_id)
    assert sorted(classes[6]) == [6, 6, 6, 7]
    assert all(len(v) == 1 for k, v in classes.items() if k != 6)
    assert Counter(r.first_copy for r in rows) == {True: len(classes), False: 3}
    assert near_copies(none).count() == 0


def test_retrieval_equals_scoring_every_item():
    rng = random.Random(8)
    items = [" ".join(prose(i, rng.randint(3, 90)).split()) for i in range(60)]
    index = build_index(pa.array(range(60)), items)
    texts = [prose(500 + i, 300) for i in range(12)] + [f"{prose(i, 45)} {items[i]} {prose(-i, 50)}" for i in range(0, 60, 4)]
    words, first = plain_words(pa.array(texts))
    parts = []
    for item, text in enumerate(items):
        own = np.concatenate([plain_words(pa.array([half]))[0] for half in question_and_answer(text)])
        parts += [(item, Counter(p.tolist())) for p in np.array_split(own, math.ceil(len(own) / STEP))]
    holds = Counter(t for _, c in parts for t in c)
    usual = sum(sum(c.values()) for _, c in parts) / len(parts)

    def scores(count: Counter) -> dict[int, float]:
        size = 1.2 * (0.25 + 0.75 * sum(count.values()) / usual)
        return {t: math.log(1 + (len(parts) - holds[t] + 0.5) / (holds[t] + 0.5)) * c * 2.2 / (c + size) for t, c in count.items()}

    wanted = set()
    for doc in range(len(texts)):
        own = words[first[doc] : first[doc + 1]].tolist()
        for at in range(0, len(own), STEP):
            passage = set(own[at : at + 2 * STEP])
            for item, count in parts:
                score = scores(count)
                if sum(s for t, s in score.items() if t in passage) / sum(score.values()) >= 0.4:
                    wanted.add((doc, at, item))
    found = {(d, w, i) for d, w, i, _ in zip(*(x.tolist() for x in retrieve(index, words, first, 0.4)))}
    assert found == wanted and len(found) > 30


def test_leaks(spark, odd, none):
    # Made-up test items, one of them longer than a passage.
    items = ["What is the tallest hill of the old island town?\nAnswer: Mount Karimol in the north", prose(70, 25), prose(71, 150), "", None, "..."]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    hidden = {i: (i % 3, f"{prose(i, 30 * i)} {items[i % 3]}\n{prose(-i, 40)}") for i in range(9)}
    shout = {20: (1, prose(20, 90) + " " + items[1].upper().replace(" ", "  "))}
    question_only = {30: (None, prose(30, 80) + " " + items[0].split("\n")[0]), 31: (None, prose(31, 500))}
    documents = {**hidden, **shout, **question_only}
    docs = spark.createDataFrame([(i, t) for i, (_, t) in documents.items()], "doc_id int, text string").repartition(2)
    found = find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, item) for i, (item, _) in documents.items() if item is not None}
    assert len(found) == 10 and min(r.score for r in found) > 0.5
    assert {r.doc_id for r in without_leaks(docs, bench).collect()} == {30, 31}
    assert find_leaks(odd, bench).count() == 0 and without_leaks(odd, bench).count() == odd.count()
    few = find_leaks(docs, bench.unionByName(bench), index_chars=100).collect()  # many indexes, repeated items
    assert sorted(few) == sorted(found * 2)
    assert find_leaks(none, bench).count() == 0 and find_leaks(docs, bench.limit(0)).count() == 0
