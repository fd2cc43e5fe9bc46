"""Packing, patterns and shards against plain versions that look at every possibility."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rebound.llm.packing import Limits, _Packer
from rebound.llm.secret_scan import pattern_secrets
from rebound.llm.shards import assign_shards
from tests.llm.conftest import prose


def test_packing_takes_the_example_with_the_largest_dot_product():
    rng = random.Random(1)
    limits = Limits(tokens=100_000, segments=9, loss_tokens=60_000)
    room = (limits.tokens, limits.segments, limits.loss_tokens)
    for _ in range(20):
        needs = {}
        packer = _Packer(limits, cut=False)
        for i in range(200):
            size = rng.randint(100, 40_000)
            prompt = rng.randint(0, size)
            needs[i] = (size, 1, size - prompt)
            packer.add(i, 0, size, prompt)
        while needs:
            left, wanted = list(room), []
            while True:
                fits = [i for i, n in needs.items() if all(a <= b for a, b in zip(n, left))]
                if not fits:
                    break
                best = max(fits, key=lambda i: sum(n * l / r**2 for n, l, r in zip(needs[i], left, room)))
                left = [l - n for l, n in zip(left, needs.pop(best))]
                wanted.append(best)
            assert [example for example, *_ in packer.fill()] == wanted
        assert packer.n == 0


def run_of(text: str, at: int, allowed: str) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def patterns_by_hand(text: str) -> set[tuple[int, str, int]]:
    digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found, at = set(), {"assign": 0, "access": 0, "hex": 0}
    folded = "".join(c.lower() if c in upper else c for c in text)
    for i in range(len(text)):
        if i >= at["hex"] and (end := run_of(text, i, digits + "abcdef")) > i:
            at["hex"] = end
            found |= {(i, "hex", end)} if end - i >= 24 else set()
        if i >= at["access"] and text.startswith("AKIA", i) and (end := run_of(text, i + 4, upper + digits)) > i + 4:
            at["access"] = end
            found |= {(i, "access", end)} if end - i >= 20 else set()
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if i < at["assign"] or not folded.startswith(name, i):
                continue
            j = i + len(name)
            j = run_of(text, j + (text[j : j + 1] in ("'", '"')), " ")
            if text[j : j + 1] not in (":", "="):
                continue
            j = run_of(text, j + 1, " ")
            j += text[j : j + 1] in ("'", '"')
            if (end := run_of(text, j, digits + lower + upper + "+/_.=-")) > j:
                at["assign"] = end
                found |= {(i, "assign", end)} if end - j >= 6 else set()
    return found


def test_patterns_equal_a_reading_character_by_character():
    # Made-up fragments of credentials.
    bits = ["password", "Passwd", "SECRET", "token", "api_key", "ApiKey", "'", '"', " ", ":", "=", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef", "ab12", "x-y", "é", "\n", "_", "K", "ſ"]
    rng = random.Random(7)
    seen = set()
    for _ in range(6000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 14)))
        found = set(pattern_secrets(text))
        assert found == patterns_by_hand(text), text
        seen |= {kind for _, kind, _ in found}
    assert seen == {"assign", "access", "hex"}


def test_shards_equal_splitting_one_bucket_after_the_other(spark):
    rows = [(i, prose(i, 3 + i % 60)) for i in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id int, text string").repartition(5)
    hashes = {r.doc_id: (r.h & (1 << 64) - 1) >> 4 for r in documents.select("doc_id", F.xxhash64("doc_id", "text").alias("h")).collect()}
    sizes = {i: len(t.encode()) for i, t in rows}
    wanted, open_ = {}, [("", list(sizes))]
    while open_:
        prefix, members = open_.pop()
        if sum(sizes[i] for i in members) <= 6000:
            wanted |= {i: f"shard-{prefix}" for i in members}
            continue
        bit = 59 - len(prefix)
        open_ += [(prefix + str(b), [i for i in members if hashes[i] >> bit & 1 == b]) for b in (0, 1)]
    assert {r.doc_id: r.shard for r in assign_shards(documents, 6000).collect()} == wanted
