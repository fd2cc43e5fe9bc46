"""Texts with a middle to fill in, page archives and vector codes."""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import random
import zlib
from base64 import b32encode
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebound.llm import jobs
from rebound.llm.archives import member, read_archives, records, write_archives
from rebound.llm.fill_in_middle import fill_in_middle, restored
from rebound.llm.vector_codes import approximate, compress_vectors, exact_products, largest_component
from rebound.session import work_folder
from tests.llm.conftest import odd_rows, prose


def middle_by_hand(key, text: str) -> tuple:
    """Form and output, cutting at the places after each newline."""
    bounds = [0] + [i + 1 for i, c in enumerate(text) if c == "\n"]
    if bounds[-1] != len(text):
        bounds.append(len(text))
    n = len(bounds) - 1
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return key, n, "plain", None, None, text
    a, b = sorted(bounds[x % (n + 1)] for x in h[:2])
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 50:
        return key, n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return key, n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_middles_equal_a_plain_cut(spark, none):
    texts = [t for _, t, *_ in odd_rows()] + ["a<S>b\nc", "\n", "\n\n", "a\r\nb", "<\nS>\n<", "no end\nhere", "😀\n\n é"]
    rows = [*((k, t) for k, t, *_ in odd_rows()), *enumerate(texts, 100), *((i, prose(i, i)) for i in range(200, 320))]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    made = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in made))) == sorted(repr(middle_by_hand(k, t or "")) for k, t in rows)
    assert sorted(r.back for r in made) == sorted(t or "" for _, t in rows)
    assert {r.form for r in made} == {"plain", "spm", "psm"}
    assert fill_in_middle(none).count() == 0


def test_middles_in_other_units_and_shares(spark):
    docs = spark.createDataFrame([(i, prose(i, 30)) for i in range(400)], "doc_id int, text string")
    words = fill_in_middle(docs, unit=r"\s*\S+|\s+$", percent=40, suffix_first=0, marks=("[1", "{2", "|3"))
    kept = words.join(docs, "doc_id").where(restored(F.col("output"), F.col("form"), ("[1", "{2", "|3")) == F.col("text"))
    forms = {r.form: r["count"] for r in kept.groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 120 < forms["psm"] < 200 and sum(forms.values()) == 400
    with pytest.raises(ValueError, match="marks"):
        fill_in_middle(docs, marks=("<P>", "<P><", "<M>"))


def bare_digest(text: str | None) -> str:
    return b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


PAGES = [
    (1, "http://a.example/x", "<p>one</p>"), (5, None, "<p>one</p>"), (3, "http://b.example/é \n", "<p>one</p>"),
    (7, "http://c.example/", None), (8, "http://c.example/2", ""), (9, "", "é" * 3_000_000), (10, "x", "WARC/1.1\r\n\r\n"),
    (None, "n", "<p>one</p>"), (None, "n", "alone"), (11, "twice", "again"), (11, "twice", "again"), (12, "http://d.example", "\r\n\r\n"),
]


def test_archives_give_back_every_page(spark):
    pages = spark.createDataFrame([(*p, "clash", 0) for p in PAGES], "page_id long, url string, html string, archive string, size int")
    archives = write_archives(pages.repartition(3), work_folder(spark, "test"), archive_bytes=400)
    found = [r for r in read_archives(archives, payloads=True).collect() if r.record_type != "warcinfo"]
    highest = {None: 8, "": 8, "<p>one</p>": 5, "again": 11}
    wanted = []
    for key, _, html in PAGES:
        whole = highest.get(html, key)
        again = whole != key
        uri = lambda k: "<urn:x-page>" if k is None else f"<urn:x-page:{k}>"
        payload = None if again else (html or "").encode()
        wanted.append((uri(key), "revisit" if again else "response", uri(whole) if again else None, len((html or "").encode()), f"sha1:{bare_digest(html)}", payload))
    got = [(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(map(repr, got)) == sorted(map(repr, wanted)) and all(r.intact for r in found)
    assert archives.count() > 3 and archives.agg(F.sum("records")).first()[0] == len(PAGES)
    alone = write_archives(pages, work_folder(spark, "test"), revisit_bytes=8)
    kinds = read_archives(alone).where("record_type = 'revisit'").groupBy("payload_bytes").count().collect()
    assert [tuple(r) for r in kinds] == [(10, 3)]
    assert read_archives(write_archives(pages.limit(0), work_folder(spark, "test"))).where("record_type != 'warcinfo'").count() == 0


def test_reading_takes_lengths_from_headers_and_tells_damage():
    # Made-up records; their texts look like record bounds.
    blocks = [b"a" * 10, b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", b"", random.Random(1).randbytes(3_000_000)]
    parts = [member("resource", f"<urn:{i}>", "2020-01-01T00:00:00Z", b, "text/plain", {}) for i, b in enumerate(blocks)]
    starts = np.cumsum([0, *map(len, parts)]).tolist()
    assert [gzip.decompress(p).endswith(b + b"\r\n\r\n") for p, b in zip(parts, blocks)] == [True] * 4
    whole = list(records(io.BytesIO(b"".join(parts)), payloads=True))
    assert [(r["offset"], r["payload"], r["intact"]) for r in whole] == [(s, b, True) for s, b in zip(starts, blocks)]
    for cut in (starts[2] + 5, starts[4] - 9, starts[4] - 1):
        *good, last = records(io.BytesIO(b"".join(parts)[:cut]))
        assert len(good) == (2 if cut < starts[3] else 3) and all(r["intact"] for r in good)
        assert (last["record_type"], last["offset"]) == ("damaged", starts[len(good)])
    wrong = gzip.decompress(parts[0]).replace(b"aaa", b"aab")
    longer = gzip.decompress(parts[0]).replace(b"Length: 10", b"Length: 9")
    first, second = records(io.BytesIO(gzip.compress(wrong) + gzip.compress(longer)))
    assert not first["intact"] and first["record_type"] == "resource" and second["record_type"] == "damaged"
    assert list(records(io.BytesIO(b""))) == [] and next(records(io.BytesIO(zlib.compress(b"x"))))["record_type"] == "damaged"


def test_products_of_wide_integers_are_exact():
    rng = random.Random(2)
    for width in (1, 3, 8, 100):
        top = largest_component(width)
        a, b = ([[rng.choice([-top, top, rng.randint(-top, top), rng.randint(-9, 9)]) for _ in range(width)] for _ in range(20)] for _ in "ab")
        exact = [[sum(x * y for x, y in zip(r, s)) for s in b] for r in a]
        assert exact_products(np.array(a), np.array(b)).tolist() == exact


def codes_by_hand(rows: list[tuple], parts: int, entries: int, rounds: int, scale: int) -> tuple[dict, list]:
    good = [(k, [math.floor(scale * x) for x in v]) for k, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(good[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in sorted(good)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda v, book: min(range(len(book)), key=lambda i: (far(v, book[i]), i))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for _, v in good:
                members[best(cut(v, p), books[p])].append(cut(v, p))
            for i, own in members.items():
                books[p][i] = [sum(c) // len(own) for c in zip(*own)]
    codes = {k: [best(cut(v, p), books[p]) for p in range(parts)] for k, v in good}
    return {k: (bytes(codes[k]).hex(), sum(far(cut(v, p), books[p][codes[k][p]]) for p in range(parts))) for k, v in good}, books


def test_codes_equal_plain_integer_clustering(spark):
    rng = random.Random(6)
    rows = [(i, [round(rng.gauss(i % 3, 0.4), rng.choice([1, 5])) for _ in range(12)]) for i in range(300)]
    rows += [(400 + i, rows[i][1]) for i in range(20)]  # copies
    odd = [(500, None), (501, []), (502, [None] * 12), (503, [math.nan] + [0.0] * 11), (504, [math.inf] * 12), (505, [0.0] * 11 + [None])]
    vectors = spark.createDataFrame([(k, v, "x", k % 2 or None) for k, v in rows + odd], "vec_id long, embedding array<double>, code string, units int")
    found, books = compress_vectors(vectors.repartition(5), parts=4, entries=7, rounds=4, scale=100, label="units")
    wanted, entries = codes_by_hand(rows, 4, 7, 4, 100)
    got = found.collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == wanted and len(got) == len(rows)
    assert books.entries.tolist() == entries and all(r.label == (r.vec_id % 2 or None) for r in got)
    vector = np.floor(np.array(rows[5][1]) * 100)
    assert round(((approximate(wanted[5][0], books) * 100 - vector) ** 2).sum()) == wanted[5][1]
    empty, none = compress_vectors(vectors.where("vec_id >= 500"))
    assert empty.count() == 0 and none is None
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(vectors, parts=5)


def test_jobs_over_a_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([p for p in PAGES if p[0]], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    vectors = [(i, [float(i % 5)] * 8, i % 2 or None) for i in range(40)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    pages = {r.page_id: r for r in jobs.archived_pages(spark, folder).collect()}
    assert (pages[1].refers_to, pages[5].refers_to, pages[7].refers_to, pages[5].record_type) == (5, None, 8, "response")
    assert all(pages[k].payload_digest == bare_digest(html) for k, _, html in PAGES if k)
    coded = jobs.vector_codes(spark, folder).collect()
    sums = defaultdict(int)
    for r in coded:
        sums[r.vec_id % 2] += r.error
    assert len(coded) == 40 and all(r.label_error == sums[r.vec_id % 2] for r in coded)
