"""Token ids, packing, length histogram and id matrices."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rebound.llm.jobs import packed_pieces
from rebound.llm.lengths import at_limit, length_histogram, quantile_length
from rebound.llm.matrices import best_fit, packed_matrices
from rebound.llm.packing import Limits, pack_examples
from rebound.llm.tokens import default_vocabulary, encoder
from tests.llm.conftest import odd_rows, prose


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_tokenizers_library(encode):
    rng = random.Random(5)
    bits = [" ", "  ", "\n", "'", "s", "t", "re", "ll", "x", "12", "!", "é", " ", "'s", "<|endoftext|>", "漢", "\x1d", "́"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 20))) for _ in range(2000)]
    texts += ["\n" * 20_000 + "a", "a b" + " " * 12_000]
    own = encoder(default_vocabulary())
    assert all(own(t) == encode(t) for t in texts)


def sequences(rows, limits):
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append(r)
    for own in found.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert len(own) <= limits.segments and all(r.length > 0 for r in own)
    return found


def test_packing_places_every_id_once_without_padding(odd, encode):
    rows = packed_pieces(odd).collect()
    for own in sequences(rows, Limits()).values():
        total = sum(r.length for r in own)
        assert total <= 1024 and total & (total - 1) == 0
    wanted = defaultdict(Counter)
    for key, text, *_ in odd_rows():
        wanted[key][tuple(encode(text) + [0])] += 1
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for key, texts in wanted.items():
        assert sum(r.length for r in pieces[key]) == sum(len(ids) * n for ids, n in texts.items())
        for r in pieces[key]:
            fits = [ids for ids in texts if len(ids) == r.doc_tokens]
            assert any(zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32 for ids in fits)


@pytest.mark.parametrize("cut", [True, False])
def test_packing_keeps_all_limits(spark, cut):
    # Made-up instruction data: prompts bear no loss.
    rows = [(i, prose(i, 5 + i % 40), prose(-i, 3 + i % 17)) for i in range(300)]
    limits = Limits(tokens=256, segments=5, loss_tokens=90)
    examples = spark.createDataFrame(rows, "doc_id int, prompt string, text string").repartition(2)
    packed = pack_examples(examples, default_vocabulary(), limits, prompt="prompt", cut=cut).collect()
    own = encoder(default_vocabulary())
    for sequence in sequences(packed, limits).values():
        alone = len(sequence) == 1 and not cut
        assert alone or sum(r.length for r in sequence) <= limits.tokens
        assert alone or sum(r.loss_tokens for r in sequence) <= limits.loss_tokens
    ids, loss = defaultdict(list), Counter()
    for r in sorted(packed, key=lambda r: r.start):
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        loss[r.doc_id] += r.loss_tokens
    assert all(ids[i] == own(p) + own(t) + [0] and loss[i] == len(own(t)) + 1 for i, p, t in rows)
    assert cut or len(packed) == len(rows)


def test_length_histogram_answers_every_limit(odd, encode):
    lengths = sorted(len(encode(text)) for _, text, *_ in odd_rows())
    histogram = length_histogram(odd, default_vocabulary())
    rows = {r.length: r for r in histogram.collect()}
    assert {k: r.documents for k, r in rows.items()} == Counter(lengths)
    for limit, r in rows.items():
        over = [n for n in lengths if n > limit]
        kept = sum(min(n, limit) for n in lengths)
        assert (r.documents_over, r.tokens_over, r.tokens_kept, r.tokens_cut) == (len(over), sum(over), kept, sum(lengths) - kept)
        assert r.quantile == pytest.approx(1 - len(over) / len(lengths))
    for limit in (0, 7, 1500, 10**6):
        r = at_limit(histogram, limit).first()
        assert (r.documents_over, r.tokens_kept) == (sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
    assert quantile_length(histogram, 0.5).first().length == lengths[(len(lengths) + 1) // 2 - 1]


def test_best_fit_takes_the_fullest_row():
    rng = random.Random(3)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    room, rows = [], []
    for item in sorted(range(500), key=lambda i: -lengths[i]):  # the plain way: look at every row
        fits = [r for r in range(len(room)) if room[r] >= lengths[item]]
        at = min(fits, key=room.__getitem__, default=None)
        if at is None:
            at = len(room)
            room.append(100)
            rows.append([])
        room[at] -= lengths[item]
        rows[at].append(item)
    found = best_fit(lengths, 100)
    assert sorted(i for r in found for i in r) == list(range(500))
    assert sorted(sum(lengths[i] for i in r) for r in found) == sorted(100 - r for r in room)


def test_matrices_round_trip(odd, encode):
    parts = defaultdict(list)
    for r in packed_matrices(odd, default_vocabulary(), width=128, pad_id=50256).collect():
        ids, positions = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4")
        assert len(ids) == len(positions) == 128 and r.segment_ends[0] == 0
        for key, start, a, z in zip(r["keys"], r.starts, r.segment_ends, r.segment_ends[1:]):
            assert positions[a:z].tolist() == list(range(z - a))
            parts[key].append((start, ids[a:z].tolist()))
        assert (ids[r.segment_ends[-1] :] == 50256).all()
    wanted = defaultdict(list)
    for key, text, *_ in odd_rows():
        ids = encode(text) + [0]
        wanted[key] += [(s, ids[s : s + 128]) for s in range(0, len(ids), 128)]
    assert {k: sorted(v) for k, v in parts.items()} == {k: sorted(v) for k, v in wanted.items()}


def test_no_documents(none):
    assert packed_pieces(none).count() == 0
    assert length_histogram(none, default_vocabulary()).count() == 0
    assert packed_matrices(none, default_vocabulary()).count() == 0
