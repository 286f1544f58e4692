"""Packing: every token once, gapless sequences, ids equal to the tokenizer's, counts near the bound."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing
from quarry.llm.packing import best_fit_decreasing, byte_encoding, fewest_bins, packed, tokenizer_file

ODD = ["", " ", "a", "It's  we'll\n\n  x\t", "<|endoftext|> a<|endoftext|>", "naïve Ünï 12345    x", "日本語テキスト",
       "🙂🙂 é", "\r\n\x0b\x0c\x1c", "a" * 5000, "١٢٣ ½ ²"]


def test_ids_equal_the_tokenizers(spark, sf001):
    spec = tokenizer_file("byte_bpe_50k.json")
    exact, fast = Tokenizer.from_str(spec), byte_encoding(spec)
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(200).collect()]
    for text in texts:
        assert exact.encode(text, add_special_tokens=False).ids == fast.encode(text, allowed_special="all"), text[:50]


def check(rows, texts, capacity):
    fast = byte_encoding(tokenizer_file("byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for key, pieces in by_doc.items():
        ids = np.array([*fast.encode(texts[key] or "", allowed_special="all"), 2], dtype="<u4")
        pieces.sort(key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces))) and len(pieces) == -(-len(ids) // capacity)
        at = 0
        for r in pieces:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            assert r.piece == 0 or r.length == capacity
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
    lengths = np.array([r.length for r in rows])
    return len(by_sequence), fewest_bins(lengths, capacity)


@pytest.mark.parametrize("partition,excess", [(packing.PARTITION, 0.003), (150, 0.012)])
def test_documents(spark, sf001, monkeypatch, partition, excess):
    """In one partition, and in small ones that exchange documents."""
    monkeypatch.setattr(packing, "PARTITION", partition)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = packed(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    used, bound = check(rows, {r.doc_id: r.text for r in docs.collect()}, 1024)
    assert bound <= used <= (1 + excess) * bound


def test_odd_rows(spark):
    spec = tokenizer_file("byte_bpe_50k.json")
    rows = [(i, t, 1) for i, t in enumerate(ODD)] + [(50, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    check(packed(docs, spec, capacity=64).collect(), {r[0]: r[1] for r in rows}, 64)
    twice = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    got = packed(twice, spec).collect()
    assert len(got) == 4 and len({r.sequence_id for r in got}) == 1 and sorted(r.offset for r in got) == [0, 2, 4, 6]
    assert packed(docs.limit(0), spec).count() == 0


def test_very_long_white_space(spark):
    spec, blanks = tokenizer_file("byte_bpe_50k.json"), " " * 2_000_000
    docs = spark.createDataFrame([(1, blanks), (2, f"a{blanks}b")], "doc_id long, text string")
    rows = packed(docs, spec).collect()
    exact = Tokenizer.from_str(spec)
    for r in docs.collect():
        ids = np.array([*exact.encode(r.text, add_special_tokens=False).ids, 2], dtype="<u4")
        pieces = [p for p in rows if p.doc_id == r.doc_id]
        assert sum(p.length for p in pieces) == len(ids)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in pieces)


def fewest_by_trial(lengths, capacity, room=()):
    """The true optimum: every item in turn goes into each bin with room, or a new one."""
    if not lengths:
        return len(room)
    first, rest = lengths[0], lengths[1:]
    tries = [fewest_by_trial(rest, capacity, (*room, capacity - first))]
    for r in {r for r in room if r >= first}:
        left = list(room)
        left[left.index(r)] = r - first
        tries.append(fewest_by_trial(rest, capacity, tuple(left)))
    return min(tries)


def test_small_cases_against_the_optimum():
    rng, best = random.Random(5), 0
    for _ in range(150):
        lengths = [rng.randint(10, 70) for _ in range(rng.randint(1, 8))]
        _, _, room = best_fit_decreasing(np.array(lengths), 100)
        optimum = fewest_by_trial(lengths, 100)
        assert fewest_bins(np.array(lengths), 100) <= optimum <= len(room) <= optimum + 1
        best += len(room) == optimum
    assert best > 140


def test_bound_never_exceeds_a_packing():
    rng = random.Random(3)
    for _ in range(200):
        top = rng.choice([20, 60, 100])
        lengths = np.array([rng.randint(1, top) for _ in range(rng.randint(1, 40))])
        bins, offsets, room = best_fit_decreasing(lengths, 100)
        assert fewest_bins(lengths, 100) <= len(room) and room.min() >= 0
        assert np.array_equal(100 - np.bincount(bins, weights=lengths), room)
    assert fewest_bins(np.array([51] * 10), 100) == 10 and fewest_bins(np.array([34] * 9), 100) == 5
