"""Targets against a plain loop, totals near them, and expected copies over many documents."""

import re
from collections import defaultdict

import pytest

from quarry.llm.source_mix import mixed, mixed_documents


def expected_targets(sizes):
    """{source: target}, resharing the excess by weight until none is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    capped = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        open_ = [s for s in order if s not in capped]
        target = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if target[s] > 2 * sizes[s]}
        if not above:
            return target | {s: 2 * sizes[s] for s in capped}
        capped |= above


def test_real_documents(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    rows = mixed_documents(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        doc = docs[r.doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", doc.text or "")) and 0 <= r.taken <= 2 * r.size
        sizes[doc.source] += r.size
        taken[doc.source] += r.taken
        largest[doc.source] = max(largest[doc.source], r.size)
    targets = expected_targets(sizes)
    for r in rows:
        source = docs[r.doc_id].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6
    assert sorted(rows) == sorted(mixed_documents(spark, sf001).collect())


def test_copies_follow_expectation(spark):
    """20,000 equal documents in one source and one small source that takes its most: any part keeps its share."""
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('w ', 1 + id % 7) AS text", "'a' AS source").union(
        spark.range(500).selectExpr("-id", "'one two'", "'b'"))
    rows = mixed(docs).collect()
    large = [r for r in rows if r.size != 2 or r.source_size > 1000]
    rate = large[0].target / large[0].source_size
    for part in (large[::2], large[1::3]):
        assert sum(r.copies for r in part) / len(part) == pytest.approx(rate, abs=0.03)
    assert abs(sum(r.taken for r in large) - large[0].target) <= 4


def test_odd_rows(spark):
    """Null sources, texts and ids, repeated rows, a clashing column, an empty table."""
    texts = [None, "", " \t\n", "a", "a b", "word " * 300_000]
    docs = [(i % 5 or None, texts[i % 6], (None, "é", "Z", "a")[i % 4]) for i in range(48)]
    frame = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, source string, size int")
    rows = mixed(frame).collect()
    assert len(rows) == len(docs)
    sizes = defaultdict(int)
    for _, text, source in docs:
        sizes[source] += len((text or "").split())
    got = {(r.source_size, round(r.target, 3)) for r in rows}
    assert got == {(sizes[s], round(t, 3)) for s, t in expected_targets(sizes).items()}
    assert all(r.taken == r.copies * r.size and r.copies in (0, 1, 2) for r in rows)
    assert mixed(frame.limit(0)).count() == 0
