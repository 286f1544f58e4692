"""Ranked search against SQL over real tables, and against plain loops over small odd ones."""

import math
import re

import numpy as np

from quarry.llm import lexical_search
from quarry.llm.lexical_search import DOCUMENTS_FOR_BENCHMARK_SQL, candidates, documents_for_benchmark, ranked_documents
from tests.helpers import assert_same_rows


def test_equals_sql(spark, sf001):
    assert_same_rows(documents_for_benchmark(spark, sf001), DOCUMENTS_FOR_BENCHMARK_SQL, sf001)


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def in_loops(docs, items):
    held = [words(t) for _, t in docs]
    count, length = sum(bool(w) for w in held), sum(map(len, held))
    out = []
    for item, text in items:
        scores = []
        for (doc, _), own in zip(docs, held):
            m, score = 10 + 90 * len(own) * count // max(length, 1), 0
            for t in set(words(text)) & set(own):
                w = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in h for h in held) + 1)))
                score += w * (10**9 * own.count(t) // (1000 * own.count(t) + 8 * m))
            if score and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return sorted(out, key=repr)


def test_odd_rows(spark, monkeypatch):
    """Null ids and texts, repeated rows, ties, clashing columns, one very long text; small groups and batches."""
    monkeypatch.setattr(lexical_search, "BATCH_CHARS", 40)
    texts = [None, "", " .,!", "Élan élan ÉLAN x1", "one two three", "ONE two", "one-two_three four", "日本 one", "two " * 200_000]
    docs = [(i % 31 or None, texts[i % len(texts)]) for i in range(60)]
    items = [(1, "one two"), (1, "three, four!"), (None, "élan 日本"), (2, None), (3, "..."), (4, "absent"), (5, "two " * 30)]
    docs_df = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, score string")
    items_df = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, rank int")
    assert sorted(map(tuple, ranked_documents(docs_df, items_df).collect()), key=repr) == in_loops(docs, items)
    assert ranked_documents(docs_df.limit(0), items_df).count() == 0
    assert ranked_documents(docs_df, items_df.limit(0)).count() == 0


def test_bounds_skip_blocks_but_lose_nothing():
    rng = np.random.default_rng(5)
    topic = np.repeat(np.arange(20), 100)
    impacts = rng.integers(1, 1000, (2000, 200)) * (rng.random((2000, 200)) < np.where(
        topic[:, None] == np.arange(200) // 10, 0.6, 0.02))
    impacts = impacts.astype(float)
    items = np.zeros((20, 200))
    items[np.arange(20)[:, None], np.arange(20)[:, None] * 10 + rng.integers(0, 10, (20, 6))] = 1
    scores = impacts @ items.T
    least = np.sort(scores, axis=0)[-10]
    open_ = candidates(impacts, items, least)
    assert not ((scores >= least) & ~open_).any()
    assert open_.mean() < 0.1 < (scores > 0).mean()
