"""Near-duplicate components against a brute-force comparison of all pairs."""

import random
import re

from quarry.llm.near_dedup import _forest, near_copies, without_near_copies


def brute_force(rows, percent=85):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    index = {}
    for k, s in sets.items():
        for x in s:
            index.setdefault(x, []).append(k)
    for k, s in sets.items():
        shared = {}
        for x in s:
            for other in index[x]:
                shared[other] = shared.get(other, 0) + 1
        for other, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[other]) - n):
                a, b = find(k), find(other)
                root[max(a, b)] = min(a, b)
    return {(k, len(s), find(k), find(k) == k) for k, s in sets.items()}


def edited(words, rng, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = near_copies(docs).collect()
    assert len(got) == docs.count()
    assert set(map(tuple, got)) == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_large_groups_branch_and_split(spark):
    """More members than a leaf may hold: a made-up group of edited copies."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    rows = [(i, edited(base, rng, i % 9)) for i in range(700)]
    rows += [(1000 + i, " ".join(f"v{rng.randrange(10**6)}" for _ in range(30))) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert set(map(tuple, near_copies(docs).collect())) == brute_force(rows)


def test_copies_that_only_resemble_their_original(spark):
    """A made-up original with 10,000 edited copies: each is similar to it, but not to the other copies."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(300)]
    rows = [(i, edited(base, rng, 4)) for i in range(10_001) if i != 5000] + [(5000, " ".join(base))]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("component_id").count().collect()
    assert max(r["count"] for r in got) >= 0.99 * len(rows)


def test_deepest_nodes_keep_similar_pairs():
    for percent in range(5, 101, 5):
        trees, first, deepest = _forest(percent)
        assert 1 <= first <= deepest and 1 - (1 - (percent / 100) ** deepest) ** trees >= 0.995 - 1e-9


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, None, "x"), (2, " \t", "x"), (3, "One two", "x"), (4, "one  TWO", None), (5, text, "x"),
            (6, text + " more", "x"), (6, text + " more", "x"), (None, text, "x"), (8, "É", "x"), (9, "é", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = {tuple(r) for r in near_copies(docs).collect()}
    assert got == {(1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True), (4, 1, 3, False), (5, 96, 5, True),
                   (6, 97, 5, False), (None, 96, None, True), (8, 1, 8, True), (9, 1, 9, True)}
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 5, 8, 9]
    assert near_copies(docs.limit(0)).count() == 0
