"""The audit against SQL over real tables, and against plain loops over small odd ones."""

import re
from collections import Counter

from quarry.llm import source_divergence
from quarry.llm.source_divergence import DOCUMENT_DIVERGENCE_SQL, divergence, document_divergence
from tests.helpers import assert_same_rows


def test_equals_sql(spark, sf0001):
    assert_same_rows(document_divergence(spark, sf0001), DOCUMENT_DIVERGENCE_SQL, sf0001)


def in_loops(docs):
    docs = [[v or "" for v in row] for row in docs]
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), d[2])) for d in docs]
    out = []
    for lang in {d[0] for d in docs}:
        own = [(d[1], w) for d, w in zip(docs, words) if d[0] == lang]
        holding = Counter(t for _, w in own for t in set(w))
        kept = [t for t, n in holding.items() if n >= 3]
        total = Counter(t for _, w in own for t in w)

        def prices(counts):
            size = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // size for t in kept}
        counts = {s: Counter(t for o, w in own if o == s for t in w) for s, _ in own}
        p, whole = {s: prices(c) for s, c in counts.items()}, prices(total)
        for s in counts:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o) for o in counts if o != s]
            terms = [(-((p[s][t] - whole[t])**2 // whole[t]), t) for t in kept if counts[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (x[0], x[1].encode()))
                out += [(lang, s, part, item, -value, i) for i, (value, item) in enumerate(found[:200], 1)]
    return sorted(out)


def test_odd_rows(spark, monkeypatch):
    """Null columns, a source without terms, one without kept terms, arrays of four terms each, a clashing column."""
    monkeypatch.setattr(source_divergence, "PART", 4)
    texts = [None, "a b c2d Élan", "B a-a a", "ÉLAN elan one", "one two three four five", "日本 a", "", "x " * 300_000 + "a"]
    docs = [(("en", None, "de")[i % 3], ("s1", "s2", None, "s1", "é")[i % 5], texts[i % 8]) for i in range(70)]
    docs += [("fr", "s1", "rare"), ("fr", "s2", None), ("en", "empty", "1 2")]
    frame = spark.createDataFrame([(*r, 7) for r in docs], "lang string, source string, text string, rank int")
    assert sorted(map(tuple, divergence(frame).collect())) == in_loops(docs)
    assert divergence(frame.limit(0)).count() == 0


def test_large_counts_stay_exact():
    for count, total in ((10**15, 10**15 + 3), (7, 9), (123_456_789_012, 987_654_321_098_765), (5, 5)):
        assert source_divergence._divided(count, total, lambda a, b: a // b) == 10**9 * count // total
