"""The factorization machine on held-out labels, and on word pairs that only matter together."""

import random

import numpy as np

from quarry.llm.toxicity import fit, fitted, raw_scores, scored, scored_documents, terms, without_toxic


def test_held_out_documents(spark, data_root):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    rows = scored_documents(spark, f"{data_root}/sf0.1").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    tested = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([p == y for p, y in tested]) >= 0.96
    assert np.mean([p for p, y in tested if y == 1]) >= 0.8 and np.mean([p for p, y in tested if y == 0]) <= 0.01


def test_pairs_count():
    """Two made-up words are harmless alone and toxic together."""
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randrange(50)}" for _ in range(8)] + ["insult"] * a + ["group"] * b + [f"only{i}"]
        rows.append((terms(" ".join("".join(chr(97 + int(c)) if c.isdigit() else c for c in w) for w in words)), int(a and b)))
    texts, labels = zip(*rows)
    machine = fit(list(texts), np.array(labels))
    cases = [terms(t) for t in ("", "insult", "group", "insult group")]
    score, _ = raw_scores(machine, np.concatenate(cases).astype(int), np.array([0, 0, 1, 2, 4]))
    assert (score[:3] < 0).all() and score[3] > 0


def made_up_words(rng, *extra):
    """Terms of a text of ten words out of 600."""
    return terms(" ".join([f"{chr(97 + i % 26)}x{chr(97 + i // 26)}" for i in rng.sample(range(600), 10)] + list(extra)))


def scores(machine, *texts):
    found = [terms(t) for t in texts]
    starts = np.concatenate(([0], np.cumsum([len(t) for t in found])))
    score, _ = raw_scores(machine, np.concatenate(found).astype(int), starts)
    plain = [machine.bias + machine.weights[t].sum() + sum(machine.vectors[a] @ machine.vectors[b]
                                                           for i, a in enumerate(t) for b in t[:i]) for t in found]
    assert np.allclose(score, plain)
    return score


def test_pair_of_words_that_are_average_alone():
    """Made-up words that each stand in as many toxic texts as chance has it, but not both together."""
    rng, texts, labels = random.Random(4), [], []
    for _ in range(6000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        texts.append(made_up_words(rng, *["first"] * a, *["second"] * b))
        labels.append(int(a == b))
    both, one, other = scores(fit(texts, np.array(labels)), "first second", "first", "second")
    assert both > 0 > max(one, other)


def test_rare_insult():
    """A made-up insult in 40 of 8,000 texts, all of them toxic."""
    rng = random.Random(6)
    texts = [made_up_words(rng, *["insult"] * (i < 40)) for i in range(8000)]
    labels = np.array([int(i < 40 or rng.random() < 0.1) for i in range(8000)])
    insult, without = scores(fit(texts, labels), "insult", "")
    assert insult > 0 > without


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, None, 1), (None, "", 2), (2, "é " * 9, 3)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    machine = fitted(docs, labels)
    assert [r.result for r in scored(docs, machine, score_col="result").collect()] == [0.5] * 4
    one_sided = fitted(docs, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int"))
    assert all(r.result < 0.5 for r in scored(docs, one_sided, score_col="result").collect())
    kept = without_toxic(docs, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int"))
    assert kept.columns == docs.columns and kept.count() == 4
    assert without_toxic(docs.limit(0), labels).count() == 0
