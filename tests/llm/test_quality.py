"""Quality counts against plain Python, and the verdicts against labels."""

import re

from quarry.llm.quality import judged, judged_documents


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    where = {}
    for i in range(len(words) - 7):
        where.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for at in where.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = judged_documents(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert tuple(r[1:7]) == counts(texts[r.doc_id])
            assert not (r.kept and r.base_failed)


def test_labels(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in judged_documents(spark, sf001).collect() if r.doc_id in labels and not r.base_failed]
    good = [r.kept for r in rows if labels[r.doc_id] == 1]
    bad = [r.kept for r in rows if labels[r.doc_id] == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.3 * len(bad)


def test_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(40))
    texts = [None, "", "\n \n", words, f"{words} {words}", "a " * 9, "x\ny\nx\n x\ny", "é#é 🙂|", words.replace(" ", "\x0b\x1c")]
    docs = spark.createDataFrame([(None, t, None, None, 1) for t in texts] * 2,
                                 "doc_id long, text string, lang string, source string, kept int")
    got = judged(docs).collect()
    assert sorted(tuple(r[1:7]) for r in got) == sorted([counts(t) for t in texts] * 2)
    assert judged(docs.limit(0)).count() == 0
