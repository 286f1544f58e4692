"""Exact duplicates against DuckDB and on small odd tables."""

import hashlib

from pyspark.sql import functions as F

from quarry.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies, exact_copies, without_exact_copies
from tests.helpers import assert_same_rows


def test_same_as_sql(spark, sf001, odd):
    assert_same_rows(document_copies(spark, sf001), DOCUMENT_COPIES_SQL, sf001)
    assert_same_rows(document_copies(spark, odd), DOCUMENT_COPIES_SQL, odd)


ROWS = [(3, "a  b", 1), (1, "a\tb", 2), (2, "a b ", 3), (5, None, 4), (4, "", 5), (None, "a b", 6), (None, "z", 7),
        (7, " ", 8), (7, " ", 8)]


def test_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keep_id long")
    got = sorted(map(tuple, exact_copies(docs).drop("text_sha256").collect()), key=str)
    assert got == sorted([(3, 1, 3, False), (1, 1, 3, True), (None, 1, 3, False), (2, 2, 1, True), (5, 4, 2, False),
                          (4, 4, 2, True), (None, None, 1, True), (7, 7, 2, True), (7, 7, 2, True)], key=str)
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, "a\tb", 2), (2, "a b ", 3), (4, "", 5), (None, "z", 7), (7, " ", 8)], key=str)
    assert exact_copies(docs.limit(0)).count() == 0


def test_texts_that_share_a_hash_stay_apart(spark):
    docs = spark.createDataFrame([(1, "x"), (2, "y"), (3, "x")], "doc_id long, text string")
    got = exact_copies(docs, content_hash=lambda text: F.substring(text, 1, 0)).collect()
    assert {(r.doc_id, r.keep_id) for r in got} == {(1, 1), (2, 2), (3, 1)}
    assert {r.text_sha256 for r in got} == {hashlib.sha256(x).hexdigest() for x in (b"x", b"y")}
