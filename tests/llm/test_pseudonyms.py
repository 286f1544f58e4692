"""Pseudonyms keep formats and links, never collide and leave other text alone."""

import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from quarry.llm.pseudonyms import (FORMATS, ROUNDS, documents_with_pseudonyms, permuted, pseudonymised, secret_key,
                                    with_pseudonyms)

KEY = "key made up for the test"
# Personal data made up for the test.
VALUES = {
    "email": ["ann.lee_7@mail.example.com", "x@example.org", "A.very-long.name.with+many.letters99@example.com"],
    "address": ["10.0.0.1", "255.255.255.255", "8.20.209.178"],
    "date": ["1999-12-31", "29.02.2000", "01/02/1903", "12/31/2024", "1.5.1980", "1/15/1980", "31.1.1999", "1900-03-01",
             "2099-12-31", "7.11.2098"],
    "phone": ["+1 (743) 555-3824", "743-555-3824", "+49 743 555 3824", "+49 30 12345678", "+33 6 12 34 56 78",
              "+34 612 345 678", "5551234567", "+15551234567", "+353 (1) 234 5678"],
    "identity": ["123-45-6789"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "4222222222222", "6304000000000000000", "3782 822463 10005"],
}


def luhn(value):
    digits = [int(c) for c in re.sub(r"\D", "", value)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10


EDGES = (1900, 2097, 2098, 2099)


def as_date(value):
    a, b, c = re.split(r"\D", value)
    return dt.date(*map(int, (a, b, c) if "-" in value else (c, a, b) if int(b) > 12 else (c, b, a)))


def test_permutation_is_one_to_one(spark):
    rows = spark.range(35).select(permuted(F.col("id"), 5, 7, KEY, F.lit("a")), permuted(F.col("id"), 5, 7, "b", F.lit("a")))
    first, second = zip(*rows.collect())
    assert sorted(first) == sorted(second) == list(range(35)) and first != second


def test_formats_are_kept(spark):
    rows = [(kind, v) for kind, values in VALUES.items() for v in values]
    df = spark.createDataFrame(rows, "kind string, v string")
    text = F.concat(F.lit("see "), F.col("v"), F.lit(", twice: "), F.col("v"), F.lit("\n!"))
    for kind, value, out in df.select("kind", "v", pseudonymised(text, KEY)).collect():
        first, second = re.fullmatch(r"see (.*), twice: (.*)\n!", out).groups()
        assert first == second != value and (kind == "address" or len(first) == len(value)), (value, out)
        assert re.fullmatch(FORMATS[kind], first), (value, out)
        if kind not in ("email", "address"):
            assert re.sub(r"\d", "0", first) == re.sub(r"\d", "0", value)
        if kind == "card":
            assert luhn(first) == luhn(value)
        if kind == "date":
            assert as_date(first) and (as_date(first).year in EDGES) == (as_date(value).year in EDGES)
        if value.startswith("+"):
            assert first[:3 if value[1] != "1" else 2] == value[:3 if value[1] != "1" else 2]


def plain_permuted(value, left, right, kind):
    """The permutation in plain Python."""
    for i in range(1, ROUNDS + 1):
        digest = hashlib.sha256("|".join([KEY, kind, str(i), str(value % right), KEY]).encode()).hexdigest()
        value = left * (value % right) + (value // right + int(digest[:15], 16) % left) % left
    return value


def test_permutation_against_plain_python(spark):
    values = [0, 1, 7_999_999_999, 3_551_234_567]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = df.select("v", permuted(F.col("v"), 80_000, 100_000, KEY, F.lit("k"))).collect()
    assert all(new == plain_permuted(v, 80_000, 100_000, "k") for v, new in got)
    phones = df.select("v", pseudonymised((F.col("v") + 2_000_000_000).cast("string"), KEY)).collect()
    assert all(int(new) == plain_permuted(v, 80_000, 100_000, "unmarked phone") + 2_000_000_000 for v, new in phones)


def test_dates_of_a_layout_are_permuted_among_themselves(spark):
    """Every month-first day and every one-digit day of all years, and all days of the years at the edges."""
    days = [dt.date(1900, 1, 1) + dt.timedelta(i) for i in range(73049)]
    groups = [[f"{d.month:02}/{d.day}/{d.year}" for d in days if d.day > 12 and d.year not in EDGES],
              [f"{d.day}.{d.month}.{d.year}" for d in days if d.day < 10 and d.month < 10 and d.year not in EDGES],
              [str(d) for d in days if d.year in EDGES]]
    for group in groups:
        df = spark.createDataFrame([(v,) for v in group], "v string")
        got = [r[0] for r in df.select(pseudonymised(F.col("v"), KEY)).collect()]
        assert sorted(got) == sorted(group) and got != group


def test_key_is_made_once_and_kept(spark):
    assert secret_key(spark) == secret_key(spark) and len(secret_key(spark)) == 64


def test_other_text_stays(spark):
    texts = ["", None, "Version 2.0, 1999", "300.1.2.3 and 1.2.3.4.5", "2021-02-31", "no@", "a 123456789012 b", "é" * 50,
             "12345678901234567890123", "at 1700000000123 ms", "9807915762804492", "1700000000 s", "0.5551234567"]
    docs = spark.createDataFrame([(None, t, t) for t in texts] * 2, "doc_id long, text string, value string")
    got = with_pseudonyms(docs, KEY)
    assert got.columns == docs.columns and all(r.text == r.value for r in got.collect()) and got.count() == 2 * len(texts)
    assert with_pseudonyms(docs.limit(0), KEY).count() == 0


def test_no_value_of_a_document_remains(spark, sf001):
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    changed = 0
    for r in documents_with_pseudonyms(spark, sf001).collect():
        values = [m[0] for m in re.finditer("|".join(FORMATS.values()), before[r.doc_id] or "", re.ASCII)]
        values = [v for v in values if not re.fullmatch(FORMATS["card"], v) or luhn(v) == 0]
        assert r.n_values == len(values) and not [v for v in values if v in r.text]
        changed += bool(values)
        if not values:
            assert r.text == before[r.doc_id]
    assert changed > 20
