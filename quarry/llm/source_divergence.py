"""How the sources of a language differ in their words: an audit of every two sources, and of each one's own terms.

Each source's counts form sorted (term id, count) arrays, cut at fixed term ids so that no
array grows without bound. A task gets the arrays of two sources, looks the shorter one up in the
longer, and prices shared terms, terms of one side and, once all parts are added up, terms of neither,
in both directions. All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import global_positions, top_n_per_group
from quarry.session import shared_root, stored

LEAST_DOCUMENTS = 3    # of its language that hold a term
TERMS_LISTED = 200     # per source
PART = 1 << 18         # term ids that one array spans
HELD = 500_000         # terms a task counts before it hands them on

# Letters stay, A-Z in lower case; other ASCII characters part terms. Bytes from 0x80 on belong to letters.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term by language and source; a row without a term marks each source."""
    held, size = defaultdict(lambda: (Counter(), Counter())), 0

    def rows():
        out = [(lang, source, None, 0, 0) for lang, source in held]
        out += [(lang, source, term.decode("utf-8", "surrogatepass"), n, documents[term])
                for (lang, source), (counts, documents) in held.items() for term, n in counts.items()]
        return pd.DataFrame(out, columns=["lang", "source", "term", "n", "documents"])
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            own = Counter(text.encode("utf-8", "surrogatepass").translate(_FOLD).split())
            counts, documents = held[lang, source]
            before = len(counts)
            counts.update(own)
            documents.update(own.keys())
            size += len(counts) - before
            if size > HELD:
                yield rows()
                held.clear()
                size = 0
    yield rows()


def _divided(count, total, div):
    """floor(10^9 * count / total) for count <= total, three digits at a time so that no product overflows."""
    rest, out = count, 0
    for _ in range(3):
        out = 1000 * out + div(1000 * rest, total)
        rest = (1000 * rest) % total
    return out


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def price(count: Column, total: Column) -> Column:
    """A term's smoothed share of a source in billionths; ``total`` counts all terms' occurrences and the terms."""
    return 1 + _divided(count + 1, F.greatest(total, F.lit(1)), _div)


def distance(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), q)


def _merged(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Terms in either array, and the distances of these terms' prices in both directions."""
    first = (left if len(left) else right).iloc[0]
    sides = [(f["ids"].iloc[0], f["counts"].iloc[0].astype(np.int64)) if len(f) else (np.zeros(0, np.int64),) * 2
             for f in (left, right)]
    (a, own_a), (b, own_b) = (
        (ids, 1 + _divided(counts + 1, int(total), np.floor_divide))
        for (ids, counts), total in zip(sides, (first["total_a"], first["total_b"])))
    none_a, none_b = (1 + 10**9 // int(first[t]) for t in ("total_a", "total_b"))
    short, long_ = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(long_, short)
    hit = at < len(long_)
    hit[hit] = long_[at[hit]] == short[hit]
    in_a, in_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    (in_a, in_b)[short is b][:] = hit
    (in_b, in_a)[short is b][at[hit]] = True
    p = np.concatenate([own_a[in_a], own_a[~in_a], np.full((~in_b).sum(), none_a)])
    q = np.concatenate([own_b[in_b], np.full((~in_a).sum(), none_b), own_b[~in_b]])
    apart = (p - q) ** 2
    return pd.DataFrame({"lang": [first["lang"]], "a": [first["a"]], "b": [first["b"]], "terms": [len(p)],
                         "a_to_b": [(apart // q).sum()], "b_to_a": [(apart // p).sum()]})


def _pair_values(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways."""
    arrays = (entries.groupBy("lang", "source", F.floor(F.col("id") / PART).alias("part"))
              .agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("held"))
              .select("lang", "source", "part", F.col("held.id").alias("ids"), F.col("held.n").alias("counts")))
    arrays = stored(arrays, "term-arrays")
    one = groups.select("lang", F.col("source").alias("a"), F.col("total").alias("total_a"), "kept")
    other = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"))
    pairs = stored(one.join(other, "lang").where("a < b"), "source-pairs")

    def side(name: str):
        placed = arrays.withColumnRenamed("source", name).join(pairs, ["lang", name])
        columns = ("lang", "a", "b", "part", "ids", "counts", "total_a", "total_b")
        return placed.select(*[F.col(c).alias(c) for c in columns]).groupBy("lang", "a", "b", "part")
    merged = side("a").cogroup(side("b")).applyInPandas(
        _merged, "lang string, a string, b string, terms long, a_to_b long, b_to_a long")
    sums = merged.groupBy("lang", "a", "b").agg(*[F.sum(c).alias(c) for c in ("terms", "a_to_b", "b_to_a")])
    absent = F.col("kept") - F.coalesce("terms", F.lit(0))
    none_a, none_b = (price(F.lit(0).cast("long"), F.col(t)) for t in ("total_a", "total_b"))

    def row(source: str, item: str, value: str, p: Column, q: Column) -> Column:
        return F.struct(F.col(source).alias("source"), F.col(item).alias("item"),
                        (F.coalesce(value, F.lit(0)) + absent * distance(p, q)).alias("value"))
    both = F.array(row("a", "b", "a_to_b", none_a, none_b), row("b", "a", "b_to_a", none_b, none_a))
    return pairs.join(sums, ["lang", "a", "b"], "left").select("lang", F.inline(both))


def divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source is from others and from its language.

    Part ``pair`` gives the distance to every other source of the language, part ``term`` the
    terms that the source uses more than its language does, ranks to 200. Only terms found in three
    documents of the language count.

    Null texts, languages and sources count as empty ones; an empty language is a language like others.
    Repeated rows count as often as they occur, texts of any length are read whole, an empty
    table gives no rows, and other columns are ignored.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = rows.mapInPandas(_counted, "lang string, source string, term string, n long, documents long")
    counts = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")),
                    "source-terms")
    terms = (counts.where("term is not null").groupBy("lang", "term")
             .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
             .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"))
    terms = stored(global_positions(terms, [F.col("lang"), F.col("term")], "id"), "terms")
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    entries = stored(counts.drop("documents").join(terms, ["lang", "term"]), "source-counts")
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = F.coalesce("kept", F.lit(0))
    groups = stored(counts.where("term is null").select("lang", "source")
                    .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                    .select("lang", "source", kept.alias("kept"), (F.coalesce("total", F.lit(0)) + kept).alias("total"),
                            (F.coalesce("lang_total", F.lit(0)) + kept).alias("lang_total")), "sources")
    prices = (entries.join(groups, ["lang", "source"])
              .select("lang", "source", F.col("term").alias("item"), price(F.col("n"), F.col("total")).alias("p"),
                      price(F.col("lang_n"), F.col("lang_total")).alias("q")).where("p > q"))
    order = [F.desc("value"), F.asc("item")]
    term_rows = top_n_per_group(prices.select("lang", "source", "item", distance(F.col("p"), F.col("q")).alias("value")),
                                ["lang", "source"], order, TERMS_LISTED)
    pair_rows = top_n_per_group(_pair_values(entries, groups), ["lang", "source"], order, (1 << 31) - 1)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pair_rows.withColumn("part", F.lit("pair")).select(*columns).union(
        term_rows.withColumn("part", F.lit("term")).select(*columns))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ."""
    return divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))


# The same result for DuckDB, over the table `documents`.
DOCUMENT_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents
), t AS (SELECT doc, lang, source, unnest(terms) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM t GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
langs AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM t JOIN kept USING (lang, term) GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
totals AS (SELECT lang, source, coalesce(sum(n), 0) AS n FROM g LEFT JOIN counts USING (lang, source) GROUP BY ALL),
p AS (
  SELECT lang, source, term, coalesce(c.n, 0) AS n,
         CAST(1 + (1000000000 * (coalesce(c.n, 0) + 1)) // (totals.n + langs.v) AS HUGEINT) AS p,
         CAST(1 + (1000000000 * (kept.n + 1)) // (langs.n + langs.v) AS HUGEINT) AS q
  FROM totals JOIN langs USING (lang) JOIN kept USING (lang) LEFT JOIN counts c USING (lang, source, term)
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
  UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM p WHERE n > 0 AND p > q
), ranked AS (
  SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
         CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank FROM found)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 200
"""
