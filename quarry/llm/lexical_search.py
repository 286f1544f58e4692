"""Ranked search: the documents that fit each item of a query set best, with exact integer scores.

Documents are searched in slices. In a slice every term has a posting list, the documents that
hold it, and the list is cut into blocks of similar documents. A block is summarised by the
highest score that each term reaches in it, so the sum over an item's terms bounds what any of
its documents can score. A block is skipped only where that bound is below the item's
current tenth score; all others are scored in full, so results don't depend on the blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import global_positions, top_n_per_group
from quarry.session import shared_root, stored

BEST = 10
BLOCK = 64            # documents in a block of a posting list, about
GROUP_TERMS = 512     # distinct terms of the items that are searched together; one long item may have more
CELLS = 1 << 22       # documents of a slice times terms of a group, at most
SEEDS = 4096          # documents, about, that give the first bounds for an item's tenth score
BATCH_CHARS = 1 << 23  # characters of the items that are shipped to the tasks at once

# Letters and digits stay, A-Z in lower case; other ASCII characters part terms. Bytes from 0x80 on belong to letters.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())

FOUND = "position long, id long, score long"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Corpus(NamedTuple):
    """What a term's score in a document depends on besides its count there."""
    documents: int       # with at least one term
    length: int          # terms of all documents
    weights: np.ndarray  # of each term by its id

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        share = 100 - 90 + (90 * length * self.documents) // self.length
        return self.weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * share))


def _counted(vocabulary: dict[bytes, int]):
    """Each document's number of terms, and which terms of the vocabulary it holds how often."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = terms(text)
                held = [(vocabulary[w], n) for w, n in Counter(words).items() if w in vocabulary]
                rows.append((len(words), [t for t, _ in held], [n for _, n in held]))
            out = pd.DataFrame(rows, columns=["length", "terms", "counts"])
            out.insert(0, "id", batch["id"].array)
            yield out
    return count


def _blocks(impacts: np.ndarray, unit: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A posting list in the order of its blocks, and where each block starts.

    Documents evenly spread over the list are the centres, and each document joins the one it resembles most.
    """
    centres = rows[::BLOCK]
    if len(centres) == 1:
        return rows, np.zeros(1, dtype=int)
    nearest = (unit[rows] @ unit[centres].T).argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    return rows[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))


def candidates(impacts: np.ndarray, items: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which documents (rows) no bound rules out for which items (columns).

    ``impacts`` holds the score of each term (columns) in each document, ``items`` a 1 for each term of an
    item, and ``least`` the score below which a document is of no use to an item. An item
    only visits the lists of terms that a useful document must hold one of.
    """
    most = impacts.max(axis=0)
    visits = np.zeros(items.shape, dtype=bool)
    for i, item in enumerate(items):
        held = np.flatnonzero((item > 0) & (most > 0))
        held = held[np.argsort(most[held], kind="stable")]
        visits[i, held[np.cumsum(most[held]) >= least[i]]] = True
    unit = (impacts / np.maximum(np.sqrt((impacts ** 2).sum(axis=1)), 1)[:, None]).astype(np.float32)
    open_ = np.zeros((len(impacts), len(items)), dtype=bool)
    for term in np.flatnonzero(visits.any(axis=0)):
        rows, starts = _blocks(impacts, unit, np.flatnonzero(impacts[:, term]))
        visitors = np.flatnonzero(visits[:, term])
        summaries = np.maximum.reduceat(impacts[rows], starts, axis=0)
        reached = summaries @ items[visitors].T >= least[visitors]
        sizes = np.diff(starts, append=len(rows))
        open_[np.ix_(rows, visitors)] |= np.repeat(reached, sizes, axis=0)
    return open_


def _groups(items: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Items dealt into groups with few distinct terms: their places and their terms."""
    places, held = [], np.zeros(0, dtype=int)
    for place, own in enumerate(items):
        both = np.union1d(held, own)
        if places and len(both) > GROUP_TERMS:
            yield places, held
            places, both = [], own
        places, held = [*places, place], both
    if places:
        yield places, held


def _best(corpus: Corpus, items: list[np.ndarray], least: np.ndarray, positions: np.ndarray):
    """The best documents of a partition for each item, as far as they reach the item's least score."""
    groups = list(_groups(items))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floor = np.maximum(least, 1).astype(float)
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in items]
        for batch in batches:
            sizes = batch["terms"].map(len).to_numpy()
            if not sizes.sum():
                continue
            ids, owner = batch["id"].to_numpy(), np.repeat(np.arange(len(batch)), sizes)
            term, count = (np.concatenate(batch[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
            impact = corpus.impacts(term, count, batch["length"].to_numpy()[owner])
            for places, held in groups:
                if not len(held):
                    continue
                column = np.full(len(corpus.weights), -1)
                column[held] = np.arange(len(held))
                wanted = np.zeros((len(places), len(held)))
                for k, place in enumerate(places):
                    wanted[k, column[items[place]]] = 1
                here = np.flatnonzero(column[term] >= 0)
                step = max(1, CELLS // len(held))
                for first in range(0, len(batch), step):
                    low, high = np.searchsorted(owner[here], (first, first + step))
                    part = here[low:high]
                    impacts = np.zeros((min(step, len(batch) - first), len(held)))
                    impacts[owner[part] - first, column[term[part]]] = impact[part]
                    open_ = candidates(impacts, wanted, floor[places])
                    for k, place in enumerate(places):
                        rows = np.flatnonzero(open_[:, k])
                        scores = (impacts[rows] @ wanted[k]).astype(np.int64)
                        useful = scores >= floor[place]
                        scores = np.concatenate([best[place][0], scores[useful]])
                        found = np.concatenate([best[place][1], ids[first + rows[useful]]])
                        order = np.lexsort((found, -scores))[:BEST]
                        best[place] = scores[order], found[order]
                        if len(order) == BEST:
                            floor[place] = scores[order[-1]]
        yield pd.DataFrame({"position": np.repeat(positions, [len(s) for s, _ in best]),
                            "id": np.concatenate([i for _, i in best]), "score": np.concatenate([s for s, _ in best])})
    return search


def _found(docs: DataFrame, batch: list[tuple[int, str]]) -> DataFrame:
    """(position, id, score): the best documents for a batch of items, by partition of the documents."""
    held = [sorted(set(terms(text))) for _, text in batch]
    vocabulary = {word: i for i, word in enumerate(dict.fromkeys(w for words in held for w in words))}
    items = [np.array([vocabulary[w] for w in words], dtype=int) for words in held]
    counted = stored(docs.mapInPandas(_counted(vocabulary), "id long, length long, terms array<int>, counts array<int>"),
                     "term-counts")
    documents, length = counted.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    corpus = Corpus(documents, length, np.array(weights, dtype=np.int64))
    positions = np.array([position for position, _ in batch], dtype=np.int64)

    ranked = counted.where("id is not null and size(terms) > 0")
    seeds = ranked.where(F.pmod(F.xxhash64("id"), F.lit(max(1, documents // SEEDS))) == 0)
    first = _top(seeds.mapInPandas(_best(corpus, items, np.zeros(len(items)), positions), FOUND))
    place, least = {p: i for i, p in enumerate(positions.tolist())}, np.zeros(len(items))
    for row in first.where(F.col("rank") == BEST).toLocalIterator():
        least[place[row["position"]]] = row["score"]
    return ranked.mapInPandas(_best(corpus, items, least, positions), FOUND)


def _top(found: DataFrame) -> DataFrame:
    return top_n_per_group(found, "position", [F.desc("score"), F.asc("id")], BEST)


def _batches(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items with their positions, at most ``BATCH_CHARS`` characters at once unless a single item is longer."""
    batch, size = [], 0
    for row in items.toLocalIterator():
        text = row["text"] or ""
        if batch and size + len(text) > BATCH_CHARS:
            yield batch
            batch, size = [], 0
        batch.append((row["position"], text))
        size += len(text)
    if batch:
        yield batch


def ranked_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item id, rank, document id, score): each item's ten best documents that score above 0.

    A document scores the weight of each distinct term of the item times a saturated count,
    lower for longer documents; terms that few documents hold weigh more. Equal scores are
    ordered by document id.

    Ids of documents are integers. A document without an id counts for the weights but is
    not ranked; a null or empty text has no terms. Rows that repeat an id are ranked each. Each
    row of ``items`` is an item of its own, also if ids repeat or are null; one without terms
    finds nothing. Texts of any length are read whole. Empty tables give no rows, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    shared_root(spark)
    placed = stored(global_positions(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")),
                                     [F.col("item"), F.col("text")]), "items")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = [_found(rows, batch) for batch in _batches(placed)]
    found = reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], FOUND)
    return (_top(found).join(placed.select("position", "item"), "position")
            .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_documents(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))


# The same result for DuckDB, over the tables `documents` and `benchmark`.
DOCUMENTS_FOR_BENCHMARK_SQL = r"""
WITH d AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents
), i AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark
), corpus AS (SELECT count(*) AS n, CAST(sum(len(terms)) AS BIGINT) AS l FROM d WHERE len(terms) > 0),
tf AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(terms) AS term FROM d) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT term, CAST(floor(1000 * ln((2 * n + 2) / (2 * df + 1))) AS BIGINT) AS w FROM df, corpus),
m AS (SELECT doc_id, 100 - 90 + (90 * len(terms) * n) // l AS m FROM d, corpus),
s AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m))) AS BIGINT) AS score
  FROM i JOIN tf USING (term) JOIN w USING (term) JOIN m USING (doc_id) GROUP BY ALL
), r AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
                doc_id, score FROM s WHERE score > 0)
SELECT * FROM r WHERE rank <= 10
"""
