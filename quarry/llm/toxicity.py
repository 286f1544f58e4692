"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, each term has a short vector; the dot product of two terms'
vectors scores their meeting in one text, such as an insult with the name of a group,
which added weights alone cannot tell from either word by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TERMS = 1 << 18        # hashed terms
FACTORS = 4            # length of a term's vector
SAMPLE = 16_000        # labelled texts that a model is fitted on, at most
LEAST_TEXTS = 8        # of the sample that a term must be in to have a weight
CLEAR = 4.0            # standard deviations by which its labels must differ from chance
PAIR_TERMS = 2048      # commonest other terms, whose pairs are looked at
CLEAR_PAIR = 7.0       # the same for the labels of a pair, of which there are many more
STEPS, RATE, DECAY = 300, 0.05, 0.002

_WORD = re.compile(r"[^\W\d_]+")


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def terms(text: str | None) -> np.ndarray:
    """The distinct hashed words of a whole text, in lower case."""
    words = set(_WORD.findall((text or "").lower()))
    return np.unique(np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) % TERMS for w in words), dtype=np.int64,
                                 count=len(words)))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows of ``values``, one for each text; empty texts have zeros."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)))
    return total[starts[1:]] - total[starts[:-1]]


def raw_scores(machine: Machine, found: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic function, and each text's summed vector."""
    vectors = machine.vectors[found]
    together = _sums(vectors, starts)
    pairs = ((together ** 2).sum(axis=1) - _sums((vectors ** 2).sum(axis=1), starts)) / 2
    return machine.bias + _sums(machine.weights[found], starts) + pairs, together


def _without_copies(texts: list[np.ndarray]) -> np.ndarray:
    """The first text of each group of copies, so that a text copied often does not teach its label often.

    Copies are told by two minwise terms among those that few texts hold.
    """
    frequency = np.bincount(np.concatenate(texts), minlength=TERMS)
    order = np.random.default_rng(5).permutation(TERMS)
    seen, kept = set(), []
    for i, found in enumerate(texts):
        rare = order[found[frequency[found] <= max(5, len(texts) // 20)]]
        key = (rare.min(), rare.max()) if len(rare) else tuple(found)
        if key not in seen:
            seen.add(key)
            kept.append(i)
    return np.array(kept)


def _clear(toxic: np.ndarray, count: np.ndarray, share: float, deviations: float) -> np.ndarray:
    return (count >= LEAST_TEXTS) & (np.abs(toxic - share * count) > deviations * np.sqrt(share * (1 - share) * count))


def _telling_terms(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Terms whose share of label 1 differs clearly from that of all texts, alone or as a pair.

    A pair counts if neither term is telling alone, so words that are harmless by
    themselves are found if they are toxic together.
    """
    count = np.bincount(np.concatenate(texts), minlength=TERMS)
    toxic = np.bincount(np.concatenate([t for t, y in zip(texts, labels) if y]), minlength=TERMS)
    alone = _clear(toxic, count, labels.mean(), CLEAR)
    others = np.where(alone | (count < LEAST_TEXTS), 0, count)
    common = np.sort(np.argsort(-others, kind="stable")[:min(PAIR_TERMS, np.count_nonzero(others))])
    pairs, toxic_pairs = np.zeros((2, len(common), len(common)), dtype=np.float32)
    for start in range(0, len(texts), 1024):
        held = np.array([np.isin(common, t, assume_unique=True) for t in texts[start:start + 1024]], dtype=np.float32)
        pairs += held.T @ held
        toxic_pairs += held.T @ (held * labels[start:start + 1024, None])
    telling = _clear(toxic_pairs, pairs, labels.mean(), CLEAR_PAIR)
    return np.union1d(np.flatnonzero(alone), common[telling.any(axis=0)])


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> Machine:
    """Fits the telling terms by full-batch Adam steps on the logistic loss with decaying weights.

    Without both labels in the sample the score is their smoothed share for every text.
    """
    labels = np.asarray(labels, dtype=float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = np.log(share / (1 - share))
    machine = Machine(bias, np.zeros(TERMS), np.zeros((TERMS, FACTORS)))
    if len(set(labels)) < 2:
        return machine
    kept = _without_copies(texts)
    texts, labels = [texts[i] for i in kept], labels[kept]
    if len(set(labels)) < 2:
        return machine
    used = _telling_terms(texts, labels)
    texts = [np.searchsorted(used, t[np.isin(t, used)]) for t in texts]
    starts, found = np.concatenate(([0], np.cumsum([len(t) for t in texts]))), np.concatenate(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    params = np.random.default_rng(seed).normal(0, 0.05, (len(used), 1 + FACTORS))
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        score, together = raw_scores(Machine(bias, params[:, 0], params[:, 1:]), found, starts)
        error = (0.5 * (1 + np.tanh(score / 2)) - labels) / len(labels)
        single = np.bincount(found, error[owner], len(used))
        pairs = [np.bincount(found, (error * together[:, k])[owner], len(used)) for k in range(FACTORS)]
        slope = np.column_stack([single, *pairs]) + DECAY * params / np.sqrt(len(labels))
        slope[:, 1:] -= single[:, None] * params[:, 1:]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        params -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        bias -= 10 * RATE * error.sum()
    machine.weights[used], machine.vectors[used] = params[:, 0], params[:, 1:]
    return machine._replace(bias=bias)


def _labelled_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"label": batch["label"], "terms": [terms(t).tobytes() for t in batch["text"]]})


def fitted(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text",
           label_col: str = "toxic") -> Machine:
    """A machine fitted on at most ``sample`` labelled rows, picked by a hash of their id.

    Labels or ids that are null, and labelled ids without a text row, are left out.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(sample))
    texts = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "labelled")
    rows = (texts.select("labelled", "label", "text")
            .mapInPandas(_labelled_terms, "label int, terms binary").toPandas())
    if not len(rows):
        return Machine(0.0, np.zeros(TERMS), np.zeros((TERMS, FACTORS)))
    rows = rows.sort_values(["terms", "label"])  # the same order in every run
    return fit([np.frombuffer(t, dtype=np.int64) for t in rows["terms"]], rows["label"].to_numpy())


def scored(docs: DataFrame, machine: Machine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The input with a score from 0 to 1 for each whole text; a higher one means label 1 is likelier.

    Only the text is looked at. Null and empty texts get the score of a text without known
    terms; rows are scored one by one.
    """
    used = np.flatnonzero(machine.weights)
    small = Machine(machine.bias, np.append(machine.weights[used], 0), np.vstack([machine.vectors[used], np.zeros(FACTORS)]))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [terms(t) for t in texts]
        known = [np.searchsorted(used, t[np.isin(t, used)]) for t in found]
        starts = np.concatenate(([0], np.cumsum([len(t) for t in known]))).astype(int)
        raw, _ = raw_scores(small, np.concatenate([*known, np.zeros(0, dtype=int)]).astype(int), starts)
        return pd.Series(0.5 * (1 + np.tanh(raw / 2)))
    return docs.withColumn(score_col, score(F.col(text_col)))


def held_out(id_: str) -> Column:
    """Whether a row is kept from fitting: one in five, by a checksum of its id."""
    return F.crc32(F.col(id_).cast("string").cast("binary")) % 5 == 0


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The input rows whose text scores under one half by a machine fitted on all labels."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.col("text").alias("scored_text"), F.struct(*columns).alias("row"))
    return scored(rows, fitted(docs, labels), "scored_text").where("score < 0.5").select("row.*")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score, from labels of the rows that are not held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    machine = fitted(docs, labels.where(~held_out("doc_id")))
    return scored(docs.select("doc_id", "text"), machine).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
