"""Near-duplicates by a chosen-path forest: documents whose word shingles are similar, and their groups.

Each tree sends a document down a path of selected minwise tokens, so two documents with
similarity s stay together for d steps with probability s^d. A node that holds few
documents is a leaf: its members are compared exhaustively on their full shingle sets.
Larger nodes branch on further tokens. A node that stays large is first linked in small
blocks; documents that are then still apart are compared by pairs of blocks, so that every
two of its members are either connected or compared.

Independent trees repeat this, each with its own tokens. Paths end at the depth where the
trees together still hold a pair at the threshold with probability ``RECALL``: at 85 percent
after eight steps of 20 trees (0.998), at 80 percent after six (0.998).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import MinHasher, mix, shingle_set
from quarry.operators.components import connected_components
from quarry.session import stored

RECALL = 0.995  # least probability that a pair at the threshold shares a last node
TREES = 20      # at least
STEPS = 4       # tokens on a path before a node may be a leaf
MAX_STEPS = 14  # tokens on a path at most
LEAF = 200      # documents of a node that is compared at once
BLOCK, BLOCK_SHINGLES = 1000, 1 << 21  # documents and shingles in a block of a larger node, about
WIDTH = 4096    # shingles counted at once
SENT = 1_000_000  # members of leaves, of 16 bytes each, that are broadcast at most

SETS = "id long, n_shingles long, set_key binary, nodes array<long>, tokens array<int>"


class Forest(NamedTuple):
    trees: int
    first: int    # steps before a node may be a leaf
    deepest: int  # steps on a path at most


def _forest(percent: int) -> Forest:
    """Trees and depths that keep ``RECALL`` for pairs that share ``percent`` percent of their shingles."""
    similarity = min(percent, 99) / 100
    trees = max(TREES, math.ceil(math.log(1 - RECALL) / math.log(1 - similarity)))
    needed = 1 - (1 - RECALL) ** (1 / trees)  # probability that one tree has to keep a pair together with
    deepest = max(1, min(MAX_STEPS, math.floor(math.log(needed) / math.log(similarity))))
    return Forest(trees, min(STEPS, deepest), deepest)


def _describe(forest: Forest):
    """Set size, set identity, the node each tree reaches in the first steps, and each tree's further tokens."""
    return lambda batches: _described(batches, forest)


def _described(batches: Iterator[pd.DataFrame], forest: Forest) -> Iterator[pd.DataFrame]:
    trees, steps = forest.trees, forest.first
    minhash = MinHasher(trees * forest.deepest)
    weight = mix(np.arange(1, steps + 1, dtype=np.uint64))
    tree = mix(np.arange(101, 101 + trees, dtype=np.uint64))
    for batch in batches:
        rows = []
        for text in batch["text"]:
            values = shingle_set(text)
            if not len(values):
                rows.append((0, None, None, None))
                continue
            low = minhash(values)
            first = low[:trees * steps].reshape(trees, steps).astype(np.uint64)
            nodes = mix((mix(first + weight) * weight).sum(axis=1, dtype=np.uint64) + tree)
            key = np.array([values.sum(dtype=np.uint64), mix(values).sum(dtype=np.uint64)]).tobytes()
            rows.append((len(values), key, nodes.view(np.int64), low[trees * steps:].view(np.int32)))
        out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "nodes", "tokens"])
        out.insert(0, "id", batch["id"].array)
        yield out


def _leaves(sets: DataFrame, described: DataFrame, forest: Forest) -> tuple[DataFrame, DataFrame | None]:
    """(leaf, id): members of every leaf with two documents or more; leaves with equal members count once.

    Nodes that are large after the last step are dealt into small blocks here, and their
    members are also returned as (node, id, n_shingles).
    """
    rows = sets.select("id", "n_shingles", F.posexplode("nodes").alias("tree", "node"))
    found, step, crowded, count = [], forest.first, None, None
    while True:
        sizes = rows.groupBy("node").agg(
            F.count(F.lit(1)).alias("size"), F.min("id").alias("low"), F.max("id").alias("high"),
            F.bit_xor(F.xxhash64("id")).alias("members")).where("size > 1")
        sizes = stored(sizes, "nodes", count)
        small = (sizes.where(F.col("size") <= LEAF).groupBy("size", "low", "high", "members")
                 .agg(F.min("node").alias("node")))
        found.append(rows.join(small, "node").select(F.col("node").alias("leaf"), "id"))
        large = sizes.where(F.col("size") > LEAF).select("node", "size", "low", "high")
        count = large.agg(F.sum("size")).first()[0]
        if not count:
            break
        rows = rows.join(large, "node")
        if step == forest.deepest:
            crowded = stored(rows, "crowded", count)
            found.append(_blocks(crowded))
            break
        if step == forest.first:
            further = forest.deepest - forest.first  # tokens of each tree
            own = F.slice("tokens", F.col("tree") * further + 1, further)
            # Few documents branch, so tokens stay out of the shuffles before.
            tokens = (described.join(rows.select("id").distinct(), "id", "left_semi").where("tokens is not null")
                      .groupBy("id", "set_key").agg(F.any_value("tokens").alias("tokens")).drop("set_key"))
            rows = rows.join(tokens, "id").withColumn("tokens", own)
        token = F.get("tokens", F.lit(step - forest.first))
        rows = stored(rows.select("id", "n_shingles", "tree", F.xxhash64("node", token).alias("node"), "tokens"),
                      "branches", count)
        step += 1
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out, None if crowded is None else crowded.select("node", "id", "n_shingles")


def _blocks(rows: DataFrame) -> DataFrame:
    """Large nodes dealt into blocks that each also hold the node's first and last document."""
    count = F.ceil(F.col("size") / (LEAF - 2)).cast("long")
    own = rows.select(F.xxhash64("node", F.pmod(F.xxhash64("id", "tree"), count)).alias("leaf"), "id", "node", "low",
                      "high")
    shared = own.select("leaf", F.explode(F.array("low", "high")).alias("id"))
    return own.select("leaf", "id").union(shared).distinct()


def _apart(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """(leaf, id): pairs of blocks that hold every two documents of a node that are not connected yet.

    Members of a node's largest component need no comparison with each other, so their
    blocks are only paired with blocks of the other members.
    """
    placed = stored(crowded.join(components, "id", "left").withColumn("component", F.coalesce("component", "id")), "apart")
    parts = placed.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    nodes = parts.groupBy("node").agg(F.max(F.struct("n", "shingles", "component")).alias("main"), F.sum("n").alias("n"),
                                      F.sum("shingles").alias("shingles")).where("n > main.n")

    def blocks(n, shingles):
        return F.greatest(F.ceil(n / BLOCK), F.ceil(shingles / BLOCK_SHINGLES)).cast("long")
    n, shingles = F.col("main.n"), F.col("main.shingles")
    nodes = nodes.select("node", F.col("main.component").alias("main"), blocks(n, shingles).alias("joined"),
                         blocks(F.col("n") - n, F.col("shingles") - shingles).alias("others"))
    spread = F.xxhash64("id", "node")
    block = F.when(F.col("component") == F.col("main"), F.col("others") + F.pmod(spread, "joined")).otherwise(
        F.pmod(spread, "others"))
    dealt = placed.join(nodes, "node").withColumn("block", block)
    last = F.when(F.col("block") < F.col("others"), F.col("others") + F.col("joined")).otherwise(F.col("others")) - 1
    return (dealt.select("node", "id", "block", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
            .where("block <> other")
            .select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("leaf"), "id"))


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, by products of 0/1 matrices over the shingles that several sets hold."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[shared]
    column = (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    total = int((count > 1).sum())
    for start in range(0, total, WIDTH):
        low, high = np.searchsorted(column, (start, start + WIDTH))
        part = np.zeros((len(sets), min(WIDTH, total - start)), dtype=np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        common += (part @ part.T).astype(np.int64)
    return common


def _linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the members of a leaf exactly as all its similar pairs would."""
    size, common = np.array([len(s) for s in sets]), _common(sets)
    group, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        both = common[i, :i]
        similar = np.flatnonzero(100 * both >= percent * (size[:i] + size[i] - both))
        for other in np.unique(group[similar]):
            links.append((i, similar[group[similar] == other][0]))
            group[group == other] = i
    return links


def _compare(percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame()
        for batch in _with_end(batches):
            if batch is not None:
                waiting = pd.concat([waiting, batch], ignore_index=True)
            if not len(waiting):
                continue
            cut = np.flatnonzero(np.diff(waiting["leaf"].to_numpy())) + 1
            edges = [0, *cut, len(waiting)]
            done = len(edges) - 1 if batch is None else len(edges) - 2
            links = []
            for k in range(done):
                part = waiting.iloc[edges[k]:edges[k + 1]]
                ids = part["id"].to_numpy()
                links += [(ids[i], ids[j]) for i, j in _linked([shingle_set(t) for t in part["text"]], percent)]
            waiting = waiting.iloc[edges[done]:]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return compare


def _links(leaves: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """(a, b): confirmed links between members of the same leaf."""
    leaves = stored(leaves, "leaves")
    if leaves.count() <= SENT:  # then they go to the texts, and the texts stay where they are
        leaves = F.broadcast(leaves)
    members = leaves.join(rows, "id").repartition("leaf").sortWithinPartitions("leaf")
    return members.mapInPandas(_compare(percent), "a long, b long")


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_copies(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles, component_id and kept.

    Two documents are linked when their shingle sets share at least ``percent`` percent of
    their union; a component holds all documents that links connect, and its smallest id
    stays. Documents with equal sets are represented by one of them, so exact copies cost
    nothing further. Every link is confirmed on the full sets.

    Ids are integers; rows that share an id count as one document. A null or blank text has
    no shingles and is alone in its component. A row without an id is alone too: its
    component_id is null and it is kept. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    forest = _forest(percent)
    described = stored(rows.mapInPandas(_describe(forest), SETS), "shingles")
    sets = (described.where("id is not null and set_key is not null").groupBy("n_shingles", "set_key")
            .agg(F.min("id").alias("id"), F.any_value("nodes").alias("nodes")))
    sets = stored(sets, "sets")
    leaves, crowded = _leaves(sets, described, forest)
    links = _links(leaves, rows, percent)
    if crowded is not None:
        parts = stored(connected_components(links, "a", "b"), "parts")
        links = parts.select("id", "component").union(_links(_apart(crowded, parts), rows, percent)).toDF("a", "b")
    components = connected_components(links, "a", "b")
    first = (sets.select("n_shingles", "set_key", F.col("id").alias("first"))
             .join(components.withColumnRenamed("id", "first"), "first", "left")
             .select("n_shingles", "set_key", F.coalesce("component", "first").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (described.select("id", "n_shingles", "set_key").join(first, ["n_shingles", "set_key"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def without_near_copies(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows less those that a smaller id of their component stands for."""
    dropped = near_copies(docs, percent, id_col, text_col).where("not kept").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of near-duplicates."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
