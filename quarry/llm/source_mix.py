"""Mixes sources to target weights: how often a training mix takes each document.

A document's expected number of copies is its source's target over its source's size. The whole
part is taken as it is; the fractions are rounded by pivotal steps. Each step takes two
documents of a source and moves words from one to the other, in a random direction, until one of
them is taken whole or not at all. So every document keeps its expected number of copies
while the source's total stays put. The steps run as a reduction tree: blocks of documents each
leave one open document, those form the next blocks, and one remains at the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import let
from quarry.operators.relational import global_positions
from quarry.session import shared_root, stored

WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
SHARE = 1.5          # size of the mix over the size of all documents
MOST = 2             # copies of a source at most
BLOCK = 256          # documents that one node of the reduction tree rounds

OPEN = "struct<position: bigint, size: bigint, words: double>"      # words: how much of it is to be taken
DECIDED = "array<struct<position: bigint, extra: bigint>>"          # extra copies: 0 or 1


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, n, target) from (source, source_size, n): sources by code point, null last.

    Targets are in proportion to the weights, but at most ``MOST`` times the source's size; what
    exceeds that goes to the others by weight, until none is above.
    """
    placed = global_positions(sizes, [F.col("source").asc_nulls_last()])
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights)).cast("int"))
    rows = stored(placed.select("source", "source_size", "n", weight.cast("double").alias("weight"),
                                (MOST * F.col("source_size")).cast("double").alias("most")), "sources")
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    scale, full = 0.0, -1
    while True:
        at_most = F.col("most") <= F.lit(scale) * F.col("weight")
        taken, open_weight, count = rows.agg(
            F.sum(F.when(at_most, F.col("most"))), F.sum(F.when(~at_most, F.col("weight"))), F.count_if(at_most)).first()
        if count == full or not open_weight:
            break
        scale, full = (share * total - (taken or 0)) / open_weight, count
    target = F.least(F.lit(scale) * F.col("weight"), F.col("most"))
    return rows.select("source", "source_size", "n", target.alias("target"))


def _chance(a: Column, b: Column) -> Column:
    """A number from 0 to 1 that follows from the two documents."""
    return F.pmod(F.xxhash64(a["position"], b["position"], F.lit("mix")), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _meet(state: Column, doc: Column) -> Column:
    """One pivotal step between the open document of a block and the next one."""
    held = state["open"]

    def step(move: Column) -> Column:
        up = _chance(held, doc) * (move["up"] + move["down"]) < move["down"]  # the open one gains words
        words = held["words"] + F.when(up, move["up"]).otherwise(-move["down"])
        other = doc["words"] - F.when(up, move["up"]).otherwise(-move["down"])
        # The open document is decided if its own bound stopped the move, else the other one.
        own = F.when(up, move["up"] >= held["size"] - held["words"]).otherwise(move["down"] >= held["words"])
        extra = F.when(own, up).otherwise(~up).cast("bigint")
        decided = F.struct(F.when(own, held["position"]).otherwise(doc["position"]).alias("position"), extra.alias("extra"))
        left = F.when(own, F.struct(doc["position"].alias("position"), doc["size"].alias("size"), other.alias("words"))
                      ).otherwise(F.struct(held["position"].alias("position"), held["size"].alias("size"),
                                           words.alias("words")))
        return F.struct(left.cast(OPEN).alias("open"),
                        F.concat(state["decided"], F.array(decided)).cast(DECIDED).alias("decided"))
    moves = F.struct(F.least(held["size"] - held["words"], doc["words"]).alias("up"),
                     F.least(held["words"], doc["size"] - doc["words"]).alias("down"))
    return F.when(held.isNull(), F.struct(doc.cast(OPEN).alias("open"), state["decided"].alias("decided"))).otherwise(
        let(moves, step))


def _rounded(open_: DataFrame, count: int) -> DataFrame:
    """(position, extra): 0 or 1 extra copies of each open document (source, position, size, words)."""
    start = F.struct(F.lit(None).cast(OPEN).alias("open"), F.array().cast(DECIDED).alias("decided"))
    decided, width = [], BLOCK
    while True:
        docs = F.sort_array(F.collect_list(F.struct("position", "size", "words")))
        nodes = (open_.groupBy("source", F.floor(F.col("position") / width).alias("block"))
                 .agg(F.aggregate(docs, start, _meet).alias("node")))
        nodes = stored(nodes.select("source", "node.*"), "rounded")
        decided.append(nodes.select(F.inline("decided")))
        open_ = nodes.select("source", "open.*")
        if width > count:
            break
        width *= BLOCK
    last = open_.select("position", (2 * F.col("words") >= F.col("size")).cast("bigint").alias("extra"))
    return reduce(DataFrame.union, decided, last)


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per input row: id, size in words, its source's size and target, taken words and copies.

    The taken words of a source differ from its target by at most half of one document. Runs over
    equal rows agree: chances follow from the place of a document in the order of sources,
    sizes and ids, and rows that are equal in these can stand for each other.

    A null or blank text has size 0 and is taken 0 times; null sources are a source of their own,
    and null ids are ids like others. Texts of any length are counted whole. An empty table gives no
    rows, and other columns are ignored.
    """
    shared_root(docs.sparkSession)
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              words.cast("bigint").alias("size")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sizes).select(F.col("source").alias("s"), "source_size", "target")
    # Large documents come first, so that small ones are left to even out a source's total.
    placed = global_positions(rows, [F.col("source"), F.desc("size"), F.col("id")])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor("rate")
    planned = stored(placed.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("rate", rate)
                     .withColumns({"whole": whole, "words": (F.col("rate") - whole) * F.col("size")}), "planned")
    open_ = planned.where((F.col("words") > 0) & (F.col("words") < F.col("size")))
    extra = _rounded(open_.select("source", "position", "size", "words"), planned.count())
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return (planned.join(extra, "position", "left").withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    return mixed(spark.read.parquet(f"{data_dir}/documents.parquet"))
