"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(id, component) of every id in a link between different ids; component is the smallest id reachable.

    Alternates the "large star" and "small star" steps: each id hands its larger, then
    its smaller neighbours to the smallest id it knows, until every link points at the
    smallest id of its component. The steps are aggregates and joins, so an id with very
    many links is combined before the shuffle and split by adaptive execution. Links with
    a null end, repeated links and self links are ignored.
    """
    known = links.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    ends = known.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    current = stored(ends.where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == seen:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        seen = state
        both = current.union(current.select("b", "a"))
        large = (both.join(_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        low = _smallest(large)
        small = (large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", "low")).distinct())
        current = stored(small, "links", 2 * state[0])
