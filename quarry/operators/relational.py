"""Relational building blocks: joins, aggregates, rankings, sorts and limits.

Each is a thin, named composition of DataFrame operations so that the domain
jobs read as the steps they perform. Rankings always end their ordering with a
key column, so results never depend on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

ColumnOrName = Column | str


def _cols(cols: Sequence[ColumnOrName] | ColumnOrName) -> list[ColumnOrName]:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def top_n_per_group(df: DataFrame, group: Sequence[ColumnOrName] | ColumnOrName,
                    order: Sequence[Column] | Column, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (a total order).

    ``row_number`` with a filter on it lets Spark keep only the top n per group
    on each side of the shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column] | Column, k: int) -> DataFrame:
    """The k first rows by ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*_cols(order)).limit(k)




def table_totals(df: DataFrame, value: str, count_name: str = "n", sum_name: str = "total") -> DataFrame:
    """One row: the number of rows and the sum of ``value``."""
    return df.agg(F.count(F.lit(1)).alias(count_name), F.sum(value).alias(sum_name))


def count_by_key(df: DataFrame, key: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Rows per key (partial counts before the shuffle)."""
    return df.groupBy(*_cols(key)).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: Sequence[str] | str, value: str, name: str | None = None) -> DataFrame:
    """Sum of ``value`` per key, partial then final."""
    return df.groupBy(*_cols(key)).agg(F.sum(value).alias(name or value))


def collect_by_key(df: DataFrame, key: Sequence[str] | str, value: str, name: str) -> DataFrame:
    """Every value per key as one ascending list.

    The list is the result itself, so its size is the group's size; use it for
    bounded groups only (a movie's tags, a place's top matches).
    """
    return df.groupBy(*_cols(key)).agg(F.sort_array(F.collect_list(value)).alias(name))


def distinct_count_by_key(df: DataFrame, key: Sequence[str] | str, value: str, name: str) -> DataFrame:
    """Exact number of distinct ``value`` per key.

    Spark plans this as an aggregate on (key, value) first, so a hot key is
    spread over many tasks before its distinct values are counted.
    """
    return df.groupBy(*_cols(key)).agg(F.count_distinct(value).alias(name))


def approx_distinct_count_by_key(df: DataFrame, key: Sequence[str] | str, value: str, name: str,
                                 size: int = 14) -> DataFrame:
    """Sketched estimate of distinct ``value`` per key, with 2^size buckets.

    Small groups come out exact, and at 14 the standard error of large ones is under 1%.
    """
    sketch = F.hll_sketch_agg(value, F.lit(size))
    return df.groupBy(*_cols(key)).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))






def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Every row with its exact 1-based position in a total ``order``, computed in parallel.

    Rows are range-partitioned and sorted on the order (sampling balances the
    ranges, and a total order lets even a hot value be split), the layout is fixed
    with a reliable checkpoint, and a row's position is the number of rows in the
    ranges before its own plus its index inside its range. No step sees more
    than one range, unlike an unpartitioned ``row_number``.
    """
    order = list(order)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_pid", "_offset"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + local_index + 1)
            .drop("_pid", "_mid", "_offset"))


TILE = 5_000  # rows of one key that a task of a tiled join gets from either side, about


def key_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int) -> tuple[DataFrame, DataFrame] | None:
    """Both sides dealt into tiles (``_l``, ``_r``) by key, or None if no key has over ``tile`` rows on a side.

    Rows of a hot key are cut into parts of about ``tile`` rows on each side. Every left part
    meets every right part in a tile of its own, so no tile holds a whole hot key.
    """
    def hot(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > tile)

    def parts(size: str) -> Column:
        return F.ceil(F.coalesce(size, F.lit(1)) / tile).cast("int").alias(size)
    split = (hot(left, "_lefts").join(hot(right, "_rights"), list(keys), "full_outer")
             .select(*keys, parts("_lefts"), parts("_rights")))
    if split.isEmpty():
        return None
    split = stored(split, "hot-keys")

    def dealt(side: DataFrame, own: tuple[str, str], other: tuple[str, str]) -> DataFrame:
        part = F.pmod(F.xxhash64(*side.columns), F.coalesce(own[0], F.lit(1))).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.coalesce(other[0], F.lit(1)) - 1))
        return (side.join(split, list(keys), "left").withColumn(own[1], part).withColumn(other[1], copies)
                .drop("_lefts", "_rights"))
    return dealt(left, ("_lefts", "_l"), ("_rights", "_r")), dealt(right, ("_rights", "_r"), ("_lefts", "_l"))


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int = TILE) -> DataFrame:
    """Inner equi-join in which no task gets a whole hot key.

    Use it when the join multiplies rows (pairs sharing a term, places of one cell), where
    adaptive skew handling sees only input sizes. Both sides are read twice, once to count their keys.
    """
    tiles = key_tiles(left, right, keys, tile)
    if tiles is None:
        return left.join(right, list(keys))
    return tiles[0].join(tiles[1], [*keys, "_l", "_r"]).drop("_l", "_r")
