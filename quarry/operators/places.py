"""Points of interest: flattening, grid indexing, cell lookups, matching and similar places.

Similarity of two places combines three measures:

- text(a, b) = 1 - edit distance / longer length, in code points (0 for null or
  two empty strings);
- geo(a, b) = equal leading bits of the two 64-bit grid codes / 64;
- type(a, b) = 1 for equal type codes, 0.7 when the first 4 characters agree,
  0.3 when the first 2 do, else 0 (a null or too short code never agrees).

Matching uses the 3 by 3 block of grid cells around each point as an equi-join
key, and the similar-place search prunes candidates exactly with the bound that
the geo term puts on the score, so neither needs all pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import grid
from quarry.functions.text import text_similarity
from quarry.operators.components import connected_components
from quarry.operators.relational import key_tiles, tiled_join, top_n_per_group
from quarry.session import stored

# Places of one cell that a task compares with as many others, about.
TILE_PLACES = 10_000
# Places of one block that a task of the similar-place search compares with as many others, about.
BLOCK_PLACES = 3_000
# Places whose blocks a task of that search gets, about; its time lies in the pairs, which sizes of input don't show.
TASK_PLACES, LEAST_TASKS = 5_000, 48
# Weights of the match score: name, address and first phone.
MATCH_WEIGHTS = (0.9, 0.05, 0.05)
# Weights of the similar-place score: type, name and grid proximity.
SIMILAR_WEIGHTS = (0.2, 0.2, 0.6)
# Places of its own type that a place meets first, as a multiple of those it keeps: more give a better bound.
SEED_BLOCKS = 4
# Type-code agreement scores for equal codes, equal first 4 and equal first 2 characters.
TYPE_SCORES = (1.0, 0.7, 0.3)


def flatten_poi_documents(docs: DataFrame) -> DataFrame:
    """Catalog documents as typed rows: first type code, first phone, [lng, lat]."""
    code = F.get("typecode", 0)
    coords = F.col("location.coordinates")
    return docs.select(
        F.col("_id").alias("id"), "name", "geo_num", "type",
        code.alias("typecode"),
        F.substring(code, 1, 2).alias("typecode_major"),
        F.get(coords, 1).alias("lat"),
        F.get(coords, 0).alias("lng"),
        "address",
        F.get("tel", 0).alias("tel"),
    )


def flatten_unmatched_documents(docs: DataFrame, level: int = grid.MATCH_LEVEL) -> DataFrame:
    """Unmatched documents with two coordinates, each given its grid cell code."""
    coords = F.col("location.coordinates")
    rows = docs.select(
        F.col("_id.oid").alias("id"), "name",
        F.get(coords, 0).alias("lng"), F.get(coords, 1).alias("lat"),
        "address", F.get("tel", 0).alias("tel"),
    ).filter(F.col("lng").isNotNull() & F.col("lat").isNotNull())
    return rows.withColumn("geo_num", grid.cell_code(F.col("lat"), F.col("lng"), level))


def index_pois(pois: DataFrame, level: int = grid.MATCH_LEVEL) -> DataFrame:
    """(id, cell, stored_cell): the recomputed cell code and the stored one cut to the level."""
    return pois.select(
        "id",
        grid.cell_code(F.col("lat"), F.col("lng"), level).alias("cell"),
        grid.truncate_code(F.col("geo_num"), level).alias("stored_cell"),
    )


def query_cells(points: DataFrame, level: int) -> DataFrame:
    """Distinct level cells holding the located points."""
    cell = grid.cell_code(F.col("lat"), F.col("lng"), level)
    return points.select(cell.alias("cell")).filter(F.col("cell") != -1).distinct()


def pois_in_cells(pois: DataFrame, cells: DataFrame, level: int) -> DataFrame:
    """(cell, place columns...): places whose stored code lies in one of the level cells.

    A cell's range of codes is exactly the codes that truncate to it, so the
    lookup is an equi-join on the truncated code, with no cap per cell.
    """
    keyed = pois.filter(F.col("geo_num").isNotNull()).withColumn(
        "cell", grid.truncate_code(F.col("geo_num"), level))
    return keyed.join(cells, "cell")


def pois_in_cell_range(pois: DataFrame, cell: int, level: int) -> DataFrame:
    """Places whose stored code lies in one cell's inclusive code range.

    The range is ``cell`` up to ``cell`` with every bit below the level set; as a
    plain ``between`` on ``geo_num`` it reaches the Parquet scan, where a catalog
    sorted by code skips row groups outside the range.
    """
    low = cell & grid.level_mask(level)
    high = low | (~grid.level_mask(level) & 0xFFFFFFFFFFFFFFFF)
    high = high - (1 << 64) if high >= 1 << 63 else high
    lo, hi = (low, high) if low <= high else (high, low)
    return pois.filter(F.col("geo_num").between(lo, hi))


def filter_type_prefixes(rows: DataFrame, prefixes: Sequence[str], col: str = "typecode") -> DataFrame:
    """Rows whose type code starts with one of the 2-, 4- or 6-character prefixes.

    An empty list keeps every row; a prefix of any other length keeps none.
    """
    if not prefixes:
        return rows
    if any(len(p) not in (2, 4, 6) for p in prefixes):
        return rows.filter(F.lit(False))
    cond = None
    for p in prefixes:
        c = F.col(col).startswith(p)
        cond = c if cond is None else cond | c
    return rows.filter(F.coalesce(cond, F.lit(False)))


def filter_ids(rows: DataFrame, ids: DataFrame, col: str = "id") -> DataFrame:
    """Rows whose id occurs in ``ids``; an empty ``ids`` keeps every row."""
    if ids.isEmpty():
        return rows
    return rows.join(ids.select(F.col(ids.columns[0]).alias(col)).distinct(), col, "left_semi")


def neighbour_candidates(queries: DataFrame, pois: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """(unmatched_id, poi_id) for every place in each query's 3 by 3 block of level-18 cells.

    ``fields`` of both sides come along as q_<field> and p_<field>.
    """
    located = queries.filter(F.col("geo_num") != -1).select(
        F.col("id").alias("unmatched_id"), "lat", "lng", *[F.col(f).alias(f"q_{f}") for f in fields])
    q = grid.neighbour_cell_rows(located).drop("lat", "lng")
    p = (pois.filter(F.col("name").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
                     & F.col("geo_num").isNotNull())
         .select(F.col("id").alias("poi_id"), grid.truncate_code(F.col("geo_num"), grid.MATCH_LEVEL).alias("cell"),
                 *[F.col(f).alias(f"p_{f}") for f in fields]))
    return tiled_join(q, p, ["cell"], TILE_PLACES).drop("cell").select("unmatched_id", "poi_id", *[f"{s}_{f}" for s in "qp" for f in fields])


def match_score(q_name: Column, p_name: Column, q_addr: Column, p_addr: Column,
                q_tel: Column, p_tel: Column, weights: tuple[float, float, float] = MATCH_WEIGHTS) -> Column:
    w_name, w_addr, w_tel = weights
    raw = (w_name * text_similarity(q_name, p_name) + w_addr * text_similarity(q_addr, p_addr)
           + w_tel * text_similarity(q_tel, p_tel))
    return F.round(raw, 6)


def names_may_match(a: Column, b: Column, threshold: float, weights: tuple[float, float, float] = MATCH_WEIGHTS) -> Column:
    """Whether two names are alike enough for a match score above ``threshold`` if address and phone agree.

    The edit distance is given up as soon as it is too large, so most pairs cost little.
    """
    w_name, *others = weights
    needed = (threshold - sum(others)) / w_name - 1e-5
    if needed <= 0:
        return F.lit(True)
    allowed = F.floor((1 - needed) * F.greatest(F.length(a), F.length(b))).cast("int")
    return F.call_function("levenshtein", a, b, allowed) >= 0


def match_pois(queries: DataFrame, pois: DataFrame, threshold: float = 0.6, k: int = 5,
               weights: tuple[float, float, float] = MATCH_WEIGHTS) -> DataFrame:
    """(unmatched_id, rank, poi_id, score): the best k nearby places scoring above ``threshold``."""
    pairs = neighbour_candidates(queries, pois, ["name", "address", "tel"]).filter(
        names_may_match(F.col("q_name"), F.col("p_name"), threshold, weights))
    scored = pairs.select("unmatched_id", "poi_id",
                          match_score(F.col("q_name"), F.col("p_name"), F.col("q_address"), F.col("p_address"),
                                      F.col("q_tel"), F.col("p_tel"), weights).alias("score")
                          ).filter(F.col("score") > threshold)
    ranked = top_n_per_group(scored, "unmatched_id", [F.col("score").desc(), F.col("poi_id").asc()], k)
    return ranked.select("unmatched_id", "rank", "poi_id", "score")


def match_state(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """(id, match_status, n_matches, best_poi_id, best_score) of every document, matched or not."""
    best = F.when(F.col("rank") == 1, F.struct("poi_id", "score"))
    found = matches.groupBy(F.col("unmatched_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.max(best).alias("best"))
    return documents.select("id").join(found, "id", "left").select(
        "id", F.col("n").isNotNull().cast("int").alias("match_status"), F.coalesce("n", F.lit(0)).alias("n_matches"),
        F.col("best.poi_id").alias("best_poi_id"), F.col("best.score").alias("best_score"))


def duplicate_groups(pois: DataFrame, threshold: float = 0.8,
                     weights: tuple[float, float, float] = MATCH_WEIGHTS) -> DataFrame:
    """(id, group_id, group_size): places grouped with their copies under other ids.

    Two named places in equal or adjacent cells are linked when their match score is
    above ``threshold``; a group is everything connected by links and goes by its
    smallest id. Places alike in cell, name, address and phone are linked to the first
    of them and searched once, so many exact copies don't multiply the pairs. Addresses and
    phones are only compared where the names are alike enough.
    """
    look = F.struct(grid.truncate_code(F.col("geo_num"), grid.MATCH_LEVEL).alias("cell"), "name", "address", "tel")
    placed = (pois.filter((F.length("name") > 0) & F.col("geo_num").isNotNull()).select("id", look.alias("look")))
    first = placed.groupBy("look").agg(F.min("id").alias("first"))
    copies = placed.join(first, "look").select(F.col("id").alias("a"), F.col("first").alias("b"))

    def side(name: str, cell: Column) -> DataFrame:
        return first.select(F.col("first").alias(name), cell.alias("cell"),
                            *[F.col(f"look.{f}").alias(f"{name}_{f}") for f in ("name", "address", "tel")])

    near = (side("a", F.explode(grid.cells_around(F.col("look.cell")))).join(side("b", F.col("look.cell")), "cell")
            .filter((F.col("a") > F.col("b")) & names_may_match(F.col("a_name"), F.col("b_name"), threshold, weights)))
    score = match_score(*[F.col(f"{s}_{f}") for f in ("name", "address", "tel") for s in "ab"], weights)
    links = near.filter(score > threshold).select("a", "b").unionByName(copies)
    grouped = (pois.select("id").join(connected_components(links, "a", "b"), "id", "left")
               .select("id", F.coalesce("component", "id").alias("group_id")))
    sized = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sized, "group_id").select("id", "group_id", "group_size")


def stored_places_in_cells(store: DataFrame, cells: DataFrame, level: int, active_only: bool = True,
                           with_extra: bool = True) -> DataFrame:
    """Rows of the updated place store that lie in the level cells.

    ``active_only`` leaves out soft deletes; without ``with_extra`` the extra fields are null.
    """
    rows = store.filter(F.col("flag") == "0") if active_only else store
    extra = F.col("extra") if with_extra else F.lit(None).cast("map<string,string>")
    return pois_in_cells(rows, cells, level).select(
        "cell", "geo_num", "geo_level", "floor", "typecode", "poi_index", "id", "base", extra.alias("extra"))


def answer_cell_requests(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored places of every request (lang, level, cell), cells of any levels in one go.

    A place lies in one cell of each level, so it is looked up once per level that occurs in the
    requests (31 at most) by its code cut to that level. A dense cell is only joined with
    the requests that name it, and requests that repeat are answered once.
    """
    levels = sorted(row[0] for row in requests.select("level").distinct().collect())
    cells = F.array(*[F.struct(F.lit(level).alias("level"), grid.truncate_code(F.col("geo_num"), level).alias("cell"))
                      for level in levels]).cast("array<struct<level:int,cell:bigint>>")
    placed = store.select("*", F.inline(cells))
    return placed.join(requests.select("lang", "level", "cell").distinct(), ["lang", "level", "cell"])


# ---------------------------------------------------------------------------
# Similar places with exact candidate pruning.
# ---------------------------------------------------------------------------

_LEVELS = list(range(0, 65, 2))


def _type_keys(code: Column) -> dict[str, Column]:
    """Type-code keys at the three agreement lengths; null where the code is too short."""
    n = F.length(code)
    return {
        "t6": F.when(n > 0, code),
        "t4": F.when(n >= 4, F.substring(code, 1, 4)),
        "t2": F.when(n >= 2, F.substring(code, 1, 2)),
    }


def type_score(a: Column, b: Column) -> Column:
    """1, 0.7, 0.3 or 0 as type codes agree in full, on 4 or on 2 characters."""
    ka, kb = _type_keys(a), _type_keys(b)
    full, four, two = TYPE_SCORES
    return (F.when(ka["t6"] == kb["t6"], F.lit(full))
            .when(ka["t4"] == kb["t4"], F.lit(four))
            .when(ka["t2"] == kb["t2"], F.lit(two))
            .otherwise(F.lit(0.0)))


def _prefix(code: str, bits: str) -> Column:
    """The leading ``bits`` bits of a code (columns named by ``code`` and ``bits``)."""
    return F.expr(f"CASE WHEN {bits} = 0 THEN CAST(0 AS BIGINT) ELSE shiftright({code}, 64 - {bits}) END")


def similarity(a: dict[str, Column], b: dict[str, Column],
               weights: tuple[float, float, float] = SIMILAR_WEIGHTS) -> Column:
    """The similar-place score before it is rounded to six decimals."""
    w_type, w_name, w_geo = weights
    geo = grid.common_leading_bits(a["geo"], b["geo"]) / 64.0
    return w_type * type_score(a["code"], b["code"]) + w_name * text_similarity(a["name"], b["name"]) + w_geo * geo


def _characters(names: Sequence[str], columns: dict[tuple[str, int], int]) -> np.ndarray:
    """Names as 0/1 rows over ``columns``: a character's first, second, ... occurrence."""
    held = np.zeros((len(names), len(columns)), "float32")
    for row, name in zip(held, names):
        for character, count in Counter(name).items():
            for n in range(count):
                place = columns.get((character, n))
                if place is not None:
                    row[place] = 1
    return held


def within_reach(asking: pd.DataFrame, others: pd.DataFrame, agreement: float,
                 weights: tuple[float, float, float] = SIMILAR_WEIGHTS) -> pd.DataFrame:
    """The pairs of two blocks whose score may reach the asking place's bound ``s``, given their type agreement.

    An edit distance is at least the longer length less the characters that two names share, so
    most pairs are ruled out without computing one.
    """
    w_type, w_name, w_geo = weights
    found = [(np.empty(0, "int64"), np.empty(0, "int64"))]
    if len(asking) and len(others):
        own, names = asking["name"].tolist(), others["c_name"].tolist()
        shared = set("".join(own)) & set("".join(names))
        most = Counter()
        for name in names:
            for character, count in Counter(name).items():
                if character in shared:
                    most[character] = max(most[character], count)
        columns = {key: i for i, key in enumerate((c, n) for c, count in most.items() for n in range(count))}
        theirs, codes = _characters(names, columns).T, others["c_geo_num"].to_numpy("int64").view("uint64")
        lengths = np.array([len(name) for name in names], "float32")
        asked = asking["geo_num"].to_numpy("int64").view("uint64")
        needed = asking["s"].to_numpy("float64") - w_type * agreement - 1e-5
        for start in range(0, len(asking), 256):  # bounds the matrices
            part = own[start:start + 256]
            text = _characters(part, columns) @ theirs
            text /= np.maximum(np.maximum(lengths, np.array([len(name) for name in part], "float32")[:, None]), 1)
            apart = asked[start:start + 256, None] ^ codes
            apart &= ~(apart >> np.uint64(1))  # without the second bit, so no code is rounded up
            equal_bits = 64 - np.frexp(apart.astype("float64"))[1]
            row, other = np.nonzero(w_name * text + (w_geo / 64) * equal_bits >= needed[start:start + 256, None])
            found.append((row + start, other))
    rows, places = (np.concatenate(side) for side in zip(*found))
    left = {c: asking[c].to_numpy()[rows] for c in ("id", "name", "typecode", "geo_num", "s")}
    right = {c: others[c].to_numpy()[places] for c in ("c_id", "c_name", "c_typecode", "c_geo_num")}
    return pd.DataFrame(left | right)


def similar_pois(pois: DataFrame, k: int = 20, group: str | None = None,
                 weights: tuple[float, float, float] = SIMILAR_WEIGHTS) -> DataFrame:
    """(id, simi_id, score): per place, its k + 1 best places (itself included), minus scores of 1.0.

    With ``group``, places are only compared within equal values of that column.

    Exact pruning: a pair sharing g leading code bits scores at most
    w_geo * g / 64 + w_type * t + w_name, where t is its type agreement. So

    1. each place takes as seeds the smallest grid block (a common code prefix of
       an even number of bits) that holds at least k + 1 places, and the same
       among places of its own type code; the (k+1)-th best seed score s is a
       lower bound of its final (k+1)-th score;
    2. a pair can only reach s when g >= (s - w_name - w_type * t) * 64 / w_geo,
       so for each agreement level t the place is joined with the places of the
       same type key in the block of that many bits (rounded down to a multiple of 4);
    3. a pair of agreement t is looked at in the blocks of that level alone. It is
       dropped where the characters that its names share already keep it below s, and
       after scoring unless it reaches s, so few pairs leave the task that compares them.

    Every step brings places together by (bits, prefix[, type key][, group]); large
    blocks are cut into tiles, and no block is broadcast.
    """
    w_type, w_name, w_geo = weights
    take = k + 1
    base = pois.filter(F.col("name").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
                       & F.col("geo_num").isNotNull())
    if group:
        base = base.filter(F.col(group).isNotNull())
    gcols = [group] if group else []
    fields = ["id", "name", "typecode", "geo_num"]
    places = stored(base.select(*fields, *gcols, *[key.alias(n) for n, key in _type_keys(F.col("typecode")).items()]),
                    "places")
    tasks = max(LEAST_TASKS, places.count() // TASK_PLACES)
    blocks = (places.withColumn("bits", F.explode(F.array(*[F.lit(b) for b in _LEVELS])))
              .withColumn("prefix", _prefix("geo_num", "bits")))
    block_keys = ["bits", "prefix", *gcols]
    order = [F.col("score").desc(), F.col("simi_id").asc()]
    a, b = ({"geo": F.col(f"{side}geo_num"), "code": F.col(f"{side}typecode"), "name": F.col(f"{side}name")}
            for side in ("", "c_"))
    exact = similarity(a, b, weights)
    score = F.round(exact, 6)

    def sides(rows: DataFrame, type_key: list[str]) -> tuple[DataFrame, DataFrame, list[str]]:
        """Rows, the places of their blocks (of ``bits`` bits) with equal type key, and the keys that bring them together.

        Only blocks that rows ask for are shuffled. They are never broadcast: Spark takes the places of all
        levels for no more than the places themselves.
        """
        keys = block_keys + type_key
        asking = rows.withColumn("prefix", _prefix("geo_num", "bits"))
        if type_key:
            asking = asking.dropna(subset=type_key)
        asked = stored(asking.select(*keys).distinct(), "blocks-asked")
        others = blocks.join(asked, keys, "left_semi").select(*keys, *[F.col(c).alias(f"c_{c}") for c in fields])
        tiles = key_tiles(asking, others, keys, BLOCK_PLACES)
        if tiles is not None:
            (asking, others), keys = tiles, [*keys, "_l", "_r"]
        return asking.repartition(tasks, *keys), others.repartition(tasks, *keys), keys

    def seeds(type_key: list[str], least: int) -> DataFrame:
        """The k + 1 best places of the smallest block that holds at least so many."""
        keys = block_keys + type_key
        full = stored(blocks.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= least)
                      .select(*keys), "blocks-full")
        smallest = blocks.join(full, keys).groupBy("id").agg(F.max("bits").alias("bits"))
        asking, others, keys = sides(stored(places.join(smallest, "id"), "places-seeded"), type_key)
        found = asking.join(others.hint("merge"), keys)
        return top_n_per_group(found.select("id", F.col("c_id").alias("simi_id"), score.alias("score")), "id", order, take)

    best = seeds([], take).unionByName(seeds(["t6"], SEED_BLOCKS * take)).select("id", "simi_id", "score").distinct()
    reached = top_n_per_group(best, "id", order, take).filter(F.col("rank") == take).select("id", F.col("score").alias("s"))
    bounded = stored(places.join(reached, "id", "left").withColumn("s", F.coalesce("s", F.lit(-1.0))), "places-bounded")

    schema = "id string, name string, typecode string, geo_num long, s double, c_id string, c_name string, c_typecode string, c_geo_num long"
    parts = []
    for type_key, t in zip((["t6"], ["t4"], ["t2"], []), (*TYPE_SCORES, 0.0)):
        need = F.ceil((F.col("s") - 1e-6 - w_name - w_type * t) * 64 / w_geo)
        bits = (F.floor(F.least(F.greatest(need, F.lit(0)), F.lit(64)) / 4) * 4).cast("int")  # few large blocks
        asking, others, keys = sides(bounded.withColumn("bits", bits), type_key)
        near = asking.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(
            partial(within_reach, agreement=t, weights=weights), schema)
        parts.append(near.filter((type_score(a["code"], b["code"]) == t) & (exact + 1e-6 >= F.col("s")) & (score >= F.col("s")))
                     .select("id", F.col("c_id").alias("simi_id"), score.alias("score")))
    top = top_n_per_group(reduce(DataFrame.unionByName, parts), "id", order, take)
    return top.filter(F.col("score") != 1.0).select("id", "simi_id", "score")
