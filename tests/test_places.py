import random
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators import places as ops
from quarry.plans import places as plans
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name,sql", [
    ("flatten_poi_docs", plans.FLATTEN_POI_DOCS_SQL),
    ("name_lengths", plans.NAME_LENGTHS_SQL),
    ("backfill_match_state", plans.BACKFILL_MATCH_STATE_SQL),
    ("patch_match_state", plans.PATCH_MATCH_STATE_SQL),
])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), sql, sf001)


def test_stored_codes_mostly_agree_with_encoder(spark, sf001):
    rows = plans.index_catalog_pois(spark, sf001)
    agree = rows.filter(F.col("cell") == F.col("stored_cell")).count()
    assert agree >= 0.9 * rows.count()


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _brute_similar(df, k, group=None, every=1):
    """Every ``every``-th place scored against all places in plain Python."""
    places = [r for r in df.collect() if None not in (r.name, r.lat, r.lng, r.geo_num) and (not group or r[group] is not None)]
    text = lru_cache(None)(lambda a, b: 1 - _edit_distance(a, b) / max(len(a), len(b)) if a or b else 0.0)

    def type_score(a, b):
        if a and a == b:
            return 1.0
        agreed = [t for n, t in ((4, 0.7), (2, 0.3)) if a and b and min(len(a), len(b)) >= n and a[:n] == b[:n]]
        return agreed[0] if agreed else 0.0

    found = set()
    for a in places[::every]:
        scored = []
        for b in places:
            if group and a[group] != b[group]:
                continue
            bits = 64 - ((a.geo_num ^ b.geo_num) & (2 ** 64 - 1)).bit_length()
            names = text(*sorted((a.name, b.name)))
            score = 0.2 * type_score(a.typecode, b.typecode) + 0.2 * names + 0.6 * bits / 64
            scored.append((-round(score, 6), b.id))
        found |= {(a.id, other, -score) for score, other in sorted(scored)[:k + 1] if score != -1.0}
    return {a.id for a in places[::every]}, found


def _assert_similar(found, brute):
    """The same pairs, with scores equal but for the last digit."""
    asked, pairs = brute
    got = {(r.id, r.simi_id): r.score for r in found.collect() if r.id in asked}
    want = {(a, b): score for a, b, score in pairs}
    assert got.keys() == want.keys()
    assert all(abs(got[pair] - want[pair]) < 2e-6 for pair in want)


@pytest.mark.parametrize("group", [None, "typecode_major"])
def test_similar_pois_equal_brute_force(spark, sf0001, group):
    cat = plans.catalog(spark, sf0001)
    mine = ops.similar_pois(cat, 20, group=group)
    brute = _brute_similar(cat, 20, group)
    _assert_similar(mine, brute)


def test_similar_pois_equal_brute_force_on_odd_rows(spark, odd):
    cat = plans.catalog(spark, odd)
    mine = ops.similar_pois(cat, 5)
    brute = _brute_similar(cat, 5, every=50)
    _assert_similar(mine, brute)


def test_blocks_of_similar_places_are_not_broadcast(spark):
    # Places made up for this test.
    rows = [(f"p{i:03}", f"name {i % 7}", "0501", "05", i << 40, 1.0, 2.0) for i in range(100)]
    pois = spark.createDataFrame(rows, "id string, name string, typecode string, typecode_major string, geo_num long, lat double, lng double")
    plan = ops.similar_pois(pois, 3)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert all("LeftSemi" in line for line in joins), joins  # only the names of blocks are sent to every task


def test_match_text_similarity_example(spark):
    df = spark.createDataFrame([("北京市东城区景山前街4号故宫故", "上海市浦东新区故宫")], "a string, b string")
    from quarry.functions.text import text_similarity
    got = df.select(text_similarity(F.col("a"), F.col("b"))).first()[0]
    assert abs(got - 4 / 15) < 1e-12


def test_update_validation_matches_sql(spark, odd):
    assert_same_rows(plans.validate_poi_updates(spark, odd), plans.VALIDATE_POI_UPDATES_SQL, odd)


def _similarity(a, b):
    """1 - edit distance / longer length, by the plain table of edit distances."""
    if a is None or b is None or not (a or b):
        return 0.0
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return 1 - row[-1] / max(len(a), len(b))


def _axis_positions(code):
    """Latitude and longitude cell numbers of a stored code, read bit by bit."""
    bits = format(code & 0xFFFFFFFFFFFFFFFF, "064b")
    found = []
    for axis in (bits[0::2], bits[1::2]):
        k = (int(axis[1:9], 2) * 60 + int(axis[9:15], 2)) * 8 + int(axis[15:18], 2)
        found.append(-1 - k if axis[0] == "1" else k)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_duplicate_groups_equal_all_pairs(spark, data_root, folder):
    pois = plans.catalog(spark, f"{data_root}/{folder}").collect()
    group = {p.id: p.id for p in pois}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    named = [(p, _axis_positions(p.geo_num)) for p in pois if p.name is not None and p.geo_num is not None]
    for i, (a, at) in enumerate(named):
        for b, bt in named[:i]:
            if abs(at[0] - bt[0]) <= 1 and abs(at[1] - bt[1]) <= 1 and round(
                    0.9 * _similarity(a.name, b.name) + 0.05 * _similarity(a.address, b.address)
                    + 0.05 * _similarity(a.tel, b.tel), 6) > 0.8:
                low, high = sorted([root(a.id), root(b.id)])
                group[high] = low
    got = {r.id: (r.group_id, r.group_size) for r in plans.merge_duplicate_pois(spark, f"{data_root}/{folder}").collect()}
    roots = [root(i) for i in group]
    assert got == {i: (root(i), roots.count(root(i))) for i in group}
    assert any(size > 1 for _, size in got.values())


def test_refreshed_matches_fill_the_table_once(spark, sf0001):
    for _ in range(2):
        state = {r.id: r for r in plans.refresh_poi_matches(spark, sf0001).collect()}
    matches = plans.match_pois(spark, sf0001).collect()
    assert len(state) == spark.read.parquet(f"{sf0001}/unmatched_docs.parquet").count()
    assert sum(r.n_matches for r in state.values()) == len(matches)
    for m in matches:
        assert state[m.unmatched_id].match_status == 1
        if m.rank == 1:
            assert (state[m.unmatched_id].best_poi_id, state[m.unmatched_id].best_score) == (m.poi_id, m.score)
    assert all(r.best_poi_id is None for r in state.values() if r.match_status == 0)


def test_matches_equal_all_pairs(spark, sf0001):
    pois = [(p, _axis_positions(p.geo_num)) for p in plans.catalog(spark, sf0001).collect()
            if None not in (p.name, p.lat, p.lng, p.geo_num)]
    want = set()
    for u in plans.unmatched(spark, sf0001).collect():
        at = _axis_positions(u.geo_num)
        scored = [(-round(0.9 * _similarity(u.name, p.name) + 0.05 * _similarity(u.address, p.address)
                          + 0.05 * _similarity(u.tel, p.tel), 6), p.id) for p, pt in pois
                  if abs(at[0] - pt[0]) <= 1 and abs(at[1] - pt[1]) <= 1]
        want |= {(u.id, rank, poi, -score) for rank, (score, poi) in enumerate(sorted(scored)[:5], 1) if score < -0.6}
    assert want and {tuple(r) for r in plans.match_pois(spark, sf0001).collect()} == want


def test_stored_places_by_cell_leave_out_soft_deletes(spark, sf0001):
    found = plans.lookup_stored_pois(spark, sf0001)
    everything = plans.lookup_stored_pois(spark, sf0001, active_only=False, with_extra=False)
    cells = {u.geo_num >> 32 << 32 for u in plans.unmatched(spark, sf0001).collect() if u.geo_num != -1}
    store = plans.upsert_pois(spark, sf0001).collect()
    key = ["geo_num", "geo_level", "floor", "typecode", "poi_index"]
    inside = {tuple(r[k] for k in key): r for r in store if r.geo_num >> 32 << 32 in cells}
    got = {tuple(r[k] for k in key): r for r in found.collect()}
    assert got.keys() == {k for k, r in inside.items() if r.flag == "0"}
    assert all((r.id, r.base, r.extra) == (inside[k].id, inside[k].base, inside[k].extra) for k, r in got.items())
    rows = everything.collect()
    assert len(rows) == len(inside) and all(r.extra is None for r in rows)


def test_unlike_names_are_ruled_out_before_addresses(spark):
    """Only pairs whose names allow a score above the threshold are scored, and none of these is lost."""
    rng = random.Random(5)
    names = ["".join(rng.choice("ab茶楼") for _ in range(rng.randint(0, 9))) for _ in range(60)]
    left = spark.createDataFrame([(n,) for n in names] + [(None,)], "a string")
    pairs = left.crossJoin(left.withColumnRenamed("a", "b"))
    for threshold in (0.05, 0.6, 0.8):
        may = F.coalesce(ops.names_may_match(F.col("a"), F.col("b"), threshold), F.lit(False))
        score = ops.match_score(F.col("a"), F.col("b"), F.lit("x"), F.lit("x"), F.lit("1"), F.lit("1"))
        assert pairs.where((score > threshold) & ~may).isEmpty()
        assert threshold < 0.1 or pairs.where(may & (score < threshold - 0.001) & (F.length("a") > 0)).isEmpty()


def test_copies_are_found_through_their_names_first(spark):
    """The pairs of duplicate groups are ruled out by a bounded edit distance of their names."""
    places = spark.createDataFrame([("1", 0, "north tea house", "a", "1"), ("2", 0, "north tea houses", "a", "1"),
                                    ("3", 0, "south coffee bar", "a", "1")], "id string, geo_num long, name string, address string, tel string")
    groups = ops.duplicate_groups(places)
    assert {tuple(r) for r in groups.collect()} == {("1", "1", 2), ("2", "1", 2), ("3", "3", 1)}
