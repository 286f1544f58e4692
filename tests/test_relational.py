"""The tiled join against the plain one, and how it splits hot keys."""

from pyspark.sql import functions as F

from quarry.operators.places import neighbour_candidates
from quarry.operators import places
from quarry.operators.relational import key_tiles, tiled_join


def test_hot_keys_are_split_on_both_sides(spark):
    left = spark.range(300).selectExpr("IF(id < 200, 'hot', CAST(id AS string)) AS k", "id AS a")
    right = spark.range(300).selectExpr("IF(id < 150, 'hot', IF(id < 160, NULL, CAST(id AS string))) AS k", "id AS b")
    joined = sorted(map(tuple, tiled_join(left, right, ["k"], 20).collect()))
    assert joined == sorted(map(tuple, left.join(right, "k").collect()))
    for side in key_tiles(left, right, ["k"], 20):
        assert side.groupBy("k", "_l", "_r").count().agg(F.max("count")).first()[0] < 50
    assert key_tiles(left, right, ["k"], 200) is None


def test_a_dense_cell_is_split(spark, monkeypatch):
    """A cell with most of all places gives the same pairs whether it is split or not."""
    rows = [(f"p{i}", "n", 39.9 + (i % 10 == 0) * i / 50, 116.4) for i in range(120)]
    points = places.index_pois(spark.createDataFrame(
        [(*r, 0) for r in rows], "id string, name string, lat double, lng double, geo_num long")).select("id", "cell")
    located = spark.createDataFrame(rows, "id string, name string, lat double, lng double").join(
        points.withColumnRenamed("cell", "geo_num"), "id")
    whole = sorted(map(tuple, neighbour_candidates(located, located).collect()))
    monkeypatch.setattr(places, "TILE_PLACES", 15)
    assert sorted(map(tuple, neighbour_candidates(located, located).collect())) == whole and len(whole) > 10_000
