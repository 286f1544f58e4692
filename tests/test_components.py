"""Connected components against a plain union-find over random small graphs."""

import random

import pytest

from quarry.operators.components import connected_components


def brute_force(links):
    root = {}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is None or b is None or a == b:
            continue
        for x in (a, b):
            root.setdefault(x, x)
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {(x, find(x)) for x in root}


@pytest.mark.parametrize("seed,nodes,count", [(1, 60, 40), (2, 30, 60)])
def test_random_links(spark, seed, nodes, count):
    rng = random.Random(seed)
    links = [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(count)] + [(None, 3), (4, None), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(links)


def test_long_path_and_no_links(spark):
    path = [(i, i + 1) for i in range(40)]
    got = connected_components(spark.createDataFrame(path, "x long, y long"), "x", "y").collect()
    assert set(map(tuple, got)) == {(i, 0) for i in range(41)}
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0
