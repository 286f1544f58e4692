import pytest
from pyspark.sql import Row

from quarry.operators import ingest as ops
from quarry.plans import catalog as plans
from tests.helpers import assert_same_rows

CASES = [
    ("ingest_movies", plans.INGEST_MOVIES_SQL),
    ("ingest_ratings", plans.INGEST_RATINGS_SQL),
    ("ingest_tags", plans.INGEST_TAGS_SQL),
    ("ingest_likes", plans.INGEST_LIKES_SQL),
    ("project_movie_titles", plans.PROJECT_MOVIE_TITLES_SQL),
    ("rating_totals", plans.RATING_TOTALS_SQL),
    ("ratings_per_movie", plans.RATINGS_PER_MOVIE_SQL),
    ("first_rating_users", plans.FIRST_RATING_USERS_SQL),
    ("tag_lists_per_movie", plans.TAG_LISTS_PER_MOVIE_SQL),
    ("average_rating_per_movie", plans.AVERAGE_RATING_PER_MOVIE_SQL),
    ("movie_attributes", plans.MOVIE_ATTRIBUTES_SQL),
    ("rated_movie_titles", plans.RATED_MOVIE_TITLES_SQL),
    ("top_movies_per_genre", plans.TOP_MOVIES_PER_GENRE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(plans, name)(spark, odd), sql, odd)


def test_tag_line_repairs(spark):
    lines = ["userId,movieId,tag,timestamp", '1,2,"dark, funny",9', "1,2,tag,", "1,2,9", "x,2,a,9",
             '3,4, "q" ,7', "5,6,,8", ""]
    df = spark.createDataFrame([Row(line_no=i, line=l) for i, l in enumerate(lines)])
    ok, bad = ops.parse_tag_lines(df)
    assert [(r.line_no, r.tag) for r in ok.orderBy("line_no").collect()] == [(1, "dark funny"), (5, "q")]
    assert bad.count() == 6


def test_year_rules(spark):
    rows = [(1, "GoldenEye (1995)", "A|B"), (2, "Lost 1984 (2003)", None), (3, "No year", "x"),
            (4, "Old (0999)", "a|b|c|d|e|f|g|h|i|j|k|l"), (5, "Two (1990) (2001) cut", "")]
    df = spark.createDataFrame(rows, "movie_id long, title string, genres string")
    got = {r.movie_id: (r.year, list(r.genres)) for r in ops.movie_attributes(df).collect()}
    assert got[1] == (1995, ["A", "B"]) and got[2] == (2003, []) and got[3][0] == 1994
    assert got[4] == (1994, list("abcdefghij")) and got[5][0] == 2001


def test_average_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 1, 4.5, 1), (2, 1, 4.5, 1), (3, 1, 4.0, 1), (4, 1, 4.5, 1),
                                (1, 2, 0.5, 1), (2, 2, 1.0, 1)], "user_id long, movie_id long, rating double, ts long")
    got = {r.movie_id: r.avg_rating for r in ops.average_rating(df).collect()}
    assert got == {1: 4.4, 2: 0.8}


def test_readers_round_trip(spark, tmp_path):
    from quarry.sources import tables
    path = str(tmp_path / "ratings.csv")
    # Made-up rating lines for the test, one of them malformed.
    with open(path, "w") as fh:
        fh.write('1,2,3.5,10\n1,"x",4.0,11\n2,3,4.5,12\n')
    got = tables.read_delimited(spark, path, "user_id long, movie_id long, rating double, ts long")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, 3.5, 10), (2, 3, 4.5, 12)]
    out = str(tmp_path / "json")
    tables.write_json_lines(got, out)
    back = tables.read_json(spark, out, "user_id long, movie_id long, rating double, ts long")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in got.collect())


def test_event_times_of_all_layouts(spark):
    from quarry.functions.dates import event_time_text
    cases = {"2017-01-02 03:04:05": "2017-01-02 03:04:05", "2017-01-02 03:04:05.999": "2017-01-02 03:04:05",
             "20170102": "2017-01-02 00:00:00", "2017010203": "2017-01-02 03:00:00", "201701020304": None,
             "2017-02-29": None, "2017-01-02 24:00:00": None, " 2017-01-02": None, "2017-01-02\n": None,
             "0000-01-01": None, "": None, "\u0662\u0660170102": None}
    df = spark.createDataFrame(list(cases), "string")
    assert {r[0]: r[1] for r in df.select("value", event_time_text(df["value"])).collect()} == cases
