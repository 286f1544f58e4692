"""Catalog, rating, tag and like ingestion, and the relational reports built on them.

The ingest jobs validate the raw tables, store the accepted rows as tables,
quarantine the rejected ones with a reason, and record their counts in the
``ingest_report`` table. The reports recompute from the raw tables, so each job
stands alone and Catalyst plans it end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ingest as ops
from quarry.operators.relational import (approx_distinct_count_by_key, collect_by_key, count_by_key,
                                         global_positions, table_totals, top_n_per_group)
from quarry.session import Workspace
from quarry.sources.tables import read_table, replace_table, write_new_parquet


def _record_counts(ws: Workspace, name: str, raw: DataFrame, accepted: DataFrame, rejected: DataFrame) -> None:
    """Store (table, input, accepted, rejected, repeated) counts of one ingest run."""
    n_in, n_ok, n_bad = raw.count(), accepted.count(), rejected.count()
    row = [(name, n_in, n_ok, n_bad, n_in - n_bad - n_ok)]
    report = ws.spark.createDataFrame(
        row, "table string, input_rows long, accepted_rows long, rejected_rows long, repeated_rows long")
    replace_table(ws, report, f"ingest_report_{name}")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_movies(read_table(spark, data_dir, "movies"))[0]


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_ratings(read_table(spark, data_dir, "ratings"))[0]


def tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_tag_lines(read_table(spark, data_dir, "tag_lines"))[0]


def likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_likes(read_table(spark, data_dir, "likes"))[0]


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movies table, one row per film; rejected and repeated rows are counted."""
    ws = Workspace.for_inputs(spark, data_dir)
    raw = read_table(spark, data_dir, "movies")
    accepted, rejected = ops.clean_movies(raw)
    stored = replace_table(ws, accepted, "movies")
    bad = replace_table(ws, rejected, "movies_rejected")
    _record_counts(ws, "movies", raw, stored, bad)
    return stored


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings table of distinct valid rows; rejected rows quarantined with a reason."""
    ws = Workspace.for_inputs(spark, data_dir)
    raw = read_table(spark, data_dir, "ratings")
    accepted, rejected = ops.clean_ratings(raw)
    stored = replace_table(ws, accepted, "ratings")
    bad = replace_table(ws, rejected, "ratings_rejected")
    _record_counts(ws, "ratings", raw, stored, bad)
    return stored


def ingest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tags parsed from the raw tag lines; rejected line numbers quarantined."""
    ws = Workspace.for_inputs(spark, data_dir)
    raw = read_table(spark, data_dir, "tag_lines")
    accepted, rejected = ops.parse_tag_lines(raw)
    stored = replace_table(ws, accepted, "tags")
    bad = replace_table(ws, rejected, "tags_rejected")
    _record_counts(ws, "tags", raw, stored, bad)
    return stored


def ingest_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed likes table of distinct rows with a 0/1 value; the rest counted as rejected."""
    ws = Workspace.for_inputs(spark, data_dir)
    raw = read_table(spark, data_dir, "likes")
    accepted, rejected = ops.clean_likes(raw)
    stored = replace_table(ws, accepted, "likes")
    bad = replace_table(ws, rejected, "likes_rejected")
    _record_counts(ws, "likes", raw, stored, bad)
    return stored


def project_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored movies' id and title to a new Parquet folder (an existing one is an error)."""
    ws = Workspace.for_inputs(spark, data_dir)
    stored = ingest_movies(spark, data_dir)
    path = ws.fresh_path("exports", "movie_titles")
    write_new_parquet(stored.select("movie_id", "title"), path)
    return spark.read.parquet(path)


def rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: number of valid ratings and the sum of their values."""
    return table_totals(ratings(spark, data_dir), "rating", "n_ratings", "rating_sum")


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per movie (partial counts absorb the one very popular movie)."""
    return count_by_key(ratings(spark, data_dir), "movie_id", "n_ratings")


def first_rating_users(spark: SparkSession, data_dir: str, n: int = 21) -> DataFrame:
    """The n smallest distinct user ids among valid ratings, ranked from 1."""
    users = ratings(spark, data_dir).select("user_id").distinct()
    first = users.orderBy("user_id").limit(n)
    return top_n_per_group(first.withColumn("_all", F.lit(0)), "_all", F.col("user_id").asc(), n).select(
        "rank", "user_id")


def tag_lists_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag of each movie, repeats included, as one list sorted by code point."""
    return collect_by_key(tags(spark, data_dir), "movie_id", "tag", "tags")


def average_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid rating per movie, rounded half up to one decimal, with the row count."""
    return ops.average_rating(ratings(spark, data_dir))


def movie_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year and genre list of every movie."""
    return ops.movie_attributes(movies(spark, data_dir))


def rated_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with their mean rating, positioned by mean rating then id."""
    joined = movies(spark, data_dir).join(ops.average_rating(ratings(spark, data_dir)), "movie_id")
    placed = global_positions(joined.select("movie_id", "title", "avg_rating"),
                              [F.col("avg_rating").asc(), F.col("movie_id").asc()])
    return placed.select("position", "movie_id", "title", "avg_rating")


def top_movies_per_genre(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most-rated movies of each genre."""
    genre_rows = movie_attributes(spark, data_dir).select("movie_id", F.explode("genres").alias("genre"))
    counted = genre_rows.join(ratings_per_movie(spark, data_dir), "movie_id")
    ranked = top_n_per_group(counted, "genre", [F.col("n_ratings").desc(), F.col("movie_id").asc()], n)
    return ranked.select("genre", "rank", "movie_id", "n_ratings")


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched estimate of distinct raters per movie (under 1% standard error)."""
    return approx_distinct_count_by_key(ratings(spark, data_dir), "movie_id", "user_id", "raters_est")


# DuckDB statements stating the same results over the raw tables as views.
MOVIES_SQL = """
WITH t AS (SELECT movie_id, trim(title) AS title, genres FROM movies),
movies_clean AS (
  SELECT movie_id, min({'title': title, 'genres': genres}).title AS title,
         min({'title': title, 'genres': genres}).genres AS genres
  FROM t WHERE title IS NOT NULL AND length(title) > 0 GROUP BY movie_id)"""

RATINGS_SQL = """
WITH ratings_clean AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND ts IS NOT NULL)"""

TAGS_SQL = """
WITH s AS (SELECT line_no, line, string_split(line, ',') AS f FROM tag_lines),
p AS (SELECT line_no, line, len(f) AS n, trim(f[1]) AS u, trim(f[2]) AS m, trim(f[len(f)]) AS t,
             trim(replace(array_to_string(f[3:len(f) - 1], ''), '"', '')) AS tag FROM s),
tags_clean AS (
  SELECT line_no, CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id, tag, CAST(t AS BIGINT) AS ts
  FROM p
  WHERE NOT ends_with(line, ',') AND n >= 4
    AND regexp_full_match(u, '-?[0-9]{1,19}') AND TRY_CAST(u AS BIGINT) IS NOT NULL
    AND regexp_full_match(m, '-?[0-9]{1,19}') AND TRY_CAST(m AS BIGINT) IS NOT NULL
    AND regexp_full_match(t, '-?[0-9]{1,19}') AND TRY_CAST(t AS BIGINT) IS NOT NULL
    AND length(tag) > 0)"""

INGEST_MOVIES_SQL = MOVIES_SQL + "\nSELECT movie_id, title, genres FROM movies_clean"
PROJECT_MOVIE_TITLES_SQL = MOVIES_SQL + "\nSELECT movie_id, title FROM movies_clean"
INGEST_RATINGS_SQL = RATINGS_SQL + "\nSELECT user_id, movie_id, rating, ts FROM ratings_clean"
INGEST_TAGS_SQL = TAGS_SQL + "\nSELECT line_no, user_id, movie_id, tag, ts FROM tags_clean"
INGEST_LIKES_SQL = """
SELECT DISTINCT user_id, article_id, liked FROM likes WHERE liked IN (0.0, 1.0)"""
RATING_TOTALS_SQL = RATINGS_SQL + """
SELECT count(*) AS n_ratings, sum(rating) AS rating_sum FROM ratings_clean"""
RATINGS_PER_MOVIE_SQL = RATINGS_SQL + """
SELECT movie_id, count(*) AS n_ratings FROM ratings_clean GROUP BY movie_id"""
FIRST_RATING_USERS_SQL = RATINGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS rank, user_id
FROM (SELECT DISTINCT user_id FROM ratings_clean) ORDER BY user_id LIMIT 21"""
TAG_LISTS_PER_MOVIE_SQL = TAGS_SQL + """
SELECT movie_id, list_sort(list(tag)) AS tags FROM tags_clean GROUP BY movie_id"""
AVERAGE_RATING_SQL = RATINGS_SQL + """,
avg_rating AS (
  SELECT movie_id,
         CAST((10 * sum(CAST(rating * 2 AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_rating,
         count(*) AS n_ratings
  FROM ratings_clean GROUP BY movie_id)"""
AVERAGE_RATING_PER_MOVIE_SQL = AVERAGE_RATING_SQL + "\nSELECT movie_id, avg_rating, n_ratings FROM avg_rating"
ATTRIBUTES_SQL = """,
attrs AS (
  SELECT movie_id,
         CASE WHEN TRY_CAST(regexp_extract(title, '^.* \\(([0-9]{4})\\)', 1) AS INTEGER) >= 1000
              THEN CAST(regexp_extract(title, '^.* \\(([0-9]{4})\\)', 1) AS INTEGER) ELSE 1994 END AS year,
         CASE WHEN genres IS NULL THEN CAST([] AS VARCHAR[]) ELSE string_split(genres, '|')[1:10] END AS genres
  FROM movies_clean)"""
MOVIE_ATTRIBUTES_SQL = MOVIES_SQL + ATTRIBUTES_SQL + "\nSELECT movie_id, year, genres FROM attrs"
RATED_MOVIE_TITLES_SQL = MOVIES_SQL + "," + AVERAGE_RATING_SQL.replace("WITH ", "", 1) + """
SELECT row_number() OVER (ORDER BY a.avg_rating, a.movie_id) AS position, a.movie_id, m.title, a.avg_rating
FROM avg_rating a JOIN movies_clean m USING (movie_id)"""
TOP_MOVIES_PER_GENRE_SQL = MOVIES_SQL + ATTRIBUTES_SQL + "," + RATINGS_SQL.replace("WITH ", "", 1) + """,
counts AS (SELECT movie_id, count(*) AS n_ratings FROM ratings_clean GROUP BY movie_id),
g AS (SELECT movie_id, unnest(genres) AS genre FROM attrs),
r AS (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
             movie_id, n_ratings FROM g JOIN counts USING (movie_id))
SELECT genre, rank, movie_id, n_ratings FROM r WHERE rank <= 3"""
