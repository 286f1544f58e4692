"""Validation of the raw catalog, rating, tag and like files into typed tables.

Each validator returns the accepted rows and the rejected rows with a reason,
so a job can store both and report counts without a second pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import is_integer_text, split_literal, trimmed

# The ten half-star values a valid rating may take.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
# The two values of an article like.
LIKE_VALUES = [0.0, 1.0]


def clean_movies(movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(movies, rejected): one row per movie_id with a trimmed, non-empty title.

    A movie_id seen with different rows keeps the row with the smallest title.
    """
    titled = movies.select("movie_id", trimmed("title").alias("title"), "genres")
    ok = F.col("title").isNotNull() & (F.length("title") > 0)
    accepted = (titled.filter(ok)
                .groupBy("movie_id")
                .agg(F.min(F.struct("title", "genres")).alias("m"))
                .select("movie_id", "m.title", "m.genres"))
    rejected = titled.filter(~ok).withColumn("reason", F.lit("title"))
    return accepted, rejected


def clean_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ratings, rejected): distinct rows with a half-star rating and a timestamp."""
    reason = (F.when(F.col("rating").isNull() | ~F.col("rating").isin(HALF_STARS), F.lit("rating"))
              .when(F.col("ts").isNull(), F.lit("ts")))
    tagged = ratings.select("user_id", "movie_id", "rating", "ts", reason.alias("reason"))
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason").distinct()
    rejected = tagged.filter(F.col("reason").isNotNull())
    return accepted, rejected


def parse_tag_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tags, rejected): ``userId,movieId,tag,timestamp`` lines as typed rows.

    The tag is every field between the second and the last joined with no
    separator, double quotes removed and trimmed, so a quoted tag holding commas
    survives a plain comma split. Lines ending in a comma, with fewer than four
    fields, with a non-integer id or time (such as the header) or an empty tag
    are rejected.
    """
    f = split_literal("line", ",")
    n = F.size(f)
    first, second, last = trimmed(F.get(f, 0)), trimmed(F.get(f, 1)), trimmed(F.element_at(f, -1))
    middle = F.slice(f, 3, F.greatest(n - 3, F.lit(0)))
    tag = trimmed(F.regexp_replace(F.array_join(middle, ""), '"', ""))
    parsed = lines.select("line_no", "line", n.alias("n"), first.alias("u"), second.alias("m"),
                          last.alias("t"), tag.alias("tag"))
    reason = (F.when(F.col("line").endswith(","), F.lit("trailing comma"))
              .when(F.col("n") < 4, F.lit("fields"))
              .when(~(is_integer_text(F.col("u")) & is_integer_text(F.col("m")) & is_integer_text(F.col("t"))),
                    F.lit("integer"))
              .when(F.length("tag") == 0, F.lit("empty tag")))
    parsed = parsed.withColumn("reason", reason)
    accepted = parsed.filter(F.col("reason").isNull()).select(
        "line_no", F.col("u").cast("long").alias("user_id"), F.col("m").cast("long").alias("movie_id"),
        "tag", F.col("t").cast("long").alias("ts"))
    rejected = parsed.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return accepted, rejected


def clean_likes(likes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(likes, rejected): distinct rows whose ``liked`` is exactly 0.0 or 1.0."""
    ok = F.col("liked").isNotNull() & F.col("liked").isin(LIKE_VALUES)
    rows = likes.select("user_id", "article_id", "liked")
    return rows.filter(ok).distinct(), rows.filter(~ok | F.col("liked").isNull()).withColumn("reason", F.lit("liked"))


def movie_attributes(movies: DataFrame, default_year: int = 1994, max_genres: int = 10) -> DataFrame:
    """(movie_id, year, genres): release year from the title and the genre list.

    The year is inside the last `` (dddd)`` of the title, or ``default_year`` when
    there is none or it is below 1000; genres are the first ``max_genres``
    pipe-separated entries (an empty list for null).
    """
    year_text = F.regexp_extract("title", r"(?s)^.* \(([0-9]{4})\)", 1)
    year = year_text.try_cast("int")
    year = F.when(year.isNull() | (year < 1000), F.lit(default_year)).otherwise(year)
    genres = F.when(F.col("genres").isNull(), F.array().cast("array<string>")).otherwise(
        F.slice(split_literal("genres", "|"), 1, max_genres))
    return movies.select("movie_id", year.alias("year"), genres.alias("genres"))


def average_rating(ratings: DataFrame) -> DataFrame:
    """(movie_id, avg_rating, n_ratings): mean rating rounded half up to one decimal.

    Ratings are half stars, so twice their sum is an exact integer and the rounding
    is done in integer arithmetic: round(mean, 1) = floor((10 * 2sum + n) / 2n) / 10.
    """
    agg = ratings.groupBy("movie_id").agg(
        F.sum((F.col("rating") * 2).cast("long")).alias("twice_sum"), F.count(F.lit(1)).alias("n_ratings"))
    tenths = F.floor((F.col("twice_sum") * 10 + F.col("n_ratings")) / (F.col("n_ratings") * 2))
    return agg.select("movie_id", (tenths / 10.0).alias("avg_rating"), "n_ratings")
