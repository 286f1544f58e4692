"""Exact duplicates: rows whose texts are equal once white space is normalised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 content_hash=_content_hash) -> DataFrame:
    """One row per input row: its id, keep_id, group_size, kept and text_sha256.

    Texts are grouped by a 128-bit hash together with their bytes, so two texts that
    share a hash stay apart; copies are combined before the shuffle, whatever the size of
    a group. Rows find their group again by both digests, without their text.

    A null text counts as empty. The smallest id of a group stays; ids that are null are
    larger than any other, and a group of them alone keeps its rows. Rows that repeat one
    id and text have the same result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    groups = (rows.groupBy(content_hash(F.col("text")).alias("hash"), "text")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    keyed = rows.select("id", content_hash(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    return keyed.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input columns of one row per distinct normalised text: the one with the smallest id.

    Of rows that also share the id, and of rows that all lack one, any single row stays.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = normalised(F.col("row")[text_col])
    order = F.struct(F.col("row")[id_col].isNull(), F.col("row")[id_col])
    kept = rows.groupBy(_content_hash(text).alias("hash"), text.alias("text")).agg(F.min_by("row", order).alias("row"))
    return kept.select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))


# The same result for DuckDB, over the table `documents`.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM t WINDOW w AS (PARTITION BY norm)
"""
