"""Fixed-offset extraction from raw text lines, for exports whose layout is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import count_by_key


def extract_after_marker(lines: DataFrame, marker: str, offset: int, stop: str,
                         col: str = "line", name: str = "value") -> DataFrame:
    """Text from ``offset`` characters past the first ``marker`` up to the next ``stop``.

    Lines without the marker, or without ``stop`` after the offset, are dropped.
    """
    found = lines.select(col, F.instr(F.col(col), marker).alias("_m"))
    located = found.filter(F.col("_m") > 0).withColumn("_s", F.col("_m") + offset)
    ended = located.withColumn("_e", F.expr(f"locate({_sql_literal(stop)}, `{col}`, _s)"))
    return ended.filter(F.col("_e") > 0).select(F.expr(f"substring(`{col}`, _s, _e - _s)").alias(name))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def count_marker_values(lines: DataFrame, marker: str, offset: int, stop: str, col: str = "line") -> DataFrame:
    """(value, n): how often each value cut out by ``extract_after_marker`` occurs."""
    return count_by_key(extract_after_marker(lines, marker, offset, stop, col, "value"), "value", "n")
