"""Running usage totals that daily batches of reports add to, and what each batch changes.

Totals hold one row per key with the last batch that its month has seen. Batches come in day order, so
a month takes only batches after that day, and a batch that is applied again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import USAGE_ZONE, local_time_from_millis
from quarry.operators.usage import parse_usage_messages

DAY_APP_KEY = ("user_id", "day", "package")
DAY_HOUR_KEY = ("user_id", "day", "hour_of_day")


def batch_increments(messages: DataFrame) -> DataFrame:
    """(batch_day, month, user_id, day, hour_of_day, package, active_ms): what each UTC day's messages add."""
    dated = messages.withColumn("batch_day", F.to_date("msg_time"))
    records = parse_usage_messages(dated, ["batch_day"])[0]
    entries = records.select("batch_day", "user_id", "begintime", F.inline("data")).where("activetime is not null")
    local = local_time_from_millis(F.col("begintime"), USAGE_ZONE)
    keys = {"month": "yyyyMM", "day": "yyyyMMdd", "hour_of_day": "HH"}
    rows = entries.select("batch_day", "user_id", *[F.date_format(local, f).alias(c) for c, f in keys.items()],
                          F.col("packagename").alias("package"), "activetime")
    return (rows.groupBy("batch_day", "month", "user_id", "day", "hour_of_day", "package")
            .agg(F.sum("activetime").alias("active_ms")))


def unseen(totals: DataFrame, increments: DataFrame) -> DataFrame:
    """The increments of batches that their month has not seen yet."""
    seen = totals.groupBy("month").agg(F.max("through").alias("seen"))
    return increments.join(seen, "month", "left").where("seen is null or batch_day > seen").drop("seen")


def added(totals: DataFrame, increments: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The totals with the increments added."""
    columns = ["month", *key]
    rows = totals.select(*columns, "active_ms", "through").union(
        increments.select(*columns, "active_ms", F.col("batch_day").alias("through")))
    summed = rows.groupBy(*columns).agg(F.sum("active_ms").alias("active_ms"), F.max("through").alias("through"))
    last = increments.groupBy("month").agg(F.max("batch_day").alias("last"))
    return summed.join(last, "month", "left").withColumn("through", F.greatest("through", "last")).drop("last")


def batch_report(totals: DataFrame, increments: DataFrame, key: tuple[str, ...] = DAY_APP_KEY) -> DataFrame:
    """(batch_day, month, n_new, n_updated, added_ms, total_ms): each batch as if it was applied by itself.

    ``totals`` is what was stored before the first of the batches. Many days are reported in one pass: a
    total is new in the first batch that holds its key, and a month's sum grows from batch to batch.
    """
    columns = ["month", *key]
    known = totals.select(*columns, F.lit(None).cast("date").alias("batch_day"), "active_ms")
    changes = increments.groupBy("batch_day", *columns).agg(F.sum("active_ms").alias("active_ms"))
    place = F.row_number().over(Window.partitionBy(*columns).orderBy(F.asc_nulls_first("batch_day")))
    rows = known.unionByName(changes).withColumn("first", place == 1)
    batches = rows.groupBy("month", "batch_day").agg(
        F.count_if("first").alias("n_new"), F.count_if(~F.col("first")).alias("n_updated"),
        F.sum("active_ms").alias("added_ms"))
    so_far = Window.partitionBy("month").orderBy(F.asc_nulls_first("batch_day"))
    return (batches.withColumn("total_ms", F.sum("added_ms").over(so_far)).where("batch_day is not null")
            .select("batch_day", "month", "n_new", "n_updated", "added_ms", "total_ms"))
