"""App-usage analytics: parse usage reports, key them by local time and roll them up.

A report carries a user, a start time (``begintime``, epoch ms) and a list of
(app, active ms) entries. A report's whole active time belongs to the local hour
of its start, in the usage zone; the end time and the reported day are not used.
Late reports simply add to their own hour, so every rollup is a plain sum and
can be recomputed or merged at any time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import USAGE_ZONE, local_keys, local_time_from_millis, week_bounds, week_label
from quarry.operators.relational import sum_by_key

ENTRY = T.StructType([T.StructField("packagename", T.StringType()), T.StructField("activetime", T.LongType())])
USAGE_SCHEMA = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("day", T.StringType()),
    T.StructField("begintime", T.LongType()),
    T.StructField("endtime", T.LongType()),
    T.StructField("data", T.ArrayType(ENTRY)),
])
MESSAGE_KEY = ["partition", "msg_offset"]
DAYS_OF_MONTH = [f"{d:02d}" for d in range(1, 32)]


def parse_usage_messages(messages: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(records, rejected): usage reports parsed from broker message values.

    A record is rejected when its value is not a JSON object, its user is null or
    0, its start time is null, or its entry list is null, absent or empty. Records
    delivered more than once (same partition and offset) are kept once. Columns of ``keep``
    stay with the records.
    """
    parsed = messages.select(*MESSAGE_KEY, *keep, "value",
                             F.json_object_keys("value").isNotNull().alias("_object"),
                             F.from_json("value", USAGE_SCHEMA).alias("r"))
    r = F.col("r")
    reason = (F.when(~F.col("_object") | r.isNull(), F.lit("json"))
              .when(r["userid"].isNull() | (r["userid"] == 0), F.lit("user"))
              .when(r["begintime"].isNull(), F.lit("begintime"))
              .when(r["data"].isNull() | (F.size(r["data"]) <= 0), F.lit("data")))
    tagged = parsed.withColumn("reason", reason)
    accepted = (tagged.filter(F.col("reason").isNull())
                .select(*MESSAGE_KEY, *keep, r["userid"].alias("user_id"), r["day"].alias("day"),
                        r["begintime"].alias("begintime"), r["endtime"].alias("endtime"), r["data"].alias("data"))
                .dropDuplicates(MESSAGE_KEY))
    rejected = tagged.filter(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "value", "reason")
    return accepted, rejected


def bucket_events(records: DataFrame, ts: str = "begintime", zone: str = USAGE_ZONE,
                  keep: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """Records keyed by the local hour, day, month, day of month, hour of day and minute of ``ts``."""
    local = local_time_from_millis(F.col(ts), zone)
    return records.select(*keep, *[c.alias(n) for n, c in local_keys(local).items()])


def usage_entries(records: DataFrame) -> DataFrame:
    """One row per entry with a non-null active time: user, begintime, package, active_ms."""
    entries = records.select("user_id", "begintime", F.explode("data").alias("e"))
    return (entries.filter(F.col("e.activetime").isNotNull())
            .select("user_id", "begintime", F.col("e.packagename").alias("package"),
                    F.col("e.activetime").alias("active_ms")))


def usage_increments(records: DataFrame, zone: str = USAGE_ZONE) -> DataFrame:
    """(user_id, hour, package, active_ms): active time per user, local start hour and app."""
    hour = F.date_format(local_time_from_millis(F.col("begintime"), zone), "yyyyMMddHH")
    entries = usage_entries(records).withColumn("hour", hour)
    return sum_by_key(entries, ["user_id", "hour", "package"], "active_ms")


def _parts(increments: DataFrame) -> DataFrame:
    h = F.col("hour")
    return increments.select(
        "user_id", "package", "active_ms",
        F.substring(h, 1, 6).alias("month"), F.substring(h, 1, 8).alias("day"),
        F.substring(h, 7, 2).alias("day_of_month"), F.substring(h, 9, 2).alias("hour_of_day"))


def usage_by_day_app(increments: DataFrame) -> DataFrame:
    """(month, user_id, day, package, active_ms)."""
    return sum_by_key(_parts(increments), ["month", "user_id", "day", "package"], "active_ms")


def usage_by_hour(increments: DataFrame) -> DataFrame:
    """(user_id, day, hour_of_day, active_ms) over all apps."""
    return sum_by_key(_parts(increments), ["user_id", "day", "hour_of_day"], "active_ms")


def usage_by_day(increments: DataFrame) -> DataFrame:
    """(user_id, month, day_of_month, active_ms) over all apps."""
    return sum_by_key(_parts(increments), ["user_id", "month", "day_of_month"], "active_ms")


def usage_by_hour_app(increments: DataFrame) -> DataFrame:
    """(user_id, day, package, hour_of_day, active_ms)."""
    return sum_by_key(_parts(increments), ["user_id", "day", "package", "hour_of_day"], "active_ms")


def usage_month_calendar(by_day_app: DataFrame) -> DataFrame:
    """One row per (month, user_id, package) with columns d01..d31 of daily active time.

    The pivot lists its 31 values explicitly, so Spark needs no pass to find them.
    """
    rows = by_day_app.withColumn("dom", F.substring("day", 7, 2))
    pivoted = rows.groupBy("month", "user_id", "package").pivot("dom", DAYS_OF_MONTH).agg(F.sum("active_ms"))
    return pivoted.select("month", "user_id", "package",
                          *[F.col(d).cast("bigint").alias(f"d{d}") for d in DAYS_OF_MONTH])


def weekly_rollup(increments: DataFrame) -> DataFrame:
    """(user_id, week, week_start, week_end, active_ms), weeks Monday to Sunday."""
    day = F.to_date(F.substring("hour", 1, 8), "yyyyMMdd")
    monday, sunday = week_bounds(day)
    rows = increments.select("user_id", "active_ms", week_label(day).alias("week"),
                             monday.alias("week_start"), sunday.alias("week_end"))
    return sum_by_key(rows, ["user_id", "week", "week_start", "week_end"], "active_ms")


def monthly_rollup(increments: DataFrame) -> DataFrame:
    """(user_id, month, first_day, last_day, days_in_month, active_ms)."""
    first = F.to_date(F.concat(F.substring("hour", 1, 6), F.lit("01")), "yyyyMMdd")
    rows = increments.select("user_id", "active_ms", F.substring("hour", 1, 6).alias("month"),
                             first.alias("first_day"), F.last_day(first).alias("last_day"))
    summed = sum_by_key(rows, ["user_id", "month", "first_day", "last_day"], "active_ms")
    return summed.select("user_id", "month", "first_day", "last_day",
                         F.dayofmonth("last_day").alias("days_in_month"), "active_ms")


def app_retention(increments: DataFrame) -> DataFrame:
    """(package, cohort_week, weeks_later, cohort_size, n_active, share): weekly retention per app.

    A user joins an app's cohort in the first week (Monday to Sunday) with any use of it.
    ``share`` is the part of the cohort that used the app again ``weeks_later`` weeks on.
    """
    monday, _ = week_bounds(F.to_date(F.substring("hour", 1, 8), "yyyyMMdd"))
    weeks = (increments.filter(F.col("package").isNotNull())
             .select("user_id", "package", monday.alias("week")).distinct())
    joined = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id", "package")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = joined.groupBy("package", "cohort_week", later).agg(F.count(F.lit(1)).alias("n_active"))
    first = F.max(F.when(F.col("weeks_later") == 0, F.col("n_active")))
    sized = active.withColumn("cohort_size", first.over(Window.partitionBy("package", "cohort_week")))
    return sized.select("package", "cohort_week", "weeks_later", "cohort_size", "n_active",
                        (F.col("n_active") / F.col("cohort_size")).alias("share"))


def local_millis(value: dt.datetime | None, zone: str = USAGE_ZONE) -> int | None:
    """Epoch milliseconds of a wall-clock time in ``zone``."""
    if value is None:
        return None
    return int(value.replace(tzinfo=ZoneInfo(zone)).timestamp() * 1000)


def events_in_period(records: DataFrame, start: dt.datetime | None, end: dt.datetime | None,
                     ts: str = "begintime", zone: str = USAGE_ZONE, shift: dt.timedelta | None = None) -> DataFrame:
    """Records whose ``ts`` lies in [start, end], local times in ``zone``, both inclusive.

    A null bound is open; ``shift`` moves both bounds; a start after the end is an error.
    """
    if start is not None and end is not None and start > end:
        raise ValueError("period start is after its end")
    if shift is not None:
        start = start + shift if start is not None else None
        end = end + shift if end is not None else None
    cond = F.lit(True)
    lo, hi = local_millis(start, zone), local_millis(end, zone)
    if lo is not None:
        cond = cond & (F.col(ts) >= lo)
    if hi is not None:
        cond = cond & (F.col(ts) <= hi)
    return records.filter(cond)


def activity_spans(records: DataFrame, as_of: dt.date, ts: str = "begintime", key: str = "user_id",
                   zone: str = USAGE_ZONE) -> DataFrame:
    """Per key, the span from first to last record in several units, and days since last seen."""
    agg = records.groupBy(key).agg(F.min(ts).alias("first_ms"), F.max(ts).alias("last_ms"))
    span = F.col("last_ms") - F.col("first_ms")
    first_date = local_time_from_millis(F.col("first_ms"), zone).cast("date")
    last_date = local_time_from_millis(F.col("last_ms"), zone).cast("date")
    seconds = F.floor(span / 1000).cast("long")
    return agg.select(
        key, "first_ms", "last_ms",
        seconds.alias("span_seconds"),
        F.floor(seconds / 86400).cast("long").alias("span_days"),
        (F.datediff(last_date, first_date) + 1).alias("calendar_days"),
        F.ceil(span / 60000).cast("long").alias("span_minutes"),
        (first_date == last_date).alias("same_day"),
        F.datediff(F.lit(as_of), last_date).alias("days_since_last"),
    )


def usage_per_app(records: DataFrame) -> DataFrame:
    """(package, active_ms, n_entries) over every entry with a non-null active time."""
    return usage_entries(records).groupBy("package").agg(
        F.sum("active_ms").alias("active_ms"), F.count(F.lit(1)).alias("n_entries"))


def usage_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(package, p50, p90, p99): approximate percentiles of single-entry active time.

    Each is a value of the app's entries whose rank is within n / ``accuracy`` of
    the exact rank (Greenwald-Khanna summaries, merged across tasks).
    """
    q = F.percentile_approx("active_ms", [0.5, 0.9, 0.99], accuracy)
    out = usage_entries(records).groupBy("package").agg(q.alias("q"))
    return out.select("package", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
