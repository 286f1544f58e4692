"""App-usage jobs over the broker table ``usage_messages``.

Reports are parsed once per job, keyed by their Asia/Shanghai start hour and
rolled up by day, hour, app, week and month. The counter table by (month, user,
day, app) is stored partitioned by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import usage as ops
from quarry.session import Workspace
from quarry.sources.tables import append_parquet, read_merged_parquet, read_table, replace_table

# The period of the period filter job: February 2017, local time, inclusive.
PERIOD_START = dt.datetime(2017, 2, 1, 0, 0, 0)
PERIOD_END = dt.datetime(2017, 2, 28, 23, 59, 59, 999000)
# The as-of date of the activity spans.
SPANS_AS_OF = dt.date(2017, 4, 1)

MONTH_TASKS = 32  # tasks that write one month, at most


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_usage_messages(read_table(spark, data_dir, "usage_messages"))[0]


def increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.usage_increments(records(spark, data_dir))


def parse_usage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage reports parsed once per delivery key; rejected values quarantined with the raw text."""
    ws = Workspace.for_inputs(spark, data_dir)
    accepted, rejected = ops.parse_usage_messages(read_table(spark, data_dir, "usage_messages"))
    replace_table(ws, rejected, "usage_rejected")
    return accepted


def usage_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active time per user, local start hour and app."""
    return increments(spark, data_dir)


def usage_by_day_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active time per month, user, local day and app; stored partitioned by month.

    A month's rows are written by several tasks, each with a share of the users.
    """
    ws = Workspace.for_inputs(spark, data_dir)
    counters = ops.usage_by_day_app(increments(spark, data_dir))
    spread = counters.repartition("month", F.pmod(F.xxhash64("user_id"), F.lit(MONTH_TASKS)))
    stored = replace_table(ws, spread, "usage_by_day_app", partition_by=["month"])
    return stored.select("month", "user_id", "day", "package", "active_ms")


def usage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active time per user, local day and hour of day, over all apps."""
    return ops.usage_by_hour(increments(spark, data_dir))


def usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active time per user, month and day of month, over all apps."""
    return ops.usage_by_day(increments(spark, data_dir))


def usage_by_hour_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active time per user, local day, app and hour of day."""
    return ops.usage_by_hour_app(increments(spark, data_dir))


def usage_month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly calendar rows of daily active time per user and app, columns d01 to d31."""
    return ops.usage_month_calendar(ops.usage_by_day_app(increments(spark, data_dir)))


def bucket_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed report keyed by its local hour, day, month, day of month, hour and minute."""
    return ops.bucket_events(records(spark, data_dir))


def weekly_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active time per user and Monday-to-Sunday week."""
    return ops.weekly_rollup(increments(spark, data_dir))


def monthly_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active time per user and month, with the month's bounds and length."""
    return ops.monthly_rollup(increments(spark, data_dir))


def weekly_app_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and first week of use, how many of its users came back in each later week."""
    return ops.app_retention(increments(spark, data_dir))


def usage_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports starting in February 2017, local time, both ends inclusive."""
    kept = ops.events_in_period(records(spark, data_dir), PERIOD_START, PERIOD_END)
    return kept.select("partition", "msg_offset", "user_id", "begintime")


def user_activity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, first-to-last span in several units and days since last seen (as of 2017-04-01)."""
    return ops.activity_spans(records(spark, data_dir), SPANS_AS_OF)


def usage_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total active time and entry count per app."""
    return ops.usage_per_app(records(spark, data_dir))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of entry active time per app."""
    return ops.usage_quantiles(records(spark, data_dir))


def merge_usage_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two appends of unlike schemas (with and without ``net``) read back under the merged schema."""
    ws = Workspace.for_inputs(spark, data_dir)
    messages = read_table(spark, data_dir, "usage_messages")
    parsed = ops.parse_usage_messages(messages)[0].select("partition", "msg_offset", "user_id", "begintime")
    nets = (messages.select("partition", "msg_offset", F.get_json_object("value", "$.net").alias("net"))
            .dropDuplicates(["partition", "msg_offset"]))
    rows = parsed.join(nets, ["partition", "msg_offset"], "left")
    path = ws.fresh_path("exports", "usage_versions")
    append_parquet(rows.filter(F.col("net").isNull()).drop("net"), path)
    append_parquet(rows.filter(F.col("net").isNotNull()), path)
    return read_merged_parquet(spark, path).select("partition", "msg_offset", "user_id", "begintime", "net")


# DuckDB statements stating the same results over the raw tables as views.
USAGE_RECORDS_SQL = """
WITH m AS (
  SELECT DISTINCT ON (partition, msg_offset) partition, msg_offset, value
  FROM usage_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
r AS (
  SELECT partition, msg_offset, TRY_CAST(value->>'$.userid' AS BIGINT) AS user_id,
         TRY_CAST(value->>'$.begintime' AS BIGINT) AS begintime,
         CASE WHEN json_type(value, '$.data') = 'ARRAY' THEN json_array_length(value, '$.data') END AS n_data,
         value
  FROM m),
ok AS (SELECT * FROM r WHERE user_id IS NOT NULL AND user_id <> 0 AND begintime IS NOT NULL AND n_data > 0),
entries AS (
  SELECT user_id, begintime, e->>'$.packagename' AS package, TRY_CAST(e->>'$.activetime' AS BIGINT) AS active_ms
  FROM (SELECT user_id, begintime, unnest(CAST(value->'$.data' AS JSON[])) AS e FROM ok)),
inc AS (
  SELECT user_id,
         strftime(timezone('Asia/Shanghai', CAST(make_timestamp(begintime * 1000) AS TIMESTAMPTZ)), '%Y%m%d%H') AS hour,
         package, sum(active_ms) AS active_ms
  FROM entries WHERE active_ms IS NOT NULL GROUP BY ALL)"""

USAGE_INCREMENTS_SQL = USAGE_RECORDS_SQL + "\nSELECT user_id, hour, package, CAST(active_ms AS BIGINT) AS active_ms FROM inc"
USAGE_BY_DAY_APP_SQL = USAGE_RECORDS_SQL + """
SELECT substr(hour, 1, 6) AS month, user_id, substr(hour, 1, 8) AS day, package,
       CAST(sum(active_ms) AS BIGINT) AS active_ms
FROM inc GROUP BY ALL"""
USAGE_BY_HOUR_SQL = USAGE_RECORDS_SQL + """
SELECT user_id, substr(hour, 1, 8) AS day, substr(hour, 9, 2) AS hour_of_day, CAST(sum(active_ms) AS BIGINT) AS active_ms
FROM inc GROUP BY ALL"""
USAGE_BY_DAY_SQL = USAGE_RECORDS_SQL + """
SELECT user_id, substr(hour, 1, 6) AS month, substr(hour, 7, 2) AS day_of_month, CAST(sum(active_ms) AS BIGINT) AS active_ms
FROM inc GROUP BY ALL"""
USAGE_BY_HOUR_APP_SQL = USAGE_RECORDS_SQL + """
SELECT user_id, substr(hour, 1, 8) AS day, package, substr(hour, 9, 2) AS hour_of_day,
       CAST(sum(active_ms) AS BIGINT) AS active_ms
FROM inc GROUP BY ALL"""
USAGE_PER_APP_SQL = USAGE_RECORDS_SQL + """
SELECT package, CAST(sum(active_ms) AS BIGINT) AS active_ms, count(*) AS n_entries
FROM entries WHERE active_ms IS NOT NULL GROUP BY package"""
USAGE_IN_PERIOD_SQL = USAGE_RECORDS_SQL + """
SELECT partition, msg_offset, user_id, begintime FROM ok
WHERE begintime BETWEEN 1485878400000 AND 1488297599999"""

_LOCAL = "timezone('Asia/Shanghai', CAST(make_timestamp({ms} * 1000) AS TIMESTAMPTZ))"

BUCKET_USAGE_EVENTS_SQL = USAGE_RECORDS_SQL + f"""
SELECT partition, msg_offset,
       strftime({_LOCAL.format(ms='begintime')}, '%Y%m%d%H') AS hour,
       strftime({_LOCAL.format(ms='begintime')}, '%Y%m%d') AS day,
       strftime({_LOCAL.format(ms='begintime')}, '%Y%m') AS month,
       strftime({_LOCAL.format(ms='begintime')}, '%d') AS day_of_month,
       strftime({_LOCAL.format(ms='begintime')}, '%H') AS hour_of_day,
       strftime({_LOCAL.format(ms='begintime')}, '%M') AS minute
FROM ok"""

MONTHLY_USAGE_ROLLUP_SQL = USAGE_RECORDS_SQL + """,
mon AS (SELECT user_id, substr(hour, 1, 6) AS month,
               strptime(substr(hour, 1, 6) || '01', '%Y%m%d')::DATE AS first_day, active_ms FROM inc)
SELECT user_id, month, first_day, last_day(first_day) AS last_day,
       CAST(dayofmonth(last_day(first_day)) AS INTEGER) AS days_in_month, CAST(sum(active_ms) AS BIGINT) AS active_ms
FROM mon GROUP BY ALL"""

WEEKLY_USAGE_ROLLUP_SQL = USAGE_RECORDS_SQL + """,
d AS (SELECT user_id, strptime(substr(hour, 1, 8), '%Y%m%d')::DATE AS day, active_ms FROM inc),
w AS (SELECT user_id, CAST(date_trunc('week', day) AS DATE) AS week_start,
             CAST(date_trunc('week', day) AS DATE) + 6 AS week_end, active_ms FROM d)
SELECT user_id, CAST(year(week_end) AS VARCHAR) || '_' || lpad(CAST((dayofyear(week_end) + 6) // 7 AS VARCHAR), 2, '0') AS week,
       week_start, week_end, CAST(sum(active_ms) AS BIGINT) AS active_ms
FROM w GROUP BY ALL"""

WEEKLY_APP_RETENTION_SQL = USAGE_RECORDS_SQL + """,
w AS (SELECT DISTINCT user_id, package, CAST(date_trunc('week', strptime(substr(hour, 1, 8), '%Y%m%d')) AS DATE) AS week
      FROM inc WHERE package IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY user_id, package) AS cohort_week FROM w),
s AS (SELECT package, cohort_week, count(DISTINCT user_id) AS cohort_size FROM c GROUP BY ALL)
SELECT package, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size,
       count(*) AS n_active, count(*) / cohort_size AS share
FROM c JOIN s USING (package, cohort_week) GROUP BY package, cohort_week, week, cohort_size"""

USER_ACTIVITY_SPANS_SQL = USAGE_RECORDS_SQL + f""",
s AS (SELECT user_id, min(begintime) AS first_ms, max(begintime) AS last_ms FROM ok GROUP BY user_id)
SELECT user_id, first_ms, last_ms, (last_ms - first_ms) // 1000 AS span_seconds,
       (last_ms - first_ms) // 1000 // 86400 AS span_days,
       CAST(datediff('day', CAST({_LOCAL.format(ms='first_ms')} AS DATE), CAST({_LOCAL.format(ms='last_ms')} AS DATE)) + 1
            AS INTEGER) AS calendar_days,
       CAST(ceil((last_ms - first_ms) / 60000.0) AS BIGINT) AS span_minutes,
       CAST({_LOCAL.format(ms='first_ms')} AS DATE) = CAST({_LOCAL.format(ms='last_ms')} AS DATE) AS same_day,
       CAST(datediff('day', CAST({_LOCAL.format(ms='last_ms')} AS DATE), DATE '2017-04-01') AS INTEGER) AS days_since_last
FROM s"""

USAGE_MONTH_CALENDAR_SQL = USAGE_RECORDS_SQL + """,
b AS (SELECT substr(hour, 1, 6) AS month, user_id, package, substr(hour, 7, 2) AS dom, sum(active_ms) AS active_ms
      FROM inc GROUP BY ALL)
SELECT month, user_id, package, """ + ", ".join(
    f"CAST(sum(active_ms) FILTER (WHERE dom = '{d:02d}') AS BIGINT) AS d{d:02d}" for d in range(1, 32)) + """
FROM b GROUP BY month, user_id, package"""
