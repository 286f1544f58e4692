"""Keeps stored usage totals up to date from daily batches of usage messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import usage_totals as ops
from quarry.plans.usage import USAGE_RECORDS_SQL
from quarry.session import Workspace, stored
from quarry.sources.tables import merge_partitions, read_table, replace_table

DAY_APP, DAY_HOUR = "usage_totals_by_app", "usage_totals_by_hour"
TABLES = {DAY_APP: ops.DAY_APP_KEY, DAY_HOUR: ops.DAY_HOUR_KEY}
MONTH_FILES = 8  # that one month is written as


def start_totals(ws: Workspace) -> None:
    """Empty tables of totals by month."""
    for name, key in TABLES.items():
        columns = ", ".join(f"{c} {'long' if c == 'user_id' else 'string'}" for c in key)
        empty = ws.spark.createDataFrame([], f"{columns}, active_ms long, through date, month string")
        replace_table(ws, empty, name, partition_by=["month"])


def add_batches(ws: Workspace, messages: DataFrame) -> DataFrame:
    """Adds the days of ``messages`` that the stored totals lack, and reports what each day changed.

    Only the months that these days have usage for are rewritten.
    """
    increments = stored(ops.batch_increments(messages), "usage-increments")
    report = None
    for name, key in TABLES.items():
        totals = ws.spark.table(ws.table(name))
        new = stored(ops.unseen(totals, increments), "usage-unseen")
        if name == DAY_APP:
            report = stored(ops.batch_report(totals.join(new.select("month").distinct(), "month", "left_semi"), new),
                            "usage-report")
        merge_partitions(ws, name, new, "month", lambda rows, changes, key=key: ops.added(rows, changes, key), MONTH_FILES)
    return report


def update_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day's messages change in totals that start empty."""
    ws = Workspace.for_inputs(spark, data_dir)
    start_totals(ws)
    return add_batches(ws, read_table(spark, data_dir, "usage_messages"))


# The same report for DuckDB, over the raw table.
UPDATE_USAGE_TOTALS_SQL = USAGE_RECORDS_SQL + """,
days AS (SELECT DISTINCT partition, msg_offset, CAST(msg_time AS DATE) AS batch_day FROM usage_messages),
used AS (
  SELECT batch_day, user_id, e->>'$.packagename' AS package, TRY_CAST(e->>'$.activetime' AS BIGINT) AS active_ms,
         timezone('Asia/Shanghai', CAST(make_timestamp(begintime * 1000) AS TIMESTAMPTZ)) AS start
  FROM (SELECT *, unnest(CAST(value->'$.data' AS JSON[])) AS e FROM ok JOIN days USING (partition, msg_offset))),
adds AS (
  SELECT batch_day, strftime(start, '%Y%m') AS month, user_id, strftime(start, '%Y%m%d') AS day, package,
         CAST(sum(active_ms) AS BIGINT) AS ms
  FROM used WHERE active_ms IS NOT NULL GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY month, user_id, day, package ORDER BY batch_day) = 1 AS is_new FROM adds),
batches AS (
  SELECT batch_day, month, count(*) FILTER (WHERE is_new) AS n_new, count(*) FILTER (WHERE NOT is_new) AS n_updated,
         CAST(sum(ms) AS BIGINT) AS added_ms FROM placed GROUP BY ALL)
SELECT *, CAST(sum(added_ms) OVER (PARTITION BY month ORDER BY batch_day) AS BIGINT) AS total_ms FROM batches"""
