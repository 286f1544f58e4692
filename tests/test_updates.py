"""Stored catalogs and totals that batches change: against SQL, and batch by batch."""

import datetime as dt
import glob
import os
from quarry.plans import usage, usage_totals
from quarry.session import Workspace
from quarry.sources.tables import read_table
from tests.helpers import assert_same_rows


def _files(ws, name):
    location = ws.spark.sql(f"DESCRIBE TABLE EXTENDED {ws.table(name)}").where("col_name = 'Location'").first()["data_type"]
    folder = location.removeprefix("file:")
    return {os.path.join(top, f) for top, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_usage_totals(spark, sf0001):
    assert_same_rows(usage_totals.update_usage_totals(spark, sf0001), usage_totals.UPDATE_USAGE_TOTALS_SQL, sf0001)
    ws = Workspace.for_inputs(spark, sf0001)
    totals = spark.table(ws.table(usage_totals.DAY_APP)).select("month", "user_id", "day", "package", "active_ms")
    assert_same_rows(totals, usage.USAGE_BY_DAY_APP_SQL, sf0001)
    hours = spark.table(ws.table(usage_totals.DAY_HOUR)).select("user_id", "day", "hour_of_day", "active_ms")
    assert_same_rows(hours, usage.USAGE_BY_HOUR_SQL, sf0001)


def test_usage_batches_in_parts_and_twice(spark, sf0001, tmp_path):
    whole = sorted(map(tuple, usage_totals.update_usage_totals(spark, sf0001).collect()))
    ws, messages = Workspace.for_inputs(spark, str(tmp_path)), read_table(spark, sf0001, "usage_messages")
    usage_totals.start_totals(ws)
    early = messages.where("msg_time < '2017-02-20'")
    reports = [usage_totals.add_batches(ws, part).collect() for part in (early, early, messages)]
    assert reports[1] == [] and sorted(map(tuple, reports[0] + reports[2])) == whole
