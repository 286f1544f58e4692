import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from quarry.operators import usage as ops
from quarry.plans import usage as plans
from tests.helpers import assert_same_rows

CASES = [
    ("usage_increments", plans.USAGE_INCREMENTS_SQL),
    ("usage_by_day_app", plans.USAGE_BY_DAY_APP_SQL),
    ("usage_by_hour", plans.USAGE_BY_HOUR_SQL),
    ("usage_by_day", plans.USAGE_BY_DAY_SQL),
    ("usage_by_hour_app", plans.USAGE_BY_HOUR_APP_SQL),
    ("usage_per_app", plans.USAGE_PER_APP_SQL),
    ("usage_in_period", plans.USAGE_IN_PERIOD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), sql, sf001)


def test_increments_on_odd_rows(spark, odd):
    assert_same_rows(plans.usage_increments(spark, odd), plans.USAGE_INCREMENTS_SQL, odd)


def _messages(spark, values):
    return spark.createDataFrame([Row(partition=0, msg_offset=i, value=v) for i, v in enumerate(values)])


def test_example_report_and_rejections(spark):
    # Made-up usage reports for the test.
    values = ['{"userid":2000,"day":"2017-02-15","begintime":1487116800000,"endtime":1,'
              '"data":[{"packagename":"app","activetime":60000},{"packagename":"app","activetime":60000}]}',
              '{"userid":0,"begintime":1,"data":[{"packagename":"a","activetime":1}]}',
              '{"userid":3,"begintime":1,"data":[]}', '{"userid":3,"begintime":1', '{"userid":4,"begintime":1}']
    recs, bad = ops.parse_usage_messages(_messages(spark, values))
    assert recs.count() == 1 and bad.count() == 4
    inc = ops.usage_increments(recs).collect()
    assert [(r.user_id, r.hour, r.package, r.active_ms) for r in inc] == [(2000, "2017021508", "app", 120000)]


def test_local_keys_and_month_end(spark):
    df = spark.createDataFrame([(0, 0, 1488326400000), (0, 1, 1485878400000)], "partition int, msg_offset long, begintime long")
    got = {r.msg_offset: r for r in ops.bucket_events(df).collect()}
    assert got[0].hour == "2017030108" and got[0].day == "20170301" and got[0].minute == "00"
    assert got[1].month == "201702" and got[1].day_of_month == "01"


def test_week_labels(spark):
    df = spark.createDataFrame([(1, h, 1) for h in ("2014122900", "2017010100", "2017010200")],
                               "user_id long, hour string, active_ms long")
    got = {r.week: (str(r.week_start), str(r.week_end)) for r in ops.weekly_rollup(df).collect()}
    assert got == {"2015_01": ("2014-12-29", "2015-01-04"), "2017_01": ("2016-12-26", "2017-01-01"),
                   "2017_02": ("2017-01-02", "2017-01-08")}


def test_month_rollup_and_calendar(spark):
    df = spark.createDataFrame([(1, "2016022910", "a", 5), (1, "2016020110", "a", 7)],
                               "user_id long, hour string, package string, active_ms long")
    m = ops.monthly_rollup(df).first()
    assert (m.month, m.days_in_month, m.active_ms, str(m.last_day)) == ("201602", 29, 12, "2016-02-29")
    cal = ops.usage_month_calendar(ops.usage_by_day_app(df)).first()
    assert cal.d01 == 7 and cal.d29 == 5 and cal.d30 is None and len(cal) == 34


def test_period_bounds(spark):
    df = spark.createDataFrame([(1485878400000 - 1,), (1485878400000,), (1488297599999,), (1488297600000,)],
                               "begintime long")
    kept = ops.events_in_period(df, plans.PERIOD_START, plans.PERIOD_END).count()
    assert kept == 2
    assert ops.events_in_period(df, None, None).count() == 4
    with pytest.raises(ValueError):
        ops.events_in_period(df, plans.PERIOD_END, plans.PERIOD_START)


def test_activity_spans(spark):
    df = spark.createDataFrame([(1, 1485878400000), (1, 1485878400000 + 86400000 + 61000)], "user_id long, begintime long")
    r = ops.activity_spans(df, dt.date(2017, 4, 1)).first()
    assert (r.span_seconds, r.span_days, r.calendar_days, r.span_minutes, r.same_day) == (86461, 1, 2, 1442, False)
    assert r.days_since_last == 58


def test_quantiles_are_values_within_rank_error(spark, sf001):
    got = plans.approx_usage_quantiles(spark, sf001).collect()
    entries = ops.usage_entries(plans.records(spark, sf001)).groupBy("package").agg(
        F.sort_array(F.collect_list("active_ms")).alias("v")).collect()
    values = {r.package: r.v for r in entries}
    import math
    for r in got:
        v = values[r.package]
        n = len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def test_merge_schemas_keeps_every_record(spark, sf001):
    merged = plans.merge_usage_schemas(spark, sf001)
    assert merged.count() == plans.records(spark, sf001).count()
    assert merged.filter(F.col("net").isNotNull()).count() > 0


@pytest.mark.parametrize("name,sql", [
    ("bucket_usage_events", plans.BUCKET_USAGE_EVENTS_SQL),
    ("monthly_usage_rollup", plans.MONTHLY_USAGE_ROLLUP_SQL),
    ("weekly_usage_rollup", plans.WEEKLY_USAGE_ROLLUP_SQL),
    ("weekly_app_retention", plans.WEEKLY_APP_RETENTION_SQL),
    ("user_activity_spans", plans.USER_ACTIVITY_SPANS_SQL),
    ("usage_month_calendar", plans.USAGE_MONTH_CALENDAR_SQL),
])
def test_rollups_match_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), sql, sf001)
