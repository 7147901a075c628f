"""Jobs whose result is a sample, an estimate or a ratio, checked by their laws."""

import datetime as dt
import math

from pyspark.sql import functions as F

from daybook.plans import quality, revenue, site
from daybook.sources.tables import Sources
from tests.oracle import duck


def test_sample_is_a_repeatable_subset_of_about_one_percent(spark, sf_dir):
    rows = Sources(spark, sf_dir)["mobile_payments"]
    n = rows.count()
    a = revenue.sample_payments(spark, sf_dir, seed=7)
    b = revenue.sample_payments(spark, sf_dir, seed=7)
    taken = a.collect()
    assert sorted(map(tuple, taken)) == sorted(map(tuple, b.collect()))
    assert abs(len(taken) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 3
    counts = rows.groupBy(*rows.columns).count()
    over = a.groupBy(*a.columns).count().alias("s").join(counts.alias("c"), rows.columns).where(F.col("s.count") > F.col("c.count"))
    assert over.count() == 0
    assert a.join(rows.distinct(), rows.columns, "left_anti").count() == 0


def test_sample_does_not_depend_on_file_splits(spark, sf_dir):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = sorted(map(str, revenue.sample_payments(spark, sf_dir, seed=7).collect()))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
        assert sorted(map(str, revenue.sample_payments(spark, sf_dir, seed=7).collect())) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_approx_visitors_within_two_percent(spark, sf_dir):
    exact = dict(
        duck(sf_dir).sql("SELECT attr1, count(DISTINCT attr4) FROM site_events GROUP BY attr1").fetchall()
    )
    approx = {r.attr1: r.approx_visitors for r in site.approx_visitors(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, value in exact.items():
        assert abs(approx[key] - value) <= (2 if value < 100 else 0.02 * value)


def test_arpdau_is_bookings_over_daily_actives(spark, sf_dir):
    rows = revenue.arpdau(spark, sf_dir, lo=dt.date(2026, 12, 1), hi=dt.date(2026, 12, 31)).collect()
    assert rows
    for r in rows:
        if r.daily_active_users in (0, None) or r.transactional_bookings is None:
            assert r.arpdau is None
        else:
            assert abs(r.arpdau - float(r.transactional_bookings) / r.daily_active_users) < 1e-9


def test_week_over_week_uses_the_row_seven_days_earlier(spark, sf_dir):
    lo, hi = dt.date(2026, 12, 1), dt.date(2026, 12, 31)
    rows = {(r.event_day, r.app_name): r for r in revenue.week_over_week(spark, sf_dir, lo=lo, hi=hi).collect()}
    for (day, app), r in rows.items():
        prior = rows.get((day - dt.timedelta(days=7), app))
        if prior is None:
            assert r.prior_dau is None and r.dau_change is None
        else:
            assert r.prior_dau == prior.daily_active_users
            if prior.daily_active_users:
                assert abs(r.dau_change - (r.daily_active_users / prior.daily_active_users - 1)) < 1e-9


def test_anomalies_are_far_from_their_baseline(spark, sf_dir):
    flagged = quality.kpi_anomalies(spark, sf_dir).collect()
    for r in flagged:
        assert r.baseline_rows >= 7
        if r.z_score is not None:
            assert abs(r.z_score) >= 3
        else:
            assert r.baseline_stddev == 0 and r.value != r.baseline_mean


def test_planted_anomalies_are_found(spark):
    """Made-up report rows: a spike, a jump from constant zero, and steady values."""
    days = [dt.date(2026, 11, 1) + dt.timedelta(days=i) for i in range(20)]
    value = {"spike": lambda i: 900 if i == 9 else 100 + i % 3, "zero": lambda i: 5 if i == 8 else 0, "steady": lambda i: 50 + i % 4}
    rows = [(d, app, f(i)) for app, f in value.items() for i, d in enumerate(days)]
    report = spark.createDataFrame(rows, "event_day date, app_name string, installs long")
    metrics = [F.lit(None).cast("long").alias(m) for m in quality.METRICS if m != "installs"]
    found = quality.flag_anomalies(report.select("*", *metrics)).collect()
    assert {(r.app_name, r.event_day) for r in found} == {("spike", days[9]), ("zero", days[8])}


def test_digest_matches_the_report_rows(spark, sf_dir):
    from daybook.functions.calendar import day_range
    from daybook.plans import digest
    from daybook.plans.report import build_report

    last = dt.date(2026, 12, 31)
    report = build_report(spark, Sources(spark, sf_dir), day_range(dt.date(2026, 12, 18), last)).collect()
    rows = {(r.event_day, r.app_name): r for r in report}
    out = digest.daily_digest(spark, sf_dir).collect()
    assert out
    for d in out:
        now = rows.get((last, d.app_name))
        before = rows.get((last - dt.timedelta(days=7), d.app_name))
        assert d.last_value == (float(getattr(now, d.metric)) if now is not None else None)
        assert d.week_ago_value == (float(getattr(before, d.metric)) if before is not None else None)
        week = [float(getattr(r, d.metric)) for (day, app), r in rows.items()
                if app == d.app_name and day > last - dt.timedelta(days=7) and getattr(r, d.metric) is not None]
        assert d.days_7d == len(week) and abs(d.mean_7d - sum(week) / len(week)) < 1e-9
