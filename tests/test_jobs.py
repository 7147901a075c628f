"""Laws of the KPI table jobs: backfill equals daily runs, restarts resume, refreshes
are idempotent, checks catch planted faults."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from daybook.functions.calendar import day_range, report_window
from daybook.operators.checks import KpiCheckFailed
from daybook.operators.table import VersionedTable, replace_product, replace_window
from daybook.plans import jobs
from daybook.plans.catalogue import CATALOGUE, calendar_products
from daybook.plans.report import build_report, report_for
from daybook.sources.tables import Sources
from tests.oracle import rows_of_spark

LO, HI = dt.date(2026, 12, 10), dt.date(2026, 12, 24)


@pytest.fixture(scope="module")
def backfill(spark, sf_dir):
    return build_report(spark, Sources(spark, sf_dir), day_range(LO, HI)).checkpoint(eager=True)


def test_backfill_row_equals_daily_run_of_next_day(spark, sf_dir, backfill):
    tables = Sources(spark, sf_dir)
    for x in (LO, dt.date(2026, 12, 17), HI):
        daily = report_for(spark, tables, x + dt.timedelta(days=1)).where(F.col("event_day") == F.lit(x))
        assert rows_of_spark(daily) == rows_of_spark(backfill.where(F.col("event_day") == F.lit(x)))


def test_rolling_strategies_agree(spark, sf_dir):
    tables = Sources(spark, sf_dir)
    window = day_range(LO, HI)
    a = build_report(spark, tables, window, rolling_method="explode")
    b = build_report(spark, tables, window, rolling_method="delta")
    c = build_report(spark, tables, window, rolling_method="range_join")
    assert rows_of_spark(a) == rows_of_spark(b) == rows_of_spark(c)


def test_backfill_keys_are_unique_and_calendar_complete(spark, backfill):
    assert backfill.count() == backfill.select("event_day", "app_name").distinct().count()
    days = (HI - LO).days + 1
    for name in calendar_products():
        assert backfill.where(F.col("app_name") == name).count() == days


def test_resumed_backfill_equals_one_job(spark, sf_dir, backfill):
    work = tempfile.mkdtemp(prefix="resume-")
    tables = Sources(spark, sf_dir)
    job = jobs.ChunkedBackfill(spark, tables, day_range(LO, HI), work, chunk_days=5)
    assert job.run(stop_after=1) is False
    # A stop in the middle of the second chunk leaves an attempt without a commit marker.
    second = job.chunks[1]
    build_report(spark, tables, second).limit(3).write.parquet(f"{job._chunk_dir(second)}/attempt=halfway")
    os.remove(f"{job._chunk_dir(second)}/attempt=halfway/_SUCCESS")
    restarted = jobs.ChunkedBackfill(spark, tables, day_range(LO, HI), work, chunk_days=5)
    assert restarted.finished(second) is None
    assert restarted.run() is True
    assert rows_of_spark(restarted.rows()) == rows_of_spark(backfill)
    table = VersionedTable(spark, f"{work}/kpi_table")
    restarted.publish(table)
    assert rows_of_spark(table.read()) == rows_of_spark(backfill)


def _stored(spark, backfill):
    sentinel = backfill.select(
        "event_day", "app_name", *[F.lit(-1).cast(backfill.schema[c].dataType).alias(c) for c in backfill.columns[2:]]
    )
    undated = sentinel.limit(1).withColumn("event_day", F.lit(None).cast("date"))
    return sentinel.unionByName(undated)


def test_refresh_window_laws(spark, sf_dir, backfill):
    stored = _stored(spark, backfill)
    as_of = dt.date(2026, 12, 20)
    lo = report_window(as_of).lo
    fresh = report_for(spark, Sources(spark, sf_dir), as_of)
    once = replace_window(stored, fresh, lo).checkpoint(eager=True)
    twice = replace_window(once, fresh, lo)
    assert rows_of_spark(once) == rows_of_spark(twice)
    before = F.col("event_day") < F.lit(lo)
    assert rows_of_spark(once.where(before)) == rows_of_spark(stored.where(before))
    assert once.where(F.col("event_day").isNull()).count() == 1
    assert rows_of_spark(once.where(F.col("event_day") >= F.lit(lo))) == rows_of_spark(fresh)


def test_refresh_product_replaces_whole_history(spark, sf_dir, backfill):
    stored = _stored(spark, backfill)
    fresh = report_for(spark, Sources(spark, sf_dir), dt.date(2027, 1, 1))
    once = replace_product(stored, fresh, "Card Table Poker").checkpoint(eager=True)
    twice = replace_product(once, fresh, "Card Table Poker")
    assert rows_of_spark(once) == rows_of_spark(twice)
    poker = once.where(F.col("app_name") == "Card Table Poker")
    assert rows_of_spark(poker) == rows_of_spark(fresh.where(F.col("app_name") == "Card Table Poker"))
    others = ~F.col("app_name").eqNullSafe("Card Table Poker")
    assert rows_of_spark(once.where(others)) == rows_of_spark(stored.where(others))


def test_daily_job_publishes_and_rerun_changes_nothing(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="kpi-")
    tables = Sources(spark, sf_dir)
    table = VersionedTable(spark, root)
    jobs.run_daily(spark, tables, table, dt.date(2026, 12, 30))
    first = rows_of_spark(table.read())
    jobs.run_daily(spark, tables, table, dt.date(2026, 12, 30))
    assert rows_of_spark(table.read()) == first
    assert [n for n, ok, _ in table.versions() if ok] == [1, 2]


def test_checks_find_planted_faults_and_stop_the_publish(spark, sf_dir):
    rows = report_for(spark, Sources(spark, sf_dir), dt.date(2027, 1, 1)).checkpoint(eager=True)
    window = report_window(dt.date(2027, 1, 1))
    assert jobs.kpi_checks(spark, rows).count() == 0
    day = F.col("event_day") == F.lit(dt.date(2026, 12, 30))
    faulty = rows.where(~((F.col("app_name") == "Peak Patience") & day)).unionByName(
        rows.where((F.col("app_name") == "PlayHub Web") & day)
    ).withColumn(
        "daily_active_users",
        F.when((F.col("app_name") == "Cash Clash") & day, F.col("monthly_active_users") + 5).otherwise(F.col("daily_active_users")),
    )
    found = {(r.check_name, r.event_day, r.app_name) for r in jobs.kpi_checks(spark, faulty).collect()}
    assert found == {
        ("duplicate_key", dt.date(2026, 12, 30), "PlayHub Web"),
        ("missing_day", dt.date(2026, 12, 30), "Peak Patience"),
        ("dau_above_mau", dt.date(2026, 12, 30), "Cash Clash"),
    }
    from daybook.operators.checks import assert_kpis

    with pytest.raises(KpiCheckFailed):
        assert_kpis(spark, faulty, calendar_products(CATALOGUE), window)


def test_replay_rows_come_from_their_last_restatement(spark, sf_dir):
    first, last = dt.date(2026, 12, 26), dt.date(2026, 12, 29)
    root = tempfile.mkdtemp(prefix="replay-")
    final = jobs.daily_run_replay(spark, sf_dir, first, last, table_root=root)
    days = {r.event_day for r in final.select("event_day").distinct().collect()}
    assert days == {first - dt.timedelta(days=3) + dt.timedelta(days=i) for i in range((last - first).days + 3)}
    assert final.count() == final.select("event_day", "app_name").distinct().count()
    tables = Sources(spark, sf_dir)
    site = tables["site_events"]
    for x in (first - dt.timedelta(days=3), last - dt.timedelta(days=1)):
        as_of = min(x + dt.timedelta(days=3), last)
        cut = site.where(F.col("loaded_at") < F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz"))
        expected = report_for(spark, tables.replace(site_events=cut), as_of).where(F.col("event_day") == F.lit(x))
        assert rows_of_spark(final.where(F.col("event_day") == F.lit(x))) == rows_of_spark(expected)


def test_replay_equals_sequential_daily_runs(spark, sf_dir):
    first, last = dt.date(2026, 12, 20), dt.date(2026, 12, 26)
    fast = jobs.daily_run_replay(spark, sf_dir, first, last, table_root=tempfile.mkdtemp(prefix="replay-fast-"))
    slow = jobs.replay_sequential(spark, sf_dir, first, last, table_root=tempfile.mkdtemp(prefix="replay-slow-"))
    assert rows_of_spark(fast) == rows_of_spark(slow)


def test_replay_matches_sql(spark, sf_dir):
    from tests.oracle import assert_same

    final = jobs.daily_run_replay(spark, sf_dir, table_root=tempfile.mkdtemp(prefix="replay-sql-"))
    assert_same(final, sf_dir, jobs.DAILY_RUN_REPLAY_SQL)


def test_product_policy_replaces_that_products_whole_history(spark, sf_dir, backfill):
    from dataclasses import replace

    products = tuple(replace(p, refresh="product") if p.name == "Card Table Poker" else p for p in CATALOGUE)
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="policy-"))
    table.publish(_stored(spark, backfill))
    as_of = dt.date(2026, 12, 20)
    fresh = report_for(spark, Sources(spark, sf_dir), as_of).checkpoint(eager=True)
    jobs.refresh(spark, table, fresh, report_window(as_of), products)
    out = table.read()
    poker = F.col("app_name") == "Card Table Poker"
    assert rows_of_spark(out.where(poker)) == rows_of_spark(fresh.where(poker))
    lo = report_window(as_of).lo
    others_old = out.where(~poker & (F.col("event_day") < F.lit(lo)))
    assert others_old.count() > 0 and others_old.where(F.col("installs") != -1).count() == 0


def test_late_event_is_counted_on_restatement_and_older_rows_stay(spark, sf_dir):
    from pyspark.sql import Row

    tables = Sources(spark, sf_dir)
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="late-"))
    jobs.run_daily(spark, tables, table, dt.date(2026, 12, 30))
    jobs.run_daily(spark, tables, table, dt.date(2026, 12, 31))
    before = rows_of_spark(table.read())
    # A made-up pageview of a new visitor on Dec 28, arriving after the run of Dec 31.
    late = spark.createDataFrame(
        [Row(event_id=-1, event_time=dt.datetime(2026, 12, 28, 9), event_day=dt.date(2026, 12, 28),
             event_name="pageview", attr1="playhub.example", attr2="/", attr4="late-visitor-0001",
             loaded_at=dt.datetime(2026, 12, 31, 6))],
        tables["site_events"].schema,
    )
    arrived = tables.replace(site_events=tables["site_events"].unionByName(late))
    jobs.run_daily(spark, arrived, table, dt.date(2026, 12, 31))
    after = table.read()
    web = (F.col("app_name") == "PlayHub Web") & (F.col("event_day") == F.lit(dt.date(2026, 12, 28)))
    old = {(r[0], r[1]): r for r in before}
    row = after.where(web).first()
    assert row.daily_active_users == old[("2026-12-28", "PlayHub Web")][3] + 1
    older = F.col("event_day") < F.lit(dt.date(2026, 12, 28))
    assert rows_of_spark(after.where(older)) == [r for r in before if r[0] < "2026-12-28"]


def test_replay_never_sends_users_once_per_run(spark, sf_dir):
    """Users are dealt out by their own active days; copies per covered day and run would outgrow the source."""
    actives = jobs._site_actives_by_run(Sources(spark, sf_dir), LO, HI)
    dealt = re.findall(r"Exchange hashpartitioning\((.*?)\)", actives._jdf.queryExecution().executedPlan().toString())
    by_user = [keys for keys in dealt if "user_id" in keys]
    assert by_user and not any("run#" in keys or "x#" in keys for keys in by_user)


def test_replayed_actives_of_late_visits(spark):
    """Made-up visits, some loaded days or weeks late, against a plain count per run and day."""
    day = lambda n: dt.date(2026, 11, 1) + dt.timedelta(days=n)
    visits = [("a", 0, 0), ("a", 2, 9), ("a", 5, 5), ("b", 3, 5), ("b", 4, 40), ("c", 1, 33), ("c", 36, 37), ("d", 39, 39), ("d", 39, 45)]
    midnight = lambda n: dt.datetime.combine(day(n), dt.time())
    rows = [(day(d), midnight(d), "pageview", "playhub.example", user, midnight(loaded)) for user, d, loaded in visits]
    schema = "event_day date, event_time timestamp_ntz, event_name string, attr1 string, attr4 string, loaded_at timestamp_ntz"
    found = jobs._site_actives_by_run({"site_events": spark.createDataFrame(rows, schema)}, day(2), day(42))
    expected = {}
    for run in range(2, 43):
        for x in range(run - 3, run):
            users = lambda since: len({u for u, d, loaded in visits if since <= d <= x and loaded < run})
            if users(x - 29):
                expected[day(run), day(x)] = (users(x - 29), users(x))
    assert {(r.run, r.event_day): (r.monthly_active_users, r.daily_active_users or 0) for r in found.collect()} == expected
