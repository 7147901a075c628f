"""The stored activity set: written once, kept up to date from new files only, and always whole."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybook.functions.calendar import day_range
from daybook.operators import activity_store
from daybook.operators.activity import unify_activity
from daybook.plans import catalogue as cat
from daybook.plans import daily, engagement, jobs, revenue
from daybook.sources.schemas import SCHEMAS
from daybook.sources.tables import Sources, read_table
from oracle import assert_same, rows_of_spark

DAY = dt.date(2026, 12, 31)
FEEDS = sorted({feed.table for feed in cat.ACTIVITY_FEEDS})


@pytest.fixture
def folder(tiny_dir, tmp_path):
    """A folder with copies of the small tables, each a folder that can take more files."""
    for name in SCHEMAS:
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(Path(tiny_dir) / f"{name}.parquet", tmp_path / f"{name}.parquet" / "part-0.parquet")
    return str(tmp_path)


@pytest.fixture
def reads(monkeypatch):
    """Each reading of source files: the days and the number of files."""
    found = []
    read = activity_store.ActivityStore.built
    monkeypatch.setattr(
        activity_store.ActivityStore, "built",
        lambda self, parts, days, files: found.append((days, len(files))) or read(self, parts, days, files),
    )
    return found


def test_one_reading_serves_all_later_jobs(spark, folder, tiny_dir, reads):
    assert_same(daily.activity_union(spark, folder), tiny_dir, daily.ACTIVITY_UNION_SQL)
    assert reads == [(daily.activity_window_for(dt.date(2027, 1, 1)), len(FEEDS))]
    for job in (daily.dau, daily.rolling_mau, daily.kpi_web, jobs.daily_kpis, engagement.approx_mau):
        job(spark, folder).count()
        assert not [f for f in daily.dau(spark, folder).inputFiles() if "_activity" in f or "site_events" in f]
    assert [files for days, files in reads if days.hi > DAY - dt.timedelta(days=34)][1:] == []


def test_new_changed_and_removed_files(spark, folder, reads):
    window = day_range(dt.date(2026, 12, 20), DAY)
    stored = lambda days=window: rows_of_spark(activity_store.activity_of(spark, Sources(spark, folder), cat.ACTIVITY_FEEDS, days))
    computed = lambda days=window: rows_of_spark(unify_activity(Sources(spark, folder), cat.ACTIVITY_FEEDS, days))
    assert stored() == computed()
    repeated = read_table(spark, folder, "mobile_activity").withColumn("app", F.lit("Peak Patience")).limit(500)
    repeated.union(repeated).coalesce(1).write.mode("append").parquet(f"{folder}/mobile_activity.parquet")
    assert stored() == computed()
    assert reads[1:] == [(window, 1)]
    longer = day_range(dt.date(2026, 12, 10), DAY)
    assert stored(longer) == computed(longer)
    assert reads[2:] == [(day_range(dt.date(2026, 12, 10), dt.date(2026, 12, 19)), len(FEEDS) + 1)]
    Path(folder, "mobile_activity.parquet", "part-0.parquet").unlink()
    assert stored() == computed()
    assert reads[3:] == [(window, len(FEEDS))]


def test_tables_given_as_frames_are_not_stored(spark, folder, reads):
    tables = Sources(spark, folder)
    window = day_range(DAY, DAY)
    few = tables.replace(site_events=tables["site_events"].limit(0))
    assert activity_store.activity_of(spark, few, cat.ACTIVITY_FEEDS, window).where("app = 'PlayHub Web'").count() == 0
    activity_store.activity_of(spark, few.replace(holdback_ids=tables["holdback_ids"]), cat.ACTIVITY_FEEDS, window)
    assert not reads


def test_tables_partitioned_by_day(spark, tiny_dir, tmp_path):
    by_day = {"site_events": "event_day", "mobile_activity": "event_day", "mobile_payments": "event_day", "server_events": "event_type_id"}
    for name in SCHEMAS:
        if name in by_day:
            table = read_table(spark, tiny_dir, name).repartition(2, by_day[name])
            table.write.partitionBy(by_day[name]).parquet(str(tmp_path / f"{name}.parquet"))
        else:
            (tmp_path / f"{name}.parquet").symlink_to(Path(tiny_dir) / f"{name}.parquet")
    assert rows_of_spark(jobs.daily_kpis(spark, str(tmp_path))) == rows_of_spark(jobs.daily_kpis(spark, tiny_dir))
    # every row is drawn on its own, also where files of different days have the same name
    single = read_table(spark, str(tmp_path), "mobile_payments").groupBy("event_day").count().where("count = 1")
    half = revenue.sample_payments(spark, str(tmp_path), fraction=0.5)
    assert 0 < half.join(single, "event_day").count() < single.count()
