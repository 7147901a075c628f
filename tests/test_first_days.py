"""The first-day index: equal to a full reading whatever the deliveries, and reading only new ones."""

import datetime as dt
import random

from daybook.functions.calendar import day_range
from daybook.operators import first_days
from daybook.plans import catalogue as cat
from daybook.plans import daily
from daybook.sources.schemas import SCHEMAS
from daybook.sources.tables import Sources
from oracle import assert_same, rows_of_spark

DAY = dt.date(2026, 12, 1)


def test_index_of_the_tables(spark, sf_dir):
    assert_same(daily.first_day_index(spark, sf_dir), sf_dir, daily.FIRST_DAY_INDEX_SQL)
    assert_same(daily.installs_first_seen(spark, sf_dir), sf_dir, daily.INSTALLS_FIRST_SEEN_SQL)


def test_deliveries_in_any_order(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, *range(30)]), DAY + dt.timedelta(days=rng.randrange(40)), rng.choice(["web", "web", "Web", None]))
        for _ in range(300)
    ]
    read = []
    some = first_days.read_files
    monkeypatch.setattr(first_days, "read_files", lambda *a: read.append(len(a[3])) or some(*a))
    path = str(tmp_path / "web_history.parquet")
    for first in (200, 0, 100, 0):  # later rows first, and one delivery twice
        part = spark.createDataFrame(rows[first : first + 100], SCHEMAS["web_history"])
        part.coalesce(1).write.mode("append").parquet(path)
        index = daily.first_day_index(spark, str(tmp_path))
        whole = first_days.first_days(Sources(spark, str(tmp_path))["web_history"], cat.WEB.installs)
        assert rows_of_spark(index) == rows_of_spark(whole)
    assert read == [1, 1, 1]
    installs = daily.installs_first_seen(spark, str(tmp_path), DAY, DAY + dt.timedelta(days=9))
    expected = whole.where(day_range(DAY, DAY + dt.timedelta(days=9)).contains(whole.first_day)).groupBy("first_day").count()
    assert rows_of_spark(installs) == rows_of_spark(expected)
    assert read == [1, 1, 1]
    assert "web_history" not in "".join(installs.inputFiles())
