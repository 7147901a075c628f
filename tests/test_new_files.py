"""Tables that grow while a session lives: new files are seen, and every file's columns are checked."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybook.functions.calendar import day_range
from daybook.operators.table import list_children
from daybook.plans import daily, jobs
from daybook.sources.schemas import SCHEMAS
from daybook.sources.tables import SchemaMismatch, Sources, read_table
from oracle import rows_of_spark

DAY = dt.date(2026, 12, 31)


@pytest.fixture
def growing(spark, tiny_dir, tmp_path):
    """A folder with the small tables, of which mobile_activity takes more files."""
    for name in SCHEMAS:
        if name != "mobile_activity":
            (tmp_path / f"{name}.parquet").symlink_to(Path(tiny_dir) / f"{name}.parquet")
    read_table(spark, tiny_dir, "mobile_activity").write.parquet(str(tmp_path / "mobile_activity.parquet"))
    return str(tmp_path)


def add_players(spark, folder, n):
    columns = {"app": F.lit("Peak Patience"), "event_day": F.lit(DAY), "synthetic_id": F.concat(F.lit("new-"), "id")}
    new = spark.range(n).select(
        *[columns.get(f.name, F.lit(0 if f.name == "session_count" else None)).cast(f.dataType).alias(f.name)
          for f in SCHEMAS["mobile_activity"].fields]
    )
    new.write.mode("append").parquet(f"{folder}/mobile_activity.parquet")


def players(rows):
    found = {(r["app"] if "app" in r else r["app_name"], r.event_day): r.daily_active_users for r in rows.collect()}
    return found.get(("Peak Patience", DAY), 0)


def kept_sets(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


@pytest.mark.parametrize("job", [daily.dau, daily.kpi_solitaire, jobs.daily_kpis])
def test_new_players_count_in_the_same_session(spark, growing, job):
    kept = kept_sets(spark)
    before = players(job(spark, growing))
    add_players(spark, growing, 50)
    assert players(job(spark, growing)) == before + 50
    assert kept_sets(spark) == kept


def test_every_file_needs_the_declared_columns(spark, tmp_path):
    path = str(tmp_path / "holdback_ids.parquet")
    good = spark.createDataFrame([], SCHEMAS["holdback_ids"])
    good.write.parquet(path)
    assert read_table(spark, str(tmp_path), "holdback_ids").count() == 0
    good.drop("hold_back_id").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column hold_back_id"):
        read_table(spark, str(tmp_path), "holdback_ids")


def test_files_are_checked_in_a_store_that_only_spark_opens(spark, tmp_path):
    """A view file system is known to Spark's readers, but not to pyarrow."""
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.made-up.link./in", f"file://{tmp_path}")
    good = spark.createDataFrame([("a", DAY, None)], SCHEMAS["holdback_ids"]).coalesce(1)
    path = str(tmp_path / "holdback_ids.parquet")
    for rows in (1, 2):
        good.write.mode("append").parquet(path)
        assert read_table(spark, "viewfs://made-up/in", "holdback_ids").count() == rows
    good.drop("hold_back_id").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column hold_back_id"):
        read_table(spark, "viewfs://made-up/in", "holdback_ids")


def test_every_file_needs_the_declared_types(spark, tmp_path):
    path = str(tmp_path / "holdback_ids.parquet")
    good = spark.createDataFrame([], SCHEMAS["holdback_ids"])
    good.write.parquet(path)
    good.withColumn("added_on", F.lit("yesterday")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "holdback_ids")


def test_backfill_resumed_with_a_longer_range(spark, tiny_dir, tmp_path):
    tables, lo = Sources(spark, tiny_dir), dt.date(2026, 12, 8)
    first, longer = day_range(lo, dt.date(2026, 12, 10)), day_range(lo, dt.date(2026, 12, 12))
    assert jobs.ChunkedBackfill(spark, tables, first, str(tmp_path), chunk_days=3).run()
    again = jobs.ChunkedBackfill(spark, tables, longer, str(tmp_path), chunk_days=3)
    assert again.finished(again.chunks[0]) and again.run()
    assert rows_of_spark(again.rows()) == rows_of_spark(jobs.kpi_backfill(spark, tiny_dir, longer.lo, longer.hi))


def test_repeated_backfill_call_continues_in_its_folder(spark, growing):
    from daybook.session import lasting_dir

    folder = f"{lasting_dir(spark)}/daybook/backfill_resume"
    run = lambda: rows_of_spark(jobs.backfill_resume(spark, growing, dt.date(2026, 12, 30), DAY))
    before, known = run(), set(list_children(spark, folder))
    assert run() == before
    assert set(list_children(spark, folder)) == known
    add_players(spark, growing, 5)
    assert run() != before
