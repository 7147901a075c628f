"""Stream jobs end on the same figures as their batch counterparts, and restarts
neither lose nor repeat rows."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from daybook.operators.activity import daily_active
from daybook.plans import catalogue as cat
from daybook.plans import daily, engagement, site
from daybook.sources.schemas import SCHEMAS
from daybook.sources.tables import SchemaMismatch
from daybook.streaming import jobs as s
from tests.oracle import assert_same, rows_of_spark


def _same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


def test_stream_dau_equals_batch_dau(spark, sf_dir):
    streamed = s.stream_dau(spark, sf_dir)
    batch = daily_active(engagement.full_activity(spark, sf_dir)).where(F.col("app").isin("PlayHub Web", "Cash Clash"))
    _same(streamed, batch)


def test_stream_activity_dedup_equals_full_set(spark, sf_dir):
    from daybook.operators.activity import unify_activity
    from daybook.plans import catalogue as cat
    from daybook.sources.tables import Sources

    streamed = s.stream_activity_dedup(spark, sf_dir)
    assert streamed.count() == streamed.distinct().count()
    _same(streamed, unify_activity(Sources(spark, sf_dir), cat.ACTIVITY_FEEDS, None))


def test_stream_late_audit_equals_late_arrivals(spark, sf_dir):
    batch = site.late_arrivals(spark, sf_dir).where(F.col("late_events") > 0).select(
        "attr1", "event_day", "late_events", "late_pageviews"
    )
    _same(s.stream_late_audit(spark, sf_dir), batch)


def test_stream_first_seen_equals_batch(spark, sf_dir):
    batch = daily.installs_first_seen(spark, sf_dir, lo=dt.date(1900, 1, 1), hi=dt.date(2999, 12, 31))
    _same(s.stream_first_seen(spark, sf_dir), batch)


def test_stream_bookings_counts_each_transaction_once(spark, sf_dir):
    assert_same(s.stream_bookings(spark, sf_dir), sf_dir, s.STREAM_BOOKINGS_SQL)


def test_stream_ad_revenue(spark, sf_dir):
    assert_same(s.stream_ad_revenue(spark, sf_dir), sf_dir, s.STREAM_AD_REVENUE_SQL)


def test_stream_holdback_bookings(spark, sf_dir):
    assert_same(s.stream_holdback_bookings(spark, sf_dir), sf_dir, s.STREAM_HOLDBACK_BOOKINGS_SQL)


def test_restart_with_new_files_neither_loses_nor_repeats(spark, sf_dir):
    """Site events arrive as three files; the job runs after the first and again after
    the rest, on the same checkpoint, and ends on the batch figures."""
    root = tempfile.mkdtemp(prefix="stream-restart-")
    events = spark.read.parquet(f"{sf_dir}/site_events.parquet")
    parts = events.withColumn("part", F.pmod(F.col("event_id"), F.lit(3)))
    table = f"{root}/site_events.parquet"
    parts.where("part = 0").drop("part").coalesce(1).write.parquet(table)
    work = f"{root}/work"
    first = s.stream_dau(spark, root, work=work).count()
    assert first > 0
    parts.where("part > 0").drop("part").coalesce(2).write.mode("append").parquet(table)
    again = s.stream_dau(spark, root, work=work)
    batch = s.stream_dau(spark, sf_dir)
    _same(again, batch)
    rerun = s.stream_dau(spark, root, work=work)
    _same(rerun, batch)


def test_stream_kpis_end_on_the_backfill_rows(spark, sf_dir):
    from daybook.functions.calendar import day_range
    from daybook.plans.report import build_report
    from daybook.sources.tables import Sources

    lo, hi = dt.date(2026, 12, 20), dt.date(2026, 12, 31)
    streamed = s.stream_kpis(spark, sf_dir, lo=lo, hi=hi)
    assert streamed.count() == streamed.select("event_day", "app_name").distinct().count()
    _same(streamed, build_report(spark, Sources(spark, sf_dir), day_range(lo, hi)))


def test_stream_first_seen_moves_a_user_to_an_earlier_day(spark):
    """Made-up presence rows arrive in two files; the second brings an earlier web day."""
    root = tempfile.mkdtemp(prefix="first-seen-")
    table = f"{root}/web_history.parquet"
    schema = "user_id long, event_day date, platform string"
    later = [(1, dt.date(2026, 12, 10), "web"), (2, dt.date(2026, 12, 10), "web"), (3, dt.date(2026, 12, 11), "mobile")]
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(table)
    work = f"{root}/work"
    first = {r.event_day: r.installs for r in s.stream_first_seen(spark, root, work=work).collect()}
    assert first == {dt.date(2026, 12, 10): 2}
    earlier = [(1, dt.date(2026, 12, 1), "web"), (3, dt.date(2026, 12, 12), "web"), (2, dt.date(2026, 12, 20), "web")]
    spark.createDataFrame(earlier, schema).coalesce(1).write.mode("append").parquet(table)
    final = {r.event_day: r.installs for r in s.stream_first_seen(spark, root, work=work).collect()}
    assert final == {dt.date(2026, 12, 1): 1, dt.date(2026, 12, 10): 1, dt.date(2026, 12, 12): 1}


@pytest.mark.parametrize(
    "job,sql",
    [
        (s.stream_dau, s.STREAM_DAU_SQL),
        (s.stream_activity_dedup, s.STREAM_ACTIVITY_DEDUP_SQL),
        (s.stream_first_seen, s.STREAM_FIRST_SEEN_SQL),
        (s.stream_late_audit, s.STREAM_LATE_AUDIT_SQL),
    ],
    ids=["stream_dau", "stream_activity_dedup", "stream_first_seen", "stream_late_audit"],
)
def test_stream_final_content_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


DAY = dt.date(2026, 12, 10)
NOON = dt.datetime(2026, 12, 10, 12)


def _tables(spark, **rows):
    """A new folder with the named source tables, holding made-up rows; columns not named are NULL."""
    root = tempfile.mkdtemp(prefix="made-up-")
    for name, given in rows.items():
        full = [tuple(row.get(column) for column in SCHEMAS[name].fieldNames()) for row in given]
        spark.createDataFrame(full, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(frame):
    return sorted(tuple(row) for row in frame.collect())


def test_stream_activity_dedup_writes_a_repeated_session_once(spark):
    played = {"app": "Peak Patience", "event_day": DAY, "synthetic_id": "a", "session_count": 1}
    root = _tables(spark, site_events=[], mobile_activity=[played, played], canvas_activity=[], bingo_activity=[])
    assert _rows(s.stream_activity_dedup(spark, root)) == [("Peak Patience", DAY, "a")]


def test_stream_keys_lie_in_rocksdb_without_any_settings(spark, tmp_path):
    played = {"app": "Peak Patience", "event_day": DAY, "synthetic_id": "a", "session_count": 1}
    root = _tables(spark, site_events=[], mobile_activity=[played], canvas_activity=[], bingo_activity=[])
    before = spark.conf.getAll
    s.stream_activity_dedup(spark, root, work=str(tmp_path))
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert spark.conf.getAll == before


def test_stream_ad_revenue_counts_repeated_rows_and_drops_unnamed_vendors(spark):
    ad = {"event_date": NOON, "app": "peak patience", "vendor": "made-up vendor", "revenue": Decimal("1.50")}
    root = _tables(spark, ad_daily=[ad, ad, ad | {"vendor": None}])
    assert _rows(s.stream_ad_revenue(spark, root)) == [("Peak Patience", DAY, Decimal("3.00"))]


def test_stream_bookings_counts_a_redelivered_payment_once(spark):
    paid = {"transaction_id": "t1", "event_day": DAY, "app": "Made-up App", "amount_paid_usd": Decimal("2.00")}
    root = _tables(spark, direct_payments=[], mobile_payments=[paid, paid, paid | {"transaction_id": "t2"}])
    assert _rows(s.stream_bookings(spark, root)) == [("Made-up App", DAY, Decimal("4.00"))]


def test_stream_dau_counts_a_visitor_who_is_reported_late(spark):
    view = {"event_day": DAY, "event_time": NOON, "event_name": "pageview", "attr1": "playhub.example", "loaded_at": NOON}
    late = view | {"attr4": "b", "loaded_at": NOON + dt.timedelta(days=9)}
    root = _tables(spark, site_events=[view | {"attr4": "a"}, view | {"attr4": "a"}, late])
    assert _rows(s.stream_dau(spark, root)) == [("PlayHub Web", DAY, 2)]


def test_stream_first_seen_counts_web_presence_only(spark):
    seen = {"user_id": 1, "event_day": DAY, "platform": "web"}
    root = _tables(spark, web_history=[seen, seen, seen | {"user_id": 2, "platform": "mobile"}, seen | {"user_id": None}])
    assert _rows(s.stream_first_seen(spark, root)) == [(DAY, 1)]


def test_first_days_logged_before_a_stop_are_counted_once_on_replay(spark, tmp_path):
    """Made-up users; the second batch stopped after its moves were logged, before they were counted."""
    sink = s.FirstDaySink(spark, str(tmp_path))
    first = spark.createDataFrame([(1, DAY), (2, DAY)], "user_id long, event_day date")
    second = spark.createDataFrame([(1, DAY - dt.timedelta(days=1)), (2, DAY + dt.timedelta(days=1)), (3, DAY)], first.schema)
    sink(first, 0)
    counted, sink.installs = sink.installs, lambda moves, batch_id: None
    sink(second, 1)
    sink.installs = counted
    for _ in range(2):
        sink(second, 1)
        assert _rows(sink.installs.read()) == [(DAY - dt.timedelta(days=1), 1), (DAY, 2)]


def test_stream_holdback_bookings_leave_out_listed_devices(spark):
    bought = {"event_day": DAY, "event_type_id": 10, "attr9": "5.00", "attr24": "free"}
    root = _tables(spark, server_events=[bought, bought | {"attr24": "held"}], holdback_ids=[{"hold_back_id": "held"}])
    assert _rows(s.stream_holdback_bookings(spark, root)) == [(DAY, Decimal("5.00"))]


def test_stream_kpis_refuse_a_source_without_its_declared_columns(spark):
    root = _tables(spark, holdback_ids=[])
    spark.createDataFrame([(1,)], "event_id long").write.parquet(f"{root}/site_events.parquet")
    with pytest.raises(SchemaMismatch, match="missing column event_day"):
        s.stream_kpis(spark, root)


def test_stream_kpis_have_zeros_for_days_and_products_without_events(spark):
    """One made-up payment and no other event: all days of the range still have their rows."""
    from daybook.functions.calendar import day_range
    from daybook.plans.report import build_report
    from daybook.sources.tables import Sources

    paid = {"transaction_id": "t1", "event_day": DAY, "app": "Peak Patience", "amount_paid_usd": Decimal("2.00")}
    root = _tables(spark, **({name: [] for name in SCHEMAS} | {"mobile_payments": [paid]}))
    lo, hi = DAY - dt.timedelta(days=1), DAY + dt.timedelta(days=1)
    streamed = s.stream_kpis(spark, root, lo=lo, hi=hi)
    assert streamed.count() == 3 * len(cat.calendar_products())
    _same(streamed, build_report(spark, Sources(spark, root), day_range(lo, hi)))


def test_stream_late_audit_counts_from_the_third_midnight_on(spark):
    closes = dt.datetime(2026, 12, 13)
    event = {"event_day": DAY, "event_name": "pageview", "attr1": "made-up.example"}
    root = _tables(spark, site_events=[event | {"loaded_at": closes}, event | {"loaded_at": closes - dt.timedelta(seconds=1)}])
    assert _rows(s.stream_late_audit(spark, root)) == [("made-up.example", DAY, 1, 1)]
