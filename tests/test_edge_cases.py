"""Hand-built rows for the rules the sample tables exercise only rarely.

All rows here are made up for the tests. The report runs as of 2027-01-01, so
the report days are 2026-12-29, 30 and 31.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook.functions.calendar import day_range, report_window
from daybook.operators.activity import daily_active, rolling_active, unify_activity
from daybook.operators.exclusion import exclude_ids
from daybook.plans import catalogue as cat
from daybook.plans.report import build_report
from daybook.sources.schemas import SCHEMAS
from daybook.sources.tables import Sources

AS_OF = dt.date(2027, 1, 1)
D = dt.date


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def empty_tables(spark, **given):
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    tables.update(given)
    return Sources(spark, None, tables)


def mobile(app, day, device):
    return (app, day, device, "ios", 1)


def by_key(rows, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in rows}
    return {tuple(r[k] for k in keys): r for r in rows}


def test_window_edges_of_daily_and_thirty_day_actives(spark):
    app = "Peak Patience"
    rows = [
        mobile(app, D(2026, 11, 29), "a"),  # 30 days before Dec 28: outside every report day's window
        mobile(app, D(2026, 11, 30), "b"),  # first day of Dec 29's window, last day inside it
        mobile(app, D(2026, 12, 29), "c"),
        mobile(app, D(2026, 12, 29), None),
        mobile(app, D(2026, 12, 31), "c"),
        mobile(app, D(2026, 12, 31), "d"),
        mobile(app, D(2027, 1, 1), "e"),  # the run day itself is not reported
    ]
    tables = empty_tables(spark, mobile_activity=frame(spark, "mobile_activity", rows))
    out = by_key(build_report(spark, tables, report_window(AS_OF), (cat.SOLITAIRE,)).collect(), "event_day")
    assert [out[D(2026, 12, d)].daily_active_users for d in (29, 30, 31)] == [1, 0, 2]
    assert [out[D(2026, 12, d)].monthly_active_users for d in (29, 30, 31)] == [2, 1, 2]


def test_repeated_activity_and_other_products_change_nothing(spark):
    rows = [mobile("Peak Patience", D(2026, 12, 30), "x")] * 3 + [mobile("Lucky Harbor Casino", D(2026, 12, 30), "x")]
    tables = empty_tables(spark, mobile_activity=frame(spark, "mobile_activity", rows))
    activity = unify_activity(tables, cat.ACTIVITY_FEEDS, day_range(D(2026, 12, 1), D(2026, 12, 31)))
    assert sorted((r.app, r.user_id) for r in activity.collect()) == [("Lucky Harbor Casino", "x"), ("Peak Patience", "x")]


def test_ids_equal_in_their_first_80_characters_are_one_user(spark):
    stem = "d" * 80
    rows = [mobile("Peak Patience", D(2026, 12, 30), stem + "1"), mobile("Peak Patience", D(2026, 12, 30), stem + "2")]
    tables = empty_tables(spark, mobile_activity=frame(spark, "mobile_activity", rows))
    activity = unify_activity(tables, cat.ACTIVITY_FEEDS)
    assert [r.daily_active_users for r in daily_active(activity).collect()] == [1]


def test_labels_are_case_and_space_sensitive(spark):
    day = D(2026, 12, 30)
    rows = [mobile(label, day, "z") for label in ("peak patience", " Peak Patience", "Peak Patience ")]
    tables = empty_tables(spark, mobile_activity=frame(spark, "mobile_activity", rows))
    assert unify_activity(tables, cat.ACTIVITY_FEEDS).count() == 0


def test_missing_device_counts_as_web_but_mobile_does_not(spark):
    t = dt.datetime(2026, 12, 30, 10)
    rows = [
        ("t1", "playhub.example", D(2026, 12, 30), t, 1, 10, "web", 8),
        ("t2", "playhub.example", D(2026, 12, 30), t, 2, 5, None, 8),
        ("t3", "playhub.example", D(2026, 12, 30), t, 3, 7, "mobile", 8),
        ("t4", "playhub.example", D(2026, 12, 30), t, 4, None, "web", 8),
        ("t5", "playhub.example", D(2026, 12, 30), t, 5, 3, "WEB", 8),
    ]
    rows = [r[:5] + (None if r[5] is None else Decimal(r[5]),) + r[6:] for r in rows]
    tables = empty_tables(spark, direct_payments=frame(spark, "direct_payments", rows))
    out = by_key(build_report(spark, tables, report_window(AS_OF), (cat.WEB,)).collect(), "event_day")
    assert float(out[D(2026, 12, 30)].transactional_bookings) == 15.0
    assert float(out[D(2026, 12, 29)].transactional_bookings) == 0.0


def test_ad_vendor_rules_and_shared_mobile_rule(spark):
    t = dt.datetime(2026, 12, 30, 7)
    rows = [
        (t, "lucky harbor", "ios", "Mopix", "p", "us", 10, Decimal(3)),
        (t, "lucky harbor", "ios", "Cubeads", "p", "us", 10, Decimal(4)),
        (t, "lucky harbor", "ios", None, "p", "us", 10, Decimal(5)),
        (t, "lucky harbor", "ios", "cubeads", "p", "us", 10, Decimal(6)),
        (t, "lucky harbor", None, "Mopix", "p", "us", 10, Decimal(7)),
        (t, "lucky harbor", "social", "Mopix", "p", "us", 10, Decimal(8)),
    ]
    tables = empty_tables(spark, ad_daily=frame(spark, "ad_daily", rows))
    products = (cat.MOBILE, cat.CASH, cat.CANVAS)
    out = by_key(build_report(spark, tables, report_window(AS_OF), products).collect(), "app_name", "event_day")
    assert float(out[("Lucky Harbor Casino", D(2026, 12, 30))].advertising_revenue) == 9.0
    assert float(out[("Cash Clash", D(2026, 12, 30))].advertising_revenue) == 9.0
    assert float(out[("PlayHub Social", D(2026, 12, 30))].advertising_revenue) == 8.0


def test_first_web_day_uses_all_history(spark):
    rows = [
        (1, D(2020, 5, 1), "web"), (1, D(2026, 12, 29), "web"),
        (2, D(2026, 1, 1), "mobile"), (2, D(2026, 12, 29), "web"),
        (3, D(2026, 12, 30), "Web"), (None, D(2026, 12, 30), "web"),
    ]
    tables = empty_tables(spark, web_history=frame(spark, "web_history", rows))
    out = by_key(build_report(spark, tables, report_window(AS_OF), (cat.WEB,)).collect(), "event_day")
    assert [out[D(2026, 12, d)].installs for d in (29, 30, 31)] == [1, 0, 0]


def test_party_rules_first_match_and_other_dropped(spark):
    def feed(app, platform, amount):
        return ("party", D(2026, 12, 30), app, platform, "us", Decimal(amount), 1, None, None, None, None, None, None, None)

    rows = [feed("REEL PARTY", "pc", 1), feed("BINGO PARTY", "pc", 2), feed("BINGO PARTY", "kindle", 3),
            feed("BINGO PARTY", "winphone", 4), feed("BINGO PARTY", "hub_pc", 5), feed(None, "PC", 6)]
    tables = empty_tables(spark, studio_metrics=frame(spark, "studio_metrics", rows))
    out = by_key(build_report(spark, tables, report_window(AS_OF), cat.FAMILY).collect(), "app_name")
    assert {k: float(v.transactional_bookings) for k, v in out.items()} == {
        "Reel Party": 1.0, "Bingo Party Canvas": 2.0, "Bingo Party Mobile": 3.0,
    }


def test_feed_products_only_on_feed_days_untracked_metrics_null(spark):
    def disco(day, dau):
        return ("disco", day, "Disco Reels", "ios", "us", None, None, Decimal(1), None, None, None, dau, None, None)

    tables = empty_tables(spark, studio_metrics=frame(spark, "studio_metrics", [disco(D(2026, 12, 29), 4), disco(D(2026, 12, 29), 6)]))
    rows = build_report(spark, tables, report_window(AS_OF), (cat.PARTNER, cat.GRAND)).collect()
    disco_rows = [r for r in rows if r.app_name == "Disco Reels"]
    assert len(disco_rows) == 1 and disco_rows[0].daily_active_users == 10
    assert disco_rows[0].monthly_active_users is None and float(disco_rows[0].advertising_revenue) == 0.0
    grand = [r for r in rows if r.app_name == "Grand Casino"]
    assert len(grand) == 3 and all(r.advertising_revenue is None and r.daily_active_users == 0 for r in grand)


@pytest.mark.parametrize(
    "listed,kept",
    [(["1"], ["2"]), (["1", None], []), ([], ["1", "2", None]), (["1", "1"], ["2"])],
)
def test_not_in_rule(spark, listed, kept):
    rows = spark.createDataFrame([("1",), ("2",), (None,)], "k string")
    blocked = spark.createDataFrame([(x,) for x in listed], "hold_back_id string")
    out = [r.k for r in exclude_ids(rows, "k", blocked, "hold_back_id").collect()]
    assert sorted(out, key=lambda v: (v is None, v)) == kept


def test_malformed_purchase_amount_fails_the_job(spark):
    t = dt.datetime(2026, 12, 30, 1)
    rows = [(1, t, D(2026, 12, 30), 10, "1.99", "dev-1", "v1"), (2, t, D(2026, 12, 30), 10, "free", "dev-2", "v1")]
    tables = empty_tables(spark, server_events=frame(spark, "server_events", rows))
    with pytest.raises(Exception):
        build_report(spark, tables, report_window(AS_OF), (cat.HOLDBACK,)).collect()


def test_rolling_window_of_one_day_is_daily(spark, sf_dir):
    activity = unify_activity(Sources(spark, sf_dir), cat.ACTIVITY_FEEDS).where(F.col("user_id").isNotNull())
    window = day_range(D(2026, 12, 1), D(2026, 12, 31))
    one = rolling_active(activity, window, 1, name="n")
    daily = daily_active(activity, window, name="n")
    assert sorted(one.collect()) == sorted(daily.collect())
    week = {(r.app, r.event_day): r.n for r in rolling_active(activity, window, 7, name="n").collect()}
    assert all(week[k] >= v for k, v in {(r.app, r.event_day): r.n for r in daily.collect()}.items())


def test_odd_tables_run_through_the_daily_report(spark, odd_dir):
    rows = build_report(spark, Sources(spark, odd_dir), report_window(AS_OF)).collect()
    keys = [(r.event_day, r.app_name) for r in rows]
    assert len(keys) == len(set(keys)) and len(keys) >= 21


def test_source_with_changed_type_or_missing_column_fails(spark, tmp_path):
    from daybook.sources.tables import SchemaMismatch, read_table

    changed = spark.createDataFrame([("1", "x")], "hold_back_id string, added_on string")
    changed.write.parquet(str(tmp_path / "holdback_ids.parquet"))
    with pytest.raises(SchemaMismatch, match="added_on is string|missing column reason"):
        read_table(spark, str(tmp_path), "holdback_ids")


def test_tournament_rows_follow_revenue_days(spark):
    from daybook.sources.schemas import OPTIONAL_SCHEMAS

    def opt(name, rows):
        return spark.createDataFrame(rows, OPTIONAL_SCHEMAS[name])

    t = dt.datetime
    results = opt("tournament_results", [
        (t(2026, 12, 29, 20), Decimal("2.50"), "blocks"),
        (t(2026, 12, 29, 21), Decimal("1.50"), "blocks"),
        (t(2026, 12, 30, 9), Decimal("9.00"), None),  # no game name: not counted, no row
        (None, Decimal("4.00"), "blocks"),
        (t(2026, 12, 31, 9), None, "gems"),
    ])
    devices = opt("tournament_devices", [(D(2026, 12, 29), "a"), (D(2026, 12, 29), "a"), (D(2026, 12, 30), "b")])
    activity = opt("tournament_activity", [(D(2026, 12, 20), "a"), (D(2026, 12, 29), "a"), (D(2026, 12, 31), "b")])
    tables = empty_tables(spark, tournament_results=results, tournament_devices=devices, tournament_activity=activity)
    rows = build_report(spark, tables, report_window(AS_OF), (cat.TOURNAMENT,), feeds=(cat.TOURNAMENT_FEED,)).collect()
    out = by_key(rows, "event_day")
    assert set(out) == {D(2026, 12, 29), D(2026, 12, 31)}
    assert float(out[D(2026, 12, 29)].transactional_bookings) == 4.0
    assert float(out[D(2026, 12, 31)].transactional_bookings) == 0.0
    assert out[D(2026, 12, 29)].installs == 1 and out[D(2026, 12, 31)].installs == 0
    assert (out[D(2026, 12, 29)].daily_active_users, out[D(2026, 12, 29)].monthly_active_users) == (1, 1)
    assert (out[D(2026, 12, 31)].daily_active_users, out[D(2026, 12, 31)].monthly_active_users) == (1, 2)
    assert out[D(2026, 12, 29)].advertising_revenue is None
