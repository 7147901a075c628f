"""Each building block of the daily report against its plain-SQL statement."""

import pytest

from daybook.plans import daily
from tests.oracle import assert_same

CASES = [
    ("activity_union", daily.activity_union, daily.ACTIVITY_UNION_SQL),
    ("product_classification", daily.product_classification, daily.PRODUCT_CLASSIFICATION_SQL),
    ("dau", daily.dau, daily.DAU_SQL),
    ("rolling_mau", daily.rolling_mau, daily.ROLLING_MAU_SQL),
    ("bookings", daily.bookings, daily.BOOKINGS_SQL),
    ("ad_revenue", daily.ad_revenue, daily.AD_REVENUE_SQL),
    ("installs_first_seen", daily.installs_first_seen, daily.INSTALLS_FIRST_SEEN_SQL),
    ("installs_registry", daily.installs_registry, daily.INSTALLS_REGISTRY_SQL),
    ("feed_rollup", daily.feed_rollup, daily.FEED_ROLLUP_SQL),
    ("holdback_exclusion", daily.holdback_exclusion, daily.HOLDBACK_EXCLUSION_SQL),
    ("kpi_web", daily.kpi_web, daily.KPI_WEB_SQL),
    ("kpi_canvas", daily.kpi_canvas, daily.KPI_CANVAS_SQL),
    ("kpi_mobile", daily.kpi_mobile, daily.KPI_MOBILE_SQL),
    ("kpi_solitaire", daily.kpi_solitaire, daily.KPI_SOLITAIRE_SQL),
    ("kpi_grand", daily.kpi_grand, daily.KPI_GRAND_SQL),
    ("kpi_cash", daily.kpi_cash, daily.KPI_CASH_SQL),
    ("kpi_family", daily.kpi_family, daily.KPI_FAMILY_SQL),
    ("kpi_poker", daily.kpi_poker, daily.KPI_POKER_SQL),
    ("kpi_partner", daily.kpi_partner, daily.KPI_PARTNER_SQL),
    ("kpi_holdback", daily.kpi_holdback, daily.KPI_HOLDBACK_SQL),
    ("kpi_tournament", daily.kpi_tournament, daily.KPI_TOURNAMENT_SQL),
    ("spine_zero_fill", daily.spine_zero_fill, daily.SPINE_ZERO_FILL_SQL),
    ("driver_days", daily.driver_days, daily.DRIVER_DAYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def test_daily_kpis_matches_sql(spark, sf_dir):
    from daybook.plans import jobs

    assert_same(jobs.daily_kpis(spark, sf_dir), sf_dir, daily.DAILY_KPIS_SQL)


def test_backfill_matches_sql(spark, sf_dir):
    from daybook.plans import jobs

    assert_same(jobs.kpi_backfill(spark, sf_dir), sf_dir, daily.KPI_BACKFILL_SQL)


def test_backfill_ratios_match_sql(spark, sf_dir):
    from daybook.plans import revenue

    assert_same(revenue.arpdau(spark, sf_dir), sf_dir, revenue.ARPDAU_SQL)
    assert_same(revenue.week_over_week(spark, sf_dir), sf_dir, revenue.WEEK_OVER_WEEK_SQL)
