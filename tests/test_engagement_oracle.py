"""Engagement history jobs against their plain-SQL statements."""

import pytest

from daybook.plans import engagement as e
from tests.oracle import assert_same

CASES = [
    ("rolling_active_window", e.rolling_active_window, e.ROLLING_ACTIVE_WINDOW_SQL),
    ("wau", e.wau, e.WAU_SQL),
    ("mau_history", e.mau_history, e.MAU_HISTORY_SQL),
    ("dau_mau_ratio", e.dau_mau_ratio, e.DAU_MAU_RATIO_SQL),
    ("first_seen_all_products", e.first_seen_all_products, e.FIRST_SEEN_ALL_PRODUCTS_SQL),
    ("retention_cohorts", e.retention_cohorts, e.RETENTION_COHORTS_SQL),
    ("reactivated_users", e.reactivated_users, e.REACTIVATED_USERS_SQL),
    ("platform_dau", e.platform_dau, e.PLATFORM_DAU_SQL),
    ("sessions_per_user", e.sessions_per_user, e.SESSIONS_PER_USER_SQL),
    ("canvas_engagement", e.canvas_engagement, e.CANVAS_ENGAGEMENT_SQL),
    ("bingo_platform_split", e.bingo_platform_split, e.BINGO_PLATFORM_SPLIT_SQL),
    ("install_reconciliation", e.install_reconciliation, e.INSTALL_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def _within(approx, exact, pct, small):
    return abs(approx - exact) <= (small if exact < 100 else pct * exact)


def test_approx_mau_within_three_percent(spark, sf_dir):
    exact = {(r.app, r.event_day): r.monthly_active_users for r in e.mau_history(spark, sf_dir).collect()}
    approx = {(r.app, r.event_day): r.approx_monthly_active_users for r in e.approx_mau(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k], 0.03, 3) for k in exact)


def test_approx_dau_within_two_percent(spark, sf_dir):
    from daybook.operators.activity import daily_active

    exact = {(r.app, r.event_day): r.daily_active_users for r in daily_active(e.full_activity(spark, sf_dir)).collect()}
    approx = {(r.app, r.event_day): r.approx_daily_active_users for r in e.approx_dau(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k], 0.02, 2) for k in exact)
