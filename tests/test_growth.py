"""Growth reports against their plain-SQL statements and laws."""

import datetime as dt

import pytest

from daybook.plans import engagement, growth
from tests.oracle import assert_same
from tests.test_payments import write

CASES = [
    (growth.mau_bridge, growth.MAU_BRIDGE_SQL),
    (growth.ad_revenue_drivers, growth.AD_REVENUE_DRIVERS_SQL),
    (growth.acquisition_quality, growth.ACQUISITION_QUALITY_SQL),
    (growth.site_funnel, growth.SITE_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    source_dir = request.getfixturevalue(folder)
    assert_same(job(spark, source_dir), source_dir, sql)


def test_bridge_closes_on_the_monthly_actives(spark, sf_dir):
    rows = growth.mau_bridge(spark, sf_dir).collect()
    assert rows == sorted(rows, key=lambda r: (-r.event_day.toordinal(), r.app))
    assert all(r.opening_users == r.kept_users + r.lost_users for r in rows)
    assert all(r.closing_users == r.kept_users + r.new_users + r.returned_users for r in rows)
    monthly = engagement.mau_history(spark, sf_dir, lo=min(r.event_day for r in rows)).collect()
    assert {(r.event_day, r.app): r.closing_users for r in rows if r.closing_users} == {
        (r.event_day, r.app): r.monthly_active_users for r in monthly
    }


def test_funnel_follows_the_order_of_steps(spark, tmp_path):
    start = dt.datetime(2026, 12, 1, 12)
    # made-up visitors and the hours of their steps
    steps = {
        "all at once": [("pageview", 0), ("signup", 0), ("purchase", 0)],
        "purchase before signup": [("pageview", 0), ("purchase", 1), ("signup", 2)],
        "signup before entry only": [("signup", 0), ("pageview", 1), ("purchase", 2)],
        "second signup counts": [("signup", 0), ("pageview", 1), ("signup", 2), ("purchase", 3), ("signup", 4)],
        "no signup in between": [("signup", 0), ("pageview", 1), ("purchase", 2), ("signup", 3)],
        "never viewed": [("signup", 0), ("purchase", 1)],
    }
    events = [(visitor, name, hour) for visitor, found in steps.items() for name, hour in found]
    rows = [
        {"event_id": n, "event_time": start + dt.timedelta(hours=hour), "event_day": start.date(), "event_name": name, "attr4": visitor, "loaded_at": start}
        for n, (visitor, name, hour) in enumerate(events)
    ]
    folder = write(spark, tmp_path, site_events=rows + rows)
    assert [tuple(r) for r in growth.site_funnel(spark, folder).collect()] == [(None, start.date(), 5, 4, 2)]
