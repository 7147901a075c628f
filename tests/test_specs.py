"""Product specs and day windows reject what cannot be computed."""

import datetime as dt

import pytest

from daybook.functions.calendar import Window, day_range, report_window
from daybook.operators.measure import Measure
from daybook.plans.catalogue import CATALOGUE, calendar_products
from daybook.plans.specs import ACTIVITY, ProductSpec


def test_reversed_day_range_is_an_error():
    with pytest.raises(ValueError):
        day_range("2026-12-31", "2026-12-01")


def test_report_window_is_the_three_days_before_as_of():
    assert report_window("2027-01-01") == Window(dt.date(2026, 12, 29), dt.date(2026, 12, 31))
    assert report_window("2027-01-01").lookback(30).lo == dt.date(2026, 11, 30)


def test_activity_metric_needs_a_label():
    with pytest.raises(ValueError):
        ProductSpec(name="x", daily_active_users=ACTIVITY)


def test_thirty_day_actives_cannot_be_summed_from_a_feed():
    with pytest.raises(ValueError):
        ProductSpec(name="x", monthly_active_users=Measure("studio_metrics", "event_day", value="installs"))


def test_measures_state_what_they_need():
    with pytest.raises(ValueError):
        Measure("t", "d", kind="sum")
    with pytest.raises(ValueError):
        Measure("t", "d", kind="distinct")
    with pytest.raises(ValueError):
        Measure("t", "d", value="v", exclude_key=True)


def test_catalogue_names_are_unique_and_seven_products_are_calendar_products():
    names = [p.name for p in CATALOGUE]
    assert len(names) == len(set(names)) == 12
    assert sorted(calendar_products()) == sorted(
        ["PlayHub Web", "PlayHub Social", "Lucky Harbor Casino", "Peak Patience", "Grand Casino", "Cash Clash",
         "Spin Wheel Slots"]
    )
