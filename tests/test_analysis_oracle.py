"""Revenue, site and quality jobs against their plain-SQL statements."""

import pytest

from daybook.plans import attribution, ledger, monthly, players
from daybook.plans import quality as q
from daybook.plans import revenue as r
from daybook.plans import site as s
from tests.oracle import assert_same

CASES = [
    ("payer_counts", r.payer_counts, r.PAYER_COUNTS_SQL),
    ("arppu", r.arppu, r.ARPPU_SQL),
    ("payment_quantiles", r.payment_quantiles, r.PAYMENT_QUANTILES_SQL),
    ("ad_revenue_breakdown", r.ad_revenue_breakdown, r.AD_REVENUE_BREAKDOWN_SQL),
    ("ad_ecpm", r.ad_ecpm, r.AD_ECPM_SQL),
    ("bookings_by_platform", r.bookings_by_platform, r.BOOKINGS_BY_PLATFORM_SQL),
    ("holdback_impact", r.holdback_impact, r.HOLDBACK_IMPACT_SQL),
    ("payment_dedup", r.payment_dedup, r.PAYMENT_DEDUP_SQL),
    ("refund_totals", r.refund_totals, r.REFUND_TOTALS_SQL),
    ("install_source_mix", r.install_source_mix, r.INSTALL_SOURCE_MIX_SQL),
    ("payer_conversion", r.payer_conversion, r.PAYER_CONVERSION_SQL),
    ("cohort_bookings", r.cohort_bookings, r.COHORT_BOOKINGS_SQL),
    ("top_visitors", s.top_visitors, s.TOP_VISITORS_SQL),
    ("late_arrivals", s.late_arrivals, s.LATE_ARRIVALS_SQL),
    ("event_day_drift", s.event_day_drift, s.EVENT_DAY_DRIFT_SQL),
    ("heavy_visitors", s.heavy_visitors, s.HEAVY_VISITORS_SQL),
    ("hourly_pageviews", s.hourly_pageviews, s.HOURLY_PAGEVIEWS_SQL),
    ("site_sessions", s.site_sessions, s.SITE_SESSIONS_SQL),
    ("monthly_report", monthly.monthly_report, monthly.MONTHLY_REPORT_SQL),
    ("source_validation", q.source_validation, q.SOURCE_VALIDATION_SQL),
    ("payment_ledger", ledger.payment_ledger, ledger.PAYMENT_LEDGER_SQL),
    ("wheel_purchase_match", ledger.wheel_purchase_match, ledger.WHEEL_PURCHASE_MATCH_SQL),
    ("campaign_attribution", attribution.campaign_attribution, attribution.CAMPAIGN_ATTRIBUTION_SQL),
    ("player_profiles", players.player_profiles, players.PLAYER_PROFILES_SQL),
    ("player_segments", players.player_segments, players.PLAYER_SEGMENTS_SQL),
    ("holdback_experiment", players.holdback_experiment, players.HOLDBACK_EXPERIMENT_SQL),
    ("feed_gaps", q.feed_gaps, q.FEED_GAPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)
