"""The product catalogue of the games portfolio: activity feeds and product specs.

Everything that names a table, a column value or a published label lives
here; the operators know none of them. Labels are matched exactly: case and
surrounding spaces count, so variants such as ``PlayHub.example`` or
``Lucky Harbor`` are not the product.
"""

from __future__ import annotations

from daybook.operators.activity import ActivityFeed
from daybook.operators.classify import classify_sql, sql_in, sql_string
from daybook.operators.measure import Measure
from daybook.plans.specs import ZERO, ProductSpec

# Mobile apps whose own activity rows count, under the app's own label.
MOBILE_APPS = ("Lucky Harbor Casino", "Peak Patience", "Harbor Grand Casino", "SpinWheel App")

# Bingo device platforms: 'pc' is the canvas product, 'hub_pc' and NULL are not
# counted, any other platform counts as mobile.
BINGO_LABEL = "CASE WHEN device_platform = 'pc' THEN 'Bingo Party Canvas' ELSE 'Bingo Party Mobile' END"

# The two web sites share one event table; one scan serves both products.
SITE_LABEL = "CASE WHEN attr1 = 'playhub.example' THEN 'PlayHub Web' ELSE 'Cash Clash' END"
SITE_DAY = "CASE WHEN attr1 = 'playhub.example' THEN event_day ELSE to_date(event_time) END"
# The same day window written on the stored columns, so it reaches the scan.
SITE_BOUNDS = (
    "(attr1 = 'playhub.example' AND event_day BETWEEN DATE'{lo}' AND DATE'{hi}')"
    " OR (attr1 = 'cashclash.example' AND event_time >= TIMESTAMP_NTZ'{lo} 00:00:00'"
    " AND event_time < TIMESTAMP_NTZ'{end} 00:00:00')"
)

# Products whose active users come from the site event table (and so change
# when late site events arrive).
SITE_PRODUCTS = ("PlayHub Web", "Cash Clash")

ACTIVITY_FEEDS = (
    ActivityFeed(
        table="mobile_activity",
        label="app",
        day="event_day",
        user="synthetic_id",
        where=sql_in("app", MOBILE_APPS),
    ),
    ActivityFeed(
        table="site_events",
        label=SITE_LABEL,
        day=SITE_DAY,
        user="attr4",
        where="event_name = 'pageview' AND attr1 IN ('playhub.example', 'cashclash.example')",
        bounds=SITE_BOUNDS,
    ),
    ActivityFeed(
        table="canvas_activity",
        label="'PlayHub Social'",
        day="event_day",
        user="social_user_id",
        where="platform = 'canvas' AND activity = 'casino'",
    ),
    ActivityFeed(
        table="bingo_activity",
        label=BINGO_LABEL,
        day="to_date(active_on)",
        user="user_id",
        where="device_platform IS NOT NULL AND device_platform <> 'hub_pc'",
    ),
)

# Party-studio feed rows get a product by these rules, first match wins.
PARTY_MOBILE_PLATFORMS = ("kindle", "kindlep", "androidp", "androidap", "androidt", "androidat", "iphone", "ipad")
PARTY_RULES = (
    ("app = 'REEL PARTY'", "Reel Party"),
    ("platform = 'pc'", "Bingo Party Canvas"),
    (sql_in("platform", PARTY_MOBILE_PLATFORMS), "Bingo Party Mobile"),
)
PARTY_DEFAULT = "Bingo Party Other"
PARTY_LABEL = classify_sql(PARTY_RULES, PARTY_DEFAULT)
PARTY_ROWS = "studio = 'party' AND platform IS NOT NULL AND platform <> 'hub_pc'"

# Ad revenue: vendor 'Cubeads' (exact) and a missing vendor are not counted.
AD_DAY = "to_date(event_date)"
AD_VENDOR = "vendor <> 'Cubeads'"


def _ads(rule: str) -> Measure:
    return Measure("ad_daily", AD_DAY, value="revenue", where=f"{rule} AND {AD_VENDOR}")


def _mobile_bookings(app: str) -> Measure:
    return Measure("mobile_payments", "event_day", value="amount_paid_usd", where=f"app = {sql_string(app)}")


def _registry_installs(app: str, extra: str = "true", exclude: bool = False) -> Measure:
    return Measure(
        "app_installs",
        "first_seen",
        kind="distinct",
        key="synthetic_id",
        where=f"app = {sql_string(app)} AND {extra}",
        exclude_key=exclude,
    )


def _studio(studio: str, value: str | None = None, extra: str = "true") -> Measure:
    where = f"studio = {sql_string(studio)} AND {extra}"
    if value is None:
        return Measure("studio_metrics", "event_day", kind="rows", where=where)
    return Measure("studio_metrics", "event_day", value=value, where=where)


MOBILE_AD_RULE = "app = 'lucky harbor' AND platform <> 'social'"

WEB = ProductSpec(
    name="PlayHub Web",
    activity_label="PlayHub Web",
    transactional_bookings=Measure(
        "direct_payments",
        "event_day",
        value="amount_paid",
        where="site = 'playhub.example' AND (device IS NULL OR device = 'web')",
    ),
    installs=Measure("web_history", "event_day", kind="first_seen", key="user_id", where="platform = 'web'"),
    advertising_revenue=_ads("app = 'playhub'"),
)

CANVAS = ProductSpec(
    name="PlayHub Social",
    activity_label="PlayHub Social",
    transactional_bookings=Measure(
        "direct_payments",
        "event_day",
        value="amount_paid",
        where="site = 'canvas' AND (device IS NULL OR device = 'web') AND payment_type_id IN (8, 13)",
    ),
    installs=_registry_installs("PlayHub Social", "device = 'web'"),
    advertising_revenue=_ads("app = 'lucky harbor' AND platform = 'social'"),
)

MOBILE = ProductSpec(
    name="Lucky Harbor Casino",
    activity_label="Lucky Harbor Casino",
    transactional_bookings=_mobile_bookings("Lucky Harbor Casino"),
    installs=_registry_installs("Lucky Harbor Casino"),
    advertising_revenue=_ads(MOBILE_AD_RULE),
)

SOLITAIRE = ProductSpec(
    name="Peak Patience",
    activity_label="Peak Patience",
    transactional_bookings=_mobile_bookings("Peak Patience"),
    installs=_registry_installs("Peak Patience"),
    advertising_revenue=_ads("app = 'peak patience'"),
)

GRAND = ProductSpec(
    name="Grand Casino",
    activity_label="Harbor Grand Casino",
    transactional_bookings=_mobile_bookings("Harbor Grand Casino"),
    installs=_registry_installs("Harbor Grand Casino"),
)

# The cash-games site reports the mobile casino's ad revenue rule, as the
# source job does; the figure is therefore shared with Lucky Harbor Casino.
CASH = ProductSpec(
    name="Cash Clash",
    activity_label="Cash Clash",
    transactional_bookings=_studio("clash", "nar"),
    installs=_registry_installs("Cash Clash"),
    advertising_revenue=_ads(MOBILE_AD_RULE),
)


def _party(label: str) -> ProductSpec:
    rows = f"{PARTY_ROWS} AND {PARTY_LABEL} = {sql_string(label)}"
    return ProductSpec(
        name=label,
        activity_label=label,
        transactional_bookings=_studio("party", "gross_bookings", rows),
        installs=_studio("party", "new_users", rows),
        driver=_studio("party", None, rows),
    )


REEL_PARTY = _party("Reel Party")
BINGO_CANVAS = _party("Bingo Party Canvas")
BINGO_MOBILE = _party("Bingo Party Mobile")

POKER = ProductSpec(
    name="Card Table Poker",
    transactional_bookings=_studio("cardroom", "transactional_bookings"),
    daily_active_users=ZERO,
    monthly_active_users=ZERO,
    installs=_studio("cardroom", "previous_day_installs"),
    user_acquisition_spend=_studio("cardroom", "previous_day_ua_spend"),
    advertising_revenue=_studio("cardroom", "advertising_revenue"),
    driver=_studio("cardroom"),
)

PARTNER = ProductSpec(
    name="Disco Reels",
    transactional_bookings=_studio("disco", "transactional_bookings"),
    daily_active_users=_studio("disco", "daily_active_users"),
    monthly_active_users=None,
    installs=_studio("disco", "installs"),
    user_acquisition_spend=ZERO,
    advertising_revenue=ZERO,
    driver=_studio("disco"),
)

# Purchases of the wheel app are server events of type 10 with the amount as
# decimal text; held-back devices are removed from bookings and installs but
# still count as active users.
HOLDBACK = ProductSpec(
    name="Spin Wheel Slots",
    activity_label="SpinWheel App",
    transactional_bookings=Measure(
        "server_events",
        "event_day",
        value="CAST(attr9 AS DECIMAL(18,2))",
        key="attr24",
        where="event_type_id = 10",
        exclude_key=True,
    ),
    installs=_registry_installs("SpinWheel App", exclude=True),
)

FAMILY = (REEL_PARTY, BINGO_CANVAS, BINGO_MOBILE)

# The tournament arcade: rows only on days with closed, named tournaments'
# revenue; installs from its device registry; actives from its own feed. Its
# tables are optional sources, so it is not in the default catalogue: run it
# with ``products=CATALOGUE + (TOURNAMENT,)`` and ``feeds=ACTIVITY_FEEDS + (TOURNAMENT_FEED,)``.
TOURNAMENT_LABEL = "Tournament Arcade"
TOURNAMENT_FEED = ActivityFeed(
    table="tournament_activity", label=sql_string(TOURNAMENT_LABEL), day="event_day", user="device_id"
)
_CLOSED = "tourn_close_time IS NOT NULL AND game_name IS NOT NULL"
TOURNAMENT = ProductSpec(
    name=TOURNAMENT_LABEL,
    activity_label=TOURNAMENT_LABEL,
    transactional_bookings=Measure(
        "tournament_results", "to_date(tourn_close_time)", value="user_revenue", where=_CLOSED
    ),
    installs=Measure("tournament_devices", "first_seen", kind="distinct", key="device_id"),
    driver=Measure("tournament_results", "to_date(tourn_close_time)", kind="rows", where=_CLOSED),
)

CATALOGUE: tuple[ProductSpec, ...] = (
    WEB,
    CANVAS,
    MOBILE,
    SOLITAIRE,
    GRAND,
    CASH,
    *FAMILY,
    POKER,
    PARTNER,
    HOLDBACK,
)

# The hold-back list that measures with ``exclude_key`` consult.
BLOCKLIST_TABLE = "holdback_ids"
BLOCKLIST_COLUMN = "hold_back_id"


def by_name(name: str) -> ProductSpec:
    for spec in CATALOGUE:
        if spec.name == name:
            return spec
    raise KeyError(name)


def calendar_products(catalogue=CATALOGUE) -> list[str]:
    return [p.name for p in catalogue if p.calendar]
