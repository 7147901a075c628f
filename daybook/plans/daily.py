"""The building blocks of the daily report as standalone jobs.

Each function takes a session and the folder of the source tables and
returns a DataFrame; parameters default to the standard run (see
:mod:`daybook.plans.defaults`). Each ``*_SQL`` constant beside a job states the
same result in plain SQL over the source tables (written for DuckDB); the
test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.calendar import Window, as_date, day_range, labelled_spine, report_window
from daybook.operators.activity import daily_active, rolling_active
from daybook.operators.activity_store import activity_of
from daybook.operators.assemble import assemble, grid_rows
from daybook.operators.classify import classify
from daybook.operators.exclusion import exclude_ids, list_facts
from daybook.operators.first_days import FirstDayIndex
from daybook.operators.metrics import Blocklist, evaluate_measures
from daybook.plans import catalogue as cat
from daybook.plans.defaults import AS_OF, SPAN_HI, SPAN_LO
from daybook.plans.report import MAU_DAYS, build_report
from daybook.plans.specs import ProductSpec
from daybook.sources.tables import Sources

# The activity set of a daily run reaches back 34 days before as_of.
ACTIVITY_LOOKBACK_DAYS = 34


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def activity_window_for(as_of: dt.date) -> Window:
    end = as_date(as_of)
    return Window(end - dt.timedelta(days=ACTIVITY_LOOKBACK_DAYS), end - dt.timedelta(days=1))


def activity_set_for(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """The activity set of a daily run: every feed over as_of-34 .. as_of-1."""
    return activity_of(spark, _sources(spark, source_dir), cat.ACTIVITY_FEEDS, activity_window_for(as_of))


def activity_union(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """One deduplicated (app, event_day, user_id) set from every activity feed, stored for all later reads."""
    return activity_set_for(spark, source_dir, as_of)


def product_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Party-studio feed rows, each labelled with its product by the ordered rules."""
    feed = _sources(spark, source_dir)["studio_metrics"].where(F.col("studio") == "party")
    return feed.select(
        "studio", "event_day", "app", "platform", "country", "gross_bookings", "new_users",
        classify(cat.PARTY_RULES, cat.PARTY_DEFAULT).alias("product"),
    )


def dau(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Daily active users per product label and day of the run's activity set."""
    return daily_active(activity_set_for(spark, source_dir, as_of))


def rolling_mau(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Exact 30-day active users per product label for each report day."""
    return rolling_active(activity_set_for(spark, source_dir, as_of), report_window(as_of), MAU_DAYS)


def _measure_products(spark, source_dir, metric: str, products, window: Window) -> DataFrame:
    tables = _sources(spark, source_dir)
    measures = [(p.name, metric, p.source(metric)) for p in products]
    blocklist = None
    if any(m.exclude_key for _, _, m in measures):
        blocked = tables[cat.BLOCKLIST_TABLE]
        blocklist = Blocklist(blocked, cat.BLOCKLIST_COLUMN, list_facts(blocked, cat.BLOCKLIST_COLUMN))
    frames = evaluate_measures(tables, measures, window, blocklist)
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union


def bookings(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Daily payment totals per product from web, canvas, in-app and server payments."""
    products = (cat.WEB, cat.CANVAS, cat.MOBILE, cat.SOLITAIRE, cat.GRAND, cat.HOLDBACK)
    rows = _measure_products(spark, source_dir, "transactional_bookings", products, report_window(as_of))
    return rows.select(
        "app_name", "event_day",
        F.coalesce(F.col("value"), F.lit(0)).cast("decimal(18,2)").alias("transactional_bookings"),
    )


def ad_revenue(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Ad revenue per product and day; one feed row may count for several products."""
    products = (cat.WEB, cat.CANVAS, cat.MOBILE, cat.CASH, cat.SOLITAIRE)
    rows = _measure_products(spark, source_dir, "advertising_revenue", products, report_window(as_of))
    return rows.select(
        "app_name", "event_day",
        F.coalesce(F.col("value"), F.lit(0)).cast("decimal(18,2)").alias("advertising_revenue"),
    )


def installs_first_seen(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=SPAN_HI) -> DataFrame:
    """Web installs: users counted on their first web day over all history."""
    rows = _measure_products(spark, source_dir, "installs", (cat.WEB,), day_range(lo, hi))
    return rows.select("event_day", F.col("value").cast("bigint").alias("installs"))


def first_day_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each web account's first day, from the stored index that the daily installs are counted from."""
    index = FirstDayIndex(_sources(spark, source_dir), cat.WEB.installs).read()
    return index.select(F.col("key").alias("user_id"), "first_day")


def installs_registry(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=SPAN_HI) -> DataFrame:
    """Distinct registered ids per app label and recorded first day."""
    window = day_range(lo, hi)
    registry = _sources(spark, source_dir)["app_installs"]
    return (
        registry.where(window.contains(F.col("first_seen")) & F.col("app").isNotNull() & F.col("synthetic_id").isNotNull())
        .groupBy("app", "first_seen")
        .agg(F.count_distinct("synthetic_id").alias("installs"))
    )


FEED_MEASURES = (
    "gross_bookings", "new_users", "transactional_bookings", "previous_day_installs",
    "previous_day_ua_spend", "advertising_revenue", "daily_active_users", "installs", "nar",
)


def feed_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The studios' pre-aggregated feed re-summed to one row per studio, day and app."""
    feed = _sources(spark, source_dir)["studio_metrics"]
    return feed.groupBy("studio", "event_day", "app").agg(*[F.sum(m).alias(m) for m in FEED_MEASURES])


def holdback_exclusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wheel-app purchase events of devices not on the hold-back list (NOT IN rule)."""
    tables = _sources(spark, source_dir)
    purchases = tables["server_events"].where(F.col("event_type_id") == 10)
    return exclude_ids(purchases, "attr24", tables[cat.BLOCKLIST_TABLE], cat.BLOCKLIST_COLUMN)


def kpi_rows(spark: SparkSession, source_dir: str, products: tuple[ProductSpec, ...], as_of=AS_OF) -> DataFrame:
    return build_report(spark, _sources(spark, source_dir), report_window(as_of), products)


def kpi_web(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI rows of the web site product for the three report days."""
    return kpi_rows(spark, source_dir, (cat.WEB,), as_of)


def kpi_canvas(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI rows of the social-canvas casino."""
    return kpi_rows(spark, source_dir, (cat.CANVAS,), as_of)


def kpi_mobile(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI rows of the mobile casino app."""
    return kpi_rows(spark, source_dir, (cat.MOBILE,), as_of)


def kpi_solitaire(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI rows of the solitaire app."""
    return kpi_rows(spark, source_dir, (cat.SOLITAIRE,), as_of)


def kpi_grand(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI rows of the second mobile casino, published under its own label."""
    return kpi_rows(spark, source_dir, (cat.GRAND,), as_of)


def kpi_cash(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI rows of the cash-games site, bookings from the studio feed's net revenue."""
    return kpi_rows(spark, source_dir, (cat.CASH,), as_of)


def kpi_family(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI rows of the three party-studio products on the days the feed reports."""
    return kpi_rows(spark, source_dir, cat.FAMILY, as_of)


def kpi_poker(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI rows of the poker studio's product, all figures from its daily feed."""
    return kpi_rows(spark, source_dir, (cat.POKER,), as_of)


def kpi_partner(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI rows of the partner studio's slots product."""
    return kpi_rows(spark, source_dir, (cat.PARTNER,), as_of)


def kpi_holdback(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI rows of the wheel slots app, held-back devices removed from bookings and installs."""
    return kpi_rows(spark, source_dir, (cat.HOLDBACK,), as_of)


def kpi_tournament(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """KPI rows of the tournament arcade on the report days with closed tournaments."""
    tables = _sources(spark, source_dir)
    return build_report(spark, tables, report_window(as_of), (cat.TOURNAMENT,), feeds=(cat.TOURNAMENT_FEED,))


def spine_zero_fill(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=SPAN_HI) -> DataFrame:
    """Daily web bookings on a full calendar, 0 on days without payments."""
    window = day_range(lo, hi)
    tables = _sources(spark, source_dir)
    measures = [(cat.WEB.name, "transactional_bookings", cat.WEB.transactional_bookings)]
    parts = [grid_rows(labelled_spine(spark, [cat.WEB.name], window))]
    parts += evaluate_measures(tables, measures, window)
    rows = assemble(
        parts,
        ["transactional_bookings"],
        {"transactional_bookings": F.coalesce(F.col("transactional_bookings"), F.lit(0)).cast("decimal(18,2)")},
    )
    return rows.select("event_day", "transactional_bookings")


def driver_days(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=SPAN_HI) -> DataFrame:
    """Poker feed totals on the days the feed reports only."""
    rows = build_report(spark, _sources(spark, source_dir), day_range(lo, hi), (cat.POKER,))
    return rows.select(
        "event_day", "transactional_bookings", "installs", "user_acquisition_spend", "advertising_revenue"
    )


# ---------------------------------------------------------------------------
# The same results in plain SQL over the source tables (DuckDB dialect), for
# the standard run: as_of 2027-01-01, report days 2026-12-29 .. 2026-12-31.
# ---------------------------------------------------------------------------

ACTIVITY_SET_SQL_TEMPLATE = """
SELECT app, event_day, substr(CAST(synthetic_id AS VARCHAR), 1, 80) AS user_id FROM mobile_activity
 WHERE app IN ('Lucky Harbor Casino', 'Peak Patience', 'Harbor Grand Casino', 'SpinWheel App')
   AND event_day BETWEEN DATE '{lo}' AND DATE '{hi}'
UNION
SELECT 'PlayHub Web', event_day, substr(attr4, 1, 80) FROM site_events
 WHERE attr1 = 'playhub.example' AND event_name = 'pageview' AND event_day BETWEEN DATE '{lo}' AND DATE '{hi}'
UNION
SELECT 'Cash Clash', CAST(event_time AS DATE), substr(attr4, 1, 80) FROM site_events
 WHERE attr1 = 'cashclash.example' AND event_name = 'pageview'
   AND CAST(event_time AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'
UNION
SELECT 'PlayHub Social', event_day, CAST(social_user_id AS VARCHAR) FROM canvas_activity
 WHERE platform = 'canvas' AND activity = 'casino' AND event_day BETWEEN DATE '{lo}' AND DATE '{hi}'
UNION
SELECT CASE WHEN device_platform = 'pc' THEN 'Bingo Party Canvas' ELSE 'Bingo Party Mobile' END,
       CAST(active_on AS DATE), CAST(user_id AS VARCHAR) FROM bingo_activity
 WHERE device_platform IS NOT NULL AND device_platform <> 'hub_pc'
   AND CAST(active_on AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'
"""

ACTIVITY_UNION_SQL = ACTIVITY_SET_SQL_TEMPLATE.format(lo="2026-11-28", hi="2026-12-31")

PRODUCT_CLASSIFICATION_SQL = """
SELECT studio, event_day, app, platform, country, gross_bookings, new_users,
       CASE WHEN app = 'REEL PARTY' THEN 'Reel Party'
            WHEN platform = 'pc' THEN 'Bingo Party Canvas'
            WHEN platform IN ('kindle', 'kindlep', 'androidp', 'androidap', 'androidt', 'androidat', 'iphone', 'ipad')
                 THEN 'Bingo Party Mobile'
            ELSE 'Bingo Party Other' END AS product
FROM studio_metrics WHERE studio = 'party'
"""

DAU_SQL = f"""
WITH act AS ({ACTIVITY_UNION_SQL})
SELECT app, event_day, CAST(count(DISTINCT user_id) AS BIGINT) AS daily_active_users
FROM act WHERE user_id IS NOT NULL GROUP BY app, event_day
"""

ROLLING_MAU_SQL = f"""
WITH act AS ({ACTIVITY_UNION_SQL}),
days AS (SELECT * FROM (VALUES (DATE '2026-12-29'), (DATE '2026-12-30'), (DATE '2026-12-31')) AS d(x))
SELECT a.app, d.x AS event_day, CAST(count(DISTINCT a.user_id) AS BIGINT) AS monthly_active_users
FROM days d JOIN act a ON a.event_day BETWEEN d.x - 29 AND d.x AND a.user_id IS NOT NULL
GROUP BY a.app, d.x
"""

BOOKINGS_SQL = """
WITH rows AS (
  SELECT 'PlayHub Web' AS app_name, event_day, amount_paid AS amount FROM direct_payments
   WHERE site = 'playhub.example' AND (device IS NULL OR device = 'web')
  UNION ALL
  SELECT 'PlayHub Social', event_day, amount_paid FROM direct_payments
   WHERE site = 'canvas' AND (device IS NULL OR device = 'web') AND payment_type_id IN (8, 13)
  UNION ALL
  SELECT CASE app WHEN 'Harbor Grand Casino' THEN 'Grand Casino' ELSE app END, event_day, amount_paid_usd
    FROM mobile_payments WHERE app IN ('Lucky Harbor Casino', 'Peak Patience', 'Harbor Grand Casino')
  UNION ALL
  SELECT 'Spin Wheel Slots', event_day, CAST(attr9 AS DECIMAL(18,2)) FROM server_events
   WHERE event_type_id = 10 AND attr24 NOT IN (SELECT hold_back_id FROM holdback_ids)
)
SELECT app_name, event_day, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS transactional_bookings
FROM rows WHERE event_day BETWEEN DATE '2026-12-29' AND DATE '2026-12-31'
GROUP BY app_name, event_day
"""

AD_REVENUE_SQL = """
WITH ads AS (SELECT CAST(event_date AS DATE) AS event_day, * EXCLUDE (event_date) FROM ad_daily
             WHERE vendor IS NOT NULL AND vendor <> 'Cubeads'
               AND CAST(event_date AS DATE) BETWEEN DATE '2026-12-29' AND DATE '2026-12-31'),
rows AS (
  SELECT 'PlayHub Web' AS app_name, event_day, revenue FROM ads WHERE app = 'playhub'
  UNION ALL SELECT 'PlayHub Social', event_day, revenue FROM ads WHERE app = 'lucky harbor' AND platform = 'social'
  UNION ALL SELECT 'Lucky Harbor Casino', event_day, revenue FROM ads WHERE app = 'lucky harbor' AND platform <> 'social'
  UNION ALL SELECT 'Cash Clash', event_day, revenue FROM ads WHERE app = 'lucky harbor' AND platform <> 'social'
  UNION ALL SELECT 'Peak Patience', event_day, revenue FROM ads WHERE app = 'peak patience'
)
SELECT app_name, event_day, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS advertising_revenue
FROM rows GROUP BY app_name, event_day
"""

INSTALLS_FIRST_SEEN_SQL = """
SELECT first_day AS event_day, CAST(count(*) AS BIGINT) AS installs
FROM (SELECT user_id, min(event_day) AS first_day FROM web_history
      WHERE platform = 'web' AND user_id IS NOT NULL GROUP BY user_id)
WHERE first_day BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'
GROUP BY first_day
"""

FIRST_DAY_INDEX_SQL = """
SELECT user_id, min(event_day) AS first_day FROM web_history WHERE platform = 'web' AND user_id IS NOT NULL GROUP BY user_id
"""

INSTALLS_REGISTRY_SQL = """
SELECT app, first_seen, CAST(count(DISTINCT synthetic_id) AS BIGINT) AS installs
FROM app_installs
WHERE first_seen BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' AND app IS NOT NULL AND synthetic_id IS NOT NULL
GROUP BY app, first_seen
"""

FEED_ROLLUP_SQL = """
SELECT studio, event_day, app,
       sum(gross_bookings) AS gross_bookings, CAST(sum(new_users) AS BIGINT) AS new_users,
       sum(transactional_bookings) AS transactional_bookings,
       CAST(sum(previous_day_installs) AS BIGINT) AS previous_day_installs,
       sum(previous_day_ua_spend) AS previous_day_ua_spend, sum(advertising_revenue) AS advertising_revenue,
       CAST(sum(daily_active_users) AS BIGINT) AS daily_active_users, CAST(sum(installs) AS BIGINT) AS installs,
       sum(nar) AS nar
FROM studio_metrics GROUP BY studio, event_day, app
"""

HOLDBACK_EXCLUSION_SQL = """
SELECT * FROM server_events
WHERE event_type_id = 10 AND attr24 NOT IN (SELECT hold_back_id FROM holdback_ids)
"""


REPORT_LO, REPORT_HI = "2026-12-29", "2026-12-31"


def _activity_for(lo: str, hi: str) -> str:
    """The activity set the 30-day counts of report days lo..hi need."""
    start = dt.date.fromisoformat(lo) - dt.timedelta(days=MAU_DAYS - 1)
    return ACTIVITY_SET_SQL_TEMPLATE.format(lo=start.isoformat(), hi=hi)


def _days_sql(lo: str, hi: str) -> str:
    return (
        "SELECT CAST(range AS DATE) AS x "
        f"FROM range(DATE '{lo}', DATE '{hi}' + INTERVAL 1 DAY, INTERVAL 1 DAY)"
    )


def _calendar_kpi_sql(
    name: str, label: str, bookings: str, installs: str, ads: str | None, lo: str = REPORT_LO, hi: str = REPORT_HI
) -> str:
    """A calendar product's rows for every day lo..hi: each metric aggregated per day, joined to the days."""
    ad_cte = f", ad AS ({ads})" if ads else ""
    ad_col = "CAST(coalesce(ad.v, 0) AS DECIMAL(18,2))" if ads else "CAST(NULL AS DECIMAL(18,2))"
    ad_join = "LEFT JOIN ad ON ad.event_day = d.x" if ads else ""
    return f"""
WITH days AS ({_days_sql(lo, hi)}),
act AS ({_activity_for(lo, hi)}),
b AS ({bookings}),
i AS ({installs}),
dau AS (SELECT event_day, count(DISTINCT user_id) AS v FROM act
        WHERE app = '{label}' AND user_id IS NOT NULL GROUP BY event_day),
mau AS (SELECT d.x AS event_day, count(DISTINCT a.user_id) AS v FROM days d
        JOIN act a ON a.app = '{label}' AND a.user_id IS NOT NULL AND a.event_day BETWEEN d.x - 29 AND d.x
        GROUP BY d.x){ad_cte}
SELECT d.x AS event_day, '{name}' AS app_name,
       CAST(coalesce(b.v, 0) AS DECIMAL(18,2)) AS transactional_bookings,
       CAST(coalesce(dau.v, 0) AS BIGINT) AS daily_active_users,
       CAST(coalesce(mau.v, 0) AS BIGINT) AS monthly_active_users,
       CAST(coalesce(i.v, 0) AS BIGINT) AS installs,
       CAST(NULL AS DECIMAL(18,2)) AS user_acquisition_spend,
       {ad_col} AS advertising_revenue
FROM days d
LEFT JOIN b ON b.event_day = d.x LEFT JOIN i ON i.event_day = d.x
LEFT JOIN dau ON dau.event_day = d.x LEFT JOIN mau ON mau.event_day = d.x
{ad_join}
"""


def _ads_sql(rule: str) -> str:
    return (
        "SELECT CAST(event_date AS DATE) AS event_day, sum(revenue) AS v FROM ad_daily "
        f"WHERE {rule} AND vendor <> 'Cubeads' GROUP BY 1"
    )


def _registry_sql(app: str, extra: str = "TRUE") -> str:
    return (
        "SELECT first_seen AS event_day, count(DISTINCT synthetic_id) AS v FROM app_installs "
        f"WHERE app = '{app}' AND {extra} GROUP BY 1"
    )


def _mobile_bookings_sql(app: str) -> str:
    return f"SELECT event_day, sum(amount_paid_usd) AS v FROM mobile_payments WHERE app = '{app}' GROUP BY 1"


def _web_sql(lo=REPORT_LO, hi=REPORT_HI) -> str:
    return _calendar_kpi_sql(
        "PlayHub Web",
        "PlayHub Web",
        "SELECT event_day, sum(amount_paid) AS v FROM direct_payments "
        "WHERE site = 'playhub.example' AND (device IS NULL OR device = 'web') GROUP BY 1",
        "SELECT first_day AS event_day, count(*) AS v FROM (SELECT user_id, min(event_day) AS first_day "
        "FROM web_history WHERE platform = 'web' AND user_id IS NOT NULL GROUP BY 1) GROUP BY 1",
        _ads_sql("app = 'playhub'"),
        lo, hi,
    )


def _canvas_sql(lo=REPORT_LO, hi=REPORT_HI) -> str:
    return _calendar_kpi_sql(
        "PlayHub Social",
        "PlayHub Social",
        "SELECT event_day, sum(amount_paid) AS v FROM direct_payments WHERE site = 'canvas' "
        "AND (device IS NULL OR device = 'web') AND payment_type_id IN (8, 13) GROUP BY 1",
        _registry_sql("PlayHub Social", "device = 'web'"),
        _ads_sql("app = 'lucky harbor' AND platform = 'social'"),
        lo, hi,
    )


def _mobile_app_sql(name: str, app: str, ads: str | None, lo=REPORT_LO, hi=REPORT_HI) -> str:
    return _calendar_kpi_sql(name, app, _mobile_bookings_sql(app), _registry_sql(app), ads, lo, hi)


def _cash_sql(lo=REPORT_LO, hi=REPORT_HI) -> str:
    return _calendar_kpi_sql(
        "Cash Clash",
        "Cash Clash",
        "SELECT event_day, sum(nar) AS v FROM studio_metrics WHERE studio = 'clash' GROUP BY 1",
        _registry_sql("Cash Clash"),
        _ads_sql("app = 'lucky harbor' AND platform <> 'social'"),
        lo, hi,
    )


def _holdback_sql(lo=REPORT_LO, hi=REPORT_HI) -> str:
    return _calendar_kpi_sql(
        "Spin Wheel Slots",
        "SpinWheel App",
        "SELECT event_day, sum(CAST(attr9 AS DECIMAL(18,2))) AS v FROM server_events WHERE event_type_id = 10 "
        "AND attr24 NOT IN (SELECT hold_back_id FROM holdback_ids) GROUP BY 1",
        "SELECT first_seen AS event_day, count(DISTINCT synthetic_id) AS v FROM app_installs WHERE app = 'SpinWheel App' "
        "AND synthetic_id NOT IN (SELECT hold_back_id FROM holdback_ids) GROUP BY 1",
        None,
        lo, hi,
    )


def _family_sql(lo=REPORT_LO, hi=REPORT_HI) -> str:
    return f"""
WITH act AS ({_activity_for(lo, hi)}),
feed AS (
  SELECT event_day, gross_bookings, new_users,
         CASE WHEN app = 'REEL PARTY' THEN 'Reel Party'
              WHEN platform = 'pc' THEN 'Bingo Party Canvas'
              WHEN platform IN ('kindle', 'kindlep', 'androidp', 'androidap', 'androidt', 'androidat', 'iphone', 'ipad')
                   THEN 'Bingo Party Mobile'
              ELSE 'Bingo Party Other' END AS app_name
  FROM studio_metrics
  WHERE studio = 'party' AND platform IS NOT NULL AND platform <> 'hub_pc'
    AND event_day BETWEEN DATE '{lo}' AND DATE '{hi}'),
f AS (SELECT app_name, event_day, sum(gross_bookings) AS b, sum(new_users) AS i FROM feed
      WHERE app_name <> 'Bingo Party Other' GROUP BY 1, 2),
dau AS (SELECT app, event_day, count(DISTINCT user_id) AS v FROM act WHERE user_id IS NOT NULL GROUP BY 1, 2),
mau AS (SELECT f.app_name, f.event_day, count(DISTINCT a.user_id) AS v FROM f
        JOIN act a ON a.app = f.app_name AND a.user_id IS NOT NULL AND a.event_day BETWEEN f.event_day - 29 AND f.event_day
        GROUP BY 1, 2)
SELECT f.event_day, f.app_name,
       CAST(coalesce(f.b, 0) AS DECIMAL(18,2)) AS transactional_bookings,
       CAST(coalesce(dau.v, 0) AS BIGINT) AS daily_active_users,
       CAST(coalesce(mau.v, 0) AS BIGINT) AS monthly_active_users,
       CAST(coalesce(f.i, 0) AS BIGINT) AS installs,
       CAST(NULL AS DECIMAL(18,2)) AS user_acquisition_spend,
       CAST(NULL AS DECIMAL(18,2)) AS advertising_revenue
FROM f LEFT JOIN dau ON dau.app = f.app_name AND dau.event_day = f.event_day
LEFT JOIN mau ON mau.app_name = f.app_name AND mau.event_day = f.event_day
"""


def _poker_sql(lo=REPORT_LO, hi=REPORT_HI) -> str:
    return f"""
SELECT event_day, 'Card Table Poker' AS app_name,
       CAST(coalesce(sum(transactional_bookings), 0) AS DECIMAL(18,2)) AS transactional_bookings,
       CAST(0 AS BIGINT) AS daily_active_users, CAST(0 AS BIGINT) AS monthly_active_users,
       CAST(coalesce(sum(previous_day_installs), 0) AS BIGINT) AS installs,
       CAST(coalesce(sum(previous_day_ua_spend), 0) AS DECIMAL(18,2)) AS user_acquisition_spend,
       CAST(coalesce(sum(advertising_revenue), 0) AS DECIMAL(18,2)) AS advertising_revenue
FROM studio_metrics WHERE studio = 'cardroom' AND event_day BETWEEN DATE '{lo}' AND DATE '{hi}'
GROUP BY event_day
"""


def _partner_sql(lo=REPORT_LO, hi=REPORT_HI) -> str:
    return f"""
SELECT event_day, 'Disco Reels' AS app_name,
       CAST(coalesce(sum(transactional_bookings), 0) AS DECIMAL(18,2)) AS transactional_bookings,
       CAST(coalesce(sum(daily_active_users), 0) AS BIGINT) AS daily_active_users,
       CAST(NULL AS BIGINT) AS monthly_active_users,
       CAST(coalesce(sum(installs), 0) AS BIGINT) AS installs,
       CAST(0 AS DECIMAL(18,2)) AS user_acquisition_spend,
       CAST(0 AS DECIMAL(18,2)) AS advertising_revenue
FROM studio_metrics WHERE studio = 'disco' AND event_day BETWEEN DATE '{lo}' AND DATE '{hi}'
GROUP BY event_day
"""


MOBILE_AD_SQL = "app = 'lucky harbor' AND platform <> 'social'"


def report_sql(lo: str, hi: str) -> str:
    """Every product's KPI rows for report days lo..hi, in plain SQL."""
    parts = (
        _web_sql(lo, hi),
        _canvas_sql(lo, hi),
        _mobile_app_sql("Lucky Harbor Casino", "Lucky Harbor Casino", _ads_sql(MOBILE_AD_SQL), lo, hi),
        _mobile_app_sql("Peak Patience", "Peak Patience", _ads_sql("app = 'peak patience'"), lo, hi),
        _mobile_app_sql("Grand Casino", "Harbor Grand Casino", None, lo, hi),
        _cash_sql(lo, hi),
        _family_sql(lo, hi),
        _poker_sql(lo, hi),
        _partner_sql(lo, hi),
        _holdback_sql(lo, hi),
    )
    return " UNION ALL ".join(f"SELECT * FROM ({q})" for q in parts)


KPI_WEB_SQL = _web_sql()
KPI_CANVAS_SQL = _canvas_sql()
KPI_MOBILE_SQL = _mobile_app_sql("Lucky Harbor Casino", "Lucky Harbor Casino", _ads_sql(MOBILE_AD_SQL))
KPI_SOLITAIRE_SQL = _mobile_app_sql("Peak Patience", "Peak Patience", _ads_sql("app = 'peak patience'"))
KPI_GRAND_SQL = _mobile_app_sql("Grand Casino", "Harbor Grand Casino", None)
KPI_CASH_SQL = _cash_sql()
KPI_HOLDBACK_SQL = _holdback_sql()
KPI_FAMILY_SQL = _family_sql()
KPI_POKER_SQL = _poker_sql()
KPI_PARTNER_SQL = _partner_sql()

DAILY_KPIS_SQL = report_sql(REPORT_LO, REPORT_HI)
# The backfill of 2026-11-01 .. 2026-12-31 (also the final content of the
# resumable backfill and of the streamed KPI table).
KPI_BACKFILL_SQL = report_sql("2026-11-01", "2026-12-31")

KPI_TOURNAMENT_SQL = """
WITH closed AS (
  SELECT CAST(tourn_close_time AS DATE) AS event_day, coalesce(sum(user_revenue), 0) AS revenue
  FROM tournament_results WHERE tourn_close_time IS NOT NULL AND game_name IS NOT NULL GROUP BY 1),
players AS (SELECT DISTINCT event_day, substr(device_id, 1, 80) AS id FROM tournament_activity WHERE device_id IS NOT NULL)
SELECT event_day, 'Tournament Arcade' AS app_name, CAST(revenue AS DECIMAL(18,2)) AS transactional_bookings,
  (SELECT count(DISTINCT id) FROM players p WHERE p.event_day = c.event_day) AS daily_active_users,
  (SELECT count(DISTINCT id) FROM players p WHERE p.event_day BETWEEN c.event_day - 29 AND c.event_day)
    AS monthly_active_users,
  (SELECT count(DISTINCT device_id) FROM tournament_devices d WHERE d.first_seen = c.event_day) AS installs,
  CAST(NULL AS DECIMAL(18,2)) AS user_acquisition_spend, CAST(NULL AS DECIMAL(18,2)) AS advertising_revenue
FROM closed c WHERE event_day BETWEEN DATE '2026-12-29' AND DATE '2026-12-31'
"""

SPINE_ZERO_FILL_SQL = """
WITH days AS (SELECT CAST(range AS DATE) AS event_day
              FROM range(DATE '2026-10-01', DATE '2027-01-01', INTERVAL 1 DAY)),
b AS (SELECT event_day, sum(amount_paid) AS v FROM direct_payments
      WHERE site = 'playhub.example' AND (device IS NULL OR device = 'web') GROUP BY 1)
SELECT d.event_day, CAST(coalesce(b.v, 0) AS DECIMAL(18,2)) AS transactional_bookings
FROM days d LEFT JOIN b ON b.event_day = d.event_day
"""

DRIVER_DAYS_SQL = """
SELECT event_day,
       CAST(coalesce(sum(transactional_bookings), 0) AS DECIMAL(18,2)) AS transactional_bookings,
       CAST(coalesce(sum(previous_day_installs), 0) AS BIGINT) AS installs,
       CAST(coalesce(sum(previous_day_ua_spend), 0) AS DECIMAL(18,2)) AS user_acquisition_spend,
       CAST(coalesce(sum(advertising_revenue), 0) AS DECIMAL(18,2)) AS advertising_revenue
FROM studio_metrics WHERE studio = 'cardroom' AND event_day BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'
GROUP BY event_day
"""
