"""Why the figures move: where active users, new visitors, players and ad revenue come from."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from daybook.functions.calendar import day_range, report_window
from daybook.plans import catalogue as cat
from daybook.plans.daily import ACTIVITY_SET_SQL_TEMPLATE
from daybook.plans.defaults import AS_OF, SPAN_HI, SPAN_LO
from daybook.plans.engagement import full_activity
from daybook.plans.ledger import transactions
from daybook.sources.tables import Sources

MONTH = 30
AD_PRODUCTS = (cat.WEB, cat.CANVAS, cat.MOBILE, cat.CASH, cat.SOLITAIRE)
AD_LABELS = ("platform", "vendor", "placement", "country")
PAYING_DAYS = 30
RETURN_DAYS = (7, 28)


def mau_bridge(spark: SparkSession, source_dir: str, lo=dt.date(2026, 11, 29), hi=SPAN_HI) -> DataFrame:
    """Each day's thirty-day actives against those of thirty days before: new, returned, kept and lost users.

    A user counts for a figure over ranges of days. Their first and last days become steps up and
    down, which add up per app and day, so the work doesn't grow with the length of the windows.
    Users of both windows are those of each less those of the sixty days together.
    """
    by_user = W.partitionBy("app", "user_id").orderBy("event_day")
    day, after = F.col("event_day"), F.lead("event_day").over(by_user)
    last = lambda days: F.least(F.date_add(day, days), F.coalesce(after, F.date_add(day, days)))
    first = F.lag("event_day").over(by_user).isNull().cast("int")
    figures = ("opening", "closing", "either", "new")

    def step(on: Column, **steps) -> Column:
        return F.struct(on.alias("day"), *[(F.lit(0) + steps.get(name, 0)).alias(name) for name in figures])

    active = full_activity(spark, source_dir).select(
        day, "app", last(MONTH).alias("end"), last(2 * MONTH).alias("end_either"), first.alias("first")
    )
    steps = F.array(
        step(day, closing=1, either=1, new=F.col("first")),
        step(F.col("end"), closing=-1),
        step(F.date_add(day, MONTH), opening=1, new=-F.col("first")),
        step(F.date_add("end", MONTH), opening=-1),
        step(F.col("end_either"), either=-1),
    )
    per_day = (
        active.select("app", F.inline(steps)).where(F.col("day") <= F.lit(hi))
        .groupBy("app", "day").agg(*[F.sum(name).alias(name) for name in figures])
    )
    by_app = W.partitionBy("app").orderBy("day")
    levels = per_day.select(
        "app", "day", F.date_sub(F.lead("day", 1, hi + dt.timedelta(days=1)).over(by_app), 1).alias("until"),
        *[F.sum(name).over(by_app).alias(name) for name in figures],
    ).where((F.col("until") >= F.lit(lo)) & (F.col("either") > 0))
    kept = F.col("opening") + F.col("closing") - F.col("either")
    return levels.select(
        F.explode(F.sequence(F.greatest("day", F.lit(lo)), "until")).alias("event_day"),
        "app",
        F.col("opening").alias("opening_users"),
        F.col("new").alias("new_users"),
        (F.col("closing") - kept - F.col("new")).alias("returned_users"),
        kept.alias("kept_users"),
        (F.col("opening") - kept).alias("lost_users"),
        F.col("closing").alias("closing_users"),
    ).orderBy(F.desc("event_day"), "app")


def ad_revenue_drivers(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Each report day's ad revenue against the same weekday before, by every choice of the feed's labels.

    The feed is summed to its full set of labels first; the sixteen breakdowns are made from these sums.
    """
    window = report_window(as_of)
    day = F.expr(cat.AD_DAY)
    rules = [F.when(F.expr(p.advertising_revenue.where), F.lit(p.name)) for p in AD_PRODUCTS]
    shown = F.array(
        F.struct(day.alias("event_day"), F.col("revenue").alias("now"), F.lit(None).cast("decimal(18,2)").alias("before")),
        F.struct(F.date_add(day, 7).alias("event_day"), F.lit(None).cast("decimal(18,2)").alias("now"), F.col("revenue").alias("before")),
    )
    rows = (
        Sources(spark, source_dir)["ad_daily"]
        .where(window.contains(day) | window.contains(F.date_add(day, 7)))
        .select(*AD_LABELS, "revenue", "event_date", F.explode(F.array_compact(F.array(*rules))).alias("app_name"))
        .select(*AD_LABELS, "app_name", F.inline(shown))
        .where(window.contains(F.col("event_day")))
    )
    keys = ["event_day", "app_name"]
    full = rows.groupBy(*keys, *AD_LABELS).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    sets = [[*keys, *fixed] for n in range(len(AD_LABELS) + 1) for fixed in combinations(AD_LABELS, n)]
    fixed = F.concat_ws("+", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in AD_LABELS])
    money = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,2)")
    sums = full.groupingSets(sets, *keys, *AD_LABELS).agg(
        F.coalesce(F.nullif(fixed, F.lit("")), F.lit("total")).alias("breakdown"),
        money("now").alias("revenue"),
        money("before").alias("revenue_before"),
    )
    change = (F.col("revenue") - F.col("revenue_before")).cast("decimal(28,2)")
    greatest_first = W.partitionBy(*keys, "breakdown").orderBy(F.abs("change").desc())
    return sums.withColumn("change", change).select(
        *keys, "breakdown", *AD_LABELS, "revenue", "revenue_before", "change",
        F.rank().over(greatest_first).cast("bigint").alias("position"),
    )


def acquisition_quality(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=SPAN_HI) -> DataFrame:
    """Per app and install source: players who installed on lo..hi, how many came back or paid, and how much.

    Play and payments are collapsed to a player's days before they meet the installs, so a test device
    with very many rows weighs no more than its days.
    """
    tables, ids = Sources(spark, source_dir), ["app", "synthetic_id"]
    known = F.col("app").isin(*cat.MOBILE_APPS) & F.col("synthetic_id").isNotNull()
    from_source = F.struct("first_seen", F.col("install_source").isNull().alias("unknown"), "install_source")
    installs = (
        tables["app_installs"].where(known).groupBy(*ids).agg(F.min(from_source).alias("install"))
        .where(day_range(lo, hi).contains(F.col("install.first_seen")))
    )
    days = day_range(lo, hi + dt.timedelta(days=max(PAYING_DAYS, *RETURN_DAYS))).contains(F.col("event_day"))
    played = tables["mobile_activity"].where(known & days).select(*ids, "event_day", F.lit(True).alias("played"))
    paid = transactions(tables).where(F.col("source").isin("mobile", "server") & days).select(
        F.col("product").alias("app"), F.col("payer_id").alias("synthetic_id"), "event_day", "amount"
    )
    per_day = played.unionByName(paid.where(known), allowMissingColumns=True).groupBy(*ids, "event_day").agg(
        F.max("played").alias("played"), F.sum("amount").alias("amount"), F.max(F.col("amount") > 0).alias("bought")
    )
    age = F.datediff("event_day", "install.first_seen")
    paying = age.between(0, PAYING_DAYS)
    some = lambda found: F.coalesce(F.max(found), F.lit(False))
    players = installs.join(per_day, ids, "left").groupBy(*ids, "install").agg(
        *[some(F.col("played") & (age == n)).alias(f"retained_{n}") for n in RETURN_DAYS],
        some(F.col("bought") & paying).alias("payer"),
        F.sum(F.when(paying, F.col("amount"))).alias("amount"),
    )
    rows = players.groupBy("app", F.col("install.install_source").alias("install_source")).agg(
        F.count(F.lit(1)).alias("installs"),
        *[F.count_if(f"retained_{n}").alias(f"retained_{n}") for n in RETURN_DAYS],
        F.count_if("payer").alias("payers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("bookings"),
    )
    return rows.withColumn("bookings_per_install", F.col("bookings").cast("double") / F.col("installs"))


def site_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and day of a visitor's first page view: visitors, those who signed up, and those who then purchased.

    A first pass keeps each visitor's first page view, last sign-up and last purchase. Only visitors whose
    times allow a purchase after a sign-up are then looked up among the sign-ups. Copies of an event change
    no first or last time, so they need no removal.
    """
    events = Sources(spark, source_dir)["site_events"].where(F.col("attr4").isNotNull())
    at = lambda name: F.when(F.col("event_name") == name, F.col("event_time"))
    visitors = (
        events.where(F.col("event_name").isin("pageview", "signup", "purchase")).groupBy("attr1", "attr4")
        .agg(F.min(at("pageview")).alias("entry"), F.max(at("signup")).alias("signup"), F.max(at("purchase")).alias("purchase"))
        .where("entry is not null")
        .checkpoint()  # read twice, and far smaller than the events
    )
    likely = visitors.where("signup >= entry and purchase >= entry").alias("v")
    signups = events.where("event_name = 'signup'").select("attr1", "attr4", "event_time").alias("s")
    same = F.col("v.attr1").eqNullSafe(F.col("s.attr1")) & (F.col("v.attr4") == F.col("s.attr4"))
    buyers = (
        likely.join(signups, same & F.col("s.event_time").between(F.col("entry"), F.col("purchase")))
        .select("v.attr1", "v.attr4", "entry").distinct()
    )
    one, none = F.lit(1), F.lit(0)
    counts = ["visitors", "signed_up", "purchased"]
    entered = visitors.select("attr1", "entry", one, F.when(F.col("signup") >= F.col("entry"), 1).otherwise(0), none)
    rows = entered.toDF("attr1", "entry", *counts).unionAll(buyers.select("attr1", "entry", none, none, one))
    return rows.groupBy("attr1", F.to_date("entry").alias("entry_day")).agg(*[F.sum(c).alias(c) for c in counts])


MAU_BRIDGE_SQL = f"""
WITH act AS (SELECT * FROM ({ACTIVITY_SET_SQL_TEMPLATE.format(lo="1900-01-01", hi="2100-01-01")}) WHERE user_id IS NOT NULL),
days AS (SELECT CAST(range AS DATE) AS x FROM range(DATE '2026-11-29', DATE '2027-01-01', INTERVAL 1 DAY)),
users AS (SELECT x, app, user_id, bool_or(event_day >= x - 29) AS cur, bool_or(event_day BETWEEN x - 59 AND x - 30) AS prev,
                 bool_or(event_day < x - 29) AS earlier
          FROM days JOIN act ON event_day <= x GROUP BY ALL)
SELECT x AS event_day, app, count(*) FILTER (prev) AS opening_users, count(*) FILTER (cur AND NOT earlier) AS new_users,
       count(*) FILTER (cur AND earlier AND NOT prev) AS returned_users, count(*) FILTER (cur AND prev) AS kept_users,
       count(*) FILTER (prev AND NOT cur) AS lost_users, count(*) FILTER (cur) AS closing_users
FROM users WHERE cur OR prev GROUP BY ALL
"""

AD_REVENUE_DRIVERS_SQL = """
WITH ads AS (SELECT CAST(event_date AS DATE) AS d, * FROM ad_daily WHERE vendor <> 'Cubeads'),
p AS (SELECT 'PlayHub Web' AS app_name, * FROM ads WHERE app = 'playhub'
  UNION ALL SELECT 'PlayHub Social', * FROM ads WHERE app = 'lucky harbor' AND platform = 'social'
  UNION ALL SELECT 'Lucky Harbor Casino', * FROM ads WHERE app = 'lucky harbor' AND platform <> 'social'
  UNION ALL SELECT 'Cash Clash', * FROM ads WHERE app = 'lucky harbor' AND platform <> 'social'
  UNION ALL SELECT 'Peak Patience', * FROM ads WHERE app = 'peak patience'),
days AS (SELECT unnest([DATE '2026-12-29', DATE '2026-12-30', DATE '2026-12-31']) AS event_day),
g AS (SELECT event_day, app_name, platform, vendor, placement, country,
             CASE grouping(platform) WHEN 0 THEN '+platform' ELSE '' END || CASE grouping(vendor) WHEN 0 THEN '+vendor' ELSE '' END
             || CASE grouping(placement) WHEN 0 THEN '+placement' ELSE '' END || CASE grouping(country) WHEN 0 THEN '+country' ELSE '' END AS fixed,
             coalesce(sum(revenue) FILTER (d = event_day), 0) AS revenue, coalesce(sum(revenue) FILTER (d = event_day - 7), 0) AS revenue_before
      FROM days JOIN p ON d IN (event_day, event_day - 7)
      GROUP BY event_day, app_name, CUBE (platform, vendor, placement, country))
SELECT event_day, app_name, CASE fixed WHEN '' THEN 'total' ELSE substr(fixed, 2) END AS breakdown, platform, vendor, placement, country,
       revenue, revenue_before, revenue - revenue_before AS change,
       rank() OVER (PARTITION BY event_day, app_name, fixed ORDER BY abs(revenue - revenue_before) DESC) AS position
FROM g
"""

ACQUISITION_QUALITY_SQL = """
WITH i AS (SELECT app, synthetic_id AS id, first_seen AS d, install_source FROM app_installs
           WHERE app IN ('Lucky Harbor Casino', 'Peak Patience', 'Harbor Grand Casino', 'SpinWheel App') AND synthetic_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY app, synthetic_id ORDER BY first_seen, install_source NULLS LAST) = 1),
pay AS (SELECT app, synthetic_id AS id, event_day, amount_paid_usd AS amount FROM (SELECT DISTINCT * FROM mobile_payments) WHERE app <> 'SpinWheel App'
        UNION ALL SELECT 'SpinWheel App', attr24, event_day, TRY_CAST(attr9 AS DECIMAL(18,2)) FROM server_events WHERE event_type_id = 10),
b AS (SELECT i.app, i.id, max(amount > 0) AS payer, sum(amount) AS amount
      FROM i JOIN pay ON pay.app = i.app AND pay.id = i.id AND event_day BETWEEN d AND d + 30 GROUP BY ALL),
a AS (SELECT DISTINCT app, synthetic_id AS id, event_day FROM mobile_activity)
SELECT i.app, install_source, count(*) AS installs, count(a7.id) AS retained_7, count(a28.id) AS retained_28,
       count(*) FILTER (payer) AS payers, coalesce(sum(amount), 0) AS bookings, CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(*) AS bookings_per_install
FROM i LEFT JOIN b ON b.app = i.app AND b.id = i.id
LEFT JOIN a AS a7 ON a7.app = i.app AND a7.id = i.id AND a7.event_day = d + 7
LEFT JOIN a AS a28 ON a28.app = i.app AND a28.id = i.id AND a28.event_day = d + 28
WHERE d BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' GROUP BY ALL
"""

SITE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT attr1, attr4, event_name, event_time FROM site_events WHERE attr4 IS NOT NULL),
v AS (SELECT attr1, attr4, min(event_time) AS entry FROM e WHERE event_name = 'pageview' GROUP BY ALL),
s AS (SELECT v.attr1, v.attr4, entry, min(event_time) AS signup FROM v
      LEFT JOIN e ON e.attr1 IS NOT DISTINCT FROM v.attr1 AND e.attr4 = v.attr4 AND event_name = 'signup' AND event_time >= entry GROUP BY ALL),
p AS (SELECT s.attr1, s.attr4, entry, signup, max(event_time) AS purchase FROM s
      LEFT JOIN e ON e.attr1 IS NOT DISTINCT FROM s.attr1 AND e.attr4 = s.attr4 AND event_name = 'purchase' AND event_time >= signup GROUP BY ALL)
SELECT attr1, CAST(entry AS DATE) AS entry_day, count(*) AS visitors, count(signup) AS signed_up, count(purchase) AS purchased FROM p GROUP BY ALL
"""
