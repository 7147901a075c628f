"""Engagement history over the full activity set: rolling actives, cohorts, returns.

The set is that of the daily report: every feed's rows, deduplicated once, over
the days that the result depends on. All per-user work
(first days, previous active day, retention matches) is partitioned by
(app, user), which bounds each group by the number of days in the span, so a
single heavy id cannot overload one task; all per-day results are aggregated
partially before their shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from daybook.functions.calendar import Window, day_range
from daybook.functions.columns import safe_ratio, user_key
from daybook.operators.activity import activity_rows, daily_active, rolling_active, unify_activity
from daybook.operators.activity_store import activity_of
from daybook.plans import catalogue as cat
from daybook.plans.daily import ACTIVITY_SET_SQL_TEMPLATE
from daybook.plans.defaults import SPAN_HI, SPAN_LO
from daybook.sources.tables import Sources

RETENTION_DAYS = (1, 7, 14, 28)
# Sketch precision of the approximate counts: 2^16 registers, about 0.4%
# relative standard error.
SKETCH_LG_K = 16


def full_activity(spark: SparkSession, source_dir: str, window: Window | None = None) -> DataFrame:
    """The activity set over the days of ``window`` (None: all days), NULL ids left out."""
    tables = Sources(spark, source_dir)
    if window is None:
        activity = unify_activity(tables, cat.ACTIVITY_FEEDS)
    else:
        activity = activity_of(spark, tables, cat.ACTIVITY_FEEDS, window)
    return activity.where(F.col("user_id").isNotNull())


def trailing_actives(spark: SparkSession, source_dir: str, window: Window, days: int, **kwargs) -> DataFrame:
    """Exact distinct users over the trailing ``days``, reading only the days that count."""
    return rolling_active(full_activity(spark, source_dir, window.lookback(days)), window, days, **kwargs)


def rolling_active_window(
    spark: SparkSession, source_dir: str, n: int = 14, lo=SPAN_LO, hi=SPAN_HI
) -> DataFrame:
    """Exact distinct users per app over the trailing ``n`` days, every day of lo..hi."""
    if not 1 <= n <= 90:
        raise ValueError("the window length is 1 to 90 days")
    counts = trailing_actives(spark, source_dir, day_range(lo, hi), n, name="active_users")
    return counts.select("app", "event_day", F.lit(n).cast("int").alias("window_days"), "active_users")


def wau(spark: SparkSession, source_dir: str, lo=dt.date(2026, 10, 7), hi=SPAN_HI) -> DataFrame:
    """Weekly active users: distinct users over the trailing seven days."""
    return trailing_actives(spark, source_dir, day_range(lo, hi), 7, name="weekly_active_users")


def mau_history(spark: SparkSession, source_dir: str, lo=dt.date(2026, 10, 30), hi=SPAN_HI) -> DataFrame:
    """Thirty-day active users for every day of the span, exact."""
    return trailing_actives(spark, source_dir, day_range(lo, hi), 30)


def dau_mau_ratio(spark: SparkSession, source_dir: str, lo=dt.date(2026, 10, 30), hi=SPAN_HI) -> DataFrame:
    """Stickiness: daily actives over thirty-day actives per app and day."""
    window = day_range(lo, hi)
    mau = trailing_actives(spark, source_dir, window, 30)
    daily = daily_active(full_activity(spark, source_dir, window))
    rows = mau.join(daily, ["app", "event_day"], "left")
    return rows.select(
        "app",
        "event_day",
        F.coalesce(F.col("daily_active_users"), F.lit(0)).cast("bigint").alias("daily_active_users"),
        "monthly_active_users",
        safe_ratio(F.coalesce(F.col("daily_active_users"), F.lit(0)), "monthly_active_users").alias("ratio"),
    )


def _first_days(activity: DataFrame) -> DataFrame:
    return activity.groupBy("app", "user_id").agg(F.min("event_day").alias("first_day"))


def first_seen_all_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """New users per app and day: users counted on their first day in the activity set."""
    first = _first_days(full_activity(spark, source_dir))
    return first.groupBy("app", F.col("first_day").alias("event_day")).agg(F.count(F.lit(1)).alias("new_users"))


def retention_cohorts(spark: SparkSession, source_dir: str, last_day=SPAN_HI, days=RETENTION_DAYS) -> DataFrame:
    """Day-N retention of each (app, first day) cohort, for N in 1, 7, 14 and 28."""
    first_day = F.min("event_day").over(W.partitionBy("app", "user_id"))
    ages = full_activity(spark, source_dir).select("app", "event_day", first_day.alias("cohort_day"))
    active_on = lambda n: F.count_if(F.datediff("event_day", "cohort_day") == n)
    cells = [F.struct(F.lit(n).cast("int").alias("day_n"), active_on(n).alias("retained")) for n in days]
    cohorts = ages.groupBy("app", "cohort_day").agg(active_on(0).alias("cohort_size"), F.array(*cells).alias("cells"))
    rows = cohorts.select("app", "cohort_day", "cohort_size", F.explode("cells").alias("cell"))
    return rows.select("app", "cohort_day", "cell.day_n", "cohort_size", "cell.retained").where(
        F.date_add("cohort_day", F.col("day_n")) <= F.lit(last_day)
    )


def reactivated_users(
    spark: SparkSession, source_dir: str, lo=dt.date(2026, 10, 31), hi=SPAN_HI, idle_days: int = 30
) -> DataFrame:
    """Per app and day: first-time users, users back after 30+ idle days, and returning users."""
    activity = full_activity(spark, source_dir)
    by_user = W.partitionBy("app", "user_id").orderBy("event_day")
    gaps = activity.select(
        "app", "event_day", F.datediff("event_day", F.lag("event_day").over(by_user)).alias("gap")
    ).where(day_range(lo, hi).contains(F.col("event_day")))
    return gaps.groupBy("app", "event_day").agg(
        F.count_if(F.col("gap").isNull()).alias("new_users"),
        F.count_if(F.col("gap") > idle_days).alias("reactivated_users"),
        F.count_if(F.col("gap") <= idle_days).alias("returning_users"),
    )


def approx_dau(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate daily active users per app and day (HyperLogLog sketches).

    Repeated rows don't change a sketch, so the feeds are sketched as they are.
    """
    activity = activity_rows(Sources(spark, source_dir), cat.ACTIVITY_FEEDS).where("user_id IS NOT NULL")
    return activity.groupBy("app", "event_day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_LG_K)).cast("double").alias("approx_daily_active_users")
    )


def approx_mau(spark: SparkSession, source_dir: str, lo=dt.date(2026, 10, 30), hi=SPAN_HI) -> DataFrame:
    """Approximate thirty-day actives: one sketch per app and day, unioned over a sliding
    30-day frame. The work per day is one sketch merge per window day, whatever the
    number of users, which makes long backfills cheap."""
    window = day_range(lo, hi)
    tables = Sources(spark, source_dir)
    activity = activity_rows(tables, cat.ACTIVITY_FEEDS, window.lookback(30)).where("user_id IS NOT NULL")
    daily = activity.groupBy("app", "event_day").agg(F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("sketch"))
    trailing = W.partitionBy("app").orderBy(F.unix_date("event_day")).rangeBetween(-29, 0)
    # Days without activity have no sketch; a window ending on such a day
    # still has users, so every day of the range is given a row per app.
    days = daily.select("app").distinct().select("app", F.explode(F.sequence(F.lit(window.lo), F.lit(window.hi))).alias("event_day"))
    grid = days.join(daily, ["app", "event_day"], "full")
    merged = grid.select(
        "app",
        "event_day",
        F.hll_union_agg("sketch").over(trailing).alias("sketch"),
        F.count("sketch").over(trailing).alias("days_with_users"),
    )
    return merged.where(window.contains(F.col("event_day")) & (F.col("days_with_users") > 0)).select(
        "app", "event_day", F.hll_sketch_estimate("sketch").cast("double").alias("approx_monthly_active_users")
    )


def platform_dau(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active devices per mobile app, day and platform, labels as they are."""
    activity = Sources(spark, source_dir)["mobile_activity"].where(F.col("synthetic_id").isNotNull())
    return activity.groupBy("app", "event_day", "platform").agg(
        F.count_distinct(user_key("synthetic_id")).alias("daily_active_devices")
    )


def sessions_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions per active device per mobile app and day; exact repeated rows count once."""
    activity = (
        Sources(spark, source_dir)["mobile_activity"]
        .where(F.col("app").isNotNull() & F.col("synthetic_id").isNotNull())
        .distinct()
    )
    rows = activity.groupBy("app", "event_day").agg(
        F.sum("session_count").cast("bigint").alias("sessions"),
        F.count_distinct("synthetic_id").alias("devices"),
    )
    return rows.withColumn("sessions_per_device", safe_ratio("sessions", "devices"))


def canvas_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canvas users per day, platform and activity, and whether the pair counts for the product."""
    canvas = Sources(spark, source_dir)["canvas_activity"]
    rows = canvas.groupBy("event_day", "platform", "activity").agg(
        F.count_distinct("social_user_id").alias("users")
    )
    counted = F.coalesce((F.col("platform") == "canvas") & (F.col("activity") == "casino"), F.lit(False))
    return rows.withColumn("counted", counted)


def bingo_platform_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bingo users per day and device platform, with the product label the platform maps to."""
    bingo = Sources(spark, source_dir)["bingo_activity"]
    rows = bingo.groupBy(F.to_date("active_on").alias("event_day"), "device_platform").agg(
        F.count_distinct("user_id").alias("users")
    )
    product = (
        F.when(F.col("device_platform").isNull() | (F.col("device_platform") == "hub_pc"), F.lit(None))
        .when(F.col("device_platform") == "pc", F.lit("Bingo Party Canvas"))
        .otherwise(F.lit("Bingo Party Mobile"))
    )
    return rows.withColumn("product", product)


def install_reconciliation(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=SPAN_HI) -> DataFrame:
    """Registry installs against devices first seen in the activity feed, per mobile app and day."""
    tables = Sources(spark, source_dir)
    window = day_range(lo, hi)
    apps = list(cat.MOBILE_APPS)
    registry = (
        tables["app_installs"]
        .where(F.col("app").isin(apps) & F.col("synthetic_id").isNotNull() & window.contains(F.col("first_seen")))
        .select("app", F.col("first_seen").alias("event_day"), F.col("synthetic_id").alias("id"), F.lit(True).alias("in_registry"))
        .distinct()
    )
    first_active = (
        tables["mobile_activity"]
        .where(F.col("app").isin(apps) & F.col("synthetic_id").isNotNull())
        .groupBy("app", F.col("synthetic_id").alias("id"))
        .agg(F.min("event_day").alias("event_day"))
        .where(window.contains(F.col("event_day")))
        .withColumn("in_activity", F.lit(True))
    )
    both = registry.join(first_active, ["app", "event_day", "id"], "full")
    return both.groupBy("app", "event_day").agg(
        F.count_if(F.col("in_registry")).alias("registry_installs"),
        F.count_if(F.col("in_activity")).alias("first_active"),
        F.count_if(F.col("in_registry") & F.col("in_activity")).alias("in_both"),
    )


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect) for the standard parameters.
# ---------------------------------------------------------------------------

FULL_ACTIVITY_SQL = (
    "SELECT * FROM (" + ACTIVITY_SET_SQL_TEMPLATE.format(lo="1900-01-01", hi="2999-12-31") + ") WHERE user_id IS NOT NULL"
)


def _rolling_sql(days: int, lo: str, hi: str, name: str) -> str:
    return f"""
WITH act AS ({FULL_ACTIVITY_SQL}),
days AS (SELECT CAST(range AS DATE) AS x FROM range(DATE '{lo}', DATE '{hi}' + INTERVAL 1 DAY, INTERVAL 1 DAY))
SELECT a.app, d.x AS event_day, CAST(count(DISTINCT a.user_id) AS BIGINT) AS {name}
FROM days d JOIN act a ON a.event_day BETWEEN d.x - {days - 1} AND d.x
GROUP BY a.app, d.x
"""


ROLLING_ACTIVE_WINDOW_SQL = f"""
SELECT app, event_day, CAST(14 AS INTEGER) AS window_days, active_users
FROM ({_rolling_sql(14, "2026-10-01", "2026-12-31", "active_users")})
"""

WAU_SQL = _rolling_sql(7, "2026-10-07", "2026-12-31", "weekly_active_users")
MAU_HISTORY_SQL = _rolling_sql(30, "2026-10-30", "2026-12-31", "monthly_active_users")

DAU_MAU_RATIO_SQL = f"""
WITH act AS ({FULL_ACTIVITY_SQL}),
m AS ({MAU_HISTORY_SQL}),
d AS (SELECT app, event_day, count(DISTINCT user_id) AS n FROM act GROUP BY 1, 2)
SELECT m.app, m.event_day, CAST(coalesce(d.n, 0) AS BIGINT) AS daily_active_users, m.monthly_active_users,
       coalesce(d.n, 0) / m.monthly_active_users AS ratio
FROM m LEFT JOIN d ON d.app = m.app AND d.event_day = m.event_day
"""

FIRST_SEEN_ALL_PRODUCTS_SQL = f"""
WITH act AS ({FULL_ACTIVITY_SQL})
SELECT app, first_day AS event_day, CAST(count(*) AS BIGINT) AS new_users
FROM (SELECT app, user_id, min(event_day) AS first_day FROM act GROUP BY 1, 2) GROUP BY 1, 2
"""

RETENTION_COHORTS_SQL = f"""
WITH act AS ({FULL_ACTIVITY_SQL}),
f AS (SELECT app, user_id, min(event_day) AS cohort_day FROM act GROUP BY 1, 2),
n AS (SELECT * FROM (VALUES (1), (7), (14), (28)) AS t(day_n))
SELECT f.app, f.cohort_day, CAST(n.day_n AS INTEGER) AS day_n, CAST(count(*) AS BIGINT) AS cohort_size,
       CAST(count(a.user_id) AS BIGINT) AS retained
FROM f CROSS JOIN n
LEFT JOIN act a ON a.app = f.app AND a.user_id = f.user_id AND a.event_day = f.cohort_day + n.day_n
WHERE f.cohort_day + n.day_n <= DATE '2026-12-31'
GROUP BY 1, 2, 3
"""

REACTIVATED_USERS_SQL = f"""
WITH act AS ({FULL_ACTIVITY_SQL}),
g AS (SELECT a.app, a.event_day,
             (SELECT max(b.event_day) FROM act b WHERE b.app = a.app AND b.user_id = a.user_id
               AND b.event_day < a.event_day) AS prev_day
      FROM act a WHERE a.event_day BETWEEN DATE '2026-10-31' AND DATE '2026-12-31')
SELECT app, event_day,
       CAST(count(*) FILTER (WHERE prev_day IS NULL) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE prev_day < event_day - 30) AS BIGINT) AS reactivated_users,
       CAST(count(*) FILTER (WHERE prev_day >= event_day - 30) AS BIGINT) AS returning_users
FROM g GROUP BY 1, 2
"""

PLATFORM_DAU_SQL = """
SELECT app, event_day, platform, CAST(count(DISTINCT substr(synthetic_id, 1, 80)) AS BIGINT) AS daily_active_devices
FROM mobile_activity WHERE synthetic_id IS NOT NULL GROUP BY 1, 2, 3
"""

SESSIONS_PER_USER_SQL = """
WITH r AS (SELECT DISTINCT * FROM mobile_activity WHERE app IS NOT NULL AND synthetic_id IS NOT NULL)
SELECT app, event_day, CAST(sum(session_count) AS BIGINT) AS sessions,
       CAST(count(DISTINCT synthetic_id) AS BIGINT) AS devices,
       sum(session_count) / count(DISTINCT synthetic_id) AS sessions_per_device
FROM r GROUP BY 1, 2
"""

CANVAS_ENGAGEMENT_SQL = """
SELECT event_day, platform, activity, CAST(count(DISTINCT social_user_id) AS BIGINT) AS users,
       coalesce(platform = 'canvas' AND activity = 'casino', FALSE) AS counted
FROM canvas_activity GROUP BY 1, 2, 3
"""

BINGO_PLATFORM_SPLIT_SQL = """
SELECT CAST(active_on AS DATE) AS event_day, device_platform, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CASE WHEN device_platform IS NULL OR device_platform = 'hub_pc' THEN NULL
            WHEN device_platform = 'pc' THEN 'Bingo Party Canvas' ELSE 'Bingo Party Mobile' END AS product
FROM bingo_activity GROUP BY 1, 2
"""

INSTALL_RECONCILIATION_SQL = """
WITH apps AS (SELECT * FROM (VALUES ('Lucky Harbor Casino'), ('Peak Patience'), ('Harbor Grand Casino'), ('SpinWheel App')) AS t(app)),
r AS (SELECT DISTINCT app, first_seen AS event_day, synthetic_id AS id FROM app_installs
      WHERE app IN (SELECT app FROM apps) AND synthetic_id IS NOT NULL
        AND first_seen BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'),
f AS (SELECT * FROM (SELECT app, synthetic_id AS id, min(event_day) AS event_day FROM mobile_activity
      WHERE app IN (SELECT app FROM apps) AND synthetic_id IS NOT NULL GROUP BY 1, 2)
      WHERE event_day BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'),
k AS (SELECT app, event_day FROM r UNION SELECT app, event_day FROM f)
SELECT k.app, k.event_day,
       CAST((SELECT count(*) FROM r WHERE r.app = k.app AND r.event_day = k.event_day) AS BIGINT) AS registry_installs,
       CAST((SELECT count(*) FROM f WHERE f.app = k.app AND f.event_day = k.event_day) AS BIGINT) AS first_active,
       CAST((SELECT count(*) FROM r JOIN f ON r.app = f.app AND r.id = f.id AND r.event_day = f.event_day
             WHERE r.app = k.app AND r.event_day = k.event_day) AS BIGINT) AS in_both
FROM k
"""
