"""Revenue analysis: payers, refunds, quantiles, ad yield, cohorts and week-over-week.

Payments of the three sources are brought to one shape, (app_name,
event_day, payer_id, amount), with the same product rules as the daily
report, so per-payer figures match the report's bookings. Joins of install
cohorts with payments first reduce payments to one row per (app, device,
day), which bounds each join group by the days in the span.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.calendar import day_range
from daybook.functions.columns import safe_ratio
from daybook.operators.exclusion import exclude_ids
from daybook.plans import catalogue as cat
from daybook.plans.daily import KPI_BACKFILL_SQL
from daybook.plans.defaults import BACKFILL_HI, BACKFILL_LO, SPAN_HI, SPAN_LO
from daybook.plans.report import build_report
from daybook.sources.tables import Sources

MONEY_SUM = "decimal(28,2)"
PAYING_APPS = ("Lucky Harbor Casino", "Peak Patience", "Harbor Grand Casino")


def payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment row of the paying products: app_name, event_day, payer_id, amount."""
    tables = Sources(spark, source_dir)
    direct = tables["direct_payments"]
    web = direct.where(F.col("site") == "playhub.example").select(
        F.lit("PlayHub Web").alias("app_name"), "event_day", F.col("user_id").cast("string").alias("payer_id"),
        F.col("amount_paid").alias("amount"),
    )
    social = direct.where(F.col("site") == "canvas").select(
        F.lit("PlayHub Social").alias("app_name"), "event_day", F.col("user_id").cast("string").alias("payer_id"),
        F.col("amount_paid").alias("amount"),
    )
    mobile = tables["mobile_payments"].where(F.col("app").isin(list(PAYING_APPS))).select(
        F.col("app").alias("app_name"), "event_day", F.col("synthetic_id").alias("payer_id"),
        F.col("amount_paid_usd").alias("amount"),
    )
    purchases = tables["server_events"].where(F.col("event_type_id") == 10)
    kept = exclude_ids(purchases, "attr24", tables[cat.BLOCKLIST_TABLE], cat.BLOCKLIST_COLUMN)
    wheel = kept.select(
        F.lit(cat.HOLDBACK.name).alias("app_name"), "event_day", F.col("attr24").alias("payer_id"),
        F.col("attr9").cast("decimal(18,2)").alias("amount"),
    )
    return reduce(DataFrame.unionByName, [web, social, mobile, wheel])


def _payer_days(spark, source_dir, lo, hi) -> DataFrame:
    return payments(spark, source_dir).where(day_range(lo, hi).contains(F.col("event_day")))


def payer_counts(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=SPAN_HI) -> DataFrame:
    """Distinct paying users (a positive payment that day) per product and day."""
    rows = _payer_days(spark, source_dir, lo, hi).where(F.col("payer_id").isNotNull() & (F.col("amount") > 0))
    return rows.groupBy("app_name", "event_day").agg(F.count_distinct("payer_id").alias("payers"))


def arppu(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=SPAN_HI) -> DataFrame:
    """Bookings per paying user per product and day (refunds included in bookings)."""
    rows = _payer_days(spark, source_dir, lo, hi)
    paying = F.when(F.col("payer_id").isNotNull() & (F.col("amount") > 0), F.col("payer_id"))
    out = rows.groupBy("app_name", "event_day").agg(
        F.sum("amount").cast(MONEY_SUM).alias("bookings"),
        F.count_distinct(paying).alias("payers"),
    ).where(F.col("payers") > 0)
    return out.withColumn("arppu", safe_ratio("bookings", "payers"))


def backfill_rows(spark: SparkSession, source_dir: str, lo=BACKFILL_LO, hi=BACKFILL_HI) -> DataFrame:
    """The KPI rows of every day of ``lo..hi`` (not published)."""
    return build_report(spark, Sources(spark, source_dir), day_range(lo, hi))


def arpdau(spark: SparkSession, source_dir: str, lo=BACKFILL_LO, hi=BACKFILL_HI) -> DataFrame:
    """Average bookings per daily active user for every KPI row of the backfill range."""
    rows = backfill_rows(spark, source_dir, lo, hi)
    return rows.select(
        "event_day", "app_name", "transactional_bookings", "daily_active_users",
        safe_ratio("transactional_bookings", "daily_active_users").alias("arpdau"),
    )


def week_over_week(spark: SparkSession, source_dir: str, lo=BACKFILL_LO, hi=BACKFILL_HI) -> DataFrame:
    """Daily actives and bookings against the same product's row seven days earlier."""
    rows = backfill_rows(spark, source_dir, lo, hi).select(
        "event_day", "app_name", "daily_active_users", "transactional_bookings"
    ).checkpoint(eager=True)
    prior = rows.select(
        F.date_add("event_day", 7).alias("event_day"), "app_name",
        F.col("daily_active_users").alias("prior_dau"), F.col("transactional_bookings").alias("prior_bookings"),
    )
    joined = rows.join(prior, ["event_day", "app_name"], "left")
    return joined.select(
        "event_day", "app_name", "daily_active_users", "transactional_bookings", "prior_dau", "prior_bookings",
        (safe_ratio("daily_active_users", "prior_dau") - 1).alias("dau_change"),
        (safe_ratio("transactional_bookings", "prior_bookings") - 1).alias("bookings_change"),
    )


def payment_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of purchase amounts per app and day.

    ``percentile_approx`` merges per-partition summaries, so one huge app-day is
    never sorted in a single task; with ``accuracy`` 10000 the rank error is at
    most 1/10000 of the group, and groups smaller than that are answered exactly
    (nearest rank)."""
    rows = Sources(spark, source_dir)["mobile_payments"].where(
        F.col("app").isNotNull() & (F.col("amount_paid_usd") > 0)
    )
    q = rows.groupBy("app", "event_day").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile_approx("amount_paid_usd", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "app", "event_day", "purchases",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"), F.col("q")[1].cast("decimal(18,2)").alias("p90"),
    )


def sample_payments(spark: SparkSession, source_dir: str, seed: int = 20270101, fraction: float = 0.01) -> DataFrame:
    """Each in-app payment row kept independently with probability ``fraction``.

    A row is drawn by a hash of the seed, its file's path within the table and its place in the file, so
    the sample doesn't depend on how the files are split into tasks.
    """
    rows = Sources(spark, source_dir)["mobile_payments"]
    file = F.regexp_extract("_metadata.file_path", r"/mobile_payments\.parquet/(.*)$", 1)
    draw = F.xxhash64(F.lit(seed), file, F.col("_metadata.row_index"))
    return rows.where(F.pmod(draw, F.lit(1 << 30)) < int(fraction * (1 << 30)))


def ad_revenue_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad revenue and impressions per day, app, platform, vendor, placement and country."""
    ads = Sources(spark, source_dir)["ad_daily"]
    return ads.groupBy(
        F.to_date("event_date").alias("event_day"), "app", "platform", "vendor", "placement", "country"
    ).agg(F.sum("revenue").alias("revenue"), F.sum("impressions").alias("impressions"))


def ad_ecpm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per thousand impressions per day, vendor and placement."""
    ads = Sources(spark, source_dir)["ad_daily"]
    rows = ads.groupBy(F.to_date("event_date").alias("event_day"), "vendor", "placement").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.sum("impressions").alias("impressions"),
    )
    return rows.withColumn("ecpm", safe_ratio(F.col("revenue") * 1000, "impressions"))


def bookings_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-app gross, refunds and net per app, day and platform."""
    pay = Sources(spark, source_dir)["mobile_payments"]
    amount = F.col("amount_paid_usd")
    rows = pay.groupBy("app", "event_day", "platform").agg(
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast(MONEY_SUM).alias("gross"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).cast(MONEY_SUM).alias("refunds"),
        F.count_if(amount > 0).alias("purchases"),
    )
    return rows.select(
        "app", "event_day", "platform", "gross", "refunds",
        (F.col("gross") + F.col("refunds")).cast(MONEY_SUM).alias("net"), "purchases",
    )


def holdback_impact(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=SPAN_HI) -> DataFrame:
    """The wheel app's daily bookings and installs with and without the hold-back list."""
    tables = Sources(spark, source_dir)
    window = day_range(lo, hi)
    blocked = tables[cat.BLOCKLIST_TABLE]
    purchases = tables["server_events"].where((F.col("event_type_id") == 10) & window.contains(F.col("event_day")))
    installs = tables["app_installs"].where(
        (F.col("app") == "SpinWheel App") & window.contains(F.col("first_seen"))
    ).select(F.col("first_seen").alias("event_day"), "synthetic_id")
    kept_purchases = exclude_ids(purchases, "attr24", blocked, cat.BLOCKLIST_COLUMN)
    kept_installs = exclude_ids(installs, "synthetic_id", blocked, cat.BLOCKLIST_COLUMN)

    def amount(frame, name):
        return frame.select("event_day", F.col("attr9").cast("decimal(18,2)").alias(name))

    def device(frame, name):
        return frame.select("event_day", F.col("synthetic_id").alias(name))

    parts = [
        amount(purchases, "bookings_all"), amount(kept_purchases, "bookings_kept"),
        device(installs, "installs_all"), device(kept_installs, "installs_kept"),
    ]
    long = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    rows = long.groupBy("event_day").agg(
        F.coalesce(F.sum("bookings_all"), F.lit(0)).cast(MONEY_SUM).alias("bookings_all"),
        F.coalesce(F.sum("bookings_kept"), F.lit(0)).cast(MONEY_SUM).alias("bookings_kept"),
        F.count_distinct("installs_all").alias("installs_all"),
        F.count_distinct("installs_kept").alias("installs_kept"),
    )
    return rows


def payment_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings per payment source and day as delivered and with re-deliveries collapsed."""
    tables = Sources(spark, source_dir)
    direct = tables["direct_payments"].select(
        F.col("site").alias("source"), "event_day", "transaction_id", F.col("amount_paid").alias("amount")
    )
    mobile = tables["mobile_payments"].select(
        F.lit("mobile").alias("source"), "event_day", "transaction_id", F.col("amount_paid_usd").alias("amount")
    )
    rows = direct.unionByName(mobile)
    raw = rows.groupBy("source", "event_day").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").cast(MONEY_SUM).alias("raw_amount"),
    )
    # Re-delivered rows repeat the whole transaction, so one row per id is kept.
    dedup = rows.dropDuplicates(["source", "transaction_id"]).groupBy("source", "event_day").agg(
        F.count("transaction_id").alias("distinct_transactions"),
        F.sum("amount").cast(MONEY_SUM).alias("dedup_amount"),
    )
    return raw.join(dedup, ["source", "event_day"], "left").select(
        "source", "event_day", "row_count",
        F.coalesce(F.col("distinct_transactions"), F.lit(0)).alias("distinct_transactions"),
        "raw_amount", "dedup_amount",
    )


def refund_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund rows and amounts per product and day from web, canvas and in-app payments."""
    tables = Sources(spark, source_dir)
    direct = tables["direct_payments"].select(F.col("site").alias("product"), "event_day", F.col("amount_paid").alias("amount"))
    mobile = tables["mobile_payments"].select(F.col("app").alias("product"), "event_day", F.col("amount_paid_usd").alias("amount"))
    refunds = direct.unionByName(mobile).where(F.col("amount") < 0)
    return refunds.groupBy("product", "event_day").agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("amount").cast(MONEY_SUM).alias("refund_amount")
    )


def install_source_mix(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=SPAN_HI) -> DataFrame:
    """Distinct installed devices per app, day and acquisition source."""
    registry = Sources(spark, source_dir)["app_installs"].where(day_range(lo, hi).contains(F.col("first_seen")))
    return registry.groupBy("app", "first_seen", "install_source").agg(
        F.count_distinct("synthetic_id").alias("installs")
    )


def _cohorts(tables, lo, hi) -> DataFrame:
    return (
        tables["app_installs"]
        .where(
            F.col("app").isin(list(cat.MOBILE_APPS))
            & F.col("synthetic_id").isNotNull()
            & day_range(lo, hi).contains(F.col("first_seen"))
        )
        .select("app", "synthetic_id", "first_seen")
        .distinct()
    )


def _cohort_payments(tables, lo, hi, days: int) -> DataFrame:
    """In-app payments that can fall within ``days`` of an install on ``lo..hi``."""
    span = day_range(lo, hi + dt.timedelta(days=days))
    return tables["mobile_payments"].where(F.col("app").isin(list(cat.MOBILE_APPS)) & span.contains(F.col("event_day")))


def payer_conversion(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=dt.date(2026, 12, 24), days: int = 7) -> DataFrame:
    """Share of each day's installs that make a positive payment within seven days."""
    tables = Sources(spark, source_dir)
    cohorts = _cohorts(tables, lo, hi)
    paid_days = (
        _cohort_payments(tables, lo, hi, days).where(F.col("amount_paid_usd") > 0)
        .select("app", "synthetic_id", F.col("event_day").alias("paid_day"))
        .distinct()
    )
    converted = (
        cohorts.join(paid_days, ["app", "synthetic_id"])
        .where(F.col("paid_day").between(F.col("first_seen"), F.date_add("first_seen", days)))
        .select("app", "synthetic_id", "first_seen")
        .distinct()
        .withColumn("converted", F.lit(1))
    )
    rows = cohorts.join(converted, ["app", "synthetic_id", "first_seen"], "left").groupBy("app", "first_seen").agg(
        F.count(F.lit(1)).alias("installs"), F.count("converted").alias("converted")
    )
    return rows.withColumn("rate", safe_ratio("converted", "installs"))


def cohort_bookings(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=dt.date(2026, 12, 1)) -> DataFrame:
    """Cumulative in-app bookings of each install cohort after 7 and 30 days."""
    tables = Sources(spark, source_dir)
    cohorts = _cohorts(tables, lo, hi)
    daily = _cohort_payments(tables, lo, hi, 30).where(F.col("amount_paid_usd").isNotNull()).groupBy(
        "app", "synthetic_id", F.col("event_day").alias("paid_day")
    ).agg(F.sum("amount_paid_usd").alias("amount"))
    age = F.datediff("paid_day", "first_seen")
    matched = cohorts.join(daily, ["app", "synthetic_id"]).where((age >= 0) & (age <= 30))
    spend = matched.groupBy("app", "first_seen").agg(
        F.sum(F.when(age <= 7, F.col("amount"))).alias("bookings_7"),
        F.sum("amount").alias("bookings_30"),
    )
    sizes = cohorts.groupBy("app", "first_seen").agg(F.count(F.lit(1)).alias("installs"))
    rows = sizes.join(spend, ["app", "first_seen"], "left")
    return rows.select(
        "app", "first_seen", "installs",
        F.coalesce(F.col("bookings_7"), F.lit(0)).cast(MONEY_SUM).alias("bookings_7"),
        F.coalesce(F.col("bookings_30"), F.lit(0)).cast(MONEY_SUM).alias("bookings_30"),
    )


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect) for the standard parameters.
# ---------------------------------------------------------------------------

PAYMENTS_SQL = """
SELECT 'PlayHub Web' AS app_name, event_day, CAST(user_id AS VARCHAR) AS payer_id, amount_paid AS amount
  FROM direct_payments WHERE site = 'playhub.example'
UNION ALL
SELECT 'PlayHub Social', event_day, CAST(user_id AS VARCHAR), amount_paid FROM direct_payments WHERE site = 'canvas'
UNION ALL
SELECT app, event_day, synthetic_id, amount_paid_usd FROM mobile_payments
 WHERE app IN ('Lucky Harbor Casino', 'Peak Patience', 'Harbor Grand Casino')
UNION ALL
SELECT 'Spin Wheel Slots', event_day, attr24, CAST(attr9 AS DECIMAL(18,2)) FROM server_events
 WHERE event_type_id = 10 AND attr24 NOT IN (SELECT hold_back_id FROM holdback_ids)
"""

PAYER_COUNTS_SQL = f"""
SELECT app_name, event_day, CAST(count(DISTINCT payer_id) AS BIGINT) AS payers
FROM ({PAYMENTS_SQL}) WHERE payer_id IS NOT NULL AND amount > 0
  AND event_day BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'
GROUP BY 1, 2
"""

ARPPU_SQL = f"""
SELECT app_name, event_day, CAST(sum(amount) AS DECIMAL(28,2)) AS bookings,
       CAST(count(DISTINCT payer_id) FILTER (WHERE amount > 0) AS BIGINT) AS payers,
       sum(amount) / count(DISTINCT payer_id) FILTER (WHERE amount > 0) AS arppu
FROM ({PAYMENTS_SQL}) WHERE event_day BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'
GROUP BY 1, 2 HAVING count(DISTINCT payer_id) FILTER (WHERE amount > 0) > 0
"""

PAYMENT_QUANTILES_SQL = """
WITH r AS (SELECT app, event_day, amount_paid_usd AS a,
                  row_number() OVER (PARTITION BY app, event_day ORDER BY amount_paid_usd) AS k,
                  count(*) OVER (PARTITION BY app, event_day) AS n
           FROM mobile_payments WHERE app IS NOT NULL AND amount_paid_usd > 0)
SELECT app, event_day, CAST(max(n) AS BIGINT) AS purchases,
       max(a) FILTER (WHERE k = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(a) FILTER (WHERE k = CAST(ceil(0.9 * n) AS BIGINT)) AS p90
FROM r GROUP BY 1, 2
"""

AD_REVENUE_BREAKDOWN_SQL = """
SELECT CAST(event_date AS DATE) AS event_day, app, platform, vendor, placement, country,
       sum(revenue) AS revenue, CAST(sum(impressions) AS BIGINT) AS impressions
FROM ad_daily GROUP BY 1, 2, 3, 4, 5, 6
"""

AD_ECPM_SQL = """
SELECT CAST(event_date AS DATE) AS event_day, vendor, placement, coalesce(sum(revenue), 0) AS revenue,
       CAST(sum(impressions) AS BIGINT) AS impressions,
       CASE WHEN sum(impressions) = 0 THEN NULL ELSE coalesce(sum(revenue), 0) * 1000 / sum(impressions) END AS ecpm
FROM ad_daily GROUP BY 1, 2, 3
"""

BOOKINGS_BY_PLATFORM_SQL = """
SELECT app, event_day, platform,
       coalesce(sum(amount_paid_usd) FILTER (WHERE amount_paid_usd > 0), 0) AS gross,
       coalesce(sum(amount_paid_usd) FILTER (WHERE amount_paid_usd < 0), 0) AS refunds,
       coalesce(sum(amount_paid_usd) FILTER (WHERE amount_paid_usd > 0), 0)
         + coalesce(sum(amount_paid_usd) FILTER (WHERE amount_paid_usd < 0), 0) AS net,
       CAST(count(*) FILTER (WHERE amount_paid_usd > 0) AS BIGINT) AS purchases
FROM mobile_payments GROUP BY 1, 2, 3
"""

HOLDBACK_IMPACT_SQL = """
WITH p AS (SELECT event_day, CAST(attr9 AS DECIMAL(18,2)) AS a,
                  attr24 NOT IN (SELECT hold_back_id FROM holdback_ids) AS kept
           FROM server_events WHERE event_type_id = 10 AND event_day BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'),
i AS (SELECT first_seen AS event_day, synthetic_id,
             synthetic_id NOT IN (SELECT hold_back_id FROM holdback_ids) AS kept
      FROM app_installs WHERE app = 'SpinWheel App' AND first_seen BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'),
d AS (SELECT event_day FROM p UNION SELECT event_day FROM i)
SELECT d.event_day,
       CAST(coalesce((SELECT sum(a) FROM p WHERE p.event_day = d.event_day), 0) AS DECIMAL(28,2)) AS bookings_all,
       CAST(coalesce((SELECT sum(a) FROM p WHERE p.event_day = d.event_day AND kept), 0) AS DECIMAL(28,2)) AS bookings_kept,
       CAST((SELECT count(DISTINCT synthetic_id) FROM i WHERE i.event_day = d.event_day) AS BIGINT) AS installs_all,
       CAST((SELECT count(DISTINCT synthetic_id) FROM i WHERE i.event_day = d.event_day AND kept) AS BIGINT) AS installs_kept
FROM d
"""

PAYMENT_DEDUP_SQL = """
WITH r AS (SELECT site AS source, event_day, transaction_id, amount_paid AS amount FROM direct_payments
           UNION ALL SELECT 'mobile', event_day, transaction_id, amount_paid_usd FROM mobile_payments),
u AS (SELECT DISTINCT * FROM r)
SELECT r.source, r.event_day, CAST(count(*) AS BIGINT) AS row_count,
       CAST((SELECT count(DISTINCT transaction_id) FROM u WHERE u.source = r.source AND u.event_day = r.event_day) AS BIGINT)
         AS distinct_transactions,
       sum(r.amount) AS raw_amount,
       (SELECT sum(amount) FROM u WHERE u.source = r.source AND u.event_day = r.event_day) AS dedup_amount
FROM r GROUP BY 1, 2
"""

REFUND_TOTALS_SQL = """
SELECT product, event_day, CAST(count(*) AS BIGINT) AS refunds, sum(amount) AS refund_amount
FROM (SELECT site AS product, event_day, amount_paid AS amount FROM direct_payments
      UNION ALL SELECT app, event_day, amount_paid_usd FROM mobile_payments)
WHERE amount < 0 GROUP BY 1, 2
"""

INSTALL_SOURCE_MIX_SQL = """
SELECT app, first_seen, install_source, CAST(count(DISTINCT synthetic_id) AS BIGINT) AS installs
FROM app_installs WHERE first_seen BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' GROUP BY 1, 2, 3
"""

PAYER_CONVERSION_SQL = """
WITH c AS (SELECT DISTINCT app, synthetic_id, first_seen FROM app_installs
           WHERE app IN ('Lucky Harbor Casino', 'Peak Patience', 'Harbor Grand Casino', 'SpinWheel App')
             AND synthetic_id IS NOT NULL AND first_seen BETWEEN DATE '2026-10-01' AND DATE '2026-12-24')
SELECT app, first_seen, CAST(count(*) AS BIGINT) AS installs,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM mobile_payments p WHERE p.app = c.app
            AND p.synthetic_id = c.synthetic_id AND p.amount_paid_usd > 0
            AND p.event_day BETWEEN c.first_seen AND c.first_seen + 7)) AS BIGINT) AS converted,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM mobile_payments p WHERE p.app = c.app
            AND p.synthetic_id = c.synthetic_id AND p.amount_paid_usd > 0
            AND p.event_day BETWEEN c.first_seen AND c.first_seen + 7)) / count(*) AS rate
FROM c GROUP BY 1, 2
"""

COHORT_BOOKINGS_SQL = """
WITH c AS (SELECT DISTINCT app, synthetic_id, first_seen FROM app_installs
           WHERE app IN ('Lucky Harbor Casino', 'Peak Patience', 'Harbor Grand Casino', 'SpinWheel App')
             AND synthetic_id IS NOT NULL AND first_seen BETWEEN DATE '2026-10-01' AND DATE '2026-12-01')
SELECT c.app, c.first_seen, CAST(count(DISTINCT c.synthetic_id) AS BIGINT) AS installs,
       CAST(coalesce(sum(p.amount_paid_usd) FILTER (WHERE p.event_day <= c.first_seen + 7), 0) AS DECIMAL(28,2)) AS bookings_7,
       CAST(coalesce(sum(p.amount_paid_usd), 0) AS DECIMAL(28,2)) AS bookings_30
FROM c LEFT JOIN mobile_payments p ON p.app = c.app AND p.synthetic_id = c.synthetic_id
  AND p.event_day BETWEEN c.first_seen AND c.first_seen + 30
GROUP BY 1, 2
"""

ARPDAU_SQL = f"""
SELECT event_day, app_name, transactional_bookings, daily_active_users,
       CASE WHEN daily_active_users = 0 OR daily_active_users IS NULL OR transactional_bookings IS NULL THEN NULL
            ELSE CAST(transactional_bookings AS DOUBLE) / daily_active_users END AS arpdau
FROM ({KPI_BACKFILL_SQL})
"""

WEEK_OVER_WEEK_SQL = f"""
WITH r AS (SELECT event_day, app_name, daily_active_users, transactional_bookings FROM ({KPI_BACKFILL_SQL}))
SELECT r.event_day, r.app_name, r.daily_active_users, r.transactional_bookings,
       p.daily_active_users AS prior_dau, p.transactional_bookings AS prior_bookings,
       CASE WHEN p.daily_active_users IS NULL OR p.daily_active_users = 0 THEN NULL
            ELSE CAST(r.daily_active_users AS DOUBLE) / p.daily_active_users - 1 END AS dau_change,
       CASE WHEN p.transactional_bookings IS NULL OR p.transactional_bookings = 0 THEN NULL
            ELSE CAST(r.transactional_bookings AS DOUBLE) / CAST(p.transactional_bookings AS DOUBLE) - 1 END
         AS bookings_change
FROM r LEFT JOIN r AS p ON p.app_name = r.app_name AND p.event_day = r.event_day - 7
"""
