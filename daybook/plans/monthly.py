"""The management summary: each product's month, and the portfolio's total.

It is made of the daily report's rows, a few a day, so everything here is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from daybook.plans import catalogue as cat
from daybook.plans.daily import KPI_BACKFILL_SQL
from daybook.plans.defaults import BACKFILL_HI, BACKFILL_LO
from daybook.plans.jobs import kpi_backfill

PORTFOLIO = "Portfolio"
SUMS = {
    "bookings": "decimal(28,2)", "installs": "bigint", "ua_spend": "decimal(28,2)", "ad_revenue": "decimal(28,2)",
}


def month_rows(report: DataFrame) -> DataFrame:
    """The summary of daily report rows, newest month first and the portfolio last in its month.

    The portfolio's ad revenue leaves out the cash-games site, whose figure repeats that
    of the mobile casino. It has no actives: people aren't matched across products.
    """
    products = report.groupBy(F.trunc("event_day", "month").alias("month"), "app_name").agg(
        F.sum("transactional_bookings").alias("bookings"),
        F.avg("daily_active_users").alias("average_dau"),
        F.max_by("monthly_active_users", "event_day").alias("closing_mau"),
        F.sum("installs").alias("installs"),
        F.sum("user_acquisition_spend").alias("ua_spend"),
        F.sum("advertising_revenue").alias("ad_revenue"),
    )
    own_ads = F.when(F.col("app_name") != cat.CASH.name, F.col("ad_revenue"))
    total = products.withColumn("ad_revenue", own_ads).groupBy("month").agg(*[F.sum(c).alias(c) for c in SUMS])
    rows = products.unionByName(total.withColumn("app_name", F.lit(PORTFOLIO)), allowMissingColumns=True)
    rows = rows.withColumns({c: F.col(c).cast(kind) for c, kind in SUMS.items()})
    by_app = W.partitionBy("app_name").orderBy("month")
    follows = F.lag("month").over(by_app) == F.add_months("month", -1)
    before = F.when(follows, F.lag("bookings").over(by_app)).cast("double")
    order = [F.col("month").desc(), F.col("app_name") == PORTFOLIO, F.col("app_name")]
    return rows.select(
        F.row_number().over(W.orderBy(*order)).alias("position"), "month", "app_name", "bookings",
        (F.try_divide(F.col("bookings").cast("double"), before) - 1).alias("bookings_change"),
        "average_dau", "closing_mau", "installs", "ua_spend", "ad_revenue",
    ).orderBy("position")


def monthly_report(spark: SparkSession, source_dir: str, lo=BACKFILL_LO, hi=BACKFILL_HI) -> DataFrame:
    """The months of ``lo..hi``, from a backfill of their daily rows."""
    return month_rows(kpi_backfill(spark, source_dir, lo, hi))


# The same for November and December 2026 in plain SQL (DuckDB dialect).
MONTHLY_REPORT_SQL = f"""
WITH p AS (
  SELECT CAST(date_trunc('month', event_day) AS DATE) AS month, app_name, sum(transactional_bookings) AS bookings,
         avg(daily_active_users) AS average_dau, arg_max(monthly_active_users, event_day) AS closing_mau,
         sum(installs) AS installs, sum(user_acquisition_spend) AS ua_spend, sum(advertising_revenue) AS ad_revenue
  FROM ({KPI_BACKFILL_SQL}) GROUP BY 1, 2),
r AS (SELECT * FROM p UNION ALL
  SELECT month, 'Portfolio', sum(bookings), NULL, NULL, sum(installs), sum(ua_spend),
         sum(ad_revenue) FILTER (app_name <> 'Cash Clash') FROM p GROUP BY 1)
SELECT row_number() OVER (ORDER BY r.month DESC, r.app_name = 'Portfolio', r.app_name) AS position, r.month, r.app_name,
       CAST(r.bookings AS DECIMAL(28,2)) AS bookings,
       CAST(r.bookings AS DOUBLE) / nullif(CAST(b.bookings AS DOUBLE), 0) - 1 AS bookings_change,
       r.average_dau, r.closing_mau, CAST(r.installs AS BIGINT) AS installs,
       CAST(r.ua_spend AS DECIMAL(28,2)) AS ua_spend, CAST(r.ad_revenue AS DECIMAL(28,2)) AS ad_revenue
FROM r LEFT JOIN r b ON b.app_name = r.app_name AND b.month = r.month - INTERVAL 1 MONTH
"""
