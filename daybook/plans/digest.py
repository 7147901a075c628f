"""The daily email's table: each product's latest KPIs against the week before.

One aggregate over the report rows of the last 14 complete days: per product
and metric, the value of the last day, the value on the same weekday a week
earlier, the relative change, and the mean of the last seven days. Metrics a
product does not track stay NULL and are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.calendar import as_date, day_range
from daybook.functions.columns import safe_ratio
from daybook.plans.defaults import AS_OF
from daybook.plans.report import build_report
from daybook.plans.specs import METRICS
from daybook.sources.tables import Sources


def digest_rows(report: DataFrame, last_day: dt.date) -> DataFrame:
    """Per (app_name, metric): last_value, week_ago_value, week_change and mean_7d."""
    long = report.select(
        "event_day",
        "app_name",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])
        ).alias("m"),
    ).select("event_day", "app_name", "m.metric", "m.value").where(F.col("value").isNotNull())
    week_ago = last_day - dt.timedelta(days=7)
    recent = F.col("event_day") > F.lit(week_ago)
    out = long.groupBy("app_name", "metric").agg(
        F.max(F.when(F.col("event_day") == F.lit(last_day), F.col("value"))).alias("last_value"),
        F.max(F.when(F.col("event_day") == F.lit(week_ago), F.col("value"))).alias("week_ago_value"),
        F.avg(F.when(recent, F.col("value"))).alias("mean_7d"),
        F.count_if(recent).alias("days_7d"),
    )
    return out.select(
        F.lit(last_day).alias("event_day"),
        "app_name",
        "metric",
        "last_value",
        "week_ago_value",
        (safe_ratio("last_value", "week_ago_value") - 1).alias("week_change"),
        "mean_7d",
        "days_7d",
    )


def daily_digest(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """The email table for the run as of ``as_of`` (its last complete day is as_of-1)."""
    last_day = as_date(as_of) - dt.timedelta(days=1)
    window = day_range(last_day - dt.timedelta(days=13), last_day)
    return digest_rows(build_report(spark, Sources(spark, source_dir), window), last_day)
