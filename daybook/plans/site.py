"""Web traffic analysis over site events: top visitors, robots, lateness and drift.

Site events are the largest table and one monitoring visitor holds a large
share of its rows. Every per-visitor count here is a partial-then-final
aggregate, so that visitor costs one row per map task in the shuffle. The
top-k report ranks visitors in salted buckets first, so no single task ranks
all visitors of a site.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from daybook.plans.defaults import RESTATED_DAYS
from daybook.sources.tables import Sources

# Visitors of a site are ranked first within this many hash buckets, so one
# task sorts about 1/1024 of a site's visitors; the final ranking then sees at
# most 1024 x k candidates per site.
TOP_BUCKETS = 1024


def _site(spark, source_dir) -> DataFrame:
    return Sources(spark, source_dir)["site_events"]


def top_visitors(spark: SparkSession, source_dir: str, k: int = 20, buckets: int = TOP_BUCKETS) -> DataFrame:
    """The ``k`` visitors with most page views per site, ties by visitor id (binary order)."""
    views = _site(spark, source_dir).where(
        (F.col("event_name") == "pageview") & F.col("attr1").isNotNull() & F.col("attr4").isNotNull()
    )
    counts = views.groupBy("attr1", "attr4").agg(F.count(F.lit(1)).alias("pageviews"))
    order = [F.col("pageviews").desc(), F.col("attr4").asc()]
    # The global top k of a site is inside the union of every bucket's top k.
    bucket = F.pmod(F.xxhash64("attr4"), F.lit(buckets))
    local = counts.withColumn("bucket", bucket).withColumn(
        "local_rank", F.row_number().over(W.partitionBy("attr1", "bucket").orderBy(*order))
    ).where(F.col("local_rank") <= k)
    ranked = local.withColumn("rank_no", F.row_number().over(W.partitionBy("attr1").orderBy(*order)))
    return ranked.where(F.col("rank_no") <= k).select(
        "attr1", F.col("rank_no").cast("int").alias("rank_no"), "attr4", "pageviews"
    )


def _late(restated_days: int = RESTATED_DAYS):
    deadline = F.date_add("event_day", restated_days).cast("timestamp_ntz")
    return F.col("loaded_at") >= deadline


def late_arrivals(spark: SparkSession, source_dir: str, restated_days: int = RESTATED_DAYS) -> DataFrame:
    """Per site and day: all events, those that arrived after the day's last restatement,
    late page views, and the largest arrival delay in whole hours."""
    site = _site(spark, source_dir)
    delay_us = F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(F.col("event_time").cast("timestamp"))
    late = _late(restated_days)
    rows = site.groupBy("attr1", "event_day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        F.count_if(late & (F.col("event_name") == "pageview")).alias("late_pageviews"),
        F.max(delay_us).alias("max_delay_us"),
    )
    return rows.select(
        "attr1", "event_day", "events", "late_events", "late_pageviews",
        F.floor(F.col("max_delay_us") / F.lit(3_600_000_000)).cast("bigint").alias("max_delay_hours"),
    )


def event_day_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose recorded day differs from their timestamp's date, per site and date."""
    site = _site(spark, source_dir)
    stamp_day = F.to_date("event_time")
    drifted = site.where(F.col("event_day") != stamp_day)
    return drifted.groupBy("attr1", stamp_day.alias("event_time_day")).agg(
        F.count(F.lit(1)).alias("drifted_rows"),
        F.count_if(F.col("event_day") == F.date_sub(stamp_day, 1)).alias("day_before"),
        F.count_if(F.col("event_day") == F.date_add(stamp_day, 1)).alias("day_after"),
    )


def heavy_visitors(spark: SparkSession, source_dir: str, k: int = 1000) -> DataFrame:
    """Visitors with at least ``k`` distinct page views in a day on a site, with their share."""
    views = (
        _site(spark, source_dir)
        .where((F.col("event_name") == "pageview") & F.col("attr4").isNotNull())
        .dropDuplicates(["event_id"])
    )
    per_visitor = views.groupBy("attr1", "event_day", "attr4").agg(F.count(F.lit(1)).alias("pageviews"))
    totals = per_visitor.groupBy("attr1", "event_day").agg(F.sum("pageviews").alias("site_pageviews"))
    heavy = per_visitor.where(F.col("pageviews") >= k)
    joined = heavy.join(totals, heavy["attr1"].eqNullSafe(totals["attr1"]) & (heavy["event_day"] == totals["event_day"]))
    return joined.select(
        heavy["attr1"], heavy["event_day"], "attr4", "pageviews",
        (F.col("pageviews") / F.col("site_pageviews")).cast("double").alias("share"),
    )


def site_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits: runs of a visitor's events in which none comes more than ``gap_minutes`` after the last.

    All of a visitor's events within one clock interval as long as the gap belong to one
    visit, so they are first aggregated by interval. Only these rows, a fixed number a
    day even for a visitor with millions of events, are then ordered and joined to visits.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    events = _site(spark, source_dir).where("attr4 IS NOT NULL").dropDuplicates(["event_id"])
    second = F.timestamp_diff("SECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("event_time"))
    page = F.when(F.col("event_name") == "pageview", F.struct("event_time", "event_id", "attr2"))
    parts = events.groupBy("attr1", "attr4", F.floor(second / (60 * gap_minutes)).alias("interval")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("events"),
        F.count(page).alias("pageviews"), F.min(page).alias("entry"), F.max(page).alias("exit"),
    )
    order = W.partitionBy("attr1", "attr4").orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(order) + gap, F.lit(True)).cast("int")
    visits = parts.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(order))
    return visits.groupBy("attr1", "attr4", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("events").alias("events"), F.sum("pageviews").alias("pageviews"),
        F.min("entry")["attr2"].alias("entry_page"), F.max("exit")["attr2"].alias("exit_page"),
    ).drop("visit")


def hourly_pageviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views and distinct visitors per site, day and hour of the event time."""
    views = _site(spark, source_dir).where(F.col("event_name") == "pageview")
    return views.groupBy(
        "attr1", F.to_date("event_time").alias("event_day"), F.hour("event_time").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("pageviews"), F.count_distinct("attr4").alias("visitors"))


def approx_visitors(spark: SparkSession, source_dir: str, lg_k: int = 16) -> DataFrame:
    """Approximate distinct visitors per site over the whole span (HyperLogLog)."""
    site = _site(spark, source_dir)
    return site.groupBy("attr1").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("attr4", lg_k)).cast("double").alias("approx_visitors")
    )


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect) for the standard parameters.
# ---------------------------------------------------------------------------

TOP_VISITORS_SQL = """
WITH c AS (SELECT attr1, attr4, count(*) AS pageviews FROM site_events
           WHERE event_name = 'pageview' AND attr1 IS NOT NULL AND attr4 IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY attr1 ORDER BY pageviews DESC, attr4 COLLATE "C" ASC) AS rank_no FROM c)
SELECT attr1, CAST(rank_no AS INTEGER) AS rank_no, attr4, CAST(pageviews AS BIGINT) AS pageviews FROM r WHERE rank_no <= 20
"""

LATE_ARRIVALS_SQL = """
SELECT attr1, event_day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE loaded_at >= CAST(event_day + 3 AS TIMESTAMP)) AS BIGINT) AS late_events,
       CAST(count(*) FILTER (WHERE loaded_at >= CAST(event_day + 3 AS TIMESTAMP) AND event_name = 'pageview') AS BIGINT)
         AS late_pageviews,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(event_time)) / 3600000000) AS BIGINT) AS max_delay_hours
FROM site_events GROUP BY 1, 2
"""

EVENT_DAY_DRIFT_SQL = """
SELECT attr1, CAST(event_time AS DATE) AS event_time_day, CAST(count(*) AS BIGINT) AS drifted_rows,
       CAST(count(*) FILTER (WHERE event_day = CAST(event_time AS DATE) - 1) AS BIGINT) AS day_before,
       CAST(count(*) FILTER (WHERE event_day = CAST(event_time AS DATE) + 1) AS BIGINT) AS day_after
FROM site_events WHERE event_day <> CAST(event_time AS DATE) GROUP BY 1, 2
"""

HEAVY_VISITORS_SQL = """
WITH v AS (SELECT DISTINCT * FROM site_events WHERE event_name = 'pageview' AND attr4 IS NOT NULL),
c AS (SELECT attr1, event_day, attr4, count(*) AS pageviews FROM v GROUP BY 1, 2, 3),
t AS (SELECT attr1, event_day, sum(pageviews) AS total FROM c GROUP BY 1, 2)
SELECT c.attr1, c.event_day, c.attr4, CAST(c.pageviews AS BIGINT) AS pageviews, c.pageviews / t.total AS share
FROM c JOIN t ON c.attr1 IS NOT DISTINCT FROM t.attr1 AND c.event_day = t.event_day
WHERE c.pageviews >= 1000
"""

HOURLY_PAGEVIEWS_SQL = """
SELECT attr1, CAST(event_time AS DATE) AS event_day, CAST(hour(event_time) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS pageviews, CAST(count(DISTINCT attr4) AS BIGINT) AS visitors
FROM site_events WHERE event_name = 'pageview' GROUP BY 1, 2, 3
"""

SITE_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, attr1, attr4, event_time, event_name, attr2 FROM site_events WHERE attr4 IS NOT NULL),
s AS (SELECT *, CASE WHEN event_time <= lag(event_time) OVER v + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM e WINDOW v AS (PARTITION BY attr1, attr4 ORDER BY event_time, event_id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY attr1, attr4 ORDER BY event_time, event_id) AS visit FROM s)
SELECT attr1, attr4, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (event_name = 'pageview') AS pageviews,
       first(attr2 ORDER BY event_time, event_id) FILTER (event_name = 'pageview') AS entry_page,
       last(attr2 ORDER BY event_time, event_id) FILTER (event_name = 'pageview') AS exit_page
FROM n GROUP BY attr1, attr4, visit
"""
