"""The activity set and the active-user counts built on it.

Every activity feed is mapped to ``(app, event_day, user_id)`` and the union is
deduplicated once. Daily actives are then a plain count per product and day,
and trailing-window actives an exact rolling distinct count.

Scale notes:

* The set is deduplicated with one aggregate whose partial (map-side) step
  removes repeats before the shuffle, so a single id that holds a large share
  of the raw rows (a monitoring visitor, a QA device) sends at most one row per
  day and map task across the network.
* Daily actives count rows of the set (already distinct), so they need no
  second distinct shuffle.
* Rolling distinct counts cannot add daily counts. Two exact strategies are
  offered: ``explode`` sends each user-day to the few report days it covers
  (cheap for a 3-day report), ``delta`` turns each user's active days into
  +1/-1 interval edges and a running sum per product (cheap for long ranges,
  two rows per user-day whatever the window length).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.calendar import Window
from daybook.functions.columns import user_key


@dataclass(frozen=True)
class ActivityFeed:
    """How one source table contributes to the activity set.

    All fields are Spark SQL expressions over the table's columns: ``label`` is
    the product the row counts for, ``day`` its activity day, ``user`` the raw
    id (it is turned into text of at most 80 characters) and ``where`` the rows
    that count.

    ``bounds`` is an optional filter equivalent to "day within the window"
    written on stored columns, for when ``day`` is an expression Parquet
    cannot filter on (a CASE over two columns). It may use ``{lo}``, ``{hi}``
    and ``{end}`` (the day after ``hi``); the exact day filter still applies.
    """

    table: str
    label: str
    day: str
    user: str
    where: str = "true"
    bounds: str | None = None


def feed_rows(frame: DataFrame, feed: ActivityFeed, window: Window | None) -> DataFrame:
    rows = frame.where(F.expr(feed.where))
    day = F.expr(feed.day)
    if window is not None:
        if feed.bounds is not None:
            end = window.hi + dt.timedelta(days=1)
            rows = rows.where(F.expr(feed.bounds.format(lo=window.lo, hi=window.hi, end=end)))
        rows = rows.where(window.contains(day))
    return rows.select(
        F.expr(feed.label).alias("app"),
        day.alias("event_day"),
        user_key(F.expr(feed.user)).alias("user_id"),
    )


def activity_rows(
    tables: Mapping[str, DataFrame],
    feeds: Iterable[ActivityFeed],
    window: Window | None = None,
) -> DataFrame:
    """(app, event_day, user_id) of every feed row that counts, repeats included."""
    return reduce(DataFrame.unionByName, [feed_rows(tables[f.table], f, window) for f in feeds])


def unify_activity(
    tables: Mapping[str, DataFrame],
    feeds: Iterable[ActivityFeed],
    window: Window | None = None,
) -> DataFrame:
    """The deduplicated set of (app, event_day, user_id) over all feeds.

    A NULL user id is kept as one value of the set, as a set would; the counts
    below ignore it. ``window`` bounds every feed to its days (``None`` = all).
    """
    return activity_rows(tables, feeds, window).distinct()


@contextmanager
def kept_set(activity: DataFrame) -> Iterator[DataFrame]:
    """The set, kept in memory and on disk for the readers within the block only.

    Spark serves a kept set to any later query with the same plan, also after new
    files have arrived, so a job must let go of it when its rows are written.
    """
    activity.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield activity
    finally:
        activity.unpersist()


def daily_active(activity_set: DataFrame, window: Window | None = None, name: str = "daily_active_users") -> DataFrame:
    """Distinct non-null users per (app, event_day) of an activity *set*."""
    rows = activity_set.where(F.col("user_id").isNotNull())
    if window is not None:
        rows = rows.where(window.contains(F.col("event_day")))
    return rows.groupBy("app", "event_day").agg(F.count("user_id").alias(name))


def rolling_active(
    activity_set: DataFrame,
    window: Window,
    days: int = 30,
    name: str = "monthly_active_users",
    method: str = "delta",
) -> DataFrame:
    """Exact distinct users per app over ``[x - days + 1, x]`` for each day x of ``window``.

    One row per (app, x) with at least one user in its trailing window.
    ``delta`` sends two rows per user-day whatever the range and the window. The other
    methods cross-check it: ``explode`` copies each user-day to the days it counts for, and
    ``range_join`` joins the user-days to a broadcast spine of the range's days
    with a between condition, the plain statement of the metric, kept to
    compare both with.
    """
    if days < 1:
        raise ValueError("a trailing window has at least one day")
    rows = activity_set.where(
        F.col("user_id").isNotNull() & window.lookback(days).contains(F.col("event_day"))
    ).select("app", "event_day", "user_id")
    if method == "explode":
        return _rolling_by_explode(rows, window, days, name)
    if method == "delta":
        return _rolling_by_delta(rows, window, days, name)
    if method == "range_join":
        return _rolling_by_range_join(rows, window, days, name)
    raise ValueError(f"unknown method {method}")


def _rolling_by_range_join(rows: DataFrame, window: Window, days: int, name: str) -> DataFrame:
    # The spine has one row per day of the range, a size known before the
    # job runs, so it is broadcast; each user-day meets every spine day.
    spine = rows.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(window.lo), F.lit(window.hi))).alias("x")
    )
    joined = rows.join(
        F.broadcast(spine),
        F.col("event_day").between(F.date_sub(F.col("x"), days - 1), F.col("x")),
    )
    return joined.groupBy("app", F.col("x").alias("event_day")).agg(F.count_distinct("user_id").alias(name))


def _rolling_by_explode(rows: DataFrame, window: Window, days: int, name: str) -> DataFrame:
    # Each user-day d covers report days max(d, lo) .. min(d + days - 1, hi).
    first = F.greatest(F.col("event_day"), F.lit(window.lo))
    last = F.least(F.date_add(F.col("event_day"), days - 1), F.lit(window.hi))
    covered = rows.select(
        "app", "user_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("event_day")
    )
    return covered.groupBy("app", "event_day").agg(F.count_distinct("user_id").alias(name))


def _rolling_by_delta(rows: DataFrame, window: Window, days: int, name: str) -> DataFrame:
    # A user active on sorted days d1 < d2 < ... is counted on x when some
    # d_i <= x < d_i + days. The half-open pieces [d_i, min(d_i + days, d_i+1))
    # are disjoint and cover exactly those x, so +1 at each start and -1 at
    # each end, summed per app and accumulated over days, is the exact count.
    by_user = W.partitionBy("app", "user_id").orderBy("event_day")
    expiry = F.date_add(F.col("event_day"), days)
    end = F.least(expiry, F.coalesce(F.lead("event_day").over(by_user), expiry))
    pieces = rows.select("app", "event_day", end.alias("end_day"))
    edges = pieces.select(
        "app",
        F.explode(
            F.array(
                F.struct(F.col("event_day").alias("day"), F.lit(1).alias("step")),
                F.struct(F.col("end_day").alias("day"), F.lit(-1).alias("step")),
            )
        ).alias("edge"),
    ).select("app", "edge.day", "edge.step")
    per_day = edges.where(F.col("day") <= F.lit(window.hi)).groupBy("app", "day").agg(
        F.sum("step").alias("step")
    )
    return running_level(per_day, ["app"], window).select("app", "event_day", F.col("level").cast(T.LongType()).alias(name))


def running_level(steps: DataFrame, by: Sequence[str], window: Window) -> DataFrame:
    """The running sum of ``step`` on each day of ``window`` as ``level``, where it is above 0.

    ``steps`` has one row per ``by`` and ``day``. Its row holds from its day until the next one, so
    each ``event_day`` carries the columns of the latest row.
    """
    # At most the range's length of rows per group.
    ordered = W.partitionBy(*by).orderBy("day")
    levels = steps.select(
        "*",
        F.sum("step").over(ordered.rowsBetween(W.unboundedPreceding, W.currentRow)).alias("level"),
        F.lead("day").over(ordered).alias("next_day"),
    ).where(F.col("level") > 0)
    first = F.greatest(F.col("day"), F.lit(window.lo))
    last = F.least(F.coalesce(F.date_sub(F.col("next_day"), 1), F.lit(window.hi)), F.lit(window.hi))
    return levels.where(first <= last).select(
        "*", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("event_day")
    )
