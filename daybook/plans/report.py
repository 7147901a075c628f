"""The daily KPI report: every product's rows for a range of report days.

``build_report`` turns product specs into one Spark plan:

1. the activity set over the days the range's 30-day windows need, for its two
   readers (daily and trailing-window actives). A job that writes the report can
   keep the set between them and pass it in;
2. every measure of every product, with one scan per source table and kind;
3. the row grid: calendar products on every day, feed-driven products on the
   days their feed reports;
4. one aggregate that attaches all metrics to the grid, then zero-fill of
   tracked metrics and NULL for untracked ones.

All heavy work (scans, the activity distinct, the rolling distinct count) is
keyed by user and partially aggregated before shuffling; everything after the
aggregates holds at most products x days rows. Each row of day x depends only
on the tables and x, so the same builder serves the daily three-day run and
long backfills.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.calendar import Window, labelled_spine, report_window
from daybook.operators.activity import ActivityFeed, daily_active, rolling_active
from daybook.operators.activity_store import activity_of
from daybook.operators.assemble import GRID, assemble, grid_rows, metric_rows
from daybook.operators.exclusion import list_facts
from daybook.operators.metrics import Blocklist, evaluate_measures
from daybook.plans.catalogue import ACTIVITY_FEEDS, BLOCKLIST_COLUMN, BLOCKLIST_TABLE, CATALOGUE
from daybook.plans.specs import ACTIVITY, METRICS, ProductSpec
from daybook.sources.schemas import KPI_COLUMNS, KPI_SCHEMA

MAU_DAYS = 30


def activity_window(window: Window, days: int = MAU_DAYS) -> Window:
    return window.lookback(days)


def _relabel(frame: DataFrame, products: Sequence[ProductSpec], metric: str) -> DataFrame:
    """Activity counts per label as counts per product (one label may feed several products)."""
    users = [p for p in products if p.source(metric) == ACTIVITY]
    if not users:
        return None
    names = F.filter(
        F.array(*[F.when(F.col("app") == F.lit(p.activity_label), F.lit(p.name)) for p in users]),
        lambda x: x.isNotNull(),
    )
    labels = sorted({p.activity_label for p in users})
    return frame.where(F.col("app").isin(labels)).select(
        F.explode(names).alias("app_name"), "event_day", metric
    )


def build_activity_set(
    spark: SparkSession, tables: Mapping[str, DataFrame], window: Window, feeds=ACTIVITY_FEEDS
) -> DataFrame:
    """The activity set over the days ``window``'s 30-day counts need."""
    return activity_of(spark, tables, feeds, activity_window(window))


def _fill(products: Sequence[ProductSpec]) -> dict[str, Column]:
    types = {f.name: f.dataType for f in KPI_SCHEMA.fields}
    fill = {}
    for metric in METRICS:
        untracked = [p.name for p in products if p.source(metric) is None]
        value = F.coalesce(F.col(metric), F.lit(0)).cast(types[metric])
        if untracked:
            value = F.when(F.col("app_name").isin(untracked), F.lit(None).cast(types[metric])).otherwise(value)
        fill[metric] = value
    return fill


def build_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    window: Window,
    products: Sequence[ProductSpec] = CATALOGUE,
    feeds: Sequence[ActivityFeed] = ACTIVITY_FEEDS,
    activity_set: DataFrame | None = None,
    rolling_method: str = "delta",
) -> DataFrame:
    """KPI rows (the stored table's columns) of ``products`` for each day of ``window``."""
    parts: list[DataFrame] = []

    calendar = [p.name for p in products if p.calendar]
    if calendar:
        parts.append(grid_rows(labelled_spine(spark, calendar, window)))

    if any(p.uses_activity for p in products):
        if activity_set is None:
            activity_set = build_activity_set(spark, tables, window, feeds)
        dau = _relabel(daily_active(activity_set, window), products, "daily_active_users")
        if dau is not None:
            parts.append(metric_rows(dau, "daily_active_users", "daily_active_users"))
        mau = _relabel(
            rolling_active(activity_set, window, MAU_DAYS, method=rolling_method),
            products,
            "monthly_active_users",
        )
        if mau is not None:
            parts.append(metric_rows(mau, "monthly_active_users", "monthly_active_users"))

    measures = [(p.name, metric, m) for p in products for metric, m in p.measures()]
    measures += [(p.name, GRID, p.driver) for p in products if p.driver is not None]
    blocklist = None
    if any(m.exclude_key for _, _, m in measures):
        blocked = tables[BLOCKLIST_TABLE]
        blocklist = Blocklist(blocked, BLOCKLIST_COLUMN, list_facts(blocked, BLOCKLIST_COLUMN))
    if measures:
        parts.extend(evaluate_measures(tables, measures, window, blocklist))

    rows = assemble(parts, METRICS, _fill(products))
    return rows.select(*[F.col(c).cast(KPI_SCHEMA[c].dataType).alias(c) for c in KPI_COLUMNS])


def report_for(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    as_of: str | dt.date,
    products: Sequence[ProductSpec] = CATALOGUE,
    **kwargs,
) -> DataFrame:
    """The daily report: the three complete days before ``as_of``."""
    return build_report(spark, tables, report_window(as_of), products, **kwargs)


def for_display(report: DataFrame) -> DataFrame:
    """Newest day first, then product, as the daily email lists them."""
    return report.orderBy(F.col("event_day").desc(), F.col("app_name"))
