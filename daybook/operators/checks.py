"""Data checks on KPI rows before they are published.

Each violation is one row (check_name, event_day, app_name):

* ``duplicate_key``: an (event_day, app_name) held by more than one row;
* ``missing_day``: a report day of a calendar product without a row;
* ``dau_above_mau``: a row whose monthly actives are below its daily actives.

An empty result means the rows may be published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.calendar import Window, labelled_spine


class KpiCheckFailed(RuntimeError):
    """The fresh KPI rows failed a data check, so nothing was published.

    ``total`` counts every violation; ``examples`` holds the first ten by day and product.
    """

    def __init__(self, examples: list[dict], total: int):
        self.examples, self.total = examples, total
        shown = ", ".join(f"{v['check_name']} {v['event_day']} {v['app_name']}" for v in examples)
        super().__init__(f"{total} KPI check violation(s), among them: {shown}")


def raise_violations(found: DataFrame) -> None:
    """Raise :class:`KpiCheckFailed` if ``found`` has any row."""
    total = found.count()
    if total:
        examples = found.orderBy("event_day", "app_name", "check_name").limit(10).collect()
        raise KpiCheckFailed([r.asDict() for r in examples], total)


def check_kpis(
    spark: SparkSession, rows: DataFrame, calendar_products: Sequence[str], window: Window
) -> DataFrame:
    keys = ["event_day", "app_name"]
    duplicate = (
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit("duplicate_key").alias("check_name"), *keys)
    )
    expected = labelled_spine(spark, list(calendar_products), window)
    missing = expected.join(rows.select(*keys), keys, "left_anti").select(
        F.lit("missing_day").alias("check_name"), *keys
    )
    inverted = (
        rows.where(F.col("monthly_active_users").isNotNull() & (F.col("monthly_active_users") < F.col("daily_active_users")))
        .select(F.lit("dau_above_mau").alias("check_name"), *keys)
        .distinct()
    )
    return duplicate.unionByName(missing).unionByName(inverted)


def assert_kpis(spark: SparkSession, rows: DataFrame, calendar_products: Sequence[str], window: Window) -> None:
    """Raise :class:`KpiCheckFailed` when any check finds a violation."""
    raise_violations(check_kpis(spark, rows, calendar_products, window))


def check_runs(
    spark: SparkSession,
    rows: DataFrame,
    calendar_products: Sequence[str],
    first,
    last,
    report_days: int = 3,
    run: str = "run",
) -> DataFrame:
    """The same checks for the fresh rows of many daily runs at once.

    ``rows`` holds every run's rows, tagged with the run's as_of date in
    ``run``; run r must cover r-report_days .. r-1. Violations carry the run.
    """
    keys = [run, "event_day", "app_name"]
    duplicate = (
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit("duplicate_key").alias("check_name"), *keys)
    )
    runs = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(run))
    expected = runs.select(
        run,
        F.explode(F.sequence(F.date_sub(F.col(run), report_days), F.date_sub(F.col(run), 1))).alias("event_day"),
    ).select(run, "event_day", F.explode(F.array(*[F.lit(p) for p in calendar_products])).alias("app_name"))
    missing = expected.join(rows.select(*keys), keys, "left_anti").select(
        F.lit("missing_day").alias("check_name"), *keys
    )
    inverted = (
        rows.where(F.col("monthly_active_users").isNotNull() & (F.col("monthly_active_users") < F.col("daily_active_users")))
        .select(F.lit("dau_above_mau").alias("check_name"), *keys)
        .distinct()
    )
    return duplicate.unionByName(missing).unionByName(inverted)
