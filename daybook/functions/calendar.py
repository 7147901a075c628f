"""Report windows and day spines.

The job's only time input is an explicit ``as_of`` date, so a run never depends
on the clock and a run that crosses midnight still uses one window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Window:
    """An inclusive range of report days ``lo..hi``."""

    lo: dt.date
    hi: dt.date

    def __post_init__(self):
        if self.lo > self.hi:
            raise ValueError(f"empty day range: {self.lo} is after {self.hi}")

    @property
    def days(self) -> int:
        return (self.hi - self.lo).days + 1

    def lookback(self, window_days: int) -> Window:
        """The days whose activity the trailing ``window_days`` counts of this range need."""
        return Window(self.lo - dt.timedelta(days=window_days - 1), self.hi)

    def contains(self, day: Column) -> Column:
        return day.between(F.lit(self.lo), F.lit(self.hi))



def report_window(as_of: str | dt.date, days: int = 3) -> Window:
    """The last ``days`` complete days before ``as_of``: ``as_of - days .. as_of - 1``."""
    end = as_date(as_of)
    return Window(end - dt.timedelta(days=days), end - dt.timedelta(days=1))


def day_range(lo: str | dt.date, hi: str | dt.date) -> Window:
    return Window(as_date(lo), as_date(hi))


def day_sequence(window: Window) -> Column:
    """An array column of every day of the window, for ``explode``."""
    return F.sequence(F.lit(window.lo), F.lit(window.hi), F.expr("INTERVAL 1 DAY"))


def date_spine(spark: SparkSession, window: Window, name: str = "event_day") -> DataFrame:
    """One row per day of the window, generated without reading any table."""
    return spark.range(1).select(F.explode(day_sequence(window)).alias(name))


def labelled_spine(
    spark: SparkSession, labels: list[str], window: Window, label: str = "app_name", day: str = "event_day"
) -> DataFrame:
    """One row per label and day: a small product-by-day grid built by exploding a
    day sequence on each label row, so no join is needed."""
    frame = spark.createDataFrame([(x,) for x in labels], f"{label} string")
    return frame.select(label, F.explode(day_sequence(window)).alias(day))
