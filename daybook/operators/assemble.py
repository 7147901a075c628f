"""Putting per-metric frames together onto the report's rows.

The report grid (which product-days get a row) and every metric arrive as
long frames of (app_name, event_day, metric, value). One aggregate turns them
into wide rows, keeping only grid rows, which is a left join of every metric
onto the grid done in a single shuffle of at most products x days x metrics
rows, instead of a chain of joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.metrics import VALUE_TYPE

GRID = "_grid"


def grid_rows(grid: DataFrame) -> DataFrame:
    """Mark (app_name, event_day) rows of a grid for :func:`assemble`."""
    return grid.select(
        "app_name",
        "event_day",
        F.lit(GRID).alias("metric"),
        F.lit(None).cast(VALUE_TYPE).alias("value"),
    )


def metric_rows(frame: DataFrame, metric: str, value: str) -> DataFrame:
    """A (app_name, event_day, value-column) frame as long metric rows."""
    return frame.select(
        "app_name",
        "event_day",
        F.lit(metric).alias("metric"),
        F.col(value).cast(VALUE_TYPE).alias("value"),
    )


def assemble(
    parts: Sequence[DataFrame],
    metrics: Sequence[str],
    fill: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Wide rows (app_name, event_day, *metrics) for every grid row of ``parts``.

    ``fill`` maps a metric to the column expression that finishes it (zero-fill,
    NULL for untracked metrics, type cast); the raw value is in that metric's column.
    """
    long = reduce(DataFrame.unionByName, parts)
    wide = long.groupBy("app_name", "event_day").agg(
        F.max(F.col("metric") == GRID).alias(GRID),
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics],
    )
    rows = wide.where(F.col(GRID)).drop(GRID)
    if fill:
        rows = rows.select(
            "app_name", "event_day", *[fill.get(m, F.col(m)).alias(m) for m in metrics]
        )
    return rows
