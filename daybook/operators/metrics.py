"""Daily measures read from payment, install, ad and partner feeds.

A ``Measure`` states, in Spark SQL over one source table, which rows count,
their day, and what is summed or counted. ``evaluate_measures`` computes many
measures of many products together: measures on the same table and of the
same kind share one scan, where each row is tagged with every product it
counts for (one ad-feed row may count for several products) and the tags are
aggregated per product and day.

Kinds:

* ``sum``: sum of ``value`` per day (NULLs ignored; all-NULL gives NULL).
* ``rows``: number of rows per day; used to tell on which days a feed reported.
* ``distinct``: distinct non-null ``key`` per day.
* ``first_seen``: non-null ``key`` counted on the earliest day it has among
  the measure's rows over *all* history; only the count is bounded to the
  window, never the scan, or returning users would look new. Where the table is a
  source's files, the first days come from a stored index that reads only new files.

Every aggregate is planned as partial then final aggregation, so the shuffle
carries at most one row per product, day (and key for distinct counts) per map
task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.calendar import Window
from daybook.operators.exclusion import ListFacts, exclude_ids
from daybook.operators.first_days import FirstDayIndex, can_index
from daybook.operators.measure import Measure

# Money and counts travel in one decimal column until the final cast. Casts
# take DataType objects: a type given by name is parsed anew on every call.
VALUE_TYPE = T.DecimalType(38, 2)
TEXT = T.StringType()


@dataclass(frozen=True)
class Blocklist:
    """Ids excluded from measures with ``exclude_key`` (``NOT IN`` semantics)."""

    frame: DataFrame
    column: str
    facts: ListFacts | None = None


def _tag(product: str, metric: str, m: Measure):
    if m.kind == "sum":
        value = F.expr(m.value).cast(VALUE_TYPE)
    elif m.kind == "rows":
        value = F.lit(1).cast(VALUE_TYPE)
    else:
        value = F.lit(None).cast(VALUE_TYPE)
    key = F.expr(m.key).cast(TEXT) if m.key else F.lit(None).cast(TEXT)
    return F.when(
        F.expr(m.where),
        F.struct(
            F.lit(product).alias("app_name"),
            F.lit(metric).alias("metric"),
            F.expr(m.day).alias("event_day"),
            key.alias("key"),
            value.alias("value"),
        ),
    )


def tagged_rows(
    frame: DataFrame,
    measures: Sequence[tuple[str, str, Measure]],
    window: Window | None,
) -> DataFrame:
    """One row per (source row, matching product measure): app_name, metric, event_day, key, value."""
    matches = F.filter(F.array(*[_tag(p, n, m) for p, n, m in measures]), lambda t: t.isNotNull())
    rows = frame.where(" OR ".join(f"({m.where})" for _, _, m in measures))
    if window is not None:
        days = sorted({m.day for _, _, m in measures})
        in_window = [window.contains(F.expr(d)) for d in days]
        cond = in_window[0]
        for c in in_window[1:]:
            cond = cond | c
        rows = rows.where(cond)
    tagged = rows.select(F.explode(matches).alias("t")).select("t.*")
    if window is not None:
        tagged = tagged.where(window.contains(F.col("event_day")))
    return tagged


def _aggregate(kind: str, tagged: DataFrame, window: Window) -> DataFrame:
    keys = ["app_name", "metric", "event_day"]
    if kind == "sum":
        return tagged.groupBy(*keys).agg(F.sum("value").alias("value"))
    if kind == "rows":
        return tagged.groupBy(*keys).agg(F.sum("value").cast(VALUE_TYPE).alias("value"))
    present = tagged.where(F.col("key").isNotNull())
    if kind == "distinct":
        return present.groupBy(*keys).agg(F.count_distinct("key").cast(VALUE_TYPE).alias("value"))
    first = present.groupBy("app_name", "metric", "key").agg(F.min("event_day").alias("event_day"))
    return (
        first.where(window.contains(F.col("event_day")))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast(VALUE_TYPE).alias("value"))
    )


def _per_key(kind: str, tagged: DataFrame) -> DataFrame:
    """Collapse tagged rows to one per (product, metric, day, key) before the anti join.

    Whether a row is excluded depends on its key alone, so summing (or, for
    counts of rows, counting) per key first gives the same totals while the
    join sees one row per key and day: an id that holds a large share of the
    rows cannot overload one join partition.
    """
    keys = ["app_name", "metric", "event_day", "key"]
    if kind == "sum":
        return tagged.groupBy(*keys).agg(F.sum("value").alias("value"))
    if kind == "rows":
        return tagged.groupBy(*keys).agg(F.count(F.lit(1)).cast(VALUE_TYPE).alias("value"))
    return tagged.select(*keys, "value").dropDuplicates(keys)


def evaluate_measures(
    tables: Mapping[str, DataFrame],
    measures: Sequence[tuple[str, str, Measure]],
    window: Window,
    blocklist: Blocklist | None = None,
) -> list[DataFrame]:
    """Frames of (app_name, metric, event_day, value) for (product, metric, measure) triples.

    Rows exist only for product-days with at least one counted row.
    """
    groups: dict[tuple, list] = defaultdict(list)
    for product, metric, m in measures:
        # Measures that exclude listed ids are evaluated alone, so the anti
        # join only sees the rows it applies to.
        solo = (product, metric) if m.exclude_key else None
        # Row counts are sums of 1, so they share the scan of the table's sums.
        kind = "sum" if m.kind == "rows" else m.kind
        groups[(m.table, kind, solo)].append((product, metric, m))
    frames = []
    for (table, kind, solo), members in groups.items():
        if kind == "first_seen" and solo is None and can_index(tables, members[0][2]):
            for product, metric, m in members:
                counts = FirstDayIndex(tables, m).counts(window)
                frames.append(
                    counts.select(
                        F.lit(product).alias("app_name"), F.lit(metric).alias("metric"), "event_day", F.col("value").cast(VALUE_TYPE).alias("value")
                    )
                )
            continue
        scan_window = None if kind == "first_seen" else window
        tagged = tagged_rows(tables[table], members, scan_window)
        if solo is not None:
            if blocklist is None:
                raise ValueError("a measure excludes listed ids but no list was given")
            tagged = exclude_ids(_per_key(kind, tagged), "key", blocklist.frame, blocklist.column, blocklist.facts)
        frames.append(_aggregate(kind, tagged, window))
    return frames


def measure_frame(
    tables: Mapping[str, DataFrame],
    measure: Measure,
    window: Window,
    name: str,
    blocklist: Blocklist | None = None,
    label: str = "all",
) -> DataFrame:
    """One measure alone as (event_day, <name>)."""
    (frame,) = evaluate_measures(tables, [(label, name, measure)], window, blocklist)
    return frame.select("event_day", F.col("value").alias(name))
