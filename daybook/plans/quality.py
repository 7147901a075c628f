"""Source and KPI quality: schema-checked profiles, feed gaps and KPI anomalies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from daybook.functions.calendar import day_range, day_sequence
from daybook.plans.defaults import BACKFILL_HI, BACKFILL_LO, SPAN_HI, SPAN_LO
from daybook.plans.report import build_report
from daybook.plans.specs import METRICS
from daybook.sources.schemas import SCHEMAS
from daybook.sources.tables import Sources


def profile_table(name: str, frame: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-null values of every column, plus distinct whole rows.

    Each row is turned into one short hash a column and one of the whole row. Equal ones collapse
    before the shuffle, so long texts are never copied or moved. An empty table has zeros.
    """
    values = [F.col(c).cast("string") for c in frame.columns]
    hashes = [F.unhex(F.md5(v)) for v in (*values, F.to_json(F.array(*values)))]
    counts = frame.select(F.posexplode(F.array(*hashes)).alias("place", "value")).groupBy("place", "value").count()
    value, rows = F.col("value"), lambda which: F.coalesce(F.sum(F.when(which, F.col("count"))), F.lit(0))
    cells = [
        F.struct(
            F.lit(column).alias("column_name"),
            rows(own & value.isNull()).alias("nulls"),
            F.count_if(own & value.isNotNull()).alias("distinct_values"),
        )
        for column, own in ((c, F.col("place") == place) for place, c in enumerate([*frame.columns, "*"]))
    ]
    totals = counts.agg(rows(F.col("place") == len(frame.columns)).alias("row_count"), F.array(*cells).alias("cells"))
    return totals.select(F.lit(name).alias("table_name"), "row_count", F.explode("cells").alias("c")).select(
        "table_name", "c.column_name", "row_count", "c.nulls", "c.distinct_values"
    )


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every source table, read with its declared schema (a missing column or
    changed type fails the read)."""
    tables = Sources(spark, source_dir)
    return reduce(DataFrame.unionByName, [profile_table(name, tables[name]) for name in SCHEMAS])


def feed_gaps(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=SPAN_HI) -> DataFrame:
    """Days of lo..hi on which a studio present in the feed delivered no row at all."""
    feed = Sources(spark, source_dir)["studio_metrics"]
    window = day_range(lo, hi)
    studios = feed.select("studio").distinct()
    expected = studios.select("studio", F.explode(day_sequence(window)).alias("missing_day"))
    delivered = feed.select("studio", F.col("event_day").alias("missing_day")).distinct()
    return expected.join(delivered, ["studio", "missing_day"], "left_anti")


def kpi_anomalies(
    spark: SparkSession,
    source_dir: str,
    lo=BACKFILL_LO,
    hi=BACKFILL_HI,
    baseline_days: int = 14,
    threshold: float = 3.0,
) -> DataFrame:
    """Product-days of ``lo..hi`` whose KPI departs from its recent pattern, see :func:`flag_anomalies`.

    The report also covers the ``baseline_days`` before ``lo``, so the first days have a baseline.
    """
    window = day_range(lo, hi)
    rows = build_report(spark, Sources(spark, source_dir), window.lookback(baseline_days + 1))
    return flag_anomalies(rows, baseline_days, threshold).where(window.contains(F.col("event_day")))


def flag_anomalies(rows: DataFrame, baseline_days: int = 14, threshold: float = 3.0) -> DataFrame:
    """KPI values of report rows that lie far from the same product's previous ones.

    The baseline of a non-null value is the metric on the previous
    ``baseline_days`` rows, 7 at least. A value is flagged when it lies ``threshold`` or
    more standard deviations from the baseline's mean, or when it differs from a
    baseline that was constant.
    """
    long = rows.select(
        "event_day", "app_name",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])).alias("m"),
    ).select("event_day", "app_name", "m.metric", "m.value").where(F.col("value").isNotNull())
    prior = W.partitionBy("app_name", "metric").orderBy("event_day").rowsBetween(-baseline_days, -1)
    scored = long.select(
        "event_day", "app_name", "metric", "value",
        F.avg("value").over(prior).alias("baseline_mean"),
        F.stddev_samp("value").over(prior).alias("baseline_stddev"),
        F.count("value").over(prior).alias("baseline_rows"),
    )
    z = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_stddev")
    flagged = scored.where(F.col("baseline_rows") >= 7).withColumn(
        "z_score", F.when(F.col("baseline_stddev") > 0, z)
    ).where(
        (F.abs(F.col("z_score")) >= threshold)
        | ((F.col("baseline_stddev") == 0) & (F.col("value") != F.col("baseline_mean")))
    )
    return flagged.withColumn(
        "direction", F.when(F.col("value") > F.col("baseline_mean"), F.lit("up")).otherwise(F.lit("down"))
    )


FEED_GAPS_SQL = """
WITH s AS (SELECT DISTINCT studio FROM studio_metrics),
d AS (SELECT CAST(range AS DATE) AS missing_day FROM range(DATE '2026-10-01', DATE '2027-01-01', INTERVAL 1 DAY))
SELECT s.studio, d.missing_day FROM s CROSS JOIN d
WHERE NOT EXISTS (SELECT 1 FROM studio_metrics m WHERE m.studio = s.studio AND m.event_day = d.missing_day)
"""


def _profile_sql(name: str) -> str:
    cols = [f.name for f in SCHEMAS[name].fields]
    parts = [
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {name}"
        for c in cols
    ]
    parts.append(
        f"SELECT '{name}', '*', (SELECT CAST(count(*) AS BIGINT) FROM {name}), CAST(0 AS BIGINT), "
        f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {name}))"
    )
    return " UNION ALL ".join(parts)


SOURCE_VALIDATION_SQL = " UNION ALL ".join(_profile_sql(name) for name in SCHEMAS)
