"""The KPI table jobs: daily refresh, product refresh, backfills and replay.

Every job follows one order: compute the fresh rows, cut their lineage by
checkpointing them to the shared checkpoint folder, run the data checks,
and only then publish a new version of the KPI table (see
:mod:`daybook.operators.table`). A stop at any point before the publish
leaves the current version as it was; a stop after it leaves the new one, and
running the job again yields the same table because every refresh is
idempotent.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from daybook.functions.calendar import Window, as_date, day_range, report_window
from daybook.operators.checks import assert_kpis, check_kpis, check_runs, raise_violations
from daybook.operators.table import VersionedTable, committed, list_children, replace_product, replace_window
from daybook.functions.columns import user_key
from daybook.plans import catalogue as cat
from daybook.plans.catalogue import CATALOGUE, by_name
from daybook.plans.daily import report_sql
from daybook.plans.defaults import AS_OF, BACKFILL_HI, BACKFILL_LO, REPLAY_FIRST, REPLAY_LAST
from daybook.plans.report import MAU_DAYS, build_activity_set, build_report
from daybook.plans.specs import ProductSpec
from daybook.session import lasting_dir, work_dir
from daybook.operators.activity import kept_set, running_level, unify_activity
from daybook.operators.activity_store import can_store
from daybook.sources.schemas import ACTIVITY_SCHEMA, KPI_SCHEMA
from daybook.sources.tables import Sources

# Days a daily run restates: as_of-3 .. as_of-1.
REPORT_DAYS = 3


def fresh_rows(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    window: Window,
    products: Sequence[ProductSpec] = CATALOGUE,
    check: bool = True,
    activity_set: DataFrame | None = None,
) -> DataFrame:
    """The report rows of ``window``, checkpointed and checked.

    A set that isn't stored is kept for its two readers, and released as soon as the rows are
    written to the checkpoint folder, so a long session does not keep one per run.
    """
    holds = nullcontext
    if activity_set is None and any(p.uses_activity for p in products):
        activity_set = build_activity_set(spark, tables, window)
        holds = nullcontext if can_store(spark, tables, cat.ACTIVITY_FEEDS) else kept_set
    with holds(activity_set) as activity:
        rows = build_report(spark, tables, window, products, activity_set=activity).checkpoint(eager=True)
    if check:
        assert_kpis(spark, rows, [p.name for p in products if p.calendar], window)
    return rows


def refresh(
    spark: SparkSession,
    table: VersionedTable,
    fresh: DataFrame,
    window: Window,
    products: Sequence[ProductSpec] = CATALOGUE,
    bounded: bool = False,
) -> str:
    """Replace the report window in the stored table (from ``window.lo`` on, or only
    ``window`` when ``bounded``), products with the ``product`` policy whole, and publish."""
    stored = table.read()
    by_product = [p.name for p in products if p.refresh == "product"]
    windowed = fresh.where(~F.col("app_name").isin(by_product)) if by_product else fresh
    new = replace_window(stored, windowed, window.lo, window.hi if bounded else None)
    for name in by_product:
        new = replace_product(new, fresh, name)
    return table.publish(new)


def run_daily(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    table: VersionedTable,
    as_of,
    products: Sequence[ProductSpec] = CATALOGUE,
) -> DataFrame:
    """The daily job: report the three days before ``as_of``, check, restate, publish."""
    window = report_window(as_of)
    rows = fresh_rows(spark, tables, window, products)
    refresh(spark, table, rows, window, products)
    return rows


def kpi_table(spark: SparkSession, table_root: str | None, purpose: str) -> VersionedTable:
    return VersionedTable(spark, table_root or work_dir(spark, purpose))


def daily_kpis(spark: SparkSession, source_dir: str, as_of=AS_OF, table_root: str | None = None) -> DataFrame:
    """The whole daily report for ``as_of``, checked and restated in the KPI table."""
    return run_daily(spark, Sources(spark, source_dir), kpi_table(spark, table_root, "kpi_table"), as_of)


def refresh_window_job(
    spark: SparkSession, tables: Mapping[str, DataFrame], stored: DataFrame, as_of, table_root: str | None = None
) -> DataFrame:
    """Restate a stored KPI table for ``as_of``: rows from as_of-3 on are replaced by the fresh report."""
    table = kpi_table(spark, table_root, "refresh_window")
    if table.current() is None:
        table.publish(stored)
    run_daily(spark, tables, table, as_of)
    return table.read()


def refresh_product_job(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    stored: DataFrame,
    product: str,
    as_of,
    table_root: str | None = None,
) -> DataFrame:
    """Replace all stored rows of one feed-driven product by its fresh report rows."""
    spec = by_name(product)
    table = kpi_table(spark, table_root, "refresh_product")
    if table.current() is None:
        table.publish(stored)
    window = report_window(as_of)
    rows = fresh_rows(spark, tables, window, (spec,))
    table.publish(replace_product(table.read(), rows, product))
    return table.read()


def kpi_checks(spark: SparkSession, rows: DataFrame, as_of=AS_OF, products=CATALOGUE) -> DataFrame:
    """Violations of the KPI checks in ``rows`` for the report window of ``as_of``."""
    return check_kpis(spark, rows, [p.name for p in products if p.calendar], report_window(as_of))


def kpi_backfill(
    spark: SparkSession, source_dir: str, lo=BACKFILL_LO, hi=BACKFILL_HI, table_root: str | None = None
) -> DataFrame:
    """Recompute the report for every day of ``lo..hi`` in one job and replace that range only.

    A row of day x depends only on the tables and x (the trailing 30-day
    window reaches back before ``lo`` as needed), so one plan covers the whole
    range.
    """
    window = day_range(lo, hi)
    table = kpi_table(spark, table_root, "kpi_backfill")
    rows = fresh_rows(spark, Sources(spark, source_dir), window)
    refresh(spark, table, rows, window, bounded=True)
    return rows


def stale_figures(published: DataFrame, complete: DataFrame, window: Window) -> DataFrame:
    """Each figure of ``window`` that differs between two KPI tables; two nulls are equal.

    Both tables are laid out one figure a row and grouped once, so rows that only one of them has need no full join.
    """
    metrics = KPI_SCHEMA.fieldNames()[2:]
    money = KPI_SCHEMA["transactional_bookings"].dataType
    figure = lambda m: F.struct(F.lit(m).alias("metric"), F.col(m).cast(money).alias("value"))

    def figures(table: DataFrame, side: str) -> DataFrame:
        rows = table.where(window.contains(F.col("event_day")))
        return rows.select("event_day", "app_name", F.inline(F.array(*map(figure, metrics)))).withColumnRenamed("value", side)

    both = figures(published, "published").unionByName(figures(complete, "complete"), allowMissingColumns=True)
    pairs = both.groupBy("event_day", "app_name", "metric").agg(
        F.max("published").alias("published"), F.max("complete").alias("complete")
    )
    return pairs.where(~F.col("published").eqNullSafe(F.col("complete")))


def true_up(spark: SparkSession, tables: Mapping[str, DataFrame], table: VersionedTable, window: Window) -> DataFrame:
    """Correct the published figures of ``window`` that late events made stale, and return them.

    The corrected table becomes visible in one step. Run again, the job finds nothing to correct.
    """
    published, complete = table.read(), fresh_rows(spark, tables, window)
    stale = stale_figures(published, complete, window).checkpoint(eager=True)
    if stale.take(1):
        table.publish(replace_window(published, complete, window.lo, window.hi))
    return stale


def _chunks(window: Window, days: int) -> list[Window]:
    out, lo = [], window.lo
    while lo <= window.hi:
        hi = min(lo + dt.timedelta(days=days - 1), window.hi)
        out.append(Window(lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


class ChunkedBackfill:
    """A long backfill run in chunks of days, each committed on its own.

    Chunk results live under ``<work>/chunk=<lo>_<hi>/attempt=<id>``; a chunk
    is finished when one of its attempts committed. A restart skips finished
    chunks and redoes an unfinished one whole in a new attempt folder, so a
    half-written attempt is never read. The KPI table is published only when
    every chunk is finished.

    The activity set of the whole range (and the 29 days before it) is
    written once to ``<work>/activity=<lo>_<hi>`` and every chunk reads its days
    from there, so overlapping 30-day windows do not re-read the activity feeds;
    after a restart with the same range the committed set is reused.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame], window: Window, work: str, chunk_days: int = 10):
        self.spark = spark
        self.tables = tables
        self.window = window
        self.work = work.rstrip("/")
        self.chunks = _chunks(window, chunk_days)

    def _chunk_dir(self, chunk: Window) -> str:
        return f"{self.work}/chunk={chunk.lo.isoformat()}_{chunk.hi.isoformat()}"

    def finished(self, chunk: Window) -> str | None:
        base = self._chunk_dir(chunk)
        for name in sorted(list_children(self.spark, base)):
            if name.startswith("attempt=") and committed(self.spark, f"{base}/{name}"):
                return f"{base}/{name}"
        return None

    def activity(self) -> DataFrame:
        """The range's activity set, written to the work folder once."""
        base = f"{self.work}/activity={self.window.lo.isoformat()}_{self.window.hi.isoformat()}"
        done = [n for n in sorted(list_children(self.spark, base)) if committed(self.spark, f"{base}/{n}")]
        if not done:
            unify_activity(self.tables, cat.ACTIVITY_FEEDS, self.window.lookback(MAU_DAYS)).write.parquet(
                f"{base}/attempt={uuid.uuid4().hex}"
            )
            done = [n for n in sorted(list_children(self.spark, base)) if committed(self.spark, f"{base}/{n}")]
        return self.spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{base}/{done[0]}")

    def run(self, stop_after: int | None = None) -> bool:
        """Compute unfinished chunks in order; ``stop_after`` stops after that many
        (a planned stop). True when every chunk is finished."""
        done_now = 0
        activity = None
        for chunk in self.chunks:
            if self.finished(chunk):
                continue
            if stop_after is not None and done_now >= stop_after:
                return False
            activity = activity if activity is not None else self.activity()
            rows = fresh_rows(self.spark, self.tables, chunk, activity_set=activity)
            rows.write.parquet(f"{self._chunk_dir(chunk)}/attempt={uuid.uuid4().hex}")
            done_now += 1
        return all(self.finished(c) for c in self.chunks)

    def rows(self) -> DataFrame:
        paths = [self.finished(c) for c in self.chunks]
        if not all(paths):
            raise RuntimeError("the backfill has unfinished chunks")
        return self.spark.read.schema(KPI_SCHEMA).parquet(*paths)

    def publish(self, table: VersionedTable) -> str:
        return refresh(self.spark, table, self.rows(), self.window, bounded=True)


def backfill_resume(
    spark: SparkSession,
    source_dir: str,
    lo=BACKFILL_LO,
    hi=BACKFILL_HI,
    work: str | None = None,
    table_root: str | None = None,
    chunk_days: int = 15,
) -> DataFrame:
    """The long backfill in restartable chunks; returns the published rows of ``lo..hi``.

    Without ``work``, the folder follows from the source files and the range: the same
    call continues after a stop, and begins anew once a source has changed.
    """
    tables, window = Sources(spark, source_dir), day_range(lo, hi)
    if work is None:
        run = f"{tables.version()} {window.lo} {window.hi} {chunk_days}"
        work = f"{lasting_dir(spark)}/daybook/backfill_resume/{hashlib.sha256(run.encode()).hexdigest()[:32]}"
    job = ChunkedBackfill(spark, tables, window, work, chunk_days)
    job.run()
    table = VersionedTable(spark, table_root or f"{work}/kpi_table")
    job.publish(table)
    return table.read().where(day_range(lo, hi).contains(F.col("event_day")))


def replay_sequential(
    spark: SparkSession,
    source_dir: str,
    first=REPLAY_FIRST,
    last=REPLAY_LAST,
    table_root: str | None = None,
) -> DataFrame:
    """The replay as a plain loop of daily runs, each computing its report from
    scratch on the site events that had arrived by its midnight."""
    tables = Sources(spark, source_dir)
    table = kpi_table(spark, table_root, "daily_run_replay")
    site = tables["site_events"]
    day = as_date(first)
    while day <= as_date(last):
        arrived = site.where(F.col("loaded_at") < F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz"))
        run_daily(spark, tables.replace(site_events=arrived), table, day)
        day += dt.timedelta(days=1)
    return table.read()


def _site_actives_by_run(tables, first: dt.date, last: dt.date, days: int = MAU_DAYS) -> DataFrame:
    """Daily and 30-day actives of the site products for every (run, report day).

    A run as of r sees an activity triple (app, day, user) when its earliest
    arriving site event was loaded before r's midnight, i.e. its arrival day
    is before r. For the run ``lag`` days after x, the triple of day d therefore
    counts on x from max(d, arrival + 1 - lag) until d + ``days``. Overlaps between a
    user's triples are cut off, so that steps of +1 and -1 summed over the days are
    the exact number of users, and only two rows per user-day and lag are added up.
    """
    feed = next(f for f in cat.ACTIVITY_FEEDS if f.table == "site_events")
    triples = (
        tables["site_events"]
        .where(F.expr(feed.where))
        .select(
            F.expr(feed.label).alias("app"),
            F.expr(feed.day).alias("event_day"),
            user_key(F.expr(feed.user)).alias("user_id"),
            "loaded_at",
        )
        .where(F.col("user_id").isNotNull())
    )
    seen = triples.groupBy("app", "event_day", "user_id").agg(F.to_date(F.min("loaded_at")).alias("arrival"))
    lo_day = first - dt.timedelta(days=REPORT_DAYS)
    hi_day = last - dt.timedelta(days=1)
    seen = seen.where(F.col("event_day").between(F.lit(lo_day - dt.timedelta(days=days - 1)), F.lit(hi_day)))

    # A later triple ends later, so it covers all that an earlier one has left from its start on.
    later = W.partitionBy("app", "user_id").orderBy(F.desc("event_day")).rowsBetween(W.unboundedPreceding, -1)
    pieces = []
    for lag in range(1, REPORT_DAYS + 1):
        start = F.greatest(F.col("event_day"), F.date_add("arrival", 1 - lag))
        end = F.least(F.date_add("event_day", days), F.min(start).over(later))
        pieces.append(F.struct(F.lit(lag).alias("lag"), start.alias("start"), F.greatest(start, end).alias("end")))
    # A triple that counts from its own day on is one of that day's daily actives.
    cut = seen.select("app", "event_day", F.array(*pieces).alias("pieces"))
    steps = cut.select("app", "event_day", F.inline("pieces")).select(
        "app",
        "lag",
        F.inline(
            F.array(
                F.struct(
                    F.col("start").alias("day"), F.lit(1).alias("step"), (F.col("start") == F.col("event_day")).alias("active")
                ),
                F.struct(F.col("end").alias("day"), F.lit(-1).alias("step"), F.lit(False).alias("active")),
            )
        ),
    )
    per_day = steps.where(F.col("day") <= F.lit(hi_day)).groupBy("app", "lag", "day").agg(
        F.sum("step").alias("step"), F.count_if("active").alias("active")
    )
    return (
        running_level(per_day, ["app", "lag"], Window(lo_day, hi_day))
        .select(
            "app",
            F.expr("date_add(event_day, lag)").alias("run"),
            "event_day",
            F.col("level").alias("monthly_active_users"),
            F.when(F.col("day") == F.col("event_day"), F.col("active")).alias("daily_active_users"),
        )
        .where(F.col("run").between(F.lit(first), F.lit(last)))
    )


def daily_run_replay(
    spark: SparkSession,
    source_dir: str,
    first=REPLAY_FIRST,
    last=REPLAY_LAST,
    table_root: str | None = None,
) -> DataFrame:
    """Replay the daily job for each as_of from ``first`` to ``last`` in order, each
    run seeing only the site events that had arrived by its midnight.

    Only the site products' active users depend on what had arrived, so every
    run's fresh rows are computed in one job: the other figures of day x are
    the same in every run, and the site actives of each (run, day) come from
    arrival days. The runs then execute in order, each checking its rows and
    restating its window in the KPI table before the next starts.
    """
    first, last = as_date(first), as_date(last)
    tables = Sources(spark, source_dir)
    table = kpi_table(spark, table_root, "daily_run_replay")
    span = Window(first - dt.timedelta(days=REPORT_DAYS), last - dt.timedelta(days=1))
    base = fresh_rows(spark, tables, span, check=False)
    run = F.explode(
        F.sequence(
            F.greatest(F.date_add("event_day", 1), F.lit(first)),
            F.least(F.date_add("event_day", REPORT_DAYS), F.lit(last)),
        )
    ).alias("run")
    by_run = base.select("*", run)
    site = _site_actives_by_run(tables, first, last).withColumnRenamed("app", "app_name")
    site_products = list(cat.SITE_PRODUCTS)
    joined = by_run.join(
        site.withColumnsRenamed({"daily_active_users": "_dau", "monthly_active_users": "_mau"}),
        ["app_name", "run", "event_day"],
        "left",
    )
    is_site = F.col("app_name").isin(site_products)
    site_value = {"daily_active_users": "_dau", "monthly_active_users": "_mau"}
    columns = [
        F.when(is_site, F.coalesce(F.col(site_value[c]), F.lit(0)).cast("bigint")).otherwise(F.col(c)).alias(c)
        if c in site_value
        else F.col(c)
        for c in KPI_SCHEMA.fieldNames()
    ]
    fresh_all = joined.select("run", *columns).checkpoint(eager=True)
    calendar = [p.name for p in CATALOGUE if p.calendar]
    # Every run's rows are checked before the first run publishes anything.
    raise_violations(check_runs(spark, fresh_all, calendar, first, last, REPORT_DAYS))
    day = first
    while day <= last:
        fresh = fresh_all.where(F.col("run") == F.lit(day)).drop("run")
        refresh(spark, table, fresh, report_window(day))
        day += dt.timedelta(days=1)
    return table.read()


# The final table of the standard replay (runs as of 2026-11-01 .. 2027-01-01)
# in plain SQL (DuckDB dialect): day x's row is the report of the run as of
# r = min(x + 3, last day), whose site products count only activity whose
# first site event was loaded before r's midnight.
_REPLAY_LO, _REPLAY_HI, _REPLAY_LAST = "2026-10-29", "2026-12-31", "2027-01-01"
DAILY_RUN_REPLAY_SQL = f"""
WITH base AS ({report_sql(_REPLAY_LO, _REPLAY_HI)}),
days AS (SELECT CAST(range AS DATE) AS x,
                least(CAST(range AS DATE) + 3, DATE '{_REPLAY_LAST}') AS r
         FROM range(DATE '{_REPLAY_LO}', DATE '{_REPLAY_HI}' + INTERVAL 1 DAY, INTERVAL 1 DAY)),
site AS (
  SELECT app, event_day, user_id, min(loaded_at) AS first_loaded FROM (
    SELECT 'PlayHub Web' AS app, event_day, substr(attr4, 1, 80) AS user_id, loaded_at FROM site_events
     WHERE attr1 = 'playhub.example' AND event_name = 'pageview'
    UNION ALL
    SELECT 'Cash Clash', CAST(event_time AS DATE), substr(attr4, 1, 80), loaded_at FROM site_events
     WHERE attr1 = 'cashclash.example' AND event_name = 'pageview')
  WHERE user_id IS NOT NULL GROUP BY 1, 2, 3),
dau AS (SELECT s.app, d.x, count(DISTINCT s.user_id) AS v FROM days d
        JOIN site s ON s.event_day = d.x AND s.first_loaded < CAST(d.r AS TIMESTAMP) GROUP BY 1, 2),
mau AS (SELECT s.app, d.x, count(DISTINCT s.user_id) AS v FROM days d
        JOIN site s ON s.event_day BETWEEN d.x - 29 AND d.x AND s.first_loaded < CAST(d.r AS TIMESTAMP) GROUP BY 1, 2)
SELECT b.event_day, b.app_name, b.transactional_bookings,
       CASE WHEN b.app_name IN ('PlayHub Web', 'Cash Clash') THEN CAST(coalesce(dau.v, 0) AS BIGINT)
            ELSE b.daily_active_users END AS daily_active_users,
       CASE WHEN b.app_name IN ('PlayHub Web', 'Cash Clash') THEN CAST(coalesce(mau.v, 0) AS BIGINT)
            ELSE b.monthly_active_users END AS monthly_active_users,
       b.installs, b.user_acquisition_spend, b.advertising_revenue
FROM base b
LEFT JOIN dau ON dau.app = b.app_name AND dau.x = b.event_day
LEFT JOIN mau ON mau.app = b.app_name AND mau.x = b.event_day
"""
