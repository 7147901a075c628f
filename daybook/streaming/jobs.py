"""Streaming versions of the report's building blocks.

Each job reads its sources as streams, keeps its running result in Spark's
checkpointed state (deduplication keys, per-key aggregates), and upserts the
keys a micro-batch changed into a versioned result table. Lateness never
drops a row: the daily figures are restated in place as late rows arrive, as
the batch job restates its last three days.

Every job runs until all data that has arrived is processed
(``availableNow``) and returns the result table; run again with the same
``work`` folder, it continues from its checkpoint and only processes new
files.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators.activity import feed_rows, kept_set
from daybook.operators.exclusion import exclude_ids, list_facts
from daybook.operators.metrics import tagged_rows
from daybook.operators.table import VersionedTable
from daybook.plans import catalogue as cat
from daybook.plans.daily import ACTIVITY_SET_SQL_TEMPLATE, INSTALLS_FIRST_SEEN_SQL
from daybook.functions.calendar import as_date, day_range
from daybook.plans.defaults import BACKFILL_HI, BACKFILL_LO, RESTATED_DAYS
from daybook.plans.jobs import fresh_rows
from daybook.plans.report import build_activity_set
from daybook.session import work_dir
from daybook.sources.schemas import ACTIVITY_SCHEMA
from daybook.sources.schemas import SCHEMAS as SCHEMAS_BY_NAME
from daybook.sources.tables import Sources
from daybook.streaming.sink import UpsertSink, run_to_end, stream_table

MONEY_SUM = T.DecimalType(28, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _work(spark, work, purpose):
    return (work or work_dir(spark, purpose)).rstrip("/")


def _upsert(spark, stream: DataFrame, work: str, schema: T.StructType, keys) -> DataFrame:
    sink = UpsertSink(spark, f"{work}/result", schema, keys)
    run_to_end(stream.writeStream.outputMode("update").foreachBatch(sink), f"{work}/checkpoint")
    return sink.read()


def _feed(name: str):
    return next(f for f in cat.ACTIVITY_FEEDS if f.table == name)


def stream_dau(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Daily active visitors of the two web products, kept current as site events stream in."""
    work = _work(spark, work, "stream_dau")
    site = stream_table(spark, source_dir, "site_events")
    users = feed_rows(site, _feed("site_events"), None).where(F.col("user_id").isNotNull())
    counts = users.dropDuplicates(["app", "event_day", "user_id"]).groupBy("app", "event_day").agg(
        F.count(F.lit(1)).alias("daily_active_users")
    )
    schema = _schema(("app", T.StringType()), ("event_day", T.DateType()), ("daily_active_users", T.LongType()))
    return _upsert(spark, counts, work, schema, ["app", "event_day"])


class AppendSink:
    """Appends each micro-batch once, as its own committed folder."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.table = VersionedTable(spark, root, schema)
        self.spark = spark

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.committed_path(batch_id + 1):
            return
        batch.write.mode("errorifexists").parquet(self.table.attempt_path(batch_id + 1))

    def read(self) -> DataFrame:
        paths = [path for _, ok, path in self.table.versions() if ok]
        if not paths:
            return self.spark.createDataFrame([], self.table.schema)
        return self.spark.read.schema(self.table.schema).parquet(*paths)


def stream_activity_dedup(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """The activity set maintained from all activity feeds read as streams; each triple is
    written once, however often the sources repeat it."""
    work = _work(spark, work, "stream_activity_dedup")
    branches = [feed_rows(stream_table(spark, source_dir, f.table), f, None) for f in cat.ACTIVITY_FEEDS]
    triples = reduce(DataFrame.unionByName, branches).dropDuplicates(["app", "event_day", "user_id"])
    sink = AppendSink(spark, f"{work}/set", ACTIVITY_SCHEMA)
    run_to_end(triples.writeStream.outputMode("append").foreachBatch(sink), f"{work}/checkpoint")
    return sink.read()


def stream_bookings(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Daily bookings per product from payment streams, each transaction counted once."""
    work = _work(spark, work, "stream_bookings")
    direct = stream_table(spark, source_dir, "direct_payments")
    product = (
        F.when(
            (F.col("site") == "playhub.example") & (F.col("device").isNull() | (F.col("device") == "web")),
            F.lit(cat.WEB.name),
        ).when(
            (F.col("site") == "canvas")
            & (F.col("device").isNull() | (F.col("device") == "web"))
            & F.col("payment_type_id").isin(8, 13),
            F.lit(cat.CANVAS.name),
        )
    )
    web = direct.select(
        F.lit("direct").alias("source"), "transaction_id", product.alias("app_name"), "event_day",
        F.col("amount_paid").alias("amount"),
    )
    mobile = stream_table(spark, source_dir, "mobile_payments").select(
        F.lit("mobile").alias("source"), "transaction_id", F.col("app").alias("app_name"), "event_day",
        F.col("amount_paid_usd").alias("amount"),
    )
    payments = web.unionByName(mobile).where(F.col("app_name").isNotNull())
    totals = payments.dropDuplicates(["source", "transaction_id"]).groupBy("app_name", "event_day").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("transactional_bookings")
    )
    schema = _schema(("app_name", T.StringType()), ("event_day", T.DateType()), ("transactional_bookings", MONEY_SUM))
    return _upsert(spark, totals, work, schema, ["app_name", "event_day"])


def stream_ad_revenue(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Ad revenue per product and day, kept current as the ad feed streams in."""
    work = _work(spark, work, "stream_ad_revenue")
    ads = stream_table(spark, source_dir, "ad_daily")
    products = (cat.WEB, cat.CANVAS, cat.MOBILE, cat.CASH, cat.SOLITAIRE)
    tagged = tagged_rows(ads, [(p.name, "advertising_revenue", p.advertising_revenue) for p in products], None)
    totals = tagged.groupBy("app_name", "event_day").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY_SUM).alias("advertising_revenue")
    )
    schema = _schema(("app_name", T.StringType()), ("event_day", T.DateType()), ("advertising_revenue", MONEY_SUM))
    return _upsert(spark, totals, work, schema, ["app_name", "event_day"])


def stream_holdback_bookings(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Wheel-app purchase bookings per day from streamed server events, minus held-back
    devices of a static list (``NOT IN`` rule, as in the daily report)."""
    work = _work(spark, work, "stream_holdback_bookings")
    blocked = Sources(spark, source_dir)[cat.BLOCKLIST_TABLE]
    purchases = stream_table(spark, source_dir, "server_events").where(F.col("event_type_id") == 10)
    kept = exclude_ids(purchases, "attr24", blocked, cat.BLOCKLIST_COLUMN, list_facts(blocked, cat.BLOCKLIST_COLUMN))
    totals = kept.groupBy("event_day").agg(
        F.sum(F.col("attr9").cast("decimal(18,2)")).cast(MONEY_SUM).alias("transactional_bookings")
    )
    schema = _schema(("event_day", T.DateType()), ("transactional_bookings", MONEY_SUM))
    return _upsert(spark, totals, work, schema, ["event_day"])


def stream_late_audit(spark: SparkSession, source_dir: str, work: str | None = None, restated_days: int = RESTATED_DAYS) -> DataFrame:
    """Site events that arrive after their day's last restatement, counted as they stream in."""
    work = _work(spark, work, "stream_late_audit")
    site = stream_table(spark, source_dir, "site_events")
    deadline = F.date_add("event_day", restated_days).cast("timestamp_ntz")
    late = site.where(F.col("loaded_at") >= deadline)
    counts = late.groupBy("attr1", "event_day").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.count_if(F.col("event_name") == "pageview").alias("late_pageviews"),
    )
    schema = _schema(
        ("attr1", T.StringType()), ("event_day", T.DateType()), ("late_events", T.LongType()), ("late_pageviews", T.LongType())
    )
    return _upsert(spark, counts, work, schema, ["attr1", "event_day"])


INSTALLS_SCHEMA = _schema(("event_day", T.DateType()), ("installs", T.LongType()))
MOVES_SCHEMA = _schema(("user_id", T.LongType()), ("old_day", T.DateType()), ("new_day", T.DateType()))


class InstallCountSink:
    """Per-day install counts kept from users' moves: -1 on the day a user leaves,
    +1 on the day they arrive; a day whose count falls to 0 is removed. The
    counts are versioned by batch, so a replayed batch is skipped."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.counts = VersionedTable(spark, root, INSTALLS_SCHEMA)

    def _before(self, number: int) -> DataFrame:
        done = [path for n, ok, path in self.counts.versions() if ok and n < number]
        if not done:
            return self.spark.createDataFrame([], INSTALLS_SCHEMA)
        return self.spark.read.schema(INSTALLS_SCHEMA).parquet(done[-1])

    def __call__(self, moves: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        if self.counts.committed_path(number):
            return
        steps = moves.select(
            F.explode(
                F.array(
                    F.struct(F.col("old_day").alias("event_day"), F.lit(-1).alias("step")),
                    F.struct(F.col("new_day").alias("event_day"), F.lit(1).alias("step")),
                )
            ).alias("s")
        ).select("s.*").where(F.col("event_day").isNotNull())
        change = steps.groupBy("event_day").agg(F.sum("step").alias("step"))
        merged = self._before(number).join(change, "event_day", "full").select(
            "event_day",
            (F.coalesce(F.col("installs"), F.lit(0)) + F.coalesce(F.col("step"), F.lit(0))).cast("bigint").alias("installs"),
        )
        merged.where(F.col("installs") > 0).write.parquet(self.counts.attempt_path(number))

    def read(self) -> DataFrame:
        return self.counts.read()


class FirstDaySink:
    """Logs each user's earliest day, and passes the users' moves on to the install counts.

    A batch appends one row per user for whom it brings an earlier day than the log has. A batch
    replayed after a stop finds its moves logged and takes them from there.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = AppendSink(spark, f"{root}/moves", MOVES_SCHEMA)
        self.installs = InstallCountSink(spark, f"{root}/installs")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        seen = batch.groupBy("user_id").agg(F.min("event_day").alias("new_day"))
        logged = self.log.read().join(seen, "user_id", "left_semi").groupBy("user_id").agg(F.min("new_day").alias("old_day"))
        moves = seen.join(logged, "user_id", "left").where("old_day is null or new_day < old_day")
        self.log(moves.select(*MOVES_SCHEMA.fieldNames()), batch_id)
        stored = self.log.table.committed_path(batch_id + 1)
        self.installs(self.spark.read.schema(MOVES_SCHEMA).parquet(stored), batch_id)


def stream_first_seen(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Web installs from the presence history read as a stream; a user moves to an earlier
    day when an earlier row arrives later. Users' earliest days are logged beside the counts,
    so a batch reads its own rows and that log, not the history again."""
    work = f"{_work(spark, work, 'stream_first_seen')}/first_days"
    history = stream_table(spark, source_dir, "web_history").where(
        (F.col("platform") == "web") & F.col("user_id").isNotNull()
    ).select("user_id", "event_day")
    sink = FirstDaySink(spark, work)
    run_to_end(history.writeStream.foreachBatch(sink), f"{work}/checkpoint")
    return sink.installs.read()


# Days of the KPI report a source row can change, from the row's own day d:
# activity changes the 30-day actives of d .. d+29; a web presence row can move
# a user's first web day to d, which changes d and any later day; other rows
# change only their own day. Sources stream in this order: the activity feeds, the
# largest, come last, so that no other source's backlog counts their users again.
_DAY_OF = {
    "direct_payments": "event_day",
    "mobile_payments": "event_day",
    "web_history": "event_day",
    "app_installs": "first_seen",
    "ad_daily": "to_date(event_date)",
    "studio_metrics": "event_day",
    "server_events": "event_day",
    "canvas_activity": "event_day",
    "bingo_activity": "to_date(active_on)",
    "mobile_activity": "event_day",
    "site_events": cat.SITE_DAY,
}
_ACTIVITY_TABLES = {f.table for f in cat.ACTIVITY_FEEDS}
_WHOLE_HISTORY = {"web_history", "app_installs"}


class DayPartitionedAppend(AppendSink):
    """Appends each micro-batch once, partitioned by the row's report day, so a
    reader of a day window only opens that window's folders."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, day: str):
        super().__init__(spark, root, schema)
        self.day = day

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.committed_path(batch_id + 1):
            return
        rows = batch.withColumn("_day", F.expr(self.day))
        rows.write.mode("errorifexists").partitionBy("_day").parquet(self.table.attempt_path(batch_id + 1))

    def read_days(self, lo=None, hi=None) -> DataFrame:
        """The arrived rows, only of days lo..hi when given."""
        paths = [path for _, ok, path in self.table.versions() if ok]
        columns = self.table.schema.fieldNames()
        if not paths:
            return self.spark.createDataFrame([], self.table.schema)
        schema = T.StructType([*self.table.schema.fields, T.StructField("_day", T.DateType(), True)])
        rows = self.spark.read.option("basePath", self.table.root).schema(schema).parquet(*paths)
        if lo is not None:
            rows = rows.where(F.col("_day").between(F.lit(lo), F.lit(hi)))
        return rows.select(*columns)


class KpiStreamSink:
    """Appends a source's micro-batch to its arrived copy once, then recomputes and
    upserts the KPI rows of the products and days the batch can change.

    The recompute reads from each arrived copy only the days its window needs
    (the 30-day lookback for activity; all days only for the web presence
    history, whose first web days reach back indefinitely).
    """

    def __init__(self, spark: SparkSession, work: str, table: str, lo, hi, static: dict):
        from daybook.sources.schemas import KPI_SCHEMA

        self.spark = spark
        self.work = work
        self.table = table
        self.lo, self.hi = lo, hi
        self.static = static
        # Registries whose days reach back years stay unpartitioned: one folder
        # per day of history would cost more than the rows it saves reading.
        self.arrived = {
            name: (
                AppendSink(spark, f"{work}/arrived/{name}", SCHEMAS_BY_NAME[name])
                if name in _WHOLE_HISTORY
                else DayPartitionedAppend(spark, f"{work}/arrived/{name}", SCHEMAS_BY_NAME[name], day)
            )
            for name, day in _DAY_OF.items()
        }
        self.result = VersionedTable(spark, f"{work}/kpis", KPI_SCHEMA)

    def _affected(self, batch: DataFrame):
        """The days that the batch can change, and the products."""
        label = F.lit(None).cast("string")
        if self.table in _ACTIVITY_TABLES:
            feed = _feed(self.table)
            label = F.when(F.expr(feed.where), F.expr(feed.label))
        first, last, labels = batch.select(F.expr(_DAY_OF[self.table]).alias("d"), label.alias("label")).agg(
            F.min("d"), F.max("d"), F.collect_set("label")
        ).first()
        products = [
            p for p in cat.CATALOGUE if self.table in p.tables() or (p.uses_activity and p.activity_label in labels)
        ]
        if first is None or not products:
            return None
        if self.table in _ACTIVITY_TABLES:
            last = last + dt.timedelta(days=29)
        if self.table == "web_history":
            last = self.hi
        first, last = max(first, self.lo), min(last, self.hi)
        return (first, last, products) if first <= last else None

    def _arrived(self, name: str, first, last) -> DataFrame:
        sink = self.arrived[name]
        if name in _WHOLE_HISTORY:
            rows = sink.read()
            return rows if name == "web_history" else rows.where(
                F.expr(_DAY_OF[name]).between(F.lit(first), F.lit(last))
            )
        if name in _ACTIVITY_TABLES:
            return sink.read_days(first - dt.timedelta(days=29), last)
        return sink.read_days(first, last)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.arrived[self.table](batch, batch_id)
        affected = self._affected(batch)
        if affected is not None:
            self.restate(*affected)

    def restate(self, first, last, products=cat.CATALOGUE) -> None:
        """Recompute the rows of ``products`` for ``first..last`` from all that has arrived, and upsert them."""
        window = day_range(first, last)
        tables = Sources(self.spark, None, {name: self._arrived(name, first, last) for name in self.arrived} | self.static)
        labels = [p.activity_label for p in products if p.uses_activity]
        activity = build_activity_set(self.spark, tables, window).where(F.col("app").isin(labels))
        with kept_set(activity):
            fresh = fresh_rows(self.spark, tables, window, products, check=False, activity_set=activity)
        stored = self.result.read()
        keys = ["event_day", "app_name"]
        kept = stored.join(fresh.select(*keys), keys, "left_anti")
        self.result.publish(kept.unionByName(fresh))

    def read(self) -> DataFrame:
        return self.result.read()


def stream_kpis(spark: SparkSession, source_dir: str, work: str | None = None, lo=BACKFILL_LO, hi=BACKFILL_HI) -> DataFrame:
    """The KPI table of ``lo..hi`` kept current while every source streams in (the
    hold-back list is read whole); each batch recomputes and upserts the
    product-days it can change, so no key is ever present twice. The table begins with
    the rows of a range without any event, so products have theirs on quiet days too."""
    work = _work(spark, work, "stream_kpis")
    static = {cat.BLOCKLIST_TABLE: Sources(spark, source_dir)[cat.BLOCKLIST_TABLE]}
    streams = {name: stream_table(spark, source_dir, name) for name in _DAY_OF}
    sinks = {name: KpiStreamSink(spark, work, name, as_date(lo), as_date(hi), static) for name in streams}
    result = next(iter(sinks.values()))
    if result.result.current() is None:
        result.restate(result.lo, result.hi)
    for name, stream in streams.items():
        run_to_end(stream.writeStream.foreachBatch(sinks[name]), f"{work}/checkpoint/{name}")
    return result.read()


# ---------------------------------------------------------------------------
# Final content of the stream jobs, once every row is read, in plain SQL
# (DuckDB dialect).
# ---------------------------------------------------------------------------

STREAM_BOOKINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM direct_payments), m AS (SELECT DISTINCT * FROM mobile_payments),
r AS (SELECT CASE WHEN site = 'playhub.example' AND (device IS NULL OR device = 'web') THEN 'PlayHub Web'
                  WHEN site = 'canvas' AND (device IS NULL OR device = 'web') AND payment_type_id IN (8, 13)
                  THEN 'PlayHub Social' END AS app_name, event_day, amount_paid AS amount FROM d
      UNION ALL SELECT app, event_day, amount_paid_usd FROM m)
SELECT app_name, event_day, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS transactional_bookings
FROM r WHERE app_name IS NOT NULL GROUP BY 1, 2
"""

STREAM_AD_REVENUE_SQL = """
WITH a AS (SELECT CAST(event_date AS DATE) AS event_day, * FROM ad_daily WHERE vendor <> 'Cubeads'),
r AS (SELECT 'PlayHub Web' AS app_name, event_day, revenue FROM a WHERE app = 'playhub'
      UNION ALL SELECT 'PlayHub Social', event_day, revenue FROM a WHERE app = 'lucky harbor' AND platform = 'social'
      UNION ALL SELECT 'Lucky Harbor Casino', event_day, revenue FROM a WHERE app = 'lucky harbor' AND platform <> 'social'
      UNION ALL SELECT 'Cash Clash', event_day, revenue FROM a WHERE app = 'lucky harbor' AND platform <> 'social'
      UNION ALL SELECT 'Peak Patience', event_day, revenue FROM a WHERE app = 'peak patience')
SELECT app_name, event_day, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS advertising_revenue FROM r GROUP BY 1, 2
"""

STREAM_HOLDBACK_BOOKINGS_SQL = """
SELECT event_day, CAST(sum(CAST(attr9 AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS transactional_bookings
FROM server_events WHERE event_type_id = 10 AND attr24 NOT IN (SELECT hold_back_id FROM holdback_ids)
GROUP BY 1
"""



_ALL_ACTIVITY_SQL = ACTIVITY_SET_SQL_TEMPLATE.format(lo="1900-01-01", hi="2999-12-31")

STREAM_ACTIVITY_DEDUP_SQL = _ALL_ACTIVITY_SQL

STREAM_DAU_SQL = f"""
SELECT app, event_day, CAST(count(DISTINCT user_id) AS BIGINT) AS daily_active_users
FROM ({_ALL_ACTIVITY_SQL}) WHERE user_id IS NOT NULL AND app IN ('PlayHub Web', 'Cash Clash')
GROUP BY 1, 2
"""

STREAM_FIRST_SEEN_SQL = INSTALLS_FIRST_SEEN_SQL.replace(
    "WHERE first_day BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'\n", ""
)

STREAM_LATE_AUDIT_SQL = """
SELECT attr1, event_day, CAST(count(*) AS BIGINT) AS late_events,
       CAST(count(*) FILTER (WHERE event_name = 'pageview') AS BIGINT) AS late_pageviews
FROM site_events WHERE loaded_at >= CAST(event_day + 3 AS TIMESTAMP) GROUP BY 1, 2
"""
