"""Tables about single players: their profiles, and how the held-back control group compares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.calendar import day_range
from daybook.plans.defaults import SPAN_HI, SPAN_LO
from daybook.plans.ledger import PURCHASE, WHEEL_APP, transactions
from daybook.sources.schemas import MONEY
from daybook.sources.tables import Sources

DEVICE_APPS = ("Lucky Harbor Casino", "Peak Patience", "Harbor Grand Casino", WHEEL_APP)
SOCIAL_APP = "PlayHub Social"
CONTROL = "control_group"
METRICS = ("active_days", "bookings", "payer")

#: Days after the first one in which a player counts as new, and days without play after which one counts as lapsed.
NEW_DAYS = 14
LAPSED_DAYS = 30
#: Regular players have played on at least one of so many days since their first.
REGULAR_EVERY = 10
#: Players who spent at least as much as this quantile of their product's payers are top payers.
TOP_QUANTILE = 0.9


def player_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product and player with install, play and payment history.

    All sources come to one shape in which each fills its own columns, so one aggregate makes
    the profiles and no sources are joined.
    """
    tables = Sources(spark, source_dir)
    row = lambda app, player, **columns: [
        app.alias("app"), F.col(player).cast("string").alias("player_id"), *[F.col(c).alias(name) for name, c in columns.items()]
    ]
    played = tables["mobile_activity"].where(F.col("app").isin(*DEVICE_APPS))
    social = tables["canvas_activity"].where("platform = 'canvas' and activity = 'casino'")
    installs = tables["app_installs"].where(F.col("app").isin(*DEVICE_APPS, SOCIAL_APP))
    paid = transactions(tables).where(
        F.when(F.col("source") == "direct", F.col("product") == "canvas").otherwise(F.col("product").isin(*DEVICE_APPS))
    )
    paid_app = F.when(F.col("source") == "direct", SOCIAL_APP).otherwise(F.col("product"))
    frames = [
        played.select(*row(F.col("app"), "synthetic_id", played="event_day")),
        social.select(*row(F.lit(SOCIAL_APP), "social_user_id", played="event_day")),
        installs.select(*row(F.col("app"), "synthetic_id", installed="first_seen")),
        paid.select(*row(paid_app, "payer_id", paid="event_day", amount="amount")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).where("player_id is not null")
    bought = F.col("amount") > 0
    return rows.groupBy("app", "player_id").agg(
        F.min("installed").alias("installed_on"),
        F.min("played").alias("first_day"),
        F.max("played").alias("last_day"),
        F.count_distinct("played").alias("active_days"),
        F.count_if(bought).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("bookings"),
        F.max(F.when(bought, F.col("paid"))).alias("last_payment_day"),
    )


def player_segments(spark: SparkSession, source_dir: str, as_of=SPAN_HI) -> DataFrame:
    """Each player's segment by play and by payments, per product, so that mailings and offers can differ.

    ``play_segment`` is ``never played``, ``new``, ``lapsed``, ``regular`` or ``occasional``, the first that
    fits. ``pay_segment`` is ``no payer`` (nothing paid, or all refunded), ``top payer`` or ``payer``.
    The amount that makes a top payer is found anew for each product.
    """
    profiles = player_profiles(spark, source_dir).checkpoint()  # read for the amounts and for the players
    paid = F.col("bookings") > 0
    top = profiles.where(paid).groupBy("app").agg(F.percentile_approx("bookings", TOP_QUANTILE, 10_000).alias("top_amount"))
    days = F.datediff(F.lit(as_of), "first_day") + 1
    play = (
        F.when(F.col("first_day").isNull(), "never played")
        .when(days <= NEW_DAYS, "new")
        .when(F.datediff(F.lit(as_of), "last_day") >= LAPSED_DAYS, "lapsed")
        .when(F.col("active_days") * REGULAR_EVERY >= days, "regular")
        .otherwise("occasional")
    )
    pay = F.when(~paid, "no payer").when(F.col("bookings") >= F.col("top_amount"), "top payer").otherwise("payer")
    return profiles.join(top, "app", "left").select(
        "app", "player_id", play.alias("play_segment"), pay.alias("pay_segment"), "active_days", "last_day", "bookings"
    )


def holdback_experiment(spark: SparkSession, source_dir: str, lo=SPAN_LO, hi=SPAN_HI) -> DataFrame:
    """Means of the wheel app's control group and of all players not held back, with the standard error of their difference.

    Counts, means and variances of both groups come from one aggregate over players. An empty
    group has no mean, and a group of one player no variance.
    """
    tables, window = Sources(spark, source_dir), day_range(lo, hi)
    days = window.contains(F.col("event_day"))
    players = (
        tables["mobile_activity"].where(days & (F.col("app") == WHEEL_APP) & F.col("synthetic_id").isNotNull())
        .groupBy(F.col("synthetic_id").alias("player")).agg(F.count_distinct("event_day").alias("active_days"))
    )
    listed = tables["holdback_ids"].groupBy(F.col("hold_back_id").alias("player")).agg(
        F.coalesce(F.bool_or((F.col("reason") == CONTROL) & (F.col("added_on") < F.lit(window.lo))), F.lit(False)).alias("control")
    )
    amount = F.col("attr9").try_cast(MONEY)
    paid = (
        tables["server_events"].where(days & (F.col("event_type_id") == PURCHASE)).dropDuplicates(["event_id"])
        .groupBy(F.col("attr24").alias("player")).agg(F.sum(amount).alias("bookings"), F.count_if(amount > 0).alias("bought"))
    )
    rows = players.join(listed, "player", "left").join(paid, "player", "left").select(
        "control", "active_days", F.coalesce("bookings", F.lit(0)).alias("bookings"), (F.coalesce("bought", F.lit(0)) > 0).cast("int").alias("payer")
    )
    groups = {"control": F.col("control"), "treated": F.col("control").isNull()}
    of = lambda fold, metric, group: fold(F.when(groups[group], F.col(metric).cast("double"))).alias(f"{metric}_{group}_{fold.__name__}")
    stats = rows.agg(*[of(fold, m, g) for m in METRICS for g in groups for fold in (F.count, F.avg, F.var_samp)])

    def readout(metric: str) -> Column:
        n, mean, variance = ({g: F.col(f"{metric}_{g}_{fold}") for g in groups} for fold in ("count", "avg", "var_samp"))
        return F.struct(
            F.lit(metric).alias("metric"),
            n["control"].alias("control_players"),
            n["treated"].alias("treated_players"),
            mean["control"].alias("control_mean"),
            mean["treated"].alias("treated_mean"),
            (mean["treated"] - mean["control"]).alias("difference"),
            F.sqrt(F.try_divide(variance["control"], n["control"]) + F.try_divide(variance["treated"], n["treated"])).alias("standard_error"),
        )

    return stats.select(F.inline(F.array(*map(readout, METRICS))))


PLAYER_PROFILES_SQL = """
WITH p AS (
  SELECT 'PlayHub Social' AS app, CAST(user_id AS VARCHAR) AS id, event_day, amount_paid AS amount
    FROM (SELECT DISTINCT * FROM direct_payments) WHERE site = 'canvas'
  UNION ALL SELECT app, synthetic_id, event_day, amount_paid_usd FROM (SELECT DISTINCT * FROM mobile_payments)
   WHERE app IN ('Lucky Harbor Casino', 'Peak Patience', 'Harbor Grand Casino')
  UNION ALL SELECT 'SpinWheel App', attr24, event_day, TRY_CAST(attr9 AS DECIMAL(18,2)) FROM server_events WHERE event_type_id = 10),
a AS (
  SELECT app, synthetic_id AS id, event_day FROM mobile_activity
   WHERE app IN ('Lucky Harbor Casino', 'Peak Patience', 'Harbor Grand Casino', 'SpinWheel App')
  UNION ALL SELECT 'PlayHub Social', CAST(social_user_id AS VARCHAR), event_day FROM canvas_activity
   WHERE platform = 'canvas' AND activity = 'casino'),
i AS (SELECT app, synthetic_id AS id, min(first_seen) AS installed_on FROM app_installs
      WHERE app IN ('Lucky Harbor Casino', 'Peak Patience', 'Harbor Grand Casino', 'SpinWheel App', 'PlayHub Social') GROUP BY ALL),
ag AS (SELECT app, id, min(event_day) AS first_day, max(event_day) AS last_day, count(DISTINCT event_day) AS active_days FROM a GROUP BY ALL),
pg AS (SELECT app, id, count(*) FILTER (amount > 0) AS payments, sum(amount) AS bookings,
              max(event_day) FILTER (amount > 0) AS last_payment_day FROM p GROUP BY ALL),
k AS (SELECT app, id FROM ag UNION SELECT app, id FROM i UNION SELECT app, id FROM pg)
SELECT app, id AS player_id, installed_on, first_day, last_day, coalesce(active_days, 0) AS active_days,
       coalesce(payments, 0) AS payments, coalesce(bookings, 0) AS bookings, last_payment_day
FROM k LEFT JOIN i USING (app, id) LEFT JOIN ag USING (app, id) LEFT JOIN pg USING (app, id) WHERE id IS NOT NULL
"""

PLAYER_SEGMENTS_SQL = f"""
WITH profiles AS ({PLAYER_PROFILES_SQL}),
top AS (SELECT app, quantile_disc(bookings, 0.9) AS top_amount FROM profiles WHERE bookings > 0 GROUP BY app)
SELECT app, player_id, active_days, last_day, bookings,
       CASE WHEN first_day IS NULL THEN 'never played'
            WHEN first_day > DATE '2026-12-17' THEN 'new'
            WHEN last_day <= DATE '2026-12-01' THEN 'lapsed'
            WHEN active_days * 10 >= DATE '2027-01-01' - first_day THEN 'regular' ELSE 'occasional' END AS play_segment,
       CASE WHEN bookings <= 0 THEN 'no payer' WHEN bookings >= top_amount THEN 'top payer' ELSE 'payer' END AS pay_segment
FROM profiles LEFT JOIN top USING (app)
"""

HOLDBACK_EXPERIMENT_SQL = """
WITH p AS (SELECT synthetic_id AS id, count(DISTINCT event_day) AS active_days FROM mobile_activity
           WHERE app = 'SpinWheel App' AND synthetic_id IS NOT NULL AND event_day BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' GROUP BY 1),
b AS (SELECT attr24 AS id, sum(TRY_CAST(attr9 AS DECIMAL(18,2))) AS bookings, max(TRY_CAST(attr9 AS DECIMAL(18,2)) > 0) AS payer
      FROM server_events WHERE event_type_id = 10 AND event_day BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' GROUP BY 1),
r AS (SELECT p.*, coalesce(bookings, 0) AS bookings, CAST(coalesce(payer, false) AS INT) AS payer,
             CASE WHEN id IN (SELECT hold_back_id FROM holdback_ids WHERE reason = 'control_group' AND added_on < DATE '2026-10-01') THEN 'c'
                  WHEN id NOT IN (SELECT hold_back_id FROM holdback_ids) THEN 't' END AS g
      FROM p LEFT JOIN b USING (id)),
m AS (SELECT 'active_days' AS metric, g, CAST(active_days AS DOUBLE) AS v FROM r UNION ALL SELECT 'bookings', g, CAST(bookings AS DOUBLE) FROM r
      UNION ALL SELECT 'payer', g, CAST(payer AS DOUBLE) FROM r)
SELECT metric, count(*) FILTER (g = 'c') AS control_players, count(*) FILTER (g = 't') AS treated_players,
       avg(v) FILTER (g = 'c') AS control_mean, avg(v) FILTER (g = 't') AS treated_mean, treated_mean - control_mean AS difference,
       sqrt(var_samp(v) FILTER (g = 'c') / control_players + var_samp(v) FILTER (g = 't') / treated_players) AS standard_error
FROM m GROUP BY metric
"""
