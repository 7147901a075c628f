"""Forecasts and propensity scores for the daily email.

All features are Spark aggregates over the activity set and the payment and
install tables; the models are Spark ML estimators, trained and applied
inside the cluster. Each model is trained on a cut-off whose outcome is
already known and checked on a later, held-out cut-off before it scores
the current one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.calendar import day_range
from daybook.operators.activity import daily_active
from daybook.plans import catalogue as cat
from daybook.plans.defaults import SPAN_HI, SPAN_LO
from daybook.plans.engagement import full_activity
from daybook.sources.tables import Sources

FORECAST_TRAIN_END = dt.date(2026, 12, 17)


def dau_forecast(
    spark: SparkSession,
    source_dir: str,
    train_end=FORECAST_TRAIN_END,
    horizon_days: int = 14,
    history_days: int = 28,
) -> DataFrame:
    """Daily actives per app for the ``horizon_days`` after ``train_end``.

    The forecast is a seasonal level model: the mean of the last 14 training
    days times the app's weekday profile (mean of each weekday over the last
    ``history_days`` divided by the mean of those days), plus the recent trend
    of weekly means. Only apps with users on each of the 30 days up to
    ``train_end`` are forecast.
    """
    span = day_range(train_end - dt.timedelta(days=max(history_days, 30) - 1), train_end)
    history = daily_active(full_activity(spark, source_dir, span))
    recent = history.where(F.col("event_day") > F.lit(train_end - dt.timedelta(days=30)))
    eligible = recent.groupBy("app").agg(F.count(F.lit(1)).alias("days")).where(F.col("days") == 30).select("app")
    span = history.where(F.col("event_day") > F.lit(train_end - dt.timedelta(days=history_days))).join(eligible, "app")
    age = F.datediff(F.lit(train_end), F.col("event_day"))
    level = span.groupBy("app").agg(
        F.avg(F.when(age < 14, F.col("daily_active_users"))).alias("level"),
        F.avg(F.when(age < 7, F.col("daily_active_users"))).alias("last_week"),
        F.avg(F.when((age >= 7) & (age < 14), F.col("daily_active_users"))).alias("week_before"),
        F.avg("daily_active_users").alias("mean_all"),
    )
    profile = span.groupBy("app", F.dayofweek("event_day").alias("weekday")).agg(
        F.avg("daily_active_users").alias("weekday_mean")
    )
    future = eligible.select(
        "app",
        F.explode(F.sequence(F.lit(train_end + dt.timedelta(days=1)), F.lit(train_end + dt.timedelta(days=horizon_days)))).alias("event_day"),
    ).withColumn("weekday", F.dayofweek("event_day"))
    rows = future.join(level, "app").join(profile, ["app", "weekday"], "left")
    weekly_trend = (F.col("last_week") - F.col("week_before")) / 7.0
    ahead = F.datediff(F.col("event_day"), F.lit(train_end))
    factor = F.coalesce(F.col("weekday_mean") / F.col("mean_all"), F.lit(1.0))
    forecast = (F.col("level") + weekly_trend * (ahead + 6.5) * 0.5) * factor
    return rows.select("app", "event_day", F.greatest(forecast, F.lit(0.0)).cast("double").alias("forecast"))


def _activity_features(activity: DataFrame, cutoff: dt.date, lookback: int = 28) -> DataFrame:
    """Per (app, user) recency and frequency features as of ``cutoff`` (inclusive)."""
    past = activity.where(F.col("event_day") <= F.lit(cutoff))
    age = F.datediff(F.lit(cutoff), F.col("event_day"))
    return past.groupBy("app", "user_id").agg(
        F.min(age).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        F.count_if(age < 7).alias("active_7"),
        F.count_if(age < 14).alias("active_14"),
        F.count_if(age < lookback).alias("active_28"),
        F.count(F.lit(1)).alias("active_all"),
    ).where(F.col("recency_days") < 14)


CHURN_FEATURES = ["recency_days", "tenure_days", "active_7", "active_14", "active_28", "active_all"]


def _churn_frame(activity: DataFrame, cutoff: dt.date, horizon: int = 14) -> DataFrame:
    features = _activity_features(activity, cutoff)
    future = (
        activity.where(F.col("event_day").between(F.lit(cutoff + dt.timedelta(days=1)), F.lit(cutoff + dt.timedelta(days=horizon))))
        .select("app", "user_id")
        .distinct()
        .withColumn("returned", F.lit(1))
    )
    return features.join(future, ["app", "user_id"], "left").withColumn(
        "label", F.when(F.col("returned").isNull(), 1.0).otherwise(0.0)
    ).drop("returned")


def _classifier(features: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def churn_model(spark: SparkSession, source_dir: str, last_day=SPAN_HI, horizon: int = 14):
    """(fitted model, held-out AUC, activity) for two-week churn."""
    activity = full_activity(spark, source_dir).checkpoint()  # read by three frames
    eval_cut = last_day - dt.timedelta(days=horizon)
    train_cut = eval_cut - dt.timedelta(days=horizon)
    model = _classifier(CHURN_FEATURES).fit(_churn_frame(activity, train_cut, horizon))
    held_out = model.transform(_churn_frame(activity, eval_cut, horizon))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held_out)
    return model, auc, activity


def churn_propensity(spark: SparkSession, source_dir: str, last_day=SPAN_HI, horizon: int = 14) -> DataFrame:
    """Each user active in the last two weeks, scored by the chance of not playing in
    the next ``horizon`` days (logistic regression on recency and frequency)."""
    model, auc, activity = churn_model(spark, source_dir, last_day, horizon)
    scored = model.transform(_activity_features(activity, last_day))
    return scored.select(
        "app", "user_id", F.lit(last_day).alias("as_of"), *CHURN_FEATURES,
        vector_to_array("probability")[1].alias("churn_probability"),
        F.lit(auc).alias("held_out_auc"),
    )


_APP_FEATURES = [f"app_{i}" for i in range(len(cat.MOBILE_APPS))]
PAYER_FEATURES = ["played", "sessions", "is_ios", "is_android", "organic", *_APP_FEATURES]


def _installs(tables, known, lo, hi) -> DataFrame:
    """App, device, install day and source of the devices first registered on ``lo..hi``."""
    return (
        tables["app_installs"].where(known & F.col("first_seen").isNotNull()).groupBy("app", "synthetic_id")
        .agg(F.min("first_seen").alias("first_seen"), F.min("install_source").alias("install_source"))
        .where(day_range(lo, hi).contains(F.col("first_seen")))
    )


def _install_frame(tables, lo, hi, days: int = 7) -> DataFrame:
    """Devices installed on ``lo..hi`` as known at the end of their install day.

    ``paid_at_once`` marks a purchase on that day, ``label`` one on the ``days`` after it.
    """
    ids = ["app", "synthetic_id"]
    span = day_range(lo, hi + dt.timedelta(days=days))
    known = F.col("app").isin(list(cat.MOBILE_APPS)) & F.col("synthetic_id").isNotNull()
    installs = _installs(tables, known, lo, hi)
    # one row a device and day, so that a device with many rows costs no more than others in the joins
    play = (
        tables["mobile_activity"].where(known & day_range(lo, hi).contains(F.col("event_day")))
        .groupBy(*ids, F.col("event_day").alias("first_seen"))
        .agg(
            F.lit(1).alias("played"),
            F.sum("session_count").alias("sessions"),
            F.max(F.when(F.lower("platform") == "ios", 1).otherwise(0)).alias("is_ios"),
            F.max(F.when(F.lower("platform") == "android", 1).otherwise(0)).alias("is_android"),
        )
    )
    paid_days = (
        tables["mobile_payments"].where(known & span.contains(F.col("event_day")) & (F.col("amount_paid_usd") > 0))
        .groupBy(*ids).agg(F.collect_set("event_day").alias("paid_days"))
    )
    age = lambda day: F.datediff(day, "first_seen")
    frame = installs.join(play, [*ids, "first_seen"], "left").join(paid_days, ids, "left")
    return frame.select(
        *ids, "first_seen",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("played", "sessions", "is_ios", "is_android")],
        F.when(F.lower("install_source") == "organic", 1.0).otherwise(0.0).alias("organic"),
        *[F.when(F.col("app") == app, 1.0).otherwise(0.0).alias(name) for app, name in zip(cat.MOBILE_APPS, _APP_FEATURES)],
        F.coalesce(F.exists("paid_days", lambda day: age(day) == 0), F.lit(False)).alias("paid_at_once"),
        F.coalesce(F.exists("paid_days", lambda day: age(day).between(1, days)), F.lit(False)).cast("double").alias("label"),
    )


def payer_model(spark: SparkSession, source_dir: str, first_day=SPAN_LO, last_day=SPAN_HI, days: int = 7):
    """(fitted model, held-out AUC, tables) for a first purchase on the ``days`` after the install day.

    It is fitted on installs from ``first_day`` on and checked on those of the last three
    weeks whose outcome is known, without devices that were among the former.
    """
    tables = Sources(spark, source_dir)
    known = last_day - dt.timedelta(days=days)
    train = _install_frame(tables, first_day, known - dt.timedelta(days=21), days).where("NOT paid_at_once")
    held = _install_frame(tables, known - dt.timedelta(days=20), known, days).where("NOT paid_at_once")
    held = held.join(train.select("synthetic_id"), "synthetic_id", "left_anti")
    model = _classifier(PAYER_FEATURES).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(held))
    return model, auc, tables


def payer_propensity(
    spark: SparkSession, source_dir: str, first_day=SPAN_LO, last_day=SPAN_HI, days: int = 7
) -> DataFrame:
    """Each mobile device installed on ``first_day..last_day``, scored by the chance of a first
    purchase within ``days`` of install, from what is known at the end of the install day.
    A device that has paid on that day has chance 1."""
    model, auc, tables = payer_model(spark, source_dir, first_day, last_day, days)
    frame = _install_frame(tables, first_day, last_day, days)
    chance = F.when(F.col("paid_at_once"), 1.0).otherwise(vector_to_array("probability")[1])
    return model.transform(frame).select(
        "app", "synthetic_id", "first_seen", *PAYER_FEATURES,
        chance.alias("purchase_probability"), F.lit(auc).alias("held_out_auc"),
    )


VALUE_FEATURES = ["active_days", "log_sessions", "log_paid", "payer", "organic", *_APP_FEATURES]


def _first_week_frame(tables, lo, hi, last_day, horizon: int) -> DataFrame:
    """Devices installed on ``lo..hi`` with play and payments of their first seven days, and
    ``later``, what they spent on the ``horizon`` days after these (refunds taken off, at least 0)."""
    ids = ["app", "synthetic_id"]
    known = F.col("app").isin(list(cat.MOBILE_APPS)) & F.col("synthetic_id").isNotNull()
    days = known & day_range(lo, last_day).contains(F.col("event_day"))
    # one row a device and day from each table, so that a device with many rows costs no more than others
    play = tables["mobile_activity"].where(days).groupBy(*ids, "event_day").agg(F.sum("session_count").alias("sessions"))
    paid = (
        tables["mobile_payments"].where(days).dropDuplicates(["transaction_id"])
        .groupBy(*ids, "event_day").agg(F.sum("amount_paid_usd").cast("double").alias("amount"))
    )
    installs = _installs(tables, known, lo, hi)
    rows = installs.join(play.unionByName(paid, allowMissingColumns=True), ids, "left")
    age = F.datediff("event_day", "first_seen")
    total = lambda column, first, last: F.greatest(F.coalesce(F.sum(F.when(age.between(first, last), F.col(column))), F.lit(0)), F.lit(0))
    sums = rows.groupBy(*ids, "first_seen", "install_source").agg(
        F.count(F.when(age.between(0, 6), F.col("sessions"))).cast("double").alias("active_days"),
        total("sessions", 0, 6).alias("sessions"),
        total("amount", 0, 6).alias("paid"),
        total("amount", 7, 6 + horizon).alias("later"),
    )
    return sums.select(
        *ids, "first_seen", "active_days",
        F.log1p("sessions").alias("log_sessions"),
        F.log1p("paid").alias("log_paid"),
        (F.col("paid") > 0).cast("double").alias("payer"),
        F.when(F.lower("install_source") == "organic", 1.0).otherwise(0.0).alias("organic"),
        *[(F.col("app") == app).cast("double").alias(name) for app, name in zip(cat.MOBILE_APPS, _APP_FEATURES)],
        "later", (F.col("later") > 0).cast("double").alias("label"),
    )


def player_value_forecast(
    spark: SparkSession, source_dir: str, first_day=SPAN_LO, last_day=SPAN_HI, horizon: int = 60
) -> DataFrame:
    """What each new player is expected to spend in the ``horizon`` days after the first week.

    Two models share the features of the first week: the chance to pay at all (logistic) and the
    amount if anything is paid (gamma); the forecast is their product. They are fitted on three
    quarters of the devices whose outcome is known. The others give ``held_out_error``, the root
    mean squared error, and ``cohort_error``, that of expecting the mean of the app's installs of the
    same week. Devices whose first week isn't over by ``last_day`` have no forecast yet.
    """
    week_over = last_day - dt.timedelta(days=6)
    frame = _first_week_frame(Sources(spark, source_dir), first_day, week_over, last_day, horizon).checkpoint()
    known = frame.where(F.col("first_seen") <= F.lit(week_over - dt.timedelta(days=horizon)))
    held_out = F.pmod(F.xxhash64("synthetic_id"), F.lit(4)) == 0
    train = known.where(~held_out)
    chance = _classifier(VALUE_FEATURES).fit(train)
    amount = GeneralizedLinearRegression(
        family="gamma", link="log", labelCol="later", predictionCol="amount_if_paid", regParam=0.1
    ).fit(chance.transform(train).where("later > 0"))
    scored = amount.transform(chance.transform(frame)).withColumn("pay_chance", vector_to_array("probability")[1])
    scored = scored.withColumn("forecast", F.col("pay_chance") * F.col("amount_if_paid"))

    cohort = ["app", F.date_trunc("week", "first_seen").alias("week")]
    means = train.groupBy(*cohort).agg(F.avg("later").alias("cohort_mean"))
    checked = scored.join(known.where(held_out).select("app", "synthetic_id"), ["app", "synthetic_id"], "left_semi")
    checked = checked.select("later", "forecast", *cohort).join(means, ["app", "week"])
    error = lambda guess: F.sqrt(F.avg((F.col(guess) - F.col("later")) ** 2))
    errors = checked.agg(error("forecast"), error("cohort_mean")).first()
    return scored.select(
        "app", "synthetic_id", "first_seen", *VALUE_FEATURES, "pay_chance", "amount_if_paid", "forecast",
        *[F.lit(found).cast("double").alias(name) for name, found in zip(("held_out_error", "cohort_error"), errors)],
    )
