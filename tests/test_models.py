"""Forecast accuracy and propensity models checked on held-out days."""

import datetime as dt

from pyspark.sql import functions as F

from daybook.operators.activity import daily_active
from daybook.plans import engagement, models


def test_dau_forecast_error_on_held_out_days(spark, sf_dir):
    bigger = sf_dir.replace("sf0.01", "sf0.1")
    forecast = models.dau_forecast(spark, bigger)
    actual = daily_active(engagement.full_activity(spark, bigger))
    rows = forecast.join(actual, ["app", "event_day"], "left").withColumn(
        "actual", F.coalesce("daily_active_users", F.lit(0))
    )
    per_app = rows.groupBy("app").agg(
        F.avg("actual").alias("mean"),
        F.avg(F.abs(F.col("forecast") - F.col("actual")) / F.col("actual")).alias("mape"),
        F.count(F.lit(1)).alias("days"),
        F.min("forecast").alias("lowest"),
    ).collect()
    assert per_app
    for row in per_app:
        assert row.days == 14 and row.lowest >= 0
        if row.mean >= 100:
            assert row.mape <= 0.25, row


def test_forecast_days_follow_training_end(spark, sf_dir):
    days = {r.event_day for r in models.dau_forecast(spark, sf_dir).select("event_day").distinct().collect()}
    assert days == {dt.date(2026, 12, 18) + dt.timedelta(days=i) for i in range(14)}


def test_churn_model_beats_chance_on_held_out_cutoff(spark, sf_dir):
    _, auc, _ = models.churn_model(spark, sf_dir)
    assert auc > 0.65


def test_churn_scores_are_probabilities_for_recent_users(spark, sf_dir):
    scores = models.churn_propensity(spark, sf_dir)
    stats = scores.agg(F.min("churn_probability"), F.max("churn_probability"), F.max("recency_days"), F.count(F.lit(1))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] < 14 and stats[3] > 0


def test_payer_scores_cover_every_install(spark, sf_dir):
    scores = models.payer_propensity(spark, sf_dir)
    n = scores.count()
    assert n == scores.select("app", "synthetic_id").distinct().count() > 0
    assert scores.where((F.col("purchase_probability") < 0) | (F.col("purchase_probability") > 1)).count() == 0


def test_payer_model_beats_chance_on_held_out_installs(spark, sf_dir):
    _, auc, _ = models.payer_model(spark, sf_dir)
    assert auc > 0.55


def test_value_forecast_beats_the_cohort_mean_on_held_out_players(spark, sf_dir):
    scores = models.player_value_forecast(spark, sf_dir.replace("sf0.01", "sf0.1")).cache()
    row = scores.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("app", "synthetic_id").alias("players"), F.max("first_seen").alias("last"),
        F.min("forecast").alias("lowest"), F.first("held_out_error").alias("error"), F.first("cohort_error").alias("cohort"),
    ).first()
    assert row.n == row.players > 0 and row.lowest >= 0
    assert row.last <= dt.date(2026, 12, 25)
    assert row.error < row.cohort
