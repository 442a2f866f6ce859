"""Learned models: held-out quality against simple baselines, and output shape."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from larder import jobs
from tests.conftest import data_root

FIRST_DAY = dt.date(2026, 3, 23)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_demand_forecast_beats_same_weekday_last_week(spark, folder):
    data_dir = str(data_root() / folder)
    forecast = jobs.store_demand_forecast(spark, data_dir)
    shops = spark.read.parquet(f"{data_dir}/shops.parquet").select("store_id").distinct().count()
    assert forecast.count() == 7 * shops
    assert forecast.where(F.col("forecast") < 0).count() == 0
    counts = (
        jobs.load_order_headers(spark, data_dir)
        .groupBy("store_id", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
    )
    actual = counts.withColumnRenamed("n", "actual")
    week_before = counts.select("store_id", F.date_add("day", 7).alias("day"), F.col("n").alias("baseline"))
    scored = (
        forecast.join(actual, ["store_id", "day"], "left")
        .join(week_before, ["store_id", "day"], "left")
        .select(
            F.abs(F.col("forecast") - F.coalesce("actual", F.lit(0.0))).alias("err"),
            F.abs(F.coalesce("baseline", F.lit(0.0)) - F.coalesce("actual", F.lit(0.0))).alias("base_err"),
        )
        .agg(F.sum("err"), F.sum("base_err"))
        .first()
    )
    assert scored[0] <= scored[1], (scored[0], scored[1])


def test_cancellation_risk_is_no_worse_than_the_base_rate(spark, sf01):
    scored = jobs.cancellation_risk_model(spark, sf01).cache()
    assert scored.count() > 0
    assert scored.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    rate = spark.read.parquet(f"{sf01}/order_headers.parquet").agg(
        F.avg(F.col("canceled_at").isNotNull().cast("double"))
    ).first()[0]
    log_loss, const_loss = scored.agg(
        F.avg(-F.when(F.col("canceled"), F.log("cancel_probability")).otherwise(F.log1p(-F.col("cancel_probability")))),
        F.avg(F.when(F.col("canceled"), -math.log(rate)).otherwise(-math.log(1 - rate))),
    ).first()
    assert log_loss <= 1.05 * const_loss


def test_delivery_eta_is_no_worse_than_a_constant(spark, sf01):
    scored = jobs.delivery_eta_model(spark, sf01).cache()
    assert scored.count() > 0
    assert scored.where(F.col("predicted_minutes") < 0).count() == 0
    median = scored.agg(F.median("actual_minutes")).first()[0]
    mae, const_mae = scored.agg(
        F.avg(F.abs(F.col("predicted_minutes") - F.col("actual_minutes"))),
        F.avg(F.abs(F.lit(median) - F.col("actual_minutes"))),
    ).first()
    assert mae <= 1.05 * const_mae


def test_user_segments_hold_users_alike(spark, sf01):
    """Within segments, habits spread much less than within groups of equal sizes drawn at random."""
    rows = jobs.user_segments(spark, sf01).collect()
    habits = np.array([(r.recency_days, np.log1p(r.orders), np.log1p(max(r.spend, 0))) for r in rows])
    habits = (habits - habits.mean(axis=0)) / habits.std(axis=0)
    spread = lambda groups: sum(((habits[groups == g] - habits[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))
    segments = np.array([r.segment for r in rows])
    assert spread(segments) < 0.6 * spread(np.random.default_rng(1).permutation(segments))


def test_user_segments_cover_every_ordering_user_once(spark, sf01):
    seg = jobs.user_segments(spark, sf01, k=4).cache()
    users = spark.read.parquet(f"{sf01}/order_headers.parquet").select("user_id").distinct().count()
    assert seg.count() == seg.select("user_id").distinct().count()
    assert seg.count() <= users
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    means = [r[1] for r in seg.groupBy("segment").agg(F.avg("spend")).orderBy("segment").collect()]
    assert means == sorted(means, reverse=True)


@pytest.mark.parametrize("top_n", [3])
def test_recommendations_are_ranked_lists(spark, sf001, top_n):
    recs = jobs.user_item_recommendations(spark, sf001, top_n=top_n).cache()
    assert recs.count() > 0
    per_user = recs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("rank")).alias("ranks")
    )
    assert per_user.where(F.col("n") > top_n).count() == 0
    assert per_user.where(F.col("ranks") != F.sequence(F.lit(1), F.col("n"))).count() == 0
    items = spark.read.parquet(f"{sf001}/order_lines.parquet").select("item_id").distinct()
    assert recs.join(items, "item_id", "left_anti").count() == 0


def test_archived_cancellations_are_ranked_and_calibrated(spark, sf01):
    scored = jobs.archive_cancellation_risk(spark, sf01).withColumn("label", F.col("canceled").cast("double")).cache()
    assert BinaryClassificationEvaluator(rawPredictionCol="cancel_probability").evaluate(scored) >= 0.7
    p, rate = F.col("cancel_probability"), scored.agg(F.avg("label")).first()[0]
    loss = scored.agg(F.avg(-F.when(F.col("canceled"), F.log(p)).otherwise(F.log1p(-p)))).first()[0]
    assert loss <= 0.95 * -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))


def test_archived_delivery_minutes_beat_the_median(spark, sf01):
    scored = jobs.archive_delivery_minutes(spark, sf01).cache()
    median = scored.agg(F.median("actual_minutes")).first()[0]
    error, constant = scored.agg(
        F.avg(F.abs(F.col("predicted_minutes") - F.col("actual_minutes"))), F.avg(F.abs(F.lit(median) - F.col("actual_minutes")))
    ).first()
    assert error <= 0.8 * constant
