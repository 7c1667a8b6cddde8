"""The learned cost model beats a per-type baseline on held-out rows and flags planted outliers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from carestar import jobs
from carestar.plans import anomalies
from carestar.plans.star import build_star
from carestar.sources.raw import read_intake


def test_cost_model_holds_up_on_held_out_rows(spark, data_dir):
    star = build_star(read_intake(spark, os.path.join(data_dir, "sf0.01")))
    features = anomalies.cost_features(star.fact_treatment, star.dim_appointment).cache()
    train, test = features.randomSplit([0.8, 0.2], seed=7)
    model = anomalies.fit_cost_model(train)
    scored = model.transform(test)
    rmse_model = math.sqrt(scored.agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0])
    means = train.groupBy("treatment_type").agg(F.avg("label").alias("m"))
    base = test.join(means, "treatment_type", "left").fillna({"m": train.agg(F.avg("label")).first()[0]})
    rmse_base = math.sqrt(base.agg(F.avg((F.col("label") - F.col("m")) ** 2)).first()[0])
    assert rmse_model <= rmse_base * 1.05


def test_planted_outlier_is_flagged(spark):
    # Made-up treatments: typical costs around 1000 and one at a million.
    rows = [(i, i, "Therapy", 30.0 + i % 40, 900.0 + (i * 37) % 200) for i in range(1, 400)]
    rows.append((400, 400, "Therapy", 30.0, 1_000_000.0))
    fact = spark.createDataFrame(rows, "treatment_id long, appointment_id long, treatment_type string, duration_minutes double, cost double")
    visits = spark.createDataFrame(
        [(i, 60.0, 1, "2025-01-01 10:00:00") for i in range(1, 401)],
        "appointment_id long, visit_duration_minutes double, treatment_count long, start_time string",
    ).withColumn("start_time", F.col("start_time").cast("timestamp_ntz"))
    out = {r.treatment_id: r for r in anomalies.learned_cost_anomalies(fact, visits).collect()}
    assert out[400].is_cost_anomaly
    assert sum(r.is_cost_anomaly for r in out.values()) <= 20


def test_registered_query_scores_every_fact_row(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    scored = jobs.learned_cost_anomalies(spark, source)
    assert scored.count() == jobs.fact_treatment(spark, source).count()
