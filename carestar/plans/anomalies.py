"""Learned expected treatment cost and the treatments far from it.

A linear model on the log of cost is fitted with Spark ML over every kept
treatment. Its inputs are the treatment type, the treatment's minutes and the
visit's context (visit length, number of treatments in the visit, hour of
day). The Huber loss keeps the thin tail of very expensive treatments from
pulling the fit. Each treatment's residual is scaled by a robust spread of
residuals within its type (1.4826 times the median absolute deviation,
estimated with mergeable quantile summaries), and a scaled residual above
``threshold`` flags it. Training, scoring and the spread are distributed
Spark jobs; only the fitted coefficients live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("type_vec", "log_minutes", "log_visit_minutes", "log_visit_treatments", "visit_hour")
DEFAULT_THRESHOLD = 3.5


def cost_features(fact: DataFrame, dim_appointment: DataFrame) -> DataFrame:
    """Fact rows with model inputs from the treatment and its visit, and the log-cost label."""
    visits = dim_appointment.select(
        "appointment_id",
        F.log1p("visit_duration_minutes").alias("log_visit_minutes"),
        F.log1p("treatment_count").alias("log_visit_treatments"),
        F.hour("start_time").cast("double").alias("visit_hour"),
    )
    return fact.join(visits, "appointment_id").select(
        "treatment_id",
        "appointment_id",
        "treatment_type",
        "duration_minutes",
        "cost",
        F.log1p("duration_minutes").alias("log_minutes"),
        "log_visit_minutes",
        "log_visit_treatments",
        "visit_hour",
        F.log1p("cost").alias("label"),
    )


def fit_cost_model(features: DataFrame) -> PipelineModel:
    """Fit the expected-cost pipeline on prepared feature rows."""
    stages = [
        StringIndexer(inputCol="treatment_type", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="type_idx", outputCol="type_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", loss="huber", maxIter=50, regParam=0.0),
    ]
    return Pipeline(stages=stages).fit(features)


def score_costs(model: PipelineModel, features: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Expected cost, robust residual score and anomaly flag for each row."""
    scored = model.transform(features).withColumn("residual", F.col("label") - F.col("prediction"))
    center = scored.groupBy("treatment_type").agg(F.percentile_approx("residual", 0.5, 10000).alias("_mid"))
    with_mid = scored.join(center, "treatment_type")
    spread = with_mid.groupBy("treatment_type").agg(
        (F.lit(1.4826) * F.percentile_approx(F.abs(F.col("residual") - F.col("_mid")), 0.5, 10000)).alias("_scale")
    )
    return (
        with_mid.join(spread, "treatment_type")
        .withColumn(
            "anomaly_score",
            F.abs(F.col("residual") - F.col("_mid")) / F.greatest(F.col("_scale"), F.lit(1e-9)),
        )
        .select(
            "treatment_id",
            "appointment_id",
            "treatment_type",
            "duration_minutes",
            "cost",
            F.expm1("prediction").alias("expected_cost"),
            "anomaly_score",
            (F.col("anomaly_score") > threshold).alias("is_cost_anomaly"),
        )
    )


def learned_cost_anomalies(fact: DataFrame, dim_appointment: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every fact treatment with its learned expected cost, anomaly score and flag."""
    features = cost_features(fact, dim_appointment).checkpoint()
    model = fit_cost_model(features)
    return score_costs(model, features, threshold)
