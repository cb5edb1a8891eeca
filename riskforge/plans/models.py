"""Model jobs: default scoring, approval prediction and risk segments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions.missing import nan_to_null
from riskforge.functions.ratios import band
from riskforge.operators import models as M
from riskforge.operators import portfolio as L
from riskforge.plans.features import CUSTOMER_FEATURES_SQL, customer_feature_frame
from riskforge.session import run_dir
from riskforge.tables import read_table

log = logging.getLogger(__name__)

# Held-out applications: every fifth customer id.
HOLDOUT_MODULUS = 5


def _metrics(spark: SparkSession, path: str, name: str, value: float) -> None:
    spark.createDataFrame([(name, float(value))], "metric string, value double").write.mode("overwrite").parquet(path)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Model inputs, written once: fitting passes over them many times."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def default_scoring(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Fit the class-weighted default model on training applications, score the holdout.

    Writes the model, the holdout scores and the holdout AUC under the run folder.
    """
    base = run_dir(spark, "default_scoring")
    data, numeric, categorical = M.default_model_inputs(read_table(spark, root, "application_train"), customer_feature_frame(spark, root))
    data = _stored(data, f"{base}/inputs")
    holdout = F.col("sk_id_curr") % HOLDOUT_MODULUS == 0
    model, scores, auc = M.fit_default_model(data, numeric, categorical, holdout, seed)
    M.save_model(model, f"{base}/model")
    scores.write.mode("overwrite").parquet(f"{base}/scores")
    _metrics(spark, f"{base}/metrics", "holdout_auc", auc)
    log.info("default model holdout AUC %.4f", auc)
    return spark.read.parquet(f"{base}/scores")


def approval_model(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Fit approval on applications before 2018 and score the later ones; writes probabilities and AUC."""
    base = run_dir(spark, "approval_model")
    apps = _stored(L.unify_applications(read_table(spark, root, "accepted"), read_table(spark, root, "rejected")), f"{base}/inputs")
    model, scores, auc = M.fit_approval_model(apps, seed=seed)
    M.save_model(model, f"{base}/model")
    scores.write.mode("overwrite").parquet(f"{base}/probabilities")
    _metrics(spark, f"{base}/metrics", "holdout_auc", auc)
    log.info("approval model holdout AUC %.4f", auc)
    return spark.read.parquet(f"{base}/probabilities")


def customer_risk_profile(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Write and return one row per application: credit history, external-score band and score of the default model.

    The model learns from training applications only; ``in_training`` tells their
    scores from held-out ones.
    """
    base = run_dir(spark, "customer_risk_profile")
    application = read_table(spark, root, "application_train")
    features = _stored(customer_feature_frame(spark, root), f"{base}/features")
    data, numeric, categorical = M.default_model_inputs(application, features)
    data = _stored(data, f"{base}/inputs")
    holdout = F.col("sk_id_curr") % HOLDOUT_MODULUS == 0
    model, _, _ = M.fit_default_model(data, numeric, categorical, holdout, seed)
    scored = model.transform(data)
    scored = scored.select("sk_id_curr", M.positive_probability(scored).alias("default_score"))
    risk_band = band(nan_to_null(F.col("ext_source_2")), M.SCORE_EDGES, M.SCORE_BANDS, "unknown").alias("risk_band")
    bands = application.select("sk_id_curr", "ext_source_2", risk_band)
    profile = _stored(features.join(bands, "sk_id_curr").join(scored, "sk_id_curr").withColumn("in_training", ~holdout), f"{base}/profile")
    rows, customers = profile.agg(F.count("*"), F.count_distinct("sk_id_curr")).first()
    if not rows == customers == application.count():
        raise ValueError(f"{rows} rows for {customers} customers, not one per application")
    return profile


def risk_segments(spark: SparkSession, root: str) -> DataFrame:
    """Current applicants in external-score risk bands with default rate and history per band."""
    return M.risk_segments(customer_feature_frame(spark, root), read_table(spark, root, "application_train"))


# Each job's result stated as a DuckDB statement over the raw tables (registered as views
# under their names); the tests compare the job with it.

RISK_SEGMENTS_SQL = """
WITH f AS (""" + CUSTOMER_FEATURES_SQL + """),
s AS (
  SELECT f.*, CASE WHEN a.ext_source_2 IS NULL OR isnan(a.ext_source_2) THEN 'unknown'
                   WHEN a.ext_source_2 < 0.2 THEN 'very_high' WHEN a.ext_source_2 < 0.4 THEN 'high'
                   WHEN a.ext_source_2 < 0.6 THEN 'medium' ELSE 'low' END AS band
  FROM f LEFT JOIN application_train a USING (sk_id_curr))
SELECT band, count(*) AS customers, avg(target) AS default_rate, avg(late_share) AS mean_late_share,
       avg(bureau_debt_ratio) AS mean_bureau_debt_ratio, avg(prev_approval_rate) AS mean_prev_approval_rate,
       count(*) FILTER (WHERE bureau_credits = 0 AND prev_applications = 0) AS no_history
FROM s GROUP BY band
"""
