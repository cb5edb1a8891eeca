"""Risk models with Spark ML: class-weighted logistic regression, banded risk segments.

Imputation, category indexing and scaling are pipeline stages fitted on the
training rows only, so no statistic of held-out rows leaks into the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskforge.functions.missing import nan_to_null
from riskforge.functions.ratios import band
from riskforge.operators.common import attach_total, qcol

MISSING_CATEGORY = "__missing__"


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """Weight per row inversely proportional to its class frequency in ``train``."""
    counts = train.agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(F.col(label) == 1).alias("__pos")
    )
    out = attach_total(train, counts)
    pos_w = F.col("__n") / (2.0 * F.col("__pos"))
    neg_w = F.col("__n") / (2.0 * (F.col("__n") - F.col("__pos")))
    return out.withColumn("weight", F.when(F.col(label) == 1, pos_w).otherwise(neg_w)).drop("__n", "__pos")


def prepare_features(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], flag_missing: bool = True) -> DataFrame:
    """Numbers as doubles (NaN as null), text with nulls as an explicit category, optional missing flags."""
    cols = [qcol(c) for c in df.columns if c not in set(numeric) | set(categorical)]
    cols += [nan_to_null(qcol(c).cast("double")).alias(c) for c in numeric]
    cols += [F.coalesce(qcol(c), F.lit(MISSING_CATEGORY)).alias(c) for c in categorical]
    if flag_missing:
        cols += [qcol(c).isNull().cast("double").alias(f"{c}__missing") for c in numeric]
    return df.select(*cols)


def logistic_pipeline(
    numeric: Sequence[str],
    categorical: Sequence[str],
    extra: Sequence[str] = (),
    label: str = "label",
    weight: str | None = "weight",
    impute_strategy: str = "median",
    reg: float = 0.01,
    l1_ratio: float = 0.5,
    seed: int = 42,
) -> Pipeline:
    """Impute -> index and one-hot -> assemble -> scale -> logistic regression."""
    imputed = [f"{c}__imp" for c in numeric]
    stages = []
    if numeric:
        stages.append(Imputer(inputCols=list(numeric), outputCols=imputed, strategy=impute_strategy))
    idx = [f"{c}__idx" for c in categorical]
    vec = [f"{c}__vec" for c in categorical]
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=imputed + vec + list(extra), outputCol="__raw", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="__raw", outputCol="features", withMean=False, withStd=True))
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=l1_ratio, maxIter=200)
    if weight:
        lr = lr.setWeightCol(weight)
    stages.append(lr)
    return Pipeline(stages=stages)


def positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def auc(scored: DataFrame, label: str) -> float:
    """Area under the ROC curve of the positive-class probability."""
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return float(ev.evaluate(scored.withColumn(label, F.col(label).cast("double"))))


def default_model_inputs(application: DataFrame, feats: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """Application columns plus customer indicators; returns (frame, numeric, categorical)."""
    key, label = "sk_id_curr", "target"
    indicators = feats.drop("target")
    joined = application.join(indicators, key, "left")
    numeric = [f.name for f in joined.schema.fields if isinstance(f.dataType, NumericType) and f.name not in (key, label)]
    categorical = [f.name for f in joined.schema.fields if isinstance(f.dataType, StringType)]
    return prepare_features(joined, numeric, categorical), numeric, categorical


def fit_default_model(data: DataFrame, numeric: Sequence[str], categorical: Sequence[str], holdout: F.Column, seed: int = 42):
    """(model, holdout scores with sk_id_curr, target, score, AUC) for the default model."""
    train = class_weights(data.where(~holdout).withColumn("label", F.col("target").cast("double")), "label")
    test = data.where(holdout).withColumn("label", F.col("target").cast("double"))
    extra = [f"{c}__missing" for c in numeric]
    model = logistic_pipeline(numeric, categorical, extra, seed=seed).fit(train)
    scored = model.transform(test)
    value = auc(scored, "label")
    out = scored.select("sk_id_curr", F.col("target").cast("bigint").alias("target"), positive_probability(scored).alias("score"))
    return model, out, value


def fit_approval_model(apps: DataFrame, split_date: str = "2018-01-01", seed: int = 42):
    """(model, holdout probabilities, AUC): approval from amount, DTI, employment, state and score.

    Missing scores are imputed with the training mean; missingness itself is
    not a feature.  Training uses rows dated before ``split_date``.
    """
    numeric = ["amount", "dti", "emp_years", "score"]
    data = prepare_features(apps.where(F.col("app_date").isNotNull()), numeric, ["state"], flag_missing=False)
    data = data.withColumn("label", F.col("approved").cast("double"))
    before = F.col("app_date") < F.to_date(F.lit(split_date))
    train = class_weights(data.where(before), "label")
    test = data.where(~before)
    model = logistic_pipeline(numeric, ["state"], impute_strategy="mean", seed=seed).fit(train)
    scored = model.transform(test)
    value = auc(scored, "label")
    out = scored.select("approved", "app_date", positive_probability(scored).alias("probability"))
    return model, out, value


# Bands of the external score, lowest score = highest risk.
SCORE_EDGES = (0.2, 0.4, 0.6)
SCORE_BANDS = ("very_high", "high", "medium", "low")


def risk_segments(feats: DataFrame, application: DataFrame, edges: Sequence[float] = SCORE_EDGES, labels: Sequence[str] = SCORE_BANDS) -> DataFrame:
    """Customers banded by ``ext_source_2`` with default rate and history per band."""
    score = application.select("sk_id_curr", nan_to_null(F.col("ext_source_2")).alias("score"))
    rows = feats.join(score, "sk_id_curr", "left").withColumn("band", band(F.col("score"), edges, labels, "unknown"))
    return rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("target").alias("default_rate"),
        F.avg("late_share").alias("mean_late_share"),
        F.avg("bureau_debt_ratio").alias("mean_bureau_debt_ratio"),
        F.avg("prev_approval_rate").alias("mean_prev_approval_rate"),
        F.count_if((F.col("bureau_credits") == 0) & (F.col("prev_applications") == 0)).alias("no_history"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)
