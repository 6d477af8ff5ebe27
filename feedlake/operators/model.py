"""The purchase classifier: an unregularized logistic regression with
intercept on three categorical features (os, is_mobile, country) and one
numeric feature (pageviews).

Categories are prefixed before indexing, because the indexer rejects the
empty string that stands for a missing os or country, and ``is_mobile`` is
turned into text so that a null stays its own category.  Values unseen in
training fall into one extra slot per feature (``handleInvalid="keep"``);
no training row has it, so its weight stays zero.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATEGORICAL = ["os", "is_mobile", "country"]
NUMERIC = ["pageviews"]
_PREPARE = """
SELECT *,
       concat('os=', os) AS os_cat,
       concat('is_mobile=', coalesce(cast(is_mobile AS STRING), 'null')) AS is_mobile_cat,
       concat('country=', country) AS country_cat,
       cast(pageviews AS DOUBLE) AS pageviews_num
FROM __THIS__
"""


def purchase_pipeline(max_iter: int = 100, tol: float = 1e-6, weight: str | None = None) -> Pipeline:
    """The unfitted pipeline: category preparation, indexing, one-hot encoding, assembly and
    the logistic regression.  ``weight`` names a column that says how many rows a row stands for."""
    weighted = {"weightCol": weight} if weight else {}
    cats = [f"{c}_cat" for c in CATEGORICAL]
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        SQLTransformer(statement=_PREPARE),
        StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep", dropLast=True),
        VectorAssembler(inputCols=vec + ["pageviews_num"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0,
                           elasticNetParam=0.0, fitIntercept=True, standardization=True,
                           maxIter=max_iter, tol=tol, family="binomial", **weighted),
    ])


def train(rows: DataFrame, **kwargs) -> PipelineModel:
    """Fits the purchase pipeline on rows with label and the four features."""
    return purchase_pipeline(**kwargs).fit(rows.withColumn("label", F.col("label").cast("double")))


def save(model: PipelineModel, model_root: str, name: str) -> str:
    """Stores the model as the newest version of ``name``, which `load` then finds.

    Earlier versions stay where they are, so jobs that are reading one can finish.
    """
    folder, version = f"{model_root.rstrip('/')}/{name}", uuid.uuid4().hex
    path = f"{folder}/{version}"
    model.write().save(path)
    spark = SparkSession.getActiveSession()
    (spark.range(1).select(F.lit(version).alias("version"), F.lit(time.time_ns()).alias("saved"))
          .write.mode("append").parquet(f"{folder}/versions"))
    return path


def exists(spark: SparkSession, model_root: str, name: str) -> bool:
    """Whether a model has been saved under ``name``."""
    try:
        return not spark.read.parquet(f"{model_root.rstrip('/')}/{name}/versions").isEmpty()
    except AnalysisException:  # no such folder
        return False


def load(model_root: str, name: str) -> PipelineModel:
    """The model last saved under ``name``."""
    folder = f"{model_root.rstrip('/')}/{name}"
    versions = SparkSession.getActiveSession().read.parquet(f"{folder}/versions")
    newest = versions.orderBy(F.col("saved").desc()).first()["version"]
    return PipelineModel.load(f"{folder}/{newest}")


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``probability`` (of a purchase) and ``predicted`` (probability > 0.5)."""
    scored = model.transform(rows.withColumn("label", F.col("label").cast("double")))
    p = vector_to_array(F.col("probability"))[1]
    keep = [c for c in rows.columns]
    return scored.select(*keep, p.alias("probability"),
                         (p > 0.5).cast("int").alias("predicted")).withColumn(
        "label", F.col("label").cast("int"))


def evaluate(scored: DataFrame, eps: float = 1e-15) -> DataFrame:
    """One row: precision, recall, f1_score (positive class), accuracy,
    log_loss (mean, probabilities clipped to [eps, 1-eps]) and roc_auc
    (ties averaged; null when one class is missing)."""
    y = F.col("label")
    yhat = F.col("predicted")
    p = F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps))
    counts = scored.agg(
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    ).first()
    tp, fp, fn, tn = (counts[c] for c in ("tp", "fp", "fn", "tn"))
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    total = tp + fp + fn + tn
    accuracy = (tp + tn) / total if total else 0.0
    auc = None
    if tp + fn and fp + tn:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC",
            numBins=0).evaluate(scored.select(F.col("probability").cast("double"),
                                              F.col("label").cast("double")))
    spark = scored.sparkSession
    return spark.createDataFrame(
        [(float(precision), float(recall), float(accuracy), float(f1),
          None if counts["log_loss"] is None else float(counts["log_loss"]),
          None if auc is None else float(auc))],
        "precision double, recall double, accuracy double, f1_score double, "
        "log_loss double, roc_auc double")


def weighted_measures(scored: DataFrame, eps: float = 1e-15) -> tuple[float | None, float | None]:
    """(log loss, area under the ROC curve) of rows that stand for ``weight`` rows each; the
    area is None when one class is missing, and both are without rows."""
    y, p = F.col("label"), F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps))
    row = scored.agg(F.sum(-F.col("weight") * F.log(F.when(y == 1, p).otherwise(1 - p))).alias("loss"),
                     F.sum("weight").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).first()
    if not row["n"]:
        return None, None
    auc = None
    if row["low"] != row["high"]:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="label", weightCol="weight", metricName="areaUnderROC",
            numBins=0).evaluate(scored.select("probability", "weight", y.cast("double").alias("label")))
    return row["loss"] / row["n"], auc


def coefficients(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Intercept and one weight per encoded feature value.

    Slot names come from the assembled feature vector's metadata, so they
    match the weights exactly; each categorical feature also has a slot for
    values not seen in training, reported with value ``(unseen)``.
    ``rows`` supplies the input columns (no rows are read).
    """
    meta = model.transform(rows.limit(0)).schema["features"].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in meta.values() for a in group)
    lr = model.stages[-1]
    weights = lr.coefficients.toArray()
    out = [("(intercept)", None, float(lr.intercept))]
    for idx, name in slots:
        if name.endswith("_num"):
            out.append((name[: -len("_num")], None, float(weights[idx])))
            continue
        feature, _, label = name.partition("_vec_")
        value = "(unseen)" if label == "__unknown" else label.split("=", 1)[1]
        out.append((feature, value, float(weights[idx])))
    return rows.sparkSession.createDataFrame(out, "feature string, value string, weight double")
