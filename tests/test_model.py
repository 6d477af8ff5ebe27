"""Purchase model: metrics and agreement with an exact maximum-likelihood fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from feedlake.operators import model as m
from feedlake.operators import sessions as ops
from feedlake.plans.sessions import read_shards
from feedlake.sources.tables import table_path
from tests.conftest import data_root


def test_metrics_on_fixed_scores(spark):
    scores = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.7), (0, 0.6), (0, 0.2), (0, 0.1)]
    df = spark.createDataFrame(scores, "label int, probability double") \
        .withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    r = m.evaluate(df).first()
    assert abs(r["precision"] - 0.5) < 1e-9
    assert abs(r["recall"] - 2 / 3) < 1e-9
    assert abs(r["accuracy"] - 4 / 7) < 1e-9
    assert abs(r["f1_score"] - 4 / 7) < 1e-9
    assert abs(r["log_loss"] - 0.568749) < 1e-6
    assert abs(r["roc_auc"] - 0.708333) < 1e-6


def test_metrics_with_one_class(spark):
    df = spark.createDataFrame([(0, 0.2, 0), (0, 0.7, 1)],
                               "label int, probability double, predicted int")
    r = m.evaluate(df).first()
    assert r["roc_auc"] is None and r["precision"] == 0.0 and r["recall"] == 0.0


def _design(pdf: pd.DataFrame, levels: dict) -> np.ndarray:
    cols = [np.ones(len(pdf))]
    for c in m.CATEGORICAL:
        values = pdf[c].astype(str)
        for level in levels[c][1:]:
            cols.append((values == level).to_numpy(dtype=float))
    cols.append(pdf["pageviews"].to_numpy(dtype=float))
    return np.column_stack(cols)


def test_fit_agrees_with_newton_solution(spark, scratch):
    sessions = read_shards(spark, table_path(data_root(), "web_sessions"))
    train = ops.training_features(ops.capped_rows(
        ops.in_suffix_range(sessions, *ops.TRAIN_RANGE), 100_000))
    model = m.train(train)
    m.save(model, scratch, "model")
    evaluation = ops.training_features(ops.in_suffix_range(sessions, *ops.EVAL_RANGE))
    scored = m.score(m.load(scratch, "model"), evaluation).toPandas()

    tp = train.toPandas()
    levels = {c: sorted(tp[c].astype(str).unique()) for c in m.CATEGORICAL}
    x, y = _design(tp, levels), tp["label"].to_numpy(dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p) + 1e-12
        step = np.linalg.lstsq(x.T @ (x * w[:, None]), x.T @ (y - p), rcond=None)[0]
        beta += step
        if np.abs(step).max() < 1e-10:
            break
    seen = np.ones(len(scored), dtype=bool)
    for c in m.CATEGORICAL:
        seen &= scored[c].astype(str).isin(levels[c]).to_numpy()
    exact = 1 / (1 + np.exp(-_design(scored[seen], levels) @ beta))
    ours = scored.loc[seen, "probability"].to_numpy()
    assert np.all((np.abs(ours - exact) <= 0.01) | (np.abs(ours - exact) <= 0.05 * exact))


def test_reported_coefficients_reproduce_the_scores(spark, scratch):
    import math
    sessions = read_shards(spark, table_path(data_root(), "web_sessions"))
    rows = ops.training_features(ops.in_suffix_range(sessions, *ops.TRAIN_RANGE))
    model = m.train(rows)
    weights = {(r["feature"], r["value"]): r["weight"]
               for r in m.coefficients(model, rows).collect()}
    intercept = weights.pop(("(intercept)", None))
    assert all(weights[(f, "(unseen)")] == 0.0 for f in m.CATEGORICAL)
    scored = m.score(model, ops.training_features(ops.in_suffix_range(sessions, *ops.EVAL_RANGE)))
    for r in scored.limit(200).collect():
        z = intercept + weights[("pageviews", None)] * r["pageviews"]
        for feature in m.CATEGORICAL:
            value = r[feature]
            key = "null" if value is None else str(value).lower() if feature == "is_mobile" \
                else value
            z += weights.get((feature, key), weights[(feature, "(unseen)")])
        assert abs(1 / (1 + math.exp(-z)) - r["probability"]) < 1e-9
