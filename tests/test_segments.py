"""Visitor segments: totals, closeness to the best k-means of many random starts, and few points."""

from __future__ import annotations

import numpy as np
import pytest

from feedlake.config import named_folder
from feedlake.operators import segments
from feedlake.plans import sessions
from tests.conftest import data_root

MEASURES = ["sessions", "pageviews", "purchases", "revenue"]


def points_of(rows):
    x = np.log1p(np.maximum(np.array([[float(r[c]) for c in MEASURES] for r in rows]), 0))
    spread = x.std(axis=0)
    return (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1)


def means_and_cost(points, labels):
    means = {s: points[labels == s].mean(axis=0) for s in set(labels)}
    return means, sum(((points[labels == s] - m) ** 2).sum() for s, m in means.items())


def least_cost(points, k=5, starts=20):
    draw, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centers = points[draw.choice(len(points), k, replace=False)]
        for _ in range(100):
            labels = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            centers = np.array([points[labels == i].mean(axis=0) if (labels == i).any() else centers[i] for i in range(k)])
        best = min(best, means_and_cost(points, labels)[1])
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segments_are_close_to_the_best(spark, scale):
    root = data_root(scale)
    rows = sessions.visitor_segments(spark, root).collect()
    visits = spark.read.parquet(f"{root}/web_sessions.parquet").distinct().collect()
    assert len(rows) == len({v["fullVisitorId"] for v in visits})
    assert sum(r["sessions"] for r in rows) == len(visits)
    assert sum(r["purchases"] for r in rows) == sum(v["totals"] is not None and v["totals"]["transactions"] is not None
                                                    for v in visits)
    points, labels = points_of(rows), np.array([r["segment"] for r in rows])
    means, cost = means_and_cost(points, labels)
    order = sorted(means)
    assert order == [1, 2, 3, 4, 5] and np.all(np.diff([(labels == s).sum() for s in order]) <= 0)
    nearest = ((points[:, None] - np.array([means[s] for s in order])) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest == labels).mean() >= 0.99
    assert cost <= 1.1 * least_cost(points)
    place = named_folder(spark, "segments", root, "visitor-segments")
    later = spark.createDataFrame([tuple(r)[:5] for r in rows[:20]], "fullVisitorId string, sessions long, pageviews long, "
                                                                     "purchases long, revenue double")
    assert [r["segment"] for r in sessions.assign_segments(spark, later, place).collect()] == list(labels[:20])


def test_few_different_visitors_and_none(spark):
    rows = [("a", 1, 2, 0, 0.0), ("b", 1, 2, 0, 0.0), ("c", 1, -5, 0, 0.0), ("d", 1, 0, 0, 0.0), ("e", 1, 7, 1, 3.5)]
    visitors = spark.createDataFrame(rows, "fullVisitorId string, sessions long, pageviews long, purchases long, revenue double")
    found = {r[0]: r["segment"] for r in segments.with_segment(visitors, segments.find_segments(visitors).collect()).collect()}
    assert found["a"] == found["b"] and found["c"] == found["d"] and len(set(found.values())) == 3
    none = visitors.limit(0)
    assert segments.with_segment(none, segments.find_segments(none).collect()).collect() == []
