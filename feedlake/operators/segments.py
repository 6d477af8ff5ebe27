"""Groups of visitors that browse and buy alike, found by k-means.

Segments are a small table (segment, center, mean, deviation), so that visitors who come
later can be assigned without the model or the earlier visitors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MEASURES = ["sessions", "pageviews", "purchases", "revenue"]
SEGMENTS_DDL = "segment int, center array<double>, mean array<double>, deviation array<double>"


def visitor_totals(sessions: DataFrame) -> DataFrame:
    """Sessions, page views, purchases and revenue per visitor; rows equal in every column
    are one session."""
    return (sessions.distinct().groupBy("fullVisitorId")
                    .agg(F.count(F.lit(1)).alias("sessions"),
                         F.coalesce(F.sum("totals.pageviews"), F.lit(0)).alias("pageviews"),
                         F.count("totals.transactions").alias("purchases"),
                         (F.coalesce(F.sum("totals.transactionRevenue"), F.lit(0)) / 1_000_000).alias("revenue")))


def _logs() -> list[Column]:
    return [F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")) for c in MEASURES]


def _scaled(mean: list[float], deviation: list[float]) -> Column:
    """The visitor's point: each measure's logarithm in standard deviations from the mean."""
    return F.array(*(((x - m) / d) if d > 0 else F.lit(0.0) for x, m, d in zip(_logs(), mean, deviation)))


def nearest(point: str, centers: list[list[float]]) -> Column:
    """Number (from 1) of the center closest to ``point``, the lower one of equals."""
    def distance(center: list[float]) -> Column:
        return sum(((F.col(point)[i] - x) * (F.col(point)[i] - x) for i, x in enumerate(center)), F.lit(0.0))
    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(n).alias("segment"))
                                 for n, c in enumerate(centers, start=1))))["segment"]


def find_segments(visitors: DataFrame, k: int = 5, starts: int = 10) -> DataFrame:
    """``k`` segments, largest first: the best of ``starts`` runs of k-means.

    Visitors with the same totals are one weighted point, so the runs read a table that
    hardly grows with the number of visitors.  With ``k`` or fewer different points each is its own segment.
    """
    spark = visitors.sparkSession
    logs = visitors.select(*(x.alias(c) for x, c in zip(_logs(), MEASURES)))
    stats = logs.agg(*(f(c) for f in (F.avg, F.stddev_pop) for c in MEASURES)).first()
    if stats[0] is None:
        return spark.createDataFrame([], SEGMENTS_DDL)
    mean, deviation = list(stats[:len(MEASURES)]), list(stats[len(MEASURES):])
    points = (visitors.groupBy(_scaled(mean, deviation).alias("point")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
                      .withColumn("features", array_to_vector("point")).persist())
    try:
        few = points.select("point").limit(k + 1).collect()
        if len(few) <= k:
            centers = [r["point"] for r in few]
        else:
            runs = (KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, weightCol="weight").fit(points) for seed in range(starts))
            best = min(runs, key=lambda model: model.summary.trainingCost)
            centers = [[float(x) for x in center] for center in best.clusterCenters()]
        sizes = {r["n"]: r["size"] for r in points.groupBy(nearest("point", centers).alias("n"))
                 .agg(F.sum("weight").alias("size")).collect()}
    finally:
        points.unpersist()
    order = sorted(range(len(centers)), key=lambda i: -sizes.get(i + 1, 0))
    return spark.createDataFrame([(n, centers[i], mean, deviation) for n, i in enumerate(order, start=1)], SEGMENTS_DDL)


def with_segment(visitors: DataFrame, segments: list[Row]) -> DataFrame:
    """``visitors`` with the segment whose center is nearest; null if there are no segments."""
    if not segments:
        return visitors.withColumn("segment", F.lit(None).cast("int"))
    rows = sorted(segments, key=lambda r: r["segment"])
    return (visitors.withColumn("point", _scaled(rows[0]["mean"], rows[0]["deviation"]))
                    .withColumn("segment", nearest("point", [r["center"] for r in rows])).drop("point"))
