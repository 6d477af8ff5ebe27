"""Exact search for the largest inner products in buckets of similar vector length.

A product is at most the product of the two lengths.  Vectors are grouped by
length, longest first, and a query enters a bucket only as far as its current
k-th best score can still be reached there.  Where that takes a high cosine, a
few coordinates rule most vectors out; the rest is verified in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import ensure_rdd_checkpoint_dir, run_folder

BUCKET_ROWS = 1 << 13
QUERY_ROWS = 1 << 12
#: Coordinates looked at before a full product, and the cosine from which that pays.
FOCUS, HIGH_COSINE = 16, 0.6
EXACT = float(1 << 53)

_HITS = "query_id long, vec_id long, score long"


def scaled_vectors(table: DataFrame, vector_col: str, scale: int = 1024) -> DataFrame:
    """``vec_id``, ``vector`` (floor of ``scale`` times each component), ``length``.

    Vectors that are null or hold a null, infinite or undefined component are left out.
    """
    raw = F.col(vector_col)
    finite = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.filter(raw.isNotNull() & finite & F.col("vec_id").isNotNull())
                 .select(F.col("vec_id").cast("long").alias("vec_id"),
                         F.transform(raw, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
                 .withColumn("length", F.sqrt(F.aggregate(
                     "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    lengths = np.diff(vectors.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where that is exact."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query)
    if largest < EXACT:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    return vectors @ query


def _reachable(vectors: np.ndarray, lengths: np.ndarray, query: np.ndarray, least: float) -> np.ndarray:
    """Places of the vectors, longest first, whose product with ``query`` may reach ``least``."""
    length = float(np.sqrt((query.astype(float) ** 2).sum()))
    slack = 1 + 1e-9 * length * lengths[0]  # rounding must not rule anything out
    near = int(np.searchsorted(-lengths * length, slack - least, side="right"))
    places = np.arange(near)
    if near and least > HIGH_COSINE * length * lengths[0]:
        focus = np.argsort(-np.abs(query))[:FOCUS]
        seen, own = vectors[:near, focus].astype(float), query[focus].astype(float)
        rest = np.sqrt(np.maximum(lengths[:near] ** 2 - (seen ** 2).sum(axis=1), 0)
                       * max(length ** 2 - (own ** 2).sum(), 0))
        places = places[seen @ own + rest >= least - slack - 1e-6 * length]
    return places


def _search_bucket(batches: Iterator[pa.RecordBatch], queries: list[tuple[int, list[int], float]],
                   k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best vectors of a bucket for each query, by score and then vec_id."""
    table = pa.Table.from_batches(list(batches)) if queries else None
    if not table:
        return
    rows = table.combine_chunks().sort_by([("length", "descending")]).to_batches()[0]
    ids, lengths = rows.column("vec_id").to_numpy(), rows.column("length").to_numpy()
    width = max([np.diff(rows.column("vector").offsets.to_numpy()).max(), *(len(q) for _, q, _ in queries)])
    vectors = _matrix(rows.column("vector"), width)
    hits = []
    for query_id, components, least in queries:
        query = np.zeros(width, np.int64)
        query[:len(components)] = components
        places = _reachable(vectors, lengths, query, least)
        places = places[ids[places] != query_id]
        scores = _products(vectors[places] if len(places) < len(vectors) else vectors, query)
        if len(scores) > k:
            good = scores >= np.partition(scores, -k)[-k]
            places, scores = places[good], scores[good]
        best = np.lexsort((ids[places], -scores))[:k]
        hits.append((np.full(len(best), query_id), ids[places[best]], scores[best]))
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*hits)],
                                     ["query_id", "vec_id", "score"])


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_products(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: each query's ``k`` largest products.

    ``vectors`` comes from `scaled_vectors`; those for which ``is_query`` holds are
    searched among all rows with another vec_id.  Ties go to the smaller vec_id.
    Missing components count as zero.  Of several queries with one vec_id the
    smallest vector is used; repeated candidates count singly.

    Queries are sent out in blocks of bounded size, one after the other.  Each block's
    result is stored before the next block is read, so the driver holds one at a time.
    """
    ensure_rdd_checkpoint_dir(spark)
    n = vectors.count()
    buckets = vectors.repartitionByRange(max(1, -(-n // BUCKET_ROWS)), F.col("length").desc(), "vec_id").checkpoint()
    longest = vectors.orderBy(F.col("length").desc(), "vec_id").limit(BUCKET_ROWS)
    queries = vectors.filter(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-2 * queries.count() // QUERY_ROWS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    path = run_folder(spark, "products")
    for number in range(blocks):
        own = [(r["vec_id"], r["vector"], -np.inf) for r in queries.filter(block == number).collect()]
        # Scores among the longest vectors are a first bound on what can be among the best.
        first = longest.mapInArrow(partial(_search_bucket, queries=own, k=k), _HITS)
        bounds = {r["query_id"]: r["least"] for r in first.groupBy("query_id").agg(
            F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).filter(F.col("n") == k).collect()}
        own = [(i, q, float(bounds.get(i, -np.inf))) for i, q, _ in own]
        hits = buckets.mapInArrow(partial(_search_bucket, queries=own, k=k), _HITS)
        _best(hits, k).select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path)
