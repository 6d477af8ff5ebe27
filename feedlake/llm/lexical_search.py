"""Ranked lexical search turned around: the documents stream past the queries.

The items searched for are few, the documents are many.  So the items' terms are
indexed and the index is sent to the tasks; each document's term counts run through
it once and update a short list of best documents per item.  The tasks' lists are
merged at the end.  Scores are BM25 in whole numbers, so results agree everywhere.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z are
lower-cased.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.texts import id_and_text, saved

#: Bytes of items' texts that are indexed and sent out together.
BLOCK_BYTES = 4 << 20
#: Every ASCII byte that is no letter or digit becomes a space.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

_HITS = "item_id long, doc_id long, score long"


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(_FOLD).split()


class ItemIndex:
    """For each term, its number and the items that hold it."""

    def __init__(self, items: dict[int | None, set[bytes]]):
        self.ids = list(items)
        holders: dict[bytes, list[int]] = {}
        for place, own in enumerate(items.values()):
            for term in own:
                holders.setdefault(term, []).append(place)
        self.numbers = {term: number for number, term in enumerate(holders)}
        self.sizes = np.fromiter(map(len, holders.values()), np.int64, len(holders))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.holders = np.fromiter((place for own in holders.values() for place in own), np.int64, self.sizes.sum())

    def scores(self, numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum of the values of the given terms for every item that holds them."""
        sizes = self.sizes[numbers]
        first = np.repeat(self.starts[numbers] - (np.cumsum(sizes) - sizes), sizes)
        out = np.zeros(len(self.ids), np.int64)
        np.add.at(out, self.holders[first + np.arange(len(first))], np.repeat(values, sizes))
        return out


def _count_batches(batches: Iterator[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term; under number -1 all documents with terms, and their terms."""
    numbers = index.value.numbers
    holding, documents, total = np.zeros(len(numbers), np.int64), 0, 0
    for batch in batches:
        for text in batch.column("text"):
            own = terms(text.as_py())
            documents += bool(own)
            total += len(own)
            found = set(map(numbers.get, own)) - {None}
            holding[np.fromiter(found, np.int64, len(found))] += 1
    seen = np.flatnonzero(holding)
    yield pa.RecordBatch.from_arrays(
        [pa.array([-1, *seen], pa.int64()), pa.array([documents, *holding[seen]], pa.int64()),
         pa.array([total, *[0] * len(seen)], pa.int64())], ["term", "documents", "terms"])


def _rank_batches(batches: Iterator[pa.RecordBatch], index, weights, documents: int, total: int, k: int
                  ) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of these batches for each item."""
    items, worth = index.value, weights.value
    best: list[list[tuple[int, int]]] = [[] for _ in items.ids]
    least = np.ones(len(items.ids), np.int64)
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            own = terms(text.as_py())
            found = Counter(map(items.numbers.get, own))
            found.pop(None, None)
            if not found:
                continue
            length = 100 - 90 + 90 * len(own) * documents // total
            numbers = np.fromiter(found.keys(), np.int64, len(found))
            times = np.fromiter(found.values(), np.int64, len(found))
            scores = items.scores(numbers, worth[numbers] * (10 ** 9 * times // (1000 * times + 8 * length)))
            for place in np.flatnonzero(scores >= least):
                heap, hit = best[place], (int(scores[place]), -doc_id)
                if len(heap) < k:
                    heappush(heap, hit)
                else:
                    heappushpop(heap, hit)
                if len(heap) == k:
                    least[place] = heap[0][0]
    hits = [(item, -minus_id, score) for item, heap in zip(items.ids, best) for score, minus_id in heap]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*hits) if hits else [()] * 3)],
                                     ["item_id", "doc_id", "score"])


def _block_hits(spark: SparkSession, docs: DataFrame, items: dict[int | None, set[bytes]], k: int) -> DataFrame | None:
    index = spark.sparkContext.broadcast(ItemIndex(items))
    counts = {r["term"]: r for r in docs.mapInArrow(
        partial(_count_batches, index=index), "term long, documents long, terms long").groupBy("term").agg(
            F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()}
    documents, total = (counts[-1]["documents"], counts[-1]["terms"]) if counts else (0, 0)
    if not total:
        return None
    weights = np.zeros(len(index.value.numbers), np.int64)
    for term, row in counts.items():
        if term >= 0:
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["documents"] + 1)))
    return docs.mapInArrow(partial(_rank_batches, index=index, weights=spark.sparkContext.broadcast(weights),
                                   documents=documents, total=total, k=k), _HITS)


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id``, ``score``: the ``k`` best documents of each item.

    ``items`` has ``item_id`` and ``text``; rows with the same item_id are one item with the
    terms of all.  Ties go to the smaller doc_id.  Items and documents without text match
    nothing.  Documents without doc_id are left out; repeated rows are documents of their own.

    Items are handled in blocks of bounded size, each with two passes over the documents.
    """
    texts = id_and_text(docs.filter(docs["doc_id"].isNotNull()))
    wanted = id_and_text(items, "item_id").distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = spark.createDataFrame([], _HITS)
    for block in range(blocks):
        own: dict[int | None, set[bytes]] = {}
        for row in wanted.filter(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == block).collect():
            own.setdefault(row["doc_id"], set()).update(terms(bytes(row["text"])))
        hits = _block_hits(spark, texts, own, k)
        if hits is not None:
            found = found.unionByName(saved(hits, "search-hits"))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                 .select("item_id", "rank", "doc_id", "score"))
