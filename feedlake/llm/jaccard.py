"""Documents that share most of their word shingles, by prefixes under several orders.

Two sets with a high Jaccard similarity differ in few shingles.  Whatever the order in
which all sets are sorted, they therefore share a shingle among their first few.  Pairs
are looked for under one order, rarest shingles first; a pair must also meet under the
others before its sets are compared.

A shingle that no other document has takes up one of the few differences, so documents
with too many of them are set aside early.  In a group that shares a shingle, all
are compared with the most typical one first; only documents outside its component
are then compared with the rest.  So large groups of near copies don't lead to all
their pairs, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import ensure_rdd_checkpoint_dir
from feedlake.llm.components import connected_components
from feedlake.llm.texts import id_and_text, saved, shuffles_freed

BASE = 0x9E3779B97F4A7C15
#: One shingle in so many decides which documents can have a near copy at all.
SAMPLED = 4
#: Sorting the shingles' numbers after an exclusive or with these gives further orders.
ORDERS = (0, 0x5555555555555555)

_SETS = "doc_id long, n long, digest binary, sample array<long>"


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted numbers of the distinct shingles; a text with fewer words is one shingle."""
    own = text.lower().split()
    if not own:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own))
    size = min(words, len(own))
    out = np.full(len(own) - size + 1, size, np.uint64)
    for at in range(size):
        out = out * np.uint64(BASE) + hashes[at:len(own) - size + at + 1]
    out ^= out >> np.uint64(32)
    return np.unique(out * np.uint64(0xD6E8FEB86659FD93))


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(
        np.concatenate([np.empty(0, np.uint64), *values]).view(np.int64), pa.int64()))


def _set_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set, and the shingles with the smallest numbers."""
    for batch in batches:
        sets = [shingle_set(t.as_py(), words) for t in batch.column("text")]
        least = np.uint64((1 << 64) // SAMPLED)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
             pa.array([xxhash.xxh128_digest(s.tobytes()) for s in sets], pa.binary()),
             _lists([s[:np.searchsorted(s, least)] for s in sets])], ["doc_id", "n", "digest", "sample"])


def _shingle_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each text whose digest is the wanted one."""
    for batch in batches:
        for doc_id, text, digest in zip(batch.column("doc_id"), batch.column("text"), batch.column("digest")):
            own = shingle_set(text.as_py(), words)
            if xxhash.xxh128_digest(own.tobytes()) == digest.as_py():
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64), pa.int64()),
                                                  pa.array(np.full(len(own), doc_id.as_py()), pa.int64()),
                                                  pa.array(np.full(len(own), len(own)), pa.int64())],
                                                 ["shingle", "node", "n"])


def _most_missing(n: str, percent: int) -> Column:
    """How many of a set's ``n`` shingles a similar set can lack."""
    return F.col(n) - F.ceil(F.col(n) * percent / F.lit(100))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar; they must meet under all orders first."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.struct("n", "firsts", "shingles").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    for order in range(len(ORDERS)):
        both = both.filter(F.arrays_overlap(F.col("a_set.firsts")[order], F.col("b_set.firsts")[order]))
    shared = F.size(F.array_intersect("a_set.shingles", "b_set.shingles"))
    return both.filter((100 + percent) * shared >= percent * (F.col("a_set.n") + F.col("b_set.n"))).select("a", "b")


def _shared_sets(docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """``node``, ``n``, ``shingles`` that others have as well, rarest first; ``prefix``: how many
    of them to look at; ``firsts``: as many under the other orders.  Documents that can't be
    similar to any other are left out."""
    def first(order: int) -> Column:
        ordered = F.array_sort(F.transform("found.shingle", lambda s: s.bitwiseXOR(F.lit(order))))
        return F.slice(ordered, 1, F.col("prefix"))

    alone = (nodes.select("node", F.explode("sample").alias("shingle"))
                  .groupBy("shingle").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("holders"))
                  .filter("holders = 1").groupBy("node").agg(F.count(F.lit(1)).alias("alone")))
    likely = (nodes.select("node", "n", "digest").join(alone, "node", "left")
                   .filter(F.coalesce("alone", F.lit(0)) <= _most_missing("n", percent))
                   .select(F.col("node").alias("doc_id"), "digest").checkpoint())
    shingles = saved(id_and_text(docs).join(likely, "doc_id").mapInArrow(
        partial(_shingle_batches, words=words), "shingle long, node long, n long"), "shingles")
    common = (shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
                      .checkpoint())  # else the join keeps the grouping's partitions and can't split a common shingle
    return (shingles.join(common, "shingle").groupBy("node", "n")
                    .agg(F.sort_array(F.collect_set(F.struct("holders", "shingle"))).alias("found"))
                    .withColumn("prefix", (_most_missing("n", percent) + 1 - F.col("n") + F.size("found")).cast("int"))
                    .filter("prefix > 0")
                    .select("node", "n", "prefix", F.col("found.shingle").alias("shingles"),
                            F.array(*map(first, ORDERS)).alias("firsts")))


def similar_links(spark: SparkSession, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar ``sets`` (see `_shared_sets`)."""
    keys = (sets.select(F.posexplode(F.slice("shingles", 1, F.col("prefix"))).alias("place", "shingle"), "node", "n",
                        F.size("shingles").alias("known"))
                # What two sets can share at most if this is the first shingle that both have.
                .withColumn("ahead", F.col("known") - F.col("place")))
    typical = F.min(F.struct((1 - F.col("known") / F.col("n")).alias("unlike"), "node"))["node"]
    groups = (keys.groupBy("shingle").agg(typical.alias("centre"), F.min("n").alias("least"),
                                          F.count(F.lit(1)).alias("nodes"))
                  .filter("nodes > 1").drop("nodes").checkpoint())
    grouped = keys.join(groups, "shingle")
    near = _compared(grouped.filter("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct(),
                     sets, percent).checkpoint()
    parts = connected_components(spark, near)
    placed = (grouped.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
                     .join(parts.select(F.col("node").alias("centre"), F.col("component").alias("centre_part")), "centre", "left")
                     .withColumn("centre_part", F.coalesce("centre_part", "centre"))
                     .select("shingle", "node", "n", "ahead", "least", "part", "centre_part").checkpoint())

    def enough(shared: Column, sizes: Column) -> Column:
        return (100 + percent) * shared >= percent * sizes
    outside = placed.filter((F.col("part") != F.col("centre_part")) & enough(F.col("ahead"), F.col("n") + F.col("least")))
    a, b = outside.alias("a"), placed.alias("b")
    rest = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.part") != F.col("b.part"))
                  & ((F.col("b.part") == F.col("b.centre_part")) | (F.col("a.node") < F.col("b.node")))
                  & enough(F.least("a.ahead", "b.ahead"), F.col("a.n") + F.col("b.n")))
    return near.unionByName(_compared(rest.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct(),
                                      sets, percent))


def similar_documents(spark: SparkSession, docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` for every row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` per cent or more; ``component_id`` is the smallest doc_id
    reachable over links.  A-Z are lower-cased.  Texts without words are linked with
    nothing.  A row without doc_id gets the component of documents with the same set, null
    if there is none.  Repeated rows are returned as often as given.
    """
    ensure_rdd_checkpoint_dir(spark)
    with shuffles_freed(spark):
        marked = saved(id_and_text(docs).mapInArrow(partial(_set_batches, words=words), _SETS), "shingle-sets")
        nodes = (marked.filter("n > 0 AND doc_id IS NOT NULL").groupBy("digest", "n")
                       .agg(F.min(F.struct("doc_id", "sample")).alias("least"))
                       .select(F.col("least.doc_id").alias("node"), "n", "digest", F.col("least.sample").alias("sample")))
        nodes = saved(nodes, "distinct-sets")
        sets = saved(_shared_sets(docs, nodes, words, percent), "shared-shingles")
        parts = connected_components(spark, similar_links(spark, sets, percent))
        classes = (nodes.join(parts, "node", "left")
                        .select("digest", F.coalesce("component", "node").alias("component")).checkpoint())
    return (marked.join(classes, "digest", "left")
                  .select("doc_id", F.col("n").alias("n_shingles"),
                          F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))
