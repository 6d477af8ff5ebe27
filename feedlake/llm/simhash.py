"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints at most D bits apart have a value between them that is within
half of D of both.  So every fingerprint emits all variants within half the
distance, and fingerprints that share a variant are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import ensure_rdd_checkpoint_dir
from feedlake.llm.components import connected_components
from feedlake.llm.texts import id_and_text

BITS = 64
SEED = 42


def simhash(text: bytes, shingle: int) -> int:
    """Majority of the XXH64 bits of a text's word shingles, as a signed long.

    A-Z are lower-cased.  Fewer words than a shingle make one shingle; a text
    without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        n = len(words) - shingle + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        octets = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle: int
                         ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [simhash(t.as_py(), shingle) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())],
                                         ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) of every document; a null text counts as empty."""
    return id_and_text(docs).mapInArrow(partial(_fingerprint_batches, shingle=shingle),
                                        "doc_id long, fingerprint long")


def _flips(positions: range, n: int) -> list[int]:
    return [sum(1 << b for b in bits) for bits in combinations(positions, n)]


def ball_masks(width: int, distance: int) -> tuple[list[int], list[int]]:
    """Bit flips that values with an even and with an odd number of ones emit.

    Values within ``distance`` of each other then share a variant.  For an odd
    distance one side has to go one flip further.  Values that far apart differ
    in parity, so only odd ones do; and most of the differing bits lie in one
    half of the value, so only flips within a half are needed.
    """
    near = [m for n in range(distance // 2 + 1) for m in _flips(range(width), n)]
    if distance % 2 == 0:
        return near, near
    halves = range(width // 2), range(width // 2, width)
    return near, near + [m for half in halves for m in _flips(half, distance // 2 + 1)]


def _variants(value: Column, masks: tuple[list[int], list[int]]) -> Column:
    """One row per bit flip that ``value`` emits, by its parity."""
    even, odd = (F.lit(np.array(m, np.uint64).view(np.int64).tolist()) for m in masks)
    return F.explode(F.when(F.bit_count(value) % 2 == 0, even).otherwise(odd))


def _with_near_half(nodes: DataFrame, distance: int) -> DataFrame:
    """The nodes that agree with another one in half of the bits, up to half the distance.

    All pairs within ``distance`` do.  This spares lone fingerprints the many
    variants of the full width.
    """
    half = BITS // 2
    keys = (nodes.withColumn("part", F.explode(F.lit([0, 1])))
                 .withColumn("value", F.expr(f"shiftrightunsigned(fingerprint, {half} * part)")
                                       .bitwiseAND(F.lit((1 << half) - 1)))
                 .withColumn("flip", _variants(F.col("value"), ball_masks(half, distance // 2)))
                 .select("node", "fingerprint",
                         F.col("value").bitwiseXOR(F.col("flip"))
                          .bitwiseXOR(F.shiftleft(F.col("part").cast("long"), half)).alias("key")))
    shared = (keys.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
                  .filter("lo < hi").select("key"))
    return keys.join(shared, "key").select("node", "fingerprint").distinct()


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``nodes`` within ``distance`` bits.

    ``nodes`` has a long ``node`` for every distinct ``fingerprint``.  Nodes that
    share a variant are linked to the nearest one, not to each other; every link
    is itself within ``distance``.  A variant is shared by no more fingerprints
    than it has neighbours, however many documents are alike.
    """
    by_variant = Window.partitionBy("variant").orderBy("flips", "node")
    balls = (_with_near_half(nodes, distance)
             .withColumn("flip", _variants(F.col("fingerprint"), ball_masks(BITS, distance)))
             .select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"),
                     F.bit_count("flip").alias("flips"), "node", "fingerprint"))
    return (balls.withColumn("centre", F.first(F.struct("node", "fingerprint")).over(by_variant))
                 .filter(F.col("node") != F.col("centre.node"))
                 .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre.fingerprint")))
                         <= distance)
                 .select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long), ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest doc_id reachable over links.  Texts
    without words share fingerprint zero and are linked like others.  A row
    without doc_id gets the component of its fingerprint, null if no other
    document has that fingerprint.  Repeated rows are returned as often as given.
    """
    ensure_rdd_checkpoint_dir(spark)
    marked = fingerprints(docs, shingle).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    # A repeated doc_id may stand for several fingerprints: they form one node group.
    roots = connected_components(spark, near_links(nodes.filter("node IS NOT NULL"), max_distance))
    classes = (nodes.join(roots, "node", "left")
                    .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, shingle: int = 3,
                       max_distance: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: the document with the smallest doc_id stays.

    Rows without doc_id stay.  Rows repeating the kept doc_id are all kept.
    """
    groups = near_duplicates(spark, docs, shingle, max_distance)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
