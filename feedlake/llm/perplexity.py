"""A quality classifier: how surprising a text is to a model of trusted text.

The model is an interpolated character n-gram model with modified Kneser-Ney
smoothing.  Its counts are tables: one join with the totals of each context
gives the discounted shares and the back-off weights.  To score documents, their
texts are stored in blocks.  The distinct n-grams of all blocks are joined with
the model, order by order; each block gets back the values of its own n-grams,
and they add up to its documents' cross-entropy.  The values of a fixed number of
very common n-grams, which all blocks have, are sent to all tasks instead.  No task holds more than one
block's n-grams and a piece of text, however large the model or a text is.  The
blocks are scored part by part, so that only one part's texts are in a shuffle at a time.

A document is rejected if its entropy lies outside what trusted documents of
its language show that the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import ensure_rdd_checkpoint_dir
from feedlake.llm.texts import id_and_text, saved, shuffles_freed

ORDER = 5
#: Characters of text that a task looks at together, and such pieces in a block.
PIECE_CHARS, BLOCK_PIECES = 1 << 20, 64
#: Parts of the blocks that are scored one after the other.
PARTS = 4
#: Common n-grams whose values are sent to all tasks, sixteen bytes each.
COMMON = 1 << 18
#: Characters by which a short text's entropy is drawn to the usual one of its language.
PRIOR_CHARS = 200
PAD = "\0"
#: Odd, so that different n-grams of code points get different sums in all but freak cases.
BASE = 0x9E3779B97F4A7C15

_SCORES = "doc_id long, lang string, text_hash long, bits double, chars long"


def _pieces(texts: Iterable[bytes]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about ``PIECE_CHARS`` characters: numbers of the texts, and their
    parts, each with the ``ORDER`` - 1 characters before it (padding at the start)."""
    owners, parts, held = [], [], 0
    for number, text in enumerate(texts):
        padded = PAD * (ORDER - 1) + text.decode("utf-8", "replace")
        for at in range(0, max(1, len(padded) - ORDER + 1), PIECE_CHARS):
            part = padded[at:at + PIECE_CHARS + ORDER - 1]
            if held and held + len(part) > PIECE_CHARS:
                yield owners, parts
                owners, parts, held = [], [], 0
            owners.append(number)
            parts.append(part)
            held += len(part)
    if owners:
        yield owners, parts


def _code_points(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All parts in a row; places of the characters that they add; whose they are."""
    points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) - (ORDER - 1)
    owner = np.repeat(np.arange(len(parts)), lengths)
    return points, np.arange(len(owner)) + (owner + 1) * (ORDER - 1), owner


def _codes(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for the ``ORDER`` characters that end at each place."""
    out = np.zeros(max(len(points) - ORDER + 1, 0), np.uint64)
    for back in range(ORDER):
        out += points[ORDER - 1 - back:len(points) - back] * np.uint64(pow(BASE, back, 1 << 64))
    return out[ends - (ORDER - 1)]


def _distinct(points: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place the number of its n-gram; for each n-gram its code and a place where it ends."""
    return _numbered(_codes(points, ends), ends)


def _numbered(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    number, grams = pd.factorize(codes)
    place = np.empty(len(grams), np.int64)
    place[number] = ends
    return number, grams, place


def _texts_at(points: np.ndarray, place: np.ndarray) -> pa.Array:
    """The n-grams that end at these places."""
    grams = np.stack([points[place - back] for back in range(ORDER - 1, -1, -1)], axis=1)
    text = grams.astype("<u4").tobytes().decode("utf-32-le")
    return pa.array((text[i:i + ORDER] for i in range(0, len(text), ORDER)), pa.string())


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, parts in _pieces(t.as_py() for t in batch.column("text")):
            points, ends, _ = _code_points(parts)
            number, _, place = _distinct(points, ends)
            yield pa.RecordBatch.from_arrays(
                [_texts_at(points, place), pa.array(np.bincount(number, minlength=len(place)), pa.int64())],
                ["gram", "n"])


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``gram`` (``ORDER`` characters), ``n``: how often each occurs in ``docs``."""
    return (id_and_text(docs).mapInArrow(_count_batches, "gram string, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """What n-grams seen once, twice and more often give up, from the counts of counts."""
    seen = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    if not all(seen):
        return 0.5, 1.0, 1.5
    share = seen[0] / (seen[0] + 2 * seen[1])
    return tuple(min(max(k - (k + 1) * share * seen[k] / seen[k - 1], 0.05), k) for k in (1, 2, 3))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """The model as ``length``, ``gram``, ``value`` from a table of n-grams.

    A gram as long as ``length`` has its discounted share after its context; one
    that is shorter by a character is a context with its back-off weight.  Below the
    highest order, an n-gram counts for the distinct characters before it.
    """
    out = None
    for length in range(ORDER, 0, -1):
        once, twice, more = _discounts(counts)
        discount = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        split = counts.withColumn("context", F.expr(f"left(gram, {length - 1})"))
        contexts = split.groupBy("context").agg(F.sum("n").alias("total"), F.sum(discount).alias("freed"))
        shares = split.join(contexts, "context").select("gram", ((F.col("n") - discount) / F.col("total")).alias("value"))
        weights = contexts.select(F.col("context").alias("gram"), (F.col("freed") / F.col("total")).alias("value"))
        # Each length is stored by itself, so that the shuffles of one are gone before the next.
        part = shares.unionByName(weights).checkpoint().select(F.lit(length).alias("length"), "gram", "value")
        out = out.unionByName(part) if out else part
        if length > 1:
            counts = (counts.groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count(F.lit(1)).alias("n"))
                            .checkpoint())
    return out


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of text with their documents as compressed Arrow batches, by block."""
    number = 0
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        for owners, parts in _pieces(t.as_py() for t in batch.column("text")):
            own = batch.select(["doc_id", "lang", "text_hash"]).take(pa.array(owners, pa.int64()))
            own = pa.RecordBatch.from_arrays([*own.columns, pa.array(parts, pa.string())],
                                             ["doc_id", "lang", "text_hash", "text"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, own.schema, options=options) as writer:
                writer.write_batch(own)
            block = (batch.column("partition")[0].as_py() << 32) + number // BLOCK_PIECES
            number += 1
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()),
                                              pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                             ["block", "packed"])


def _unpacked(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()


def _gram_codes(grams: pa.ChunkedArray) -> np.ndarray:
    points, ends, _ = _code_points(grams.to_pylist())
    return _codes(points, np.arange(ORDER - 1, len(points), ORDER))


def _gram_batches(batches: Iterator[pa.RecordBatch], common) -> Iterator[pa.RecordBatch]:
    """The n-grams of each block but the common ones, each once in a row of its pieces."""
    current, seen, everywhere = None, np.empty(0, np.uint64), pd.Index(common.value).unique()
    for batch in batches:
        for block, packed in zip(batch.column("block").to_pylist(), batch.column("packed")):
            if block != current:
                current, seen = block, np.empty(0, np.uint64)
            points, ends, _ = _code_points(_unpacked(packed).column("text").to_pylist())
            codes = _codes(points, ends)
            rare = everywhere.get_indexer(codes) < 0
            _, codes, place = _numbered(codes[rare], ends[rare])
            new = ~np.isin(codes, seen)
            seen = np.concatenate([seen, codes[new]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(new.sum(), block), pa.int64()), _texts_at(points, place[new]),
                 pa.array(codes[new].view(np.int64), pa.int64())], ["block", "gram", "code"])


def gram_probabilities(grams: DataFrame, model: DataFrame) -> DataFrame:
    """``gram``, ``probability`` of its last character after the others, for each distinct ``gram``.

    Order by order, from single characters up: the n-gram's own share, and its
    context's back-off weight times the probability without the first character.
    """
    grams = grams.select("gram").distinct().checkpoint()
    known = model.filter("length = 1 AND gram <> ''").count()
    found = None
    for length in range(1, ORDER + 1):
        table = grams.select(F.expr(f"right(gram, {length})").alias("gram")).distinct() if length < ORDER else grams
        own = model.filter((F.col("length") == length) & (F.char_length("gram") == length))
        contexts = model.filter((F.col("length") == length) & (F.char_length("gram") == length - 1))
        found_here = (table.withColumn("context", F.expr(f"left(gram, {length - 1})"))
                      .join(own.select("gram", F.col("value").alias("share")), "gram", "left")
                      .join(contexts.select(F.col("gram").alias("context"), F.col("value").alias("weight")),
                            "context", "left"))
        if found is None:
            rest = F.lit(1 / (known + 1))
        else:
            found_here = found_here.withColumn("rest", F.expr("substring(gram, 2)")).join(
                found.select(F.col("gram").alias("rest"), F.col("probability").alias("lower")), "rest")
            rest = F.col("lower")
        found = found_here.select("gram", (F.coalesce("share", F.lit(0.0))
                                           + F.coalesce("weight", F.lit(1.0)) * rest).alias("probability")).checkpoint()
    return found


def _score_batches(batches: Iterator[pa.RecordBatch], common) -> Iterator[pa.RecordBatch]:
    """Adds up each text's bits; a block's n-grams come before its texts."""
    current, codes, bits, table = None, [], [], None
    for batch in batches:
        blocks, is_text = batch.column("block").to_numpy(), ~np.asarray(batch.column("packed").is_null())
        starts = np.flatnonzero(np.r_[True, (blocks[1:] != blocks[:-1]) | (is_text[1:] != is_text[:-1])])
        for start, end in zip(starts, np.r_[starts[1:], len(blocks)]):
            if blocks[start] != current:
                current, codes, bits, table = blocks[start], [common.value[0]], [common.value[1]], None
            run = batch.slice(start, end - start)
            if not is_text[start]:
                codes.append(run.column("code").to_numpy().view(np.uint64))
                bits.append(run.column("bits").to_numpy())
                continue
            if table is None:
                all_codes = pd.Index(np.concatenate(codes))
                first = ~all_codes.duplicated()
                table, codes, bits = (all_codes[first], np.concatenate(bits)[first]), [], []
            for packed in run.column("packed"):
                own = _unpacked(packed)
                points, ends, owner = _code_points(own.column("text").to_pylist())
                worth = table[1][table[0].get_indexer(_codes(points, ends))] if len(ends) else np.zeros(0)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:3], pa.array(np.bincount(owner, worth, own.num_rows), pa.float64()),
                     pa.array(np.bincount(owner, minlength=own.num_rows), pa.int64())],
                    ["doc_id", "lang", "text_hash", "bits", "chars"])


def entropy(spark: SparkSession, docs: DataFrame, model: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``text_hash``, ``bits``, ``chars`` of every distinct document.

    ``model`` comes from `kneser_ney` of ``counts``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                        F.xxhash64("text").alias("text_hash"), F.spark_partition_id().alias("partition"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    part = F.expr(f"pmod((block >> 32) + block, {PARTS})").alias("part")
    blocks = saved(texts.mapInArrow(_pack_batches, "block long, packed binary").select("*", part)
                        .sortWithinPartitions("part", "block"), "text-blocks", "part")
    common = counts.orderBy(F.desc("n"), "gram").limit(COMMON).select("gram").checkpoint()
    codes = spark.sparkContext.broadcast(_gram_codes(common.toArrow().column("gram")))
    grams = saved(blocks.select("block", "packed").mapInArrow(partial(_gram_batches, common=codes), 
                                                               "block long, gram string, code long"), "block-ngrams")
    worth = (gram_probabilities(grams.select("gram").unionByName(common), model)
             .select("gram", (-F.log2("probability")).cast("float").alias("bits")))
    known = worth.join(common, "gram").toArrow()
    values = spark.sparkContext.broadcast((_gram_codes(known.column("gram")), known.column("bits").to_numpy()))
    valued = saved(grams.join(worth, "gram").select("block", "code", "bits", part), "ngram-bits", "part")
    both = valued.unionByName(blocks, allowMissingColumns=True)
    scored = None
    for number in range(PARTS):
        one = (both.filter(F.col("part") == number).drop("part").repartition("block")
                   .sortWithinPartitions("block", F.col("packed").isNotNull())
                   .mapInArrow(partial(_score_batches, common=values), _SCORES).checkpoint())
        scored = scored.unionByName(one) if scored else one
    return scored.groupBy("doc_id", "lang", "text_hash").agg(F.sum("bits").alias("bits"), F.sum("chars").alias("chars"))


def judge_by_entropy(spark: SparkSession, docs: DataFrame, trusted: DataFrame,
                     quantile: float = 0.995) -> DataFrame:
    """``doc_id``, ``lang``, ``text_hash``, ``perplexity`` and ``kept`` of every distinct document.

    ``trusted`` has the doc_ids of good text.  One half of it trains the model, the
    other shows how surprising good text is: documents beyond that ``quantile`` of
    their language are rejected.  A language without such text is kept.  Perplexity
    is per character; short texts are drawn towards their language's median.  Null
    and empty texts are as good as the median; rows without language form a group.
    """
    ensure_rdd_checkpoint_dir(spark)
    with shuffles_freed(spark):
        return _judged(spark, docs.select("doc_id", "lang", "text"), trusted, quantile)


def _judged(spark: SparkSession, docs: DataFrame, trusted: DataFrame, quantile: float) -> DataFrame:
    trusted = trusted.select(F.col("doc_id").cast("long").alias("good_id")).distinct()
    trains = F.pmod(F.xxhash64("good_id"), F.lit(2)) == 0
    # The hash table holds ids alone, so texts are dealt out by id but never sorted.
    texts = docs.join(trusted.filter(trains).hint("shuffle_hash"), docs["doc_id"] == F.col("good_id"), "left_semi")
    counts = count_ngrams(texts).checkpoint()
    scored = entropy(spark, docs, kneser_ney(counts), counts).checkpoint()
    shown = scored.join(trusted.filter(~trains), F.col("doc_id") == F.col("good_id"), "left_semi")
    usual = (shown.filter("chars > 0").groupBy(F.col("lang").alias("group"))
                  .agg(F.percentile_approx(F.col("bits") / F.col("chars"), 0.5, 10_000).alias("median")))

    def drawn(table: DataFrame) -> DataFrame:
        """With the entropy per character after adding ``PRIOR_CHARS`` usual ones."""
        return (table.join(usual, F.col("lang").eqNullSafe(F.col("group")), "left").drop("group")
                     .withColumn("entropy", (F.col("bits") + PRIOR_CHARS * F.coalesce("median", F.lit(0.0)))
                                 / (F.col("chars") + PRIOR_CHARS)))

    limits = drawn(shown).groupBy(F.col("lang").alias("group")).agg(
        F.percentile_approx("entropy", quantile, 10_000).alias("limit"))
    return (drawn(scored).join(limits, F.col("lang").eqNullSafe(F.col("group")), "left")
            .select("doc_id", "lang", "text_hash", F.pow(F.lit(2.0), "entropy").alias("perplexity"),
                    F.coalesce(F.col("entropy") <= F.col("limit"), F.lit(True)).alias("kept")))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")


def keep_good_documents(spark: SparkSession, docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without those that `judge_by_entropy` rejects."""
    rejected = judge_by_entropy(spark, docs, trusted).filter("NOT kept").select("doc_id", "text_hash")
    whole = docs.select(F.struct("*").alias("document"))
    return (whole.join(rejected, F.col("document.doc_id").eqNullSafe(F.col("doc_id"))
                       & (F.xxhash64("document.text") == F.col("text_hash")), "left_anti")
                 .select("document.*"))
