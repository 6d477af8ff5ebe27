"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, scaled by its quality weight, and each
source takes its documents in the order of the keys until its token budget is
spent (Efraimidis and Spirakis).  A source with a budget beyond its size first
takes all documents, once per full epoch, and samples only what remains.

Everything is a DataFrame expression.  No source is sorted as a whole: sums over
slices of the key range show where its budget ends, and only that slice is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.config import ensure_rdd_checkpoint_dir
from feedlake.llm.texts import WORD, word_count

#: Slices of the key range while keys grow by a factor of e.
SLICES = 1 << 10
#: Marks that prose rarely has.
SYMBOLS = "#*$%&|<>{}[]=_~^\\"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                   max_epochs: int = 3) -> DataFrame:
    """``source``, ``source_size``, ``target`` from ``source``, ``source_size``.

    Sources by code point, null last, weigh ``weights`` in turn and share the sum
    of all sizes.  A target stops at ``max_epochs`` times the source's size, and
    the others share the rest by weight.  Sources are poured in the order in which
    they reach that limit, so one pass settles all.
    """
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy("all").rowsBetween(Window.unboundedPreceding,
                                                       Window.unboundedFollowing)
    by_name = Window.partitionBy("all").orderBy(F.col("source").asc_nulls_last())
    by_level = Window.partitionBy("all").orderBy("level", "place")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = F.col("source_size") * float(max_epochs)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    return (sizes.withColumn("all", F.lit(0)).withColumn("place", F.row_number().over(by_name))
                 .withColumn("weight", weight).withColumn("level", limit / F.col("weight"))
                 .withColumn("share", left / F.sum("weight").over(after))
                 .withColumn("open", F.when(F.col("level") > F.col("share"), F.col("share")))
                 .withColumn("share", F.max("open").over(everything))
                 .select("source", "source_size",
                         F.least(limit, F.coalesce(F.col("weight") * F.col("share"), limit))
                          .alias("target")))


def quality_weight(text: Column) -> Column:
    """1 for prose, down to 0.05 for a text with a fifth of its characters in ``SYMBOLS``."""
    symbols = 1 - F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.05), 1 - 5 * F.coalesce(symbols, F.lit(0.0)))


def sampling_key(doc_id: Column, quality: Column, seed: int = 0) -> Column:
    """An exponential draw of rate ``quality``, greater than zero.

    The draw is a hash of doc_id, so that reruns agree.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12).cast("double")
    return -F.log((bits + 0.5) / float(1 << 52)) / quality


def _slice(key: str) -> Column:
    """On a logarithmic scale no slice holds more than a small share of the draws, whatever their rate."""
    return F.floor(F.log(key) * SLICES)


def _budgets(keyed: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Per source: its target, its full epochs, and the key at which its budget ends.

    Documents before ``cut_key`` are taken once more; those at it share ``cut_words``.
    """
    up_to = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = (keyed.groupBy("source", _slice("key").alias("slice"))
                   .agg(F.sum("size").alias("words")).checkpoint())
    budgets = (source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")),
                              weights, max_epochs)
               .withColumn("budget", F.round("target").cast("long"))
               .withColumn("epochs", F.expr("coalesce(try_divide(budget, source_size), 0)").cast("long"))
               .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size"))
               .withColumnRenamed("source", "name"))

    def ending(sums: DataFrame, order: str) -> DataFrame:
        """The row of each source in which the running sum passes the rest of its budget."""
        running = sums.withColumn("before", F.sum("words").over(up_to.orderBy(order)) - F.col("words"))
        return (running.join(budgets, F.col("source").eqNullSafe(F.col("name")))
                       .withColumn("before", F.col("before") + F.coalesce("skipped", F.lit(0)))
                       .filter("before <= rest AND rest < before + words"))

    cut = (ending(slices.withColumn("skipped", F.lit(0)), "slice")
           .select(F.col("source").alias("cut_source"), F.col("slice").alias("cut_slice"),
                   F.col("before").alias("skipped")))
    keys = (keyed.join(cut, F.col("source").eqNullSafe(F.col("cut_source"))
                       & (_slice("key") == F.col("cut_slice")))
                 .groupBy("source", "key").agg(F.sum("size").alias("words"),
                                               F.first("skipped").alias("skipped")))
    ends = ending(keys, "key").select(F.col("source").alias("end_source"), F.col("key").alias("cut_key"),
                                      (F.col("rest") - F.col("before")).alias("cut_words"),
                                      F.col("words").alias("cut_size"))
    return (budgets.join(ends, F.col("name").eqNullSafe(F.col("end_source")), "left")
                   .drop("end_source", "budget", "rest"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3,
                seed: int = 0) -> DataFrame:
    """Every row of ``docs`` as struct ``document``, with what the mix takes of it.

    ``size`` is its number of words, ``source_size`` and ``target`` are those of its
    source, and ``taken`` is the number of words taken: the size times the full
    epochs, once more if sampled, and a part of the one document at which the
    target is reached.  A document without words adds nothing.  Rows repeating a
    doc_id, or without one, draw the same key and are sampled alike.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"),
                        docs["source"].alias("source"), word_count(docs["text"]).alias("size"),
                        sampling_key(docs["doc_id"], quality_weight(docs["text"]), seed).alias("key"))
    budgets = _budgets(sized.select("source", "size", "key").checkpoint(), weights, max_epochs)
    sampled = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
                .when(F.col("key") == F.col("cut_key"),
                      F.expr("size * cut_words div greatest(cut_size, 1)"))
                .otherwise(0))
    return (sized.join(budgets.checkpoint(), F.col("source").eqNullSafe(F.col("name")))
                 .select("document", "size", "source_size", "target",
                         (F.col("epochs") * F.col("size") + sampled).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3,
                    seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is taken.

    Where a target ends within a document, the last copy has its first words only.
    """
    copies = (mix_sources(docs, weights, max_epochs, seed).filter("taken > 0")
              .withColumn("left", F.explode(F.expr(
                  "transform(sequence(0, (taken - 1) div size), i -> taken - i * size)"))))
    first_words = F.array_join(F.slice(F.regexp_extract_all(
        F.col("document.text"), F.lit(f"[\\x20\\x09-\\x0D]*{WORD}"), F.lit(0)),
        1, F.col("left").cast("int")), "")
    text = F.when(F.col("left") < F.col("size"), first_words).otherwise(F.col("document.text"))
    return copies.select(*(text.alias(c) if c == "text" else F.col("document")[c].alias(c)
                           for c in docs.columns))
