"""Word counting over text columns.

All counts are hash aggregations with a map-side partial step, so a hot word
or a hot file is combined inside each task before the shuffle.  Ranking keeps
only the top rows of each partition (``TakeOrderedAndProject``) before the
single final merge.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.config import ensure_rdd_checkpoint_dir
from feedlake.functions.text import UNICODE_WORD, format_count, words


def tokenize(df: DataFrame, text: str = "value", pattern: str = UNICODE_WORD,
             keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``position`` (1-based), ``word``."""
    return (df.select(*keep, F.posexplode(words(text, pattern)).alias("pos", "word"))
              .select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "word"))


def count_words(df: DataFrame, text: str = "value", pattern: str = UNICODE_WORD,
                by: tuple[str, ...] = ()) -> DataFrame:
    """``by`` columns, ``word`` and ``count`` of its occurrences."""
    return (df.select(*by, F.explode(words(text, pattern)).alias("word"))
              .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count")))


def distinctive_words(counts: DataFrame, by: str = "path") -> DataFrame:
    """Weighs the words of each text by how far they set it apart (TF-IDF).

    ``counts`` holds ``by``, ``word`` and ``count``.  ``frequency`` is the word's share of
    the text's words, ``texts`` the number of texts with the word, and ``weight`` the
    frequency times the logarithm of all texts with words over ``texts``.
    """
    totals = counts.groupBy(by).agg(F.sum("count").alias("total"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    n_texts = totals.select(F.count(F.lit(1))).scalar()
    return (counts.join(totals, by).join(spread, "word")
                  .select(by, "word", "count", (F.col("count") / F.col("total")).alias("frequency"), "texts",
                          (F.col("count") / F.col("total") * F.log(n_texts / F.col("texts"))).alias("weight")))


def with_count_lines(counts: DataFrame) -> DataFrame:
    """Adds ``line`` = ``word: count``."""
    return counts.withColumn("line", format_count("word", "count"))


def top_ranked(df: DataFrame, k: int, order: list[Column], cols: list[str]) -> DataFrame:
    """The first ``k`` rows under ``order`` with a gap-free ``rank`` 1..k.

    ``orderBy().limit()`` plans a per-partition top-k, so only ``k`` rows per
    partition reach the final merge; the rank is numbered over those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *cols)


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word, ranked 1..k."""
    return top_ranked(counts, k, [F.col("count").desc(), F.col("word").asc()],
                      ["word", "count"])


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary with ``k`` counters.

    Each Arrow batch is counted exactly and merged into the running summary;
    whenever the summary holds more than ``k`` words, the (k+1)-th largest
    count is subtracted from all and non-positive ones are dropped.  Every
    estimate then lies within ``n / (k + 1)`` below the true count, where
    ``n`` is the partition's number of words.  The partition's word total is
    emitted as a row with a null word.
    """
    def summarize(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            counts = pdf["word"].value_counts()
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"word": summary.index.astype(object), "count": summary.values})
        yield pd.concat([out, pd.DataFrame({"word": [None], "count": [total]})],
                        ignore_index=True)
    return summarize


def heavy_hitters(tokens: DataFrame, support: float = 0.001, error: float = 0.0001
                  ) -> DataFrame:
    """Words whose count may exceed ``support`` of all words, with estimates.

    One pass over ``tokens`` (a ``word`` column) builds a bounded summary per
    partition (``ceil(1/error)`` counters); the summaries are summed per word.
    Since each partition undercounts by at most ``error`` times its own word
    total, the sum undercounts by at most ``error * N``.  Reporting words
    whose estimate reaches ``(support - error) * N`` therefore includes every
    word above ``support * N`` and no word below ``(support - error) * N``.
    """
    k = math.ceil(1 / error)
    summaries = tokens.select("word").mapInPandas(_misra_gries(k), "word string, count bigint")
    ensure_rdd_checkpoint_dir(tokens.sparkSession)
    summaries = summaries.checkpoint(eager=True)
    total = summaries.where(F.col("word").isNull()).agg(F.sum("count")).first()[0] or 0
    threshold = (support - error) * total
    return (summaries.where(F.col("word").isNotNull())
                     .groupBy("word").agg(F.sum("count").alias("estimate"))
                     .where(F.col("estimate") >= F.lit(threshold))
                     .where(F.col("estimate") > 0))


def vocabulary_estimate(lines: DataFrame, by: str = "path", text: str = "value",
                        pattern: str = UNICODE_WORD, rsd: float = 0.01) -> DataFrame:
    """Per group: exact line count and a HyperLogLog++ estimate of distinct words."""
    exploded = lines.select(by, F.posexplode_outer(words(text, pattern)).alias("pos", "word"))
    return (exploded.groupBy(by).agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("lines"),
        F.approx_count_distinct("word", rsd).alias("vocabulary_estimate")))
