"""Removal of repeated runs of lines with a suffix array over line ids.

Documents become sequences of line ids.  A suffix array sorts all positions by
the lines that follow; positions whose next lines agree lie side by side, in an
interval with a common prefix.  The array is built by prefix doubling: ranks by
n lines and the ranks n lines further on give the order by 2n lines, until no
interval is left.  Neighbouring places that repeat neighbouring places form a
maximal repeated run.  Its first copy stays, and later copies are deleted.

Everything is a DataFrame expression.  Lines that occur once cannot be part of a
repeated run and leave before the first sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.config import ensure_rdd_checkpoint_dir
from feedlake.llm.texts import WORD


def _place() -> Column:
    return F.struct("doc_id", "text_hash", "line")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its document, place among such lines, row in the text, id."""
    lines = F.filter(F.transform(F.split("text", "\n", -1), lambda s, i: F.struct(
        i.alias("row"), F.length(s).alias("chars"), F.xxhash64(s).alias("id"), F.hash(s).alias("check"),
        s.rlike(WORD).alias("worded"))), lambda x: x["worded"])
    return (docs.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text"))
                .select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(lines).alias("line", "x"))
                .select("doc_id", "text_hash", "line", "x.row", "x.chars", "x.id", "x.check"))


def _ranked(keys: DataFrame, *columns: str) -> DataFrame:
    """Distinct keys in sorted order: ``rank`` grows with them; with their first place.

    Rows are combined before they are sorted, so a key that fills the corpus is one row.
    """
    return (keys.groupBy(*columns).agg(F.min(_place()).alias("first"), F.count(F.lit(1)).alias("copies"))
                .filter("copies > 1").orderBy(*columns)
                .withColumn("rank", F.monotonically_increasing_id()).checkpoint())


def repeated_runs(docs: DataFrame, min_chars: int = 30, min_lines: int = 4) -> DataFrame:
    """Maximal repeated runs: ``row`` to ``last_row`` of the text ``doc_id``, ``text_hash``,
    all of which stands in the same order in the earlier document ``copied_from``.

    A run counts if it has a line of ``min_chars`` characters, or ``min_lines``
    lines of any length.  The first copy, that with the smallest doc_id (none before
    any), is not listed; rows that agree in doc_id and text are one document.  Lines
    without a word are passed over.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    lines = _lines(docs)
    ranks = _ranked(lines, "id", "check")
    # Places in the suffix array, sorted by one line so far.
    suffixes = (lines.join(ranks.select("id", "check", "rank", "first"), ["id", "check"])
                     .withColumn("counts", (F.col("chars") >= min_chars) | F.lit(min_lines <= 1))
                     .select("doc_id", "text_hash", "line", "row", F.col("row").alias("last_row"),
                             "rank", "first", "counts").distinct())
    depth, runs = 1, []
    while True:
        step = min(depth, min_lines - depth) if depth < min_lines else depth
        suffixes = _with_neighbours(suffixes, step).checkpoint()
        runs.append(suffixes.filter("later").groupBy("doc_id", "text_hash", "run").agg(
            F.min("row").alias("row"), F.max("last_row").alias("last_row"),
            F.min("first")["doc_id"].alias("copied_from")).drop("run"))
        if min_lines <= 1:  # single lines already follow each other in runs
            return runs[0]
        pairs = suffixes.filter("tail IS NOT NULL").select(
            "doc_id", "text_hash", "line", "row", F.col("tail.last_row").alias("last_row"),
            F.col("rank").alias("head"), F.col("tail.rank").alias("tail"))
        ranks = _ranked(pairs, "head", "tail").select("head", "tail", "rank", "first")
        if ranks.isEmpty():
            return _maximal(reduce(DataFrame.unionByName, runs))
        depth += step
        suffixes = pairs.join(ranks, ["head", "tail"]).drop("head", "tail").withColumn(
            "counts", F.lit(depth >= min_lines))


def _with_neighbours(suffixes: DataFrame, step: int) -> DataFrame:
    """Adds ``tail``, the suffix ``step`` lines on, ``later``, whether an earlier copy exists, and ``run``.

    Later copies share a run while their first copies follow each other too: from any
    line of it, the common prefix with the first copy reaches to the end of the run.
    Between single lines, one without a word ends the run and stays.
    A missing suffix in between means that the longer run does not repeat.
    """
    in_text = Window.partitionBy("doc_id", "text_hash").orderBy("line")
    ahead = F.lead(F.struct("line", "rank", "last_row"), step).over(in_text)
    before = F.lag(F.struct("line", "last_row", "first", "later")).over(in_text)
    follows = (F.col("before.later") & (F.col("before.line") + 1 == F.col("line"))
               & (F.col("before.last_row") + 1 >= F.col("row"))
               & F.col("before.first.doc_id").eqNullSafe(F.col("first.doc_id"))
               & (F.col("before.first.text_hash") == F.col("first.text_hash"))
               & (F.col("before.first.line") + 1 == F.col("first.line")))
    return (suffixes.withColumn("later", F.col("counts") & (_place() != F.col("first")))
                    .withColumn("ahead", ahead).withColumn("before", before)
                    .withColumn("tail", F.when(F.col("ahead.line") == F.col("line") + step, F.col("ahead")))
                    .withColumn("starts", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1))
                    .withColumn("run", F.sum("starts").over(in_text))
                    .drop("counts", "ahead", "before", "starts"))


def _maximal(runs: DataFrame) -> DataFrame:
    """The runs that no other run of their text contains."""
    earlier = (Window.partitionBy("doc_id", "text_hash").orderBy("row", F.col("last_row").desc(), "copied_from")
                     .rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("reached", F.max("last_row").over(earlier))
                .filter("reached IS NULL OR last_row > reached").drop("reached"))


def remove_repeated_lines(docs: DataFrame, min_chars: int = 30, min_lines: int = 4) -> DataFrame:
    """Every row of ``docs`` as struct ``document``, with ``text`` after removal and ``removed`` lines.

    ``removed`` counts all lines that went, empty ones inside a run included.  A null
    text stays null.  See `repeated_runs` for what counts as a repeated run.
    """
    runs = repeated_runs(docs, min_chars, min_lines)
    gone = (runs.select("doc_id", "text_hash", F.explode(F.sequence("row", "last_row")).alias("row"))
                .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("row")).alias("gone"))
                .checkpoint())
    # One flag per line up to the last one that goes.
    flags = gone.select(
        F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"), F.size("gone").alias("n"),
        F.expr("flatten(transform(gone, (row, i) -> concat("
               "array_repeat(true, row - if(i = 0, 0, gone[i - 1] + 1)), array(false))))").alias("stays"))
    old = F.col("document.text")
    text = F.array_join(F.filter(F.split(old, "\n", -1), lambda _, i: F.coalesce(F.get("stays", i), F.lit(True))), "\n")
    same = F.col("document.doc_id").eqNullSafe(F.col("gone_id")) & (F.xxhash64(old) == F.col("gone_hash"))
    return docs.select(F.struct("*").alias("document")).join(flags, same, "left").select(
        "document", F.when(F.col("n").isNull(), old).otherwise(text).alias("text"),
        F.coalesce("n", F.lit(0)).cast("long").alias("removed"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 30, min_lines: int = 4) -> DataFrame:
    """``docs`` with repeated lines removed; documents of which no word is left go."""
    cleaned = remove_repeated_lines(docs, min_chars, min_lines)
    return (cleaned.filter((F.col("removed") == 0) | F.col("text").rlike(WORD))
                   .select(*(F.col("text" if c == "text" else f"document.`{c}`").alias(c)
                             for c in docs.columns)))
