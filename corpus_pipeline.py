"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that its
predecessor left and returns a table of the same columns; the last returns the
packed sequences.  ``run`` writes every stage's result and reads it back, so a
stage that fails or loses executors starts from a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import line_dedup, mixing, packing, perplexity, simhash
from feedlake.llm.jobs import tokenizer_file
from feedlake.llm.texts import saved
from feedlake.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` as it is after the text was cut."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that a model of trusted text finds too surprising."""
    trusted = perplexity.trusted_documents(read_table(spark, root, "labels"))
    return perplexity.keep_good_documents(spark, docs, trusted)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deletes lines that repeat in later documents, and documents that had nothing else."""
    return _with_length(line_dedup.without_repeated_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group with nearly the same SimHash."""
    return simhash.keep_one_per_group(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Samples and repeats documents so that sources have their target weights."""
    return _with_length(mixing.mixed_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs token ids into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
