"""The operators applied to stored tables, one job per function of (spark, root).

``root`` is a folder with the tables documents, embeddings, labels and benchmark as
NAME.parquet.  Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import (jaccard, lexical_search, line_dedup, mixing, packing, passages, perplexity,
                          quality_rules, secrets, simhash, token_counts, vector_search)
from feedlake.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprint in hex and smallest doc_id of the group."""
    groups = simhash.near_duplicates(spark, read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with how many sources publish each."""
    return secrets.scan_secrets(spark, read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"))
    return mix.select("document.doc_id", "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Documents packed into sequences of at most 4096 tokens; ids as CRC-32 of their bytes."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file(tokenizer))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "window", "step_group")


def document_token_counts(spark: SparkSession, root: str, vocabulary: str = "piece_bpe_32k.model"
                          ) -> DataFrame:
    """Number of words and unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, root, "documents"),
                                     tokenizer_file(vocabulary))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics of every document and whether the rules keep it."""
    judged = quality_rules.judge_documents(
        read_table(spark, root, "documents"),
        ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return judged.withColumn("base_failed", failed).withColumn("kept", F.expr("kept AND NOT base_failed"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without later copies of repeated lines, and how many lines went."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, root, "documents"))
    return cleaned.select("document.doc_id", "text", "removed")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = vector_search.scaled_vectors(read_table(spark, root, "embeddings"), "embedding")
    return vector_search.top_products(spark, vectors, F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that documents share with an earlier one."""
    return passages.shared_passages(spark, read_table(spark, root, "documents"))


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    trusted = perplexity.trusted_documents(read_table(spark, root, "labels"))
    return perplexity.judge_by_entropy(spark, read_table(spark, root, "documents"), trusted).select(
        "doc_id", "lang", "perplexity", "kept")


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.rank_documents(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with at least 85 % of their four-word shingles in common."""
    return jaccard.similar_documents(spark, read_table(spark, root, "documents"))
