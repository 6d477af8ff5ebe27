"""Word counts and tokenization over the text collection (``corpus_lines``)
and over folders of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import use_utc
from feedlake.functions.text import ASCII_WORD, UNICODE_WORD
from feedlake.operators import wordcount as wc
from feedlake.operators.checks import expect_rows, match_counts
from feedlake.sinks.files import write_text
from feedlake.sources.tables import read_table
from feedlake.sources.text import read_lines, read_numbered_lines

DEFAULT_PATTERN = "Flourish|stomach"
DEFAULT_EXPECTED = [("Flourish", 3), ("stomach", 1)]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "corpus_lines")


def tokenize_unicode(spark: SparkSession, root: str) -> DataFrame:
    """One row per Unicode word occurrence: line_id, position, word."""
    return wc.tokenize(_lines(spark, root), "value", UNICODE_WORD, keep=("line_id",))


def tokenize_ascii(spark: SparkSession, root: str) -> DataFrame:
    """One row per ASCII word occurrence: line_id, position, word."""
    return wc.tokenize(_lines(spark, root), "value", ASCII_WORD, keep=("line_id",))


def word_count_per_path(spark: SparkSession, root: str) -> DataFrame:
    """Unicode word frequencies per source file."""
    return wc.count_words(_lines(spark, root), "value", by=("path",))


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent Unicode words."""
    return wc.top_words(wc.count_words(_lines(spark, root), "value"), k)


def approx_top_words(spark: SparkSession, root: str, support: float = 0.001,
                     error: float = 0.0001) -> DataFrame:
    """Heavy-hitter words with estimates, in one bounded-memory pass."""
    lines = _lines(spark, root)
    tokens = lines.select(F.explode(wc.words("value")).alias("word"))
    return wc.heavy_hitters(tokens, support, error)


def approx_distinct_words_per_path(spark: SparkSession, root: str) -> DataFrame:
    """Exact lines and estimated vocabulary per source file."""
    return wc.vocabulary_estimate(_lines(spark, root))


# --- file to file jobs ------------------------------------------------------------

def scan_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """path, line_no, value for every line of every file below ``folder``."""
    use_utc(spark)
    return read_numbered_lines(spark, folder)


def read_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Reads ``word: count`` lines back into word, count, line."""
    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(F.regexp_extract("value", r"\A(.*): (\d+)\z", 1).alias("word"),
                        F.regexp_extract("value", r"\A(.*): (\d+)\z", 2).cast("bigint")
                        .alias("count"),
                        F.col("value").alias("line"))


def count_words_in_files(spark: SparkSession, input_folder: str, output_folder: str,
                         pattern: str = UNICODE_WORD) -> DataFrame:
    """Counts words of the files in ``input_folder`` and writes ``word: count``
    lines to ``output_folder``; returns the written lines, read back."""
    use_utc(spark)
    counts = wc.with_count_lines(wc.count_words(read_lines(spark, input_folder), "value",
                                                pattern))
    write_text(counts, "line", output_folder)
    return read_count_lines(spark, output_folder)


def count_ascii_words_in_files(spark: SparkSession, input_folder: str, output_folder: str
                               ) -> DataFrame:
    """ASCII word count of a folder of text files, written as lines."""
    return count_words_in_files(spark, input_folder, output_folder, ASCII_WORD)


def checked_word_count_in_files(spark: SparkSession, input_folder: str, output_folder: str,
                                pattern: str = DEFAULT_PATTERN,
                                expected: DataFrame | list[tuple[str, int]] | None = None
                                ) -> tuple[DataFrame, dict]:
    """Unicode word count kept for words where ``pattern`` matches at the
    first character (Java regex, case-sensitive).

    Counts distinct kept and dropped words as ``matched_words`` and
    ``unmatched_words``, fails with ``RowsMismatch`` when the kept rows
    differ from ``expected`` (skipped when it is None), and only then
    writes the ``word: count`` lines, and the counters to ``output_folder`` +
    "_counters".  Returns the written rows, read back, and the counters.
    """
    use_utc(spark)
    keep = F.col("word").rlike(f"\\A(?:{pattern})")
    counts = wc.count_words(read_lines(spark, input_folder), "value").persist()
    try:
        row = match_counts(counts, keep).first()
        counters = {"matched_words": row["matched_words"],
                    "unmatched_words": row["unmatched_words"]}
        kept = wc.with_count_lines(counts.where(keep))
        if expected is not None:
            want = (expected if isinstance(expected, DataFrame)
                    else spark.createDataFrame(expected, "word string, count bigint"))
            expect_rows(kept.select("word", "count"), want)
        write_text(kept, "line", output_folder)
        (spark.createDataFrame(list(counters.items()), "counter string, value bigint").coalesce(1)
              .write.mode("overwrite").json(f"{output_folder.rstrip('/')}_counters"))
    finally:
        counts.unpersist()
    return read_count_lines(spark, output_folder), counters


def word_count_table(spark: SparkSession, root: str) -> DataFrame:
    """Unicode word count over the ``corpus_lines`` table: word, count, line."""
    return wc.with_count_lines(wc.count_words(_lines(spark, root), "value"))


def distinctive_words_per_path(spark: SparkSession, root: str) -> DataFrame:
    """Words of every text weighed by how far they set it apart from the others."""
    return wc.distinctive_words(wc.count_words(_lines(spark, root), "value", by=("path",)))


# --- reference SQL (DuckDB) -----------------------------------------------------------
# Word rules in RE2 syntax; both engines read \p{L} and \p{N} as Unicode classes.
_WORDS_SQL = r"regexp_extract_all(value, '[\p{L}\p{N}_'']+')"
_ASCII_WORDS_SQL = r"regexp_extract_all(value, '[A-Za-z'']+')"

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count, word || ': ' || count(*)::BIGINT AS line
FROM (SELECT unnest({_WORDS_SQL}) AS word FROM corpus_lines)
GROUP BY word
"""

ASCII_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count, word || ': ' || count(*)::BIGINT AS line
FROM (SELECT unnest({_ASCII_WORDS_SQL}) AS word FROM corpus_lines)
GROUP BY word
"""

KEPT_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count, word || ': ' || count(*)::BIGINT AS line
FROM (SELECT unnest({_WORDS_SQL}) AS word FROM corpus_lines)
WHERE regexp_matches(word, '^(?:Flourish|stomach)')
GROUP BY word
"""

TOKENS_SQL = f"""
SELECT line_id, unnest(range(1, len(w) + 1))::INT AS position, unnest(w) AS word
FROM (SELECT line_id, {_WORDS_SQL} AS w FROM corpus_lines)
"""

ASCII_TOKENS_SQL = f"""
SELECT line_id, unnest(range(1, len(w) + 1))::INT AS position, unnest(w) AS word
FROM (SELECT line_id, {_ASCII_WORDS_SQL} AS w FROM corpus_lines)
"""

WORD_COUNT_PER_PATH_SQL = f"""
SELECT path, word, count(*)::BIGINT AS count
FROM (SELECT path, unnest({_WORDS_SQL}) AS word FROM corpus_lines)
GROUP BY path, word
"""

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INT AS rank, word, count
FROM (SELECT word, count(*)::BIGINT AS count
      FROM (SELECT unnest({_WORDS_SQL}) AS word FROM corpus_lines) GROUP BY word)
QUALIFY rank <= 20
"""

TEXT_LINES_SQL = """
SELECT path, line_no,
       CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS value
FROM corpus_lines
"""

DISTINCTIVE_WORDS_SQL = f"""
WITH counts AS (SELECT path, word, count(*) AS n
                FROM (SELECT path, unnest({_WORDS_SQL}) AS word FROM corpus_lines) GROUP BY ALL)
SELECT path, word, n::BIGINT AS count, n / sum(n) OVER (PARTITION BY path) AS frequency,
       count(*) OVER (PARTITION BY word)::BIGINT AS texts,
       frequency * ln((SELECT count(DISTINCT path) FROM counts) / texts) AS weight
FROM counts
"""
