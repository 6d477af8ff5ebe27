"""Text files as lines, with file-relative paths and line numbers.

Lines split only at line feeds; one trailing carriage return is dropped, and
a lone carriage return inside a line does not split it.

Line numbers are derived without sorting a file in one task: every file
split (``_metadata.file_block_start``) is read by one task in file order, so
a row's index inside its split is its ``monotonically_increasing_id`` minus
the split's first id.  A small per-split count table, summed in split order
per file, gives each split's line offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.text import strip_one_cr


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """``path`` (relative to ``root``), ``value``; no line numbers, no extra pass."""
    _refuse_hidden_files(spark, root)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    return raw.select(_relative(F.col("_metadata.file_path"), root).alias("path"),
                      strip_one_cr(F.col("value")).alias("value"))


def read_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """``path``, ``line_no`` (1-based, file order), ``value``."""
    _refuse_hidden_files(spark, root)
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("row_id"),
                   strip_one_cr(F.col("value")).alias("value")))
    splits = (raw.groupBy("file", "block")
                 .agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                 .withColumn("offset",
                             F.sum("n").over(Window.partitionBy("file").orderBy("block"))
                             - F.col("n")))
    return (raw.join(splits, ["file", "block"])
               .select(_relative(F.col("file"), root).alias("path"),
                       (F.col("offset") + F.col("row_id") - F.col("first_id") + 1)
                       .alias("line_no"),
                       "value"))


def _refuse_hidden_files(spark: SparkSession, root: str) -> None:
    """Fails if a file with text would be skipped without a word.

    Spark passes over files and folders whose names start with ``_`` or ``.``.
    Empty markers such as ``_SUCCESS`` do no harm.
    """
    java = spark.sparkContext._jvm.org.apache.hadoop.fs
    level = java.Path(root)
    files = level.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    pattern = root.rstrip("/")
    while files.globStatus(java.Path(f"{pattern}/*")):
        hidden = [s for s in files.globStatus(java.Path(pattern + "/{_,.}*")) if s.isDirectory() or s.getLen()]
        if hidden:
            raise ValueError(f"{hidden[0].getPath()} would be skipped: its name starts with '_' or '.'")
        pattern += "/*"


def _relative(file_uri, root: str):
    """The part of a file URI after ``root`` and one slash."""
    root_path = root.rstrip("/")
    if "://" in root_path:
        root_path = "/" + root_path.split("://", 1)[1].split("/", 1)[1]
    elif root_path.startswith("file:"):
        root_path = root_path[len("file:"):]
    marker = root_path + "/"
    file_uri = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    return F.substr(file_uri, F.instr(file_uri, marker) + F.lit(len(marker)))
