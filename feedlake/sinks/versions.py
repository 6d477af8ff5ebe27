"""Outputs that appear whole or not at all: each run writes a folder of its own, and a log
says which complete one is the newest."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F


def latest(spark: SparkSession, log: str) -> Row | None:
    """``version`` and ``folder`` of the last complete run, None before the first."""
    try:
        versions = spark.read.schema("version long, folder string").parquet(log)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.orderBy(F.desc("version")).first()


def publish(spark: SparkSession, log: str, folder: str) -> None:
    """Makes ``folder`` the newest version.  Earlier ones stay for those who still read them."""
    last = latest(spark, log)
    (spark.range(1).select(F.lit(last["version"] + 1 if last else 1).cast("long").alias("version"),
                           F.lit(folder).alias("folder"))
          .write.mode("append").parquet(log))
