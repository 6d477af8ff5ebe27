"""Data checks that fail a job instead of printing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RowsMismatch(AssertionError):
    """Raised when a result differs from its expected rows."""


def row_differences(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows in one side and not the other, as multisets, tagged ``kind``."""
    expected = expected.select(*actual.columns)
    return (actual.exceptAll(expected).withColumn("kind", F.lit("unexpected"))
            .unionByName(expected.exceptAll(actual).withColumn("kind", F.lit("missing"))))


def expect_rows(actual: DataFrame, expected: DataFrame, limit: int = 20) -> None:
    """Fails unless ``actual`` equals ``expected`` as multisets, in any order."""
    diff = row_differences(actual, expected)
    sample = diff.limit(limit).collect()
    if sample:
        missing = [tuple(r)[:-1] for r in sample if r["kind"] == "missing"]
        unexpected = [tuple(r)[:-1] for r in sample if r["kind"] == "unexpected"]
        raise RowsMismatch(f"missing rows: {missing}; unexpected rows: {unexpected}")


def match_counts(df: DataFrame, keep: Column) -> DataFrame:
    """One row: ``matched_words`` (rows where ``keep`` holds) and
    ``unmatched_words`` (the others, null counting as not kept)."""
    return df.agg(F.count_if(F.coalesce(keep, F.lit(False))).alias("matched_words"),
                  F.count_if(~F.coalesce(keep, F.lit(False))).alias("unmatched_words"))
