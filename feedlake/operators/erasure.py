"""Erasing one author's posts from every store that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.posts import parse_posts


def marked_posts(posts: DataFrame, author_id: str) -> DataFrame:
    """``posts`` with ``erased``: whether the row is the author's."""
    return posts.withColumn("erased", F.col("author_id").eqNullSafe(F.lit(author_id))).withColumn("review", F.lit(False))


def marked_payloads(stored: DataFrame, author_id: str) -> DataFrame:
    """``stored`` rows with ``erased``, for payloads that are a post of the author, and
    ``review``, for unreadable ones that hold the author_id somewhere."""
    parsed = parse_posts(stored)
    readable = F.col("format").isNotNull()
    named = F.contains(F.col("data"), F.lit(author_id.encode()))
    return parsed.select(*stored.columns, (readable & F.col("author_id").eqNullSafe(F.lit(author_id))).alias("erased"),
                         F.coalesce(~readable & named, F.lit(False)).alias("review"))
