"""Web-session features: the purchase label and the model's four inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def purchase_label(transactions: str = "totals.transactions") -> Column:
    """1 when the transactions field is present (even 0), else 0."""
    return F.col(transactions).isNotNull().cast("int")


def feature_columns() -> list[Column]:
    """label, os, is_mobile, country, pageviews.

    Null os and country become the empty string and null page views 0;
    ``is_mobile`` keeps its nulls, so they form a category of their own.
    """
    return [
        purchase_label().alias("label"),
        F.coalesce(F.col("device.operatingSystem"), F.lit("")).alias("os"),
        F.col("device.isMobile").alias("is_mobile"),
        F.coalesce(F.col("geoNetwork.country"), F.lit("")).alias("country"),
        F.coalesce(F.col("totals.pageviews"), F.lit(0)).cast("bigint").alias("pageviews"),
    ]
