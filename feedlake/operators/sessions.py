"""Reports and training inputs over daily web-session shards.

Shard selection is a string range on ``table_suffix``; when the shards are
laid out as ``table_suffix=...`` folders it prunes folders, otherwise it is
pushed into the Parquet scan as a row-group filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.sessions import feature_columns, purchase_label
from feedlake.operators.wordcount import top_ranked

TRAIN_RANGE = ("20160801", "20170631")
EVAL_RANGE = ("20170701", "20170801")
TRAIN_ORDER = ["table_suffix", "fullVisitorId", "visitId", "visitStartTime"]


def in_suffix_range(sessions: DataFrame, low: str, high: str) -> DataFrame:
    """Rows with ``low <= table_suffix <= high`` as strings; nulls never pass."""
    return sessions.where(F.col("table_suffix").between(F.lit(low), F.lit(high)))


def training_features(sessions: DataFrame) -> DataFrame:
    """Visitor, visit and shard keys with the label and four features."""
    return sessions.select("fullVisitorId", "visitId", "table_suffix", *feature_columns())


def capped_rows(sessions: DataFrame, cap: int, order: list[str] = TRAIN_ORDER
                ) -> DataFrame:
    """The first ``cap`` rows by ``order`` (ascending, nulls first).

    The first order column is the shard suffix, so a small per-shard count
    table tells which shards fit whole under the cap; they pass with a
    plain filter.  Only the one shard that straddles the cap is sorted, and
    only its first remaining rows are kept.
    """
    first = order[0]
    counts = sessions.groupBy(first).agg(F.count(F.lit(1)).alias("n")).collect()
    counts.sort(key=lambda r: (r[0] is not None, r[0] if r[0] is not None else ""))
    whole, taken, straddle, remaining = [], 0, None, 0
    for row in counts:
        if taken + row["n"] <= cap:
            whole.append(row[0])
            taken += row["n"]
        else:
            straddle, remaining = row[0], cap - taken
            break
    keep_nulls = any(v is None for v in whole)
    whole_values = [v for v in whole if v is not None]
    cond = F.col(first).isin(whole_values) if whole_values else F.lit(False)
    if keep_nulls:
        cond = cond | F.col(first).isNull()
    result = sessions.where(cond)
    if remaining > 0:
        part = sessions.where(F.col(first).isNull() if straddle is None
                              else F.col(first) == F.lit(straddle))
        part = part.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(remaining)
        result = result.unionByName(part)
    return result


def conversion_by_device(sessions: DataFrame) -> DataFrame:
    """Sessions, purchases and rate per (os, is_mobile); null os becomes the empty string,
    null is_mobile stays its own group."""
    return (sessions.select(F.coalesce(F.col("device.operatingSystem"), F.lit("")).alias("os"),
                            F.col("device.isMobile").alias("is_mobile"),
                            purchase_label().alias("label"))
                    .groupBy("os", "is_mobile")
                    .agg(F.count(F.lit(1)).alias("sessions"),
                         F.sum("label").cast("bigint").alias("purchases"))
                    .withColumn("rate", F.col("purchases") / F.col("sessions")))


def _revenue():
    return F.coalesce(F.sum("totals.transactionRevenue"), F.lit(0)) / F.lit(1_000_000.0)


def conversion_by_country(sessions: DataFrame) -> DataFrame:
    """Sessions, purchases, rate and revenue (in currency units) per country; null country
    becomes the empty string."""
    return (sessions.groupBy(F.coalesce(F.col("geoNetwork.country"), F.lit("")).alias("country"))
                    .agg(F.count(F.lit(1)).alias("sessions"),
                         F.sum(purchase_label()).cast("bigint").alias("purchases"),
                         _revenue().alias("revenue"))
                    .select("country", "sessions", "purchases",
                            (F.col("purchases") / F.col("sessions")).alias("rate"), "revenue"))


def daily_kpis(sessions: DataFrame) -> DataFrame:
    """Per shard: sessions, distinct visitors and sums of the non-null totals; a null totals
    only counts as a session."""
    def s(c):
        return F.coalesce(F.sum(f"totals.{c}"), F.lit(0)).cast("bigint")
    return sessions.groupBy("table_suffix").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("fullVisitorId").alias("visitors"),
        s("pageviews").alias("pageviews"), s("transactions").alias("transactions"),
        s("bounces").alias("bounces"), _revenue().alias("revenue"))


def revenue_by_channel(sessions: DataFrame) -> DataFrame:
    """Sessions, transactions and revenue per channel grouping (null its own group)."""
    return sessions.groupBy("channelGrouping").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("totals.transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        _revenue().alias("revenue"))


def top_visitors(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` visitors with the most sessions, ties by id, with their purchases."""
    per_visitor = (sessions.where(F.col("fullVisitorId").isNotNull())
                           .groupBy("fullVisitorId")
                           .agg(F.count(F.lit(1)).alias("sessions"),
                                F.sum(purchase_label()).cast("bigint").alias("purchases")))
    return top_ranked(per_visitor, k, [F.col("sessions").desc(), F.col("fullVisitorId").asc()],
                      ["fullVisitorId", "sessions", "purchases"])


def approx_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sessions and a HyperLogLog++ estimate of distinct visitors per shard."""
    return sessions.groupBy("table_suffix").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("fullVisitorId", rsd).alias("visitors_estimate"))


def pageview_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of non-null page views per device category."""
    q = F.percentile_approx("totals.pageviews", [0.5, 0.9, 0.99], accuracy)
    return (sessions.where(F.col("totals.pageviews").isNotNull())
                    .groupBy(F.col("device.deviceCategory").alias("deviceCategory"))
                    .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                    .select("deviceCategory", "n", F.col("q")[0].alias("p50"),
                            F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def dedup(sessions: DataFrame) -> DataFrame:
    """Sessions without exact repeats (all columns, nested fields and nulls included)."""
    return sessions.dropDuplicates()


def misfiled_by_shard(sessions: DataFrame) -> DataFrame:
    """Per shard: sessions, those whose visit date differs from the shard (or is null), and
    their share."""
    misfiled = F.col("date").isNull() | (F.col("date") != F.col("table_suffix"))
    return (sessions.groupBy("table_suffix")
                    .agg(F.count(F.lit(1)).alias("sessions"),
                         F.count_if(F.coalesce(misfiled, F.lit(True))).alias("misfiled"))
                    .withColumn("misfiled_share", F.col("misfiled") / F.col("sessions")))


def bounce_rate_by_source(sessions: DataFrame) -> DataFrame:
    """Per traffic source: sessions, bounces (sessions with totals.bounces
    set and positive) and their share."""
    bounced = F.coalesce(F.col("totals.bounces") > 0, F.lit(False))
    return (sessions.groupBy(F.col("trafficSource.source").alias("source"))
                    .agg(F.count(F.lit(1)).alias("sessions"),
                         F.count_if(bounced).alias("bounces"))
                    .withColumn("bounce_rate", F.col("bounces") / F.col("sessions")))


def conversion_by_visit_kind(sessions: DataFrame) -> DataFrame:
    """Conversion of first visits against returning ones (visitNumber > 1)."""
    kind = (F.when(F.col("visitNumber").isNull(), "unknown")
             .when(F.col("visitNumber") <= 1, "new").otherwise("returning"))
    return (sessions.groupBy(kind.alias("visit_kind"))
                    .agg(F.count(F.lit(1)).alias("sessions"),
                         F.sum(purchase_label()).cast("bigint").alias("purchases"),
                         _revenue().alias("revenue"))
                    .withColumn("rate", F.col("purchases") / F.col("sessions")))
