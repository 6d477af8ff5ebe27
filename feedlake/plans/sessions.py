"""Jobs over the daily web-session shards, including the purchase model."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import named_folder, run_folder, use_utc
from feedlake.operators import model as m
from feedlake.operators import sessions as ops
from feedlake.operators import segments, visits
from feedlake.schemas import SESSION_DDL
from feedlake.sinks.versions import latest, publish
from feedlake.sources.tables import read_table, table_path

MODEL_NAME = "sample_model"
TRAIN_CAP = 100_000


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """All daily shards as one table with a string ``table_suffix``.

    ``path`` is a Parquet table or a folder of ``table_suffix=...`` shard
    folders; the declared schema keeps the suffix a string either way.
    """
    use_utc(spark)
    return spark.read.schema(SESSION_DDL).parquet(path)


def write_shards(sessions: DataFrame, folder: str) -> None:
    """Lays sessions out as one folder per daily shard (``table_suffix=...``),
    so that suffix ranges prune whole folders when read back."""
    (sessions.repartition("table_suffix").write.mode("overwrite")
             .partitionBy("table_suffix").parquet(folder))


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_shards(spark, table_path(root, "web_sessions"))


def daily_shard_scan(spark: SparkSession, root: str, low: str = ops.TRAIN_RANGE[0],
                     high: str = ops.TRAIN_RANGE[1]) -> DataFrame:
    """All sessions of the shards with low <= table_suffix <= high (strings)."""
    return ops.in_suffix_range(_sessions(spark, root), low, high)


def session_training_features(spark: SparkSession, root: str,
                              low: str = ops.TRAIN_RANGE[0], high: str = ops.TRAIN_RANGE[1]
                              ) -> DataFrame:
    """Label and the four model features of every session in the range."""
    return ops.training_features(daily_shard_scan(spark, root, low, high))


def capped_training_set(spark: SparkSession, root: str, cap: int = TRAIN_CAP) -> DataFrame:
    """The model's training rows: the first ``cap`` feature rows in a repeatable order."""
    rows = ops.in_suffix_range(_sessions(spark, root), *ops.TRAIN_RANGE)
    return ops.training_features(ops.capped_rows(rows, cap))


def conversion_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, purchases and conversion rate per (os, is_mobile)."""
    return ops.conversion_by_device(_sessions(spark, root))


def conversion_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, purchases, rate and revenue per country."""
    return ops.conversion_by_country(_sessions(spark, root))


def daily_session_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, visitors, page views, transactions, bounces and revenue per shard."""
    return ops.daily_kpis(_sessions(spark, root))


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, transactions and revenue per channel grouping."""
    return ops.revenue_by_channel(_sessions(spark, root))


def top_visitors_by_sessions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` visitors with the most sessions."""
    return ops.top_visitors(_sessions(spark, root), k)


def approx_visitors_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact sessions and estimated distinct visitors per shard."""
    return ops.approx_visitors(_sessions(spark, root))


def pageview_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of page views per device category."""
    return ops.pageview_quantiles(_sessions(spark, root))


def dedup_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions without exact repeated rows."""
    return ops.dedup(_sessions(spark, root))


def late_session_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per shard: sessions whose visit date differs from the shard."""
    return ops.misfiled_by_shard(_sessions(spark, root))


def bounce_rate_by_traffic_source(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, bounces and bounce rate per traffic source."""
    return ops.bounce_rate_by_source(_sessions(spark, root))


def conversion_by_visit_kind(spark: SparkSession, root: str) -> DataFrame:
    """Conversion and revenue of new against returning visits."""
    return ops.conversion_by_visit_kind(_sessions(spark, root))


def session_paths(spark: SparkSession, root: str) -> DataFrame:
    """Pages and events of every session in order."""
    return visits.session_paths(read_table(spark, root, "session_hits"))


def purchase_funnel_by_channel(spark: SparkSession, root: str,
                               pages: tuple[str, ...] = visits.FUNNEL) -> DataFrame:
    """Sessions per marketing channel from product page to order, and where they drop out."""
    return visits.funnel_by_channel(read_table(spark, root, "session_hits"), _sessions(spark, root), pages)


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchases by the channel that last brought the visitor in, and by their own."""
    return visits.last_touch(_sessions(spark, root))


def visitor_retention_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's new visitors come back and buy in the months after."""
    return visits.retention(_sessions(spark, root))


def products_viewed_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that visitors look at in the same session."""
    return visits.viewed_together(read_table(spark, root, "session_hits"))


def visitor_segments(spark: SparkSession, root: str, k: int = 5, name: str = "visitor-segments") -> DataFrame:
    """Every visitor's totals and segment.  The segments are saved under ``name`` in place of
    earlier ones; `assign_segments` sorts other visitors into them."""
    totals = f"{run_folder(spark, 'visitors')}/totals"
    segments.visitor_totals(_sessions(spark, root)).write.parquet(totals)
    visitors = spark.read.parquet(totals)
    place = named_folder(spark, "segments", root, name)
    folder = f"{place}/{uuid.uuid4().hex}"
    segments.find_segments(visitors, k).write.parquet(folder)
    publish(spark, f"{place}/log", folder)
    return assign_segments(spark, visitors, place)


def assign_segments(spark: SparkSession, visitors: DataFrame, place: str) -> DataFrame:
    """``visitors`` (see `segments.visitor_totals`) with their segment among those last saved at ``place``."""
    return segments.with_segment(visitors, spark.read.parquet(latest(spark, f"{place}/log")["folder"]).collect())


# --- purchase model ----------------------------------------------------------------

def train_purchase_model(sessions: DataFrame, model_root: str, name: str = MODEL_NAME,
                         cap: int = TRAIN_CAP, train_range=ops.TRAIN_RANGE) -> DataFrame:
    """Fits on the capped training range and saves the model under ``name``.

    Returns the training rows (materialized once for the fit)."""
    # At most ``cap`` rows of five columns: a few partitions hold them, and
    # each optimizer iteration then schedules a few tasks instead of one per
    # input split.  The scan itself keeps its own parallelism.
    capped = ops.capped_rows(ops.in_suffix_range(sessions, *train_range), cap)
    rows = ops.training_features(capped).repartition(max(1, cap // 50_000)).persist()
    model = m.train(rows)
    m.save(model, model_root, name)
    return rows


def score_sessions(sessions: DataFrame, model_root: str, name: str = MODEL_NAME,
                   eval_range=ops.EVAL_RANGE) -> DataFrame:
    """Loads the model saved under ``name`` and scores the evaluation range."""
    model = m.load(model_root, name)
    rows = ops.training_features(ops.in_suffix_range(sessions, *eval_range))
    return m.score(model, rows).select("fullVisitorId", "visitId", "table_suffix", "label",
                                       "probability", "predicted")


def purchase_model_train_evaluate(spark: SparkSession, root: str, name: str = MODEL_NAME
                                  ) -> DataFrame:
    """Trains and saves the purchase model, reloads it and returns one row of evaluation
    metrics with the training and evaluation row counts."""
    sessions = _sessions(spark, root)
    model_root = named_folder(spark, "models", root, name)
    train_rows = train_purchase_model(sessions, model_root, name)
    n_train = train_rows.count()
    train_rows.unpersist()
    scored = score_sessions(sessions, model_root, name).persist()
    metrics = m.evaluate(scored)
    n_eval = scored.count()
    scored.unpersist()
    return metrics.select("*", F.lit(n_train).cast("bigint").alias("train_rows"),
                          F.lit(n_eval).cast("bigint").alias("eval_rows"))


def purchase_model_score(spark: SparkSession, root: str, name: str = MODEL_NAME
                         ) -> DataFrame:
    """Scores the evaluation sessions with the purchase model saved under ``name`` and
    returns the written scores; trains the model first if there is none yet."""
    sessions = _sessions(spark, root)
    model_root = named_folder(spark, "models", root, name)
    if not m.exists(spark, model_root, name):
        train_purchase_model(sessions, model_root, name).unpersist()
    out = f"{run_folder(spark, 'scores')}/sessions"
    score_sessions(sessions, model_root, name).write.parquet(out)
    return spark.read.parquet(out)


def purchase_model_coefficients(spark: SparkSession, root: str, name: str = MODEL_NAME
                                ) -> DataFrame:
    """Trains the purchase model and returns its intercept and one weight per feature value."""
    sessions = _sessions(spark, root)
    model_root = named_folder(spark, "models", root, name)
    rows = train_purchase_model(sessions, model_root, name)
    weights = m.coefficients(m.load(model_root, name), rows)
    rows.unpersist()
    return weights


def purchase_model_monthly_retrain(spark: SparkSession, root: str, name: str = "monthly_model") -> DataFrame:
    """Fits the purchase model before each month on all earlier ones, saves it under
    ``name`` and measures the saved model on that month: one row per month.

    Sessions alike in month, label and features are one row with a weight, so each fit
    reads a table that hardly grows with the traffic.  Sessions with a category not seen in
    training are counted and left out of the measures.
    """
    model_root = named_folder(spark, "models", root, name)
    features = [*m.CATEGORICAL, *m.NUMERIC]
    cells = (ops.training_features(_sessions(spark, root))
             .groupBy(F.substring("table_suffix", 1, 6).alias("month"), "label", *features)
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    for feature in m.CATEGORICAL:
        first = cells.groupBy(F.col(feature).alias("value")).agg(F.min("month").alias(f"{feature}_since"))
        cells = cells.join(first, F.col(feature).eqNullSafe(F.col("value"))).drop("value")
    known_since = F.greatest(*(f"{feature}_since" for feature in m.CATEGORICAL))
    cells = cells.withColumn("unseen", known_since >= F.col("month")).persist()
    months = [r["month"] for r in cells.select("month").distinct().orderBy("month").collect()]
    rows = []
    for month in months[1:]:
        past, now = cells.where(F.col("month") < month), cells.where(F.col("month") == month)
        m.save(m.train(past.coalesce(1), weight="weight"), model_root, name)
        counts = now.agg(F.sum("weight"), F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("weight"))), F.lit(0)),
                         F.coalesce(F.sum(F.when(F.col("unseen"), F.col("weight"))), F.lit(0))).first()
        loss, auc = m.weighted_measures(m.score(m.load(model_root, name), now.where(~F.col("unseen"))))
        rows.append((month, int(past.agg(F.sum("weight")).first()[0]), *map(int, counts), loss, auc))
    cells.unpersist()
    return spark.createDataFrame(rows, "month string, train_rows long, eval_rows long, purchases long, "
                                       "unseen_rows long, log_loss double, roc_auc double")


# --- reference SQL (DuckDB) -----------------------------------------------------------
_LABEL = "CASE WHEN totals.transactions IS NULL THEN 0 ELSE 1 END"
_FEATURES = f"""fullVisitorId, visitId, table_suffix, ({_LABEL})::INT AS label,
       coalesce(device.operatingSystem, '') AS os, device.isMobile AS is_mobile,
       coalesce(geoNetwork.country, '') AS country,
       coalesce(totals.pageviews, 0)::BIGINT AS pageviews"""
_REVENUE = "coalesce(sum(totals.transactionRevenue), 0)::DOUBLE / 1000000"

SHARD_SCAN_SQL = """
SELECT * FROM web_sessions WHERE table_suffix BETWEEN '20160801' AND '20170631'
"""

TRAINING_FEATURES_SQL = f"""
SELECT {_FEATURES} FROM web_sessions WHERE table_suffix BETWEEN '20160801' AND '20170631'
"""

CAPPED_TRAINING_SQL = f"""
SELECT {_FEATURES} FROM web_sessions WHERE table_suffix BETWEEN '20160801' AND '20170631'
ORDER BY table_suffix NULLS FIRST, fullVisitorId NULLS FIRST, visitId NULLS FIRST,
         visitStartTime NULLS FIRST
LIMIT 100000
"""

CONVERSION_BY_DEVICE_SQL = f"""
SELECT coalesce(device.operatingSystem, '') AS os, device.isMobile AS is_mobile,
       count(*)::BIGINT AS sessions, sum({_LABEL})::BIGINT AS purchases,
       sum({_LABEL})::DOUBLE / count(*) AS rate
FROM web_sessions GROUP BY ALL
"""

CONVERSION_BY_COUNTRY_SQL = f"""
SELECT coalesce(geoNetwork.country, '') AS country, count(*)::BIGINT AS sessions,
       sum({_LABEL})::BIGINT AS purchases, sum({_LABEL})::DOUBLE / count(*) AS rate,
       {_REVENUE} AS revenue
FROM web_sessions GROUP BY ALL
"""

DAILY_KPIS_SQL = f"""
SELECT table_suffix, count(*)::BIGINT AS sessions,
       count(DISTINCT fullVisitorId)::BIGINT AS visitors,
       coalesce(sum(totals.pageviews), 0)::BIGINT AS pageviews,
       coalesce(sum(totals.transactions), 0)::BIGINT AS transactions,
       coalesce(sum(totals.bounces), 0)::BIGINT AS bounces,
       {_REVENUE} AS revenue
FROM web_sessions GROUP BY table_suffix
"""

REVENUE_BY_CHANNEL_SQL = f"""
SELECT channelGrouping, count(*)::BIGINT AS sessions,
       coalesce(sum(totals.transactions), 0)::BIGINT AS transactions, {_REVENUE} AS revenue
FROM web_sessions GROUP BY channelGrouping
"""

TOP_VISITORS_SQL = f"""
SELECT (row_number() OVER (ORDER BY sessions DESC, fullVisitorId))::INT AS rank,
       fullVisitorId, sessions, purchases
FROM (SELECT fullVisitorId, count(*)::BIGINT AS sessions, sum({_LABEL})::BIGINT AS purchases
      FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY fullVisitorId)
QUALIFY rank <= 10
"""

DEDUP_SESSIONS_SQL = "SELECT DISTINCT * FROM web_sessions"

MISFILED_SQL = """
SELECT table_suffix, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE date IS NULL OR date IS DISTINCT FROM table_suffix)::BIGINT
           AS misfiled,
       misfiled::DOUBLE / sessions AS misfiled_share
FROM web_sessions GROUP BY table_suffix
"""

BOUNCE_RATE_SQL = """
SELECT trafficSource.source AS source, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE coalesce(totals.bounces > 0, false))::BIGINT AS bounces,
       bounces::DOUBLE / sessions AS bounce_rate
FROM web_sessions GROUP BY ALL
"""

VISIT_KIND_SQL = f"""
SELECT CASE WHEN visitNumber IS NULL THEN 'unknown' WHEN visitNumber <= 1 THEN 'new'
            ELSE 'returning' END AS visit_kind,
       count(*)::BIGINT AS sessions, sum({_LABEL})::BIGINT AS purchases,
       {_REVENUE} AS revenue, sum({_LABEL})::DOUBLE / count(*) AS rate
FROM web_sessions GROUP BY ALL
"""

SESSION_PATHS_SQL = """
WITH hits AS (SELECT DISTINCT * FROM session_hits),
paths AS (
  SELECT fullVisitorId, visitId, count(*) FILTER (WHERE type = 'PAGE')::BIGINT AS pages,
         count(*) FILTER (WHERE type = 'EVENT')::BIGINT AS events, (max(time) - min(time))::BIGINT AS duration_ms,
         list({'type': type, 'pagePath': pagePath, 'eventCategory': eventCategory, 'eventAction': eventAction}
              ORDER BY hitNumber NULLS FIRST, time NULLS FIRST, type NULLS FIRST, pagePath NULLS FIRST,
                       eventCategory NULLS FIRST, eventAction NULLS FIRST) AS steps
  FROM hits GROUP BY ALL)
SELECT fullVisitorId, visitId, steps, pages, events, list_filter(steps, lambda s: s.type = 'PAGE')[1].pagePath AS entry_page,
       list_filter(steps, lambda s: s.type = 'PAGE')[-1].pagePath AS exit_page, duration_ms
FROM paths
"""

FUNNEL_SQL = """
WITH pages AS (SELECT * FROM session_hits WHERE type = 'PAGE'),
s1 AS (SELECT fullVisitorId, visitId, min(hitNumber) AS n FROM pages WHERE pagePath LIKE '/product/%' GROUP BY ALL),
s2 AS (SELECT fullVisitorId, visitId, min(hitNumber) AS n FROM pages JOIN s1 USING (fullVisitorId, visitId)
       WHERE pagePath LIKE '/basket%' AND hitNumber > n GROUP BY ALL),
s3 AS (SELECT fullVisitorId, visitId, min(hitNumber) AS n FROM pages JOIN s2 USING (fullVisitorId, visitId)
       WHERE pagePath LIKE '/checkout%' AND hitNumber > n GROUP BY ALL),
s4 AS (SELECT fullVisitorId, visitId, min(hitNumber) AS n FROM pages JOIN s3 USING (fullVisitorId, visitId)
       WHERE pagePath LIKE '/order/complete%' AND hitNumber > n GROUP BY ALL),
channels AS (SELECT DISTINCT fullVisitorId, visitId, channelGrouping
             FROM (SELECT DISTINCT fullVisitorId, visitId FROM session_hits)
             LEFT JOIN web_sessions USING (fullVisitorId, visitId)),
reached AS (SELECT *, 1 AS step FROM s1 UNION ALL SELECT *, 2 FROM s2 UNION ALL SELECT *, 3 FROM s3
            UNION ALL SELECT *, 4 FROM s4),
steps AS (SELECT DISTINCT channelGrouping, unnest([1, 2, 3, 4]) AS step,
                 unnest(['/product/', '/basket', '/checkout', '/order/complete']) AS page FROM channels),
counts AS (SELECT channelGrouping, step, count(*) AS n FROM reached JOIN channels USING (fullVisitorId, visitId) GROUP BY ALL)
SELECT s.channelGrouping, s.step::INT AS step, s.page, coalesce(c.n, 0)::BIGINT AS sessions,
       sessions / nullif(first_value(sessions) OVER (PARTITION BY s.channelGrouping ORDER BY s.step), 0) AS share
FROM steps s LEFT JOIN counts c ON s.step = c.step AND s.channelGrouping IS NOT DISTINCT FROM c.channelGrouping
"""

LAST_TOUCH_SQL = """
WITH visits AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM web_sessions)),
bought AS (SELECT id, fullVisitorId, visitStartTime, channelGrouping AS own,
                  coalesce(totals.transactionRevenue, 0) / 1000000 AS revenue
           FROM visits WHERE totals.transactions IS NOT NULL),
touch AS (SELECT b.id, v.channelGrouping AS channel FROM bought b JOIN visits v
          ON v.fullVisitorId = b.fullVisitorId AND v.visitStartTime < b.visitStartTime AND v.channelGrouping <> 'Direct'
          QUALIFY row_number() OVER (PARTITION BY b.id
                                     ORDER BY v.visitStartTime DESC, v.visitId DESC, v.channelGrouping DESC) = 1),
credit AS (SELECT own, revenue, CASE WHEN own = 'Direct' THEN coalesce(channel, own) ELSE own END AS credited
           FROM bought LEFT JOIN touch USING (id))
SELECT channelGrouping, sum(c)::BIGINT AS credited_purchases, sum(c * revenue)::DOUBLE AS credited_revenue,
       sum(o)::BIGINT AS own_purchases, sum(o * revenue)::DOUBLE AS own_revenue
FROM (SELECT credited AS channelGrouping, 1 AS c, 0 AS o, revenue FROM credit
      UNION ALL SELECT own, 0, 1, revenue FROM credit)
GROUP BY ALL
"""

RETENTION_SQL = """
WITH active AS (SELECT fullVisitorId, left(date, 6) AS month, bool_or(totals.transactions IS NOT NULL) AS bought
                FROM web_sessions GROUP BY ALL),
cohorts AS (SELECT fullVisitorId, min(month) AS cohort FROM active GROUP BY ALL),
sizes AS (SELECT cohort, count(*)::BIGINT AS visitors FROM cohorts GROUP BY ALL),
months AS (SELECT DISTINCT month FROM active)
SELECT s.cohort, m.month, s.visitors, count(a.fullVisitorId)::BIGINT AS returned,
       count(a.fullVisitorId) FILTER (WHERE a.bought)::BIGINT AS buyers, returned / s.visitors AS retention
FROM sizes s JOIN months m ON m.month >= s.cohort JOIN cohorts c ON c.cohort = s.cohort
     LEFT JOIN active a ON a.fullVisitorId = c.fullVisitorId AND a.month = m.month
GROUP BY s.cohort, m.month, s.visitors
"""

VIEWED_TOGETHER_SQL = """
WITH views AS (SELECT DISTINCT fullVisitorId, visitId, split_part(pagePath, '?', 1) AS product
               FROM session_hits WHERE type = 'PAGE' AND pagePath LIKE '/product/%'),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT fullVisitorId, visitId FROM views)),
viewers AS (SELECT product, count(*) AS n FROM views GROUP BY ALL),
pairs AS (SELECT a.product, b.product AS other, count(*)::BIGINT AS sessions
          FROM views a JOIN views b USING (fullVisitorId, visitId) WHERE a.product <> b.product GROUP BY ALL)
SELECT p.product, p.other, p.sessions, p.sessions / v.n AS share,
       p.sessions * (SELECT n FROM total) / (v.n * o.n) AS lift
FROM pairs p JOIN viewers v ON v.product = p.product JOIN viewers o ON o.product = p.other
"""
