"""Reports over the post table.

Group keys are compared exactly (case and surrounding spaces matter) and a
null key forms its own group, which is what ``groupBy`` does.  Counts always
include repeated rows.  All aggregations are partial-then-final, so the one
author holding a tenth of the rows is combined inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.wordcount import count_words, top_ranked
from feedlake.schemas import COUNTERS, POST_COLUMNS


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def engagement_by_source(posts: DataFrame) -> DataFrame:
    """Per source (exact, null its own group): rows, sums of non-null counters, rows with
    any null counter and the mean like_count."""
    any_null = F.lit(False)
    for c in COUNTERS:
        any_null = any_null | F.col(c).isNull()
    return posts.groupBy("source").agg(
        F.count(F.lit(1)).alias("posts"),
        _sum0("like_count").alias("likes"),
        _sum0("dislike_count").alias("dislikes"),
        _sum0("comment_count").alias("comments"),
        _sum0("share_count").alias("shares"),
        _sum0("view_count").alias("views"),
        F.count_if(any_null).alias("rows_with_null_counter"),
        F.avg("like_count").alias("avg_likes"))


def top_authors_by_likes(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` author_ids with the most likes (ties by id), with their rows."""
    totals = (posts.where(F.col("author_id").isNotNull())
                   .groupBy("author_id")
                   .agg(F.count(F.lit(1)).alias("posts"), _sum0("like_count").alias("total_likes")))
    return top_ranked(totals, k, [F.col("total_likes").desc(), F.col("author_id").asc()],
                      ["author_id", "posts", "total_likes"])


def daily_volume(posts: DataFrame) -> DataFrame:
    """Rows and distinct non-null doc_ids per UTC creation date and source."""
    return (posts.groupBy(F.to_date("created_time").alias("date"), "source")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count_distinct("doc_id").alias("distinct_docs")))


def fetch_before_create(posts: DataFrame) -> DataFrame:
    """Per source: rows, rows with both times, rows fetched before creation and that share."""
    both = F.col("fetched_time").isNotNull() & F.col("created_time").isNotNull()
    first = both & (F.col("fetched_time") < F.col("created_time"))
    return (posts.groupBy("source")
                 .agg(F.count(F.lit(1)).alias("posts"), F.count_if(both).alias("comparable"),
                      F.count_if(first).alias("fetched_first"))
                 .withColumn("share", F.try_divide(F.col("fetched_first").cast("double"),
                                                   F.col("comparable"))))


def tag_frequency(posts: DataFrame) -> DataFrame:
    """Per comma-separated tag item (exact, empty ones skipped): occurrences and distinct
    doc_ids."""
    items = (posts.where(F.col("tag").isNotNull())
                  .select("doc_id", F.explode(F.split("tag", ",", -1)).alias("tag"))
                  .where(F.length("tag") > 0))
    return items.groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"),
                                    F.count_distinct("doc_id").alias("posts"))


def content_word_count(posts: DataFrame) -> DataFrame:
    """Unicode word frequencies over all post bodies, repeated rows included."""
    return count_words(posts, "content")


def like_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source: exact value count and approximate p50/p90 of like_count.

    ``percentile_approx`` returns values present in the data with rank error
    at most ``n / accuracy``, well inside one percent.
    """
    q = F.percentile_approx("like_count", [0.5, 0.9], accuracy)
    return (posts.where(F.col("like_count").isNotNull())
                 .groupBy("source")
                 .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                 .select("source", "n", F.col("q")[0].cast("int").alias("p50"),
                         F.col("q")[1].cast("int").alias("p90")))


def duplicate_rows(posts: DataFrame) -> DataFrame:
    """Rows occurring more than once with all 21 fields equal."""
    return (posts.groupBy(*POST_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                 .where(F.col("copies") > 1)
                 .select("doc_id", "md5_id", "fetched_time", "copies"))


def md5_collisions(posts: DataFrame) -> DataFrame:
    """md5_id values carried by at least two distinct doc_ids.

    (md5_id, doc_id) pairs are reduced first, shuffling on both columns, so
    repeated rows never reach the second aggregation; it then lists each
    key's distinct doc_ids, which is the report itself.
    """
    pairs = (posts.where(F.col("md5_id").isNotNull() & F.col("doc_id").isNotNull())
                  .groupBy("md5_id", "doc_id").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("md5_id")
                 .agg(F.count(F.lit(1)).alias("n_doc_ids"), F.sum("n").alias("n_rows"),
                      F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
                 .where(F.col("n_doc_ids") >= 2)
                 .select("md5_id", "doc_ids", F.col("n_doc_ids").cast("bigint"),
                         F.col("n_rows").cast("bigint")))


_HEX32 = r"\A[0-9a-f]{32}\z"


def violations(posts: DataFrame) -> DataFrame:
    """Adds ``violations``: sorted names of the domain rules a row breaks."""
    counter_bad = F.lit(False)
    for c in COUNTERS:
        counter_bad = counter_bad | F.coalesce((F.col(c) < 0) | (F.col(c) > 999), F.lit(False))
    missing = F.lit(False)
    for c in POST_COLUMNS:
        if c not in COUNTERS:
            missing = missing | F.col(c).isNull()
    bad_id = (~F.coalesce(F.col("doc_id").rlike(_HEX32), F.lit(True))
              | ~F.coalesce(F.col("md5_id").rlike(_HEX32), F.lit(True)))
    rules = [  # in ascending name order
        ("bad_id", bad_id),
        ("counter", counter_bad),
        ("layer", F.coalesce(~F.col("article_layer").isin(0, 1), F.lit(True))),
        ("missing", missing),
        ("source", F.coalesce(~F.col("source").isin("NEWS", "FORUM", "BLOG"), F.lit(True))),
        ("too_long", F.coalesce(F.length("content") > 2000, F.lit(False))),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    return posts.withColumn("violations", broken)

