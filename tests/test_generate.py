"""Generated posts: value domains and reproducibility."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

AS_OF = dt.datetime(2024, 3, 4, 12, 0, 0)


def _ticks(spark, n=7, partitions=1):
    return spark.createDataFrame([(str(1000 + i),) for i in range(n)], "event_id string") \
        .repartition(partitions)


def test_overrides_and_publishing(spark, scratch):
    from feedlake.functions.posts import parse_posts
    from feedlake.plans.posts import publish_generated_posts
    topic = f"{scratch}/topic"
    fixed = {"source": F.lit("BLOG"), "like_count": F.lit(None).cast("int")}
    publish_generated_posts(spark, topic, 25, overrides=fixed)
    back = publish_generated_posts(spark, topic, 25, overrides=fixed)
    assert back.count() == 50 and back.select("message_id").distinct().count() == 25
    posts = parse_posts(back).where(F.col("reason").isNull()).collect()
    assert len(posts) == 50
    assert {r["source"] for r in posts} == {"BLOG"} and {r["like_count"] for r in posts} == {None}
