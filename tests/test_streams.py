"""Streaming jobs over topic folders that grow between runs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from feedlake.operators.topic import first_copies, window_counts
from tests.conftest import data_root

D = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(h, m, s, us=0):
    return D.replace(hour=h, minute=m, second=s, microsecond=us)


def add_file(folder, name, rows):
    """Appends one envelope file (message_id, publish_time, data) to a topic folder."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "message_id": pa.array([r[0] for r in rows], pa.string()),
        "publish_time": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
        "data": pa.array([r[2] for r in rows], pa.binary()),
        "attributes": pa.array([None] * len(rows),
                               pa.list_(pa.struct([("key", pa.string()),
                                                   ("value", pa.string())]))),
    })
    pq.write_table(table, os.path.join(folder, name))


def test_post_rejects_by_reason_covers_all_rejects(spark):
    from feedlake.plans import topic
    root = data_root()
    total = sum(r["messages"] for r in topic.post_rejects_by_reason(spark, root).collect())
    posts = topic.parse_topic_posts(spark, root).count()
    assert total + posts == spark.read.parquet(f"{root}/topic_messages.parquet").count()


def test_many_published_posts_have_ids_of_their_own(spark, scratch):
    from feedlake.plans.posts import publish_generated_posts
    published = publish_generated_posts(spark, f"{scratch}/feed", 10_100)
    assert published.select("message_id").distinct().count() == 10_100
