"""Small made-up inputs for tests."""

from __future__ import annotations

import datetime as dt

from feedlake.schemas import POST_DDL

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def post(i: int, **fields) -> dict:
    """A made-up post row; ``fields`` override the defaults."""
    row = {
        "article_layer": i % 2, "author": f"Author {i}", "author_id": f"user{i % 3}",
        "category": "cat", "comment_count": i, "content": f"Body {i}\nsecond paragraph",
        "created_time": dt.datetime(2024, 1, 1, 0, 0, i % 60),
        "dislike_count": 1, "doc_id": f"{i:032x}",
        "fetched_time": dt.datetime(2024, 1, 2, 0, 0, 0, 5 if i % 2 else 0),
        "image_url": "https://img.example.com/1/2", "like_count": 10 * i,
        "link": "https://www.example.com/a/b.html", "md5_id": f"{1000 + i:032x}",
        "poster": "Poster", "share_count": 2, "source": "NEWS", "tag": "A,B,C,D",
        "title": "A title.", "uid": "uid", "view_count": 3,
    }
    row.update(fields)
    return row


def posts_df(spark, rows: list[dict]):
    names = [c.split(" ")[0] for c in POST_DDL.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], POST_DDL)


def envelopes(spark, items):
    """(message_id, publish_time, data) rows."""
    return spark.createDataFrame(items, "message_id string, publish_time timestamp, data binary")
