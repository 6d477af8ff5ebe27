"""Packed bundles as an exact round trip, and erasure checked row by row."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

from feedlake.plans import archive
from feedlake.sinks.bundles import plan_bundles, read_bundled, write_bundles
from tests.compare import norm
from tests.helpers import envelopes, post, posts_df

OBJECTS = "name string, content_type string, size long, updated timestamp, data binary"


def test_bundles_hold_every_byte_without_gaps(spark, scratch):
    day = dt.datetime(2024, 3, 1, 12)
    sizes = [0, 3, 99, 100, 101, 450, 0, 7, 100, 60, 60, 60, 1, 0, 33] * 4
    rows = [(f"a/{i}", None if i % 3 else "x", 5, day + dt.timedelta(days=i % 3), os.urandom(n)) for i, n in enumerate(sizes)]
    rows.append(("null", None, 0, day + dt.timedelta(days=9), None))
    objects = spark.createDataFrame(rows, OBJECTS).repartition(3)
    index = plan_bundles(objects, bundle_bytes=100).persist()
    write_bundles(objects, index, f"{scratch}/bundles")
    found = read_bundled(index, f"{scratch}/bundles").collect()
    assert {r["name"]: bytes(r["data"]) for r in found} == {r[0]: r[4] or b"" for r in rows}
    bundles, days = defaultdict(list), defaultdict(set)
    for r in found:
        assert r["size"] == len(r["data"]) and r["bundle"].startswith(str(r["date"]))
        bundles[r["bundle"]].append((r["byte_offset"], r["size"]))
        days[r["date"]].add(r["bundle"])
    for bundle, places in bundles.items():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert os.path.getsize(f"{scratch}/bundles/{bundle}") == end
        assert end < 200 or sum(size > 0 for _, size in places) == 1
    for date, names in days.items():
        assert len(names) <= 1 + sum(r["size"] for r in found if r["date"] == date) / 50


def test_packing_again_replaces_the_bundles(spark, root):
    first = {r["name"]: bytes(r["data"]) for r in archive.pack_archive_by_day(spark, root).collect()}
    want = {r["name"]: bytes(r["data"]) for r in spark.read.parquet(f"{root}/archived_objects.parquet").collect()}
    again = archive.pack_archive_by_day(spark, root)
    assert first == want and again.count() == len(want)


def test_erasure_removes_one_author_and_nothing_else(spark, scratch):
    t = dt.datetime(2024, 3, 1)

    def body(text):
        return text.encode() if isinstance(text, str) else json.dumps(text).encode()
    payloads = [{"author_id": "Ann"}, {"author_id": "ann"}, {"author_id": "Ann "}, '{"author_id": "Ann", "author_id": "Bo"}',
                '{"author_id": "Bo", "author_id": "Ann", "like_count": "wrong"}', {"post": {"author_id": "Ann"}},
                '{"author_id": "Ann"', "", {"author_id": None}]
    posts_df(spark, [post(1, author_id="Ann"), post(1, author_id="Ann"), post(1, author_id="Bo"), post(2, author_id=None)]
             ).write.parquet(f"{scratch}/old/posts.parquet")
    messages = [(str(i), t, body(p)) for i, p in enumerate(payloads)]
    envelopes(spark, messages + messages[:1]).write.parquet(f"{scratch}/old/topic_messages.parquet")
    spark.createDataFrame([(f"o/{i}", "x", 1, t, body(p)) for i, p in enumerate(payloads)], OBJECTS).write.parquet(
        f"{scratch}/old/archived_objects.parquet")
    found = archive.erase_author(spark, f"{scratch}/old", f"{scratch}/new", "Ann")
    assert {(r["store"], r["item"]): r["removed_rows"] for r in found.collect()} == {
        ("posts", post(1)["doc_id"]): 2, ("topic_messages", "0"): 2, ("topic_messages", "4"): 1,
        ("archived_objects", "o/0"): 1, ("archived_objects", "o/4"): 1}
    review = {tuple(r) for r in spark.read.parquet(f"{scratch}/new/review").collect()}
    assert review == {("topic_messages", "6"), ("archived_objects", "o/6")}
    for store, lost in (("posts", 2), ("topic_messages", 3), ("archived_objects", 2)):
        old, new = (Counter(map(norm, spark.read.parquet(f"{scratch}/{side}/{store}.parquet").collect())) for side in ("old", "new"))
        assert not new - old and (old - new).total() == lost
    assert archive.erase_author(spark, f"{scratch}/new", f"{scratch}/third", "Ann").count() == 0
