"""Windows, shards, labels, de-duplication and the late-message report."""

from __future__ import annotations

import datetime as dt

import pytest
from feedlake.operators import topic as ops
from feedlake.plans.topic import window_shard_batches
from tests.helpers import envelopes

D = dt.datetime(2024, 1, 1)


def at(h, m, s, us=0):
    return D.replace(hour=h, minute=m, second=s, microsecond=us)


BOUNDARY = [("a", at(0, 0, 10), b"a"), ("b", at(0, 0, 59, 999999), b"b"),
            ("c", at(0, 1, 0), b"c"), ("d", at(0, 3, 0), b"d"), ("e", at(0, 5, 0), b"e"),
            ("late", at(0, 0, 30), b"late"), ("f", at(0, 7, 0), b"f"),
            ("z", at(23, 59, 59, 999999), b"z"), ("bad", at(0, 0, 1), b"\xff")]


def test_window_boundaries_and_counts(spark):
    df = envelopes(spark, BOUNDARY)
    got = {r["window_start"]: r["messages"] for r in ops.window_counts(df, 60).collect()}
    assert got[at(0, 0, 0)] == 4  # a, b, late, bad
    assert got[at(0, 1, 0)] == 1 and got[at(23, 59, 0)] == 1
    assert sum(got.values()) == len(BOUNDARY)


def test_windowed_lines(spark):
    rows, rejects = ops.windowed_lines(envelopes(spark, BOUNDARY), 60, 5, "out")
    rows = {r["message_id"]: r for r in rows.collect()}
    assert [r["message_id"] for r in rejects.collect()] == ["bad"]
    assert rows["b"]["line"] == "b,2024-01-01 00:00:59.999999"
    assert rows["z"]["file_name"].startswith("out-23:59-00:00-")
    assert all(0 <= r["shard"] < 5 for r in rows.values())
    again, _ = ops.windowed_lines(envelopes(spark, BOUNDARY).repartition(3), 60, 5, "out")
    assert {r["message_id"]: r["shard"] for r in again.collect()} == \
        {k: r["shard"] for k, r in rows.items()}


def test_label_collisions_across_days(spark):
    items = [("1", at(10, 0, 5), b"x"), ("2", at(10, 0, 6), b"y"),
             ("3", at(10, 0, 7) + dt.timedelta(days=1), b"z"),
             ("4", at(11, 0, 0), b"w")]
    got = ops.label_collisions(envelopes(spark, items), 60).collect()
    assert [(r["label"], r["windows"], r["messages"]) for r in got] == [("10:00-10:01", 2, 3)]


def test_first_copies_prefers_earliest_then_smallest_bytes(spark):
    items = [("1", at(0, 0, 2), b"\x80"), ("1", at(0, 0, 1), b"\x90"), ("1", at(0, 0, 1), b"\x7f"),
             ("2", at(0, 0, 1), b"b"), ("3", at(0, 0, 1), b"b")]
    got = sorted(tuple(r) for r in ops.first_copies(envelopes(spark, items)).collect())
    assert got == [("1", at(0, 0, 1), b"\x7f"), ("2", at(0, 0, 1), b"b"),
                   ("3", at(0, 0, 1), b"b")]


def test_window_shard_batches_keep_every_message(spark, scratch):
    items = [(str(i), at(0, i % 3, i % 60), f"m{i}".encode()) for i in range(200)]
    envelopes(spark, items).write.parquet(f"{scratch}/topic_messages.parquet")
    batches = window_shard_batches(spark, scratch, 60, 4).collect()
    assert sum(r["n"] for r in batches) == 200
    small = window_shard_batches(spark, scratch, 60, 1, parts=10).collect()
    assert sum(r["n"] for r in small) == 200 and max(r["n"] for r in small) <= 30
    assert len(small) >= 20
    assert {r["part"] for r in small} == set(range(10))
    for r in batches:
        times = [m["publish_time"] for m in r["messages"]]
        assert times == sorted(times) and r["window_start"] <= times[0]


def test_unwrap_and_archive_by_date(spark):
    events = spark.createDataFrame([
        ("1", at(0, 0, 1), "p", "projects/x/topics/post_feed", "SGVsbG8h"),
        ("1", at(0, 0, 1), "p", "projects/x/topics/post_feed", "SGVsbG8h"),
        ("2", at(23, 59, 59), "p", "projects/x/topics/post_feed", "S"),
        ("3", at(0, 0, 2), "p", "projects/x/topics/minute_tick", "cHVibGlzaCBtZXNzYWdlIQ=="),
        ("4", at(0, 0, 3), "p", "projects/x/topics/post_feed", ""),
    ], "event_id string, event_time timestamp, event_type string, resource string, data string")
    objects, rejects = ops.archive_by_date(events)
    got = {r["object_name"]: bytes(r["data"]) for r in objects.collect()}
    assert got == {"events-by-date/2024-01-01/1": b"Hello!", "events-by-date/2024-01-01/4": b""}
    assert [r["event_id"] for r in rejects.collect()] == ["2"]
    flags = [r["ok"] for r in ops.unwrap_push_events(events).orderBy("event_id").collect()]
    assert flags == [True, True, False, True, True]


def test_batches_of_a_busy_window_stay_small(spark, scratch):
    start = dt.datetime(2024, 3, 1)
    rows = [(str(i), start, b"x" * 68) for i in range(5000)] + [("q", start + dt.timedelta(minutes=1), b"quiet")]
    envelopes(spark, rows).write.parquet(f"{scratch}/topic_messages.parquet")
    found = window_shard_batches(spark, scratch, batch_bytes=10_000).collect()
    assert sum(r["n"] for r in found) == 5001
    assert max(r["n"] for r in found) <= 150                                      # about 100 of 100 bytes each
    assert [(r["part"], r["messages"][0]["body"]) for r in found if r["window_start"] != start] == [(0, "quiet")]
