"""Avro containers in columns, post parsing and post encodings."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from feedlake.functions.avro_codec import AvroError, avro_first_record, avro_records, \
    read_container
from feedlake.functions.posts import parse_posts, post_json, wire_columns
from feedlake.plans.posts import encode_posts_as_avro
from feedlake.schemas import POST_COLUMNS, WIRE_COLUMNS, avro_post_schema
from feedlake.sinks.files import read_avro
from tests.helpers import envelopes, post, posts_df

ODD = [post(1), post(2, like_count=None, author="陳家豪", content="第一行\n第二行"),
       post(3, md5_id="00000000000000000000000000000abc"),
       post(4, md5_id="00000000000000000000000000000abc", source="news "),
       post(5, content="x" * 2500, comment_count=None, view_count=None)]


def _containers(spark, folder, codec="uncompressed", per_file=1):
    wire = posts_df(spark, ODD).coalesce(1).select(*wire_columns())
    (wire.write.format("org.apache.spark.sql.avro.AvroFileFormat").mode("overwrite")
         .option("avroSchema", avro_post_schema()).option("compression", codec)
         .option("maxRecordsPerFile", per_file).save(folder))
    return [open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder))
            if f.endswith(".avro")]


def test_container_reader_matches_spark_reader(spark, scratch):
    blobs = _containers(spark, f"{scratch}/avro")
    assert len(blobs) == len(ODD)
    ours = sorted((rec for blob in blobs for rec in read_container(blob)[1]),
                  key=lambda r: r["doc_id"])
    theirs = sorted((r.asDict() for r in read_avro(spark, f"{scratch}/avro").collect()),
                    key=lambda r: r["doc_id"])
    assert ours == theirs


def test_deflate_and_multi_record_containers(spark, scratch):
    blobs = _containers(spark, f"{scratch}/avro", codec="deflate", per_file=100)
    records = [rec for blob in blobs for rec in read_container(blob)[1]]
    assert sorted(r["doc_id"] for r in records) == sorted(p["doc_id"] for p in ODD)


def test_broken_containers_are_rejected(spark, scratch):
    blob = _containers(spark, f"{scratch}/avro")[0]
    # Deliberately damaged copies, made up for the test: cut short, wrong
    # sync marker, header only.
    for broken in (blob[:-5], blob[:-16] + b"x" * 16, blob[:30]):
        try:
            read_container(broken)
            raise AssertionError("accepted a broken container")
        except AvroError:
            pass
    df = envelopes(spark, [("1", dt.datetime(2024, 3, 1), blob[:-5]),
                           ("2", dt.datetime(2024, 3, 1), blob)])
    rows = df.select(avro_records(F.col("data")).alias("r"),
                     avro_first_record(F.col("data")).alias("f")).collect()
    assert rows[0]["r"]["error"] == "truncated" and rows[0]["r"]["records"] == []
    assert rows[1]["r"]["error"] is None and rows[1]["f"]["n_records"] == 1


def test_parse_json_and_avro_posts(spark, scratch):
    posts = posts_df(spark, ODD)
    blobs = _containers(spark, f"{scratch}/avro")
    payloads = [bytes(r[0]) for r in posts.select(post_json(posts)).collect()]
    t = dt.datetime(2024, 3, 1)
    items = [(f"j{i}", t, p) for i, p in enumerate(payloads)]
    items += [(f"a{i}", t, b) for i, b in enumerate(blobs)]
    # Made-up non-post bodies: ticks, truncated JSON, wrong types, bad bytes.
    items += [("x1", t, b"Hello!"), ("x2", t, b'{"author": "a"'), ("x3", t, b""),
              ("x4", t, b'{"like_count": "12"}'), ("x5", t, b'{"created_time": "yesterday"}'),
              ("x6", t, b'{"other": 1}'), ("x7", t, b"a\xff"), ("x8", t, b'{"author": 5}'),
              ("x9", t, b'{"like_count": 1.5}'), ("x10", t, b'{"author": "a"} trailing')]
    parsed = parse_posts(envelopes(spark, items)).collect()
    by_id = {r["message_id"]: r for r in parsed}
    for i, original in enumerate(ODD):
        row = by_id[f"j{i}"]
        assert row["reason"] is None and row["format"] == "json"
        assert {c: row[c] for c in POST_COLUMNS} == original
    avro_rows = [by_id[f"a{i}"] for i in range(len(blobs))]
    assert all(r["reason"] is None and r["format"] == "avro" and r["poster"] is None
               for r in avro_rows)
    assert sorted(r["doc_id"] for r in avro_rows) == sorted(p["doc_id"] for p in ODD)
    # A wrong-typed field is null; the object stays readable as json.
    assert by_id["x4"]["format"] == "json" and by_id["x4"]["like_count"] is None
    assert by_id["x8"]["author"] is None and by_id["x1"]["format"] is None
    reasons = {k: by_id[k]["reason"] for k in by_id if k.startswith("x")}
    assert reasons == {"x1": "not a json object", "x2": "not a json object",
                       "x3": "empty payload", "x4": "wrong type: like_count",
                       "x5": "unreadable time: created_time", "x6": "no post fields",
                       "x7": "invalid utf-8", "x8": "wrong type: author",
                       "x9": "wrong type: like_count", "x10": "not a json object"}


def test_post_json_keeps_all_keys(spark):
    posts = posts_df(spark, ODD)
    for row, original in zip(posts.select(post_json(posts)).collect(), ODD):
        obj = json.loads(bytes(row[0]).decode("utf-8"))
        assert list(obj) == POST_COLUMNS
        assert obj["like_count"] == original["like_count"]
        assert obj["content"] == original["content"]
        ts = original["fetched_time"]
        text = ts.strftime("%Y-%m-%d %H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond
                                                   else "")
        assert obj["fetched_time"] == text


def test_avro_sink_rejects_rows_with_nulls(spark, scratch):
    rows = ODD + [post(9, author=None)]
    encode_posts_as_avro(posts_df(spark, rows), f"{scratch}/avro", f"{scratch}/rejects")
    back = read_avro(spark, f"{scratch}/avro").select(*WIRE_COLUMNS)
    assert back.count() == len(ODD)
    rejects = spark.read.parquet(f"{scratch}/rejects").collect()
    assert [r["null_fields"] for r in rejects] == [["author"]]
    files = [f for f in os.listdir(f"{scratch}/avro") if f.endswith(".avro")]
    counts = [len(read_container(open(f"{scratch}/avro/{f}", "rb").read())[1]) for f in files]
    assert sum(counts) == len(ODD) and max(counts) == 1


def test_containers_carry_the_record_schema(spark, scratch):
    encode_posts_as_avro(posts_df(spark, ODD), f"{scratch}/avro", f"{scratch}/rejects",
                         namespace="demo.feed")
    files = [f for f in os.listdir(f"{scratch}/avro") if f.endswith(".avro")]
    schema, records = read_container(open(f"{scratch}/avro/{files[0]}", "rb").read())
    assert (schema["name"], schema["namespace"]) == ("social_media", "demo.feed")
    assert [f["name"] for f in schema["fields"]] == WIRE_COLUMNS
    types = {f["name"]: f["type"] for f in schema["fields"]}
    assert types["like_count"] == ["int", "null"] and types["created_time"] == "long"
    assert types["author"] == "string" and types["article_layer"] == "int"


@pytest.mark.parametrize("per_file", [1, 4])
def test_small_containers_need_no_other_files(spark, scratch, per_file):
    numbers = [0, -1, 63, -64, 64, 2**31 - 1, -2**31, None]
    rows = [post(i, like_count=n, content="é漢" * i) for i, n in enumerate(numbers * 5)]
    posts = posts_df(spark, rows)
    for _ in range(2):  # a second run replaces the first
        encode_posts_as_avro(posts, f"{scratch}/avro", f"{scratch}/rejects", records_per_file=per_file)
    back = read_avro(spark, f"{scratch}/avro").select(*WIRE_COLUMNS)
    assert sorted(back.collect(), key=str) == sorted(posts.select(*wire_columns()).collect(), key=str)
    files = os.listdir(f"{scratch}/avro")
    counts = [len(read_container(open(f"{scratch}/avro/{f}", "rb").read())[1]) for f in files if f.endswith(".avro")]
    assert max(counts) == per_file and sum(counts) == len(rows)
    assert len(files) <= len(counts) + 3


def test_no_posts_give_an_empty_table(spark, scratch):
    encode_posts_as_avro(posts_df(spark, []), f"{scratch}/avro", f"{scratch}/rejects")
    back = read_avro(spark, f"{scratch}/avro")
    assert back.columns == WIRE_COLUMNS and back.count() == 0
