"""Post parsing against a plain-Python reading of every payload."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from feedlake.config import use_utc
from feedlake.functions.avro_codec import AVRO_MAGIC, AvroError, read_container
from feedlake.functions.posts import parse_posts
from feedlake.schemas import POST_FIELDS
from tests.compare import norm
from tests.conftest import data_root

TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?")


def _time(text):
    if not TIME.fullmatch(text):
        return None
    text = text[:26]
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


def fully_valid(data: bytes) -> bool:
    """Whether every present post field has its type (a whole, valid post)."""
    if data is None or len(data) == 0:
        return False
    if data[:4] == AVRO_MAGIC:
        try:
            _, records = read_container(data)
        except AvroError:
            return False
        if not records:
            return False
        source = records[0]
    else:
        try:
            source = json.loads(data.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            return False
        if not isinstance(source, dict) or not any(n in source for n, _ in POST_FIELDS):
            return False
    for name, typ in POST_FIELDS:
        value = source.get(name)
        if value is None:
            continue
        if typ == "int" or (typ == "timestamp" and data[:4] == AVRO_MAGIC):
            if not isinstance(value, int) or isinstance(value, bool):
                return False
            if typ == "int" and not -2**31 <= value < 2**31:
                return False
        elif typ == "timestamp":
            if not isinstance(value, str) or _time(value) is None:
                return False
        elif not isinstance(value, str):
            return False
    return True


def expected_post(data: bytes):
    """(format, fields) for a post payload, or None."""
    if data is None or len(data) == 0:
        return None
    if data[:4] == AVRO_MAGIC:
        try:
            _, records = read_container(data)
        except AvroError:
            return None
        if not records:
            return None
        rec, out = records[0], {}
        for name, typ in POST_FIELDS:
            value = rec.get(name)
            if name == "poster" or value is None:
                out[name] = None
            elif typ == "timestamp":
                ok = isinstance(value, int) and not isinstance(value, bool)
                out[name] = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=value) if ok else None
            elif typ == "int":
                ok = isinstance(value, int) and not isinstance(value, bool)
                out[name] = value if ok and -2**31 <= value < 2**31 else None
            else:
                out[name] = value if isinstance(value, str) else None
        return "avro", out
    try:
        obj = json.loads(data.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name, typ in POST_FIELDS:
        value = obj.get(name)
        if typ == "int":
            ok = isinstance(value, int) and not isinstance(value, bool)
            out[name] = value if ok and -2**31 <= value < 2**31 else None
        elif typ == "timestamp":
            out[name] = _time(value) if isinstance(value, str) else None
        else:
            out[name] = value if isinstance(value, str) else None
    return "json", out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,key", [("topic_messages", "message_id"),
                                       ("archived_objects", "name")])
def test_parse_matches_python(spark, scale, table, key):
    df = spark.read.parquet(f"{data_root(scale)}/{table}.parquet").select(key, "data")
    rows = df.collect()
    parsed = {}
    for r in parse_posts(df).collect():
        parsed.setdefault(r[key], []).append(r)
    for r in rows:
        want = expected_post(bytes(r["data"]) if r["data"] is not None else None)
        got = parsed[r[key]][0]
        raw = bytes(r["data"]) if r["data"] is not None else None
        assert (got["reason"] is None) == fully_valid(raw), (r[key], got["reason"])
        if want is None:
            assert got["format"] is None, (r[key], got["reason"])
            continue
        fmt, fields = want
        assert got["format"] == fmt, (r[key], got["reason"])
        assert {n: norm(got[n]) for n, _ in POST_FIELDS} == \
            {n: norm(v) for n, v in fields.items()}, r[key]


def test_only_top_level_fields_decide(spark):
    use_utc(spark)
    bodies = [b'{"author":"a","meta":{"author":5}}', b'{"x":{"author":"a"}}', b'{"author":"a","author":"b"}',
              b'{"author":"a"}{"author":"b"}', b'{"author":5,"like_count":"x"}', b'{"author":null,"like_count":2.5}',
              b'{"created_time":"2024-01-02 03:04:05.1234567"}', b'{"like_count":3000000000}', b'{"tag":["a"]}', b'{}']
    rows = parse_posts(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, data binary"))
    got = {r["i"]: (r["author"], r["reason"]) for r in rows.collect()}
    assert [got[i] for i in range(10)] == [
        ("a", None), (None, "no post fields"), ("b", None), (None, "not a json object"),
        (None, "wrong type: like_count"), (None, "wrong type: like_count"), (None, None),
        (None, "wrong type: like_count"), (None, "wrong type: tag"), (None, "no post fields")]
