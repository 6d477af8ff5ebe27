"""Strict UTF-8, strict base64, payload kinds and post time text."""

from __future__ import annotations

import base64
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.config import use_utc
from feedlake.functions.payloads import (base64_ok, base64_payload, parse_time_text,
                                         payload_kind, time_text, utf8_text)


def test_base64_rules(spark):
    cases = [("SGVsbG8h", b"Hello!"), ("SGk", None), ("SG!k=", b"Hi"), ("S", None),
             ("", b""), (None, None), ("SGVs\r\nbG8h", b"Hello!"), ("SG k=", b"Hi"),
             ("SGk==", None), ("S=Gk", None), ("SGVsbA==", b"Hell"), ("SGVsbA=", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d string")
    got = df.select(base64_payload(F.col("d")), base64_ok(F.col("d"))).collect()
    for (text, want), row in zip(cases, got):
        assert (bytes(row[0]) if row[0] is not None else None) == want, text
        assert row[1] == (want is not None), text


@settings(max_examples=30, deadline=None)
@given(st.binary(max_size=40))
def test_base64_round_trip(spark_session_cache, data):
    spark = spark_session_cache
    text = base64.b64encode(data).decode()
    row = spark.createDataFrame([(text,)], "d string").select(base64_payload(F.col("d"))).first()
    assert bytes(row[0]) == data


def test_utf8_matches_python(spark):
    samples = [b"a\xff", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf5\x80\x80\x80", b"\xef\xbb\xbfhi",
               b"\xf0\x9f\x98\x80", b"", b"\xe4\xb8", b"ok\r\n", b"\xe4\xb8\xad", b"\x00",
               b"\xf4\x90\x80\x80", b"\xe0\x80\xaf", b"caf\xc3\xa9"]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    got = [r[0] for r in df.select(utf8_text(F.col("b"))).collect()]
    for raw, text in zip(samples, got):
        try:
            want = raw.decode("utf-8")
        except UnicodeDecodeError:
            want = None
        assert text == want, raw


def test_payload_kinds(spark):
    cases = [(b"", "empty"), (b"Obj\x01rest", "avro"), (b"a\xff", "invalid_utf8"),
             (b' {"a": 1}\n', "json"), (b'{"a": 1} x', "text"), (b"Hello!", "text"),
             (b'{"a": 1', "text"), (b"[1, 2]", "text"), (b'"s"', "text"),
             ('{"t": "中"}'.encode(), "json"), (b'{"a": 1}{"b": 2}', "text"), (b'{"a": 1}, {"b": 2}', "text"),
             (b'{"a": 1, "a": 2}', "json"), (b'{"a": "}"} ', "json"), (b'{"a": 1},"#end"', "text")]
    use_utc(spark)
    df = spark.createDataFrame([(c,) for c, _ in cases], "b binary")
    got = [r[0] for r in df.select(payload_kind(F.col("b"))).collect()]
    assert got == [k for _, k in cases]


def test_time_text_round_trip(spark):
    times = [dt.datetime(2021, 1, 2, 3, 4, 5), dt.datetime(2024, 2, 29, 23, 59, 59, 120)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = df.select(time_text(F.col("t")).alias("s")).select(
        "s", parse_time_text(F.col("s")).alias("back")).collect()
    assert [r["s"] for r in got] == ["2021-01-02 03:04:05", "2024-02-29 23:59:59.000120"]
    assert [r["back"] for r in got] == times
    bad = spark.createDataFrame([("2021-01-02T03:04:05",), ("2021-13-02 03:04:05",),
                                 ("2021-01-02 03:04:05.1234567",), ("2021-01-02 03:04:05.5",)],
                                "s string")
    parsed = [r[0] for r in bad.select(parse_time_text(F.col("s"))).collect()]
    assert parsed[:2] == [None, None]
    assert parsed[2] == dt.datetime(2021, 1, 2, 3, 4, 5, 123456)
    assert parsed[3] == dt.datetime(2021, 1, 2, 3, 4, 5, 500000)


def python_base64(text):
    """The decoding rule in plain Python: drop foreign characters, then
    require standard base64 with padding only at the end."""
    if text is None:
        return None
    kept = "".join(ch for ch in text if ch.isascii() and (ch.isalnum() or ch in "+/="))
    if len(kept) % 4 or "=" in kept.rstrip("="):
        return None
    if len(kept) - len(kept.rstrip("=")) > 2:
        return None
    try:
        return base64.b64decode(kept, validate=True)
    except ValueError:
        return None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.text(alphabet="ABCDEFGHabcdefgh0123456789+/=\r\n !é-_.", max_size=24),
    st.binary(max_size=18).map(lambda b: base64.b64encode(b).decode()),
    st.binary(max_size=18).map(lambda b: base64.encodebytes(b).decode())),
    min_size=1, max_size=12))
def test_base64_rule_matches_python(spark_session_cache, texts):
    df = spark_session_cache.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(base64_payload(F.col("d"))).collect()]
    assert [bytes(g) if g is not None else None for g in got] == [python_base64(t) for t in texts]
