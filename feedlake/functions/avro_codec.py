"""Avro object containers held in a binary column.

Messages and archived objects carry whole Avro object containers (header with
the writer schema, then data blocks), one per payload.  Spark reads Avro
*files*, but a container inside a column needs decoding where it lies.  This
module holds a small reader of the container format (null and deflate
codecs, every Avro type) used inside an Arrow-batched pandas UDF; everything
around it - selecting rows, typing the fields, routing rejects - stays in
Spark SQL.  The UDF returns JSON that ``from_json`` types on the JVM side.
Flat records are also written as containers here, for files of few records.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.schemas import TIME_FIELDS, WIRE_FIELDS

AVRO_MAGIC = b"Obj\x01"
_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


class AvroError(ValueError):
    """A container that cannot be read in full."""


class _Buffer:
    __slots__ = ("data", "pos")

    def __init__(self, data: bytes):
        self.data = data
        self.pos = 0

    def take(self, n: int) -> bytes:
        end = self.pos + n
        if n < 0 or end > len(self.data):
            raise AvroError("truncated")
        out = self.data[self.pos:end]
        self.pos = end
        return out

    def long(self) -> int:
        data, pos, shift, acc = self.data, self.pos, 0, 0
        while True:
            if pos >= len(data):
                raise AvroError("truncated")
            byte = data[pos]
            pos += 1
            acc |= (byte & 0x7F) << shift
            if not byte & 0x80:
                break
            shift += 7
            if shift > 63:
                raise AvroError("bad varint")
        self.pos = pos
        return (acc >> 1) ^ -(acc & 1)


def _compile(schema, names: dict, namespace: str | None = None):
    """Turns a parsed schema into nested tuples the decoder walks."""
    if isinstance(schema, str):
        if schema in _PRIMITIVES:
            return ("p", schema)
        full = schema if "." in schema or not namespace else f"{namespace}.{schema}"
        key = full if full in names else schema
        if key not in names:
            raise AvroError(f"unknown type {schema}")
        return ("ref", names, key)
    if isinstance(schema, list):
        return ("union", [_compile(s, names, namespace) for s in schema])
    kind = schema.get("type")
    if isinstance(kind, (dict, list)):
        return _compile(kind, names, namespace)
    if kind in _PRIMITIVES:
        return ("p", kind)
    if kind in ("record", "error", "enum", "fixed"):
        name = schema["name"]
        ns = schema.get("namespace", namespace)
        full = name if "." in name or not ns else f"{ns}.{name}"
        if kind == "enum":
            node = ("enum", list(schema["symbols"]))
        elif kind == "fixed":
            node = ("fixed", int(schema["size"]))
        else:
            node = ["record", []]
        names[full] = node
        names.setdefault(name, node)
        if kind in ("record", "error"):
            child_ns = full.rsplit(".", 1)[0] if "." in full else None
            node[1].extend((f["name"], _compile(f["type"], names, child_ns))
                           for f in schema["fields"])
        return node
    if kind == "array":
        return ("array", _compile(schema["items"], names, namespace))
    if kind == "map":
        return ("map", _compile(schema["values"], names, namespace))
    raise AvroError(f"unsupported type {kind}")


def _decode(node, buf: _Buffer):
    kind = node[0]
    if kind == "p":
        t = node[1]
        if t in ("int", "long"):
            return buf.long()
        if t == "string":
            try:
                return buf.take(buf.long()).decode("utf-8")
            except UnicodeDecodeError as exc:
                raise AvroError("invalid utf-8 string") from exc
        if t == "null":
            return None
        if t == "boolean":
            return buf.take(1) != b"\x00"
        if t == "bytes":
            return bytes(buf.take(buf.long()))
        if t == "float":
            return struct.unpack("<f", buf.take(4))[0]
        return struct.unpack("<d", buf.take(8))[0]
    if kind == "record":
        return {name: _decode(child, buf) for name, child in node[1]}
    if kind == "ref":
        return _decode(node[1][node[2]], buf)
    if kind == "union":
        index = buf.long()
        if not 0 <= index < len(node[1]):
            raise AvroError("bad union index")
        return _decode(node[1][index], buf)
    if kind in ("array", "map"):
        out = [] if kind == "array" else {}
        while True:
            n = buf.long()
            if n == 0:
                return out
            if n < 0:
                n = -n
                buf.long()
            for _ in range(n):
                if kind == "array":
                    out.append(_decode(node[1], buf))
                else:
                    key = buf.take(buf.long()).decode("utf-8", "replace")
                    out[key] = _decode(node[1], buf)
    if kind == "enum":
        index = buf.long()
        if not 0 <= index < len(node[1]):
            raise AvroError("bad enum index")
        return node[1][index]
    return bytes(buf.take(node[1]))


def read_container(data: bytes) -> tuple[dict, list]:
    """Writer schema and all records of one container; raises AvroError."""
    buf = _Buffer(bytes(data))
    if buf.take(4) != AVRO_MAGIC:
        raise AvroError("not an avro container")
    meta: dict[str, bytes] = {}
    while True:
        n = buf.long()
        if n == 0:
            break
        if n < 0:
            n = -n
            buf.long()
        for _ in range(n):
            key = buf.take(buf.long()).decode("utf-8", "replace")
            meta[key] = buf.take(buf.long())
    sync = buf.take(16)
    try:
        schema = json.loads(meta["avro.schema"])
    except (KeyError, ValueError) as exc:
        raise AvroError("missing or invalid writer schema") from exc
    codec = meta.get("avro.codec", b"null").decode("ascii", "replace")
    if codec not in ("null", "deflate"):
        raise AvroError(f"unsupported codec {codec}")
    root = _compile(schema, {})
    records = []
    while buf.pos < len(buf.data):
        count = buf.long()
        block = buf.take(buf.long())
        if codec == "deflate":
            try:
                block = zlib.decompress(block, -15)
            except zlib.error as exc:
                raise AvroError("corrupt deflate block") from exc
        inner = _Buffer(block)
        for _ in range(count):
            records.append(_decode(root, inner))
        if inner.pos != len(block):
            raise AvroError("block size mismatch")
        if buf.take(16) != sync:
            raise AvroError("wrong sync marker")
    return schema, records


_INT_WIRE = {n for n, t in WIRE_FIELDS if t in ("int", "bigint")}


def _wire_record(record) -> dict:
    """The 20 wire fields of one record; ``bad_field`` names a field of wrong type."""
    out: dict = {}
    bad = None
    if not isinstance(record, dict):
        return {"bad_field": "(record)"}
    for name, _ in WIRE_FIELDS:
        value = record.get(name)
        if value is None:
            out[name] = None
        elif name in _INT_WIRE:
            ok = isinstance(value, int) and not isinstance(value, bool)
            if ok and name not in TIME_FIELDS and not -2**31 <= value < 2**31:
                ok = False
            out[name] = value if ok else None
            bad = bad or (None if ok else name)
        else:
            ok = isinstance(value, str)
            out[name] = value if ok else None
            bad = bad or (None if ok else name)
    out["bad_field"] = bad
    return out


def _containers_to_json(payloads: pd.Series) -> pd.Series:
    results = []
    for payload in payloads:
        if payload is None:
            results.append(None)
            continue
        try:
            _, records = read_container(payload)
            results.append(json.dumps({"error": None,
                                       "records": [_wire_record(r) for r in records]}))
        except (AvroError, RecursionError, KeyError, TypeError, ValueError) as exc:
            results.append(json.dumps({"error": str(exc) or type(exc).__name__,
                                       "records": []}))
    return pd.Series(results, dtype=object)


# Nondeterministic only as an optimization barrier (see ``_first_udf``).
_containers_udf = F.pandas_udf(_containers_to_json, T.StringType()).asNondeterministic()

RECORDS_DDL = ("struct<error: string, records: array<struct<"
               + ", ".join(f"{n}: {t}" for n, t in WIRE_FIELDS)
               + ", bad_field: string>>>")


_FIRST_TYPE = T.StructType(
    [T.StructField("error", T.StringType()), T.StructField("n_records", T.IntegerType()),
     T.StructField("bad_field", T.StringType())]
    + [T.StructField(n, T.LongType() if t == "bigint" else
                     T.IntegerType() if t == "int" else T.StringType())
       for n, t in WIRE_FIELDS])


def _first_records(payloads: pd.Series) -> pd.DataFrame:
    columns: dict[str, list] = {f.name: [] for f in _FIRST_TYPE.fields}
    for payload in payloads:
        row: dict = {}
        if payload is not None:
            try:
                _, records = read_container(payload)
                row["n_records"] = len(records)
                if records:
                    row.update(_wire_record(records[0]))
            except (AvroError, RecursionError, KeyError, TypeError, ValueError) as exc:
                row = {"error": str(exc) or type(exc).__name__, "n_records": 0}
        for name, values in columns.items():
            values.append(row.get(name))
    out = {}
    for f in _FIRST_TYPE.fields:
        if isinstance(f.dataType, T.IntegerType):
            out[f.name] = pd.array(columns[f.name], dtype="Int32")
        elif isinstance(f.dataType, T.LongType):
            out[f.name] = pd.array(columns[f.name], dtype="Int64")
        else:
            out[f.name] = pd.Series(columns[f.name], dtype=object)
    return pd.DataFrame(out)


# Marked nondeterministic only as an optimization barrier: it keeps Catalyst
# from copying the call (and everything built on it) into pushed-down
# filters, so each payload is decoded once.
_first_udf = F.pandas_udf(_first_records, _FIRST_TYPE).asNondeterministic()


def is_avro_container(data: Column) -> Column:
    """True when the bytes start with the container magic ``4F 62 6A 01``."""
    return F.coalesce(F.substring(data, 1, 4) == F.lit(AVRO_MAGIC), F.lit(False))


def avro_records(data: Column) -> Column:
    """``struct<error, records: array<wire record>>`` for container payloads.

    Rows that are not containers give null without entering Python.
    """
    decoded = _containers_udf(F.when(is_avro_container(data), data))
    return F.from_json(decoded, RECORDS_DDL)


def avro_first_record(data: Column, is_container: Column | None = None) -> Column:
    """``struct<error, n_records, bad_field, 20 wire fields>`` of the first
    record of container payloads; all fields null for other rows.

    ``is_container`` may pass a precomputed container test for ``data``.
    """
    test = is_avro_container(data) if is_container is None else is_container
    return _first_udf(F.when(test, data))


def _long_bytes(value: int) -> bytes:
    value = (value << 1) ^ (value >> 63)
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    out.append(value)
    return bytes(out)


def _text_bytes(value: str | bytes) -> bytes:
    data = value.encode() if isinstance(value, str) else value
    return _long_bytes(len(data)) + data


def _encoder(kind) -> Callable[[object], bytes]:
    """Encodes values of an int, long or string field, or of its union with null."""
    if isinstance(kind, list):
        null = kind.index("null")
        value_kind = _encoder(kind[1 - null])
        empty, filled = _long_bytes(null), _long_bytes(1 - null)
        return lambda value: empty if value is None else filled + value_kind(value)
    return {"int": _long_bytes, "long": _long_bytes, "string": _text_bytes}[kind]


def _container_batches(batches: Iterator[pa.RecordBatch], schema_json: str, records: int,
                       run: str) -> Iterator[pa.RecordBatch]:
    fields = json.loads(schema_json)["fields"]
    encoders = [_encoder(f["type"]) for f in fields]
    sync, part, number = uuid.uuid4().bytes, TaskContext.get().partitionId(), 0
    header = b"".join([AVRO_MAGIC, _long_bytes(2), _text_bytes("avro.schema"), _text_bytes(schema_json),
                       _text_bytes("avro.codec"), _text_bytes("null"), _long_bytes(0), sync])
    for batch in batches:
        names, data = [], []
        for row in zip(*(batch.column(f["name"]).to_pylist() for f in fields)):
            record = b"".join([encode(value) for encode, value in zip(encoders, row)])
            block = _long_bytes(1) + _text_bytes(record) + sync
            names.append(f"part-{part:05d}-{run}-{number // records:09d}.avro")
            data.append(block if number % records else header + block)
            number += 1
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(data, pa.binary())],
                                         ["name", "data"])


def avro_blocks(rows: DataFrame, schema_json: str, records_per_file: int = 1) -> DataFrame:
    """``name``, ``data``: every row as a block of an uncompressed container.

    Blocks of one name follow each other and make up a container of
    ``records_per_file`` records, the first with its header.
    """
    return rows.mapInArrow(partial(_container_batches, schema_json=schema_json, records=int(records_per_file),
                                   run=uuid.uuid4().hex), "name string, data binary")
