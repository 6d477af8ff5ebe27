"""Schemas of the post record, message envelopes and web sessions."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The 21 post fields in declaration order, with their table types.
POST_FIELDS: list[tuple[str, str]] = [
    ("article_layer", "int"),
    ("author", "string"),
    ("author_id", "string"),
    ("category", "string"),
    ("comment_count", "int"),
    ("content", "string"),
    ("created_time", "timestamp"),
    ("dislike_count", "int"),
    ("doc_id", "string"),
    ("fetched_time", "timestamp"),
    ("image_url", "string"),
    ("like_count", "int"),
    ("link", "string"),
    ("md5_id", "string"),
    ("poster", "string"),
    ("share_count", "int"),
    ("source", "string"),
    ("tag", "string"),
    ("title", "string"),
    ("uid", "string"),
    ("view_count", "int"),
]
POST_COLUMNS = [name for name, _ in POST_FIELDS]
COUNTERS = ["comment_count", "dislike_count", "like_count", "share_count", "view_count"]
TIME_FIELDS = ["created_time", "fetched_time"]
INT_FIELDS = ["article_layer"] + COUNTERS
STRING_FIELDS = [n for n, t in POST_FIELDS if t == "string"]

# The wire record drops `poster` and carries both times as epoch seconds.
WIRE_FIELDS: list[tuple[str, str]] = [
    (n, "bigint" if n in TIME_FIELDS else t) for n, t in POST_FIELDS if n != "poster"
]
WIRE_COLUMNS = [name for name, _ in WIRE_FIELDS]

POST_DDL = ", ".join(f"{n} {t}" for n, t in POST_FIELDS)
WIRE_DDL = ", ".join(f"{n} {t}" for n, t in WIRE_FIELDS)

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("attributes", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])

PUSH_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("data", T.StringType()),
])

SESSION_DDL = (
    "fullVisitorId STRING, visitId BIGINT, visitNumber BIGINT, visitStartTime BIGINT, "
    "date STRING, "
    "totals STRUCT<visits: BIGINT, hits: BIGINT, pageviews: BIGINT, timeOnSite: BIGINT, "
    "bounces: BIGINT, transactions: BIGINT, transactionRevenue: BIGINT, newVisits: BIGINT>, "
    "trafficSource STRUCT<source: STRING, medium: STRING, campaign: STRING>, "
    "device STRUCT<browser: STRING, operatingSystem: STRING, isMobile: BOOLEAN, "
    "deviceCategory: STRING>, "
    "geoNetwork STRUCT<continent: STRING, subContinent: STRING, country: STRING, "
    "city: STRING>, "
    "channelGrouping STRING, table_suffix STRING"
)


def avro_post_schema(namespace: str = "demo.feed", name: str = "social_media") -> str:
    """Avro record schema of the wire post: 20 fields, counters nullable."""
    avro_types = {"int": "int", "string": "string", "bigint": "long"}
    fields = []
    for n, t in WIRE_FIELDS:
        typ = avro_types[t]
        fields.append({"name": n, "type": [typ, "null"] if n in COUNTERS else typ})
    return json.dumps({"type": "record", "name": name, "namespace": namespace,
                       "fields": fields})
