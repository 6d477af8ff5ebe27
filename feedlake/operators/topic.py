"""Operators over message topics (envelopes ``message_id, publish_time, data``)
and push deliveries (``event_id, event_time, resource, data``).

Redeliveries repeat a whole envelope with the same id.  De-duplication keeps
the earliest copy by ``(publish_time, data)`` as the minimum of a struct, an
aggregation with a map-side partial step that never gathers a group's rows in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.payloads import base64_decode, base64_ok, payload_kind, utf8_text
from feedlake.functions.posts import parse_posts
from feedlake.functions.windows import (file_name, hour_start, message_line, shard_of,
                                        short_label, window_end, window_start)
from feedlake.sinks.named_objects import storable

DATA_TOPIC = "/topics/post_feed"
TICK_TOPIC = "/topics/minute_tick"
ARCHIVE_CONTENT_TYPE = "avro/binary"


def _size(data: str = "data"):
    return F.coalesce(F.octet_length(data), F.lit(0)).cast("bigint")


def decode_messages(messages: DataFrame) -> DataFrame:
    """message_id, publish_time, text (null unless valid UTF-8), valid."""
    text = utf8_text(F.col("data"))
    return messages.select("message_id", "publish_time", text.alias("text"),
                           text.isNotNull().alias("valid"))


def first_copies(messages: DataFrame, key: str = "message_id") -> DataFrame:
    """One row per id: earliest publish_time, then smallest data (unsigned bytes)."""
    best = F.min(F.struct("publish_time", "data")).alias("best")
    return (messages.groupBy(key).agg(best)
                    .select(key, "best.publish_time", "best.data"))


def kind_census(messages: DataFrame) -> DataFrame:
    """Messages and bytes per publish hour and payload kind."""
    return (messages.groupBy(hour_start(F.col("publish_time")).alias("hour_start"),
                             payload_kind(F.col("data")).alias("kind"))
                    .agg(F.count(F.lit(1)).alias("messages"), F.sum(_size()).alias("bytes")))


def size_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact message count and approximate p50, p90, p99 of body bytes per publish hour."""
    q = F.percentile_approx(_size(), [0.5, 0.9, 0.99], accuracy)
    return (messages.groupBy(hour_start(F.col("publish_time")).alias("hour_start"))
                    .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
                    .select("hour_start", "messages", F.col("q")[0].alias("p50"),
                            F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def window_counts(messages: DataFrame, seconds: int = 60, distinct: bool = True
                  ) -> DataFrame:
    """Messages, distinct ids (optional) and bytes per fixed publish-time window."""
    start = window_start(F.col("publish_time"), seconds)
    aggs = [F.count(F.lit(1)).alias("messages")]
    if distinct:
        aggs.append(F.count_distinct("message_id").alias("distinct_messages"))
    aggs.append(F.sum(_size()).alias("bytes"))
    counts = ["messages", "distinct_messages"] if distinct else ["messages"]
    return (messages.groupBy(start.alias("window_start")).agg(*aggs)
                    .select("window_start", window_end(F.col("window_start"), seconds)
                            .alias("window_end"), *counts, "bytes"))


def label_collisions(messages: DataFrame, seconds: int = 60) -> DataFrame:
    """Short labels ``HH:mm-HH:mm`` borne by two or more non-empty windows."""
    windows = (messages.groupBy(window_start(F.col("publish_time"), seconds).alias("start"))
                       .agg(F.count(F.lit(1)).alias("messages")))
    labelled = windows.withColumn("label", short_label(F.col("start"),
                                                       window_end(F.col("start"), seconds)))
    return (labelled.groupBy("label")
                    .agg(F.count(F.lit(1)).alias("windows"), F.min("start").alias("first_start"),
                         F.max("start").alias("last_start"),
                         F.sum("messages").alias("messages"))
                    .where(F.col("windows") >= 2))


def unwrap_push_events(events: DataFrame) -> DataFrame:
    """event_id, event_time, resource, payload (null when undecodable), ok."""
    return (events.select("event_id", "event_time", "resource",
                          base64_decode(F.col("data")).alias("d"))
                  .select("event_id", "event_time", "resource", "d.payload", "d.ok"))


def push_daily_counts(events: DataFrame) -> DataFrame:
    """Deliveries, distinct events and undecodable payloads per UTC day and resource."""
    return (events.groupBy(F.to_date("event_time").alias("date"), "resource")
                  .agg(F.count(F.lit(1)).alias("deliveries"),
                       F.count_distinct("event_id").alias("distinct_events"),
                       F.count_if(~base64_ok(F.col("data"))).alias("rejected")))


def decode_feed_events(events: DataFrame, topic_suffix: str = DATA_TOPIC) -> DataFrame:
    """Push events of the data topic with ``payload`` and ``ok``, decoded once."""
    return (events.where(F.col("resource").endswith(topic_suffix))
                  .select("event_id", "event_time", "data",
                          base64_decode(F.col("data")).alias("d"))
                  .select("event_id", "event_time", "data", "d.payload", "d.ok"))


def dated_objects(decoded: DataFrame, prefix: str = "events-by-date") -> DataFrame:
    """``object_name`` and ``object`` of events that can be stored, ``reject`` of the others.

    ``decoded`` comes from `decode_feed_events`.  Objects are named
    ``prefix/yyyy-MM-dd/EVENT_ID`` by the event's UTC date.
    """
    name = F.concat_ws("/", F.lit(prefix), F.date_format("event_time", "yyyy-MM-dd"),
                       F.col("event_id"))
    fits = F.col("ok") & storable(name)
    reason = (F.when(F.col("data").isNull(), "null data").when(~F.col("ok"), "not standard base64")
               .otherwise("name cannot be stored"))
    return decoded.select(
        F.when(fits, name).alias("object_name"),
        F.when(fits, F.struct("event_time", "payload", "event_id")).alias("object"),
        F.when(~fits, F.struct("event_id", "event_time", "data", reason.alias("reason"))).alias("reject"))


def archive_by_date(events: DataFrame, prefix: str = "events-by-date",
                    topic_suffix: str = DATA_TOPIC) -> tuple[DataFrame, DataFrame]:
    """(objects, rejects) for push events of the data topic.

    Redeliveries share a name and leave one object; should copies decode
    differently, the latest event_time wins, then the greatest bytes.
    """
    found = dated_objects(decode_feed_events(events, topic_suffix), prefix)
    objects = (found.where(F.col("object_name").isNotNull())
                    .groupBy("object_name").agg(F.max("object").alias("w"))
                    .select("object_name", "w.event_id", "w.event_time", F.col("w.payload").alias("data"),
                            F.lit(ARCHIVE_CONTENT_TYPE).alias("content_type")))
    return objects, found.where(F.col("reject").isNotNull()).select("reject.*")


def archive_by_key(messages: DataFrame, prefix: str = "posts-by-key"
                   ) -> tuple[DataFrame, DataFrame]:
    """(objects, rejects): post payloads filed under ``prefix/MD5_ID``.

    A payload qualifies when it is a readable JSON object or Avro container
    whose md5_id is a non-empty string, whatever its other fields hold.  The
    original bytes are kept.  Several messages with one key leave the latest
    by (publish_time, message_id).
    """
    parsed = parse_posts(messages.select("message_id", "publish_time", "data"))
    has_key = F.col("format").isNotNull() & F.col("md5_id").isNotNull() & (F.length("md5_id") > 0)
    is_post = has_key & storable(F.col("md5_id"))
    rejects = (parsed.where(~is_post)
                     .select("message_id", "publish_time", "data",
                             F.when(has_key, "name cannot be stored").otherwise(
                                 F.coalesce("reason", F.lit("no md5_id"))).alias("reason")))
    objects = (parsed.where(is_post)
                     .groupBy("md5_id")
                     .agg(F.max(F.struct("publish_time", "message_id", "data")).alias("w"))
                     .select(F.concat(F.lit(prefix + "/"), F.col("md5_id")).alias("object_name"),
                             "md5_id", F.col("w.message_id").alias("message_id"),
                             F.col("w.publish_time").alias("publish_time"),
                             F.col("w.data").alias("data"),
                             F.lit(ARCHIVE_CONTENT_TYPE).alias("content_type")))
    return objects, rejects


def object_versions(messages: DataFrame, prefix: str = "posts-by-key") -> DataFrame:
    """Messages whose object in the key archive a later message of the same md5_id replaced.

    Messages follow each other by publish_time, then message_id.  Successors are looked
    up within the publish hour, and the last of an hour is followed by the first of the
    next one with any, so a busy key isn't sorted in one task.
    """
    parsed = parse_posts(first_copies(messages))
    stored = (parsed.where(F.col("format").isNotNull() & (F.length("md5_id") > 0))
                    .select("md5_id", hour_start(F.col("publish_time")).alias("hour"),
                            F.struct("publish_time", "message_id", F.sha2("data", 256).alias("sha")).alias("own")))
    within = Window.partitionBy("md5_id", "hour").orderBy("own")
    hours = (stored.groupBy("md5_id", "hour").agg(F.min("own").alias("first"))
                   .select("md5_id", "hour", F.lead("first").over(Window.partitionBy("md5_id").orderBy("hour"))
                           .alias("later")))
    followed = (stored.withColumn("next", F.lead("own").over(within)).join(hours, ["md5_id", "hour"])
                      .withColumn("next", F.coalesce("next", "later")).where(F.col("next").isNotNull()))
    return followed.select(F.concat(F.lit(prefix + "/"), "md5_id").alias("object_name"), "own.message_id",
                           "own.publish_time", F.col("next.message_id").alias("replaced_by"),
                           F.col("next.publish_time").alias("replaced_at"),
                           (F.col("own.sha") == F.col("next.sha")).alias("same_data"))


def windowed_lines(messages: DataFrame, seconds: int = 60, shards: int = 5,
                   prefix: str = "output") -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the windowed archive: one row per decodable message."""
    body = utf8_text(F.col("data"))
    staged = messages.select("message_id", "publish_time", "data", body.alias("body"))
    rejects = staged.where(F.col("body").isNull()).select("message_id", "publish_time", "data")
    start = window_start(F.col("publish_time"), seconds)
    rows = (staged.where(F.col("body").isNotNull())
                  .select("message_id", start.alias("window_start"), "publish_time", "body")
                  .withColumn("window_end", window_end(F.col("window_start"), seconds))
                  .withColumn("shard", shard_of(F.col("message_id"), shards))
                  .select("message_id", "window_start", "window_end", "shard",
                          file_name(prefix, F.col("window_start"), F.col("window_end"),
                                    F.col("shard")).alias("file_name"),
                          message_line(F.col("body"), F.col("publish_time")).alias("line")))
    return rows, rejects


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages stamped earlier than one that arrived before them.

    ``messages`` carries its arrival order as ``chunk`` (ordered pieces of
    the stream, such as file splits) and ``seq`` (order inside a chunk).
    ``progress`` is the latest publish time seen before a row arrived; a
    row is late when its publish time is before that, and ``lag_s`` says by
    how much.  The running maximum is computed per chunk (one task each)
    and seeded with a prefix maximum over the small per-chunk table, so no
    task sees more than one chunk.
    """
    per_chunk = (messages.groupBy("chunk").agg(F.max("publish_time").alias("chunk_max"))
                         .withColumn("before", F.max("chunk_max").over(
                             Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)))
                         .select("chunk", "before"))
    inside = Window.partitionBy("chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    progress = F.greatest(F.max("publish_time").over(inside), F.col("before"))
    lag = (F.unix_micros("progress") - F.unix_micros("publish_time")) / F.lit(1e6)
    return (messages.join(per_chunk, "chunk")
                    .withColumn("progress", progress)
                    .where(F.col("publish_time") < F.col("progress"))
                    .select("message_id", "publish_time", "progress", lag.alias("lag_s"),
                            F.when(lag < 60, "under 1 min").when(lag < 600, "1-10 min")
                             .when(lag < 3600, "10-60 min").otherwise("over 1 h")
                             .alias("lag_band")))
