"""Jobs over the message topic, push deliveries and the object archive."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import ensure_rdd_checkpoint_dir, run_folder, use_utc
from feedlake.functions.payloads import base64_ok
from feedlake.functions.posts import parse_posts
from feedlake.functions.windows import (BATCH_BYTES, MESSAGE_BYTES, hour_start, part_of, shard_of, window_end,
                                        window_start)
from feedlake.operators import archive as arc
from feedlake.operators import topic as ops
from feedlake.schemas import POST_COLUMNS
from feedlake.sinks.named_objects import export_objects, read_objects, storable
from feedlake.sinks.versions import latest, publish
from feedlake.sources.tables import read_table
from feedlake.sources.topic import in_arrival_order


def _messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "topic_messages")


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "push_events")


def _objects(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "archived_objects")


# --- topic ------------------------------------------------------------------------

def _with_rejects(spark: SparkSession, name: str, rejects: DataFrame) -> None:
    """Writes a job's rejects below a fresh run folder."""
    rejects.write.mode("overwrite").parquet(f"{run_folder(spark, name)}/rejects")


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Decoded bodies with a validity flag; invalid bodies also go to rejects."""
    messages = _messages(spark, root)
    decoded = ops.decode_messages(messages)
    _with_rejects(spark, "decode_payloads",
                  messages.where(F.try_validate_utf8(F.col("data").cast("string")).isNull())
                          .select("message_id", "publish_time", "data"))
    return decoded


def redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One envelope per message id: the earliest copy."""
    return ops.first_copies(_messages(spark, root))


def tumbling_window_counts(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """Messages, distinct messages and bytes per fixed publish-time window."""
    return ops.window_counts(_messages(spark, root), seconds)


def window_label_collisions(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """Short window labels that several windows share."""
    return ops.label_collisions(_messages(spark, root), seconds)


def payload_kind_census(spark: SparkSession, root: str) -> DataFrame:
    """Messages and bytes per publish hour and payload kind."""
    return ops.kind_census(_messages(spark, root))


def message_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of body size per publish hour."""
    return ops.size_quantiles(_messages(spark, root))


def parse_topic_posts(spark: SparkSession, root: str) -> DataFrame:
    """Typed posts of the topic, written with a quarantine of the other
    messages and their reasons; returns the posts read back.

    Each message is parsed once: the parsed rows are persisted (spilling to
    disk) while both outputs are written.
    """
    out = run_folder(spark, "topic_posts")
    parsed = parse_posts(_messages(spark, root).select("message_id", "publish_time", "data"))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (parsed.where(F.col("reason").isNotNull())
               .select("message_id", "publish_time", "data", "reason")
               .write.mode("overwrite").parquet(f"{out}/quarantine"))
        (parsed.where(F.col("reason").isNull())
               .select("message_id", "publish_time", "format", *POST_COLUMNS)
               .write.mode("overwrite").parquet(f"{out}/posts"))
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/posts")


def post_rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages that are not posts, per publish hour and reason, with
    their bytes: the quarantine's size and make-up over time."""
    parsed = parse_posts(_messages(spark, root).select("message_id", "publish_time", "data"))
    return (parsed.where(F.col("reason").isNotNull())
                  .groupBy(hour_start(F.col("publish_time")).alias("hour_start"), "reason")
                  .agg(F.count(F.lit(1)).alias("messages"),
                       F.sum(F.coalesce(F.octet_length("data"), F.lit(0))).cast("bigint")
                       .alias("bytes")))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages published earlier than one that arrived before them, with the lag."""
    return ops.late_messages(in_arrival_order(_messages(spark, root)))


def window_shard_batches(spark: SparkSession, root: str, seconds: int = 60, shards: int = 5,
                         parts: int = 1, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Each (window, shard, part) batch of (publish_time, body) pairs.

    ``shards`` spreads a window over several files by message id, as the windowed writer
    does.  A shard is cut into as many parts of about ``batch_bytes`` as its messages
    fill, and at least ``parts``, so rows stay small however busy a window is.  Bodies
    that are not UTF-8 go to rejects.
    """
    messages = _messages(spark, root)
    body = F.try_validate_utf8(F.col("data").cast("string"))
    _with_rejects(spark, "window_batches",
                  messages.where(body.isNull()).select("message_id", "publish_time", "data"))
    keyed = (messages.where(body.isNotNull())
                     .select(window_start(F.col("publish_time"), seconds).alias("window_start"),
                             shard_of(F.col("message_id"), shards).alias("shard"),
                             "message_id", "publish_time", body.alias("body")))
    filled = F.sum(F.octet_length("body") + MESSAGE_BYTES) / batch_bytes
    sizes = keyed.groupBy("window_start", "shard").agg(F.greatest(F.ceil(filled), F.lit(parts)).alias("parts"))
    return (keyed.join(sizes, ["window_start", "shard"])
                  .groupBy("window_start", "shard", part_of(F.col("message_id"), F.col("parts")).alias("part"))
                  .agg(F.sort_array(F.collect_list(F.struct("publish_time", "body")))
                       .alias("messages"))
                  .select("window_start", window_end(F.col("window_start"), seconds)
                          .alias("window_end"), "shard", "part", F.size("messages").alias("n"),
                          "messages"))


def windowed_sharded_archive(spark: SparkSession, root: str, window_minutes: float = 1.0,
                             shards: int = 5, prefix: str = "output") -> DataFrame:
    """The windowed archive's rows (window, shard, file name, line), computed in batch."""
    from feedlake.functions.windows import window_seconds
    rows, _ = ops.windowed_lines(_messages(spark, root), window_seconds(window_minutes),
                                 shards, prefix)
    return rows


def stream_messages_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Decoded text of every valid message, computed in batch."""
    decoded = ops.decode_messages(_messages(spark, root))
    return decoded.where("valid").select("message_id", "publish_time", "text")


def _unique_posts(spark: SparkSession, root: str) -> DataFrame:
    """Readable post objects from the earliest copy of every message id."""
    return parse_posts(ops.first_copies(_messages(spark, root))).where(F.col("format").isNotNull())


def approx_distinct_authors_per_hour(spark: SparkSession, root: str, rsd: float = 0.01
                                     ) -> DataFrame:
    """Exact post count and estimated distinct authors per publish hour."""
    messages = _messages(spark, root).select("message_id", "publish_time", "data")
    posts = parse_posts(messages).where(F.col("format").isNotNull()
                                        & F.col("author_id").isNotNull())
    return (posts.groupBy(hour_start(F.col("publish_time")).alias("hour_start"))
                 .agg(F.count(F.lit(1)).alias("posts"),
                      F.approx_count_distinct("author_id", rsd).alias("authors_estimate")))


def post_freshness_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Lag between fetch and publish time of posts, per publish hour."""
    posts = _unique_posts(spark, root).where(F.col("fetched_time").isNotNull())
    lag = (F.unix_micros("publish_time") - F.unix_micros("fetched_time")) / F.lit(1e6)
    return (posts.groupBy(hour_start(F.col("publish_time")).alias("hour_start"))
                 .agg(F.count(F.lit(1)).alias("posts"), F.min(lag).alias("min_lag_s"),
                      F.max(lag).alias("max_lag_s"), F.avg(lag).alias("avg_lag_s")))


def _merge_log(table: str) -> str:
    return f"{table.rstrip('/')}_merges/log"


def merged_posts(spark: SparkSession, table: str) -> DataFrame:
    """The post table at ``table`` as its last merge left it."""
    last = latest(spark, _merge_log(table))
    return spark.read.parquet(f"{last['folder']}/posts" if last else table)


def merge_rejects(spark: SparkSession, table: str) -> DataFrame:
    """Rows without doc_id from all merges into ``table``, of which there is at least one."""
    return spark.read.parquet(f"{latest(spark, _merge_log(table))['folder']}/rejects")


def upsert_into(spark: SparkSession, table: str, incoming_messages: DataFrame) -> DataFrame:
    """Merges posts parsed from ``incoming_messages`` into the Parquet post table at
    ``table``, keyed by doc_id; returns the new table, which `merged_posts` reads again.

    Each merge writes a whole new version below ``table + "_merges"`` and then adds
    it to the log there, so a merge that fails midway leaves the version before in
    use.  Rows without doc_id of all merges are kept with the version as ``rejects``,
    equal ones once (`merge_rejects`).  Merging the same messages again changes neither.  Run one merge
    of a table at a time; old versions stay until their owner deletes them.
    """
    ensure_rdd_checkpoint_dir(spark)
    table = table.rstrip("/")
    last = latest(spark, _merge_log(table))
    incoming = (parse_posts(incoming_messages.select("message_id", "publish_time", "data"))
                .where(F.col("reason").isNull()).checkpoint())
    merged, rejects = arc.upsert_posts(merged_posts(spark, table).select(*POST_COLUMNS), incoming)
    if last:
        rejects = rejects.unionByName(merge_rejects(spark, table))
    folder = f"{table}_merges/{uuid.uuid4().hex}"
    merged.select(*POST_COLUMNS).write.parquet(f"{folder}/posts")
    rejects.distinct().write.parquet(f"{folder}/rejects")
    publish(spark, _merge_log(table), folder)
    return merged_posts(spark, table)


def consume_topic_archive_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The key archive's objects computed in batch (latest message per md5_id)."""
    objects, _ = ops.archive_by_key(_messages(spark, root))
    return objects


def archive_object_versions(spark: SparkSession, root: str) -> DataFrame:
    """Objects of the key archive that a later message overwrote, with both message ids."""
    return ops.object_versions(_messages(spark, root))


# --- push events -----------------------------------------------------------------

def unwrap_push_events(spark: SparkSession, root: str) -> DataFrame:
    """Payload bytes of push events; undecodable events also go to rejects."""
    events = _events(spark, root)
    unwrapped = ops.unwrap_push_events(events)
    _with_rejects(spark, "push_rejects",
                  events.where(~base64_ok(F.col("data"))))
    return unwrapped


def push_event_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, distinct events and undecodable payloads per day and topic."""
    return ops.push_daily_counts(_events(spark, root))


def archive_push_events_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The date archive's objects of push events, computed in batch."""
    objects, _ = ops.archive_by_date(_events(spark, root))
    return objects


# --- object archive -----------------------------------------------------------------

def load_avro_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every Avro container in the archive, as written below a run folder;
    containers that cannot be read in full, and fields of the wrong type, go to rejects
    with the object's name and the reason.  Each container is decoded once."""
    out = run_folder(spark, "avro_archive")
    objects = _objects(spark, root)
    containers = arc.decoded_containers(objects).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records, rejects = arc.load_containers(objects, containers)
        records.write.parquet(f"{out}/records")
        rejects.write.parquet(f"{out}/rejects")
    finally:
        containers.unpersist()
    return spark.read.parquet(f"{out}/records")


def restore_archived_posts(spark: SparkSession, root: str) -> DataFrame:
    """Restores the archive into a post table written below the run folder."""
    out = run_folder(spark, "restored_posts")
    parsed = parse_posts(_objects(spark, root).select("name", "data"))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        posts, rejects = arc.restore_posts(_objects(spark, root), parsed=parsed)
        posts.write.mode("overwrite").parquet(f"{out}/posts")
        rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/posts")


def archive_format_census(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes per name prefix, declared content type and detected format."""
    return arc.format_census(_objects(spark, root))


def export_named_objects(spark: SparkSession, root: str) -> DataFrame:
    """Writes every archived object as a file named exactly by its name."""
    out = run_folder(spark, "objects")
    objects = _objects(spark, root).select("name", "data")
    _with_rejects(spark, "objects", objects.where(~storable(F.col("name"))))
    objects = objects.where(storable(F.col("name")))
    export_objects(objects, out)
    return read_objects(spark, out, objects)


# --- reference SQL (DuckDB) -----------------------------------------------------------
_MINUTE = "(epoch_us(publish_time) - epoch_us(publish_time) % 60000000)"
_CLEAN64 = "regexp_replace(data, '[^A-Za-z0-9+/=]', '', 'g')"
_OK64 = (f"coalesce(length({_CLEAN64}) % 4 = 0 "
         f"AND regexp_full_match({_CLEAN64}, '[A-Za-z0-9+/]*={{0,2}}'), false)")

DECODE_PAYLOADS_SQL = """
SELECT message_id, publish_time, TRY(decode(data)) AS text,
       TRY(decode(data)) IS NOT NULL AS valid
FROM topic_messages
"""


FIRST_COPIES_SQL = """
SELECT DISTINCT ON (message_id) message_id, publish_time, data
FROM topic_messages ORDER BY message_id, publish_time, data
"""

TUMBLING_WINDOW_COUNTS_SQL = f"""
SELECT make_timestamp({_MINUTE}) AS window_start,
       make_timestamp({_MINUTE} + 60000000) AS window_end,
       count(*)::BIGINT AS messages, count(DISTINCT message_id)::BIGINT AS distinct_messages,
       coalesce(sum(octet_length(data)), 0)::BIGINT AS bytes
FROM topic_messages GROUP BY ALL
"""

LABEL_COLLISIONS_SQL = f"""
SELECT strftime(make_timestamp(start_us), '%H:%M') || '-'
       || strftime(make_timestamp(start_us + 60000000), '%H:%M') AS label,
       count(*)::BIGINT AS windows, make_timestamp(min(start_us)) AS first_start,
       make_timestamp(max(start_us)) AS last_start, sum(messages)::BIGINT AS messages
FROM (SELECT {_MINUTE} AS start_us, count(*) AS messages FROM topic_messages GROUP BY 1)
GROUP BY label HAVING count(*) >= 2
"""

UNWRAP_PUSH_EVENTS_SQL = f"""
SELECT event_id, event_time, resource,
       CASE WHEN {_OK64} THEN from_base64({_CLEAN64}) END AS payload, {_OK64} AS ok
FROM push_events
"""

PUSH_DAILY_COUNTS_SQL = f"""
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS date, resource,
       count(*)::BIGINT AS deliveries, count(DISTINCT event_id)::BIGINT AS distinct_events,
       count(*) FILTER (WHERE NOT {_OK64})::BIGINT AS rejected
FROM push_events GROUP BY ALL
"""


EXPORTED_OBJECTS_SQL = """
SELECT name, octet_length(data)::BIGINT AS size, data FROM archived_objects
"""
