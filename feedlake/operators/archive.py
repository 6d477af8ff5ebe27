"""Operators over the object archive (``name, content_type, size, updated,
data``) and over post tables merged from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.avro_codec import avro_records, is_avro_container
from feedlake.functions.payloads import payload_kind
from feedlake.functions.posts import parse_posts
from feedlake.schemas import POST_COLUMNS, WIRE_COLUMNS


def decoded_containers(objects: DataFrame) -> DataFrame:
    """``name`` and decoded contents ``c`` of every Avro container in the archive."""
    return (objects.where(is_avro_container(F.col("data")))
                   .select("name", avro_records(F.col("data")).alias("c")))


def load_containers(objects: DataFrame, containers: DataFrame | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of every Avro container in the archive.

    Each record of each container is one row tagged with the object name;
    times stay epoch seconds.  A container that cannot be read in full
    contributes no rows and is listed in rejects with the reason.  A field whose
    value has the wrong type is null; rejects then name the object and the field.
    ``containers`` may pass `decoded_containers` of the objects when the caller holds it.
    """
    if containers is None:
        containers = decoded_containers(objects)
    unreadable = F.col("c.error").isNotNull()
    wrong = F.filter(F.array_distinct("c.records.bad_field"), lambda f: f.isNotNull())
    rejects = (containers.select("name", F.when(unreadable, F.array("c.error")).otherwise(
                             F.transform(wrong, lambda f: F.concat(F.lit("wrong type: "), f))).alias("reasons"))
                         .select("name", F.explode("reasons").alias("reason")))
    records = (containers.where(~unreadable)
                         .select("name", F.explode("c.records").alias("r"))
                         .select("name", *[F.col(f"r.{c}").alias(c) for c in WIRE_COLUMNS]))
    return records, rejects


def restore_posts(objects: DataFrame, parsed: DataFrame | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """(posts, rejects): archived objects holding a post, whatever their label.

    ``parsed`` may pass ``parse_posts`` of the objects' (name, data) when the
    caller holds it already.
    """
    if parsed is None:
        parsed = parse_posts(objects.select("name", "data"))
    posts = parsed.where(F.col("reason").isNull()).select("name", "format", *POST_COLUMNS)
    rejects = parsed.where(F.col("reason").isNotNull()).select("name", "reason")
    return posts, rejects


def format_census(objects: DataFrame) -> DataFrame:
    """Objects and bytes per name prefix, declared content type and detected payload format."""
    prefix = F.substring_index(F.col("name"), "/", 1)
    return (objects.groupBy(prefix.alias("prefix"), "content_type",
                            payload_kind(F.col("data")).alias("format"))
                   .agg(F.count(F.lit(1)).alias("objects"),
                        F.sum(F.coalesce(F.octet_length("data"), F.lit(0))).cast("bigint")
                        .alias("bytes")))


def upsert_posts(target: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged, rejects): one row per doc_id over both inputs.

    ``incoming`` holds parsed posts with ``publish_time`` and ``message_id``.
    The winning version has the greatest fetched_time (nulls lowest); on a
    tie an incoming version beats a target row, and among incoming ones the
    greatest (publish_time, message_id) wins.  Whole rows are replaced.
    Running the merge again on its own output changes nothing.
    """
    cols = [F.col(c) for c in POST_COLUMNS]
    t = target.select(*cols, F.lit(0).alias("_src"),
                      F.lit(None).cast("timestamp").alias("_pt"),
                      F.lit(None).cast("string").alias("_mid"))
    i = incoming.select(*cols, F.lit(1).alias("_src"), F.col("publish_time").alias("_pt"),
                        F.col("message_id").alias("_mid"))
    both = t.unionByName(i)
    rejects = both.where(F.col("doc_id").isNull())
    rank = F.struct(F.col("fetched_time"), F.col("_src"), F.col("_pt"), F.col("_mid"))
    merged = (both.where(F.col("doc_id").isNotNull())
                  .groupBy("doc_id")
                  .agg(F.max_by(F.struct(*[c for c in POST_COLUMNS if c != "doc_id"]), rank)
                       .alias("w"))
                  .select("doc_id", *[F.col(f"w.{c}").alias(c) for c in POST_COLUMNS
                                      if c != "doc_id"]))
    return merged, rejects
