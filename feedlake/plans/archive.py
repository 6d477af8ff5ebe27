"""Jobs that rewrite the stores: packing the object archive, erasing an author, replacing
people by invented ones."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import named_folder, run_folder, use_utc
from feedlake.operators import stand_ins
from feedlake.operators.erasure import marked_payloads, marked_posts
from feedlake.sinks.bundles import plan_bundles, read_bundled, write_bundles
from feedlake.sinks.versions import latest, publish
from feedlake.sources.tables import read_table, table_path

#: The stores that hold posts, and what names an item in each.
STORES = {"posts": "doc_id", "topic_messages": "message_id", "archived_objects": "name"}


def packed_archive(spark: SparkSession, place: str) -> DataFrame:
    """The objects of the bundles last published at ``place``."""
    folder = latest(spark, f"{place}/log")["folder"]
    return read_bundled(spark.read.parquet(f"{folder}/index"), f"{folder}/bundles")


def pack_archive_by_day(spark: SparkSession, root: str, name: str = "archive") -> DataFrame:
    """Packs the object archive into a few large files per day; returns every object as read
    back from them.

    Bundles and index are published together once both are complete.  Another run under
    this ``name`` replaces them.
    """
    use_utc(spark)
    place = named_folder(spark, "bundles", root, name)
    folder = f"{place}/{uuid.uuid4().hex}"
    objects = read_table(spark, root, "archived_objects")
    plan_bundles(objects).write.parquet(f"{folder}/index")
    write_bundles(objects, spark.read.parquet(f"{folder}/index"), f"{folder}/bundles")
    publish(spark, f"{place}/log", folder)
    return packed_archive(spark, place)


def erase_author(spark: SparkSession, root: str, target: str, author_id: str) -> DataFrame:
    """Writes the tables in ``root`` anew to ``target`` without one author's posts.

    Returns the number of rows removed per item, as written to ``target/erased`` in the
    end: only then are the new tables complete.  The old ones stay as they are.  Unreadable
    payloads that hold the author_id are kept, and listed in ``target/review``.
    """
    use_utc(spark)
    found, unsure = [], []
    for store, item in STORES.items():
        rows = read_table(spark, root, store)
        marked = (marked_posts if store == "posts" else marked_payloads)(rows, author_id)
        marked = marked.persist(StorageLevel.MEMORY_AND_DISK)
        marked.where(~F.col("erased")).select(*rows.columns).write.parquet(table_path(target, store))
        named = marked.select(F.lit(store).alias("store"), F.col(item).cast("string").alias("item"), "erased", "review")
        named.where("erased OR review").write.parquet(f"{target}/marked/{store}")
        marked.unpersist()
        marks = spark.read.parquet(f"{target}/marked/{store}")
        found.append(marks.where("erased"))
        unsure.append(marks.where("review"))
    (unsure[0].unionByName(unsure[1]).unionByName(unsure[2]).select("store", "item").distinct()
     .write.parquet(f"{target}/review"))
    (found[0].unionByName(found[1]).unionByName(found[2]).groupBy("store", "item")
     .agg(F.count(F.lit(1)).alias("removed_rows")).write.parquet(f"{target}/erased"))
    return spark.read.parquet(f"{target}/erased")


def erase_author_posts(spark: SparkSession, root: str, author_id: str = "quillpress_daily") -> DataFrame:
    """Erases one author's posts from the post table, the stored topic and the object archive
    in new copies of the tables, and returns what was removed."""
    return erase_author(spark, root, run_folder(spark, "erasure"), author_id)


def pseudonymize_posts(spark: SparkSession, root: str, name: str = "shared-posts") -> DataFrame:
    """The post table with invented names for the people in it.

    The names and their stand-ins are kept in a folder of their own below the checkpoint
    folder; another run under this ``name`` gives known people the same stand-ins.  Keep
    that folder from those who get the result.
    """
    use_utc(spark)
    place = named_folder(spark, "stand-ins", root, name)
    posts = read_table(spark, root, "posts")
    last = latest(spark, f"{place}/log")
    known = (spark.read.parquet(last["folder"]) if last else spark.createDataFrame([], stand_ins.STAND_INS_DDL))
    new = stand_ins.people_in(posts).join(known, ["kind", "value"], "left_anti")
    dealt = {r["kind"]: r["count"] for r in known.groupBy("kind").count().collect()}
    folder = f"{place}/{uuid.uuid4().hex}"
    every = known
    for kind in (stand_ins.PERSONS, stand_ins.USERS):
        every = every.unionByName(stand_ins.deal_stand_ins(new, kind, dealt.get(kind, 0)))
    every.write.parquet(folder)
    publish(spark, f"{place}/log", folder)
    return stand_ins.with_stand_ins(posts, spark.read.parquet(folder))
