"""Jobs over the post table and the generator."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import run_folder, use_utc
from feedlake.functions.posts import post_json, wire_columns
from feedlake.operators import posts as ops
from feedlake.operators.topic import TICK_TOPIC
from feedlake.schemas import COUNTERS, WIRE_COLUMNS, avro_post_schema
from feedlake.sinks.files import read_avro, write_avro
from feedlake.sources.tables import read_table
from feedlake.streaming.jobs import tick_posts


def _posts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "posts")


def post_engagement_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Engagement totals per source, null counters counted apart."""
    return ops.engagement_by_source(_posts(spark, root))


def top_authors_by_likes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most likes."""
    return ops.top_authors_by_likes(_posts(spark, root), k)


def daily_post_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct documents per creation day and source."""
    return ops.daily_volume(_posts(spark, root))


def fetch_before_create_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source, how many posts were fetched before they were created."""
    return ops.fetch_before_create(_posts(spark, root))


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and posts per tag item."""
    return ops.tag_frequency(_posts(spark, root))


def post_content_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Unicode word frequencies over all post bodies."""
    return ops.content_word_count(_posts(spark, root))


def like_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and p90 of like_count per source."""
    return ops.like_quantiles(_posts(spark, root))


def duplicate_post_rows(spark: SparkSession, root: str) -> DataFrame:
    """Post rows occurring more than once, with their number of copies."""
    return ops.duplicate_rows(_posts(spark, root))


def md5_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """md5_id values shared by several documents."""
    return ops.md5_collisions(_posts(spark, root))


def posts_to_json_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each post as the JSON payload the publisher sends."""
    posts = _posts(spark, root)
    return posts.select("doc_id", post_json(posts).alias("payload"))


def post_wire_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each post as the 20-field wire record."""
    return _posts(spark, root).select(*wire_columns())


def split_valid_posts(posts: DataFrame, passing: str, failing: str) -> None:
    """Writes rows breaking no rule to ``passing`` and the others, with
    their ``violations``, to ``failing``."""
    checked = ops.violations(posts).persist()
    checked.where(F.size("violations") == 0).drop("violations").write.mode("overwrite") \
        .parquet(passing)
    checked.where(F.size("violations") > 0).write.mode("overwrite").parquet(failing)
    checked.unpersist()


def validate_posts(spark: SparkSession, root: str) -> DataFrame:
    """Splits posts into passing and failing rows and returns the failing ones with their
    broken rules."""
    out = run_folder(spark, "validate_posts")
    split_valid_posts(_posts(spark, root), f"{out}/passing", f"{out}/failing")
    return spark.read.parquet(f"{out}/failing").select("doc_id", "md5_id", "violations")


def encode_posts_as_avro(posts: DataFrame, folder: str, rejects: str,
                         namespace: str = "demo.feed", records_per_file: int = 1) -> None:
    """Writes posts as uncompressed Avro containers of the wire record.

    Rows with a null where the record has no null (all but the counters)
    cannot be encoded and go to ``rejects`` with the offending fields.
    """
    # Small containers are I/O per row, so the records are spread evenly first.
    partitions = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wire = posts.select(*wire_columns()).repartition(partitions)
    required = [c for c in WIRE_COLUMNS if c not in COUNTERS]
    nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                     lambda x: x.isNotNull())
    staged = wire.withColumn("_nulls", nulls).persist()
    (staged.where(F.size("_nulls") > 0).withColumnRenamed("_nulls", "null_fields")
           .write.mode("overwrite").parquet(rejects))
    write_avro(staged.where(F.size("_nulls") == 0).drop("_nulls"), folder,
               avro_post_schema(namespace), records_per_file)
    staged.unpersist()


def posts_to_avro_containers(spark: SparkSession, root: str, namespace: str = "demo.feed",
                             records_per_file: int = 1) -> DataFrame:
    """Writes posts as Avro containers and returns the records read back."""
    out = run_folder(spark, "posts_to_avro")
    encode_posts_as_avro(_posts(spark, root), f"{out}/avro", f"{out}/rejects", namespace,
                         records_per_file)
    return read_avro(spark, f"{out}/avro").select(*WIRE_COLUMNS)


def publish_generated_posts(spark: SparkSession, topic: str, n: int = 100, seed: int = 42,
                            as_of: dt.datetime = dt.datetime(2024, 3, 4), batch: str = "0",
                            overrides: dict | None = None) -> DataFrame:
    """Generates ``n`` posts for batch ``batch`` and appends them to ``topic``
    as JSON messages; returns the envelopes written.

    Message ids derive from (batch, index), so publishing a batch again
    yields the same messages, which readers remove as redeliveries.
    """
    from feedlake.functions.generate import post_columns
    from feedlake.sinks.files import write_topic
    use_utc(spark)
    ids = spark.range(n).select(F.lit(batch).alias("batch"), F.col("id").alias("post_index"))
    posts = ids.select("batch", "post_index",
                       *post_columns(seed, as_of, F.col("batch"), F.col("post_index"),
                                     overrides=overrides))
    envelopes = posts.select(
        F.concat_ws("-", "batch", "post_index").alias("message_id"),
        F.current_timestamp().alias("publish_time"), post_json(posts).alias("data"))
    write_topic(envelopes, topic)
    return spark.read.parquet(topic)


def generate_posts_per_tick(spark: SparkSession, root: str, per_tick: int = 100,
                            seed: int = 42, as_of: dt.datetime = dt.datetime(2024, 3, 4)
                            ) -> DataFrame:
    """``per_tick`` posts for every distinct scheduler tick among push events."""
    use_utc(spark)
    events = read_table(spark, root, "push_events")
    ticks = (events.where(F.col("resource").endswith(TICK_TOPIC))
                   .select("event_id").distinct())
    return tick_posts(ticks, per_tick, seed, as_of)


# --- reference SQL (DuckDB) -----------------------------------------------------------
_ANY_NULL_COUNTER = " OR ".join(f"{c} IS NULL" for c in COUNTERS)

ENGAGEMENT_BY_SOURCE_SQL = f"""
SELECT source, count(*)::BIGINT AS posts,
       coalesce(sum(like_count), 0)::BIGINT AS likes,
       coalesce(sum(dislike_count), 0)::BIGINT AS dislikes,
       coalesce(sum(comment_count), 0)::BIGINT AS comments,
       coalesce(sum(share_count), 0)::BIGINT AS shares,
       coalesce(sum(view_count), 0)::BIGINT AS views,
       count(*) FILTER (WHERE {_ANY_NULL_COUNTER})::BIGINT AS rows_with_null_counter,
       avg(like_count)::DOUBLE AS avg_likes
FROM posts GROUP BY source
"""

TOP_AUTHORS_BY_LIKES_SQL = """
SELECT (row_number() OVER (ORDER BY total_likes DESC, author_id))::INT AS rank,
       author_id, posts, total_likes
FROM (SELECT author_id, count(*)::BIGINT AS posts,
             coalesce(sum(like_count), 0)::BIGINT AS total_likes
      FROM posts WHERE author_id IS NOT NULL GROUP BY author_id)
QUALIFY rank <= 10
"""

DAILY_POST_VOLUME_SQL = """
SELECT (created_time AT TIME ZONE 'UTC')::DATE AS date, source,
       count(*)::BIGINT AS rows, count(DISTINCT doc_id)::BIGINT AS distinct_docs
FROM posts GROUP BY ALL
"""

FETCH_BEFORE_CREATE_SQL = """
SELECT source, count(*)::BIGINT AS posts,
       count(*) FILTER (WHERE fetched_time IS NOT NULL AND created_time IS NOT NULL)::BIGINT
           AS comparable,
       count(*) FILTER (WHERE fetched_time < created_time)::BIGINT AS fetched_first,
       CASE WHEN comparable = 0 THEN NULL ELSE fetched_first::DOUBLE / comparable END AS share
FROM posts GROUP BY source
"""

TAG_FREQUENCY_SQL = """
SELECT tag, count(*)::BIGINT AS occurrences, count(DISTINCT doc_id)::BIGINT AS posts
FROM (SELECT doc_id, unnest(string_split(tag, ',')) AS tag FROM posts WHERE tag IS NOT NULL)
WHERE length(tag) > 0
GROUP BY tag
"""

CONTENT_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(content, '[\p{L}\p{N}_'']+')) AS word FROM posts)
GROUP BY word
"""

DUPLICATE_ROWS_SQL = """
SELECT doc_id, md5_id, fetched_time, copies
FROM (SELECT *, count(*)::BIGINT AS copies FROM posts GROUP BY ALL)
WHERE copies > 1
"""

MD5_COLLISIONS_SQL = """
SELECT md5_id, list(DISTINCT doc_id ORDER BY doc_id) AS doc_ids,
       count(DISTINCT doc_id)::BIGINT AS n_doc_ids, count(*)::BIGINT AS n_rows
FROM posts WHERE md5_id IS NOT NULL AND doc_id IS NOT NULL
GROUP BY md5_id HAVING count(DISTINCT doc_id) >= 2
"""

WIRE_PROJECTION_SQL = """
SELECT article_layer, author, author_id, category, comment_count, content,
       floor(epoch_us(created_time) / 1000000)::BIGINT AS created_time, dislike_count,
       doc_id, floor(epoch_us(fetched_time) / 1000000)::BIGINT AS fetched_time,
       image_url, like_count, link, md5_id, share_count, source, tag, title, uid, view_count
FROM posts
"""

VIOLATIONS_SQL = f"""
SELECT doc_id, md5_id, violations FROM (
  SELECT doc_id, md5_id, list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(doc_id, '[0-9a-f]{{32}}'), true)
           OR NOT coalesce(regexp_full_match(md5_id, '[0-9a-f]{{32}}'), true)
         THEN 'bad_id' END,
    CASE WHEN {" OR ".join(f"coalesce({c} < 0 OR {c} > 999, false)" for c in COUNTERS)}
         THEN 'counter' END,
    CASE WHEN coalesce(article_layer NOT IN (0, 1), true) THEN 'layer' END,
    CASE WHEN {" OR ".join(f"{c} IS NULL" for c in
                            ["article_layer", "author", "author_id", "category", "content",
                             "created_time", "doc_id", "fetched_time", "image_url", "link",
                             "md5_id", "poster", "source", "tag", "title", "uid"])}
         THEN 'missing' END,
    CASE WHEN coalesce(source NOT IN ('NEWS', 'FORUM', 'BLOG'), true) THEN 'source' END,
    CASE WHEN coalesce(length(content) > 2000, false) THEN 'too_long' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM posts)
WHERE len(violations) > 0
"""
