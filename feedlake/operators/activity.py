"""Reports on posting activity, from counts that a stream keeps per piece of time.

The pieces are small and complete, whatever order messages came in, so each report is
right for all that was read, and a late post changes every result that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY_SECONDS = 86_400


def bursts(stretches: DataFrame, pause: int) -> DataFrame:
    """Spells in which an author never pauses for ``pause`` seconds or more.

    ``stretches`` holds author_id, stretch, first_post, last_post and posts: an author's
    posts within one window of ``pause`` seconds.  Those are always one burst, so
    only whole stretches have to be joined, and an author has at most one per window.
    """
    by_time = Window.partitionBy("author_id").orderBy("stretch")
    idle = F.unix_micros("first_post") - F.unix_micros(F.lag("last_post").over(by_time))
    return (stretches.withColumn("opens", F.coalesce(idle >= pause * 1_000_000, F.lit(True)).cast("int"))
                     .withColumn("burst", F.sum("opens").over(by_time))
                     .groupBy("author_id", "burst")
                     .agg(F.min("first_post").alias("burst_start"), F.max("last_post").alias("burst_end"),
                          F.sum("posts").alias("posts"))
                     .drop("burst"))


def trending(hourly: DataFrame, k: int = 10) -> DataFrame:
    """Each hour's ``k`` tags that rise most over the 24 hours before, ties by tag.

    ``hourly`` holds hour, tag and posts.  The rise is 24 * posts less the posts of the
    day before; tags that don't rise are left out.
    """
    seconds = F.unix_seconds("hour")
    day_before = Window.partitionBy("tag").orderBy(seconds).rangeBetween(-_DAY_SECONDS, -1)
    counted = hourly.withColumn("posts_before", F.coalesce(F.sum("posts").over(day_before), F.lit(0)))
    rise = 24 * F.col("posts") - F.col("posts_before")
    highest = Window.partitionBy("hour").orderBy(F.desc("rise"), "tag")
    return (counted.withColumn("rise", rise).where(F.col("rise") > 0)
                   .withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= k)
                   .select("hour", "rank", "tag", "posts", "posts_before"))
