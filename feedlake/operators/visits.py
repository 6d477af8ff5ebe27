"""What visitors do within and across sessions: paths, funnels, attribution.

A session is identified by (fullVisitorId, visitId); its hits are gathered in one
row, which is bounded by what a visitor does in a visit.  Nothing gathers all
sessions of a visitor.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION = ["fullVisitorId", "visitId"]
FUNNEL = ("/product/", "/basket", "/checkout", "/order/complete")
DIRECT = "Direct"
_DAY_SECONDS = 86_400


def session_paths(hits: DataFrame) -> DataFrame:
    """Each session's hits in order, with its first and last page and its duration.

    Rows equal in every column are one hit.  Hits are ordered by hitNumber, time,
    type, pagePath, eventCategory and eventAction, nulls first.
    """
    order = ["hitNumber", "time", "type", "pagePath", "eventCategory", "eventAction"]
    rest = [c for c in hits.columns if c not in {*order, *SESSION}]
    steps = F.transform("hits", lambda h: F.struct(*[h[c].alias(c) for c in order[2:]]))
    pages = F.filter("steps", lambda s: s["type"] == "PAGE")
    return (hits.groupBy(*SESSION)
                .agg(F.sort_array(F.collect_set(F.struct(*order, *rest))).alias("hits"),
                     (F.max("time") - F.min("time")).alias("duration_ms"))
                .withColumn("steps", steps)
                .select(*SESSION, "steps", F.size(pages).cast("bigint").alias("pages"),
                        F.size(F.filter("steps", lambda s: s["type"] == "EVENT")).cast("bigint").alias("events"),
                        F.try_element_at(pages, F.lit(1))["pagePath"].alias("entry_page"),
                        F.try_element_at(pages, F.lit(-1))["pagePath"].alias("exit_page"), "duration_ms"))


def _steps_reached(pages: tuple[str, ...]) -> Column:
    """How many of the steps a session takes in order, from the hit numbers ``at_K`` of each.

    Taking the earliest hit of a step after the step before loses no later step.
    """
    def earliest_after(last: Column, step: int) -> Column:
        return F.array_min(F.filter(f"at_{step}", lambda number: number > last))

    at = list(accumulate(range(2, len(pages) + 1), earliest_after, initial=F.array_min("at_1")))
    return reduce(add, (a.isNotNull().cast("int") for a in at))


def funnel_by_channel(hits: DataFrame, sessions: DataFrame, pages: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Sessions per channel that reach each step, pages starting with ``pages`` in rising order.

    A session counts once in every channel recorded for it, or under null.
    """
    def at(step: int, page: str) -> Column:
        seen = (F.col("type") == "PAGE") & F.col("pagePath").startswith(page)
        return F.collect_set(F.when(seen, F.col("hitNumber"))).alias(f"at_{step}")

    reached = (hits.groupBy(*SESSION).agg(*(at(k, page) for k, page in enumerate(pages, start=1)))
                   .select(*SESSION, _steps_reached(pages).alias("reached")))
    channels = sessions.select(*SESSION, "channelGrouping").distinct()
    steps = F.array(*(F.struct(F.lit(k).alias("step"), F.lit(p).alias("page")) for k, p in enumerate(pages, start=1)))
    counts = reached.join(channels, SESSION, "left").groupBy("channelGrouping").agg(
        *(F.count_if(F.col("reached") >= k).alias(f"n_{k}") for k in range(1, len(pages) + 1)))
    found = F.array(*(f"n_{k}" for k in range(1, len(pages) + 1)))
    return (counts.select("channelGrouping", "n_1", found.alias("found"), F.explode(steps).alias("s"))
                  .select("channelGrouping", "s.step", "s.page", F.element_at("found", F.col("s.step")).alias("sessions"),
                          F.when(F.col("n_1") > 0, F.element_at("found", F.col("s.step")) / F.col("n_1")).alias("share")))


def last_touch(sessions: DataFrame) -> DataFrame:
    """Purchases and revenue per channel: credited to the last channel that brought the
    visitor in, and by the purchase's own channel.

    A purchase of a direct visit goes to the visitor's latest earlier session from another
    channel, ties to the greatest visitId, then channel.  Sessions are searched day by
    day, after the best of earlier days, so a busy visitor isn't sorted in one task.
    """
    bought = F.col("totals.transactions").isNotNull()
    direct = F.col("channelGrouping") == DIRECT
    rows = sessions.distinct().select(
        "fullVisitorId", "visitStartTime", F.floor(F.col("visitStartTime") / _DAY_SECONDS).alias("day"),
        "channelGrouping", bought.alias("bought"),
        F.coalesce("totals.transactionRevenue", F.lit(0)).alias("micros"),
        F.when(~direct, F.struct("visitStartTime", "visitId", "channelGrouping")).alias("touch"))
    buyers = rows.where(F.col("bought") & direct).select("fullVisitorId").distinct()
    visits = rows.join(buyers, "fullVisitorId", "left_semi")
    earlier_days = Window.partitionBy("fullVisitorId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (visits.groupBy("fullVisitorId", "day").agg(F.max("touch").alias("touch"))
                  .select("fullVisitorId", "day", F.max("touch").over(earlier_days).alias("before")))
    same_day = (Window.partitionBy("fullVisitorId", "day").orderBy("visitStartTime")
                      .rangeBetween(Window.unboundedPreceding, -1))
    credited = (visits.withColumn("today", F.max("touch").over(same_day)).where(F.col("bought") & direct)
                      .join(days, ["fullVisitorId", "day"])
                      .select(F.coalesce("today.channelGrouping", "before.channelGrouping", F.lit(DIRECT))
                               .alias("channelGrouping"), "micros", F.lit(True).alias("credited"), F.lit(False).alias("own")))
    own = rows.where("bought").select("channelGrouping", "micros", F.coalesce(~direct, F.lit(True)).alias("credited"),
                                      F.lit(True).alias("own"))

    def totals(kind: str) -> list[Column]:
        return [F.count_if(kind).alias(f"{kind}_purchases"),
                (F.coalesce(F.sum(F.when(F.col(kind), F.col("micros"))), F.lit(0)) / F.lit(1_000_000.0))
                .alias(f"{kind}_revenue")]
    return own.unionByName(credited).groupBy("channelGrouping").agg(*totals("credited"), *totals("own"))


def retention(sessions: DataFrame) -> DataFrame:
    """How many of each month's new visitors have a session, and buy, in each month since.

    A visitor is new in the month of its first session.  Months are those of ``date``
    that occur in the table.  Sessions without a visitor or a date are left out.
    """
    month = F.left("date", F.lit(6))
    known = sessions.where(F.col("fullVisitorId").isNotNull() & F.col("date").isNotNull())
    active = (known.groupBy("fullVisitorId", month.alias("month"))
                   .agg(F.max(F.col("totals.transactions").isNotNull()).alias("bought")))
    first = F.min("month").over(Window.partitionBy("fullVisitorId"))
    seen = (active.withColumn("cohort", first).groupBy("cohort", "month")
                  .agg(F.count(F.lit(1)).alias("returned"), F.count_if("bought").alias("buyers")))
    months = known.agg(F.array_sort(F.collect_set(month))).scalar()
    cohorts = (seen.where(F.col("cohort") == F.col("month")).select("cohort", F.col("returned").alias("visitors"))
                   .withColumn("month", F.explode(months)).where(F.col("month") >= F.col("cohort")))
    returned, buyers = (F.coalesce(c, F.lit(0)) for c in ("returned", "buyers"))
    return (cohorts.join(seen, ["cohort", "month"], "left")
                   .select("cohort", "month", "visitors", returned.alias("returned"), buyers.alias("buyers"),
                           (returned / F.col("visitors")).alias("retention")))


def viewed_together(hits: DataFrame, folder: str = "/product/") -> DataFrame:
    """Pairs of products seen in the same session, in both directions, with how much more
    often than by chance (``lift``).

    A product is a page below ``folder`` without its query string.  Each pair of a session is
    made once, in one direction, and counted before it is turned round.
    """
    views = (hits.where((F.col("type") == "PAGE") & F.col("pagePath").startswith(folder))
                 .select(*SESSION, F.substring_index("pagePath", "?", 1).alias("product")).distinct())
    others = views.withColumnRenamed("product", "other")
    pairs = (views.join(others, SESSION).where(F.col("product") < F.col("other"))
                  .groupBy("product", "other").agg(F.count(F.lit(1)).alias("sessions")))
    viewers = views.groupBy("product").agg(F.count(F.lit(1)).alias("viewers"))
    all_sessions = views.select(*SESSION).distinct().agg(F.count(F.lit(1))).scalar()
    counted = (pairs.join(viewers, "product")
                    .join(viewers.select(F.col("product").alias("other"), F.col("viewers").alias("other_viewers")), "other")
                    .withColumn("lift", F.col("sessions") * all_sessions / (F.col("viewers") * F.col("other_viewers"))))
    ways = F.array(F.struct("product", "other", "viewers"),
                   F.struct(F.col("other").alias("product"), F.col("product").alias("other"),
                            F.col("other_viewers").alias("viewers")))
    return (counted.select(F.explode(ways).alias("way"), "sessions", "lift")
                   .select("way.product", "way.other", "sessions", (F.col("sessions") / F.col("way.viewers")).alias("share"),
                           "lift"))
