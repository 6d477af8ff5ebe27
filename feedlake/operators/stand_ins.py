"""Invented names in place of real ones, so that post tables can be shared.

The table of names and stand-ins is the secret: without it, a stand-in says nothing about
the name it replaces, since stand-ins are dealt in an order drawn at random.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.generate import EN_FIRST, EN_LAST

PERSONS, USERS = "person", "user"
#: The columns of posts that name people, and the kind of name that each holds.
PEOPLE = {"author": PERSONS, "poster": PERSONS, "author_id": USERS, "uid": USERS, "category": USERS}
STAND_INS_DDL = "kind string, value string, stand_in string"
_BUCKETS = 4096


def stand_in(kind: str, number: Column, value: Column) -> Column:
    """The invented name of a ``number`` from 0: given and family name, then digits once all
    pairs are used.  If that is ``value`` itself, the two names change places, which no
    other number gives."""
    given, family = (F.element_at(F.array(*(F.lit(n if kind == PERSONS else n.lower()) for n in names)),
                                  (F.pmod(place, F.lit(len(names))) + 1).cast("int"))
                     for names, place in ((EN_FIRST, number), (EN_LAST, F.floor(number / len(EN_FIRST)))))
    turn = F.floor(number / (len(EN_FIRST) * len(EN_LAST)))
    between, before_digits = (" ", " ") if kind == PERSONS else (".", "")
    digits = F.when(turn > 0, F.concat(F.lit(before_digits), turn.cast("string"))).otherwise("")
    usual = F.concat(given, F.lit(between), family, digits)
    return F.when(usual == value, F.concat(family, F.lit(between), given, digits)).otherwise(usual)


def people_in(posts: DataFrame) -> DataFrame:
    """Every name in ``posts`` once per kind; nulls and empty strings aren't names."""
    named = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for c, kind in PEOPLE.items()))
    return posts.select(F.explode(named).alias("n")).select("n.*").where(F.col("value") != "").distinct()


def deal_stand_ins(names: DataFrame, kind: str, start: int) -> DataFrame:
    """Stand-ins for the distinct ``names`` of one kind, numbered from ``start`` in random order.

    Names are numbered within buckets of a keyed hash, after the names of earlier buckets,
    so no task sorts them all.
    """
    drawn = F.sha2(F.concat(F.lit(secrets.token_hex(32)), F.col("value")), 256)
    mixed = (names.where(F.col("kind") == kind).select("value", drawn.alias("drawn"))
                  .withColumn("bucket", F.pmod(F.xxhash64("drawn"), F.lit(_BUCKETS))))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = mixed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    first = sizes.select("bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("drawn"))
    return (mixed.withColumn("place", place).join(first, "bucket")
                 .select(F.lit(kind).alias("kind"), "value",
                         stand_in(kind, F.col("first") + F.col("place") + F.lit(start - 1), F.col("value")).alias("stand_in")))


def with_stand_ins(posts: DataFrame, stand_ins: DataFrame) -> DataFrame:
    """``posts`` with the people replaced.  A name without a stand-in becomes null, never itself.

    Names are looked up once for each combination that occurs, so that whole posts, texts
    included, are joined once and not per column.
    """
    found = posts.select(*PEOPLE).distinct().withColumn("people", F.struct(*PEOPLE))
    for column, kind in PEOPLE.items():
        known = stand_ins.where(F.col("kind") == kind).select(F.col("value").alias(column),
                                                              F.col("stand_in").alias(f"new_{column}"))
        found = found.join(known, column, "left")
    new = F.struct(*(F.when(F.col(c) == "", "").otherwise(F.col(f"new_{c}")).alias(c) for c in PEOPLE))
    found = found.select("people", new.alias("invented"))
    return (posts.join(found, F.struct(*(posts[c] for c in PEOPLE)) == found["people"])
                 .select(*(F.col("invented")[c].alias(c) if c in PEOPLE else posts[c] for c in posts.columns)))
