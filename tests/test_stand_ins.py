"""Posts with invented people: the laws that tie names and stand-ins, over two runs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlake.operators import stand_ins
from feedlake.plans import archive
from tests.conftest import data_root
from tests.helpers import post, posts_df

KINDS = {"person": ["author", "poster"], "user": ["author_id", "uid", "category"]}


def stand_ins_of(before, after):
    """Name to stand-in per kind, after checking that rows agree in everything else."""
    people = [c for columns in KINDS.values() for c in columns]
    rest = [c for c in before.columns if c not in people]
    old, new = before.collect(), after.collect()
    assert after.columns == before.columns
    assert Counter(repr([r[c] for c in rest]) for r in old) == Counter(repr([r[c] for c in rest]) for r in new)
    by_post = {r["doc_id"]: r for r in new}
    found = {}
    for kind, columns in KINDS.items():
        pairs = {(r[c], by_post[r["doc_id"]][c]) for r in old for c in columns if by_post[r["doc_id"]]["title"] == r["title"]}
        assert all((a == b) == (a in ("", None)) for a, b in pairs)
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)
        found[kind] = dict(pairs)
    return found


def test_known_people_keep_their_stand_ins(spark, scratch):
    rows = [post(i, author=f"Name {i % 700}", poster=["", None, "Name 3", "name 3", "Name 3 "][i % 5],
                 author_id=f"u{i % 9}", uid=f"u{i % 4}", category="") for i in range(900)]
    path = f"{scratch}/posts.parquet"
    posts_df(spark, rows[:600] + rows[:5]).write.parquet(path)
    first = stand_ins_of(spark.read.parquet(path), archive.pseudonymize_posts(spark, scratch))
    posts_df(spark, rows[600:]).write.mode("append").parquet(path)
    second = stand_ins_of(spark.read.parquet(path), archive.pseudonymize_posts(spark, scratch))
    assert all(second[kind].items() >= first[kind].items() for kind in KINDS)
    assert len(second["person"]) == 704 and len(first["person"]) < 704


def test_a_name_is_never_its_own_stand_in(spark):
    numbers = spark.range(1000).select("id", stand_ins.stand_in("person", F.col("id"), F.lit("")).alias("usual"))
    rows = numbers.select("usual", stand_ins.stand_in("person", F.col("id"), F.col("usual")).alias("other")).collect()
    assert len({name for r in rows for name in r}) == 2000
    assert rows[0]["usual"] == "Aldo Ashdown" and rows[0]["other"] == "Ashdown Aldo" and rows[480]["usual"] == "Aldo Ashdown 1"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_post_table(spark, scale):
    root = data_root(scale)
    posts = spark.read.parquet(f"{root}/posts.parquet")
    shared = archive.pseudonymize_posts(spark, root)
    assert shared.count() == posts.count() and shared.columns == posts.columns

    def sizes(df, column):
        return sorted(r["count"] for r in df.groupBy(column).count().collect())
    assert all(sizes(posts, c) == sizes(shared, c) for c in ["author", "author_id", "uid", "category", "poster", "content"])
