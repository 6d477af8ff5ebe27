"""The mix against pouring words into sources one by one."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlake.llm import mixing
from feedlake.llm.mixing import mix_sources, mixed_documents, source_targets


def poured(sizes, weights=(1, 2, 3), limit=3):
    """Targets by sharing again and again what exceeds a source's limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, closed, left = {}, set(), float(sum(sizes.values()))
    while True:
        share = left / (sum(weight[s] for s in names if s not in closed) or 1)
        over = {s for s in names if s not in closed and weight[s] * share > limit * sizes[s]}
        if not over:
            return target | {s: weight[s] * share for s in names if s not in closed}
        target |= {s: float(limit * sizes[s]) for s in over}
        left -= sum(target[s] for s in over)
        closed |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([0, 3, 50, 1000, 90000]) for i in range(rng.randrange(1, 14))} | {None: 40}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    want = poured(sizes)
    assert {r["source"]: r["target"] for r in got.collect()} == pytest.approx(want)


def made_up(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(["wort"] * rng.choice([0, 1, 30, 400])) + "\n", rng.choice(["a", "b", "b", "b", "b", None]))
            for i in range(400)]
    rows += [(900, None, "a"), (901, "x " * 20000, "b"), (902, "few words only", "tiny"), (None, "no id", "a")]
    return rows, spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, size int")


def test_words_taken(spark):
    rows, docs = made_up(spark)
    got = [r.asDict() for r in mix_sources(docs).select("document.doc_id", "document.source", "size", "source_size",
                                                        "target", "taken").collect()]
    assert {r["doc_id"]: r["size"] for r in got} == {i: len((t or "").split()) for i, t, _ in rows}
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
        epochs = r["target"] // r["source_size"]
        assert epochs * r["size"] <= r["taken"] <= (epochs + 1) * r["size"]
    want = poured(dict(sizes))
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    again = mix_sources(docs.repartition(5)).select("document.doc_id", "taken").collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in got}


def test_mixed_table_has_the_words_taken(spark):
    _, docs = made_up(spark)
    taken = {r["doc_id"]: r["taken"] for r in mix_sources(docs).select("document.doc_id", "taken").collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words, texts = Counter(), defaultdict(set)
    for r in mixed.collect():
        words[r["doc_id"]] += len(r["text"].split())
        texts[r["doc_id"]].add(r["text"])
    assert words == Counter({i: n for i, n in taken.items() if n})
    assert all(max(t, key=len).startswith(min(t, key=len)) for t in texts.values())


def test_better_documents_are_taken_first(spark):
    rows = [(i, ("good words " if i % 2 else "b#d w$rds| ") * 20, "only") for i in range(600)]
    rows += [(i, "more " * 40, "other") for i in range(1000, 1600)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = Counter()
    for r in got.select("document.doc_id", "taken").filter("document.source = 'only'").collect():
        taken[r["doc_id"] % 2] += r["taken"]
    assert taken[1] > 2 * taken[0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0 and mixed_documents(docs).count() == 0
    wordless = spark.createDataFrame([(1, None, "a"), (2, " ", None)], docs.schema)
    assert {r["taken"] for r in mix_sources(wordless).collect()} == {0}


def test_keys_of_poor_texts_neither_tie_nor_crowd(spark):
    keys = spark.range(20_000).select(mixing.sampling_key(F.col("id"), F.lit(0.05)).alias("key"))
    assert keys.distinct().count() == 20_000 and keys.filter("NOT key > 0").isEmpty()
    assert keys.groupBy(mixing._slice("key")).count().agg(F.max("count")).first()[0] < 60
