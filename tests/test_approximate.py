"""Approximate aggregates against exact answers and their promised bounds."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from feedlake.functions.posts import parse_posts
from feedlake.operators.wordcount import heavy_hitters
from feedlake.plans import posts, sessions, text, topic
from tests.conftest import data_root


def test_heavy_hitters_guarantee_with_pruning(spark):
    rng = random.Random(7)
    # Skewed made-up words: a few heavy ones and a long tail that forces pruning.
    words = [f"w{min(int(rng.paretovariate(0.8)), 50_000)}" for _ in range(60_000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    support, error = 0.01, 0.002
    got = {r["word"]: r["estimate"] for r in heavy_hitters(df, support, error).collect()}
    exact = Counter(words)
    n = len(words)
    for word, count in exact.items():
        if count > support * n:
            assert word in got, word
    for word, estimate in got.items():
        assert exact[word] >= (support - error) * n
        assert exact[word] - error * n <= estimate <= exact[word]


def test_approx_top_words_on_corpus(spark, duck):
    got = {r["word"]: r["estimate"] for r in text.approx_top_words(spark, data_root()).collect()}
    exact = {w: c for w, c, _ in duck.execute(text.WORD_COUNT_SQL).fetchall()}
    n = sum(exact.values())
    assert {w for w, c in exact.items() if c > 0.001 * n} <= set(got)
    assert all(exact[w] >= (0.001 - 0.0001) * n and exact[w] - 0.0001 * n <= e <= exact[w]
               for w, e in got.items())


def _within(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact + 1


def test_distinct_estimates_within_bounds(spark, duck):
    root = data_root()
    per_day = dict(duck.execute(
        "SELECT table_suffix, count(DISTINCT fullVisitorId) FROM web_sessions GROUP BY 1"
    ).fetchall())
    for r in sessions.approx_visitors_per_day(spark, root).collect():
        assert _within(r["visitors_estimate"], per_day[r["table_suffix"]])
    vocab = {p: len(set(w)) for p, w in duck.execute(
        r"""SELECT path, flatten(list(regexp_extract_all(value, '[\p{L}\p{N}_'']+')))
            FROM corpus_lines GROUP BY path""").fetchall()}
    lines = dict(duck.execute("SELECT path, count(*) FROM corpus_lines GROUP BY 1").fetchall())
    for r in text.approx_distinct_words_per_path(spark, root).collect():
        assert _within(r["vocabulary_estimate"], vocab[r["path"]])
        assert r["lines"] == lines[r["path"]]
    messages = spark.read.parquet(f"{root}/topic_messages.parquet")
    parsed = parse_posts(messages).where(F.col("format").isNotNull()
                                         & F.col("author_id").isNotNull())
    exact = {r[0]: (r[1], r[2]) for r in parsed.groupBy(
        F.date_trunc("hour", "publish_time")).agg(F.count(F.lit(1)),
                                                  F.count_distinct("author_id")).collect()}
    for r in topic.approx_distinct_authors_per_hour(spark, root).collect():
        posts_n, authors = exact[r["hour_start"]]
        assert r["posts"] == posts_n and _within(r["authors_estimate"], authors)


def _rank_ok(value, values, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and any(abs(rank - target) <= slack for rank in ranks)


def test_quantiles_are_values_with_close_ranks(spark, duck):
    root = data_root()
    likes = {}
    for source, value in duck.execute(
            "SELECT source, like_count FROM posts WHERE like_count IS NOT NULL").fetchall():
        likes.setdefault(source, []).append(value)
    for r in posts.like_count_quantiles(spark, root).collect():
        values = likes[r["source"]]
        assert r["n"] == len(values)
        assert _rank_ok(r["p50"], values, 0.5) and _rank_ok(r["p90"], values, 0.9)
    views = {}
    for cat, value in duck.execute(
            "SELECT device.deviceCategory, totals.pageviews FROM web_sessions "
            "WHERE totals.pageviews IS NOT NULL").fetchall():
        views.setdefault(cat, []).append(value)
    for r in sessions.pageview_quantiles(spark, root).collect():
        values = views[r["deviceCategory"]]
        assert r["n"] == len(values)
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(r[c], values, q)
    sizes = {}
    for hour, size in duck.execute(
            "SELECT date_trunc('hour', publish_time AT TIME ZONE 'UTC'), octet_length(data) "
            "FROM topic_messages").fetchall():
        sizes.setdefault(hour, []).append(size)
    for r in topic.message_size_quantiles(spark, root).collect():
        values = sizes[r["hour_start"]]
        assert r["messages"] == len(values)
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(r[c], values, q)
