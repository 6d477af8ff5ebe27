"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from feedlake.llm.jaccard import shingle_set, similar_documents
from tests.llm.test_simhash import smallest_reachable


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def test_components_like_all_pairs(spark):
    rng = random.Random(4)
    common = [f"licence{i}" for i in range(30)]
    rows = []
    for size in (12, 60, 150):
        base = [f"W{rng.randrange(10 ** 6)}" for _ in range(size)]
        for _ in range(45):
            copy = list(base) + (common if rng.random() < 0.3 else [])
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 9])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10 ** 6)}"
            rows.append(" ".join(copy))
            if rng.random() < 0.4:  # a chain: copies of copies drift away
                base = copy[:size]
    rows += [" ".join(common + [f"y{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(9))]) for _ in range(30)]
    rows += ["one two", "One\tTWO", "one two three", "", " \n", None, "a b c d", "a b c d e", "same " * 500, "same " * 9]
    rng.shuffle(rows)
    sets = dict(enumerate(map(shingles, rows)))
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(rows)],
                                 "doc_id long, text string, n int, node int").repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(spark, docs).collect()}
    assert found == {i: (len(sets[i]), want[i]) for i in sets}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (5, "other words here now"), (9, "A b c d e"),
                                  (None, "a b c d e"), (None, "alone"), (7, None)], "doc_id long, text string")
    found = sorted(map(tuple, similar_documents(spark, docs).collect()), key=str)
    assert found == sorted([(5, 2, 5), (5, 2, 5), (5, 1, 5), (9, 2, 5), (None, 2, 5), (None, 1, None), (7, 0, 7)], key=str)
    assert similar_documents(spark, docs.limit(0)).count() == 0


def test_sets_of_shingles():
    assert len(shingle_set(b"a b c d a b c d", 4)) == 4
    assert len(shingle_set(b"a", 4)) == len(shingle_set(b"a b", 4)) == 1
    assert set(shingle_set(b"b a", 4)).isdisjoint(shingle_set(b"a b", 4))
