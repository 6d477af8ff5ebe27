"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random

from feedlake.llm import spelling
from feedlake.llm.spelling import count_words, group_spellings


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(own, key=lambda v: (-counts[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def test_variants_like_all_pairs(spark, monkeypatch):
    # Many small leaves, so that words have neighbours in other ones.
    monkeypatch.setattr(spelling, "SAMPLED", 2)
    monkeypatch.setattr(spelling, "LEAF_SAMPLE", 6)
    rng = random.Random(8)
    words = {"".join(rng.choices("abcdeé", k=rng.randrange(6, 9))) for _ in range(250)}
    for word in list(words):
        for _ in range(3):
            at = rng.randrange(len(word))
            words.add(word[:at] + rng.choice(["", "a", "ÿ", word[at] * 2, "ab"]) + word[at + 1:])
    words |= {"aaaaaa", "aaaaaaa", "a" * 300, "a" * 301, "b" + "a" * 300}
    counts = {w: rng.choice([5, 6, 30, 200, 1000, 6000]) for w in words if len(w) >= 6}
    table = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, leaf int").repartition(3)
    found = group_spellings(spark, table)
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert set(map(tuple, found.collect())) == plain_groups(counts)
    assert group_spellings(spark, table.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = [(1, "Größeres größeres GRÖSSERES, größeres1größeres"), (1, "größeres" * 2), (2, None), (3, ""), (None, "größeres short short"),
            (4, "short " * 9)]
    found = count_words(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, word int"))
    assert [tuple(r) for r in found.collect()] == [("größeres", 5)]
