"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import random
import re

from feedlake.llm import lexical_search
from feedlake.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    split = [(i, plain_terms(t)) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    out = []
    for item, text in items.items():
        scored = []
        for doc_id, own in split:
            score = 0
            for term in set(plain_terms(text)):
                df, tf = sum(term in t for _, t in split), own.count(term)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10 ** 9 * tf // (1000 * tf + 8 * (10 + 90 * len(own) * n_docs // total))) if tf else 0
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_ranking_by_definition_in_one_and_many_blocks(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["Ab", "ab", "É", "é", "x1", "1", "été", "日本", "z\u0085z", "no", "yes", *(f"w{i}" for i in range(40))]
    docs = [(i, rng.choice([" ", "-", "_\t"]).join(rng.choices(vocabulary, k=rng.randrange(0, 60)))) for i in range(80)]
    docs += [(100, docs[5][1]), (101, docs[5][1]), (102, ""), (103, None), (104, "yes " * 3000)]
    items = {i: " ".join(rng.choices(vocabulary, k=8)) for i in range(12)} | {50: "", 51: "nowhere"}
    table = spark.createDataFrame([(*d, 1, 2) for d in docs] + [(None, "yes", 1, 2)],
                                  "doc_id long, text string, score int, item_id int").repartition(3)
    asked = spark.createDataFrame([*items.items(), (0, items[0]), (52, None)], "item_id long, text string")
    want = plain_ranking(docs, items, 10)
    for size in (1 << 20, 100):
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", size)
        assert sorted(map(tuple, rank_documents(spark, table, asked).collect())) == want
    assert rank_documents(spark, table.limit(0), asked).count() == 0
    assert rank_documents(spark, table, asked.limit(0)).count() == 0
