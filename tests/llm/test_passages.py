"""Shared passages against passages planted in random text."""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np

from feedlake.llm import passages
from feedlake.llm.passages import GAP_COST, chain_matches, edits, shared_passages, widest


def test_edits_by_recursion():
    @lru_cache(None)
    def slow(a, b):
        if not a or not b:
            return len(a) + len(b)
        return min(slow(a[1:], b) + 1, slow(a, b[1:]) + 1, slow(a[1:], b[1:]) + (a[0] != b[0]))

    rng = random.Random(1)
    for _ in range(200):
        a, b = (tuple(rng.choices([b"x", b"y", b"z"], k=rng.randrange(7))) for _ in range(2))
        assert edits(list(a), list(b)) == slow(a, b)


def test_best_chain_of_random_matches():
    def best(blocks, i, memo):
        """Score of the best chain that ends with block i, by trying all predecessors."""
        if i not in memo:
            a, b, n = blocks[i]
            memo[i] = n + max([0.0] + [best(blocks, j, memo) - GAP_COST * (a - c - m + b - d - m)
                                       for j, (c, d, m) in enumerate(blocks) if c + m <= a and d + m <= b])
        return memo[i]

    rng = random.Random(2)
    for _ in range(60):
        here, there = (np.array(rng.choices(range(0, 90), k=12)) for _ in range(2))
        chains = chain_matches(here, there)
        blocks = [block for chain in chains for block in chain]
        memo = {}
        want = max(best(blocks, i, memo) for i in range(len(blocks)))
        top = chains[0]
        got = sum(n for _, _, n in top) - GAP_COST * sum(
            c - a - n + d - b - n for (a, b, n), (c, d, _) in zip(top, top[1:]))
        assert abs(got - want) < 1e-9


def words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 8))) for _ in range(n)]


def test_planted_passages(spark):
    rng = random.Random(3)
    passage = words(rng, 60)
    fuzzy = passage[:20] + ["changed"] + passage[21:40] + ["added"] + passage[40:]
    texts = {i: words(rng, 300) for i in range(40)}
    texts[4][100:100] = passage
    texts[9][:0] = passage
    texts[12] += passage
    texts[20][50:50] = fuzzy
    texts[30][10:10] = passage[:40]  # too short
    texts[33] = texts[32]
    texts[35] = texts[34][:150] + words(rng, 5) + texts[34][150:]
    rows = [(i, rng.choice([" ", "\n "]).join(w), 1) for i, w in texts.items()]
    rows += [(None, " ".join(passage), 1), (50, None, 1), (51, "", 1), rows[4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    got = {(r["doc_id"], r["first_doc_id"]): r for r in shared_passages(spark, docs).collect()}
    assert set(got) == {(9, 4), (12, 4), (20, 4), (33, 32), (35, 34)}
    spans = {pair: (r["start"], r["end"], r["first_start"], r["first_end"]) for pair, r in got.items()}
    assert spans == {(9, 4): (0, 60, 100, 160), (12, 4): (300, 360, 100, 160), (20, 4): (50, 111, 100, 160),
                     (33, 32): (0, 300, 0, 300), (35, 34): (0, 305, 0, 300)}
    assert got[9, 4]["similarity"] == 1 and abs(got[20, 4]["similarity"] - (1 - 2 / 61)) < 1e-9


def test_exact_passages_of_every_short_length(spark):
    rng = random.Random(4)
    rows, want = [], set()
    for i in range(400):
        passage, a, b = words(rng, 50 + i % 11), words(rng, 40), words(rng, 40)
        rows += [(2 * i, " ".join(a[:20] + passage + a[20:])), (2 * i + 1, " ".join(b[:30] + passage + b[30:]))]
        want.add((2 * i + 1, 30, 30 + len(passage), 2 * i, 20, 20 + len(passage)))
    got = shared_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r)[:6] for r in got.collect()} == want


def test_copies_whose_parts_occur_earlier(spark):
    rng = random.Random(5)
    passage, exact = words(rng, 80), words(rng, 50)
    texts = {3: passage[:40], 4: passage[40:], 10: passage, 20: passage,
             5: exact[:49], 6: exact[1:], 11: exact, 21: exact}
    rows = [(i, " ".join(words(rng, 60) + part + words(rng, 60))) for i, part in texts.items()]
    got = shared_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == {(20, 60, 140, 10, 60, 140, 1.0), (21, 60, 110, 11, 60, 110, 1.0)}


def test_passages_with_replaced_words(spark):
    rng = random.Random(6)
    rows, shares = [], {0.8: 0.9, 0.85: 0.97, 0.9: 1, 0.95: 1}
    for i in range(800):
        passage = words(rng, 80)
        changed = passage.copy()
        for at in rng.sample(range(1, 79), round(80 * (1 - list(shares)[i % 4]))):
            changed[at] = "changed" + changed[at]
        rows += [(2 * i + k, " ".join(words(rng, 30) + part + words(rng, 30))) for k, part in enumerate((passage, changed))]
    got = shared_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["first_doc_id"] == r["doc_id"] - 1 and r["similarity"] >= 0.8 for r in got)
    found = {r["doc_id"] // 2 for r in got}
    for kind, (similarity, share) in enumerate(shares.items()):
        assert len([i for i in found if i % 4 == kind]) >= 200 * share, similarity


def test_similarity_counts_every_changed_word(spark):
    rng = random.Random(8)
    rows = []
    for i in range(0, 60, 3):
        text = words(rng, 300)
        changed = [w + "q" if at % 23 == 11 else w for at, w in enumerate(text)]
        rows += [(i, " ".join(text)), (i + 1, " ".join(changed)), (i + 2, " ".join(text[:150] + changed[150:]))]
    texts = {i: text.encode().split() for i, text in rows}
    got = shared_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got} == {i for i in texts if i % 3}
    for r in got:
        here, there = texts[r["doc_id"]][r["start"]:r["end"]], texts[r["first_doc_id"]][r["first_start"]:r["first_end"]]
        assert abs(r["similarity"] - (1 - edits(here, there) / max(len(here), len(there)))) < 1e-9


def test_widest_keeps_every_run():
    rng = random.Random(7)
    for _ in range(200):
        spans = [(a, a + rng.randrange(5, 20)) for a in rng.choices(range(60), k=15)]
        kept = widest([{"start": a, "end": b, "similarity": 1.0, "first_start": 0, "first_end": b - a} for a, b in spans], 5)
        runs = {x for a, b in spans for x in range(a, b - 4)}
        assert runs == {x for p in kept for x in range(p["start"], p["end"] - 4)}
        assert len(kept) <= len(set(spans))


def test_matches_are_found_part_by_part(spark, monkeypatch):
    rng = random.Random(9)
    stored = []

    def counted(df, name, *by, saved=passages.saved):
        table = saved(df, name, *by)
        if name == "matches":
            stored.append(table.selectExpr("coalesce(sum(size(matches)), 0)").first()[0])
        return table

    monkeypatch.setattr(passages, "saved", counted)
    copies = [" ".join(words(rng, 300)) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(copies * 2)), "doc_id long, text string")
    assert {tuple(r) for r in shared_passages(spark, docs).collect()} == {
        (i + 10, 0, 300, i, 0, 300, 1.0) for i in range(10)}
    assert sum(stored) >= 10 * 251 and max(stored) < sum(stored) / 2


def test_texts_with_too_few_common_words_are_not_aligned(monkeypatch):
    rng = random.Random(10)
    phrase, calls = words(rng, 12), []
    monkeypatch.setattr(passages, "align", lambda *a: calls.append(a) or [])

    def row(number, text, other):
        return (number, 1, 0, len(text), number + 1, 2, 0, len(other), [[0, len(text), 0, len(other), 40, 40, 12]],
                " ".join(text).encode(), " ".join(other).encode())

    a, b = (words(rng, 40) + phrase + words(rng, 40) for _ in range(2))
    rows = [row(1, a, b), row(3, a, a)]
    schema = passages._arrow_schema(passages._CHAINS + ", text binary, other_text binary")
    list(passages._align_batches(iter([passages._batch_of(rows, schema)]), 50, 0.8))
    assert len(calls) == 1 and calls[0][0] == calls[0][1]


def test_no_documents(spark):
    assert shared_passages(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
