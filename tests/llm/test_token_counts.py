"""Unigram token counts against scoring every way to cut a word."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

from feedlake.llm.token_counts import count_pieces, count_tokens, fit_scores, word_counts


def all_cuts(word, scores):
    """(score, pieces) of every cut; characters without a piece as bytes."""
    if not word:
        return [(0.0, 0)]
    out = []
    for n in range(1, len(word) + 1):
        tail = word[-n:]
        if tail in scores:
            step = scores[tail], 1
        elif n == 1:
            step = sum(scores[f"<0x{o:02X}>"] for o in tail.encode()), len(tail.encode())
        else:
            continue
        out += [(s + step[0], p + step[1]) for s, p in all_cuts(word[:-n], scores)]
    return out


def test_best_cut_of_random_words():
    rng = random.Random(4)
    scores = {f"<0x{o:02X}>": -9.0 for o in range(256)}
    scores |= {"".join(rng.choices("abc", k=rng.randrange(1, 5))): -rng.random() * 9 for _ in range(40)}
    words = ["".join(rng.choices("abcé", k=rng.randrange(0, 9))) for _ in range(200)]
    want = {w: max(all_cuts(w, scores), key=lambda c: (c[0], -c[1]))[1] for w in words}
    assert count_pieces(words, scores) == want


def test_counts_per_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    long_text = "the cat, the hat\n" * 3000
    rows = [(1, "the cat"), (2, long_text), (3, ""), (4, None), (None, "the cat"), (1, "the cat")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")
    got = count_tokens(docs, path).collect()
    scores, _ = fit_scores(word_counts(docs), path)
    one = count_pieces(["▁the", "▁cat", "▁cat,", "▁hat"], scores)
    short = one["▁the"] + one["▁cat"]
    line = 2 * one["▁the"] + one["▁cat,"] + one["▁hat"]
    assert sorted(((r["doc_id"] or -1, r["n_words"], r["n_tokens"]) for r in got)) == [
        (-1, 2, short), (1, 2, short), (1, 2, short), (2, 12000, 3000 * line), (3, 0, 0), (4, 0, 0)]
    assert one["▁the"] == 1
    assert count_tokens(docs.limit(0), path).count() == 0


def test_scores_fit_the_words_better_each_round(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(8)
    stems, ends = ["walk", "talk", "jump", "é漢", "reckon"], ["", "ing", "ed", "s", "er", "ers"]
    texts = [" ".join(rng.choice(stems) + rng.choice(stems + ends) for _ in range(200)) for _ in range(20)]
    words = word_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    counted = {r["word"].decode(): r["n"] for r in words.collect()}
    assert counted == Counter(w for t in texts for w in t.split())
    scores, likelihoods = fit_scores(words, path, rounds=4)
    assert likelihoods[0] < likelihoods[1] <= likelihoods[2] <= likelihoods[3]
    assert abs(sum(map(math.exp, scores.values())) - 1) < 1e-9
    best = sum(n * max(all_cuts("▁" + w, scores))[0] for w, n in counted.items())
    assert best >= likelihoods[-1]
