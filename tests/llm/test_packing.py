"""Packed sequences unpacked again, and word-wise encoding against the tokenizer itself."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from feedlake.llm.packing import WordEncoder, cut_to_powers_of_two, fill_windows, pack_documents


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def random_text(rng, n):
    parts = ["it's", "don't", "Ünïcode", "éa", "́x", "ΣΑΣ", "1234", "a b", "<|endoftext|>",
             "x y", "漢字かな", "...!?", "\x1c", "a\x85b", "I'LL", "ſt", "İ", "plain", "words", "Word,", "end.", "e,.", "x.,", "é,", "क़", "<|ENDOFTEXT|>", "<|EndOfText|>,", "I\u0307", "It's,"]
    return "".join(rng.choice(parts) + rng.choice([" ", "\n", "\t ", "\r\n", "\x0b"]) for _ in range(n))


def test_encoding_by_word_equals_encoding_whole_texts(tokenizer_path):
    encoder, rng = WordEncoder(tokenizer_path), random.Random(1)
    for n in [0, 1, 5, 80, 300] + [3] * 300:
        text = random_text(rng, n)
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == want


def test_windows_are_full_and_hold_every_token_once():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.choice([1, 3, 40, 511, 512, 700, 4096, 9000]) for _ in range(rng.randrange(40))]
        full, rest = fill_windows([(n, i, 0) for i, n in enumerate(lengths)])
        full += cut_to_powers_of_two(rest)
        tokens = defaultdict(list)
        for window, row in full:
            assert sum(n for n, _, _ in row) == window and window & (window - 1) == 0
            for n, doc, start in row:
                tokens[doc] += range(start, start + n)
        assert all(sorted(tokens[i]) == list(range(n)) for i, n in enumerate(lengths))


def test_documents_can_be_read_back(spark, tokenizer_path):
    rng = random.Random(3)
    texts = [random_text(rng, rng.choice([1, 20, 400, 3000])) for _ in range(60)] + ["", None, "same", "same"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, length int").repartition(3)
    rows = pack_documents(docs, tokenizer_path).collect()
    encoder = WordEncoder(tokenizer_path)
    pieces, sequences, steps = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == np.frombuffer(encoder.encode((text or "").encode()), "<u4").tolist() + [2]
        assert {r["doc_tokens"] for r in own} == {len(ids)}
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        assert sum(r["length"] for r in own) == own[0]["window"] <= 4096
        steps[own[0]["step_group"]].append(own[0]["window"])
    assert all(len(set(w)) == 1 and sum(w) <= 1 << 16 for w in steps.values())


def test_no_documents(spark, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_path).count() == 0
