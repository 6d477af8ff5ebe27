"""Quality statistics by their definitions, and verdicts that no order changes."""

from __future__ import annotations

import random
import re

from feedlake.llm.quality_rules import RULES, Cascade, Document, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_definition(text):
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_statistics_of_random_texts(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice(["a", "b", "é#", "漢", "x y", "<b>"]) + rng.choice([" ", " ", "\n", "\r\n", "\t"])
                     for _ in range(rng.randrange(0, 90))) for _ in range(80)] + ["", "one"]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate([*texts, None])],
                                 "doc_id long, text string, kept boolean")
    got = {r["doc_id"]: r for r in judge_documents(docs, NAMES).collect()}
    for i, text in enumerate([*texts, ""]):
        assert tuple(got[i][n] for n in NAMES) == by_definition(text), text
        assert got[i]["kept"] == (not any(rule(Document(text.encode())) for rule in RULES.values()))
    assert judge_documents(docs.limit(0), NAMES).count() == 0


def test_rules_that_reject_most_for_their_cost_come_first():
    def costly(document):
        return sum(range(20_000)) < 0

    rules = {"never": lambda d: False, "costly": costly, "cheap": lambda d: d.n_words < 3}
    cascade = Cascade(rules, sample=20)
    kept = [cascade.keeps(Document(t)) for t in [b"a b c d", b"a"] * 20]
    assert kept == [True, False] * 20
    assert cascade.rules[0] is rules["cheap"]


def test_kinds_of_junk_and_prose():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(300)]
    prose = " ".join(words)
    junk = [prose.upper(), " | ".join(words), " ".join(w for w in words for _ in range(9)),
            "\n".join(words[:9] * 30), " ".join(words[:40])]
    assert not any(rule(Document(prose.encode())) for rule in RULES.values())
    assert all(any(rule(Document(t.encode())) for rule in RULES.values()) for t in junk)
