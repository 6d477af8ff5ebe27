"""Repeated lines against comparing every run with all earlier ones."""

from __future__ import annotations

import random

import pytest

from feedlake.llm.line_dedup import remove_repeated_lines, repeated_runs, without_repeated_lines


def by_definition(rows, min_chars, min_lines):
    """Texts of {(doc_id, text)} after removal; documents in the order of doc_id."""
    seen_lines, seen_runs, out = set(), set(), {}
    for doc_id, text in rows:
        lines = text.split("\n")
        worded = [i for i, line in enumerate(lines) if line.split()]
        gone = set()
        for i in worded:
            if lines[i] in seen_lines and len(lines[i]) >= min_chars:
                gone.add(i)
            seen_lines.add(lines[i])
        for at in range(len(worded) - min_lines + 1):
            rows_of_run = worded[at:at + min_lines]
            run = tuple(lines[i] for i in rows_of_run)
            if run in seen_runs:
                gone |= set(range(rows_of_run[0], rows_of_run[-1] + 1))
            seen_runs.add(run)
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)
    return out


@pytest.mark.parametrize("min_lines", [1, 2, 3, 4])
def test_random_texts(spark, min_lines):
    rng = random.Random(min_lines)
    pool = ["a", "b", "c", "dd dd", "", "  ", "a long line of text", "another long line", "é" * 12]
    rows = [(i, "\n".join(rng.choices(pool + [f"own {i}"] * 4, k=rng.randrange(0, 14)))) for i in range(60)]
    rows += [(100 + i, rows[5][1]) for i in range(5)]
    docs = spark.createDataFrame([(*r, 0, "en") for r in rows], "doc_id long, text string, line int, removed string")
    got = remove_repeated_lines(docs.repartition(3), min_chars=12, min_lines=min_lines)
    assert {r["document"]["doc_id"]: (r["text"], r["removed"]) for r in got.collect()} == by_definition(
        rows, 12, min_lines)


def test_copies_go_and_odd_rows_stay(spark):
    text = "A first line that is long enough to count.\nshort\nA second line that is long enough too."
    rows = [(3, text), (3, text), (7, text), (8, "kept words\n" + text), (1, None), (2, ""), (None, "no id here")]
    docs = spark.createDataFrame([(*r, "x", 1, True, 2) for r in rows],
                                 "doc_id long, text string, row string, n int, stays boolean, gone_id int")
    kept = without_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or -1, r["text"]) for r in kept.collect()), key=str) == sorted(
        [(3, text), (3, text), (7, "short"), (8, "kept words\nshort"), (1, None), (2, ""), (-1, "no id here")], key=str)
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_long_copies_are_one_run_each(spark):
    body = [f"line {i}" for i in range(50)]
    rows = [(1, body), (2, ["x", *body[7:44], "y"]), (3, [*body[:3], "z", *body[20:], "", *body[:5]]),
            (4, body), (None, ["own"])]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows], "doc_id long, text string")
    got = {(r["doc_id"], r["row"], r["last_row"], r["copied_from"]) for r in repeated_runs(docs).collect()}
    assert got == {(2, 1, 37, 1), (3, 4, 33, 1), (3, 35, 39, 1), (4, 0, 49, 1)}
