"""Word rules, line reading and the file-to-file word counts."""

from __future__ import annotations

import os
import unicodedata

import pytest
from pyspark.sql import functions as F
from feedlake.operators.checks import RowsMismatch
from feedlake.plans import text as jobs

# Lines and their expected words under both rules.
CASES = [
    ("Flourish. Flourish! Flourishing flourish",
     ["Flourish", "Flourish", "Flourishing", "flourish"],
     ["Flourish", "Flourish", "Flourishing", "flourish"]),
    ("'tis the king's stomach, upset-stomachs",
     ["'tis", "the", "king's", "stomach", "upset", "stomachs"],
     ["'tis", "the", "king's", "stomach", "upset", "stomachs"]),
    ("unstomach", ["unstomach"], ["unstomach"]),
    ("café naïve snake_case 42 x²", ["café", "naïve", "snake_case", "42", "x²"],
     ["caf", "na", "ve", "snake", "case", "x"]),
    ("你好，世界", ["你好", "世界"], []),
    ("éa", ["e", "a"], ["e", "a"]),
    ("ＡＢＣ full-width\r", ["ＡＢＣ", "full", "width"], ["full", "width"]),
    ("", [], []),
]


def python_words(line: str, ascii_only: bool = False) -> list[str]:
    """Maximal runs of word characters, from Unicode categories directly."""
    def is_word(ch: str) -> bool:
        if ascii_only:
            return ch == "'" or ("A" <= ch <= "Z") or ("a" <= ch <= "z")
        return ch in "_'" or unicodedata.category(ch)[0] in "LN"
    out, run = [], []
    for ch in line:
        if is_word(ch):
            run.append(ch)
        elif run:
            out.append("".join(run))
            run = []
    if run:
        out.append("".join(run))
    return out


# Characters from long-standing Unicode blocks: letters with and without
# accents, combining marks, CJK, digits of several scripts, superscripts,
# Roman numerals, full-width and mathematical letters, emoji, punctuation.
ALPHABET = ("aZé'_ \t\r-.,!?\u0301\u0308\u20dd你好世界，。ΩжЖ٣४²³⁴ⅷⅧ０ＡＢｃ𝔘𝕏😀🙂"
            "ǅᾈ\u00a0\u2028«»—…·")


def _write(folder, name, lines, newline=b"\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(newline.join(x.encode() for x in lines) + newline)


def test_numbered_lines_across_splits(spark, scratch):
    # Many small splits per file: line numbers must still run 1..n in order.
    big = [f"line {i} {'x' * (i % 7)}" + ("\r" if i % 5 == 0 else "") for i in range(1, 3001)]
    big[10] = "inner\rcarriage"
    big[11] = ""
    _write(scratch, "a/big.txt", big)
    _write(scratch, "b/small.txt", ["one", "two\r", ""])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = jobs.scan_text_files(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r["path"], r["line_no"]): r["value"] for r in rows}
    want = {("a/big.txt", i + 1): v[:-1] if v.endswith("\r") else v for i, v in enumerate(big)}
    want.update({("b/small.txt", 1): "one", ("b/small.txt", 2): "two", ("b/small.txt", 3): ""})
    assert got == want


def test_word_count_files_job(spark, scratch):
    _write(scratch, "in/a.txt", [c[0] for c in CASES])
    _write(scratch, "in/b.txt", ["Flourish Flourish"], newline=b"\r\n")
    rows = jobs.count_words_in_files(spark, f"{scratch}/in", f"{scratch}/out").collect()
    got = {r["word"]: r["count"] for r in rows}
    assert got["Flourish"] == 4 and got["flourish"] == 1 and got["你好"] == 1
    assert all(r["line"] == f"{r['word']}: {r['count']}" for r in rows)
    written = spark.read.text(f"{scratch}/out").count()
    assert written == len(rows)


def test_checked_count_keeps_prefix_matches(spark, scratch):
    _write(scratch, "in/a.txt", [c[0] for c in CASES[:3]])
    expected = [("Flourish", 2), ("Flourishing", 1), ("stomach", 1), ("stomachs", 1)]
    rows, counters = jobs.checked_word_count_in_files(spark, f"{scratch}/in",
                                                      f"{scratch}/out", expected=expected)
    assert sorted((r["word"], r["count"]) for r in rows.collect()) == sorted(expected)
    distinct = {"Flourish", "Flourishing", "flourish", "'tis", "the", "king's", "stomach",
                "upset", "stomachs", "unstomach"}
    assert counters == {"matched_words": 4, "unmatched_words": len(distinct) - 4}


def test_checked_count_fails_on_mismatch(spark, scratch):
    _write(scratch, "in/a.txt", [c[0] for c in CASES[:3]])
    with pytest.raises(RowsMismatch) as err:
        jobs.checked_word_count_in_files(spark, f"{scratch}/in", f"{scratch}/out",
                                         expected=[("Flourish", 3), ("stomach", 1)])
    assert "Flourish" in str(err.value) and "stomachs" in str(err.value)
    assert not os.path.exists(f"{scratch}/out")


def test_expect_rows_is_a_multiset_check(spark):
    from feedlake.operators.checks import expect_rows
    got = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "word string, count bigint")
    expect_rows(got, spark.createDataFrame([("b", 2), ("a", 1), ("a", 1)], got.schema))
    with pytest.raises(RowsMismatch) as err:
        expect_rows(got, spark.createDataFrame([("a", 1), ("b", 2)], got.schema))
    assert "unexpected rows: [('a', 1)]" in str(err.value)


def test_command_line_lists_and_runs(spark, capsys):
    from feedlake.__main__ import JOBS, main
    assert "top_words" in JOBS and "upsert_into" not in JOBS
    assert main(["list"]) == 0
    assert "top_words" in capsys.readouterr().out


def test_match_counts_table(spark):
    from feedlake.operators.checks import match_counts
    words = spark.createDataFrame([("Flourish",), ("flourish",), ("stomachs",), (None,)], "word string")
    row = match_counts(words, F.col("word").rlike(r"\A(?:Flourish|stomach)")).first()
    assert (row["matched_words"], row["unmatched_words"]) == (2, 2)


def test_paths_as_written_and_hidden_files_refused(spark, scratch):
    os.makedirs(f"{scratch}/in/sub")
    for name in ("a b+c%20.txt", "sub/é.txt"):
        with open(f"{scratch}/in/{name}", "w") as fh:
            fh.write("one word\n")
    open(f"{scratch}/in/_SUCCESS", "w").close()
    assert {r["path"] for r in jobs.scan_text_files(spark, f"{scratch}/in").collect()} == {"a b+c%20.txt", "sub/é.txt"}
    with open(f"{scratch}/in/sub/_x", "w") as fh:
        fh.write("lost\n")
    with pytest.raises(ValueError, match="_x would be skipped"):
        jobs.scan_text_files(spark, f"{scratch}/in")


def test_counters_are_written(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/1.txt", "w") as fh:
        fh.write("Flourish of trumpets\n")
    jobs.checked_word_count_in_files(spark, f"{scratch}/in", f"{scratch}/out", "Flourish", [("Flourish", 1)])
    counters = {r["counter"]: r["value"] for r in spark.read.json(f"{scratch}/out_counters").collect()}
    assert counters == {"matched_words": 1, "unmatched_words": 2}
