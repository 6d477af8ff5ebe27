"""Quality rules applied as a short-circuit cascade.

A document passes if no rule rejects it, so the order of the rules changes the
cost alone.  Each task tries all rules on the first documents it reads, and
then runs those first that reject most documents per second.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from time import perf_counter

import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.llm.texts import id_and_text, small_batches

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"


class Document:
    """Statistics of one text, each computed when first asked for."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text.decode()) - sum(self.text.count(c) for c in SPACES)

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(c) for c in SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that have a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside runs of three that occur more than once."""
        runs = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(runs)) == len(runs):
            return 0
        times, covered, end = Counter(runs), 0, 0
        for at, run in enumerate(runs):
            if times[run] > 1:
                covered += at + 3 - max(at, end)
                end = at + 3
        return covered

    @cached_property
    def n_capitals(self) -> int:
        """Words of two and more letters without a small one."""
        return sum(len(w) > 1 and w.isupper() for w in self.words)


#: Reasons to reject a document.
RULES: dict[str, Callable[[Document], bool]] = {
    "too short": lambda d: d.n_words < 50,
    "repeated words": lambda d: 100 * d.n_repeat_words > 50 * d.n_words,
    "symbols": lambda d: 5 * d.n_symbols > d.n_words,
    "repeated lines": lambda d: 2 * d.n_dup_lines > len(d.lines),
    "capitals": lambda d: 2 * d.n_capitals > d.n_words,
    "word length": lambda d: not 2 * d.n_words <= d.word_chars <= 20 * d.n_words,
}


class Cascade:
    """Runs rules in the order of what they reject per second.

    Cost and rejections are measured on the first ``sample`` documents.
    """

    def __init__(self, rules: dict[str, Callable[[Document], bool]], sample: int):
        self.rules, self.left = list(rules.values()), sample
        self.seconds, self.rejected = dict.fromkeys(self.rules, 0.0), dict.fromkeys(self.rules, 0)

    def keeps(self, document: Document) -> bool:
        if not self.left:
            return not any(rule(document) for rule in self.rules)
        for rule in self.rules:
            fresh, began = Document(document.text), perf_counter()  # no rule gains from another's work
            self.rejected[rule] += rule(fresh)
            self.seconds[rule] += perf_counter() - began
        self.left -= 1
        if not self.left:
            self.rules.sort(key=lambda r: self.rejected[r] / (self.seconds[r] + 1e-9), reverse=True)
        return not any(rule(document) for rule in self.rules)


def _judge_batches(batches: Iterator[pa.RecordBatch], rules: dict, statistics: tuple[str, ...],
                   sample: int) -> Iterator[pa.RecordBatch]:
    cascade = Cascade(rules, sample)
    for batch in small_batches(batches):
        rows = []
        for text in batch.column("text"):
            document = Document(text.as_py())
            rows.append((*(getattr(document, s) for s in statistics), cascade.keeps(document)))
        columns = list(zip(*rows)) if rows else [()] * (len(statistics) + 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:-1]),
             pa.array(columns[-1], pa.bool_())], ["doc_id", *statistics, "kept"])


def judge_documents(docs: DataFrame, statistics: tuple[str, ...] = (),
                    rules: dict[str, Callable[[Document], bool]] = RULES,
                    sample: int = 200) -> DataFrame:
    """``doc_id``, the named ``statistics`` of `Document`, and ``kept`` for every row.

    A null or empty text has no words and counts as too short; rows without
    doc_id and repeated rows are judged like others.
    """
    return id_and_text(docs).mapInArrow(
        partial(_judge_batches, rules=rules, statistics=statistics, sample=sample),
        ", ".join(["doc_id long", *(f"{s} long" for s in statistics), "kept boolean"]))
