"""Groups spelling variants: words one inserted, deleted or replaced letter apart.

One edit changes few letter counts: two words of one length then differ by one in at
most two letters, words of adjacent lengths in one.  So the words of each length are
kept in a k-d tree over their letter counts, whose leaves are spread over the cluster.
A word is sent to all leaves whose box it can reach with one edit; there the tree goes
on, and what is close in counts is compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import ensure_rdd_checkpoint_dir
from feedlake.llm.texts import id_and_text

WORD_RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Counts kept per word: letters whose code points agree in the last bits share one.
LETTERS = 32
#: One word in so many shapes the trees; a leaf gets about that many times ``LEAF_SAMPLE`` words.
SAMPLED, LEAF_SAMPLE = 128, 64
#: Words compared one by one at the bottom of a tree.
BUCKET = 48
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 1 << 19


def _count_batches(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    def handed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                          ["word", "n"])
    held: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column("text"):
            held.update(w for w in WORD_RUN.findall(text.as_py().lower().decode("utf-8", "replace"))
                        if len(w) >= min_length)
            if len(held) > HELD_WORDS:
                yield handed_on()
                held.clear()
    yield handed_on()


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word``, ``n``: runs of Latin letters, A-Z lower-cased, that are long and frequent enough."""
    return (id_and_text(docs).mapInArrow(partial(_count_batches, min_length=min_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points of the words, shorter ones filled up with zeros."""
    padded = "".join(w.ljust(length, "\0") for w in words)
    return np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(len(words), length)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    out = np.zeros((len(letters), LETTERS), np.int16 if letters.shape[1] < 1 << 14 else np.int64)
    rows = np.arange(len(letters))
    for column in letters.T:
        out[rows, column % LETTERS] += column > 0
    return out


def _split(counts: np.ndarray) -> tuple[int, int] | None:
    """Letter and count that cut the words best into two halves; None if all are alike."""
    best, found = len(counts), None
    for most in np.unique(counts)[:-1]:
        below = (counts <= most).sum(axis=0)
        uneven = np.where((below > 0) & (below < len(counts)), np.abs(2 * below - len(counts)), len(counts))
        letter = int(uneven.argmin())
        if uneven[letter] < best:
            best, found = uneven[letter], (letter, int(most))
    return found


def _reach(own: np.ndarray, most: int, letter: int, crossed: np.ndarray, edits: np.ndarray):
    """Which words can have a neighbour on either side of a cut, and the letters they change for it.

    A neighbour's count of a letter differs by one at most, in no more than ``edits`` letters.
    """
    bit = np.uint32(1 << letter)
    for inside, near in ((own <= most, own == most + 1), (own > most, own == most)):
        changed = np.where(near, crossed | bit, crossed)
        fits = (inside | near) & (np.bitwise_count(changed) <= edits)
        yield fits, changed


def build_tree(counts: np.ndarray, leaf_size: int, numbers: Iterator[int]):
    """Nested (letter, most, below, above), with a number for each leaf."""
    cut = _split(counts) if len(counts) > leaf_size else None
    if cut is None:
        return next(numbers)
    below = counts[:, cut[0]] <= cut[1]
    return *cut, build_tree(counts[below], leaf_size, numbers), build_tree(counts[~below], leaf_size, numbers)


def _leaves(tree, counts: np.ndarray, edits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Leaf numbers with the places of the words that reach them within ``edits`` letters."""
    todo = [(tree, np.arange(len(counts)), np.zeros(len(counts), np.uint32))]
    while todo:
        node, places, crossed = todo.pop()
        if not len(places):
            continue
        if isinstance(node, int):
            yield node, places
            continue
        letter, most, *sides = node
        for side, (fits, changed) in zip(sides, _reach(counts[places, letter], most, letter, crossed, edits)):
            todo.append((side, places[fits], changed[fits]))


def _deal_batches(batches: Iterator[pa.RecordBatch], trees: dict) -> Iterator[pa.RecordBatch]:
    """Each word for its own leaf (``home``) and for those where it may have neighbours."""
    for batch in batches:
        words = batch.to_pandas()
        for length, own in words.groupby(words["word"].str.len()):
            counts = _letter_counts(_letters(list(own["word"]), length))
            dealt = []
            home = np.empty(len(own), np.int64)
            for leaf, places in _leaves(trees.get(length, -length), counts, 0):
                home[places] = leaf
                dealt.append((leaf, places))
            for target, edits in ((length, 2), (length + 1, 1)):
                for leaf, places in _leaves(trees.get(target, -target), counts, edits):
                    dealt.append((leaf, places[home[places] != leaf]))
            leaves = np.repeat([leaf for leaf, _ in dealt], [len(p) for _, p in dealt])
            places = np.concatenate([p for _, p in dealt])
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaves, pa.int64()), pa.array(own["word"].to_numpy()[places], pa.string()),
                 pa.array(own["n"].to_numpy()[places], pa.int64()), pa.array(home[places] == leaves)],
                ["leaf", "word", "n", "home"])


def _one_edit(a: np.ndarray, b: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether each ``a`` becomes ``b`` by replacing one letter, or inserting one where it is shorter."""
    replaced = (a != b).sum(axis=1) == 1
    start = np.logical_and.accumulate(a[:, :-1] == b[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a[:, :-1] == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return np.where(shorter, start + end >= a.shape[1] - 1, replaced)


def near_pairs(letters: np.ndarray, home: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of words one edit apart, where b is at ``home`` in this leaf."""
    counts, edits = _letter_counts(letters), np.where(shorter, 1, 2).astype(np.int16)
    todo = [(np.flatnonzero(home), np.arange(len(letters)), np.zeros(len(letters), np.uint32))]
    found = [(np.empty(0, np.int64),) * 2]
    while todo:
        points, seekers, crossed = todo.pop()
        if not len(points) or not len(seekers):
            continue
        cut = _split(counts[points]) if len(points) > BUCKET else None
        if cut is not None:
            letter, most = cut
            below = counts[points, letter] <= most
            sides = _reach(counts[seekers, letter], most, letter, crossed, edits[seekers])
            for side, (fits, changed) in zip((points[below], points[~below]), sides):
                todo.append((side, seekers[fits], changed[fits]))
            continue
        step = max(1, (1 << 18) // len(points))
        for at in range(0, len(seekers), step):
            own = seekers[at:at + step]
            apart = np.zeros((len(points), len(own)), counts.dtype)
            for mine, theirs in zip(counts[own].T.copy(), counts[points].T):
                apart += np.abs(mine - theirs[:, None])
            b, a = np.nonzero(apart <= edits[own])
            a, b = own[a], points[b]
            good = _one_edit(letters[a], letters[b], shorter[a])
            found.append((a[good], b[good]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _search_leaf(rows: pa.Table) -> pa.Table:
    """For each word with neighbours in this leaf: how many, and the most frequent one."""
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    home = rows.column("home").to_numpy()
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    if not home.any():
        return pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()),
                         "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
    length = int(sizes[home][0])
    shorter = sizes < length
    a, b = near_pairs(_letters(words, length), home, shorter)
    back = shorter[a]  # the longer word learns of the shorter one here as well
    word, near = np.concatenate([a, b[back]]), np.concatenate([b, a[back]])
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[near], -n[near], word))
    word, near = word[order], near[order]
    own, first, times = np.unique(word, return_index=True, return_counts=True)
    return pa.table({"word": pa.array([words[i] for i in own], pa.string()), "n_near": pa.array(times, pa.int64()),
                     "near": pa.array([words[i] for i in near[first]], pa.string()),
                     "near_n": pa.array(n[near[first]], pa.int64())})


def _trees(words: DataFrame) -> dict:
    """A tree for every word length of which the sample has several leaves."""
    sample = pd.Series([r["word"] for r in words.filter(F.pmod(F.xxhash64("word"), F.lit(SAMPLED)) == 0).collect()],
                       dtype=object)
    numbers = count()
    return {length: build_tree(_letter_counts(_letters(list(own), length)), LEAF_SAMPLE, numbers)
            for length, own in sample.groupby(sample.str.len()) if len(own) > LEAF_SAMPLE}


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root`` of all words with a form; each round doubles the steps taken.

    Forms are several times as frequent as their words, so chains are short.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def group_spellings(spark: SparkSession, words: DataFrame, factor: int = 5) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root`` of every word of `count_words`.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of them
    (ties: the first by code point) if it is at least ``factor`` times as frequent, else
    null.  ``root`` is where following forms ends, the word itself without one.
    """
    ensure_rdd_checkpoint_dir(spark)
    words = words.select("word", "n").checkpoint()
    dealt = words.mapInArrow(partial(_deal_batches, trees=_trees(words)), "leaf long, word string, n long, home boolean")
    found = dealt.groupBy("leaf").applyInArrow(_search_leaf, "word string, n_near long, near string, near_n long")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    formed = -F.col("best.minus_n") >= factor * F.col("n")
    known = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best.near")).alias("form"),
        F.when(formed, -F.col("best.minus_n")).alias("form_n")).checkpoint()
    return (known.join(_roots(known.filter(F.col("form").isNotNull())), "word", "left")
                 .withColumn("root", F.coalesce("root", "word")))
