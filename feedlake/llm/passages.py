"""Passages that documents share, word by word or with small changes.

Runs of five words are the seeds.  Of every five successive ones the smallest
hash is kept, so two texts with a common stretch keep the same seeds there.
Documents are compared where they have a key in common: a seed, two seeds near
each other, or all words of a passage of the least length.  Each key is matched
with its first occurrence only, however often it is copied.  A text that merely
has a common phrase takes the phrase's seed, but not the longer keys around it.
Matches of two documents that lie in the same order are chained, with a cost for
gaps, and the words of a chain and around it are aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.config import ensure_rdd_checkpoint_dir
from feedlake.llm.texts import saved, shuffles_freed, small_batches

SEED_WORDS = 5
WINDOW = 5
GAP_COST = 0.05
EDIT_COST = 3
MOST_LOSS = 12
#: Better chains of two texts that take in others inside their range.
MOST_WIDE = 8
#: Marks keys of all words of a passage, in place of the words to its last seed.
WHOLE = 0xFFFFFFFF
#: Bytes of text whose words are hashed and compared together.
TOGETHER = 1 << 20
#: Parts of the keys, and later of the documents, that are compared one after the other: only one is in a shuffle at a time.
PARTS = 4
BASE = 0x9E3779B97F4A7C15

_KEYS = "key long, doc_id long, text_hash long, place long"
_CHAINS = ("doc_id long, text_hash long, begin int, end int, "
           "other_id long, other_hash long, other_begin int, other_end int, chains array<array<int>>")
_ALIGNED = ("doc_id long, text_hash long, other_id long, other_hash long, start int, end int, first_start int, "
            "first_end int, similarity double")
_PIECES = "doc_id long, text_hash long, begin int, end int, text binary"
PASSAGES = ("doc_id long, start long, end long, first_doc_id long, first_start long, first_end long, "
            "similarity double")


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(BASE)


def _run_hashes(codes: np.ndarray, words: int) -> np.ndarray:
    """A hash of every run of so many words."""
    n = max(len(codes) - words + 1, 0)
    runs = np.zeros(n, np.uint64)
    for at in range(words):
        runs += codes[at:at + n] * np.uint64(pow(BASE, at, 1 << 64))
    return _mixed(runs)


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(),
             "array<array<int>>": pa.list_(pa.list_(pa.int32()))}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


def _batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where each text ends."""
    codes = [np.empty(0, np.uint64)]
    for text in texts:
        words = text.as_py().split()
        codes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
    return np.concatenate(codes), np.cumsum([len(c) for c in codes[1:]], dtype=np.int64)


def _starts(ends: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], ends])[:-1]


def _counted(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """So many numbers from each start on."""
    return np.repeat(starts - _starts(np.cumsum(counts)), counts) + np.arange(counts.sum())


def pick_seeds(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the seeds of texts in a row: the least of every window."""
    seeds, starts, stops = _run_hashes(codes, SEED_WORDS), _starts(ends), ends - SEED_WORDS + 1
    windows = np.maximum(stops - starts - WINDOW + 1, stops > starts)
    first, last = _counted(starts, windows), np.repeat(stops - 1, windows)
    places, least = first.copy(), seeds[first]
    for step in range(1, WINDOW):
        there = np.minimum(first + step, last)
        less = seeds[there] < least
        places[less], least = there[less], np.minimum(least, seeds[there])
    # The place of the least never moves back, so equal ones are neighbours.
    places = places[np.diff(places, prepend=-1) > 0]
    return seeds[places], places


def _seed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct seeds of every text."""
    for batch in small_batches(batches, max_bytes=TOGETHER):
        codes, ends = _word_codes(batch.column("text"))
        seeds, places = pick_seeds(codes, ends)
        text = np.searchsorted(ends, places, "right")
        order = np.lexsort((seeds, text))
        seeds, text = seeds[order], text[order]
        new = np.ones(len(seeds), bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (text[1:] != text[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(seeds[new].view(np.int64)),
                                          pa.array(batch.column("doc_id").to_numpy()[text[new]], pa.int64())],
                                         ["seed", "doc_id"])


def text_keys(codes: np.ndarray, ends: np.ndarray, shared: tuple[np.ndarray, np.ndarray],
              common: tuple[np.ndarray, np.ndarray], min_words: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of texts in a row, their first words and the words from there to their last seed
    (``WHOLE`` for passages).

    ``shared`` are the seeds that other texts have as well, ``common`` those that
    at least two others have, each with the numbers of the texts that they belong to.
    Passages of ``min_words`` words are keys wherever
    their seeds are all shared.  Each common seed makes two keys with others that follow
    within ``min_words``, chosen by hash so that texts with small changes agree.
    """
    seeds, places = pick_seeds(codes, ends)
    text = np.searchsorted(ends, places, "right")

    def among(wanted: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.isin(seeds + _mixed(text.astype(np.uint64)), wanted[0] + _mixed(wanted[1].astype(np.uint64)))

    known = among(shared)
    found = [(seeds[known], places[known], np.zeros(known.sum(), np.int64))]
    reach = min_words - SEED_WORDS
    # Seeds nearer to the ends of a passage may be picked for the words around it.
    lone = np.zeros(len(codes) + 1, np.int64)
    lone[places[~known] + 1] = 1
    before = np.cumsum(lone)
    counts = np.maximum(ends - _starts(ends) - min_words + 1, 0)
    start, end = _counted(_starts(ends), counts), np.repeat(ends, counts)
    first = start + WINDOW - 1
    last = np.maximum(start + reach - WINDOW + 2, first)
    whole = start[before[np.minimum(last, end)] == before[np.minimum(first, end)]]
    found.append((~_run_hashes(codes, min_words)[whole], whole, np.full(len(whole), WHOLE)))

    often = among(common)
    seeds, places = seeds[often], places[often]
    apart = places + text[often] * min_words  # seeds of different texts are out of reach
    ranks = [_mixed(seeds * np.uint64(salt)) for salt in (3, 5)]
    least = [np.full(len(seeds), np.iinfo(np.uint64).max) for _ in ranks]
    partner = [np.full(len(seeds), -1) for _ in ranks]
    for step in range(1, len(seeds)):
        near = np.flatnonzero(apart[step:] - apart[:-step] <= reach)
        if not len(near):
            break
        for rank, low, other in zip(ranks, least, partner):
            here = near[rank[near + step] < low[near]]
            low[here], other[here] = rank[here + step], here + step
    for other in partner:
        here = np.flatnonzero(other >= 0)
        there = other[here]
        found.append((_mixed(seeds[here] * np.uint64(7) + seeds[there]), places[here], places[there] - places[here]))
    keys, words, spans = (np.concatenate(c) for c in zip(*found))
    return keys, words, spans


def _listed(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values and the numbers of their lists."""
    return (lists.flatten().to_numpy().view(np.uint64),
            np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()))


def _key_batches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The keys of every text; ``place`` is the first word and, in the low 32 bits, the span."""
    for batch in small_batches(batches, max_bytes=TOGETHER):
        codes, ends = _word_codes(batch.column("text"))
        keys, words, spans = text_keys(codes, ends, _listed(batch.column("shared")), _listed(batch.column("common")),
                                       min_words)
        text = np.searchsorted(ends, words, "right")
        order = np.argsort(text, kind="stable")  # rows of one text together are stored in less space
        keys, words, spans, text = keys[order], words[order], spans[order], text[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), *(pa.array(batch.column(c).to_numpy()[text]) for c in ("doc_id", "text_hash")),
             pa.array((words - _starts(ends)[text]) << 32 | spans)], schema=_arrow_schema(_KEYS))


def exact_stretches(here: np.ndarray, there: np.ndarray, pair: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pair of texts, word here, word there and words of the stretches that matched seeds make up."""
    order = np.lexsort((there, here, pair))
    here, there, pair = here[order], there[order], pair[order]
    new = (np.diff(here, prepend=-1) != 0) | (np.diff(there, prepend=-1) != 0) | (np.diff(pair, prepend=-1) != 0)
    here, there, pair = here[new], there[new], pair[new]
    # Matches that overlap or touch on one diagonal are one exact stretch.
    steps = np.diff(here)
    breaks = np.flatnonzero((steps != np.diff(there)) | (steps > SEED_WORDS) | (np.diff(pair) != 0)) + 1
    first = np.concatenate([np.zeros(min(len(here), 1), np.int64), breaks])
    words = here[np.append(first[1:], len(here))[:len(first)] - 1] - here[first] + SEED_WORDS
    return pair[first], here[first], there[first], words


def chain_matches(here: np.ndarray, there: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Chains of (word here, word there, words) that rise in both texts, best first."""
    _, *blocks = exact_stretches(here, there, np.zeros(len(here), np.int64))
    return chain_stretches(list(zip(*(b.tolist() for b in blocks))))


def chain_stretches(blocks: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Chains of exact stretches, which are sorted, best first.

    A chain's score is its matched words less ``GAP_COST`` for each word skipped on
    either side.  That cost splits into a part of each end, so the best
    predecessor is the maximum over a prefix of a Fenwick tree.
    """
    if len(blocks) == 1:
        return [blocks]
    ends = sorted({b + n for _, b, n in blocks})
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ends) + 1)
    scores, before, waiting = [], [], sorted(range(len(blocks)), key=lambda i: blocks[i][0] + blocks[i][2])
    done = 0
    for i, (a, b, n) in enumerate(blocks):
        while done < len(waiting):
            j = waiting[done]
            c, d, m = blocks[j]
            if c + m > a:
                break
            gain = scores[j] + GAP_COST * (c + m + d + m)
            at = bisect_left(ends, d + m) + 1
            while at < len(tree):
                tree[at] = max(tree[at], (gain, j))
                at += at & -at
            done += 1
        best, at = (0.0, -1), bisect_left(ends, b + 1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (a + b)
        scores.append(n + max(gain, 0.0))
        before.append(best[1] if gain >= 0 else -1)
    chains, used = [], set()
    for i in sorted(range(len(blocks)), key=lambda i: (-scores[i], -i)):  # of equal ones the longer chain
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(blocks[i])
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _near_parts(chain: list[tuple[int, int, int]], most: int) -> Iterator[list[tuple[int, int, int]]]:
    """The chain, cut where more than ``most`` words are skipped."""
    start = 0
    for i, ((a, b, n), (c, d, _)) in enumerate(zip(chain, chain[1:]), 1):
        if max(c - a, d - b) - n > most:
            yield chain[start:i]
            start = i
    yield chain[start:]


def _chain_batches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Chains of two separate seeds and more, with the range of words to align.

    Chains inside the range of a better one come in its row.
    """
    schema, margin, reach = _arrow_schema(_CHAINS), min_words + WINDOW, min_words - SEED_WORDS
    for batch in batches:
        matches = batch.column("matches")
        pair = np.repeat(np.arange(len(matches)), pc.list_value_length(matches).to_numpy())
        places = [c.to_numpy() for c in matches.flatten().flatten()]
        a, b = (p >> 32 for p in places)
        span, other_span = (p & 0xFFFFFFFF for p in places)
        # A passage is one stretch; those that begin a word later need no more seeds inside.
        whole = np.flatnonzero(span == WHOLE)
        span[whole] = other_span[whole] = reach
        whole = whole[np.lexsort((a[whole], a[whole] - b[whole], pair[whole]))]
        steps = [np.diff(x[whole], prepend=-2) for x in (pair, a, b)]
        whole = whole[(steps[0] != 0) | (steps[1] > 1) | (steps[1] != steps[2])]
        inside = np.arange(0, reach, SEED_WORDS)
        here, there = (np.concatenate([x, x + s, np.add.outer(x[whole], inside).ravel()])
                       for x, s in ((a, span), (b, other_span)))
        pair, *blocks = exact_stretches(here, there, np.concatenate([pair, pair, np.repeat(pair[whole], len(inside))]))
        blocks = list(zip(*(x.tolist() for x in blocks)))
        starts = np.flatnonzero(np.diff(pair, prepend=-1)).tolist()
        ids = [batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "other_id", "other_hash")]
        rows = []
        for start, end in zip(starts, [*starts[1:], len(blocks)]):
            doc_id, text_hash, other_id, other_hash = (c[pair[start]] for c in ids)
            wide: list[tuple[list[int], list[list[int]]]] = []
            for chain in chain_stretches(blocks[start:end]):
                for part in _near_parts(chain, min_words):
                    (a, b, _), (c, d, n) = part[0], part[-1]
                    if max(c - a, d - b) + n >= 2 * SEED_WORDS:
                        place = [max(a - margin, 0), c + n + margin, max(b - margin, 0), d + n + margin]
                        values = place + [x for block in part for x in block]
                        for (begin, stop, other_begin, other_stop), inner in wide[:MOST_WIDE]:
                            if (begin <= place[0] and place[1] <= stop
                                    and other_begin <= place[2] and place[3] <= other_stop):
                                inner.append(values)
                                break
                        else:
                            wide.append((place, [values]))
            rows += [(doc_id, text_hash, *place[:2], other_id, other_hash, *place[2:], chains) for place, chains in wide]
        yield _batch_of(rows, schema)


def _piece_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted ranges of words of every text."""
    schema = _arrow_schema(_PIECES)
    for batch in batches:
        for row in batch.to_pylist():
            words = row["text"].split()
            yield _batch_of([(row["doc_id"], row["text_hash"], r["begin"], r["end"],
                              b" ".join(words[r["begin"]:r["end"]])) for r in row["ranges"]], schema)


def edits(a: list[bytes], b: list[bytes]) -> int:
    """Words to insert, delete or replace to turn ``a`` into ``b``."""
    if not a or not b:
        return len(a) + len(b)
    numbers: dict[bytes, int] = {}
    x, y = (np.array([numbers.setdefault(w, len(numbers)) for w in words]) for words in (a, b))
    steps = np.arange(len(b) + 1)
    row = steps.copy()
    for i, word in enumerate(x, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (y != word)]))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row[-1])


def extend(a: list[bytes], b: list[bytes]) -> list[tuple[int, int, int, int]]:
    """Equal stretches (word in a, word in b, words, edits so far) from the start of both texts.

    Goes on past edits as long as the words gained outweigh ``EDIT_COST`` for each,
    and gives up ``MOST_LOSS`` below the best.
    """
    n, most, other_most = 0, len(a), len(b)
    while n < most and n < other_most and a[n] == b[n]:
        n += 1
    best, best_path = n, ((0, 0, n, 0), None) if n else None
    # The furthest word in a on each diagonal from the lowest on, and the stretches up to it.
    nowhere = (-2, None)
    lowest, front, wrong = 0, [(n, best_path)], 0
    while front:
        wrong, new = wrong + 1, []
        before = [nowhere, nowhere, *front, nowhere, nowhere]
        for d, (less, same, more) in enumerate(zip(before, before[1:], before[2:]), lowest - 1):
            x, path = same[0] + 1, same[1]
            if less[0] + 1 > x:
                x, path = less[0] + 1, less[1]
            if more[0] > x:
                x, path = more
            y = x - d
            if not 0 <= x <= most or not 0 <= y <= other_most:
                new.append(nowhere)
                continue
            start = x
            while x < most and y < other_most and a[x] == b[y]:
                x, y = x + 1, y + 1
            score = x - d / 2 - EDIT_COST * wrong
            if x > start:
                path = (start, start - d, x - start, wrong), path
                if score > best:
                    best, best_path = score, path
            new.append((x, path) if score > best - MOST_LOSS else nowhere)
        lowest -= 1
        while new and new[-1] is nowhere:
            new.pop()
        cut = next((i for i, cell in enumerate(new) if cell is not nowhere), 0)
        lowest, front = lowest + cut, new[cut:]
    stretches = []
    while best_path:
        stretches.append(best_path[0])
        best_path = best_path[1]
    return stretches[::-1]


def align(a: list[bytes], b: list[bytes], anchors: list[tuple[int, int, int]], min_words: int,
          min_similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Extents in ``a`` and in ``b`` and the share of equal words of the longest similar parts of a chain."""
    (start, other, _), (last, other_last, n) = anchors[0], anchors[-1]
    left = extend(a[:start][::-1], b[:other][::-1])
    right = extend(a[last + n:], b[other_last + n:])
    blocks = [(start - x - n, other - y - n, n, -wrong) for x, y, n, wrong in left[::-1]]
    wrong = 0
    for i, (x, y, m) in enumerate(anchors):
        if i:
            x0, y0, n0, _ = blocks[-1]
            while x0 + n0 < x and y0 + n0 < y and a[x0 + n0] == b[y0 + n0]:
                n0 += 1
            while x0 + n0 < x and y0 + n0 < y and a[x - 1] == b[y - 1]:
                x, y, m = x - 1, y - 1, m + 1
            blocks[-1] = x0, y0, n0, wrong
            wrong += edits(a[x0 + n0:x], b[y0 + n0:y])
        blocks.append((x, y, m, wrong))
    blocks += [(last + n + x, other_last + n + y, m, wrong + more) for x, y, m, more in right]

    found, parts = [], [(0, len(blocks))]
    while parts:
        low, high = parts.pop()
        # A part is similar if its words outweigh its edits: its end is not below its start.
        level = [(x + y) / 2 * (1 - min_similarity) - wrong for x, y, _, wrong in blocks[low:high]]
        ends = [v + n * (1 - min_similarity) for v, (_, _, n, _) in zip(level, blocks[low:high])]
        starts: list[int] = []
        for i, v in enumerate(level):
            if not starts or v < level[starts[-1]]:
                starts.append(i)
        length, i, j = 0, 0, 0
        for k in range(high - low - 1, -1, -1):
            while starts and level[starts[-1]] <= ends[k] + 1e-9:
                at = starts.pop()
                (x, y, _, _), (x1, y1, n1, _) = blocks[low + at], blocks[low + k]
                if (reach := min(x1 - x, y1 - y) + n1) > length and at <= k:
                    length, i, j = reach, low + at, low + k
        if length >= min_words:
            (x, y, _, before), (x1, y1, n1, after) = blocks[i], blocks[j]
            found.append((x, x1 + n1, y, y1 + n1, 1 - (after - before) / (max(x1 - x, y1 - y) + n1)))
            parts += [(low, i), (j + 1, high)]
    return found


def _align_batches(batches: Iterator[pa.RecordBatch], min_words: int, min_similarity: float
                   ) -> Iterator[pa.RecordBatch]:
    schema = _arrow_schema(_ALIGNED)
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            text, other_text, word, other = r["text"].split(), r["other_text"].split(), r["begin"], r["other_begin"]
            # A similar passage has at least so many words that the other text has too.
            if sum(map(set(other_text).__contains__, text)) < min_similarity * min_words - 1e-6:
                continue
            found: list[tuple[int, int]] = []
            for begin, end, other_begin, other_end, *flat in r["chains"]:
                end = min(end, word + len(text))
                # What lies inside a passage of the same texts adds nothing.
                if any(a <= begin and end <= b and end - begin < b - a for a, b in found):
                    continue
                anchors = [(flat[i] - begin, flat[i + 1] - other_begin, flat[i + 2]) for i in range(0, len(flat), 3)]
                for start, stop, first, first_stop, similarity in align(
                        text[begin - word:end - word], other_text[other_begin - other:other_end - other], anchors,
                        min_words, min_similarity):
                    found.append((start + begin, stop + begin))
                    rows.append((r["doc_id"], r["text_hash"], r["other_id"], r["other_hash"], *found[-1],
                                 first + other_begin, first_stop + other_begin, similarity))
        yield _batch_of(rows, schema)


def widest(found: list[dict], min_words: int) -> list[dict]:
    """The passages of two texts without those whose runs of ``min_words`` words lie in others too."""
    wide: list[dict] = []
    for p in sorted(found, key=lambda p: (p["start"], -p["end"], -p["similarity"], p["first_start"], p["first_end"])):
        if not wide or p["end"] > wide[-1]["end"]:
            wide.append(p)
    kept = wide[:1]
    for p, after in zip(wide[1:], [*wide[2:], None]):
        if not after or after["start"] > kept[-1]["end"] - min_words + 1:
            kept.append(p)
    return kept


def _widest_batches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    schema = _arrow_schema(PASSAGES)
    for batch in batches:
        yield _batch_of([(row["doc_id"], p["start"], p["end"], row["other_id"], p["first_start"], p["first_end"],
                          p["similarity"]) for row in batch.to_pylist() for p in widest(row["found"], min_words)], schema)


def _matches(keys: DataFrame) -> DataFrame:
    """Places of the keys that a text has in common with their first occurrences in another, and the range of its words."""
    first = F.min(F.struct("doc_id", "text_hash", "place")).over(Window.partitionBy("key"))
    return (keys.withColumn("other", first).filter("doc_id > other.doc_id")
                .groupBy("doc_id", "text_hash", F.col("other.doc_id").alias("other_id"),
                         F.col("other.text_hash").alias("other_hash"))
                .agg(F.collect_list(F.struct("place", F.col("other.place").alias("other_place"))).alias("matches"),
                     F.expr("min(place >> 32)").alias("first"),
                     F.expr("max((place >> 32) + (place & 4294967295))").alias("last")))


def shared_passages(spark: SparkSession, docs: DataFrame, min_words: int = 50,
                    min_similarity: float = 0.8) -> DataFrame:
    """Passages of ``min_words`` words and more that an earlier document has as well.

    ``start`` to ``end`` (exclusive) are word places in ``doc_id``, ``first_start``
    to ``first_end`` those in ``first_doc_id``; ``similarity`` is the share of words
    that need no edit.  Every exact run of ``min_words`` words is reported against the
    document with the smallest doc_id that has it, and copies not against each
    other.  Passages with changes are found by the seeds that they keep, so a few
    near ``min_similarity`` are missed.  Rows without doc_id take no part, repeated
    rows count once, and null or short texts share nothing.
    """
    ensure_rdd_checkpoint_dir(spark)
    with shuffles_freed(spark):
        texts = docs.filter(docs["doc_id"].isNotNull() & docs["text"].isNotNull()).select(
            F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
            F.col("text").cast("binary").alias("text"))
        seeds = texts.select("doc_id", "text").mapInArrow(_seed_batches, "seed long, doc_id long")
        same = Window.partitionBy("seed")
        known = (seeds.select("*", F.min("doc_id").over(same).alias("first_id"), F.max("doc_id").over(same).alias("last_id"),
                              F.count("*").over(same).alias("texts"))
                      .filter("first_id < last_id").groupBy("doc_id")
                      .agg(F.collect_list("seed").alias("shared"),
                           F.expr("collect_list(IF(texts > 2, seed, NULL))").alias("common")))
        keys = saved(texts.join(known, "doc_id").mapInArrow(partial(_key_batches, min_words=min_words), _KEYS), "keys")
        parts = [saved(_matches(keys.filter(F.pmod("key", F.lit(PARTS)) == number)), "matches") for number in range(PARTS)]
        chains = (reduce(DataFrame.unionByName, parts).groupBy("doc_id", "text_hash", "other_id", "other_hash")
                  .agg(F.flatten(F.collect_list("matches")).alias("matches"),
                       (F.max("last") - F.min("first")).alias("reach"))
                  .filter(F.col("reach") >= SEED_WORDS).drop("reach")  # else a lone seed
                  .mapInArrow(partial(_chain_batches, min_words=min_words), _CHAINS).checkpoint())
        place, other = ["doc_id", "text_hash", "begin", "end"], ["other_id", "other_hash", "other_begin", "other_end"]
        wanted = (chains.select(place).unionByName(chains.select(*(F.col(o).alias(p) for o, p in zip(other, place))))
                        .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("begin", "end")).alias("ranges")))
        pieces = saved(texts.dropDuplicates(["doc_id", "text_hash"]).join(wanted, ["doc_id", "text_hash"])
                            .mapInArrow(_piece_batches, _PIECES), "passages")
        others = pieces.select(*(F.col(p).alias(o) for o, p in zip(other, place)), F.col("text").alias("other_text"))
        found = []
        for number in range(PARTS):
            aligned = (chains.filter(F.pmod(F.hash("doc_id"), F.lit(PARTS)) == number).join(pieces, place).join(others, other)
                             .mapInArrow(partial(_align_batches, min_words=min_words, min_similarity=min_similarity), _ALIGNED))
            found.append(aligned.groupBy("doc_id", "text_hash", "other_id", "other_hash")
                         .agg(F.collect_set(F.struct("start", "end", "first_start", "first_end", "similarity")).alias("found"))
                         .mapInArrow(partial(_widest_batches, min_words=min_words), PASSAGES).distinct().checkpoint())
        return reduce(DataFrame.unionByName, found)
