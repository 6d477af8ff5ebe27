"""Packing tokenised documents into context windows of several lengths.

A document goes to the shortest window that holds it; longer ones fill whole
long windows first.  Gaps are filled with the longest shorter pieces that fit,
and what then is missing is cut from another document, so windows have no
padding.  Every task packs the documents it reads: nothing is shuffled.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feedlake.llm.texts import id_and_text, small_batches

WINDOWS = (512, 1024, 2048, 4096)
ID_BYTES = 4
CACHE_BYTES = 128 << 20
TOGETHER = 500

Piece = tuple[int, int, int]  # length, document's place in the block, first token

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long, window long, step_group long")


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers.

    The tokenizer lower-cases text and never joins it across white space, so each
    distinct word is encoded once and remembered, up to a bounded number of bytes.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def encode(self, text: bytes) -> bytes:
        # Special tokens are told apart by case; they all have this mark.
        words = (text if b"<|" in text else text.lower()).split()
        new = set(words).difference(self.known)
        if new:
            if self.held > CACHE_BYTES:
                self.known, self.held, new = {}, 0, set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        """Encodes new words; a comma or full stop after a letter is a token of its own."""
        marked = {w for w in words if w[-1] in b",." and w[-2:-1].isalpha()}
        plain = {*(w[:-1] for w in marked), b",", b".", *(words - marked)}.difference(self.known)
        texts = [w.decode() for w in plain]
        # Words of letters alone are one unit each and can be told apart in a longer text.
        letters, rest = ([t for t in texts if t.isalpha() == kind] for kind in (True, False))
        for at in range(0, len(letters), TOGETHER):
            group = letters[at:at + TOGETHER]
            encoding = self.tokenizer.encode(" ".join(group), add_special_tokens=False)
            units = np.array(encoding.word_ids)
            ends = ID_BYTES * np.append(np.flatnonzero(np.diff(units)) + 1, len(units))
            if len(ends) != len(group):
                rest += group
                continue
            ids, start = np.array(encoding.ids, "<u4").tobytes(), 0
            for text, end in zip(group, ends.tolist()):
                self._keep(text.encode(), ids[start:end])
                start = end
        for text, encoding in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False)):
            self._keep(text.encode(), b"".join(i.to_bytes(ID_BYTES, "little") for i in encoding.ids))
        for word in marked:
            self._keep(word, self.known[word[:-1]] + self.known[word[-1:]])

    def _keep(self, word: bytes, ids: bytes) -> None:
        self.known[word] = ids
        self.held += len(word) + len(ids) + 150


word_encoder = lru_cache(maxsize=1)(WordEncoder)


def fill_windows(pieces: list[Piece], windows: tuple[int, ...] = WINDOWS
                 ) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows as (window, pieces), and the pieces that did not fill one."""
    longest = windows[-1]
    full, pool = [], []
    for length, doc, start in pieces:
        rest = length % longest
        full += [(longest, [(longest, doc, at)])
                 for at in range(start, start + length - rest, longest)]
        if rest:
            pool.append((rest, doc, start + length - rest))
    pool.sort()
    while pool:
        row = [pool.pop()]
        window = next(w for w in windows if w >= row[0][0])
        gap = window - row[0][0]
        while gap and pool:
            fits = bisect_right(pool, gap, key=lambda piece: piece[0])
            if fits:
                row.append(pool.pop(fits - 1))
            else:
                length, doc, start = pool.pop(0)
                row.append((gap, doc, start))
                insort(pool, (length - gap, doc, start + gap))
            gap -= row[-1][0]
        if gap:
            return full, row
        full.append((window, row))
    return full, []


def cut_to_powers_of_two(pieces: list[Piece]) -> list[tuple[int, list[Piece]]]:
    """The pieces in windows that are powers of two, so that none needs padding."""
    left = sum(length for length, _, _ in pieces)
    pieces, out = pieces[::-1], []
    while left:
        window = gap = 1 << (left.bit_length() - 1)
        row = []
        while gap:
            length, doc, start = pieces.pop()
            if length > gap:
                pieces.append((length - gap, doc, start + gap))
            row.append((min(length, gap), doc, start))
            gap -= row[-1][0]
        out.append((window, row))
        left -= window
    return out


def _pack_batches(batches: Iterator[pa.RecordBatch], path: str, end_id: int,
                  windows: tuple[int, ...], step_tokens: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(path)
    end = end_id.to_bytes(ID_BYTES, "little")
    number = TaskContext.get().partitionId() << 40
    groups, step_of, room = number, {}, defaultdict(int)
    docs: list[tuple] = []  # doc_id, ids, number of the document's tokens, place of ids in it
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64())
                        for n in (c.split()[0] for c in PIECES.split(", "))])

    def records(sequences):
        nonlocal number, groups
        rows = []
        for window, row in sequences:
            if room[window] < window:
                step_of[window], room[window] = groups, step_tokens
                groups += 1
            room[window] -= window
            offset = 0
            for length, doc, start in row:
                doc_id, ids, total, first = docs[doc]
                rows.append((doc_id, first + start, length,
                             ids[ID_BYTES * start:ID_BYTES * (start + length)], total, number,
                             offset, window, step_of[window]))
                offset += length
            number += 1
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)],
                                          schema=schema)

    rest: list[Piece] = []
    for batch in small_batches(batches, max_bytes=4 << 20):
        docs = [(docs[d][0], docs[d][1][ID_BYTES * s:ID_BYTES * (s + n)], docs[d][2], docs[d][3] + s)
                for n, d, s in rest]
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = encoder.encode(text.as_py()) + end
            docs.append((doc_id, ids, len(ids) // ID_BYTES, 0))
        full, rest = fill_windows([(len(d[1]) // ID_BYTES, i, 0) for i, d in enumerate(docs)],
                                  windows)
        yield records(full)
    yield records(cut_to_powers_of_two(rest))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2,
                   windows: tuple[int, ...] = WINDOWS, step_tokens: int = 1 << 16) -> DataFrame:
    """Pieces of all documents, laid out in sequences.

    ``ids`` holds the piece's token ids (little-endian, 32 bits), ``start`` its
    place in the document of ``doc_tokens`` tokens, ``offset`` its place in
    sequence ``sequence_id``.  Every document ends with ``end_id``.  ``windows``
    are ascending powers of two; the last sequences of a task may be shorter
    powers.  Sequences of one ``step_group`` have the same window and together
    at most ``step_tokens`` tokens, so training steps cost the same.

    A null or empty text gives the end token alone; rows without doc_id and
    repeated rows are packed like others, each as its own document.
    """
    return id_and_text(docs).mapInArrow(
        partial(_pack_batches, path=tokenizer_path, end_id=end_id, windows=windows,
                step_tokens=step_tokens), PIECES)
