"""Token counts of a unigram model, scored once per shared word prefix.

The best way to cut the first n characters of a word does not depend on what
follows.  Distinct words are visited in the order of their trie, so that words
with a common prefix share its scores.

The pieces come from a vocabulary file, their probabilities from the documents:
all pieces start alike, and each round cuts every distinct word in the best way
and takes the shares of the pieces used as the next round's probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.texts import id_and_text, saved, small_batches

WORD_START = "▁"
#: Distinct words that a task holds at a time.
CACHE_WORDS = 1_000_000
#: Uses credited to a piece that no best cut needs, so that it keeps a probability.
UNUSED = 0.5


@lru_cache(maxsize=1)
def read_pieces(path: str) -> list[str]:
    """The pieces of a SentencePiece vocabulary; byte pieces by name, ``<0x41>``."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not model.is_control(i) and not model.is_unknown(i)]


def _bytes_of(character: str) -> list[str]:
    return [f"<0x{octet:02X}>" for octet in character.encode()]


def with_endings(scores: dict[str, float]) -> dict[str, float]:
    """``scores`` and, at minus infinity, all other endings of pieces.

    Where a stretch of text is no such ending, no longer piece can end either.
    """
    return dict.fromkeys((piece[i:] for piece in scores for i in range(1, len(piece))), -math.inf) | scores


def best_cuts(words: Iterable[str], scores: dict[str, float], endings: dict[str, float]
              ) -> Iterator[tuple[str, list[tuple[float, int, int]]]]:
    """Each distinct word with the most probable cut of each of its prefixes.

    A cut is its score, its number of pieces and the start of its last piece.  A
    character without a piece falls back to its UTF-8 bytes.  Of equally probable
    cuts, the one with fewer pieces counts.  The list is reused for the next word.
    ``endings`` comes from `with_endings`.
    """
    path, before = [(0.0, 0, 0)], ""
    for word in sorted(set(words)):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del path[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            best, fewest, last = -math.inf, 0, 0
            for start in range(end - 1, -1, -1):
                score = endings.get(word[start:end])
                if score is None:
                    break
                reached, pieces, _ = path[start]
                score += reached
                if score > best or score == best and pieces + 1 < fewest:
                    best, fewest, last = score, pieces + 1, start
            if word[end - 1] not in scores:
                octets = _bytes_of(word[end - 1])
                score = path[end - 1][0] + sum(map(scores.__getitem__, octets))
                if score > best:
                    best, fewest, last = score, path[end - 1][1] + len(octets), end - 1
            path.append((best, fewest, last))
        yield word, path
        before = word


def count_pieces(words: Iterable[str], scores: dict[str, float],
                 endings: dict[str, float] | None = None) -> dict[str, int]:
    """Number of pieces in the most probable cut of each word."""
    return {word: path[-1][1] for word, path in best_cuts(words, scores, endings or with_endings(scores))}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words with their counts, in blocks of bounded size."""
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()),
                                           pa.array(counts.values(), pa.int64())], ["word", "n"])
    counts: Counter[bytes] = Counter()
    for batch in small_batches(batches):
        for text in batch.column("text"):
            counts.update(text.as_py().split())
        if len(counts) > CACHE_WORDS // 4:
            yield rows()
            counts.clear()
    yield rows()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (UTF-8 bytes) and its occurrences ``n`` in all documents, stored in sorted order."""
    counts = id_and_text(docs).mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved(counts.repartitionByRange(parts, "word").sortWithinPartitions("word"), "word-counts")


def _count_uses(batches: Iterator[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    """Uses of each piece in the best cuts of all words; under no piece, their log-likelihood."""
    endings, uses = with_endings(scores), Counter()
    for batch in batches:
        counts = {WORD_START + word.decode(): n for word, n in zip(*(c.to_pylist() for c in batch.columns))}
        for word, path in best_cuts(counts, scores, endings):
            n, end = counts[word], len(word)
            uses[None] += n * path[end][0]
            while end:
                start = path[end][2]
                piece = word[start:end]
                for used in [piece] if piece in scores else _bytes_of(piece):
                    uses[used] += n
                end = start
    yield pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.float64())],
                                     ["piece", "n"])


def fit_scores(words: DataFrame, model_path: str, rounds: int = 4) -> tuple[dict[str, float], list[float]]:
    """Log-probability of each piece, and the log-likelihood of all words before each round.

    ``words`` comes from `word_counts`.  The driver holds one number per piece of
    the vocabulary, however many words there are.
    """
    pieces = read_pieces(model_path)
    scores, likelihoods = dict.fromkeys(pieces, -math.log(len(pieces))), []
    for _ in range(rounds):
        found = words.mapInArrow(partial(_count_uses, scores=scores), "piece string, n double")
        uses = {r["piece"]: r["n"] for r in found.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
        likelihoods.append(uses.pop(None, 0.0))
        total = math.log(sum(uses.get(piece, UNUSED) for piece in pieces))
        scores = {piece: math.log(uses.get(piece, UNUSED)) - total for piece in pieces}
    return scores, likelihoods


def _count_batches(batches: Iterator[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    endings, known = with_endings(scores), {}
    for batch in small_batches(batches):
        texts = [t.as_py().split() for t in batch.column("text")]
        if len(known) > CACHE_WORDS:
            known = {}
        new = {WORD_START + w.decode(): w for words in texts for w in set(words) if w not in known}
        known.update((new[word], n) for word, n in count_pieces(new, scores, endings).items())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
             pa.array((sum(map(known.__getitem__, words)) for words in texts), pa.int64())],
            ["doc_id", "n_words", "n_tokens"])


def count_tokens(docs: DataFrame, model_path: str, rounds: int = 4) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` of every row of ``docs``.

    ``model_path`` is a SentencePiece vocabulary with byte pieces; the probabilities
    of its pieces are fitted to ``docs`` in ``rounds`` passes over the distinct
    words.  A null or empty text has no tokens; rows without doc_id and repeated
    rows are counted like others.
    """
    scores, _ = fit_scores(word_counts(docs), model_path, rounds)
    return id_and_text(docs).mapInArrow(partial(_count_batches, scores=scores),
                                        "doc_id long, n_words long, n_tokens long")
