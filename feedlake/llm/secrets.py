"""Secrets in texts, told apart from examples by who else has them.

A key that many owners publish is a copied example; one that a single owner
has looks live.  Candidates are found in one pass over the texts, and only
their hashes are counted across the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.config import ensure_rdd_checkpoint_dir

#: Kinds in the order in which spans with the same start are listed: pattern, group of the
#: secret, least characters in it.
KINDS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Random-looking strings without a telling name; reported only if a single owner has them.
BARE = "bare"
BARE_RUN = re.compile(r"[A-Za-z0-9+/_-]{24,}")

_SPAN = "struct<start:long,kind:int,end:long,secret:long>"
_NAMES = [*KINDS, BARE]


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind's place in the list, end, secret) by start, then kind; ends are exclusive."""
    found = []
    for place, (pattern, group, least) in enumerate(KINDS.values()):
        found += [(m.start(), place, m.end(), m[group])
                  for m in pattern.finditer(text) if len(m[group]) >= least]
    # By start, with the furthest end so far: the last span that starts before a run ends
    # tells whether any reaches into the run.
    starts, ends = [], []
    for start, _, end, _ in sorted(found):
        starts.append(start)
        ends.append(max(end, ends[-1]) if ends else end)
    for m in BARE_RUN.finditer(text):
        mixed = all(any(test(c) for c in m[0]) for test in (str.isupper, str.islower, str.isdigit))
        before = bisect_left(starts, m.end())
        if mixed and not (before and ends[before - 1] > m.start()):
            found.append((m.start(), len(KINDS), m.end(), m[0]))
    return sorted(found)


def span_text(spans: list[tuple]) -> str:
    return ",".join(f"{_NAMES[kind]}:{start}:{end}" for start, kind, end, *_ in spans)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                      ("secret", pa.int64())])
    for batch in batches:
        spans, digests = [], []
        for text in batch.column("text"):
            found = find_secrets(text.as_py() or "")
            digests.append(sha256(span_text([s for s in found if s[1] < len(KINDS)]).encode())
                           .hexdigest())
            spans.append([{"start": s, "kind": k, "end": e,
                           "secret": xxhash.xxh64_intdigest(secret.encode()) - (1 << 63)}
                          for s, k, e, secret in found])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("repository"), batch.column("owner"),
             pa.array(digests), pa.array(spans, pa.list_(span))],
            ["doc_id", "repository", "owner", "base_sha256", "found"])


def scan_secrets(spark: SparkSession, docs: DataFrame, repository_col: str = "doc_id",
                 owner_col: str = "source", max_owners: int = 1) -> DataFrame:
    """One row per document with its secrets and how widely each is published.

    ``found`` lists start, kind, end, secret (hash), owners, repositories and
    ``live``: held by at most ``max_owners`` owners.  Offsets are code points.
    Bare random strings are listed only if live.  ``n_KIND`` counts the spans of
    a kind, ``base_sha256`` digests those with a telling pattern, ``spans`` joins
    all as kind:start:end.  A null text counts as empty, a null owner or
    repository as one of its own; repeated rows are returned as often as given.
    """
    ensure_rdd_checkpoint_dir(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"),
                       F.col(repository_col).cast("string").alias("repository"),
                       F.col(owner_col).cast("string").alias("owner"))
    scanned = (rows.mapInArrow(_scan_batches, "doc_id long, repository string, owner string, "
                                              f"base_sha256 string, found array<{_SPAN}>")
                   .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    candidates = scanned.select("row", "repository", "owner", F.explode("found").alias("span"))
    spread = (candidates.select(F.col("span.secret").alias("secret"), "owner", "repository")
                        .distinct()
                        .groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("n"))
                        .groupBy("secret").agg(F.count(F.lit(1)).alias("owners"),
                                               F.sum("n").alias("repositories")))
    judged = (candidates.withColumn("secret", F.col("span.secret")).join(spread, "secret")
              .withColumn("live", F.col("owners") <= max_owners)
              .filter(F.col("live") | (F.col("span.kind") < len(KINDS)))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "span.start", "span.kind", "span.end", "secret", "owners", "repositories",
                  "live"))).alias("judged")))
    found = F.coalesce("judged", F.expr("filter(array(struct(0L AS start, 0 AS kind, 0L AS end, "
                                        "0L AS secret, 0L AS owners, 0L AS repositories, "
                                        "true AS live)), s -> false)"))
    names = F.array(*map(F.lit, _NAMES))
    return (scanned.drop("found").join(judged, "row", "left").withColumn("found", found)
            .select("doc_id",
                    *(F.expr(f"CAST(size(filter(found, s -> s.kind = {kind})) AS BIGINT)")
                      .alias(f"n_{name}") for kind, name in enumerate(_NAMES)),
                    "base_sha256",
                    F.array_join(F.transform("found", lambda s: F.concat_ws(
                        ":", names[s["kind"]], s["start"], s["end"])), ",").alias("spans"),
                    F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
                    "found"))
