"""SimHash near-duplicates against brute force over all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from feedlake.llm.components import connected_components
from feedlake.llm.simhash import ball_masks, keep_one_per_group, near_duplicates, near_links, simhash


def smallest_reachable(nodes, links):
    best = {n: n for n in nodes}
    while True:
        changed = False
        for a, b in links:
            low = min(best[a], best[b])
            changed |= best[a] != low or best[b] != low
            best[a] = best[b] = low
        if not changed:
            return best


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    found = connected_components(
        spark, spark.createDataFrame(links + [(None, 1)], "x long, y long")).collect()
    want = smallest_reachable({n for link in links for n in link}, links)
    assert {r["node"]: r["component"] for r in found} == {n: c for n, c in want.items() if n != c}


def test_fingerprint_by_definition():
    text = "Ab  cd\tEF gh x ÄB cd ef"
    words = ["ab", "cd", "ef", "gh x", "Äb", "cd", "ef"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode(), 3) % (1 << 64) == want
    assert simhash(b" \n ", 3) == 0
    assert simhash(b"One two", 3) % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_variants_meet_exactly_up_to_the_distance(distance):
    masks = ball_masks(16, distance)
    rng = random.Random(distance)
    for _ in range(300):
        a = rng.getrandbits(16)
        bits = rng.sample(range(16), rng.randrange(6))
        b = a ^ sum(1 << i for i in bits)
        met = {a ^ m for m in masks[a.bit_count() % 2]} & {b ^ m for m in masks[b.bit_count() % 2]}
        assert met or len(bits) > distance


@pytest.mark.parametrize("distance", [2, 3])
def test_links_connect_what_all_pairs_connect(spark, distance):
    rng = random.Random(11)
    values = {rng.getrandbits(64) for _ in range(40)}
    for centre in list(values)[:12]:
        for _ in range(8):
            value = centre
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                value ^= 1 << bit
            values.add(value)
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    links = [(r["a"], r["b"]) for r in near_links(nodes, distance).collect()]
    close = [(i, j) for i, j in combinations(range(len(values)), 2)
             if (values[i] ^ values[j]).bit_count() <= distance]
    assert all((values[i] ^ values[j]).bit_count() <= distance for i, j in links)
    assert smallest_reachable(range(len(values)), links) == smallest_reachable(
        range(len(values)), close)


def test_copies_empty_and_null_rows(spark):
    long_text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long_text), (9, long_text), (7, long_text.upper()), (2, None), (3, ""), (4, " \n"),
            (6, "something else entirely"), (None, long_text), (None, "alone"), (6, "something else entirely")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "doc_id long, text string, fingerprint int, node string")
    got = sorted((r["doc_id"] or -1, r["component_id"]) for r in near_duplicates(spark, docs).collect()
                 if r["component_id"] is not None)
    assert got == [(-1, 5), (2, 2), (3, 2), (4, 2), (5, 5), (6, 6), (6, 6), (7, 5), (9, 5)]
    kept = keep_one_per_group(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, -1, 2, 5, 6, 6]
    assert near_duplicates(spark, docs.limit(0)).count() == 0
