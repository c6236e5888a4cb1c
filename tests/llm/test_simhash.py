"""Fingerprints, the Gray-order index and the groups against brute force."""

import random

import numpy as np
import pytest
import xxhash

from deliverylens.llm import simhash
from deliverylens.llm.components import connected_components


def slow_fingerprint(text, k):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, near):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "A b C", "É Straße a b c d e f", "x y z w " * 300])
def test_fingerprint_matches_definition(text):
    assert simhash.fingerprint(text, 4) == slow_fingerprint(text, 4)


def test_gray_rank_inverts_the_gray_code():
    n = np.arange(5000, dtype=np.uint64)
    assert (simhash.gray_rank(n ^ (n >> np.uint64(1))) == n).all()


@pytest.mark.parametrize("block_rows", [8192, 60])
def test_links_connect_what_brute_force_connects(spark, block_rows):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)} | {0}
    for centre in rng.sample(sorted(values), 12):
        for _ in range(12):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 4, block_rows)
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = slow_groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    assert {v: found.get(v, v) for v in signed} == want


def test_groups_of_odd_rows(spark):
    rng = random.Random(2)
    base = " ".join(rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(900))
    other = " ".join(rng.choice("stuvwxyz") * rng.randint(1, 5) for _ in range(900))
    rows = [(7, base), (3, base.upper()), (9, base + " tail"), (5, other), (5, other), (8, None), (2, ""), (None, base)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, fp string, text_key string")
    got = sorted(((r.doc_id is None, r.doc_id), r.component_id) for r in simhash.near_duplicates(docs).collect()
                 if r.doc_id is not None)
    assert [(k[1], c) for k, c in got] == [(2, 2), (3, 3), (5, 5), (5, 5), (7, 3), (8, 2), (9, 3)]
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text_key) for r in kept.collect()) == [(2, "y"), (3, "y"), (5, "y")]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
