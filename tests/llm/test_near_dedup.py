from __future__ import annotations

import random

import pytest
import xxhash

from shoplens.llm import simhash
from shoplens.llm.components import smallest_reachable


def slow_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(codes, bits):
    """Smallest index reachable over codes at most ``bits`` apart, by comparing all pairs."""
    root = list(range(len(codes)))
    for _ in codes:
        before = root.copy()
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= bits:
                    root[i] = min(root[i], root[j])
        if root == before:
            return root


def test_fingerprints_match_the_definition(odd):
    for row in odd.select("text").distinct().collect():
        assert simhash.fingerprint((row.text or "").encode(), 3) == slow_fingerprint(row.text)


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_groups_equal_brute_force(spark, monkeypatch, bits):
    draw = random.Random(bits)
    codes = []
    for size in (1, 1, 2, 3, 60, 40):  # chains and dense clouds around a few centres
        code = draw.getrandbits(64)
        for _ in range(size):
            codes.append(code)
            for _ in range(draw.choice([0, 1, 1, 2])):
                code ^= 1 << draw.choice([0, 1, 2, 31, 32, 33, 63, draw.randrange(64)])
    rows = spark.createDataFrame([(i, simhash.signed(code)) for i, code in enumerate(codes)], "doc_id bigint, code bigint")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, *_: docs)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(rows, max_bits=bits).collect()}
    assert [found[i] for i in range(len(codes))] == groups(codes, bits)


def test_odd_rows_and_one_head_per_group(odd, empty):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd).collect() if r.doc_id is not None}
    assert found[1] == found[2] == 1 and found[3] == found[4] == found[5] == 3
    heads = simhash.group_heads(odd)
    assert heads.columns == odd.columns
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in heads.collect()) == [-1, 1, 3, 6, 7, 8]
    assert simhash.near_duplicates(empty).count() == simhash.group_heads(empty).count() == 0


def test_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3)]
    links = spark.createDataFrame(chain, "a bigint, b bigint")
    found = {r.node: r.root for r in smallest_reachable(links).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}
