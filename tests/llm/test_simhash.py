"""Near-duplicates by SimHash against a brute-force version."""

from __future__ import annotations

import random

import pytest
import xxhash

from curato.llm.simhash import fingerprint, near_links, simhash_near_duplicates

ODD_TEXTS = [None, "", " \t\n", "one", "One  TWO", "one two", "a b c", "a b c a b c", "é É ünï", "x " * 5000]


def plain_fingerprint(text: str | None, shingle: int) -> int:
    import re

    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {d: d for d in prints}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: find(d) for d in prints}


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_fingerprint(text):
    assert fingerprint(text, 3) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_exactly_the_near_fingerprints(spark, distance):
    rng = random.Random(distance)
    base = [rng.getrandbits(64) for _ in range(25)]
    prints = {p: p for b in base for p in [b] + [b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(1, 5))) for _ in range(8)]}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    links = near_links(spark.createDataFrame([(s,) for s in signed.values()], "fp long"), distance).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 64 for a, b in links)
    expected, groups = plain_components(prints, distance), {}
    got = {s: s for s in signed.values()}

    def find(x):
        while got[x] != x:
            x = got[x]
        return x

    for a, b in links:
        got[find(a)] = find(b)
    for p, s in signed.items():
        groups.setdefault(find(s), set()).add(p)
    wanted = {}
    for p, r in expected.items():
        wanted.setdefault(r, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_whole_table_matches_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_near_duplicates(docs).collect()}
    prints = {r.doc_id: plain_fingerprint(r.text, 3) for r in docs.collect()}
    classes = plain_components(prints, 3)
    assert got == {d: (f"{p:016x}", classes[d]) for d, p in prints.items()}


def test_odd_rows(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(3, "one"), (None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as fp", "2 as root", "3 as component_id")
    got = simhash_near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.component_id for r in got if r.doc_id in (0, 1, 2)} == {0}
    assert {r.component_id for r in got if r.doc_id in (None, 3)} == {3}
    assert simhash_near_duplicates(docs.limit(0)).collect() == []
