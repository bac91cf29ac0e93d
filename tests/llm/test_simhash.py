"""Fingerprints and groups against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from carelens.llm.simhash import near_links, simhash_groups


def plain_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest id reachable for each id, comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_matches_all_pairs(spark):
    pick = random.Random(3)
    base = [[f"w{pick.randint(0, 999)}" for _ in range(200)] for _ in range(6)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one two"), (905, "É é É")]
    for i in range(60):
        w = list(pick.choice(base))
        for _ in range(pick.randint(0, 3)):
            w[pick.randrange(len(w))] = pick.choice(["New", "x"])
        rows.append((i, pick.choice([" ", "\n\n"]).join(w)))
    pick.shuffle(rows)
    prints = {d: plain_fingerprint(t) for d, t in rows}
    want = groups(prints)
    got = simhash_groups(spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, component_id int").repartition(4))
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got.collect()} == {d: (prints[d], want[d]) for d in want}


def test_links_at_the_distance_limit(spark):
    prints = [0, 0b111, 0b1111, 1 << 63, (1 << 63) | (1 << 31) | 1, -1]
    signed = [x - (1 << 64) if x >= 1 << 63 else x for x in prints]
    df = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    got = {(r.a, r.b) for r in near_links(df).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert got == want


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
