"""Near-duplicate groups against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from carelens.llm.minhash import BINS, minhash_groups, signatures

SCHEMA = "doc_id long, text string, bucket string"


def plain_groups(rows):
    """Set size and smallest reachable document of each row."""

    def shingles(text):
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()

    sets, group = [shingles(r[1]) for r in rows], [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if group[i] != group[j] and a and b and None not in (group[i], group[j]) and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {(r[0], len(s), g) for r, s, g in zip(rows, sets, group)}


def test_groups_match_all_pairs(spark):
    pick = random.Random(8)
    text = lambda n: [pick.choice("abcdefghijklmnopqrstuvwxyz") + str(pick.randint(0, 99)) for _ in range(n)]
    rows = []
    for base in [text(n) for n in (5, 12, 60, 60, 200, 400)]:
        for edits in [0, 0, *range(14)]:  # copies of a text, and copies of the last copy
            copy = list(base)
            for _ in range(edits * len(base) // 250 + (edits > 0)):
                copy[pick.randrange(len(copy))] = "new" + str(pick.randint(0, 9999))
            base = copy if edits == 7 else base
            rows.append((len(rows) * 3 % 101 + 1000 * (len(rows) // 101), " ".join(copy).title(), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, " \n", "x"), (903, "one two", "x"), (904, "One\ttwo", "x"), (905, "one two three", "x"), (906, "é " * 30000, "x")]
    rows += [(903, "one two", "x"), (None, "one two", "x"), (None, None, None)]
    got = minhash_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == plain_groups(rows)
    assert minhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_altered_copies_link_in_large_buckets(spark):
    """Copies that are close to each other but not to the copy most others meet."""
    rows, wanted = [], set()
    for seed, edits in ((7, 7), (23, 8)):
        pick, copies = random.Random(seed), []
        for k in range(200):
            changed = {5 * place for place in pick.sample(range(60), edits)}
            copies.append((1000 * seed + k, " ".join(f"{'new' if n in changed else 'w'}{seed}x{n}" for n in range(300)), "x"))
        rows, wanted = rows + copies, wanted | plain_groups(copies)
    assert {tuple(r) for r in minhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()} == wanted


def test_share_of_equal_bins_estimates_similarity():
    values = np.random.default_rng(2).integers(0, 2**64, 12000, dtype=np.uint64)
    for size in (1, 3, 40, 3000):
        pairs = [(np.sort(values[k : k + size]), np.sort(values[k + size // 4 : k + size // 4 + size])) for k in range(0, 6000, 60)]
        both = signatures(np.concatenate([x for pair in pairs for x in pair]), np.arange(2 * len(pairs) + 1) * size)
        assert both.shape == (2 * len(pairs), BINS)
        shared = size - size // 4
        assert abs((both[::2] == both[1::2]).mean() - shared / (2 * size - shared)) < 0.03
