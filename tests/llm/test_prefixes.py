"""The conversation trie against a plain one on made-up chat turns."""

from __future__ import annotations

import collections
import hashlib
import random
import zlib

import numpy as np
import pytest

from carelens.llm import prefixes
from carelens.llm.prefixes import DoubleArray, conversation_prefixes, walk

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows):
    """Every node by brute force: ``{(conv_id, depth): other columns}``."""
    turns = collections.defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(x)] for c, x in turns.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    rebuilt = {c: own.get(c - c % 100, [])[: taken[c]] + x[taken[c] :] for c, x in own.items()}
    members = collections.defaultdict(list)
    for c, x in rebuilt.items():
        for d in range(len(x) + 1):
            members[tuple(x[:d])].append(c)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in below if n}
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(rebuilt[c]) == len(node)))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(n[:-1] == node and len(n) > len(node) for n in below),
            sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def made_up_turns(seed):
    pick, rows = random.Random(seed), []
    for conv in [*range(0, 40), *range(101, 130), *range(200, 230), 100000]:
        for turn in range(pick.choice([1, 2, 3, 7, 20])):
            common = pick.random() < 0.6
            rows.append((conv, turn, pick.choice(["user", None]), pick.choice(["hi", "é ok", None, ""]) if common else f"{pick.random()}", "x"))
    same = [(5000 + i, t, "user", f"copy {t}", "x") for i in range(30) for t in range(9)]
    ties = [(7, None, "user", "first", "x"), (7, None, "system", "first", "x"), (7, 1, "user", "again", "x"), (7, 1, "user", "again", "x"), (None, 0, "user", "lost", "x")]
    return rows + same + ties


@pytest.mark.parametrize("segment, shard", [(256, 1 << 19), (3, 50)])
def test_nodes_match_a_plain_trie(spark, monkeypatch, segment, shard):
    monkeypatch.setattr(prefixes, "SEGMENT_TURNS", segment)
    monkeypatch.setattr(prefixes, "SHARD_TURNS", shard)
    rows = made_up_turns(segment)
    found = conversation_prefixes(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in found}
    assert len(got) == len(found) and got == plain_trie(rows)
    assert conversation_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_keeps_every_sequence():
    random_ = np.random.default_rng(3)
    steps = [random_.integers(0, top, size) for top in (3, 50, 4000) for size in random_.integers(0, 12, 300)]
    first = np.concatenate(([0], np.cumsum([len(s) for s in steps])))
    seen = collections.defaultdict(set)
    for level, (rows, node, one) in enumerate(walk(first, np.concatenate(steps))):
        assert sorted(rows) == [i for i, s in enumerate(steps) if len(s) > level]
        for i, n in zip(rows, node):
            seen[tuple(steps[i][: level + 1])].add((level, n))
            assert tuple(steps[one[n]][: level + 1]) == tuple(steps[i][: level + 1])
    assert all(len(x) == 1 for x in seen.values()) and len(set.union(*seen.values())) == len(seen)


def test_slots_are_never_shared():
    trie, random_ = DoubleArray(1000), np.random.default_rng(4)
    states, links = [0], {}
    for _ in range(200):
        state = states.pop(0)
        codes = np.unique(random_.integers(0, 1000, random_.choice([1, 1, 5, 300])))
        trie.grow(np.full(len(codes), state), codes)
        for code in codes:
            links[int(trie.step(np.array([state]), np.array([code]))[0])] = (state, code)
        states += [int(s) for s in trie.step(np.full(len(codes), state), codes)]
    assert len(links) == (trie.check >= 0).sum() - 1 and all(trie.check[s] == state for s, (state, _) in links.items())
