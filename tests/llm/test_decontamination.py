"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import random
import re

from carelens.llm.decontamination import contamination


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= owners
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_matches_a_search_for_every_window(spark):
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "naïve", "The"]
    items = [(i, ", ".join(pick.choice(vocabulary) for _ in range(n))) for i, n in enumerate([0, 1, 2, 3, 5, 9, 10, 11, 25, 40])]
    items = [(0, "rare")] + items[2:] + [items[-1], (77, items[-1][1]), (78, None), (79, "?!")]
    docs = [(900, None), (901, ""), (902, "RARE"), (903, "--")]
    for i in range(80):
        parts = []
        for _ in range(pick.randint(1, 4)):
            text = words(pick.choice(items)[1])
            cut = pick.randint(0, len(text))
            parts += text[cut // 3 :] + [pick.choice(vocabulary) for _ in range(pick.randint(0, 20))]
        docs.append((i, pick.choice([" ", "; "]).join(parts)))
    docs += [docs[10], docs[10]]
    left = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, item_id string").repartition(4)
    right = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    got = contamination(left, right)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()), key=str) == expected(docs, items)
    assert [r.n_hit for r in contamination(left.limit(3), right.limit(0)).collect()] == [0, 0, 0]
    assert contamination(left.limit(0), right).count() == 0
