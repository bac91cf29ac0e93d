"""Shared word sequences against a plain scan over all windows."""

from __future__ import annotations

import random
import re

from carelens.llm.substrings import remove_shared_substrings

SCHEMA = "doc_id long, text string, n_words string, _paths int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(rows, size):
    first = {}
    for doc, text in rows:
        w = words(text)
        for i in range(len(w) - size + 1):
            key = tuple(w[i : i + size])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, text in rows:
        w = words(text)
        gone = set()
        for i in range(len(w) - size + 1):
            if first[tuple(w[i : i + size])] < doc:
                gone.update(range(i, i + size))
        out[doc] = (len(w), len(gone), [x for i, x in enumerate(w) if i not in gone])
    return out


def made_up_corpus(seed):
    """Made-up texts with shared passages, repeats inside a text, odd white space and empty rows."""
    pick = random.Random(seed)
    vocabulary = ["a", "b", "é", "the", "x" * 5000, " wide", "end."]
    passages = [[pick.choice(vocabulary) for _ in range(n)] for n in (13, 14, 30, 60)]
    rows = []
    for doc in range(60):
        parts = []
        for _ in range(pick.randint(0, 5)):
            parts += pick.choice(passages) if pick.random() < 0.5 else [f"w{pick.randint(0, 10**6)}" for _ in range(pick.randint(1, 20))]
        rows.append((doc, pick.choice(["", " ", "\n"]) + pick.choice([" ", "\t\n", "  "]).join(parts)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, rows[7][1]), (104, rows[7][1])]
    pick.shuffle(rows)
    return rows


def test_matches_a_scan_over_all_windows(spark):
    for seed in range(2):
        rows = made_up_corpus(seed)
        df = spark.createDataFrame([(d, t, "clash", 5) for d, t in rows], SCHEMA).repartition(5)
        got = {r.doc_id: r for r in remove_shared_substrings(df).collect()}
        want = expected(rows, 13)
        assert set(got) == set(want)
        for doc, (n, removed, kept) in want.items():
            r = got[doc]
            assert (r.substrings.n_words, r.substrings.n_removed) == (n, removed), doc
            assert words(r.text) == kept
            assert (r.n_words, r._paths) == ("clash", 5)
            if not removed:
                assert r.text == dict(rows)[doc]


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(20))
    df = spark.createDataFrame([(None, text, None, None), (5, text, None, None), (5, text, None, None)], SCHEMA)
    assert [r.substrings.n_removed for r in remove_shared_substrings(df).collect()] == [0, 0, 0]
    assert remove_shared_substrings(df.limit(0)).count() == 0
