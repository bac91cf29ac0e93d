"""Likelihood, quality and language models on small made-up corpora."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import language, likelihood, quality

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "x" * 9000), (904, "123 !?")]


def corpus(seed, n=120):
    """Made-up texts in two invented languages; odd ids are shouted junk."""
    pick = random.Random(seed)
    parts = {"aa": ["the", "of", "ing", "er", "th"], "bb": ["ung", "sch", "ö", "der", "ein"]}
    rows = []
    for i in range(n):
        lang = pick.choice(list(parts))
        words = ["".join(pick.choices(parts[lang], k=pick.randint(1, 3))) for _ in range(pick.randint(5, 60))]
        rows.append((i, " ".join(w.upper() + "###" if i % 3 == 0 else w for w in words), lang, int(i % 3 != 0)))
    return rows


def test_likelihood_matches_its_formula(spark):
    rows = [(i, t) for i, t, _, _ in corpus(1)] + ODD
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string").repartition(4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY)
    got = {r.doc_id: r for r in likelihood.text_likelihoods(docs, F.col("doc_id") % 4 != 0, path).collect()}
    lower = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = collections.Counter(w for i, t in rows if i % 4 for w in lower(t))
    total = sum(counts.values())
    for i, t in rows:
        w = lower(t)
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0 and math.isfinite(got[i].score)
    assert likelihood.text_likelihoods(docs.limit(0), F.lit(True), path).count() == 0


def test_lattice_sums_over_all_segmentations():
    pieces = likelihood.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY))
    known = dict(zip(pieces.keys.tolist(), pieces.logs[pieces.ids]))
    word = b"\x00thing"

    def total(rest):
        if not rest:
            return 1.0
        out = 0.0
        for n in range(1, len(rest) + 1):
            key = int(likelihood._piece_hash(np.frombuffer(rest[:n], dtype=np.uint8)[None])[0] ^ np.uint64(n))
            if key in known:
                out += math.exp(known[key]) * total(rest[n:])
        return out

    raw = np.frombuffer(word, dtype=np.uint8)[None]
    assert likelihood._lattices(raw, pieces)[0][0] == pytest.approx(math.log(total(word)))


def test_long_words_have_the_same_lattice(monkeypatch):
    pieces = likelihood.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY))
    word = b"\x00" + " ".join(t for _, t, _, _ in corpus(5, 12)).replace(" ", "").encode()[:700]
    raw = np.frombuffer(word, dtype=np.uint8)[None].repeat(2, axis=0)
    logs, counts = likelihood._lattices(raw, pieces, np.array([1.0, 2.0]))
    monkeypatch.setattr(likelihood, "LONG_WORD", len(word))
    stepwise = likelihood._lattices(raw, pieces, np.array([1.0, 2.0]))
    assert logs == pytest.approx(stepwise[0]) and counts == pytest.approx(stepwise[1])


def test_a_document_without_an_id_teaches_nothing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY)
    docs = spark.createDataFrame([(1, "one two"), (2, "two"), (None, "two three three")], "doc_id long, text string")
    got = {r.doc_id: r for r in likelihood.text_likelihoods(docs, F.col("doc_id") > 0, path).collect()}
    assert (got[None].n_tokens, got[None].n_known, got[None].train_tokens) == (4, 2, 5)
    words = {bytes(r.word): r.n for r in likelihood.word_counts(docs, F.coalesce(F.col("doc_id") > 0, F.lit(False))).collect()}
    assert words == {b"one": 1, b"two": 2, b"three": 0}


def test_quality_does_not_depend_on_partitions(spark):
    docs = spark.createDataFrame([(i, t, q) for i, t, _, q in corpus(6, 150)], "doc_id long, text string, label int")
    one, many = (quality.train_quality(docs.repartition(n), 60) for n in (1, 7))
    assert one.bias == many.bias and (one.weights == many.weights).all()


def test_quality_on_held_out_texts(spark):
    rows = corpus(2, 400)
    docs = spark.createDataFrame([(i, t, q, 0.5) for i, t, _, q in rows], "doc_id long, text string, label int, score double").repartition(3)
    model = quality.train_quality(docs.where("doc_id < 300"))
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert sum((got[i] >= 0.3) == bool(q) for i, _, _, q in rows[300:]) >= 97
    odd = quality.score_quality(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == 5 and all(0 <= r.score <= 1 for r in odd)
    untrained = quality.train_quality(docs.limit(0))
    assert {r.score for r in quality.score_quality(docs.limit(3), untrained).collect()} == {0.5}


def test_language_on_held_out_texts(spark):
    rows = corpus(3, 200)
    docs = spark.createDataFrame([(i, t, k, "x") for i, t, k, _ in rows] + [(i, t, None, "x") for i, t in ODD], "doc_id long, text string, lang string, letters string")
    model = language.train_languages(docs.where("doc_id < 100"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs.repartition(3), model).collect()}
    assert sum(got[i][0] == k for i, _, k, _ in rows[100:]) >= 97
    assert all(got[i] == ("und", 0.0) for i in (900, 901, 902, 904)) and got[903][0] != "und"
    assert {r.lang_pred for r in language.identify_languages(docs, language.train_languages(docs.limit(0))).collect()} == {"und"}


def test_code_lengths_follow_the_escape_rule():
    sequence = lambda text: int.from_bytes(text, "big")
    tree = language._tree({sequence(b"abca"): 3, sequence(b"abcb"): 1})
    # "a" was seen 3 times in 4 behind "abc", which has 2 followers.
    assert tree.bits(np.array([sequence(b"abca")], dtype=np.uint32))[0] == pytest.approx(-math.log2(3 / 6))
    # An unknown byte escapes from all four contexts and costs 8 bits.
    assert tree.bits(np.array([sequence(b"abcz")], dtype=np.uint32))[0] == pytest.approx(4 * -math.log2(2 / 6) + 8)


def test_many_languages_are_scored_in_steps(spark, monkeypatch):
    rows = corpus(7, 80)
    docs = spark.createDataFrame([(i, t, f"{k}{i % 6}") for i, t, k, _ in rows], "doc_id long, text string, lang string")
    whole = language.identify_languages(docs, language.train_languages(docs)).collect()
    monkeypatch.setattr(language, "_TABLE_CELLS", 1 << 10)
    monkeypatch.setattr(language, "_STEP_CELLS", 1)
    model = language.train_languages(docs)
    assert model.costs.size <= 1 << 10 and len(model.languages) == 12
    small = language.identify_languages(docs, model).collect()
    assert [(r.doc_id, r.lang_pred) for r in small] == [(r.doc_id, r.lang_pred) for r in whole]
    assert [r.score for r in small] == pytest.approx([r.score for r in whole], abs=1e-3)
