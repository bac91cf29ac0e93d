"""Every stage of the corpus pipeline on made-up documents, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, copy int, score string, count string, substrings string"


def prose(pick, n):
    """``n`` invented words, none of them likely to occur twice."""
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=7)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    pick = random.Random(8)
    folder = str(tmp_path_factory.mktemp("tables"))
    passage, item = prose(pick, 40), prose(pick, 12)
    texts = {i: prose(pick, 60) for i in range(40)}
    texts |= {i: " ".join(["$$$ BUY!!!"] * 40) + f" {i}" for i in range(40, 60)}  # junk
    texts |= {60: texts[3], 61: f"{texts[4]} {passage}", 62: f"{texts[5][:70]} {passage} end", 63: f"so {item} it goes {prose(pick, 30)}"}
    texts |= {64: None, 65: "", 66: "one", 67: prose(pick, 30000)}
    rows = [(i, t) for i, t in texts.items()] + [(7, texts[7]), (None, prose(pick, 50)), (None, prose(pick, 20)), (None, None)]
    odd = [(i, t, None, None if i is None or i % 5 == 0 else f"s{i % 3}", None if t is None else len(t), "w", 9, "s", "c", "x") for i, t in rows]
    spark.createDataFrame(odd, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(60)] + [(None, 1, None), (5, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None), (None, "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def ids(rows):
    return sorted(r.doc_id for r in rows if r.doc_id is not None)


def test_each_stage_decides_on_its_own_input(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns

    kept = pipeline.keep_quality(spark, docs, folder)
    assert kept.columns == columns
    assert set(range(40)) <= set(ids(kept.collect())) and not set(range(40, 60)) & set(ids(kept.collect()))

    kept = pipeline.drop_near_duplicates(spark, docs, folder)
    found = ids(kept.collect())
    assert kept.columns == columns and len(found) == len(set(found))
    assert 3 in found and 60 not in found and {64, 65} & set(found) == {64}
    assert kept.where("doc_id is null").count() == 3

    cut = pipeline.cut_shared_substrings(spark, docs, folder)
    left = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == columns and 60 not in left and left[3].text == texts[3] and left[67].text == texts[67]
    assert left[62].text.endswith("end") and len(left[62].text.split()) < 15 and left[62].n_chars == len(left[62].text)
    assert left[3].substrings == "x"

    clean = pipeline.drop_contaminated(spark, docs, folder)
    assert clean.columns == columns and ids(clean.collect()) == sorted([i for i in texts if i != 63] + [7])

    mixed = pipeline.mix(spark, docs, folder)
    assert mixed.columns == [c for c in columns if c not in ("copy", "words")] + ["copy", "words"]
    rows = mixed.collect()
    assert all(len(r.text.split()) == r.words for r in rows) and any(r.doc_id is None for r in rows)


def test_the_whole_pipeline(spark, tables, tmp_path):
    folder, _ = tables
    found = set(ids(pipeline.run(spark, folder).collect()))
    assert found and not found & {*range(40, 60), 60, 63}
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
