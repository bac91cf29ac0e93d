"""License notices by diagonal voting.

All runs of three neighbouring words are hashed and joined to the places of equal runs in
the notices of common licenses.  A match votes for the diagonal, the difference of the
places, on which the notice would lie in the text.  An exact copy collects all its votes on
one diagonal; inserted or missing words spread them over neighbouring ones, which are
merged.  A notice is found where the matched runs cover most of its words, or a long part
of them, and all runs match that tell it from similar notices.  Short phrases count only if all
their words stand together.

``license_notices.txt`` holds the notices, a label and a text in each line; the words
between stars are those that must match.

All steps are Spark's own functions.  The notices are a fixed small table, so the
join never shuffles texts.  Null texts have no words.  Repeated rows get equal results.
An empty table gives an empty result.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.sources import read_table, saved

#: Phrases that count wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

NOTICES = Path(__file__).with_name("license_notices.txt")
RUN = 3  # words
MIN_COVERED = 0.85  # share of a notice's words
LONG_PART = 30  # words that suffice however long the notice is
MAX_SHIFT = 3  # words inserted or missing between neighbouring diagonals
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _BREAK), lambda w: w != "")


def _runs(text: Column, size: int) -> Column:
    """Hash of each word with the ``size - 1`` behind it; the last words have none of their own."""
    hashed = F.transform(F.array(F.transform(_words(text), lambda w: F.xxhash64(w))), lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)])))
    return F.get(hashed, F.lit(0))


def known_notices() -> list[tuple[str, str, list[int]]]:
    """Label, words and the places of the runs that must match, for each notice."""
    out = []
    for line in NOTICES.read_text().splitlines():
        label, text = line.split(" | ")
        words, must = [], []
        for i, part in enumerate(text.split("*")):
            found = re.findall("[0-9a-z]+", part.lower())
            if i % 2:  # a run that is longer than the starred words begins before them
                must += range(len(words) - max(0, RUN - len(found)), len(words) + max(1, len(found) - RUN + 1) - max(0, RUN - len(found)))
            words += found
        out.append((label, " ".join(words), must))
    return out


def _templates(spark: SparkSession, size: int) -> DataFrame:
    """One row per run of ``size`` words: ``run``, ``at``, ``notice``, ``label``, ``exact``, ``words`` and ``must``."""
    phrases = [(label, text, [], True) for text, label in PHRASES.items() if min(RUN, len(text.split())) == size]
    known = phrases + [(*x, False) for x in known_notices() if size == RUN]
    one = lambda label, text, must, exact: F.struct(
        F.lit(text).alias("notice"), F.lit(label).alias("label"), F.lit(exact).alias("exact"),
        F.lit(len(text.split())).alias("words"), F.array(*[F.lit(i) for i in must]).cast("array<int>").alias("must"),
    )
    table = spark.range(1).select(F.inline(F.array(*[one(*x) for x in known])))
    return table.select("*", F.posexplode(_runs(F.col("notice"), size)).alias("at", "run")).where(F.col("at") <= F.col("words") - size)


def _votes(docs: DataFrame, size: int) -> DataFrame:
    """The places of each notice that match on each diagonal of a text."""
    keyed = docs.where("text is not null").select(F.xxhash64("doc_id", "text").alias("text_key"), F.posexplode(_runs(F.col("text"), size)).alias("place", "run"))
    return (
        keyed.join(F.broadcast(_templates(docs.sparkSession, size)), "run")
        .groupBy("text_key", "notice", "label", "exact", "words", "must", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("places"))
    )


def license_notices(docs: DataFrame) -> DataFrame:
    """Places of phrases and notices: ``text_key``, ``label``, ``exact``, ``start``, ``matched`` (share)."""
    votes = _votes(docs, RUN)
    for phrase in PHRASES:
        if (size := len(phrase.split())) < RUN:  # few texts have all words of a phrase this short
            some = [F.lower("text").contains(word) for word in phrase.split()]
            votes = votes.union(_votes(docs.where(F.array_min(F.array(*some))), size))
    votes = saved(votes, "license-votes")  # read twice below, and far smaller than the texts
    phrases = votes.where("exact").select("text_key", "label", "exact", F.col("diagonal").cast("long").alias("start"), F.lit(1.0).alias("matched"))
    along = Window.partitionBy("text_key", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT, F.lit(True))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + RUN - 1))))
    merged = (
        votes.where(~F.col("exact"))
        .withColumn("apart", apart.cast("int"))
        .withColumn("group", F.sum("apart").over(along))
        .groupBy("text_key", "notice", "label", "exact", "words", "must", "group")
        .agg(F.min("diagonal").alias("diagonal"), F.max("diagonal").alias("last"), F.flatten(F.collect_list("places")).alias("places"))
        .withColumn("covered", covered)
        # Verify the span: enough words matched, within about the notice's own length.
        .where(F.size("covered") >= F.least(F.lit(LONG_PART), MIN_COVERED * F.col("words")))
        .where((F.size(F.array_except("must", "places")) == 0) & (F.col("last") - F.col("diagonal") <= F.col("words")))
    )
    return phrases.union(merged.select("text_key", "label", "exact", F.col("diagonal").cast("long"), F.size("covered") / F.col("words")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its phrase places and all labels."""
    found = license_notices(docs).groupBy("text_key").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("matched").alias("score"),
    )
    words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    counted = saved(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("text_key"), F.coalesce(words, F.lit(0)).cast("long").alias("n_words")),
        "license-words",
    )
    return counted.join(found, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
