"""Quality rules: repetition limits, and divergence from how a language usually looks.

A document fails at once if it has fewer than ten words, or if more than a fifth of
its words lie in five-word windows that the text repeats.  The others are compared
with reference histograms of their language, one of character classes and one of
common words, by Jensen-Shannon distance, and kept if both are near.  The common words
of each language are learned from all its documents, so any language has its own.
Texts too short for a stable histogram are not judged by it, and short ones get more room.

Documents that name no language are compared by character classes only, with the mean of
all documents.  So every document meets one reference, however many languages there are.

Everything is computed by Spark's own functions.  What is shuffled are word counts per
language, added up in each task first, and one small row per document.  Null texts have
no words.  Repeated rows get equal results.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.sources import read_table, saved

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
JUDGED_FROM = 30  # words
MAX_CHARACTER_DISTANCE = 0.16
MAX_WORD_DISTANCE = 0.2
COMMON_WORDS = 16  # of each language
#: What chance adds to the squared distances, times the number of words.
CHARACTER_ROOM, WORD_ROOM = 2.5, 12

#: Character classes of the histogram, besides white space and all other characters.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "stop": r"[.,;:!?]", "symbol": r"[^\p{L}\p{M}\p{Nd}\s.,;:!?]"}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(hashes: Column) -> Column:
    """Number of words in windows found twice or more, from the hashes of a text's words."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; their places, in order, each cover up to the next.
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"]))
        places = _let(ordered, lambda s: F.sort_array(F.transform(twice(s), lambda x: x["i"])))
        reach = lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))))
        return _let(places, lambda p: F.aggregate(reach(p), F.lit(0), lambda a, x: a + x))

    last = F.size(hashes) - WINDOW
    at = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), at)).otherwise(F.array().cast("array<bigint>"))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def _total(counts: str) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)


_BETWEEN = r"[^\p{L}\p{M}\p{Nd}]+"


def _plain() -> Column:
    """The text in lower case, its words apart by two spaces and nothing else."""
    return F.trim(F.regexp_replace(F.lower("text"), _BETWEEN, "  "))


def common_words(docs: DataFrame, count: int = COMMON_WORDS) -> DataFrame:
    """``lang`` and its most frequent ``words``, counted over all documents; ties by the word itself."""
    counts = docs.where("lang is not null").select("lang", F.explode(F.split(F.lower("text"), _BETWEEN)).alias("word")).where("word != ''").groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= count)
    return best.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("ranked")).select("lang", F.col("ranked.word").alias("words"))


def _with_common(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``text`` and ``common``: how often the text has each common word of its language, and others."""
    words = saved(common_words(docs), "common-words")
    plain = docs.select("doc_id", "lang", "text", _plain().alias("plain")).join(words, "lang", "left")
    spaced = plain.withColumn("spaced", F.concat(F.lit(" "), "plain", F.lit(" ")))
    # A word's share is what the text loses without it.
    lost = lambda part: F.octet_length("spaced") - F.octet_length(F.replace("spaced", part))
    common = [F.get("words", F.lit(i)) for i in range(COMMON_WORDS)]
    each = [F.coalesce(lost(F.concat(F.lit(" "), w, F.lit(" "))) / (F.octet_length(w) + 2), F.lit(0)) for w in common]
    size = F.when(F.col("plain") != "", lost(F.lit("  ")) / 2 + 1).otherwise(0)
    counted = spaced.withColumn("common", F.array(*each).cast("array<bigint>")).withColumn("size", size.cast("long"))
    known = F.col("words").isNotNull() & F.col("text").isNotNull()
    return counted.select("doc_id", "lang", "text", F.when(known, F.concat("common", F.array(F.col("size") - _total("common")))).alias("common"))


def _features(docs: DataFrame) -> DataFrame:
    """Counts per document: those of the base rules, and both histograms."""
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    # White space is frequent: taking it out is far cheaper than matching each of it.
    spaces = F.octet_length(text) - F.octet_length(reduce(lambda t, c: F.replace(t, F.lit(c)), " \n\t\r\x0b\x0c", text))
    words = F.filter(F.split(text, "[\t-\r ]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\t-\r ]"))
    base = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "lang",
        _let(hashes, lambda h: F.struct(F.size(h).cast("long").alias("n_words"), _repeated_words(h).cast("long").alias("n_repeat_words"))).alias("w"),
        (F.length(text) - spaces).cast("long").alias("word_chars"),
        count("[#*$%&|<>]").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array(*[count(p) for p in CLASSES.values()], spaces.cast("long")).alias("classes"),
        F.length(text).cast("long").alias("chars"), "common",
    )
    return base.select(
        "doc_id", "lang", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        F.concat("classes", F.array(F.greatest(F.lit(0), F.col("chars") - _total("classes")))).alias("classes"), "common",
    )


def _references(features: DataFrame) -> DataFrame:
    """Mean share of each bin, ``class_shares`` and ``word_shares``, for every language, and for all documents as ``lang`` null."""

    def shares(column: str, bins: int) -> Column:
        total = F.nullif(_total(column), F.lit(0).cast("long"))
        return F.array(*[F.avg(F.get(column, F.lit(i)) / total) for i in range(bins)])

    classes = shares("classes", len(CLASSES) + 2).alias("class_shares")
    own = features.where("lang is not null").groupBy("lang").agg(classes, shares("common", COMMON_WORDS + 1).alias("word_shares"))
    everything = features.agg(classes).select(F.lit(None).cast(features.schema["lang"].dataType).alias("lang"), "class_shares", F.lit(None).cast("array<double>").alias("word_shares"))
    return saved(own.union(everything), "rule-references")


def _divergence(counts: str, reference: str) -> Column:
    """Jensen-Shannon divergence, 0 to 1, between a row's counts and its reference; null without either."""
    total = _total(counts)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))
    pairs = F.arrays_zip(F.col(counts).alias("c"), F.col(reference).alias("r"))

    def term(x: Column) -> Column:
        p, q = x["c"] / total, x["r"]
        return (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2

    return F.when(total > 0, F.greatest(F.lit(0.0), F.aggregate(F.transform(pairs, term), F.lit(0.0), lambda a, x: a + x)))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict of every document; needs ``doc_id``, ``lang`` and ``text``."""
    features = saved(_features(_with_common(docs)), "rule-features")
    references = _references(features).withColumnRenamed("lang", "of")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    limit = lambda distance, room: distance**2 + room / F.greatest("n_words", F.lit(1))
    by_class = F.sqrt(_divergence("classes", "class_shares") / limit(MAX_CHARACTER_DISTANCE, CHARACTER_ROOM))
    by_word = F.sqrt(_divergence("common", "word_shares") / limit(MAX_WORD_DISTANCE, WORD_ROOM))
    judged = features.join(references, F.col("lang").eqNullSafe(F.col("of")), "left").withColumn("base_failed", failed).withColumn(
        "divergence", F.when(F.col("n_words") >= JUDGED_FROM, F.greatest(F.coalesce(by_class, F.lit(0.0)), F.coalesce(by_word, F.lit(0.0)))).otherwise(0.0)
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("divergence") <= 1)).alias("kept"), "divergence",
    )


def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules over every document; ``divergence`` above 1 is too far from its language."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
