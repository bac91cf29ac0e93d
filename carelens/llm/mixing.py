"""Mix sources to target weights without repeating any source too often.

Each source is due a share of the budget by its weight.  A source whose share
exceeds ``max_epochs`` times its own words is clamped there, and the excess goes to
the others by weight, until no target is above its cap.  A target of 1.3 times a
source means every document once, then a second pass through the documents in a
seeded random order that stops after 0.3 of the source's words, inside a document
if need be.  So a source meets its target to the word, and reruns agree.

The random order is cut into 4096 slots per source by the documents' hashes; only
slot totals are summed up along the order, so a source that holds a third of all
rows never meets in one task.

Null texts have no words.  A null source is a source of its own, ordered last.
Repeated rows are mixed as separate documents.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.ranking import dense_global_rank
from carelens.sources import read_table, saved

BUDGET = 1.5
MAX_EPOCHS = 2.0
WEIGHTS = (5, 2, 1)
SEED = 20
_SLOT_BITS = 12
_SPACE = "[\t-\r ]+"


def word_count(text: str = "text"):
    """Number of words separated by white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\t-\r ]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, budget: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Every pass is one small aggregate over the sources that are not yet clamped.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        spent, weight = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, F.lit(0)).otherwise(F.col("weight")))
        ).first()
        raised = (budget - spent) / weight if weight else level
        if raised <= level:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))
        level = raised


def _rows(docs: DataFrame, kept: Column) -> DataFrame:
    """``docs`` with their sizes, a random order that their contents decide, and what is ``kept`` of each row."""
    order = F.xxhash64("doc_id", "text", F.lit(SEED))
    return docs.select("doc_id", "source", word_count().alias("size"), order.alias("order"), kept.alias("kept"))


def _taken(rows: DataFrame, sized: DataFrame, budget: float, weights: tuple, max_epochs: float) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``taken``; ``sized`` are the same rows, saved, without what they keep."""
    ranks = dense_global_rank(sized, "source")
    known = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = known.join(ranks, "source", "left")
    last = F.lit(ordered.agg(F.max("rank")).first()[0] or 0) + 1
    place = F.coalesce("rank", last)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = saved(ordered.select(place.alias("place"), "source", "source_size", weight.cast("double").alias("weight")), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = water_fill(sources, budget * total, max_epochs)

    slot = F.shiftrightunsigned("order", 64 - _SLOT_BITS).alias("slot")
    placed = lambda some: some.join(targets, some["source"].eqNullSafe(targets["source"])).select(
        *[c for c in some.columns if c != "source"], "place", "source_size", "target", slot
    )
    along = Window.partitionBy("place").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (
        placed(sized).groupBy("place", "slot")
        .agg(F.sum("size").alias("in_slot"))
        .select("place", "slot", F.coalesce(F.sum("in_slot").over(along), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("place", "slot").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return placed(rows).join(slots, ["place", "slot"]).withColumn("taken", (whole * F.col("size") + part).cast("long"))


def mix_sources(docs: DataFrame, budget: float = BUDGET, weights: tuple = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for every document.

    ``budget`` is the size of the mix as a multiple of all words.  ``taken`` counts
    the words that the mix takes from a document, repetitions included.
    """
    rows = _rows(docs, F.lit(None))
    sized = saved(rows.drop("kept"), "sizes")
    return _taken(sized, sized, budget, weights, max_epochs).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` repeated and cut as taken, with ``copy`` and its ``words``.

    Columns of ``docs`` with these two names are replaced.
    """
    docs = docs.drop("copy", "words")
    rows = _rows(docs, F.struct(*docs.columns))
    mixed = _taken(rows, saved(rows.drop("kept"), "sizes"), BUDGET, WEIGHTS, MAX_EPOCHS).where("taken > 0")
    copies = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    text = F.when(words == F.col("size"), F.col("kept.text")).otherwise(
        F.array_join(F.slice(F.split(F.regexp_replace("kept.text", f"^{_SPACE}", ""), _SPACE), F.lit(1), words.cast("int")), " ")
    )
    columns = [text.alias(c) if c == "text" else F.col("kept").getField(c).alias(c) for c in docs.columns]
    return copies.select(*columns, "copy", words.alias("words"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that the mix takes from it."""
    return mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
