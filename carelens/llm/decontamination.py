"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of ``size`` consecutive words; a shorter item
is one window.  A document contains a window only if it contains all of the
window's word shingles, so it must contain the rarest.  That one is the window's
prefix, all that the join needs to look up:

1. Count the items' shingles over all documents, and pick each window's rarest.
2. Scan the documents for prefix shingles.  Where one stands, the windows around
   it that fit into the document are candidates.
3. Join candidates to windows on the prefix.  The window's length and the prefix's
   position in it leave one possible start, whose words verify the match.

A null text has no words, and an item without words has no window.  Repeated
documents are reported each on its own.  Repeated items count once.  Either table
may be empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.bitfilter import bit_filter, passes
from carelens.llm.words import ALNUM, Words, find_words, text_slices
from carelens.sources import read_table, saved

SIZE = 10
SHINGLE = 3


def _within(words: Words, size: int) -> np.ndarray:
    """True for each word from which ``size`` words of its text follow."""
    ok = np.zeros(len(words.start), dtype=bool)
    ok[words.window_starts(size)] = True
    return ok


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    """Every shingle of every window: ``item_id``, ``size``, ``window``, ``shingle``, ``at`` (its place)."""
    schema = "item_id string, size int, window long, shingle long, at int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch["text"], ALNUM, lower=True)
            h, counts = words.hashes(), words.counts
            rows = []
            for n in np.unique(np.minimum(counts[counts > 0], size)).tolist():
                gram = min(SHINGLE, n)
                window, shingle = words.windows(n, h), words.windows(gram, h)
                starts = words.window_starts(n)
                starts = starts[np.minimum(counts, size)[words.row[starts]] == n]
                items = batch["item_id"].take(pa.array(words.row[starts])).to_pylist()
                for item, start in zip(items, starts.tolist()):
                    for at in range(n - gram + 1):
                        rows.append((item, n, window[start].view(np.int64), shingle[start + at].view(np.int64), at))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["item_id", "size", "window", "shingle", "at"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(run, schema)


def _shingle_counts(docs: DataFrame, grams: list[int], wanted: Broadcast) -> DataFrame:
    """How often the documents hold each wanted shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch["text"], ALNUM, lower=True)
            h = words.hashes()
            for gram in grams:
                found = words.windows(gram, h)[words.window_starts(gram)]
                shingle, n = np.unique(found[passes(wanted.value, found)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, sizes: list[int], prefixes: Broadcast) -> DataFrame:
    """One row per document with its places of prefix shingles and the windows around each."""
    near = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32()), ("shingle", pa.int64()), ("windows", pa.list_(pa.int64()))]))
    schema = "row long, doc_id long, n_words long, near array<struct<start: int, size: int, shingle: long, windows: array<long>>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches):
            words = find_words(batch["text"], ALNUM, lower=True)
            h, of = words.hashes(), words.row
            found = [[] for _ in range(batch.num_rows)]
            for size in sizes:
                gram = min(SHINGLE, size)
                shingle = words.windows(gram, h)
                places = words.window_starts(gram)
                places = places[passes(prefixes.value, shingle[places])]
                if not len(places):
                    continue
                window = np.append(words.windows(size, h), np.uint64(0)).view(np.int64)
                fits = np.append(_within(words, size), False)
                # The window that starts ``back`` words before the place, or 0 if it leaves the text.
                around = places[:, None] - np.arange(size - gram + 1)
                inside = (around >= words.first[of[places]][:, None]) & fits[around]
                around = np.where(inside, window[np.where(inside, around, -1)], 0)
                for at, place in enumerate(places.tolist()):
                    i = of[place]
                    found[i].append((place - int(words.first[i]), size, int(shingle[place].view(np.int64)), around[at].tolist()))
            near_rows = pa.array([[dict(zip(("start", "size", "shingle", "windows"), x)) for x in f] for f in found], near)
            ids = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([ids, batch["doc_id"], pa.array(words.counts), near_rows], ["row", "doc_id", "n_words", "near"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def contamination(docs: DataFrame, items: DataFrame, size: int = SIZE) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and the sorted ``items`` found, for every document."""
    shingles = saved(_item_windows(items, size).distinct(), "item-windows")
    sizes = sorted(r[0] for r in shingles.select("size").distinct().toLocalIterator())  # at most ``size`` values
    grams = sorted({min(SHINGLE, n) for n in sizes})
    counts = _shingle_counts(docs, grams, bit_filter(shingles, "shingle"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at")).alias("prefix")
    windows = saved(
        shingles.drop("item_id").distinct().join(counts, "shingle", "left").groupBy("size", "window").agg(rarest).select("size", "window", "prefix.shingle", "prefix.at"),
        "item-prefixes",
    )
    scanned = saved(_candidates(docs, sizes, bit_filter(windows, "shingle")), "candidates")
    places = scanned.where(F.size("near") > 0).select("row", F.inline("near"))
    matched = (
        places.join(windows, ["size", "shingle"])
        .where(F.get("windows", F.col("at")) == F.col("window"))
        .select("row", "size", "window", (F.col("start") - F.col("at")).alias("start"))
    )
    owners = shingles.select("size", "window", "item_id").distinct()
    named = matched.select("row", "size", "window").distinct().join(owners, ["size", "window"]).groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    # Words inside any match: along the text, each match adds the words behind the end of those before it.
    along = Window.partitionBy("row").orderBy("start", "size")
    end = F.col("start") + F.col("size")
    reached = F.coalesce(F.max(end).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hit = (
        matched.withColumn("fresh", F.greatest(F.lit(0), end - F.greatest("start", reached)))
        .groupBy("row")
        .agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set(F.struct("start", "size"))).alias("spans"))
    )
    return (
        scanned.select("row", "doc_id", "n_words")
        .join(hit.join(named, "row"), "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words inside benchmark passages and a digest of the items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
