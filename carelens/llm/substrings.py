"""Remove long word sequences that already occur in an earlier document.

The sequences of ``size`` words are the edges of a De Bruijn graph: each leads
from its first ``size - 1`` words to its last ``size - 1``.  Only edges that
several documents share matter, and of those only where each was first seen.

1. Every edge has an anchor, its smallest word 5-gram by hash.  Neighbouring
   edges mostly share one, so counting anchors per document costs a fifth of
   counting edges.  An edge whose anchor occurs in one document cannot be shared.
2. The remaining edges are grouped by hash.  Each keeps its number of
   occurrences and its source coordinates: the smallest ``doc_id``, and the
   first place there.  A passage in a million documents is one row per task
   before the shuffle and one row after it.
3. Edges that follow each other in their source document with equal numbers of
   occurrences lie on a nonbranching path and compact into one row.
4. The paths are joined to the text of their source documents.  There the words
   at their coordinates verify which edges the document owns; every other
   shared edge belongs to an earlier document, and the words it covers go.

Null texts have no words.  A document with a null ``doc_id`` neither owns nor
loses words.  A repeated row counts as the same document, so its copies do not
remove each other's words.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.llm.bitfilter import bit_filter, passes
from carelens.llm.columns import free_name
from carelens.llm.words import find_words, text_slices
from carelens.sources import read_table, saved

SIZE = 13
ANCHOR = 5


def _known(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")


def _shared_anchors(docs: DataFrame, size: int) -> DataFrame:
    """Anchors that occur in two documents or more."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch["text"])
            starts = words.window_starts(size)
            anchor = words.anchors(size, ANCHOR, words.hashes())[starts]
            doc = batch["doc_id"].to_numpy()[words.row[starts]]
            new = np.ones(len(anchor), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), pa.array(doc[new])], ["anchor", "doc_id"])

    found = _known(docs).mapInArrow(anchors, "anchor long, doc_id long")
    return found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")


def shared_paths(docs: DataFrame, size: int = SIZE) -> tuple[DataFrame, object]:
    """Compacted paths of shared edges at their source, and the filter of shared anchors.

    Columns: ``doc_id`` (the source document), ``start`` (word number), ``edges``
    and ``occurrences`` (how often the corpus runs through the path).
    """
    shared = bit_filter(saved(_shared_anchors(docs, size), "anchors"), "anchor")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch["text"])
            h, starts = words.hashes(), words.window_starts(size)
            starts = starts[passes(shared.value, words.anchors(size, ANCHOR, h)[starts])]
            row = words.row[starts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words.windows(size, h)[starts].view(np.int64)),
                    pa.array(batch["doc_id"].to_numpy()[row]),
                    pa.array((starts - words.first[row]).astype(np.int32)),
                ],
                ["edge", "doc_id", "start"],
            )

    found = _known(docs).mapInArrow(edges, "edge long, doc_id long, start int")
    source = found.groupBy("edge").agg(F.min(F.struct("doc_id", "start")).alias("at"), F.count(F.lit(1)).alias("occurrences"))
    along = Window.partitionBy("doc_id").orderBy("start")
    follows = (F.lag("start").over(along) == F.col("start") - 1) & (F.lag("occurrences").over(along) == F.col("occurrences"))
    paths = (
        source.select("at.doc_id", "at.start", "occurrences")
        .withColumn("head", F.when(follows, F.lit(None)).otherwise(F.col("start")))
        .withColumn("head", F.last("head", ignorenulls=True).over(along))
        .groupBy("doc_id", F.col("head").alias("start"))
        .agg(F.count(F.lit(1)).cast("int").alias("edges"), F.first("occurrences").alias("occurrences"))
    )
    return paths, shared


def _cut(text: pa.Array, paths: list, ids: list, packed: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without words of foreign shared edges, their word counts, and the numbers of words removed."""
    words = find_words(text)
    n = len(words.start)
    h, starts = words.hashes(), words.window_starts(size)
    edge = words.windows(size, h)
    foreign = starts[passes(packed, words.anchors(size, ANCHOR, h)[starts])]
    owned = np.zeros(n + 1, dtype=np.int64)
    for i, found in enumerate(paths):
        for path in found or ():
            at = words.first[i] + path["start"]
            if at < words.first[i + 1]:
                owned[at] += 1
                owned[min(at + path["edges"], n)] -= 1
    own = np.cumsum(owned)[:n] > 0
    # A document owns an edge wherever it stands in it, so edges are compared with the row.
    row = words.row
    salt = (np.arange(len(text), dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    held = starts[own[starts]]
    foreign = foreign[~np.isin(edge[foreign] ^ salt[row[foreign]], edge[held] ^ salt[row[held]])]
    foreign = foreign[np.array([x is not None for x in ids], dtype=bool)[row[foreign]]]
    change = np.zeros(n + 1, dtype=np.int64)
    change[foreign] += 1
    change[foreign + size] -= 1
    gone = np.cumsum(change)[:n] > 0
    # A removed word takes the white space behind it along.
    until = np.append(words.start[1:], len(words.data))
    last = words.first[1:][words.counts > 0] - 1
    until[last] = words.end[last]
    cuts = np.zeros(len(words.data) + 1, dtype=np.int8)
    cuts[words.start[gone]] += 1
    cuts[until[gone]] -= 1
    keep = np.cumsum(cuts[:-1], dtype=np.int8) == 0
    offsets = np.concatenate(([0], np.cumsum(keep)))[words.offsets].astype(np.int32)
    kept = pa.StringArray.from_buffers(len(text), pa.py_buffer(offsets), pa.py_buffer(words.data[keep]))
    return kept, words.counts, np.bincount(row[gone], minlength=len(text))


def remove_shared_substrings(docs: DataFrame, size: int = SIZE, report: str = "substrings") -> DataFrame:
    """``docs`` with later copies of shared word sequences cut from ``text``, and a struct named by ``report``.

    The struct holds ``n_words`` before the cut and ``n_removed``.  All other
    columns stay as they are; a text that loses nothing stays as it is, white space included.
    """
    paths, shared = shared_paths(docs, size)
    held = free_name(docs, "_paths")
    by_doc = paths.groupBy(F.col("doc_id").alias("_source")).agg(F.collect_list(F.struct("start", "edges")).alias(held))
    joined = docs.join(by_doc, docs["doc_id"].cast("long") == by_doc["_source"], "left").drop(by_doc["_source"])
    numbers_type = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    schema = T.StructType([*docs.schema.fields, T.StructField(report, numbers_type)])
    names = docs.columns
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, ids = batch["text"], batch["doc_id"].to_pylist()
            kept, n_words, n_removed = _cut(text, batch[held].to_pylist(), ids, shared.value, size)
            columns = [batch[c] for c in names]
            columns[at] = pc.if_else(text.is_null(), None, kept)
            numbers = pa.StructArray.from_arrays(
                [pa.array(n_words.astype(np.int64)), pa.array(n_removed.astype(np.int64))], ["n_words", "n_removed"]
            )
            yield pa.RecordBatch.from_arrays([*columns, numbers], [*names, report])

    return joined.mapInArrow(cut, schema)


def substring_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as later copies, and a digest of the words that stay."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\t-\r ]+", " "))
    return remove_shared_substrings(docs).select(
        "doc_id", "substrings.n_words", "substrings.n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )
