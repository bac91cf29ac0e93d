"""Near-duplicate documents by one-permutation MinHash.

A document is its set of distinct word shingles.  One hash per shingle fills ``BINS``
bins with their smallest values; an empty bin borrows from the first filled one in a
fixed random order of its own.  Bins form bands, and documents that agree on a
whole band share a bucket: two sets with four fifths in common do so in one of the
bands but for one chance in ten million.

Equal sets are merged first.  In each bucket every other set is then compared with one
centre, so that a star joins most of a bucket.  Full sets confirm each link.

The centre is the set that meets most others in its buckets: among altered copies of
a text that is the text, or the copy nearest to it, to which the others are closest.
Two sets can still be closer to each other than to any centre.  So all sets that share a
bucket and are in different groups after that are compared with each other too: as
pairs in buckets of at most ``FEW`` sets, and in larger ones block by block, where a task
holds two blocks of bounded size and returns only links.  Sets of one large group are
not compared again, so this work grows with the sets that the stars left apart, times
the sets they share buckets with.

Documents without a word have no shingles and are linked with nothing, and so are
documents without a ``doc_id``, whose group is null.  Repeated rows get equal results.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.bitfilter import bit_filter, passes
from carelens.llm.words import find_words, mix, odd_factors, text_slices
from carelens.operators.components import connected_components
from carelens.sources import read_table, saved

SHINGLE = 4
MIN_PERCENT = 80
BANDS, BAND_BINS = 32, 4
BINS = BANDS * BAND_BINS
FEW = 32
BLOCK_SETS, BLOCK_SHINGLES = 256, 1 << 18  # about as much as a block holds
_COLUMNS = 4096  # shingles compared at a time
_BIN_BITS = BINS.bit_length() - 1
_ORDER = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def _sets(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, ascending, and where each row begins."""
    words = find_words(text, lower=True)
    h, counts = words.hashes(), words.counts
    starts = words.window_starts(size)
    shingles, row = words.windows(size, h)[starts], words.row[starts]
    for few in range(1, size):  # fewer words are one shingle
        short = np.flatnonzero(counts == few)
        if len(short):
            shingles = np.concatenate((shingles, words.windows(few, h)[words.first[short]]))
            row = np.concatenate((row, short))
    order = np.argsort(row, kind="stable")
    shingles, row = shingles[order], row[order]
    first = np.searchsorted(row, np.arange(len(text) + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(row), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.concatenate(([0], np.cumsum(new)))[first]


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` values per set; sets must not be empty."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = (shingles >> np.uint64(64 - _BIN_BITS)).astype(np.int64)
    place = row * BINS + at
    lowest = np.flatnonzero(np.diff(place, prepend=-1))  # sets are sorted, so each bin's smallest comes first
    values = np.zeros((len(first) - 1) * BINS, dtype=np.uint64)
    filled = np.zeros(len(values), dtype=bool)
    values[place[lowest]] = shingles[lowest]
    filled[place[lowest]] = True
    empty, out = np.flatnonzero(~filled), values.copy()
    for turn in range(BINS):
        if not len(empty):
            break
        source = empty - empty % BINS + _ORDER[empty % BINS, turn]
        found = filled[source]
        out[empty[found]] = values[source[found]]
        empty = empty[~found]
    return out.reshape(-1, BINS)


def marked_sets(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set, and ``buckets``, one per band."""
    factors = odd_factors(BAND_BINS, 17)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, first = _sets(batch["text"], size)
            n = np.diff(first)
            sums = []
            for salt in (0, 0x5DEECE66D):
                total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles + np.uint64(salt)), dtype=np.uint64)))
                sums.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
            some = np.flatnonzero(n)
            bands = signatures(shingles, np.append(first[some], first[-1])).reshape(-1, BAND_BINS)
            keys = mix((bands * factors).sum(axis=1, dtype=np.uint64) + np.tile(np.arange(BANDS, dtype=np.uint64), len(some)))
            offsets = np.concatenate(([0], np.cumsum(np.where(n > 0, BANDS, 0)))).astype(np.int32)
            buckets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), *sums, buckets], ["doc_id", "n_shingles", "a", "b", "buckets"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_shingles long, a long, b long, buckets array<long>")


def full_sets(docs: DataFrame, ids: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``shingles`` of at least the documents in ``ids``."""
    wanted = bit_filter(saved(ids.distinct().select(F.xxhash64("doc_id").alias("key")), "set-ids"), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = batch.filter(pa.array(passes(wanted.value, batch["key"].to_numpy().view(np.uint64))))
            shingles, first = _sets(found["text"], size)
            sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([found["doc_id"], sets], ["doc_id", "shingles"])

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return saved(known.withColumn("key", F.xxhash64("doc_id")).mapInArrow(run, "doc_id long, shingles array<long>"), "full-sets")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))


def confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) of documents whose full shingle sets have ``min_percent`` of their union in common."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return both.where(100 * common.cast("long") >= min_percent * union).select("a", "b").distinct()


def _centres(members: DataFrame) -> DataFrame:
    """For each ``bucket`` its ``centre``: the set that shares its buckets with the most others.

    A text has more in common with its altered copies than these have with each other,
    and it lies in the buckets in which most of them meet.
    """
    met = members.groupBy("doc_id").agg(F.sum("count").alias("met"))
    best = members.join(met, "doc_id").groupBy("bucket").agg(F.max(F.struct("met", (-F.col("doc_id")).alias("first"))).alias("best"))
    return best.select("bucket", (-F.col("best.first")).alias("centre"))


def _pairs_of_few(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of sets in different groups that share a bucket of at most ``FEW``."""
    few = members.where(F.col("count") <= FEW).join(groups, members["doc_id"] == groups["node"], "left")
    named = few.select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    mixed = named.groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("doc_id", "group"))).alias("sets"), F.min("group").alias("low"), F.max("group").alias("high"))
    one = mixed.where("low < high").select("sets", F.posexplode("sets").alias("at", "x"))
    return one.select(F.col("x.doc_id").alias("a"), "x.group", F.explode(F.slice("sets", F.col("at") + 2, F.size("sets"))).alias("y")).where(
        "group != y.group"
    ).select("a", F.col("y.doc_id").alias("b")).distinct()


def _blocks_of_many(members: DataFrame, centres: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id``, its ``group`` and ``block``, and each pair of blocks (``centre``, ``low``, ``high``) it is compared in.

    Buckets of more than ``FEW`` sets that have one centre are taken together.  Sets in the
    centre's group fill blocks of their own, which only meet the blocks of all other sets.
    """
    met = members.where(F.col("count") > FEW).join(centres, "bucket").select("centre", "doc_id", "n_shingles").distinct()
    named = met.join(groups.toDF("doc_id", "component"), "doc_id", "left").join(groups.toDF("centre", "main"), "centre", "left")
    group, main = F.coalesce("component", "doc_id"), F.coalesce("main", "centre")
    sets = saved(named.select("centre", "doc_id", "n_shingles", group.alias("group"), (group != main).alias("apart")), "sets-of-many")

    def blocks(side: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(side) / BLOCK_SETS, F.sum(F.when(side, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES))

    counts = sets.groupBy("centre").agg(blocks(~F.col("apart")).alias("near"), blocks(F.col("apart")).alias("far")).where("far > 0")
    block = F.when(F.col("apart"), F.expr("near + pmod(xxhash64(doc_id), far)")).otherwise(F.expr("pmod(xxhash64(doc_id), near)"))
    others = F.explode(F.sequence(F.when(F.col("apart"), F.lit(0).cast("long")).otherwise(F.col("near")), F.expr("near + far - 1")))
    dealt = sets.join(counts, "centre").select("centre", "doc_id", "group", block.alias("block"), others.alias("other"))
    return dealt.select("centre", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "group", "block")


def _links_of_blocks(blocks: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links between full sets of different groups within each pair of blocks."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        doc, group, block = (rows[name].to_numpy() for name in ("doc_id", "group", "block"))
        shingles = rows["shingles"].combine_chunks()
        size = shingles.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        _, code, times = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        several = np.flatnonzero(times[code] > 1)  # what one set alone has is in no intersection
        code = (np.cumsum(times > 1) - 1)[code[several]]
        order = np.argsort(code, kind="stable")
        code, row = code[order], np.repeat(np.arange(len(doc)), size)[several[order]]
        low, high = (np.flatnonzero(block == k.as_py()) for k in key[1:])
        common = np.zeros((len(low), len(high)))
        for start in range(0, int(code[-1]) + 1 if len(code) else 0, _COLUMNS):
            a, b = np.searchsorted(code, (start, start + _COLUMNS))
            has = np.zeros((len(doc), _COLUMNS), dtype=np.float32)
            has[row[a:b], code[a:b] - start] = 1
            common += has[low] @ has[high].T
        union = size[low][:, None] + size[high] - common
        x, y = np.nonzero((100 * common >= min_percent * union) & (group[low][:, None] != group[high]))
        return pa.table({"a": doc[low[x]], "b": doc[high[y]]})

    return blocks.join(sets, "doc_id").groupBy("centre", "low", "high").applyInArrow(run, "a long, b long").distinct()


def minhash_groups(docs: DataFrame, size: int = SHINGLE, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document reachable over links, for every document."""
    marked = saved(marked_sets(docs, size), "shingle-sets")
    linked = marked.where("n_shingles > 0 and doc_id is not null")
    sets = saved(linked.groupBy("a", "b", "n_shingles").agg(F.min(F.struct("doc_id", "buckets")).alias("first")), "distinct-sets")
    rows = sets.select("first.doc_id", "n_shingles", F.explode("first.buckets").alias("bucket"))
    members = saved(rows.join(rows.groupBy("bucket").count().where("count > 1"), "bucket"), "shared-buckets")
    centres = saved(_centres(members), "centres")
    low, high = F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b")
    stars = saved(members.join(centres, "bucket").where("doc_id != centre").select(low, high).distinct(), "stars")
    links = saved(confirmed(stars, full_sets(docs, _ends(stars), size), min_percent), "links")
    groups = connected_components(links, "a", "b")
    few = saved(_pairs_of_few(members, groups).join(stars, ["a", "b"], "left_anti"), "pairs-of-few")
    many = saved(_blocks_of_many(members, centres, groups), "blocks-of-many")
    full = full_sets(docs, _ends(few).union(many.select("doc_id")), size)
    links = links.union(confirmed(few, full, min_percent)).union(_links_of_blocks(many, full, min_percent))
    groups = connected_components(links, "a", "b")

    named = sets.select("a", "b", "n_shingles", F.col("first.doc_id").alias("node")).join(groups, "node", "left").select(
        "a", "b", "n_shingles", F.coalesce("component", "node").alias("component_id")
    )
    alone = marked.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).alias("component_id"))
    return linked.join(named, ["a", "b", "n_shingles"]).select("doc_id", "n_shingles", "component_id").union(alone)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates; the smallest of each group is kept."""
    found = minhash_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
