"""Prefix trie of conversations: which openings they share, and what sharing them would save.

Conversations of a group first take over the opening turns of the group's first one.
Every distinct sequence of first turns is then a node of one large trie.

1. Turns become 64-bit hashes with their lengths; texts are shuffled no further than
   their first characters.  Long conversations are stored as segments, so one that holds
   a third of all turns is many rows.
2. Segments are range-partitioned by the turns they begin with, which gives each task a
   shard of neighbouring prefixes.  A hot opening spreads over several shards.
3. A shard packs its turns, numbered densely, into the BASE and CHECK arrays of a
   double-array trie and reads its nodes from there.
4. Upper nodes occur in several shards.  A node is known by a hash of its path, and its
   counts are added up over all shards.
5. What a node's subtree saves is a sum over conversations: each passes through turns
   that a smaller conversation already has.  A second walk adds these up.

A turn's null role or text is empty; null turns come first.  Rows of one turn are ordered by
role, the first ``HEAD`` characters of the text, and its hash.  Repeated rows are separate turns.
Rows without a ``conv_id`` belong to no conversation.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.sources import read_table, saved

GROUP = 100  # conversations that may share an opening
MOST_SHARED = 5  # turns
HEAD = 64
SEGMENT_TURNS = 256
SHARD_TURNS = 1 << 19  # of one trie; larger partitions become several
_ENDS_BITS = 12


class DoubleArray:
    """A trie in two arrays: code ``c`` leads from state ``s`` to ``base[s] + c`` if ``check`` there names ``s``."""

    def __init__(self, codes: int) -> None:
        self.base = np.zeros(2 * codes + 2, dtype=np.int64)
        self.check = np.full(len(self.base), -1, dtype=np.int64)
        self.check[0] = 0  # the root
        self.low, self.top = 1, 1  # no free slot is below low, no used one from top on

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, dtype=np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1, dtype=np.int64)))

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        self._reserve(self.top + count)
        found, at, step = [], self.low, 2 * count + 64
        while count > 0:
            some = np.flatnonzero(self.check[at : at + step] < 0)[:count] + at
            found.append(some)
            count, at = count - len(some), at + step
        return np.concatenate(found)

    def _fit(self, codes: np.ndarray) -> int:
        """A base that puts several codes on free slots: the first of some that fits, else behind all others."""
        apart = codes - codes[0]
        slots = np.append(self._free(max(1, min(64, (1 << 20) // len(codes)))), self.top)
        self._reserve(int(slots.max() + apart[-1]) + 1)
        fits = (self.check[slots[:, None] + apart] < 0).all(axis=1)
        return int(slots[fits.argmax()] - codes[0])

    def grow(self, states: np.ndarray, codes: np.ndarray) -> None:
        """Add the transitions of states that have none yet; pairs are distinct and sorted."""
        begins = np.flatnonzero(np.diff(states, prepend=-1))
        sizes = np.diff(np.append(begins, len(states)))
        for at, size in zip(begins[sizes > 1], sizes[sizes > 1]):
            mine = codes[at : at + size]
            base = self._fit(mine)
            self.base[states[at]] = base
            self.check[base + mine] = states[at]
            self.top = max(self.top, int(base + mine[-1]) + 1)
        alone = begins[sizes == 1]
        if len(alone):
            slots = self._free(len(alone))
            self.base[states[alone]] = slots - codes[alone]
            self.check[slots] = states[alone]
            self.low, self.top = int(slots[-1]) + 1, max(self.top, int(slots[-1]) + 1)

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The next states; every transition must exist."""
        return self.base[states] + codes


def walk(first: np.ndarray, steps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pack the sequences ``steps[first[i]:first[i + 1]]`` into a double array, level by level.

    Yields for each level the sequences that reach it, the node each of them is at
    (numbered from 0 within the level), and one of the sequences for every node.
    """
    names, codes = np.unique(steps, return_inverse=True)
    trie = DoubleArray(len(names))
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    states = np.zeros(len(order), dtype=np.int64)
    for level in range(int(lengths.max(initial=0))):
        rows = order[: np.searchsorted(-lengths[order], -level, side="left")]
        now, code = states[: len(rows)], codes[first[rows] + level]
        pairs = np.unique(now * len(names) + code)
        trie.grow(pairs // len(names), pairs % len(names))
        states = trie.step(now, code)
        _, one, node = np.unique(states, return_index=True, return_inverse=True)
        yield rows, node, rows[one]


def _hashed_turns(turns: DataFrame) -> DataFrame:
    """Turns in order: ``conv_id``, ``piece`` and ``at`` (their place), ``hash`` and ``chars``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, HEAD).alias("head"),
        F.xxhash64(role, text).alias("hash"), F.length(text).alias("chars"),
    )
    order = ["conv_id", "turn", "role", "head", "hash"]
    place = F.monotonically_increasing_id()  # the piece in the high bits, the row in the low 33
    return saved(slim, "turns").repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.shiftright(place, 33).alias("piece"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("at"), "hash", "chars"
    )


def shared_openings(turns: DataFrame) -> DataFrame:
    """Conversations with the openings they take over, as segments.

    Columns: ``conv_id``, ``depth`` (turns before the segment), ``path`` (hash of those
    turns), ``chars_before``, ``steps`` and ``chars`` (one entry per turn), ``first``, ``last``.
    """
    parts = saved(
        _hashed_turns(turns).groupBy("conv_id", "piece", F.floor(F.col("at") / SEGMENT_TURNS).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "hash", "chars"))).alias("turns")),
        "segments",
    )
    group = (F.col("conv_id") - F.col("conv_id") % GROUP).alias("group")
    along = Window.partitionBy("group", "conv_id").orderBy("piece", "block")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    own = parts.select(group, "*").repartition("group").withColumn("from", F.coalesce(F.sum(F.size("turns")).over(before), F.lit(0)))
    opening = F.slice("turns", F.lit(1), F.greatest(F.lit(0), MOST_SHARED - F.col("from")).cast("int"))
    heads = own.where((F.col("conv_id") == F.col("group")) & (F.col("from") < MOST_SHARED)).groupBy("group").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("from", opening.alias("turns")))), lambda x: x["turns"])).alias("head")
    )
    taken = (F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED + 1)).cast("int")
    rest = F.slice("turns", F.greatest(F.lit(0), F.col("taken") - F.col("from")).cast("int") + 1, F.size("turns"))
    head = F.slice(F.coalesce("head", F.expr("slice(turns, 1, 0)")), F.lit(1), F.col("taken"))
    moved = F.size("head") + F.greatest(F.lit(0), F.col("from") - F.col("taken"))
    rebuilt = (
        own.join(heads, "group", "left").withColumn("taken", taken).withColumn("head", head)
        .withColumn("depth", F.when(F.col("from") == 0, 0).otherwise(moved).cast("long"))
        .withColumn("turns", F.when(F.col("from") == 0, F.concat("head", rest)).otherwise(rest))
        .where((F.col("from") == 0) | (F.size("turns") > 0))
        .withColumn("steps", F.transform("turns", lambda t, i: F.xxhash64(t["hash"], F.col("depth") + i)))
    )
    path = F.aggregate("steps", F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))
    chars = F.aggregate("turns", F.lit(0).cast("long"), lambda a, x: a + x["chars"])
    return rebuilt.withColumn("_path", path).withColumn("_chars", chars).select(
        "conv_id", "depth", F.coalesce(F.bit_xor("_path").over(before), F.lit(0)).alias("path"),
        F.coalesce(F.sum("_chars").over(before), F.lit(0)).alias("chars_before"),
        "steps", F.col("turns.chars").alias("chars"), (F.col("from") == 0).alias("first"), F.lead("conv_id").over(along).isNull().alias("last"),
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole batches with about ``SHARD_TURNS`` turns together."""
    held, turns = [], 0
    for batch in batches:
        held.append(batch)
        turns += len(batch["steps"].flatten())
        if turns >= SHARD_TURNS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, turns = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _levels(shard: pa.Table) -> Iterator[tuple]:
    """Levels of a shard's trie: sequences, their nodes, one sequence per node, and for each sequence its last turn.

    A segment hangs from the node its earlier turns lead to, so that node's path is
    its first step; the node itself belongs to a conversation's first segment only.
    """
    steps = shard["steps"].chunk(0) if shard.num_rows else pa.array([], pa.list_(pa.int64()))
    turns = np.concatenate(([0], np.cumsum(steps.value_lengths().to_numpy())))
    path, first = shard["path"].to_numpy(), turns + np.arange(len(turns))
    whole = np.insert(steps.flatten().to_numpy(), turns[:-1], path)
    begins = shard["first"].to_numpy()
    for level, (rows, node, one) in enumerate(walk(first, whole)):
        if level:
            path = path.copy()
            path[rows] ^= whole[first[rows] + level]
            yield level, rows, node, one, path, turns[rows] + level - 1
        elif begins.any():
            root = rows[begins[rows]]
            yield level, root, np.zeros(len(root), dtype=np.int64), root[:1], path, None


def _emit(segments: DataFrame, schema: str, columns: Callable[[pa.Table], Iterator[list]]) -> DataFrame:
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            for found in columns(shard):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names)

    # Neighbouring prefixes come to one shard; equal ones are told apart by their conversations.
    return segments.repartitionByRange("depth", "path", "steps", "conv_id").mapInArrow(run, schema)


def _nodes(shard: pa.Table) -> Iterator[list]:
    conv, last = shard["conv_id"].to_numpy(), shard["last"].to_numpy()
    depth, chars = shard["depth"].to_numpy(), shard["chars"].chunk(0).flatten().to_numpy()
    lengths = shard["steps"].chunk(0).value_lengths().to_numpy()
    above = shard["path"].to_numpy()
    for level, rows, node, one, path, turn in _levels(shard):
        smallest = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(smallest, node, conv[rows])
        text = np.zeros(len(one), dtype=np.int64)
        if level:
            text[node] = chars[turn]
        ends = np.bincount(node, last[rows] & (lengths[rows] == level), len(one)).astype(np.int64)
        yield [path[one], depth[one] + level, above[one], text, smallest, np.bincount(node, minlength=len(one)), ends]
        above = path


def _savings(shard: pa.Table) -> Iterator[list]:
    shared, leaf = shard["shared"].to_numpy(), shard["leaf"].to_numpy()
    chars = np.concatenate(([0], np.cumsum(shard["chars"].chunk(0).flatten().to_numpy())))
    begin = np.concatenate(([0], np.cumsum(shard["steps"].chunk(0).value_lengths().to_numpy())))
    before, depth = shard["chars_before"].to_numpy(), shard["depth"].to_numpy()
    for level, rows, node, one, path, turn in _levels(shard):
        behind = before[rows] + (chars[turn] - chars[begin[rows]] if level else 0)
        sums = [np.zeros(len(one), dtype=np.int64) for _ in range(2)]
        np.add.at(sums[0], node, np.maximum(shared[rows] - behind, 0))
        np.add.at(sums[1], node, leaf[rows])
        yield [path[one], depth[one] + level, *sums]


def _digests(segments: DataFrame) -> DataFrame:
    """For each node where conversations end, a digest of their ids in ascending order.

    Ids are joined in short runs first, so a node with very many is read as a stream of few rows.
    """
    end = F.aggregate("steps", F.col("path"), lambda a, x: a.bitwiseXOR(x))
    runs = (
        segments.where("last")
        .groupBy(end.alias("path"), (F.col("depth") + F.size("steps")).alias("depth"), F.shiftright("conv_id", _ENDS_BITS).alias("run"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, text = None, hashlib.sha256()
        for batch in batches:
            done = []
            for path, depth, ids in zip(*(batch[c].to_pylist() for c in ("path", "depth", "ids"))):
                if (path, depth) == node:
                    text.update(b",")
                else:
                    done += [(*node, text.hexdigest())] if node else []
                    node, text = (path, depth), hashlib.sha256()
                text.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("path", "depth", "ends"), x)) for x in done], schema=kind)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(("path", "depth", "ends"), (*node, text.hexdigest())))], schema=kind)

    kind = pa.schema([("path", pa.int64()), ("depth", pa.int64()), ("ends", pa.string())])
    ordered = runs.repartition("path", "depth").sortWithinPartitions("path", "depth", "run")
    return ordered.select("path", "depth", "ids").mapInArrow(digest, "path long, depth long, ends string")


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """Every node of the trie of ``conv_id``, ``turn``, ``role`` and ``text``.

    A node is named by its smallest conversation and its depth.  ``saved_tokens`` counts
    the characters that its subtree would store just once.
    """
    segments = saved(shared_openings(turns), "openings")
    schema = "path long, depth long, above long, chars long, conv_id long, n_convs long, n_ends long"
    nodes = saved(
        _emit(segments, schema, _nodes).groupBy("path", "depth").agg(
            F.max("above").alias("above"), F.max("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"),
        ),
        "prefix-nodes",
    )
    # A conversation adds the nodes in which it is the smallest; the turns above are shared.
    childless = F.col("n_ends") == F.col("n_convs")
    adds = nodes.groupBy("conv_id").agg(F.sum("chars").alias("adds"), F.max(childless.cast("long")).alias("leaf"))
    size = segments.where("last").select(
        "conv_id", (F.col("chars_before") + F.aggregate("chars", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size")
    )
    facts = size.join(adds, "conv_id", "left").select(
        "conv_id", (F.col("size") - F.coalesce("adds", F.lit(0))).alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    savings = _emit(segments.join(facts, "conv_id"), "path long, depth long, saved_tokens long, n_leaves long", _savings)
    children = nodes.where("depth > 0").select(F.col("above").alias("path"), (F.col("depth") - 1).alias("depth"), F.lit(1).cast("long").alias("n_children"))
    parts = nodes.unionByName(savings, True).unionByName(children, True).unionByName(_digests(segments), True)
    whole = parts.groupBy("path", "depth").agg(
        *[F.max(c).alias(c) for c in ("above", "conv_id", "n_convs", "ends")],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
    )
    parents = nodes.select(F.col("path").alias("above"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, ["above", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All shared and own prefixes of the conversations."""
    return conversation_prefixes(read_table(spark, tables_dir, "conversations"))
