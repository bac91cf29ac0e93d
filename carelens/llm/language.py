"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts, up to three bytes deep, with the counts
of the bytes that followed.  The cost of a byte is the number of bits a coder would
spend on it with these frozen counts: its share in the longest context that knows
it, after an escape from each longer one.  An escape's probability is the share of
distinct followers (escape method C).  The language with the shortest code wins.

The trees are learned from a bounded sample of whole labelled texts.  The costs of
the commonest byte sequences under every language are laid out in one table, so most
bytes of a text take a single lookup; the rest walk the trees.

Null texts and texts without a letter get ``und`` and score 0.  Of languages with equally
short codes the first by name wins.  Repeated rows get equal results.  Without labelled rows every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.columns import held_out
from carelens.llm.words import LOWER, find_words, text_slices
from carelens.sources import read_table

ROWS_PER_LANGUAGE = 600
DEPTH = 3
_TABLE_BITS = 20
_TABLE_CELLS = 1 << 24  # of all languages together
_STEP_CELLS = 1 << 23  # byte costs that a task holds at once
_FACTOR = np.uint32(0x9E3779B1)


@dataclass
class ContextTree:
    """Follower counts of one language; level k holds contexts of k bytes."""

    grams: list[np.ndarray]  # sorted sequences of k context bytes and the byte behind them
    gram_bits: list[np.ndarray]
    contexts: list[np.ndarray]  # sorted contexts
    escape_bits: list[np.ndarray]

    def bits(self, sequences: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each four-byte sequence."""
        cost = np.zeros(len(sequences))
        open_ = np.arange(len(sequences))
        for level in range(DEPTH, -1, -1):
            gram = sequences[open_] & np.uint32((1 << 8 * (level + 1)) - 1)
            at = np.minimum(np.searchsorted(self.grams[level], gram), len(self.grams[level]) - 1)
            known = self.grams[level][at] == gram
            cost[open_[known]] += self.gram_bits[level][at[known]]
            open_, context = open_[~known], gram[~known] >> np.uint32(8)
            at = np.minimum(np.searchsorted(self.contexts[level], context), len(self.contexts[level]) - 1)
            cost[open_] += np.where(self.contexts[level][at] == context, self.escape_bits[level][at], 0.0)
        cost[open_] += 8.0
        return cost


@dataclass
class LanguageModel:
    """A tree per language, and the costs of common sequences under all of them."""

    languages: list[str]
    trees: list[ContextTree]
    tags: np.ndarray
    costs: np.ndarray


def _slots(sequences: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Where the table of common sequences, with a power of two of ``tags``, may hold these."""
    return (sequences * _FACTOR) >> np.uint32(33 - len(tags).bit_length())


def _sequences(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the three before it in its text, oldest in the high bits; and the row offsets."""
    found = find_words(text)
    data = LOWER[found.data].astype(np.uint32)
    out = data.copy()
    place = np.arange(len(data)) - np.repeat(found.offsets[:-1], np.diff(found.offsets))
    for back in range(1, DEPTH + 1):
        before = np.full(len(data), 0x20, dtype=np.uint32)  # a text begins as if behind spaces
        before[back:] = data[:-back]
        before[place < back] = 0x20
        out |= before << np.uint32(8 * back)
    return out, found.offsets


def _tree(counts: dict[int, int]) -> ContextTree:
    whole = np.fromiter(counts, dtype=np.uint32, count=len(counts))
    n = np.fromiter(counts.values(), dtype=np.float64, count=len(counts))
    levels = []
    for level in range(DEPTH + 1):
        grams, of = np.unique(whole & np.uint32((1 << 8 * (level + 1)) - 1), return_inverse=True)
        n_gram = np.bincount(of, n)
        # The context is everything but the last byte, which is the lowest.
        contexts, owner = np.unique(grams >> np.uint32(8), return_inverse=True)
        total, followers = np.bincount(owner, n_gram), np.bincount(owner)
        levels.append((grams, -np.log2(n_gram / (total + followers)[owner]), contexts, -np.log2(followers / (total + followers))))
    return ContextTree(*[list(x) for x in zip(*levels)])


def train_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``, about ``rows_per_language`` whole texts of each, picked by hash."""
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().toLocalIterator()}
    if not sizes:
        return LanguageModel([], [], np.zeros(1, dtype=np.uint32), np.zeros((1, 0), dtype=np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))])
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) <= share[F.col("lang")] * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sequences, offsets = _sequences(batch["text"])
            langs = batch["lang"].to_pylist()
            of = np.repeat(np.arange(len(langs)), np.diff(offsets))
            for lang in set(langs):
                mine = np.array([x == lang for x in langs])[of]
                found, n = np.unique(sequences[mine], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)], ["lang", "sequence", "n"]
                )

    summed = picked.mapInArrow(run, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n"))
    unseen = {0x20202020: 1}
    trees = dict.fromkeys(sorted(sizes), _tree(unseen))
    seen = [(np.array([0x20202020], dtype=np.uint32), np.ones(1))]
    for lang, rows in groupby(summed.orderBy("lang").toLocalIterator(), key=lambda r: r[0]):
        counts = unseen | {r[1]: r[2] for r in rows}
        trees[lang] = _tree(counts)
        seen.append((np.fromiter(counts, np.uint32, len(counts)), np.fromiter(counts.values(), np.float64, len(counts))))
    sequences, of = np.unique(np.concatenate([s for s, _ in seen]), return_inverse=True)
    common = sequences[np.argsort(np.bincount(of, np.concatenate([n for _, n in seen])), kind="stable")]
    tags = np.zeros(1 << min(_TABLE_BITS, (_TABLE_CELLS // len(trees)).bit_length() - 1), dtype=np.uint32)
    tags[_slots(common, tags)] = common  # the commonest is written last and stays
    costs = np.zeros((len(tags), len(trees)), dtype=np.float32)
    for i, tree in enumerate(trees.values()):
        costs[:, i] = tree.bits(tags)
    return LanguageModel(list(trees), list(trees.values()), tags, costs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the winner's share of the probability of the text under all languages."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in text_slices(batches):
            sequences, offsets = _sequences(batch["text"])
            slot = _slots(sequences, model.tags)
            rare = np.flatnonzero(model.tags[slot] != sequences)
            length = np.zeros((batch.num_rows, len(model.trees)))
            step = max(1, _STEP_CELLS // max(1, len(sequences)))
            for first in range(0, len(model.trees), step):
                costs = model.costs[slot, first : first + step]
                for i, tree in enumerate(model.trees[first : first + step]):
                    costs[rare, i] = tree.bits(sequences[rare])
                total = np.concatenate((np.zeros((1, costs.shape[1])), np.cumsum(costs, axis=0, dtype=np.float64)))
                length[:, first : first + step] = total[offsets[1:]] - total[offsets[:-1]]
            best = length.argmin(axis=1)
            ahead = length - length.min(axis=1, keepdims=True)
            score = 1 / np.exp2(-np.minimum(ahead, 1000)).sum(axis=1)
            named = batch["letters"].to_numpy(zero_copy_only=False)
            lang = [model.languages[b] if ok else "und" for b, ok in zip(best, named)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lang, pa.string()), pa.array(np.where(named, score, 0.0))], ["doc_id", "lang_pred", "score"]
            )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", letters.alias("letters"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_languages(docs.where(~held_out(3, 1)))
    return identify_languages(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
