"""Document likelihood from subword lattices.

The vocabulary is that of a published subword tokenizer.  A word's probability is
the sum over all ways to cut it into vocabulary pieces, computed by a log-space
forward recursion over its bytes, and the whole word, if it occurs in the training
documents, is one more arc of its lattice.  A text's probability is the product
over its words and one end mark.

Piece probabilities start from the vocabulary's own order of merit and are refined
by expectation-maximization over the distinct corpus words: pieces have to spell
the words that are new, and those resemble the rare ones, not the frequent ones.
The weight of the whole-word arc is the chance that the next word has been seen
before, which the words seen just once tell.

A word costs the same wherever it stands, so lattices are computed once per distinct
word.  The most frequent words, at most ``HEAD_WORDS``, are broadcast with their
scores; only the rest of each text is joined to the word table.

Null texts are empty and consist of the end mark.  Documents without an id are held out.  Repeated rows are scored each on
its own.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.columns import held_out
from carelens.llm.words import Words, find_words, odd_factors, text_slices
from carelens.sources import read_table, saved

VOCABULARY = "piece_bpe_32k.model"
HEAD_WORDS = 1 << 18
ROUNDS = 3
LONG_WORD = 64  # bytes; longer words are taken one by one
_MARK = b"\x00"  # begins a word, as the vocabulary's own space mark does
_POWERS = odd_factors(64, 99)


@dataclass
class Pieces:
    """Vocabulary pieces by hash, with natural-log probabilities; the last is the end of a text."""

    keys: np.ndarray
    ids: np.ndarray
    first: np.ndarray  # pieces that begin a word
    longest: int
    logs: np.ndarray

    def end(self) -> float:
        """Probability that a text ends where a word could begin."""
        p = np.exp(self.logs)
        return float(p[-1] / (p[-1] + p[self.first].sum()))


def _piece_hash(raw: np.ndarray) -> np.ndarray:
    """Hash of equally long byte rows."""
    return ((raw.astype(np.uint64) + np.uint64(1)) * _POWERS[: raw.shape[1]]).sum(axis=1, dtype=np.uint64)


def load_pieces(path: str) -> Pieces:
    """Read a sentencepiece vocabulary with byte pieces; merit falls with the piece's number."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found: dict[bytes, int] = {bytes([i]): 0 for i in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", "\x00").encode()
            if len(piece) <= len(_POWERS) and _MARK not in piece[1:]:
                found[piece] = -int(model.get_score(i)) + 1
    texts = list(found)
    merit = np.array([found[t] or len(texts) for t in texts], dtype=np.float64)
    keys = np.array([_piece_hash(np.frombuffer(t, dtype=np.uint8)[None])[0] ^ np.uint64(len(t)) for t in texts], dtype=np.uint64)
    order = np.argsort(keys)
    share = np.append(1 / (merit + 10), 0.01)
    first = np.array([i for i, t in enumerate(texts) if t[:1] == _MARK])
    return Pieces(keys[order], order, first, max(map(len, texts)), np.log(share / share.sum()))


def _lattices(raw: np.ndarray, pieces: Pieces, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of equally long words (rows of bytes), and expected piece counts if weighted."""
    n, length = raw.shape
    if length > LONG_WORD:
        found = [_long_lattice(word, pieces, None if weights is None else weights[i]) for i, word in enumerate(raw)]
        return np.array([log for log, _ in found]), None if weights is None else sum(counts for _, counts in found)
    alpha = np.full((length + 1, n), -np.inf)
    alpha[0] = 0
    arcs = []
    value = raw.astype(np.uint64) + np.uint64(1)
    running = [np.zeros(n, dtype=np.uint64) for _ in range(length)]
    for end in range(1, length + 1):
        for start in range(max(0, end - pieces.longest), end):
            running[start] = running[start] + value[:, end - 1] * _POWERS[end - 1 - start]
            key = running[start] ^ np.uint64(end - start)
            at = np.minimum(np.searchsorted(pieces.keys, key), len(pieces.keys) - 1)
            rows = np.flatnonzero(pieces.keys[at] == key)
            if len(rows):
                ids = pieces.ids[at[rows]]
                alpha[end, rows] = np.logaddexp(alpha[end, rows], alpha[start, rows] + pieces.logs[ids])
                if weights is not None:
                    arcs.append((start, end, rows, ids))
    if weights is None:
        return alpha[length], None
    beta = np.full((length + 1, n), -np.inf)
    beta[length] = 0
    counts = np.zeros(len(pieces.logs))
    for start, end, rows, ids in reversed(arcs):
        tail = pieces.logs[ids] + beta[end, rows]
        beta[start, rows] = np.logaddexp(beta[start, rows], tail)
        counts += np.bincount(ids, weights[rows] * np.exp(alpha[start, rows] + tail - alpha[length, rows]), len(counts))
    return alpha[length], counts


def _path_sums(length: int, begin: np.ndarray, end: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """For each place up to ``length``, the log weight of all paths to it over some arcs."""
    order = np.argsort(end, kind="stable")
    first = np.searchsorted(end[order], np.arange(length + 2)).tolist()
    begin, logs = memoryview(begin[order]), memoryview(logs[order])
    total = [0.0] * (length + 1)
    for place in range(1, length + 1):
        arcs = [total[begin[a]] + logs[a] for a in range(first[place], first[place + 1])]
        most = max(arcs)
        total[place] = most + math.log(sum([math.exp(x - most) for x in arcs]))
    return np.array(total)


def _long_lattice(word: np.ndarray, pieces: Pieces, weight: float | None = None) -> tuple[float, np.ndarray | None]:
    """The same for one long word: all its arcs are looked up at once, by piece length."""
    length, value = len(word), word.astype(np.uint64) + np.uint64(1)
    running, arcs = np.zeros(length, dtype=np.uint64), []
    for size in range(1, pieces.longest + 1):
        running = running[: length - size + 1] + value[size - 1 :] * _POWERS[size - 1]
        key = running ^ np.uint64(size)
        at = np.minimum(np.searchsorted(pieces.keys, key), len(pieces.keys) - 1)
        begin = np.flatnonzero(pieces.keys[at] == key)
        arcs.append((begin, begin + size, pieces.ids[at[begin]]))
    begin, end, ids = (np.concatenate(part) for part in zip(*arcs))
    logs = pieces.logs[ids]
    before = _path_sums(length, begin, end, logs)
    if weight is None:
        return before[length], None
    after = _path_sums(length, length - end, length - begin, logs)
    shares = np.exp(before[begin] + logs + after[length - end] - before[length])
    return before[length], np.bincount(ids, weight * shares, len(pieces.logs))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and byte rows of words of equal length, each with the mark of a word's beginning."""
    text = pc.binary_join_element_wise(pa.scalar(_MARK, pa.binary()), words, pa.scalar(b"", pa.binary()))
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, dtype=np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    raw, lengths = np.frombuffer(data, dtype=np.uint8), np.diff(at)
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[same[0]])
        for part in np.array_split(same, len(same) * length // (1 << 18) + 1):
            if len(part):
                yield part, raw[at[part][:, None] + np.arange(length)]


def _take(words: Words, at: np.ndarray) -> pa.Array:
    """The bytes of some words."""
    size = (words.end - words.start)[at]
    offsets = np.concatenate(([0], np.cumsum(size)))
    source = np.repeat(words.start[at] - offsets[:-1], size) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data[source])])


def word_counts(docs: DataFrame, trained: Column) -> DataFrame:
    """Every distinct ``word`` of ``docs`` with its number ``n`` in the documents where ``trained`` holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch["text"], lower=True)
            _, at, of = np.unique(words.hashes(), return_index=True, return_inverse=True)
            n = np.bincount(of, batch["trained"].to_numpy(zero_copy_only=False)[words.row].astype(np.float64), len(at))
            yield pa.RecordBatch.from_arrays([_take(words, at), pa.array(n.astype(np.int64))], ["word", "n"])

    rows = docs.select("text", trained.alias("trained")).mapInArrow(run, "word binary, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, ends: float, pieces: Pieces, rounds: int = ROUNDS) -> Pieces:
    """Refine piece probabilities on distinct words, with ``ends`` text ends among them.

    What reaches the driver is one number per piece.
    """
    for _ in range(rounds):
        held = words.sparkSession.sparkContext.broadcast(pieces)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(held.value.logs))
            for batch in batches:
                for rows, raw in _by_length(batch["word"]):
                    total += _lattices(raw, held.value, np.ones(len(rows)))[1]
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "n"])

        expected = words.mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect()
        share = np.full(len(pieces.logs), 0.01)
        share[-1] += ends
        for piece, n in expected:
            share[piece] += n
        pieces = Pieces(pieces.keys, pieces.ids, pieces.first, pieces.longest, np.log(share / share.sum()))
    return pieces


def text_likelihoods(docs: DataFrame, trained: Column, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every document.

    ``trained`` marks the documents to learn from, ``vocabulary`` is the path of a
    sentencepiece model.  Scores are log10 probabilities; ``base_score`` is that of
    smoothed word frequencies.
    """
    context, trained = docs.sparkSession.sparkContext, F.coalesce(trained, F.lit(False))
    counts = saved(word_counts(docs, trained), "word-counts")
    texts = docs.where(trained).count()
    total, distinct, once = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)
    ).first()
    total, distinct = total + texts, distinct + (texts > 0)
    seen = 1 - min(0.5, max(once, 1) / max(total, 2))  # chance that the next word is a known one
    pieces = fit_pieces(counts.where("n > 0").select("word"), texts * distinct / max(total, 1), load_pieces(vocabulary))
    held = context.broadcast(pieces)
    spread = total + 0.1 * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, logs = batch["n"].to_numpy(), np.zeros(batch.num_rows)
            for rows, raw in _by_length(batch["word"]):
                logs[rows] = _lattices(raw, held.value)[0]
            whole = np.log(np.maximum(n, 1e-300) * (seen / max(total, 1)))
            logs = np.logaddexp(logs + np.log(1 - seen), np.where(n > 0, whole, -np.inf)) / np.log(10)
            key = find_words(batch["word"].cast(pa.string()), np.ones(256, dtype=bool)).hashes()
            base = np.log10((n + 0.1) / spread)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch["n"], pa.array(base), pa.array(logs)], ["key", "n", "base", "score"]
            )

    table = saved(counts.mapInArrow(score, "key long, n long, base double, score double"), "word-scores")
    # The largest count that more than HEAD_WORDS words reach bounds the broadcast.
    least = 0
    reached = 0
    for n, words in table.where("n > 1").groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        if reached + words > HEAD_WORDS:
            break
        least, reached = n, reached + words
    head = np.array(table.where((F.col("n") >= least) & F.lit(least > 0)).select("key", "n", "base", "score").toPandas().sort_values("key").to_records(index=False))
    frequent = context.broadcast(head)
    end_base = float(np.log10((texts + 0.1) / spread))
    end_score = float(np.log10(seen * texts / max(total, 1) + (1 - seen) * pieces.end()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, head = TaskContext.get().partitionId() << 40, frequent.value
        for batch in text_slices(batches):
            words = find_words(batch["text"], lower=True)
            key, of = words.hashes().view(np.int64), words.row
            at = np.minimum(np.searchsorted(head["key"], key), max(0, len(head) - 1))
            found = head["key"][at] == key if len(head) else np.zeros(len(key), dtype=bool)
            add = lambda name: np.bincount(of[found], head[name][at[found]], batch.num_rows) if len(head) else np.zeros(batch.num_rows)
            rest = key[~found]
            offsets = np.concatenate(([0], np.cumsum(np.bincount(of[~found], minlength=batch.num_rows)))).astype(np.int32)
            known = np.bincount(of[found], minlength=batch.num_rows) + (texts > 0)
            columns = [
                pa.array(np.arange(row, row + batch.num_rows)), batch["doc_id"], pa.array(words.counts + 1), pa.array(known.astype(np.int64)),
                pa.array(add("base") + end_base), pa.array(add("score") + end_score), pa.ListArray.from_arrays(pa.array(offsets), pa.array(rest)),
            ]
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_known", "base", "score", "rest"])

    schema = "row long, doc_id long, n_tokens long, n_known long, base double, score double, rest array<long>"
    scanned = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema), "text-scores")
    rest = scanned.select("row", F.explode("rest").alias("key")).join(table, "key").groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score")
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scanned.drop("rest").join(rest, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), plus("score", "more_score").alias("score"),
    )


def likelihood_scores(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's log10 probability, learned from nine tenths of the documents."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return text_likelihoods(docs, ~held_out(10, 0), path).select(
        "doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
