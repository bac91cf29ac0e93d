"""Document quality from learned subword embeddings.

Words and character trigrams are hashed to buckets; a bucket has a small learned
vector.  A document is the average of its vectors, and a softmax layer turns that
average into the probability of label 1.  Plain stochastic gradient descent in
numpy trains vectors and layer together on a bounded sample of labelled documents.

After training, a bucket's vector only matters through its product with the
softmax layer, so a bucket shrinks to one number and a text of any length is
scored whole with three lookups per word or character.

Null and empty texts have no buckets and get the score of the bias alone.
Repeated rows get equal scores.  Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.columns import held_out
from carelens.llm.words import find_words, text_slices
from carelens.sources import read_table

TRAINING_ROWS = 4000
THRESHOLD = 0.3
_BITS = 17
_BUCKETS = 2 << _BITS  # trigrams first, then words and pairs
_SAME = _BUCKETS - 1  # a word equal to the one before it
_PRIOR = 16  # neutral buckets added to each text, so a few words alone decide little


@dataclass
class QualityModel:
    """One number per bucket, and the bias."""

    weights: np.ndarray
    bias: float


def _buckets(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of trigrams and words, each with the row it belongs to as offsets."""
    words = find_words(text)
    data = words.data.astype(np.uint32)
    grams = np.zeros(len(data), dtype=np.uint32)
    if len(data) > 2:
        grams[:-2] = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    for back in (1, 2):  # no trigram runs on into the next text
        last = words.offsets[1:] - back
        grams[last[last >= words.offsets[:-1]]] = 0
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
    h = words.hashes()
    tokens = (h >> np.uint64(64 - _BITS)).astype(np.int64) + (1 << _BITS)
    tokens[tokens == _SAME] -= 1
    same = np.zeros(len(h), dtype=bool)
    same[1:] = h[1:] == h[:-1]
    same[words.first[:-1][words.counts > 0]] = False
    return grams, words.offsets, np.where(same, _SAME, tokens), words.first


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        grams, g_at, tokens, t_at = _buckets(batch["text"])
        ids, counts = [], []
        for i in range(batch.num_rows):
            found = np.concatenate((grams[g_at[i] : g_at[i + 1]], tokens[t_at[i] : t_at[i + 1]]))
            bucket, n = np.unique(found, return_counts=True)
            ids.append(bucket.astype(np.uint32).tobytes())
            counts.append((n / (len(found) + _PRIOR)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["label"], pa.array(ids, pa.binary()), pa.array(counts, pa.binary())], ["key", "label", "ids", "shares"]
        )


def descend(examples: list, dims: int = 16, epochs: int = 6, rate: float = 1.0, seed: int = 0) -> QualityModel:
    """Train on ``(label, buckets, shares)`` rows, whose shares add up to one at most."""
    if not examples:
        return QualityModel(np.zeros(_BUCKETS, dtype=np.float32), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (_BUCKETS, dims)).astype(np.float32) / dims
    layer = np.zeros((2, dims), dtype=np.float32)
    bias = np.zeros(2, dtype=np.float32)
    steps, step = epochs * len(examples), 0
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            label, ids, shares = examples[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[ids]
            raw = layer @ mean + bias
            raw = np.exp(raw - raw.max())
            error = raw / raw.sum()
            error[label] -= 1
            back = error @ layer
            layer -= now * np.outer(error, mean)
            bias -= 0.02 * now * error
            # A bucket's share of a text is tiny, so vectors take longer steps than the layer.
            vectors[ids] -= np.outer(shares * np.float32(16 * now), back)
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def train_quality(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on ``text`` and ``label`` (0 or 1), at most ``max_rows`` rows picked by a hash of the text.

    Only bucket numbers and shares of the picked rows reach the driver, in the order of that
    hash, so the model does not depend on how the rows are partitioned.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("label").isin(0, 1)).select(
        F.xxhash64("text").alias("key"), "text", F.col("label").cast("int").alias("label")
    )
    total = rows.count()
    part = min(1.0, max_rows / max(1, total))
    near = rows.where(F.pmod("key", F.lit(1 << 20)) < F.lit(int(part * (1 << 20)) + 1))
    examples = near.mapInArrow(_examples, "key long, label int, ids binary, shares binary")
    found = examples.orderBy("key", "label").limit(max_rows).toLocalIterator()
    return descend([(r[1], np.frombuffer(r[2], dtype=np.uint32), np.frombuffer(r[3], dtype=np.float32)) for r in found])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every document."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in text_slices(batches):
            grams, g_at, tokens, t_at = _buckets(batch["text"])
            total = _sums(model.weights[grams], g_at) + _sums(model.weights[tokens], t_at)
            raw = total / (np.diff(g_at) + np.diff(t_at) + _PRIOR) + model.bias
            score = 1 / (1 + np.exp(-np.clip(raw, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> QualityModel:
    """The model learned from ``labels.quality`` of the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents") if docs is None else docs
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    known = docs.select("doc_id", "text").where(~held_out(5, 0)).join(labels.where("label is not null"), "doc_id")
    return train_quality(known)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality score; 1 is predicted from a score of 0.3 on."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, tables_dir))
    return scored.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
