"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is the majority among the 64-bit hashes of the
text's word shingles.  Two documents are linked when their fingerprints differ in
at most ``max_distance`` bits.  Every fingerprint is indexed by each of its two
halves.  If two of them differ in d bits, one half differs in at most d // 2, so
looking up the small Hamming ball around each half finds every link; the whole
distance is verified in the join.

Equal fingerprints are merged before the search, so thousands of exact copies are
one entry.  Linked groups come from the connected components of the links.

A null or empty text has fingerprint zero and is linked like any other.  Repeated
rows get equal results.  Rows with a null ``doc_id`` get the component of the
other documents they are linked to, or null.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.words import find_words, text_slices
from carelens.operators.components import connected_components
from carelens.sources import read_table, saved

SHINGLE = 3
MAX_DISTANCE = 3
SEED = 42


def fingerprint(words: list[bytes], shingle: int = SHINGLE) -> int:
    """The SimHash of one text's words, as an unsigned number."""
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle, len(words))
    pairs = zip((ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest, seed = xxhash.xxh64_intdigest, SEED
    hashes = np.array([digest(line[a:b], seed) for a, b in pairs], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[at : at + (1 << 15)].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch["text"], lower=True)
            raw = words.data.tobytes()
            spans = [raw[a:b].split() for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())]
            found = np.array([fingerprint(x, shingle) for x in spans], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in ``max_distance`` bits or fewer."""
    flips = [sum(1 << i for i in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(32), n)]
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    ball = lambda half: F.transform(F.array(*[F.lit(x).cast("long") for x in flips]), lambda x: half.bitwiseXOR(x))
    halves = F.array(F.struct(F.lit(0).alias("half"), low.alias("key")), F.struct(F.lit(1).alias("half"), high.alias("key")))
    table = prints.select(F.col("fingerprint").alias("b"), F.inline(halves))
    probes = prints.select(
        F.col("fingerprint").alias("a"),
        F.explode(F.array(F.struct(F.lit(0).alias("half"), ball(low).alias("keys")), F.struct(F.lit(1).alias("half"), ball(high).alias("keys")))).alias("p"),
    ).select("a", F.col("p.half").alias("half"), F.explode("p.keys").alias("key"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    # The file behind both sides is small, but each row becomes dozens: never broadcast them.
    return probes.join(table.hint("merge"), ["half", "key"]).where(near).select("a", "b")


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own included.
    """
    marked = saved(fingerprints(docs, shingle), "fingerprints")
    prints = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(prints.select("fingerprint"), max_distance), "a", "b")
    labelled = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document of its near-duplicate group."""
    return simhash_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
