"""A size-checked bit filter that keeps hopeless rows out of a shuffle.

The filter holds one bit per hash value.  A value that was put in is always
found, so a join behind the filter loses nothing; a few other values pass and
the join removes them.  Its size follows the number of values up to
``MAX_BITS`` (128 MB).  Beyond that it lets more rows pass, which costs
shuffle and never changes a result.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_BITS, MAX_BITS = 18, 30
_PER_BUCKET = 32768  # bits that one row of Spark's bitmap functions holds


def bit_filter(values: DataFrame, column: str) -> Broadcast:
    """Broadcast filter over the 64-bit hashes in ``column``; read ``values`` from a saved table."""
    count = values.count()
    bits = min(MAX_BITS, max(MIN_BITS, int(count * 8).bit_length()))
    place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + F.lit(1)
    rows = (
        values.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("at"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("at").alias("bits"))
    )
    packed = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for bucket, found in rows.toLocalIterator():
        at = (bucket - 1) * _PER_BUCKET // 8
        packed[at : at + len(found)] = np.frombuffer(found, dtype=np.uint8)
    return values.sparkSession.sparkContext.broadcast(packed)


def passes(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for each hash that may have been put in."""
    at = hashes & np.uint64(len(packed) * 8 - 1)
    return (packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
