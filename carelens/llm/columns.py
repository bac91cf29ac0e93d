"""Names for helper columns beside whatever columns the documents have, and which documents are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``docs`` has no such column in any letter case."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(share: int, remainder: int) -> Column:
    """Documents kept out of training: those whose id, as text, has this CRC-32 remainder, and those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % share == remainder, F.lit(True))
