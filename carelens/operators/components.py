"""Connected components of a link table.

Links shrink towards stars in alternating rounds: first every node hands its
larger neighbours to the smallest node it knows, then every node hands its
smaller neighbours to the smallest of them.  A round is two grouped minimums,
each joined back to its own links, so a node with very many links costs one
row per task before the shuffle and adaptive execution can split its join.
The number of rounds grows with the logarithm of the graph, not with the length
of its chains, and there is no cap: the loop ends when a round changes nothing.
Every round is written to the session's checkpoint folder, so lost executors
cost a reread and the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.sources import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link to another.

    ``links`` holds undirected links between ``a`` and ``b``; repeated links,
    links of a node to itself and links with a NULL end change nothing.
    """
    stars = saved(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct(),
        "components",
    )
    state = _state(stars)
    while True:
        both = stars.union(stars.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("_min"))
        large = (
            both.where(F.col("low") > F.col("node"))
            .join(lowest, "node")
            .select(F.col("low").alias("node"), F.least("_min", "node").alias("low"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("low").alias("_min"))
        small = (
            large.join(lowest, "node")
            .select(F.col("low").alias("node"), F.col("_min").alias("low"))
            .where(F.col("node") != F.col("low"))
            .union(lowest)
            .distinct()
        )
        stars = saved(small, "components")
        before, state = state, _state(stars)
        if state == before:
            return stars.select("node", F.col("low").alias("component"))
