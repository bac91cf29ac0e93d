"""Joins that keep rows with NULL keys from piling into one task.

A row whose join key is NULL can never match, but a sort-merge or shuffled
hash join still hashes every such row of the preserved side to one
partition.  When a few percent of a large table has a NULL key that one task
receives all of them.  These joins add a salt to the key: 0 for every row
with a full key and on the other side, and a hash of the row for a NULL-key
row, so NULL-key rows spread over all partitions while still matching
nothing.  The preserved side is read once, in a single join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

SALT = "_null_key_salt"
SALT_RANGE = 1 << 12


def _all_present(keys: list[str]):
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _salted(df: DataFrame, keys: list[str]) -> DataFrame:
    hashable = [F.col(c) for c in df.columns if not isinstance(df.schema[c].dataType, MapType)]
    row_hash = F.pmod(F.xxhash64(*hashable), F.lit(SALT_RANGE)) + F.lit(1)
    return df.withColumn(SALT, F.when(_all_present(keys), F.lit(0).cast("long")).otherwise(row_hash))


def _lookup(right: DataFrame, keys: list[str]) -> DataFrame:
    # Rows with a NULL key never match, so they are dropped before the shuffle.  The
    # salt is written as a row expression, not a bare literal, so the optimizer keeps
    # it as a join key instead of folding it into a filter after the join.
    present = _all_present(keys)
    return right.where(present).withColumn(SALT, F.when(present, F.lit(0).cast("long")))


def left_join_skip_nulls(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left`` left-joined to ``right`` on ``keys``; NULL-key rows spread instead of meeting in one task."""
    extra = [c for c in right.columns if c not in keys]
    joined = _salted(left, keys).join(_lookup(right, keys), [*keys, SALT], "left")
    return joined.select(*left.columns, *extra)


def anti_join_skip_nulls(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` with no match in ``right``; NULL-key rows are kept and spread."""
    kept = _salted(left, keys).join(_lookup(right.select(*keys), keys), [*keys, SALT], "left_anti")
    return kept.select(*left.columns)


def outer_by_inner_and_anti(preserved: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """``preserved`` left-joined to ``other``, built as an inner join plus the unmatched rows.

    Spark can broadcast either side of an inner join and can split a skewed
    partition on either side, while a left outer join can only broadcast or
    split the non-preserved side.  Use this when ``other`` is the large,
    skewed side, such as claims per provider.  Unmatched preserved rows are
    found with an anti join against the distinct keys of ``other``, which a
    partial aggregate keeps small.
    """
    extra = [c for c in other.columns if c not in keys]
    order = list(preserved.columns) + extra
    matched = preserved.join(other, keys, "inner").select(*order)
    other_keys = other.select(*keys).where(_all_present(keys)).distinct()
    unmatched = anti_join_skip_nulls(preserved, other_keys, keys)
    for c in extra:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(other.schema[c].dataType))
    return matched.unionByName(unmatched.select(*order))
