"""Connected groups of roster rows linked by a shared MRN or email.

Every key links its rows to the smallest row id that carries it, so a key shared
by many rows adds one link per row.  The groups are the connected components of
those links, however long the chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.components import connected_components


def _link_keys(roster: DataFrame, row_id: str) -> DataFrame:
    mrn = F.trim(F.col("mrn"))
    email = F.lower(F.trim(F.col("email")))
    keys = roster.select(
        row_id,
        F.array(
            F.when(mrn != F.lit(""), F.concat(F.lit("m:"), mrn)),
            F.when(email != F.lit(""), F.concat(F.lit("e:"), email)),
        ).alias("_keys"),
    )
    return keys.select(row_id, F.explode("_keys").alias("key")).where(F.col("key").isNotNull())


def contact_clusters(roster: DataFrame, row_id: str = "row_seq") -> DataFrame:
    """``row_id``, ``cluster_id`` (smallest row id of the group) and ``cluster_size``."""
    keys = _link_keys(roster, row_id)
    first = keys.groupBy("key").agg(F.min(row_id).alias("_first"))
    groups = connected_components(keys.join(first, "key"), row_id, "_first")
    labels = roster.select(row_id).join(groups.withColumnRenamed("node", row_id), row_id, "left").select(
        row_id, F.coalesce("component", row_id).alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select(row_id, "cluster_id", "cluster_size")
