"""Ordered selections that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition, so the single-partition window that
    numbers them only ever sees ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def dense_global_rank(df: DataFrame, col: str, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number the distinct non-NULL values of ``col`` 1, 2, ... in ascending order.

    The distinct values are range-partitioned into ``partitions`` ordered
    pieces (default: ``spark.sql.shuffle.partitions``); each piece is sorted
    and numbered in its own task.  The numbered values are checkpointed, so a
    recomputed task sees the same pieces.  The prefix sum of piece sizes is a
    window over one row per piece, and that small table is broadcast back.
    No step holds more than one piece, however sparse or wide the values are.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    # monotonically_increasing_id keeps the row number within the partition in its low 33 bits.
    within_mask = (1 << 33) - 1
    placed = (
        values.repartitionByRange(n, col)
        .sortWithinPartitions(col)
        .select(
            col,
            F.spark_partition_id().alias("_piece"),
            (F.monotonically_increasing_id().bitwiseAND(F.lit(within_mask)) + F.lit(1)).alias("_pos"),
        )
        .checkpoint()
    )
    sizes = placed.groupBy("_piece").agg(F.max("_pos").alias("_n"))
    offsets = sizes.select(
        "_piece",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # ``offsets`` has at most ``n`` rows, so broadcasting it is bounded by construction.
    return placed.join(F.broadcast(offsets), "_piece").select(
        col, (F.col("_offset") + F.col("_pos")).cast("int").alias(rank_col)
    )
