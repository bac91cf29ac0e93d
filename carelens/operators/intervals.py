"""Interval chaining per member: coverage periods and care episodes.

Both are "gaps and islands": intervals of one member, sorted by start, join the
current island while the start is within ``gap`` days of the latest end seen
so far.  Because starts are sorted, the latest end *of the current island*
equals the latest end of *all* earlier intervals, so the test is a running maximum.

Intervals that start on one day are first merged into one row by a partial
aggregate.  A member then has at most one row per calendar day, however many
claims there are, and a single window numbers the islands in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import day_number

OPEN_END = 1 << 40


def assign_islands(df: DataFrame, key: str, start: str, end: str, gap: int, tiebreak: str | None = None, out: str = "island_no") -> DataFrame:
    """Add ``out``: the 1-based island number of each row within its key.

    ``end`` is a day number.  Rows are ordered by ``start`` then ``tiebreak``, which must make the order total.
    """
    along = Window.partitionBy(key).orderBy(start, *([tiebreak] if tiebreak else []))
    latest = F.max(end).over(along.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(latest.isNull() | (day_number(start) > latest + F.lit(gap)), 1).otherwise(0)
    number = F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn("_new", new).withColumn(out, number.cast("int")).drop("_new")


def coverage_spans(eligibility: DataFrame) -> DataFrame:
    """Merge each member's eligibility spans that overlap or touch.

    A period runs from its earliest start to its latest end, or is open
    (NULL end) if any merged span is open.  Repeated spans change nothing.
    """
    days = (
        eligibility.where(F.col("mbi").isNotNull() & F.col("eligible_from").isNotNull())
        .groupBy("mbi", "eligible_from")
        .agg(F.max(F.coalesce(day_number("eligible_thru").cast("long"), F.lit(OPEN_END))).alias("_end"), F.max("eligible_thru").alias("_thru"))
    )
    islands = assign_islands(days, "mbi", "eligible_from", "_end", 1, out="_period")
    return islands.groupBy("mbi", "_period").agg(
        F.min("eligible_from").alias("coverage_from"),
        F.when(F.max("_end") == OPEN_END, F.lit(None)).otherwise(F.max("_thru")).cast("date").alias("coverage_thru"),
    ).drop("_period")


def care_episodes(stays: DataFrame, snf_label: str, inpatient_label: str, gap: int = 3) -> DataFrame:
    """Chain each member's inpatient and SNF claims into episodes.

    A claim continues the episode when it starts at most ``gap`` days after
    the latest end among the episode's earlier claims.  Uses claims with a
    member and an end date, one row per claim id.
    """
    claims = stays.where(
        F.col("claim_type_w_ed").isin(snf_label, inpatient_label)
        & F.col("mbi").isNotNull()
        & F.col("clm_thru_dt").isNotNull()
        & F.col("clm_from_dt").isNotNull()
    )
    one_per_id = claims.groupBy("claim_id").agg(
        F.min(F.struct("mbi", "clm_from_dt", "clm_thru_dt", "claim_type_w_ed")).alias("_c")
    ).select("claim_id", "_c.*")
    # A claim that ends more than ``gap`` days before its start does not hold the day together, so its
    # place among the day's claims matters and it stays a row of its own.
    backwards = F.datediff("clm_thru_dt", "clm_from_dt") < -gap
    days = one_per_id.groupBy("mbi", "clm_from_dt", F.when(backwards, F.col("claim_id")).alias("_alone")).agg(
        F.min("claim_id").alias("_first"),
        F.max("clm_thru_dt").alias("_thru"),
        F.max(day_number("clm_thru_dt")).alias("_end"),
        F.count(F.lit(1)).alias("_claims"),
        F.count_if(F.col("claim_type_w_ed") == F.lit(snf_label)).alias("_snf"),
    )
    islands = assign_islands(days, "mbi", "clm_from_dt", "_end", gap, "_first", out="episode_no")
    return islands.groupBy("mbi", "episode_no").agg(
        F.min("clm_from_dt").alias("episode_from"),
        F.max("_thru").alias("episode_thru"),
        F.sum("_claims").alias("claims"),
        F.sum("_snf").alias("snf_claims"),
    )
