"""Hospital discharges after which the member had no further care in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missed_follow_ups(visits: DataFrame, as_of: str, follow_up_days: int = 14) -> DataFrame:
    """Discharges at least ``follow_up_days`` before ``as_of`` without another claim that follows them up.

    ``visits`` has each distinct ``mbi``, ``claim_id``, ``clm_from_dt`` and ``clm_thru_dt`` with
    ``inpatient`` and ``pcp_npi``.  Another claim of the member follows a discharge up if it starts
    at most ``follow_up_days`` after it and ends after it; a claim without an end ends on its start date.

    No claim is paired with another.  A member's claims are read once in order of their start, with
    each discharge placed at the end of its follow-up time.  By then the claim that ends last is known,
    and so is the latest end among the claims with another id, for a discharge whose own id ends last.
    """
    last_day = F.date_sub(F.lit(as_of).cast("date"), follow_up_days)
    discharges = (
        visits.where(F.col("inpatient") & (F.col("clm_thru_dt") <= last_day))
        .groupBy("mbi", "claim_id", F.col("clm_thru_dt").alias("discharge_date"))
        .agg(F.min("pcp_npi").alias("pcp_npi"))
    )
    care = visits.select(
        "mbi", F.col("clm_from_dt").alias("day"), F.struct(F.coalesce("clm_thru_dt", "clm_from_dt").alias("end"), "claim_id").alias("care")
    )
    due = discharges.select(
        "mbi", F.date_add("discharge_date", follow_up_days).alias("day"), F.struct("claim_id", "discharge_date", "pcp_npi").alias("discharge")
    )
    in_order = Window.partitionBy("mbi").orderBy("day", F.col("discharge").isNotNull())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.max("care").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Of two claims with different ids, the one that ends first is an end that some other id has reached.
    behind = F.when(F.col("before.claim_id") != F.col("care.claim_id"), F.least("before.end", "care.end"))
    judged = (
        care.unionByName(due, allowMissingColumns=True)
        .withColumn("before", before)
        .withColumn("behind", behind)
        .withColumns({"last": F.max("care").over(so_far), "other_end": F.max("behind").over(so_far)})
        .where(F.col("discharge").isNotNull())
    )
    other = F.when(F.col("last.claim_id") != F.col("discharge.claim_id"), F.col("last.end")).otherwise(F.col("other_end"))
    followed = F.coalesce(other > F.col("discharge.discharge_date"), F.lit(False))
    return judged.where(~followed).select("mbi", "discharge.*")
