"""Streaming versions of the claim counts, the claims-per-date series, discharges and missed follow-ups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.joins import left_join_skip_nulls
from carelens.operators.followups import missed_follow_ups
from carelens.operators.stays import is_inpatient, is_snf
from carelens.sources import saved
from carelens.streaming.running import current_values, run_until_caught_up


def claim_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running row count per procedure code (NULL its own group)."""
    run_until_caught_up(stream, ["procedure_code"], [F.count(F.lit(1)).alias("claim_count")], out_dir, checkpoint)


def claim_counts_result(spark: SparkSession, out_dir: str, cpt: DataFrame) -> DataFrame:
    """Current counts with ``valid``: on the procedure list, NULL for the NULL code."""
    counts = current_values(spark, out_dir, ["procedure_code"], ["claim_count"])
    listed = cpt.select(F.col("code").alias("procedure_code"), F.lit(True).alias("_listed")).distinct()
    return left_join_skip_nulls(counts, listed, ["procedure_code"]).select(
        "procedure_code",
        "claim_count",
        F.when(F.col("procedure_code").isNotNull(), F.coalesce(F.col("_listed"), F.lit(False))).alias("valid"),
    )


def growth_by_arrival(results: list[DataFrame]) -> DataFrame:
    """Claim counts after each arrival in order, numbered from 1, with ``new_claims`` since the one before."""
    numbered = [df.withColumn("arrival", F.lit(i)) for i, df in enumerate(results, 1)]
    before = F.lag("claim_count").over(Window.partitionBy("procedure_code").orderBy("arrival"))
    return reduce(DataFrame.unionByName, numbered).select(
        "arrival", "procedure_code", "claim_count", (F.col("claim_count") - F.coalesce(before, F.lit(0))).alias("new_claims"), "valid"
    )


def claims_per_date(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running claim count per claim date (NULL its own group)."""
    run_until_caught_up(stream, ["date"], [F.count(F.lit(1)).alias("total_claims")], out_dir, checkpoint)


def claims_per_date_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_values(spark, out_dir, ["date"], ["total_claims"]).withColumnRenamed("date", "claim_date")


def discharge_state(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Per member and provider: earliest SNF start and latest inpatient end so far.

    A member is discharged under a provider once the earliest SNF start is at
    most three days after the latest inpatient end, whichever claim arrives
    first, so the state is exact however late a claim arrives.
    """
    rows = stream.where(F.col("mbi").isNotNull() & F.col("pcp_npi").isNotNull() & (is_snf() | is_inpatient()))
    run_until_caught_up(
        rows,
        ["mbi", "pcp_npi"],
        [
            F.min(F.when(is_snf(), F.col("clm_from_dt"))).alias("first_snf"),
            F.max(F.when(is_inpatient(), F.col("clm_thru_dt"))).alias("last_ip"),
        ],
        out_dir,
        checkpoint,
    )


def discharges_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current discharged members per provider, written as a table of its own and read back."""
    state = current_values(spark, out_dir, ["mbi", "pcp_npi"], ["first_snf", "last_ip"])
    discharged = state.where(F.datediff(F.col("first_snf"), F.col("last_ip")) <= 3)
    counts = discharged.groupBy("pcp_npi").agg(F.count(F.lit(1)).alias("discharged_patients"))
    return saved(counts, "provider-discharges")


def visit_state(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Every distinct claim id and period of a member so far, whether it is a hospital stay, and its provider."""
    run_until_caught_up(
        stream.where(F.col("mbi").isNotNull()),
        ["mbi", "claim_id", "clm_from_dt", "clm_thru_dt"],
        [F.max(is_inpatient()).alias("inpatient"), F.min(F.when(is_inpatient(), F.col("pcp_npi"))).alias("pcp_npi")],
        out_dir,
        checkpoint,
    )


def missed_follow_ups_result(spark: SparkSession, out_dir: str, as_of: str, follow_up_days: int = 14) -> DataFrame:
    """Current discharges without follow-up, written as a table and read back; a late claim takes its discharge off."""
    visits = current_values(spark, out_dir, ["mbi", "claim_id", "clm_from_dt", "clm_thru_dt"], ["inpatient", "pcp_npi"])
    return saved(missed_follow_ups(visits, as_of, follow_up_days), "missed-follow-ups")
