"""Readmission risk jobs over facility claims and ``eligibility``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators.risk import index_discharges, score_members
from carelens.sources import read_table


def readmission_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmission risk of each member's latest hospital-to-SNF discharge."""
    return score_members(read_table(spark, tables_dir, "stay_claims"), read_table(spark, tables_dir, "eligibility"))


def facility_readmission_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same scores for the members of ``facility_history``, learned from their own three years of claims."""
    return score_members(read_table(spark, tables_dir, "facility_history"), read_table(spark, tables_dir, "eligibility"))


def snf_transfer_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hospital-to-SNF transfer with whether the member was readmitted within 30 days of the SNF end."""
    return index_discharges(read_table(spark, tables_dir, "stay_claims")).select(
        "mbi", "ip_claim_id", "ip_from", "ip_thru", "snf_claim_id", "snf_from", "snf_thru", "readmitted"
    )
