"""Facility-stay jobs over ``stay_claims`` (and ``eligibility``)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import intervals, outcomes, stays as ops
from carelens.sources import read_table, work_dir

REPORT_YEAR = 2023
FIRST_DAY, LAST_DAY = datetime.date(2022, 1, 1), datetime.date(2024, 12, 31)


def _stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stay_claims")


def _eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "eligibility")


def exact_gap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claim pairs thirty days apart behind the report's readmission counts.

    ``measure`` 'member' pairs an inpatient end thirty days after an SNF start,
    'provider' an SNF start thirty days after an inpatient end of the same provider.
    """
    stays = _stays(spark, tables_dir)
    member = ops.exact_gap_pairs(stays, -30).withColumn("pcp_npi", F.lit(None).cast("long"))
    provider = ops.exact_gap_pairs(stays, 30, ("mbi", "pcp_npi"))
    columns = ["mbi", "pcp_npi", "snf_claim_id", "ip_claim_id"]
    return member.select(F.lit("member").alias("measure"), *columns).union(provider.select(F.lit("provider").alias("measure"), *columns))


def snf_and_inpatient_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SNF and inpatient claims tagged by kind."""
    return ops.select_claim_kinds(_stays(spark, tables_dir))


def preview_stay_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five facility claims by claim id, then the other columns."""
    return ops.preview(_stays(spark, tables_dir), ops.STAY_COLUMNS)


def stay_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every SNF claim paired with every inpatient claim of the member."""
    return ops.stay_pairs(_stays(spark, tables_dir))


def discharge_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose SNF claim starts at most three days after the inpatient claim ends."""
    return ops.discharge_pairs(_stays(spark, tables_dir))


def discharged_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members discharged to a SNF."""
    return ops.discharged_members(_stays(spark, tables_dir))


def readmitted_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with an inpatient end thirty days after an SNF start."""
    return ops.readmitted_members(_stays(spark, tables_dir))


def readmission_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmitted as a percentage of discharged members."""
    return ops.readmission_rate(_stays(spark, tables_dir))


def avg_snf_length_of_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair-weighted mean SNF length."""
    return ops.avg_snf_length_of_stay(_stays(spark, tables_dir))


def provider_discharges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discharged members per primary-care provider."""
    return ops.provider_discharges(_stays(spark, tables_dir))


def provider_readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readmitted members per primary-care provider."""
    return ops.provider_readmissions(_stays(spark, tables_dir))


def top_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty providers with the most discharged members."""
    return ops.top_providers(_stays(spark, tables_dir))


def run_snf_report(spark: SparkSession, stays: DataFrame, out_dir: str) -> DataFrame:
    """Write the report row, the provider counts and the top providers; return the report row.

    The top-provider table is ranked from the written provider counts, so each
    count is computed once.
    """
    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    discharges = write("provider_discharges", ops.provider_discharges(stays))
    readmissions = write("provider_readmissions", ops.provider_readmissions(stays))
    write("top_providers", ops.top_providers(stays, discharges=discharges, readmissions=readmissions))
    return write("report", ops.snf_measures(stays))


def snf_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skilled-nursing report with its provider tables."""
    return run_snf_report(spark, _stays(spark, tables_dir), work_dir(spark, "snf_report"))


def eligible_stays(stays: DataFrame, eligibility: DataFrame) -> DataFrame:
    """The eligibility pre-filters in order: multi-claim members, listed members, covered starts."""
    return ops.keep_eligible_period(ops.keep_eligible_members(ops.drop_single_claim_members(stays), eligibility), eligibility)


def snf_report_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report measures after the eligibility pre-filters."""
    return ops.snf_measures(eligible_stays(_stays(spark, tables_dir), _eligibility(spark, tables_dir)))


def drop_single_claim_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims of members with two or more claims."""
    return ops.drop_single_claim_members(_stays(spark, tables_dir))


def keep_eligible_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims of members on the eligibility list."""
    return ops.keep_eligible_members(_stays(spark, tables_dir), _eligibility(spark, tables_dir))


def keep_eligible_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims starting inside one of the member's coverage spans."""
    return ops.keep_eligible_period(_stays(spark, tables_dir), _eligibility(spark, tables_dir))


def readmission_rate_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-day readmission rate for transfers in the report year."""
    return ops.readmission_rate_30d(_stays(spark, tables_dir), REPORT_YEAR)


def provider_readmission_rate_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-day readmission rate per provider of the index inpatient claim, for the report year."""
    return ops.provider_readmission_rate_30d(_stays(spark, tables_dir), REPORT_YEAR)


def avg_length_of_stay_per_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean length of qualifying SNF claims ending in the report year."""
    return ops.avg_length_of_stay_per_claim(_stays(spark, tables_dir), REPORT_YEAR)


def admission_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inpatient admissions per provider per month of the report year."""
    return ops.admission_trends(_stays(spark, tables_dir), REPORT_YEAR)


def coverage_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous coverage periods per member."""
    return intervals.coverage_spans(_eligibility(spark, tables_dir))


def care_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inpatient and SNF claims chained into care episodes."""
    return intervals.care_episodes(_stays(spark, tables_dir), ops.SNF_LABEL, ops.INPATIENT_LABEL)


def time_to_readmission(spark: SparkSession, tables_dir: str, as_of: datetime.date = LAST_DAY) -> DataFrame:
    """Share of nursing stays back in hospital by the days since they ended."""
    return outcomes.time_to_readmission(read_table(spark, tables_dir, "facility_history"), as_of)


def utilization_per_thousand(spark: SparkSession, tables_dir: str, first: datetime.date = FIRST_DAY, last: datetime.date = LAST_DAY) -> DataFrame:
    """Monthly hospital and SNF claims per thousand covered members."""
    return outcomes.utilization_per_thousand(_stays(spark, tables_dir), _eligibility(spark, tables_dir), first, last)
