"""Claims-audit jobs over ``proc_claims``, ``cpt_codes`` and ``icd_codes``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.joins import left_join_skip_nulls
from carelens.operators import audit
from carelens.sources import read_table, work_dir


def _claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "proc_claims")


def _cpt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cpt_codes")


def _icd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "icd_codes")


def top_valid_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most frequent valid procedure codes with their matched-pair counts."""
    return audit.top_valid_procedures(_claims(spark, tables_dir), _cpt(spark, tables_dir))


def patients_with_top_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients with a claim on one of the five top valid codes."""
    return audit.patients_with_top_procedures(_claims(spark, tables_dir), _cpt(spark, tables_dir))


def claims_with_top_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim rows carrying one of the five top valid procedure codes."""
    return audit.claims_with_top_procedures(_claims(spark, tables_dir), _cpt(spark, tables_dir))


def top_valid_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most frequent valid principal diagnoses."""
    return audit.top_valid_diagnoses(_claims(spark, tables_dir), _icd(spark, tables_dir))


def principal_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal diagnosis per claim row and whether it is on the valid list."""
    claims = audit.principal_diagnosis(_claims(spark, tables_dir).select("claim_id", "diagnosis_codes"))
    listed = _icd(spark, tables_dir).select(F.col("code").alias("principal_diagnosis_code"), F.lit(True).alias("_listed")).distinct()
    return left_join_skip_nulls(claims, listed, ["principal_diagnosis_code"]).select(
        "claim_id",
        "principal_diagnosis_code",
        F.when(F.col("principal_diagnosis_code").isNotNull(), F.coalesce(F.col("_listed"), F.lit(False))).alias("is_valid"),
    )


def received_before_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims received before their service date."""
    return audit.received_before_service(_claims(spark, tables_dir))


def repair_service_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed service and receipt dates, service date repaired from the spill-over column."""
    return audit.repair_service_date(_claims(spark, tables_dir))


def received_before_service_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronology check on repaired service dates."""
    return audit.received_before_service_repaired(_claims(spark, tables_dir))


def missing_procedure_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of claim rows without a procedure code."""
    return audit.missing_procedure_pct(_claims(spark, tables_dir))


def most_common_procedure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent procedure code, valid or not."""
    return audit.most_common_procedure(_claims(spark, tables_dir))


def procedure_code_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim count per procedure code."""
    return audit.procedure_code_frequency(_claims(spark, tables_dir))


def invalid_code_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim count per procedure code missing from the valid list."""
    return audit.invalid_code_frequency(_claims(spark, tables_dir), _cpt(spark, tables_dir))


def check_claims_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the claims data dictionary."""
    return audit.check_claims_contract(_claims(spark, tables_dir))


def invalid_diagnosis_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim rows per principal diagnosis text missing from the valid list."""
    return audit.invalid_diagnosis_frequency(_claims(spark, tables_dir), _icd(spark, tables_dir))


def conflicting_claim_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim ids reused for rows with different content."""
    return audit.conflicting_claim_ids(_claims(spark, tables_dir))


def late_received_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims received more than 45 days after service."""
    return audit.late_received_claims(_claims(spark, tables_dir))


def run_claims_audit(spark: SparkSession, claims: DataFrame, cpt: DataFrame, icd: DataFrame, out_dir: str) -> DataFrame:
    """The whole audit: every check written as its own table, returned as long rows.

    Columns ``check_name``, ``rank``, ``code`` (text) and ``value`` (double).
    The per-code claim counts are written first and feed the valid-code
    ranking, the patient reach, the most common code and the missing-code
    share.  Each check is then written as its own table (``checks/<check>``),
    also when it has no rows.  The claims are scanned four times
    in all, each scan pruned to the columns its check needs.
    """
    counts_path = f"{out_dir}/procedure_counts"
    audit.procedure_counts(claims.select("procedure_code")).write.mode("errorifexists").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    top = audit.top_valid_procedures(claims, cpt, counts=counts)

    def rows(df: DataFrame, rank, code, value) -> DataFrame:
        return df.select(
            F.col(rank).cast("int").alias("rank") if isinstance(rank, str) else rank.cast("int").alias("rank"),
            code.cast("string").alias("code"),
            value.cast("double").alias("value"),
        )

    none_text = F.lit(None).cast("string")
    checks: dict[str, DataFrame] = {
        "top_valid_procedures": rows(top, "rank", F.col("procedure_code"), F.col("count_procedure_code")),
        "patients_with_top_procedures": rows(
            audit.patients_with_top_procedures(claims, cpt, top=top), F.lit(1), none_text, F.col("patient_count")
        ),
        "top_valid_principal_diagnoses": rows(
            audit.top_valid_diagnoses(claims, icd), "rank", F.col("principal_diagnosis_code"), F.col("count_principal_diagnosis_code")
        ),
        "received_before_service": rows(
            audit.received_before_service_ranked(claims), "rank", F.col("claim_id"), F.lit(None)
        ),
        "missing_procedure_pct": rows(
            audit.missing_procedure_pct(claims, counts), F.lit(1), none_text, F.col("percentage_null_procedure_codes")
        ),
        "most_common_procedure": rows(
            audit.most_common_procedure(claims, counts), F.lit(1), F.col("procedure_code"), F.col("count_procedure_code")
        ),
    }
    written = []
    for name, df in checks.items():
        path = f"{out_dir}/checks/{name}"
        df.write.mode("errorifexists").parquet(path)
        written.append(spark.read.schema(df.schema).parquet(path).select(F.lit(name).alias("check_name"), "rank", "code", "value"))
    return reduce(DataFrame.unionByName, written)


def claims_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the claims audit over the extract and both code lists."""
    return run_claims_audit(
        spark, _claims(spark, tables_dir), _cpt(spark, tables_dir), _icd(spark, tables_dir), work_dir(spark, "claims_audit")
    )
