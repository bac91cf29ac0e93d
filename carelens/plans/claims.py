"""Jobs that build on the whole claims extract: the clean table, comorbidity and outstanding claims."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import claims_table as ops, diagnoses
from carelens.sources import read_table, saved, work_dir


def run_load_clean_claims(spark: SparkSession, claims: DataFrame, cpt: DataFrame, icd: DataFrame, out_dir: str) -> DataFrame:
    """Write claims without problems to ``clean`` and all others to ``quarantine``; return both read back.

    The extract is parsed and freed of repeats once; both tables are written from that result.
    """
    typed = saved(ops.typed_claims(claims), "typed-claims")
    repeated = saved(ops.repeated_claim_ids(typed), "repeated-claim-ids")
    checked = ops.with_problems(typed, repeated, cpt, icd)
    tables = {"clean": checked.where("problems is null").drop("problems"), "quarantine": checked.where("problems is not null")}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    clean, quarantine = (spark.read.schema(df.schema).parquet(f"{out_dir}/{name}") for name, df in tables.items())
    return clean.withColumn("problems", F.lit(None).cast("string")).unionByName(quarantine)


def load_clean_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed claims without repeats, faulty ones with their problems."""
    claims, cpt, icd = (read_table(spark, tables_dir, t) for t in ("proc_claims", "cpt_codes", "icd_codes"))
    return run_load_clean_claims(spark, claims, cpt, icd, work_dir(spark, "load_clean_claims"))


def diagnosis_comorbidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid diagnoses that occur together in the same patients."""
    sets = ops.patient_diagnosis_sets(read_table(spark, tables_dir, "proc_claims"), read_table(spark, tables_dir, "icd_codes"))
    return ops.comorbidity(saved(sets, "patient-diagnoses"))


def outstanding_claims_estimate(spark: SparkSession, tables_dir: str, as_of: datetime.date = datetime.date(2024, 12, 31)) -> DataFrame:
    """Claims per service month that are expected but not yet received at ``as_of``."""
    return ops.outstanding_claims(read_table(spark, tables_dir, "proc_claims"), as_of)


def run_repair_diagnosis_codes(spark: SparkSession, claims: DataFrame, icd: DataFrame, out_dir: str) -> DataFrame:
    """Write the claims with repaired codes to ``repaired_claims`` and the suggestions to ``suggestions``; return the latter."""
    found = diagnoses.suggest_codes(claims, icd)
    found.write.mode("errorifexists").parquet(f"{out_dir}/suggestions")
    suggestions = spark.read.schema(found.schema).parquet(f"{out_dir}/suggestions")
    diagnoses.repaired_claims(claims, suggestions).write.mode("errorifexists").parquet(f"{out_dir}/repaired_claims")
    return suggestions


def repair_diagnosis_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlisted diagnosis codes with the nearest valid one; the repaired claims are written beside them."""
    claims, icd = (read_table(spark, tables_dir, t) for t in ("proc_claims", "icd_codes"))
    return run_repair_diagnosis_codes(spark, claims, icd, work_dir(spark, "repair_diagnosis_codes"))


def diagnosis_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients and claims of every valid diagnosis together with its more specific codes."""
    return diagnoses.diagnosis_rollup(read_table(spark, tables_dir, "proc_claims"), read_table(spark, tables_dir, "icd_codes"))
