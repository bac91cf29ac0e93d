"""Dashboard jobs over ``bi_patients``, ``bi_claims`` and ``provider_directory``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import reporting as ops
from carelens.sources import read_table, work_dir


def _claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bi_claims")


def _patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bi_patients")


def _providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "provider_directory")


def claim_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim fields with reporting names."""
    return ops.claim_dimensions(_claims(spark, tables_dir))


def explore_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with their claims."""
    return ops.explore_patients(_patients(spark, tables_dir), _claims(spark, tables_dir))


def explore_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims with their patient's attributes."""
    return ops.explore_claims(_claims(spark, tables_dir), _patients(spark, tables_dir))


def explore_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers with their claims."""
    return ops.explore_providers(_providers(spark, tables_dir), _claims(spark, tables_dir))


def avg_claim_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average claim amount per diagnosis code."""
    return ops.avg_claim_by_diagnosis(_claims(spark, tables_dir))


def patient_age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per exact age."""
    return ops.patient_age_distribution(_patients(spark, tables_dir))


def claims_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per claim date."""
    return ops.claims_over_time(_claims(spark, tables_dir))


def claims_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per provider name."""
    return ops.claims_by_provider(_claims(spark, tables_dir), _providers(spark, tables_dir))


def provider_cost_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers' claim amounts compared with what the same diagnoses cost on average."""
    return ops.provider_cost_index(_claims(spark, tables_dir), _providers(spark, tables_dir))


def run_dashboard_datasets(spark: SparkSession, claims: DataFrame, patients: DataFrame, providers: DataFrame, out_dir: str) -> DataFrame:
    """Write each tile's dataset as its own table; return all tiles read back in long form.

    A tile without groups is an empty table.
    """
    written = {}
    for name, df in ops.tiles(claims, patients, providers).items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/tiles/{name}")
        written[name] = spark.read.schema(df.schema).parquet(f"{out_dir}/tiles/{name}")
    return ops.long_form(written)


def dashboard_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four dashboard tiles."""
    return run_dashboard_datasets(
        spark, _claims(spark, tables_dir), _patients(spark, tables_dir), _providers(spark, tables_dir),
        work_dir(spark, "dashboard_datasets"),
    )
