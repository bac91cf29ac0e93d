"""Dashboard explores and tile datasets over patients, claims and providers.

The explores are left joins from the base view (the default of the dashboard
model); the one-to-many explores are built as an inner join plus the
unmatched base rows, so the large, skewed claims side can be split.  Tiles aggregate the base tables first and join lookups afterwards,
so a one-to-many explore never inflates a count; for claims per provider the
claims are counted per provider id under a partial aggregate before the
directory is joined, so a hot provider costs one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.joins import left_join_skip_nulls, outer_by_inner_and_anti


def claim_dimensions(claims: DataFrame) -> DataFrame:
    """Claim fields with reporting names: ``claim_amount`` and ``claim_date``."""
    return claims.select(
        "claim_id", "patient_id", "provider_id", "diagnosis_code", "procedure_code",
        F.col("amount").alias("claim_amount"), F.col("date").alias("claim_date"),
    )


def explore_patients(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Patients with their claims, one-to-many; patients without claims kept once."""
    c = claim_dimensions(claims).select("patient_id", "claim_id", "diagnosis_code", "procedure_code", "claim_amount", "claim_date")
    return outer_by_inner_and_anti(patients.select("patient_id", "patient_name", "age", "gender"), c, ["patient_id"])


def explore_claims(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Claims with their patient's attributes, many-to-one; unknown patients give NULLs."""
    c = claim_dimensions(claims).select("claim_id", "patient_id", "provider_id", "claim_amount", "claim_date")
    p = patients.select("patient_id", "patient_name", "age", "gender")
    return left_join_skip_nulls(c, p, ["patient_id"]).select(
        "claim_id", "patient_id", "provider_id", "claim_amount", "claim_date", "patient_name", "age", "gender"
    )


def explore_providers(providers: DataFrame, claims: DataFrame) -> DataFrame:
    """Providers with their claims, one-to-many; providers without claims kept once."""
    c = claim_dimensions(claims).select("provider_id", "claim_id", "claim_amount", "claim_date")
    return outer_by_inner_and_anti(providers.select("provider_id", F.col("name").alias("provider_name")), c, ["provider_id"])


def avg_claim_by_diagnosis(claims: DataFrame) -> DataFrame:
    """Exact mean claim amount per diagnosis code (NULL code is its own group)."""
    return claims.groupBy("diagnosis_code").agg(
        (F.sum("amount") / F.count("amount")).cast("double").alias("avg_claim_amount")
    )


def patient_age_distribution(patients: DataFrame) -> DataFrame:
    """Patients per exact age, implausible ages included, no bins."""
    return patients.groupBy("age").agg(F.count(F.lit(1)).alias("patient_count"))


def claims_over_time(claims: DataFrame) -> DataFrame:
    """Claims per claim date; no gap filling."""
    return claims.groupBy(F.col("date").alias("claim_date")).agg(F.count(F.lit(1)).alias("total_claims"))


def claims_by_provider(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Claims per provider name; namesakes merge and unmatched claims form the NULL group."""
    per_id = claims.groupBy("provider_id").agg(F.count(F.lit(1)).alias("_n"))
    names = providers.select("provider_id", F.col("name").alias("provider_name"))
    return left_join_skip_nulls(per_id, names, ["provider_id"]).groupBy("provider_name").agg(
        F.sum("_n").cast("long").alias("claims_count")
    )


def provider_cost_index(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Each provider's claim amounts against the mean amounts of the same diagnoses.

    Claims are reduced to one row per provider and diagnosis first, so a
    diagnosis's mean is taken over at most one row per provider.
    """
    counted = claims.where(F.col("provider_id").isNotNull() & F.col("diagnosis_code").isNotNull() & F.col("amount").isNotNull())
    cells = counted.groupBy("provider_id", "diagnosis_code").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_total"))
    same = Window.partitionBy("diagnosis_code")
    mean = F.sum("_total").over(same).cast("double") / F.sum("_n").over(same)
    totals = cells.withColumn("_expected", F.col("_n") * mean).groupBy("provider_id").agg(
        F.sum("_n").alias("claims_count"),
        F.sum("_total").cast("decimal(28,2)").alias("total_amount"),
        F.sum("_expected").alias("expected_amount"),
    )
    names = providers.select("provider_id", F.col("name").alias("provider_name"))
    return totals.join(names, "provider_id", "left").select(
        "provider_id", "provider_name", "claims_count", "total_amount", "expected_amount",
        F.try_divide(F.col("total_amount").cast("double"), F.col("expected_amount")).alias("cost_index"),
    )


def tiles(claims: DataFrame, patients: DataFrame, providers: DataFrame) -> dict[str, DataFrame]:
    """The four tile datasets in long form: ``tile``, ``label`` (text), ``value`` (double)."""
    return {
        "avg_claim_by_diagnosis": avg_claim_by_diagnosis(claims).select(
            F.col("diagnosis_code").alias("label"), F.col("avg_claim_amount").alias("value")
        ),
        "patient_age_distribution": patient_age_distribution(patients).select(
            F.col("age").cast("string").alias("label"), F.col("patient_count").cast("double").alias("value")
        ),
        "claims_over_time": claims_over_time(claims).select(
            F.date_format("claim_date", "yyyy-MM-dd").alias("label"), F.col("total_claims").cast("double").alias("value")
        ),
        "claims_by_provider": claims_by_provider(claims, providers).select(
            F.col("provider_name").alias("label"), F.col("claims_count").cast("double").alias("value")
        ),
    }


def long_form(parts: dict[str, DataFrame]) -> DataFrame:
    """Union tile datasets with their tile name."""
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("tile"), "label", "value") for name, df in parts.items()])
