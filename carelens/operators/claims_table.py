"""A typed, repeat-free claims table, and what can be read from claims across rows.

Cleaning sets no claim aside silently: a claim is either without problems or
listed with all of them.  Diagnoses are compared within a patient, and the lags
between service and receipt of past months tell what recent months still lack.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.joins import left_join_skip_nulls
from carelens.operators.audit import principal_diagnosis, repaired_dates


def typed_claims(claims: DataFrame) -> DataFrame:
    """One row per distinct claim content, with parsed dates and the principal diagnosis."""
    return (
        principal_diagnosis(claims)
        .withColumns(repaired_dates())
        .select("claim_id", "patient_id", "diagnosis_codes", "principal_diagnosis_code", "procedure_code", "service_date", "received_date")
        .distinct()
    )


def repeated_claim_ids(typed: DataFrame) -> DataFrame:
    """Claim ids that several rows of :func:`typed_claims` carry."""
    return typed.groupBy("claim_id").count().where((F.col("count") > 1) & F.col("claim_id").isNotNull()).select("claim_id")


def with_problems(typed: DataFrame, repeated_ids: DataFrame, cpt: DataFrame, icd: DataFrame) -> DataFrame:
    """Add ``problems``: the names of all that apply, joined by ``', '``, or NULL."""
    diagnoses = icd.select(F.col("code").alias("principal_diagnosis_code"), F.lit(True).alias("_icd")).distinct()
    procedures = cpt.select(F.col("code").alias("procedure_code"), F.lit(True).alias("_cpt")).distinct()
    checked = typed.join(repeated_ids.withColumn("_repeated", F.lit(True)), "claim_id", "left")
    checked = left_join_skip_nulls(checked, diagnoses, ["principal_diagnosis_code"])
    checked = left_join_skip_nulls(checked, procedures, ["procedure_code"])
    rules = {
        "conflicting_claim_id": F.col("_repeated"),
        "invalid_diagnosis": F.col("principal_diagnosis_code").isNotNull() & F.col("_icd").isNull(),
        "invalid_procedure": F.col("procedure_code").isNotNull() & F.col("_cpt").isNull(),
        "no_procedure": F.col("procedure_code").isNull(),
        "no_received_date": F.col("received_date").isNull(),
        "no_service_date": F.col("service_date").isNull(),
        "received_before_service": F.col("received_date") < F.col("service_date"),
    }
    found = F.concat_ws(", ", *[F.when(applies, F.lit(name)) for name, applies in rules.items()])
    return checked.select(*typed.columns, F.when(found != "", found).alias("problems"))


def patient_diagnosis_sets(claims: DataFrame, icd: DataFrame) -> DataFrame:
    """``codes``: the sorted valid diagnosis codes of each patient who has any."""
    pieces = claims.where(F.col("patient_id").isNotNull()).select("patient_id", F.explode(F.split("diagnosis_codes", r"\^")).alias("code"))
    valid = pieces.join(icd.select("code"), "code", "left_semi")
    return valid.groupBy("patient_id").agg(F.sort_array(F.collect_set("code")).alias("codes"))


def comorbidity(sets: DataFrame) -> DataFrame:
    """Pairs of codes that patients have both of, and their lift over independent codes.

    Pairs are spelled out from each patient's own set, which the code list bounds,
    and counted before the shuffle, so no patient is joined to itself.  ``sets`` is
    read three times; pass a written table.
    """
    patients = sets.count()
    single = sets.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("codes", F.posexplode("codes").alias("at", "code_a"))
    later = F.slice("codes", F.col("at") + 2, F.size("codes"))
    pairs = firsts.select("code_a", F.explode(later).alias("code_b")).groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("patients_both"))
    a, b = (single.select(F.col("code").alias(f"code_{x}"), F.col("n").alias(f"patients_{x}")) for x in "ab")
    lift = F.col("patients_both") * F.lit(float(patients)) / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return pairs.join(a, "code_a").join(b, "code_b").select("code_a", "code_b", "patients_both", "patients_a", "patients_b", lift.alias("lift"))


def _month(date: str | Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def outstanding_claims(claims: DataFrame, as_of: datetime.date) -> DataFrame:
    """Claims per service month received by ``as_of`` (a month's end), expected in the end, and outstanding.

    The chain-ladder method: of the months old enough to show it, how much did
    the claims grow from a lag of k months to k + 1?  Recent months are expected to
    grow by the same factors.  Claims are reduced to one row per service month and
    lag first; everything after that is as small as the calendar.
    """
    known = claims.select(*[c.alias(name) for name, c in repaired_dates().items()]).where(
        (F.col("service_date") <= F.col("received_date")) & (F.col("received_date") <= F.lit(as_of))
    )
    counts = (
        known.groupBy(F.trunc("service_date", "month").alias("service_month"), (_month("received_date") - _month("service_date")).alias("lag"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("age", F.lit(as_of.year * 12 + as_of.month) - _month("service_month"))
    )
    # A month's claims of lag l count towards the divisor of factor k while l <= k < age, and
    # towards its dividend from l - 1 on.  Sums along k of what starts and ends give both.
    steps = counts.select(
        F.inline(
            F.array(
                F.struct(F.col("lag").alias("k"), F.col("n").alias("now"), F.lit(0).cast("long").alias("next")),
                F.struct(F.greatest(F.col("lag") - 1, F.lit(0)).alias("k"), F.lit(0).cast("long").alias("now"), F.col("n").alias("next")),
                F.struct(F.col("age").alias("k"), (-F.col("n")).alias("now"), (-F.col("n")).alias("next")),
            )
        )
    ).groupBy("k").agg(F.sum("now").alias("now"), F.sum("next").alias("next"))
    upto = Window.orderBy("k")
    factors = steps.select("k", F.sum("now").over(upto).alias("now"), F.sum("next").over(upto).alias("next")).select(
        "k", F.when(F.col("now") > 0, F.col("next") / F.col("now")).otherwise(1.0).alias("factor")
    )
    growth = factors.select(F.col("k").alias("age"), F.product("factor").over(Window.orderBy(F.desc("k"))).alias("growth"))
    received = counts.groupBy("service_month", "age").agg(F.sum("n").alias("received_claims"))
    expected = F.col("received_claims") * F.col("growth")
    return received.join(growth, "age").select(
        "service_month", "received_claims", expected.alias("expected_claims"), (expected - F.col("received_claims")).alias("outstanding_claims")
    )
