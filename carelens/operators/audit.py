"""Claims audit: valid-code rankings, patient reach and data-quality checks.

Input is one row per billed procedure (``patient_id``, ``claim_id``,
``diagnosis_codes`` separated by ``^``, ``procedure_code``, dates as
``yyyy/dd/MM`` text and a ``spill_date`` column).  Counting always happens
before any join: claims are reduced to one row per code with a partial
(map-side) aggregate, so the hottest code costs no more than any other and the
joins to the code lists only see one row per code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions import strict_date, top_k, dense_global_rank


def principal_diagnosis(claims: DataFrame, col: str = "diagnosis_codes", out: str = "principal_diagnosis_code") -> DataFrame:
    """Add the text before the first ``^`` (all of it when there is none).

    ``^`` is taken literally; NULL stays NULL and a leading ``^`` gives ''.
    """
    return claims.withColumn(out, F.substring_index(F.col(col), "^", 1))


def code_frequency(df: DataFrame, col: str, out: str = "claim_count") -> DataFrame:
    """Row count per non-NULL value of ``col``; repeated rows count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))


def _list_multiplicity(codes: DataFrame, code_col: str = "code") -> DataFrame:
    """One row per listed code with how often the list repeats it."""
    return codes.groupBy(code_col).agg(F.count(F.lit(1)).alias("_times_listed"))


def procedure_counts(claims: DataFrame) -> DataFrame:
    """Rows per procedure code, with the NULL code as its own group (``claim_count``).

    One partial aggregate over the claims that several checks share: the
    valid-code ranking, the most common code and the missing-code share.
    """
    return claims.groupBy("procedure_code").agg(F.count(F.lit(1)).alias("claim_count"))


def _coded(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("procedure_code").isNotNull())


def valid_procedure_counts(claims: DataFrame, cpt: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Matched (claim row, list row) pairs per procedure code.

    Equal to counting an inner join of claims to the list, but computed as
    claim count times list multiplicity so the join sees one row per code.
    ``counts`` may pass in :func:`procedure_counts` already computed.
    """
    per_code = procedure_counts(claims) if counts is None else counts
    counts = _coded(per_code).withColumnRenamed("claim_count", "_claims")
    listed = _list_multiplicity(cpt).withColumnRenamed("code", "procedure_code")
    return counts.join(listed, "procedure_code").select(
        "procedure_code", (F.col("_claims") * F.col("_times_listed")).alias("count_procedure_code")
    )


def top_valid_procedures(claims: DataFrame, cpt: DataFrame, k: int = 5, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent valid procedure codes, ties to the lower code."""
    counts = valid_procedure_counts(claims, cpt, counts)
    ranked = top_k(counts, [F.col("count_procedure_code").desc(), F.col("procedure_code").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "procedure_code", "count_procedure_code")


def claims_with_top_procedures(claims: DataFrame, cpt: DataFrame, k: int = 5, top: DataFrame | None = None) -> DataFrame:
    """Claim rows carrying one of the top ``k`` valid codes, repeats kept.

    ``top`` may pass in the ranking already computed.
    """
    top = (top_valid_procedures(claims, cpt, k) if top is None else top).select("procedure_code")
    # ``top`` has at most k rows, so broadcasting it is bounded by construction.
    return claims.join(F.broadcast(top), "procedure_code", "left_semi").select(
        "patient_id", "claim_id", "procedure_code"
    )


def patients_with_top_procedures(claims: DataFrame, cpt: DataFrame, k: int = 5, top: DataFrame | None = None) -> DataFrame:
    """Distinct patients with a claim on one of the top ``k`` valid codes."""
    rows = claims_with_top_procedures(claims, cpt, k, top)
    return rows.agg(F.count_distinct("patient_id").alias("patient_count"))


def top_valid_diagnoses(claims: DataFrame, icd: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent principal diagnoses found on the valid list.

    Matching is exact text, so dirty codes (lower case, dots, spaces) do not
    match.  Each matched claim row counts once.
    """
    principal = principal_diagnosis(claims.select("diagnosis_codes"))
    counts = code_frequency(principal, "principal_diagnosis_code", "count_principal_diagnosis_code")
    listed = icd.select(F.col("code").alias("principal_diagnosis_code")).distinct()
    matched = counts.join(listed, "principal_diagnosis_code", "left_semi")
    ranked = top_k(
        matched,
        [F.col("count_principal_diagnosis_code").desc(), F.col("principal_diagnosis_code").asc()],
        k,
    )
    return ranked.select(F.col("rank").cast("int"), "principal_diagnosis_code", "count_principal_diagnosis_code")


def parse_claim_dates(claims: DataFrame) -> DataFrame:
    """Add ``service_dt`` and ``received_dt`` parsed strictly as ``yyyy/dd/MM``."""
    return claims.withColumns(
        {"service_dt": strict_date("date_service"), "received_dt": strict_date("date_received")}
    )


def received_before_service(claims: DataFrame) -> DataFrame:
    """Claim ids whose receipt date is strictly before the service date.

    Dates are compared as dates: text order is wrong for ``yyyy/dd/MM``.  Rows
    lacking either date are not listed; the spill-over column is ignored.
    """
    dated = parse_claim_dates(claims.select("claim_id", "date_service", "date_received"))
    return dated.where(F.col("received_dt") < F.col("service_dt")).select("claim_id")


def repaired_dates() -> dict[str, Column]:
    """``service_date``, from ``spill_date`` where its own text is unusable, and ``received_date``."""
    return {
        "service_date": F.coalesce(strict_date("date_service"), strict_date("spill_date")),
        "received_date": strict_date("date_received"),
    }


def repair_service_date(claims: DataFrame) -> DataFrame:
    """Typed service and receipt dates, taking ``spill_date`` for unusable service text."""
    return claims.select(
        "claim_id",
        "patient_id",
        *[date.alias(name) for name, date in repaired_dates().items()],
        F.when(strict_date("date_service").isNotNull(), F.lit("date_service"))
        .when(strict_date("spill_date").isNotNull(), F.lit("spill_date"))
        .alias("service_date_source"),
    )


def received_before_service_repaired(claims: DataFrame) -> DataFrame:
    """Chronology check on repaired service dates."""
    repaired = repair_service_date(claims)
    return repaired.where(F.col("received_date") < F.col("service_date")).select("claim_id")


def missing_procedure_pct(claims: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Percentage of rows with a NULL procedure code, in one scan; NULL if empty.

    With ``counts`` (see :func:`procedure_counts`) no claim is read again.
    """
    if counts is None:
        nulls, total = F.count_if(F.col("procedure_code").isNull()), F.count(F.lit(1))
        source = claims
    else:
        nulls = F.coalesce(F.sum(F.when(F.col("procedure_code").isNull(), F.col("claim_count"))), F.lit(0))
        total = F.coalesce(F.sum("claim_count"), F.lit(0))
        source = counts
    return source.agg(
        F.try_divide(nulls.cast("double") * F.lit(100.0), total.cast("double")).alias("percentage_null_procedure_codes")
    )


def most_common_procedure(claims: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """The most frequent non-NULL procedure code, valid or not; lower code on ties."""
    per_code = _coded(procedure_counts(claims) if counts is None else counts)
    per_code = per_code.withColumnRenamed("claim_count", "count_procedure_code")
    return per_code.orderBy(F.col("count_procedure_code").desc(), F.col("procedure_code").asc()).limit(1)


def procedure_code_frequency(claims: DataFrame) -> DataFrame:
    """Claim count for every non-NULL procedure code."""
    return code_frequency(claims, "procedure_code", "claim_count")


def invalid_code_frequency(claims: DataFrame, cpt: DataFrame) -> DataFrame:
    """Claim count per procedure code that is not on the valid list."""
    counts = code_frequency(claims, "procedure_code", "claim_count")
    listed = cpt.select(F.col("code").alias("procedure_code")).distinct()
    return counts.join(listed, "procedure_code", "left_anti")


def check_claims_contract(claims: DataFrame) -> DataFrame:
    """Violations of the claims data dictionary, one row per (column, rule).

    Required fields, the unique claim id and the declared ``yyyy/dd/MM`` date
    type.  Reports counts only and changes no data.  The single-row scan totals
    and the duplicate-id total come from two aggregates over the claims that
    are unioned as long rows and summed, so no join puts them side by side.
    """
    def is_bad_date(c: str):
        return F.col(c).isNotNull() & strict_date(c).isNull()

    scans = claims.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("patient_id").isNull()).alias("patient_id|not_null"),
        F.count_if(F.col("claim_id").isNull()).alias("claim_id|not_null"),
        F.count_if(F.col("procedure_code").isNull()).alias("procedure_code|not_null"),
        F.count_if(F.col("date_service").isNull()).alias("date_service|not_null"),
        F.count_if(is_bad_date("date_service")).alias("date_service|is_date"),
        F.count_if(F.col("date_received").isNull()).alias("date_received|not_null"),
        F.count_if(is_bad_date("date_received")).alias("date_received|is_date"),
    )
    rules = [c for c in scans.columns if c != "row_count"]
    # A zero-violation entry for the unique rule carries the row count; the
    # duplicate total is added to it below.
    long_scans = scans.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("item"), F.col(r).alias("violations"), F.col("row_count").alias("row_count"))
                    for r in rules
                ],
                F.struct(
                    F.lit("claim_id|unique").alias("item"), F.lit(0).cast("long").alias("violations"), F.col("row_count").alias("row_count")
                ),
            )
        )
    )
    duplicated = (
        claims.where(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
        .select(F.lit("claim_id|unique").alias("item"), "violations", F.lit(0).cast("long").alias("row_count"))
    )
    combined = long_scans.unionByName(duplicated)
    totals = combined.groupBy("item").agg(
        F.sum("violations").cast("long").alias("violations"), F.sum("row_count").cast("long").alias("row_count")
    )
    return totals.select(
        F.split_part(F.col("item"), F.lit("|"), F.lit(1)).alias("column_name"),
        F.split_part(F.col("item"), F.lit("|"), F.lit(2)).alias("rule"),
        "violations",
        "row_count",
    )


def received_before_service_ranked(claims: DataFrame) -> DataFrame:
    """Distinct listed claim ids numbered in ascending id order."""
    ids = received_before_service(claims)
    return dense_global_rank(ids, "claim_id")


def invalid_diagnosis_frequency(claims: DataFrame, icd: DataFrame) -> DataFrame:
    """Claim rows per principal diagnosis text that is not on the valid list.

    Surfaces dirty codes (lower case, dots, padding, junk) and codes missing
    from the list; empty text from a leading ``^`` is reported too.
    """
    principal = principal_diagnosis(claims.select("diagnosis_codes"))
    counts = code_frequency(principal, "principal_diagnosis_code", "claim_count")
    listed = icd.select(F.col("code").alias("principal_diagnosis_code")).distinct()
    return counts.join(listed, "principal_diagnosis_code", "left_anti")


def conflicting_claim_ids(claims: DataFrame) -> DataFrame:
    """Claim ids carried by rows whose contents differ, with row and version counts.

    Exact repeats of one row are not conflicts; an id reused for different
    content is.  Rows are first counted per distinct content (a partial
    aggregate), then versions per id.
    """
    content = [c for c in claims.columns if c != "claim_id"]
    versions = claims.where(F.col("claim_id").isNotNull()).groupBy("claim_id", *content).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_id = versions.groupBy("claim_id").agg(
        F.sum("_rows").cast("long").alias("row_count"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("versions") > 1)


def late_received_claims(claims: DataFrame, max_days: int = 45) -> DataFrame:
    """Claim rows received more than ``max_days`` after their (repaired) service date."""
    repaired = repair_service_date(claims)
    lag = F.datediff(F.col("received_date"), F.col("service_date"))
    return repaired.where(lag > max_days).select(
        "claim_id", "patient_id", "service_date", "received_date", lag.alias("days_late")
    )
