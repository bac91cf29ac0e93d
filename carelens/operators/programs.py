"""Program qualification: diagnosis lists, CCM and RPM codes, devices and providers.

A patient's diagnosis fields are combined into one normalized list; its codes
are matched against the program lists by exploding the tokens and equi-joining
them to the lists (one row per listed code, small enough for Spark to
broadcast by its own size check), then regrouping per roster row.  Every roster
row keeps exactly one output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import null_or_empty
from carelens.functions.joins import left_join_skip_nulls

MONITORING_REASON = "Monitoring Physiological Data"

# Monitored data point to the device that measures it; both spellings of
# oxygen saturation occur in the device lists.
DEVICE_FOR_DATA_POINT = {
    "Blood Pressure": "Blood Pressure Monitor",
    "Blood Glucose": "Glucose Meter",
    "Oxygen Satuation": "Pulse Oximeter",
    "Oxygen Saturation": "Pulse Oximeter",
}

DIAGNOSIS_FIELDS = ("dx1", "dx2", "dx3", "dx4", "dx_last_visit")


def provider_full_name(df: DataFrame, first: str = "provider_first_name", last: str = "provider_last_name") -> DataFrame:
    """``provider_full_name`` = first, space, last; NULL if either is NULL."""
    return df.withColumn("provider_full_name", F.concat(F.col(first), F.lit(" "), F.col(last)))


def attach_provider_signature(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Add ``provider_email`` and ``provider_signature`` by exact full name.

    When several directory rows share a name the one with the lowest email,
    then lowest signature (NULL first) wins; the directory is reduced to one
    row per name before the left join, so no roster row is multiplied.
    """
    best = providers.groupBy(F.col("name").alias("provider_full_name")).agg(
        F.min(F.struct(F.col("email"), F.col("signature"))).alias("_best")
    )
    base = df.drop("provider_email", "provider_signature")
    return left_join_skip_nulls(base, best, ["provider_full_name"]).withColumns(
        {"provider_email": F.col("_best.email"), "provider_signature": F.col("_best.signature")}
    ).drop("_best")


def stamp_enrollment_date(df: DataFrame, as_of: str | None = None) -> DataFrame:
    """``enrollment_date`` as ``yyyy-MM-dd`` text: ``as_of`` if given, else today."""
    date = F.lit(as_of).cast("date") if as_of else F.current_date()
    return df.withColumn("enrollment_date", F.date_format(date, "yyyy-MM-dd"))


def normalize_code_list(df: DataFrame, col: str, out: str | None = None, drop_empty: bool = False) -> DataFrame:
    """Normalize a comma-separated code list.

    Runs of commas collapse to one, every space is removed, and the tokens are
    de-duplicated, sorted by code point and joined with ', '.  Empty tokens
    are kept unless ``drop_empty``, so by default a lone code among empty
    fields gives ', A00'.
    """
    squeezed = F.replace(F.regexp_replace(F.col(col), ",+", ","), F.lit(" "), F.lit(""))
    tokens = F.split(squeezed, ",")
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != F.lit(""))
    return df.withColumn(out or col, F.array_join(F.array_sort(F.array_distinct(tokens)), ", "))


def combined_diagnoses(
    df: DataFrame,
    fields: tuple[str, ...] = DIAGNOSIS_FIELDS,
    out: str = "combined_diagnoses",
    skip_nulls: bool = False,
    drop_empty: bool = False,
) -> DataFrame:
    """Join the fields with ',' and normalize the list (see :func:`normalize_code_list`).

    One NULL field makes the whole list NULL unless ``skip_nulls``.
    """
    cols = [F.col(f) for f in fields]
    joined = F.concat_ws(",", *cols) if skip_nulls else F.concat(*[x for c in cols for x in (c, F.lit(","))][:-1])
    return normalize_code_list(df.withColumn(out, joined), out, drop_empty=drop_empty)


def program_code_table(program_codes: DataFrame) -> DataFrame:
    """One row per code with its CCM and RPM membership and lowest device row.

    The device row is the DEVICE entry lowest by (code, data_point).
    """
    return program_codes.groupBy("code").agg(
        F.max(F.col("list_name") == "CCM").alias("_is_ccm"),
        F.max(F.col("list_name") == "RPM").alias("_is_rpm"),
        F.min(F.when(F.col("list_name") == "DEVICE", F.struct(F.col("code"), F.col("data_point")))).alias("_device"),
    )


def qualify_programs(df: DataFrame, program_codes: DataFrame, key: str = "row_seq", col: str = "combined_diagnoses") -> DataFrame:
    """Add the CCM, RPM and device columns for each row of ``df``.

    ``key`` must identify a row.  Columns added: ``ccm_filtered_diagnoses``,
    ``ccm_qualified`` ('CCM' for two or more distinct codes),
    ``rpm_filtered_diagnoses``, ``rpm_qualified``, ``rpm_monitoring_reason``,
    ``rpm_data_point`` and ``rpm_device``.
    """
    codes = program_code_table(program_codes)
    tokens = df.select(key, F.explode(F.split(F.col(col), ", ")).alias("code"))
    matched = tokens.join(codes, "code")
    per_row = matched.groupBy(key).agg(
        F.array_sort(F.collect_set(F.when(F.col("_is_ccm"), F.col("code")))).alias("_ccm"),
        F.array_sort(F.collect_set(F.when(F.col("_is_rpm"), F.col("code")))).alias("_rpm"),
        F.min(F.when(F.col("_is_rpm"), F.col("_device"))).alias("_device"),
    )
    out = df.drop(
        "ccm_filtered_diagnoses", "ccm_qualified", "rpm_filtered_diagnoses", "rpm_qualified",
        "rpm_monitoring_reason", "rpm_data_point", "rpm_device",
    ).join(per_row, key, "left")
    ccm = F.nullif(F.array_join(F.col("_ccm"), ", "), F.lit(""))
    rpm = F.nullif(F.array_join(F.col("_rpm"), ", "), F.lit(""))
    out = out.withColumns({"ccm_filtered_diagnoses": ccm, "rpm_filtered_diagnoses": rpm})
    device = F.col("_device.data_point")
    device_name = F.lit(None).cast("string")
    for point, name in reversed(list(DEVICE_FOR_DATA_POINT.items())):
        device_name = F.when(device == F.lit(point), F.lit(name)).otherwise(device_name)
    return out.withColumns(
        {
            "ccm_qualified": F.when(F.col("ccm_filtered_diagnoses").contains(","), F.lit("CCM")),
            "rpm_qualified": F.when(F.col("rpm_filtered_diagnoses").isNotNull(), F.lit("RPM")),
            "rpm_monitoring_reason": F.when(F.col("rpm_filtered_diagnoses").isNotNull(), F.lit(MONITORING_REASON)),
            "rpm_data_point": device,
            "rpm_device": device_name,
        }
    ).drop("_ccm", "_rpm", "_device")


def keep_qualified(df: DataFrame) -> DataFrame:
    """Drop rows whose CCM and RPM flags are both NULL or empty."""
    return df.where(~(null_or_empty("ccm_qualified") & null_or_empty("rpm_qualified")))
