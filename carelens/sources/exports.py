"""Exports of cleaned rosters and enrollment lists.

Delimited exports keep NULL and empty text apart (see
:mod:`carelens.sources.delimited`).  Exports never write over an existing
folder: each run of a job writes a fresh folder, so a rerun replaces what a
reader is given without appending to or deleting the earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelens.sources.delimited import write_delimited

MAILING_COLUMNS = ["first_name", "last_name", "address_line1", "address_line2", "city", "state", "zip"]

WORK_LIST_COLUMNS = [
    "first_name", "last_name", "mrn", "provider_first_name", "provider_last_name", "dob", "email",
    "address_line1", "address_line2", "city", "state", "zip", "home_phone", "cell_phone",
    "primary_insurance", "secondary_insurance", "provider_email", "provider_signature", "enrollment_date",
    "combined_diagnoses", "ccm_filtered_diagnoses", "ccm_qualified", "rpm_filtered_diagnoses",
    "rpm_qualified", "rpm_monitoring_reason", "rpm_device", "rpm_data_point",
]

LETTER_COLUMNS = MAILING_COLUMNS + ["provider_first_name", "provider_last_name", "provider_email", "provider_signature"]


def export_mailing_list(df: DataFrame, path: str) -> str:
    """Seven name and address columns as headed CSV."""
    return write_delimited(df.select(*MAILING_COLUMNS), path)


def export_roster(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """The whole transformed roster at ``path``, which must not exist yet."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def export_enrollment_list(df: DataFrame, path: str) -> str:
    """The enrollment work list: 27 uniquely named columns as headed CSV."""
    return write_delimited(df.select(*WORK_LIST_COLUMNS), path)


def export_letters(df: DataFrame, path: str) -> str:
    """The letter mail-merge feed: address and provider signature columns as headed CSV."""
    return write_delimited(df.select(*LETTER_COLUMNS), path)
