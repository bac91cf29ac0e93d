"""Staging of a practice-management roster export.

The export arrives as CSV with the practice system's own headers.  Staging
reads every column as text, renames the known raw headers to standard names
(only where the standard name is not already present) and adds the output
columns the enrollment job fills in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.delimited import read_delimited_text

# Raw export header -> standard column name, in the export's column order.
RAW_HEADERS = {
    "Patient Chart Nbr": "mrn",
    "Pat First Name": "first_name",
    "Pat Last Name": "last_name",
    "Pat Cv1 Plan Name": "primary_insurance",
    "Pat Cv2 Plan Name": "secondary_insurance",
    "Pat Home Phone": "home_phone",
    "Pat Home Phone Num": "cell_phone",
    "Pat Email": "email",
    "Pat Home Addr Line1": "address_line1",
    "Pat Home Addr Line2": "address_line2",
    "Pat Home Addr City": "city",
    "Pat Home Addr St": "state",
    "Pat Home Addr Zip": "zip",
    "Pat Assigned Prov First Name": "provider_first_name",
    "Pat Assigned Prov Last Name": "provider_last_name",
}

# Columns the enrollment job writes, added as NULL text when missing.
ENROLLMENT_OUTPUT_COLUMNS = (
    "provider_full_name",
    "provider_email",
    "provider_signature",
    "enrollment_date",
    "combined_diagnoses",
    "ccm_filtered_diagnoses",
    "ccm_qualified",
    "rpm_filtered_diagnoses",
    "rpm_qualified",
    "rpm_monitoring_reason",
    "rpm_device",
    "rpm_data_point",
)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename each present ``old`` to ``new``, only when ``new`` is absent.

    Renames apply in order, so an unguarded rename can never create two
    columns with one name.
    """
    for old, new in mapping.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def add_columns(df: DataFrame, names: tuple[str, ...] | list[str]) -> DataFrame:
    """Add each missing name as a NULL text column; existing columns stay."""
    missing = [n for n in names if n not in df.columns]
    return df.withColumns({n: F.lit(None).cast("string") for n in missing}) if missing else df


def stage_roster_import(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a raw roster CSV export as text and give it the standard columns.

    With ``multi_line=False`` one large file is read by many tasks; no field may then hold a line break.
    """
    raw = read_delimited_text(spark, path, multi_line=multi_line)
    return add_columns(rename_columns(raw, RAW_HEADERS), ENROLLMENT_OUTPUT_COLUMNS)
