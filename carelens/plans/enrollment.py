"""Program-enrollment jobs: eligibility, providers, diagnosis lists and CCM/RPM.

The enrollment rules compare text exactly.  Blank MRNs are dropped before the
first-row de-duplication: they would be dropped right after it anyway, and
removing them first keeps the NULL MRN from becoming one hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import null_or_empty
from carelens.operators import programs
from carelens.operators import roster as ops
from carelens.operators.presets import ENROLLMENT, RosterRules
from carelens.sources import read_table, read_delimited_text
from carelens.sources.exports import WORK_LIST_COLUMNS, export_enrollment_list, export_letters
from carelens.sources.roster_import import stage_roster_import

def eligible_roster(
    roster: DataFrame, exclusions: DataFrame, rules: RosterRules = ENROLLMENT, numeric_seq: bool = False
) -> DataFrame:
    """Rows left after exclusions, first-row de-duplication, blank MRNs and payer rules."""
    df = ops.drop_excluded(roster, exclusions, ignore_case=rules.ignore_case)
    if rules.drop_blank_mrn:
        df = ops.drop_blank_keys(df)
    df = ops.dedupe_first_row(df, ignore_case=rules.ignore_case, numeric_seq=numeric_seq)
    df = ops.keep_primary_payer(df, prefix=rules.primary_prefix, ignore_case=rules.ignore_case)
    return ops.drop_secondary_payer(
        df, list(rules.secondary_terms), ignore_case=rules.ignore_case, drop_empty=rules.drop_empty_secondary
    )


def prepare_contacts(df: DataFrame, providers: DataFrame, rules: RosterRules = ENROLLMENT, as_of: str | None = None) -> DataFrame:
    """Names, phone, email, provider details and enrollment date for eligible rows."""
    df = ops.proper_case_names(df)
    df = ops.clean_phone(df, "home_phone")
    df = ops.preferred_phone(df, out="home_phone", missing=null_or_empty)
    df = ops.fill_missing_emails(df, prefix=rules.email_prefix, domain=rules.email_domain, missing=null_or_empty)
    df = programs.provider_full_name(df)
    df = programs.attach_provider_signature(df, providers)
    return programs.stamp_enrollment_date(df, as_of)


def enroll(
    roster: DataFrame,
    exclusions: DataFrame,
    providers: DataFrame,
    program_codes: DataFrame,
    as_of: str | None = None,
    numeric_seq: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """The qualified work list (27 columns) and the rows before the final drop."""
    contacts = prepare_contacts(eligible_roster(roster, exclusions, numeric_seq=numeric_seq), providers, as_of=as_of)
    qualified = programs.qualify_programs(programs.combined_diagnoses(contacts), program_codes)
    return programs.keep_qualified(qualified).select(*WORK_LIST_COLUMNS), contacts


def run_program_enrollment(
    spark: SparkSession,
    raw_roster_csv: str,
    exclusions: DataFrame,
    providers: DataFrame,
    program_codes: DataFrame,
    out_dir: str,
    as_of: str | None = None,
    multi_line: bool = True,
) -> dict[str, DataFrame]:
    """Stage the raw export, enroll, and write the work list and the letter feed.

    The eligible rows with their contact fields are written once; the
    exact-duplicate email report (taken before the final qualification drop)
    and the qualification both read that copy.  The work list is written as
    CSV and the letter feed is taken from the written work list.  Returns each
    output read back.

    ``multi_line=False`` lets many tasks read one large export; its fields must
    then hold no line breaks.
    """
    staged = stage_roster_import(spark, raw_roster_csv, multi_line=multi_line)
    contacts_path = f"{out_dir}/eligible_contacts"
    eligible = eligible_roster(staged, exclusions, numeric_seq=True)
    prepare_contacts(eligible, providers, as_of=as_of).write.mode("errorifexists").parquet(contacts_path)
    contacts = spark.read.parquet(contacts_path)
    duplicates_path = f"{out_dir}/duplicate_emails"
    ops.duplicate_emails(contacts, ignore_case=False).write.mode("errorifexists").parquet(duplicates_path)
    qualified = programs.qualify_programs(programs.combined_diagnoses(contacts), program_codes)
    work_list = programs.keep_qualified(qualified).select(*WORK_LIST_COLUMNS)
    work_path = export_enrollment_list(work_list, f"{out_dir}/work_list")
    written = read_delimited_text(spark, work_path)
    letters_path = export_letters(written, f"{out_dir}/letters")
    return {
        "work_list": written,
        "letters": read_delimited_text(spark, letters_path),
        "duplicate_emails": spark.read.parquet(duplicates_path),
    }


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "patient_roster")


def enrollment_eligible_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows eligible for enrollment."""
    df = eligible_roster(_roster(spark, tables_dir), read_table(spark, tables_dir, "exclusions"))
    return df.select("row_seq", "mrn", "primary_insurance", "secondary_insurance")


def attach_provider_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider email and signature by exact full name, per roster row."""
    df = programs.provider_full_name(_roster(spark, tables_dir).select("row_seq", "provider_first_name", "provider_last_name"))
    out = programs.attach_provider_signature(df, read_table(spark, tables_dir, "provider_directory"))
    return out.select("row_seq", "provider_full_name", "provider_email", "provider_signature")


def combined_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each roster row's normalized diagnosis list."""
    df = _roster(spark, tables_dir).select("row_seq", *programs.DIAGNOSIS_FIELDS)
    return programs.combined_diagnoses(df).select("row_seq", "combined_diagnoses")


def _qualified(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = programs.combined_diagnoses(_roster(spark, tables_dir).select("row_seq", *programs.DIAGNOSIS_FIELDS))
    return programs.qualify_programs(df, read_table(spark, tables_dir, "program_codes"))


def ccm_qualification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronic-care codes and flag per roster row."""
    return _qualified(spark, tables_dir).select("row_seq", "ccm_filtered_diagnoses", "ccm_qualified")


def rpm_qualification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remote-monitoring codes, flag, reason, data point and device per roster row."""
    return _qualified(spark, tables_dir).select(
        "row_seq", "rpm_filtered_diagnoses", "rpm_qualified", "rpm_monitoring_reason", "rpm_data_point", "rpm_device"
    )
