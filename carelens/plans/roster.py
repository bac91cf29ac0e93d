"""Roster cleanup jobs over ``patient_roster`` and its side lists.

The cleanup pipeline runs, in order: exclusions, first-row de-duplication,
primary and secondary payer rules, diagnosis lists and the two-code rule, then
the contact steps (provider name split, proper case, phones, address, email,
provider email, member ids).  Order matters: de-duplication runs before the
payer rules, so a patient whose first row fails them is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import roster as ops
from carelens.operators.presets import CLEANUP, ENROLLMENT, RosterRules
from carelens.sources import read_table, work_dir, read_delimited_text
from carelens.sources.exports import export_mailing_list, export_roster

CLEANED_COLUMNS = [
    "row_seq", "mrn", "first_name", "last_name", "primary_insurance", "secondary_insurance", "insurance_id",
    "secondary_insurance_id", "provider_name", "provider_first_name", "provider_last_name", "home_phone",
    "cell_phone", "main_phone", "email", "address_line1", "address_line2", "combined_address", "city", "state",
    "zip", "diagnosis_codes", "provider_email",
]

def cleanup_roster(
    roster: DataFrame,
    exclusions: DataFrame,
    diagnosis: DataFrame,
    providers: DataFrame,
    rules: RosterRules = CLEANUP,
    intent: bool = False,
) -> DataFrame:
    """The cleaned roster, lazily.

    ``intent=True`` applies the rules as their comments describe them: NULL
    primary payers, blank secondary payers, listed tertiary payers and
    patients without diagnoses are dropped too.
    """
    ic = rules.ignore_case
    df = ops.drop_excluded(roster, exclusions, ignore_case=ic)
    df = ops.dedupe_first_row(df, ignore_case=ic)
    df = ops.keep_primary_payer(df, prefix=rules.primary_prefix, ignore_case=ic, keep_null=not intent)
    df = ops.drop_secondary_payer(df, list(rules.secondary_terms), ignore_case=ic, drop_blank=intent)
    if intent:
        df = ops.drop_tertiary_payer(df, list(rules.tertiary_terms), ignore_case=ic)
    df = ops.attach_diagnoses(df, diagnosis, ignore_case=ic)
    df = ops.min_diagnosis_count(df, 2, keep_null=not intent)
    df = ops.split_provider_name(df)
    df = ops.proper_case_names(df)
    df = ops.normalize_phones(df)
    df = ops.combine_address(df)
    df = ops.fill_missing_emails(df, prefix=rules.email_prefix, domain=rules.email_domain)
    df = ops.attach_provider_email(df, providers, ignore_case=ic)
    df = ops.fill_blank_ids(df)
    return df.select(*CLEANED_COLUMNS)


def run_roster_cleanup(
    spark: SparkSession,
    roster: DataFrame,
    exclusions: DataFrame,
    diagnosis: DataFrame,
    providers: DataFrame,
    out_dir: str,
    intent: bool = False,
) -> dict[str, DataFrame]:
    """Write the cleaned roster, the mailing list and the duplicate-email report.

    The cleaned roster is written once as Parquet (never over the input) and
    the other outputs are derived from the written copy, so the cleanup plan
    runs a single time.  Returns each output read back from where it was written.
    """
    cleaned_path = f"{out_dir}/cleaned_roster"
    export_roster(cleanup_roster(roster, exclusions, diagnosis, providers, CLEANUP, intent), cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)
    mailing_path = export_mailing_list(cleaned, f"{out_dir}/mailing_list")
    duplicates_path = f"{out_dir}/duplicate_emails"
    ops.duplicate_emails(cleaned, ignore_case=True).write.mode("errorifexists").parquet(duplicates_path)
    return {
        "cleaned_roster": cleaned,
        "mailing_list": read_delimited_text(spark, mailing_path),
        "duplicate_emails": spark.read.parquet(duplicates_path),
    }


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "patient_roster"),
        read_table(spark, tables_dir, "exclusions"),
        read_table(spark, tables_dir, "patient_diagnoses"),
        read_table(spark, tables_dir, "provider_directory"),
    )


def roster_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the roster for outreach and write it with its mailing list."""
    return run_roster_cleanup(spark, *_inputs(spark, tables_dir), work_dir(spark, "roster_cleanup"))["cleaned_roster"]


def roster_cleanup_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleanup as its comments describe it, with its side outputs."""
    out = run_roster_cleanup(spark, *_inputs(spark, tables_dir), work_dir(spark, "roster_cleanup_intent"), intent=True)
    return out["cleaned_roster"].select(
        "row_seq", "mrn", "primary_insurance", "secondary_insurance", "diagnosis_codes", "email", "provider_email"
    )


def mailing_list_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mailing list of the cleaned roster, read back from the CSV it was written to."""
    return run_roster_cleanup(spark, *_inputs(spark, tables_dir), work_dir(spark, "mailing_list_export"))["mailing_list"]


def roster_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the cleaned roster to a new folder and read it back.

    Parquet keeps NULL and empty text apart, keeps carriage returns inside
    fields and keeps text such as zip codes with leading zeros unchanged.
    Each run writes a fresh folder, so a rerun replaces the result rather
    than appending to it, and the input is never written over.
    """
    roster, exclusions, diagnosis, providers = _inputs(spark, tables_dir)
    path = f"{work_dir(spark, 'roster_export')}/roster"
    cleaned = cleanup_roster(roster, exclusions, diagnosis, providers)
    export_roster(cleaned, path)
    return spark.read.parquet(path).select("row_seq", "mrn", "email", "combined_address", "zip")


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "patient_roster")


def drop_excluded_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows whose MRN is not on the exclusion list (exact text)."""
    kept = ops.drop_excluded(_roster(spark, tables_dir), read_table(spark, tables_dir, "exclusions"))
    return kept.select("row_seq", "mrn")


def dedupe_roster_first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first imported row of each exact MRN."""
    return ops.dedupe_first_row(_roster(spark, tables_dir).select("row_seq", "mrn"))


def drop_blank_mrns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows with a usable MRN."""
    return ops.drop_blank_keys(_roster(spark, tables_dir).select("row_seq", "mrn"))


def keep_medicare_primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose primary payer is Medicare (any case) or unknown."""
    df = _roster(spark, tables_dir).select("row_seq", "primary_insurance")
    return ops.keep_primary_payer(df, prefix=CLEANUP.primary_prefix, ignore_case=True)


def secondary_payer_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose secondary payer is present and billable, under the enrollment rules."""
    df = _roster(spark, tables_dir).select("row_seq", "secondary_insurance")
    return ops.drop_secondary_payer(df, list(ENROLLMENT.secondary_terms), ignore_case=False, drop_empty=True)


def tertiary_payer_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose tertiary payer is not one the cleanup excludes."""
    df = _roster(spark, tables_dir).select("row_seq", "tertiary_insurance")
    return ops.drop_tertiary_payer(df, list(CLEANUP.tertiary_terms), ignore_case=True)


def split_provider_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider first and last name split at the first space."""
    df = ops.split_provider_name(_roster(spark, tables_dir).select("row_seq", "provider_name"))
    return df.select("row_seq", "provider_first_name", "provider_last_name")


def proper_case_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proper-cased patient names."""
    return ops.proper_case_names(_roster(spark, tables_dir).select("row_seq", "first_name", "last_name"))


def normalize_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned home phone and the chosen main phone."""
    df = _roster(spark, tables_dir).select("row_seq", "home_phone", "cell_phone")
    return ops.normalize_phones(df).select("row_seq", "home_phone", "cell_phone", "main_phone")


def combine_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both address lines in one field separated by CR LF."""
    df = _roster(spark, tables_dir).select("row_seq", "address_line1", "address_line2")
    return ops.combine_address(df).select("row_seq", "combined_address")


def fill_missing_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder emails built from the MRN for patients without one."""
    df = _roster(spark, tables_dir).select("row_seq", "mrn", "email")
    return ops.fill_missing_emails(df, prefix=CLEANUP.email_prefix, domain=CLEANUP.email_domain).select("row_seq", "email")


def attach_provider_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider email looked up by split first and last name, ignoring case."""
    df = ops.split_provider_name(_roster(spark, tables_dir).select("row_seq", "provider_name"))
    out = ops.attach_provider_email(df, read_table(spark, tables_dir, "provider_directory"), ignore_case=True)
    return out.select("row_seq", "provider_email")


def fill_blank_member_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids with blanks filled as N/A."""
    df = _roster(spark, tables_dir).select("row_seq", "insurance_id", "secondary_insurance_id")
    return ops.fill_blank_ids(df)


def roster_diagnosis_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's diagnosis rows combined into one sorted list."""
    lists = ops.collect_diagnoses(read_table(spark, tables_dir, "patient_diagnoses"), ignore_case=False)
    return lists.select("mrn", "diagnosis_codes", "code_count")


def duplicate_emails_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails on two or more roster rows, ignoring case and trailing spaces."""
    return ops.duplicate_emails(_roster(spark, tables_dir).select("email"), ignore_case=True)


def duplicate_emails_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails on two or more roster rows, compared exactly."""
    return ops.duplicate_emails(_roster(spark, tables_dir).select("email"), ignore_case=False)
