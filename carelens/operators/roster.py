"""Roster cleanup: exclusions, first-row de-duplication, payer rules and contacts.

Two rule sets share these operators.  The *cleanup* rules compare text
ignoring case and trailing spaces; the *enrollment* rules compare exactly.
Each operator takes ``ignore_case`` (or a preset from
:mod:`carelens.operators.presets`) instead of hard-coding either.

De-duplication never uses a window over the MRN: one MRN (for example the
NULL group) may hold a large share of the rows.  Instead each group's first
row is picked with ``min_by`` under a partial aggregate, so every map task
forwards at most one row per MRN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions import blank, ci_key, contains_any, keep_unless, null_or_empty, proper_case, strip_chars
from carelens.functions.joins import anti_join_skip_nulls, left_join_skip_nulls


def _key(col: str, ignore_case: bool) -> Column:
    return ci_key(col) if ignore_case else F.col(col)


def drop_excluded(roster: DataFrame, exclusions: DataFrame, key: str = "mrn", ignore_case: bool = False) -> DataFrame:
    """Remove rows whose key equals a non-NULL exclusion.

    A NULL key matches nothing and stays; NULL exclusions exclude nothing;
    repeated exclusions change nothing.  Written as an anti join, not
    ``NOT IN``, so a NULL exclusion cannot empty the result.
    """
    excluded = exclusions.select(_key(key, ignore_case).alias("_xkey")).where(F.col("_xkey").isNotNull()).distinct()
    keyed = roster.withColumn("_xkey", _key(key, ignore_case))
    return anti_join_skip_nulls(keyed, excluded, ["_xkey"]).drop("_xkey")


def dedupe_first_row(
    df: DataFrame, key: str = "mrn", seq: str = "row_seq", ignore_case: bool = False, numeric_seq: bool = False
) -> DataFrame:
    """Keep the row with the smallest ``seq`` per key; all NULL keys form one group.

    ``numeric_seq`` orders a text ``seq`` (as read from a CSV import) by its
    numeric value rather than its text.
    """
    cols = df.columns
    order = F.col(seq).cast("long") if numeric_seq else F.col(seq)
    firsts = (
        df.groupBy(_key(key, ignore_case).alias("_dkey"))
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
        .select("_row.*")
    )
    return firsts


def drop_blank_keys(df: DataFrame, key: str = "mrn") -> DataFrame:
    """Drop rows whose key is NULL or only space characters (tabs are content)."""
    return df.where(~blank(key))


def keep_primary_payer(
    df: DataFrame, col: str = "primary_insurance", prefix: str = "Medicare", ignore_case: bool = True, keep_null: bool = True
) -> DataFrame:
    """Keep rows whose primary payer starts with ``prefix``.

    A NULL payer is kept by default, as the delete in the original rules
    does; ``keep_null=False`` drops it.  Leading spaces are not ignored.
    """
    c = F.col(col)
    starts = F.lower(c).startswith(prefix.lower()) if ignore_case else c.startswith(prefix)
    return df.where(c.isNull() & F.lit(keep_null) | (c.isNotNull() & starts))


def drop_secondary_payer(
    df: DataFrame,
    terms: list[str],
    col: str = "secondary_insurance",
    ignore_case: bool = True,
    drop_empty: bool = False,
    drop_blank: bool = False,
) -> DataFrame:
    """Drop rows whose secondary payer is NULL or contains one of ``terms``.

    ``drop_empty`` also drops empty text; ``drop_blank`` drops empty and
    space-only text as well.
    """
    c = F.col(col)
    bad = c.isNull() | contains_any(c, terms, ignore_case)
    if drop_empty:
        bad = bad | null_or_empty(c)
    if drop_blank:
        bad = bad | blank(c)
    return df.where(keep_unless(bad))


def drop_tertiary_payer(
    df: DataFrame, terms: list[str], col: str = "tertiary_insurance", ignore_case: bool = True
) -> DataFrame:
    """Drop rows whose tertiary payer contains one of ``terms``; NULL and blank stay."""
    return df.where(keep_unless(contains_any(col, terms, ignore_case)))


def split_provider_name(df: DataFrame, col: str = "provider_name") -> DataFrame:
    """Split at the first space: first name before it, the rest (inner spaces kept) after.

    With no space the whole text is the first name and the last name is NULL.
    """
    c = F.col(col)
    pos = F.instr(c, " ")
    return df.withColumns(
        {
            "provider_first_name": F.when(pos > 0, c.substr(F.lit(1), pos - 1)).otherwise(c),
            "provider_last_name": F.when(pos > 0, c.substr(pos + 1, F.length(c))),
        }
    )


def proper_case_names(df: DataFrame, cols: tuple[str, ...] = ("first_name", "last_name")) -> DataFrame:
    """First character upper case, rest lower case, for each name column."""
    return df.withColumns({c: proper_case(c) for c in cols})


PHONE_PUNCTUATION = "()- "


def clean_phone(df: DataFrame, col: str = "home_phone", digits_only: bool = False) -> DataFrame:
    """Remove parentheses, dashes and spaces; other characters stay.

    ``digits_only`` removes every character that is not a digit instead.
    """
    cleaned = F.regexp_replace(F.col(col), "[^0-9]", "") if digits_only else strip_chars(col, PHONE_PUNCTUATION)
    return df.withColumn(col, cleaned)


def preferred_phone(
    df: DataFrame, out: str, preferred: str = "cell_phone", fallback: str = "home_phone", missing=blank
) -> DataFrame:
    """``out`` is ``preferred`` unless it is missing, else ``fallback``."""
    return df.withColumn(out, F.when(missing(preferred), F.col(fallback)).otherwise(F.col(preferred)))


def normalize_phones(df: DataFrame) -> DataFrame:
    """Clean the home phone, then choose the main phone: cell if not blank, else home."""
    return preferred_phone(clean_phone(df, "home_phone"), out="main_phone")


def combine_address(df: DataFrame, line1: str = "address_line1", line2: str = "address_line2", out: str = "combined_address") -> DataFrame:
    """Join two address lines with CR LF; a NULL line counts as empty, so the break is always there."""
    return df.withColumn(out, F.concat(F.coalesce(F.col(line1), F.lit("")), F.lit("\r\n"), F.coalesce(F.col(line2), F.lit(""))))


def fill_missing_emails(
    df: DataFrame, prefix: str = "mockdata", domain: str = "example.org", key: str = "mrn", col: str = "email", missing=blank
) -> DataFrame:
    """Replace a missing email with ``<prefix>+<key>@<domain>``; a NULL key counts as empty."""
    placeholder = F.concat(F.lit(prefix + "+"), F.coalesce(F.col(key), F.lit("")), F.lit("@" + domain))
    return df.withColumn(col, F.when(missing(col), placeholder).otherwise(F.col(col)))


def fill_blank_ids(df: DataFrame, cols: tuple[str, ...] = ("insurance_id", "secondary_insurance_id"), value: str = "N/A") -> DataFrame:
    """Fill blank member ids with ``value``; applying it twice changes nothing."""
    return df.withColumns({c: F.when(blank(c), F.lit(value)).otherwise(F.col(c)) for c in cols})


def collect_diagnoses(diagnosis: DataFrame, key: str = "mrn", col: str = "diagnosis", ignore_case: bool = False) -> DataFrame:
    """Each key's non-NULL codes joined with ', ' in ascending order, repeats kept.

    Returns ``_dkey`` (the comparison key), ``mrn`` (lowest original text),
    ``diagnosis_codes`` and ``code_count``.
    """
    rows = diagnosis.where(F.col(key).isNotNull() & F.col(col).isNotNull())
    return rows.groupBy(_key(key, ignore_case).alias("_dkey")).agg(
        F.min(key).alias(key),
        F.expr(f"listagg(`{col}`, ', ') WITHIN GROUP (ORDER BY `{col}`)").alias("diagnosis_codes"),
        F.count(F.lit(1)).alias("code_count"),
    )


def attach_diagnoses(roster: DataFrame, diagnosis: DataFrame, key: str = "mrn", ignore_case: bool = True) -> DataFrame:
    """Add ``diagnosis_codes`` per roster row; NULL when the patient has none.

    The diagnosis rows are aggregated to one row per patient before the join,
    so the join is one-to-one on the key.
    """
    lists = collect_diagnoses(diagnosis, key, ignore_case=ignore_case).select("_dkey", "diagnosis_codes")
    return left_join_skip_nulls(roster.withColumn("_dkey", _key(key, ignore_case)), lists, ["_dkey"]).drop("_dkey")


def min_diagnosis_count(df: DataFrame, n: int = 2, col: str = "diagnosis_codes", keep_null: bool = True) -> DataFrame:
    """Drop rows whose list has fewer than ``n`` codes (counted as commas plus one)."""
    c = F.col(col)
    enough = F.size(F.split(c, ",")) >= n
    return df.where((c.isNull() & F.lit(keep_null)) | (c.isNotNull() & enough))


def attach_provider_email(roster: DataFrame, providers: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Look up ``provider_email`` by split first and last name.

    The directory is reduced to one row per name pair (the lowest non-NULL
    email) before the left join, so a roster row never gains rows.
    """
    emails = providers.groupBy(
        _key("first_name", ignore_case).alias("_pf"), _key("last_name", ignore_case).alias("_pl")
    ).agg(F.min("email").alias("provider_email"))
    keyed = roster.withColumns(
        {"_pf": _key("provider_first_name", ignore_case), "_pl": _key("provider_last_name", ignore_case)}
    )
    if "provider_email" in roster.columns:
        keyed = keyed.drop("provider_email")
    return left_join_skip_nulls(keyed, emails, ["_pf", "_pl"]).drop("_pf", "_pl")


def duplicate_emails(df: DataFrame, ignore_case: bool = True, col: str = "email") -> DataFrame:
    """Emails used on two or more rows, with their counts; removes nothing.

    With ``ignore_case`` blank emails are ignored, rows group by lower-cased
    text without trailing spaces and the lowest original text is reported.
    Without it only NULL and empty text are ignored and text compares exactly.
    """
    if ignore_case:
        rows = df.where(~blank(col))
        groups = rows.groupBy(ci_key(col).alias("_ekey")).agg(
            F.min(col).alias(col), F.count(F.lit(1)).alias("duplicate_count")
        )
        return groups.where(F.col("duplicate_count") > 1).select(col, "duplicate_count")
    rows = df.where(~null_or_empty(col))
    groups = rows.groupBy(col).agg(F.count(F.lit(1)).alias("duplicate_count"))
    return groups.where(F.col("duplicate_count") > 1)
