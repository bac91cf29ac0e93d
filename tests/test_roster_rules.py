"""Roster rules on rows built here, including NULL, empty and space-only text.

Names, phones and emails below are made up for the test.
"""

from __future__ import annotations


from carelens.operators import presets, programs
from carelens.operators import roster as ops


def _col(df, name):
    return [r[name] for r in df.orderBy("id").collect()]


def test_primary_payer_keeps_null_and_drops_blank(spark):
    df = spark.createDataFrame(
        [(1, None), (2, ""), (3, "  Medicare"), (4, "MEDICARE Advantage"), (5, "medicare"), (6, "Tricare")],
        "id int, primary_insurance string",
    )
    kept = ops.keep_primary_payer(df, prefix="Medicare", ignore_case=True)
    assert _col(kept, "id") == [1, 4, 5]
    strict = ops.keep_primary_payer(df, prefix="MEDICARE", ignore_case=False)
    assert _col(strict, "id") == [1, 4]
    intent = ops.keep_primary_payer(df, prefix="Medicare", ignore_case=True, keep_null=False)
    assert _col(intent, "id") == [4, 5]


def test_secondary_payer_rule_sets(spark):
    df = spark.createDataFrame(
        [(1, None), (2, ""), (3, "   "), (4, "CHAMPVA"), (5, "Medicaid Dual"), (6, "MEDICAID"), (7, "Aetna"), (8, "bcbs of south carolina")],
        "id int, secondary_insurance string",
    )
    cleanup = ops.drop_secondary_payer(df, list(presets.CLEANUP.secondary_terms), ignore_case=True)
    assert _col(cleanup, "id") == [2, 3, 7]
    enrollment = ops.drop_secondary_payer(df, list(presets.ENROLLMENT.secondary_terms), ignore_case=False, drop_empty=True)
    assert _col(enrollment, "id") == [3, 4, 5, 7, 8]
    intent = ops.drop_secondary_payer(df, list(presets.CLEANUP.secondary_terms), ignore_case=True, drop_blank=True)
    assert _col(intent, "id") == [7]


def test_tertiary_payer_allows_blank(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "TRICARE for life"), (4, "Aetna")], "id int, tertiary_insurance string")
    assert _col(ops.drop_tertiary_payer(df, list(presets.CLEANUP.tertiary_terms)), "id") == [1, 2, 4]


def test_diagnosis_count_keeps_null_lists(spark):
    df = spark.createDataFrame([(1, None), (2, "A00"), (3, "A00, B01"), (4, "")], "id int, diagnosis_codes string")
    assert _col(ops.min_diagnosis_count(df, 2), "id") == [1, 3]
    assert _col(ops.min_diagnosis_count(df, 2, keep_null=False), "id") == [3]


def test_proper_case_first_character_only_and_idempotent(spark):
    df = spark.createDataFrame(
        [(1, "mARY ann", "SMITH-JONES"), (2, "", None), (3, "élodie", "o'neil")], "id int, first_name string, last_name string"
    )
    once = ops.proper_case_names(df)
    assert _col(once, "first_name") == ["Mary ann", "", "Élodie"]
    assert _col(once, "last_name") == ["Smith-jones", None, "O'neil"]
    twice = ops.proper_case_names(once)
    assert twice.orderBy("id").collect() == once.orderBy("id").collect()


def test_split_provider_name(spark):
    df = spark.createDataFrame([(1, "Ana De Leon"), (2, "Cher"), (3, None), (4, " Lead")], "id int, provider_name string")
    out = ops.split_provider_name(df)
    assert _col(out, "provider_first_name") == ["Ana", "Cher", None, ""]
    assert _col(out, "provider_last_name") == ["De Leon", None, None, "Lead"]


def test_phones_clean_home_and_prefer_uncleaned_cell(spark):
    df = spark.createDataFrame(
        [(1, "(555) 010-1234", "555.010.9999"), (2, "+1 555-010-1234", "  "), (3, None, None), (4, "555 0101", "")],
        "id int, home_phone string, cell_phone string",
    )
    out = ops.normalize_phones(df)
    assert _col(out, "home_phone") == ["5550101234", "+15550101234", None, "5550101"]
    assert _col(out, "main_phone") == ["555.010.9999", "+15550101234", None, "5550101"]


def test_combined_address_always_has_line_break(spark):
    df = spark.createDataFrame([(1, "1 Main St", None), (2, None, None), (3, "A", " Apt 2")], "id int, address_line1 string, address_line2 string")
    assert _col(ops.combine_address(df), "combined_address") == ["1 Main St\r\n", "\r\n", "A\r\n Apt 2"]


def test_fill_email_and_ids(spark):
    df = spark.createDataFrame(
        [(1, "007", None, None, "x"), (2, None, "  ", "", "  "), (3, "9", "a@example.org", "ID1", "ID2")],
        "id int, mrn string, email string, insurance_id string, secondary_insurance_id string",
    )
    out = ops.fill_missing_emails(df, prefix="mockdata", domain="example.org")
    assert _col(out, "email") == ["mockdata+007@example.org", "mockdata+@example.org", "a@example.org"]
    ids = ops.fill_blank_ids(df)
    assert _col(ids, "insurance_id") == ["N/A", "N/A", "ID1"]
    assert _col(ids, "secondary_insurance_id") == ["x", "N/A", "ID2"]
    assert ops.fill_blank_ids(ids).orderBy("id").collect() == ids.orderBy("id").collect()


def test_first_row_per_key_null_group_and_numeric_text_order(spark):
    df = spark.createDataFrame(
        [("10", "A"), ("9", "A"), ("3", None), ("2", None), ("5", "a "), ("4", " ")], "row_seq string, mrn string"
    )
    exact = {r["mrn"]: r["row_seq"] for r in ops.dedupe_first_row(df, numeric_seq=True).collect()}
    assert exact == {"A": "9", None: "2", "a ": "5", " ": "4"}
    ci = {r["row_seq"] for r in ops.dedupe_first_row(df, ignore_case=True, numeric_seq=True).collect()}
    assert ci == {"5", "2", "4"}


def test_exclusions_null_safe(spark):
    roster = spark.createDataFrame([(1, "A"), (2, None), (3, "B "), (4, "b")], "id int, mrn string")
    exclusions = spark.createDataFrame([(None,), ("B",), ("A",), ("A",)], "mrn string")
    assert _col(ops.drop_excluded(roster, exclusions), "id") == [2, 3, 4]
    assert _col(ops.drop_excluded(roster, exclusions, ignore_case=True), "id") == [2]


def test_duplicate_emails_rules(spark):
    df = spark.createDataFrame(
        [("Fam@example.org",), ("fam@example.org ",), ("x@example.org",), ("",), ("",), ("  ",), ("  ",), (None,), (None,)], "email string"
    )
    ci = {r["email"]: r["duplicate_count"] for r in ops.duplicate_emails(df, ignore_case=True).collect()}
    assert ci == {"Fam@example.org": 2}
    exact = {r["email"]: r["duplicate_count"] for r in ops.duplicate_emails(df, ignore_case=False).collect()}
    assert exact == {"  ": 2}


def test_combined_diagnoses_keeps_empty_token_and_null(spark):
    df = spark.createDataFrame(
        [(1, "A00", "", "", "", ""), (2, "b01", "A00", " A00", "C1", "Z9, ,A00,,"), (3, "A00", None, "", "", "")],
        "id int, dx1 string, dx2 string, dx3 string, dx4 string, dx_last_visit string",
    )
    out = programs.combined_diagnoses(df)
    assert _col(out, "combined_diagnoses") == [", A00", ", A00, C1, Z9, b01", None]


def test_program_flags(spark):
    rows = spark.createDataFrame(
        [(1, "A1, B2, C3"), (2, "A1"), (3, None), (4, "R1, R2"), (5, "X9")], "row_seq int, combined_diagnoses string"
    )
    codes = spark.createDataFrame(
        [("CCM", "A1", None), ("CCM", "B2", None), ("CCM", "B2", None), ("RPM", "R1", None), ("RPM", "R2", None), ("RPM", "A1", None),
         ("DEVICE", "R2", "Blood Glucose"), ("DEVICE", "R1", "Weight"), ("DEVICE", "R1", "Oxygen Satuation"), ("DEVICE", "A1", "Blood Pressure")],
        "list_name string, code string, data_point string",
    )
    out = {r["row_seq"]: r for r in programs.qualify_programs(rows, codes).collect()}
    assert out[1]["ccm_filtered_diagnoses"] == "A1, B2" and out[1]["ccm_qualified"] == "CCM"
    assert out[1]["rpm_filtered_diagnoses"] == "A1" and out[1]["rpm_device"] == "Blood Pressure Monitor"
    assert out[2]["ccm_qualified"] is None and out[2]["rpm_qualified"] == "RPM"
    assert out[3]["ccm_filtered_diagnoses"] is None and out[3]["rpm_qualified"] is None
    assert out[4]["rpm_data_point"] == "Oxygen Satuation" and out[4]["rpm_device"] == "Pulse Oximeter"
    assert out[4]["rpm_monitoring_reason"] == programs.MONITORING_REASON
    assert out[5]["ccm_filtered_diagnoses"] is None and out[5]["rpm_data_point"] is None
    assert len(out) == 5


def test_provider_signature_lowest_email_then_signature_nulls_first(spark):
    df = spark.createDataFrame([(1, "Ana", "Lee"), (2, "Bo", None), (3, "Cy", "Ng")], "row_seq int, provider_first_name string, provider_last_name string")
    providers = spark.createDataFrame(
        [("Ana Lee", "b@example.org", "S1"), ("Ana Lee", None, "S9"), ("Ana Lee", None, None), ("Cy Ng", "c@example.org", None)],
        "name string, email string, signature string",
    )
    out = {r["row_seq"]: r for r in programs.attach_provider_signature(programs.provider_full_name(df), providers).collect()}
    assert (out[1]["provider_email"], out[1]["provider_signature"]) == (None, None)
    assert out[2]["provider_full_name"] is None and out[2]["provider_email"] is None
    assert (out[3]["provider_email"], out[3]["provider_signature"]) == ("c@example.org", None)


def test_code_list_options_and_digit_only_phones(spark):
    df = spark.createDataFrame(
        [(1, "", None, "A00", "", ",B1"), (2, "(555) 010.12 34", None, None, None, None)],
        "id int, dx1 string, dx2 string, dx3 string, dx4 string, dx_last_visit string",
    )
    skip = programs.combined_diagnoses(df.where("id = 1"), skip_nulls=True)
    assert skip.first()["combined_diagnoses"] == ", A00, B1"
    dropped = programs.combined_diagnoses(df.where("id = 1"), skip_nulls=True, drop_empty=True)
    assert dropped.first()["combined_diagnoses"] == "A00, B1"
    phones = ops.clean_phone(df.where("id = 2").withColumnRenamed("dx1", "home_phone"), digits_only=True)
    assert phones.first()["home_phone"] == "5550101234"
