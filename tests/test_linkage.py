"""Record linkage, tested with the record numbers it does not use, and repaired diagnosis codes."""

from __future__ import annotations

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from carelens.operators.diagnoses import diagnosis_rollup, repaired_claims, suggest_codes
from carelens.operators.linkage import match_probabilities, same_persons
from carelens.plans.clusters import roster_same_person


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_persons_agree_with_record_numbers(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    roster = spark.read.parquet(f"{tables}/patient_roster.parquet")
    number = F.regexp_replace(F.trim("mrn"), "^0+", "")
    rows = roster_same_person(spark, tables).join(roster.select("row_seq", number.alias("number")), "row_seq").collect()
    assert len(rows) == roster.count()

    def pairs(column):
        groups = {}
        for r in rows:
            if r["number"]:
                groups.setdefault(r[column], []).append(r["row_seq"])
        return {p for members in groups.values() for p in combinations(sorted(members), 2)}

    found, true = pairs("person_id"), pairs("number")
    assert len(found & true) >= 0.9 * len(true) and len(found & true) >= 0.98 * len(found)


def test_family_members_are_different_persons(spark):
    columns = "row_seq first_name last_name dob address_line1 zip home_phone cell_phone main_phone email".split()
    rows = []
    for k in range(60):  # made-up families: two relatives share address, phone and email; one of them is listed twice
        home = (f"{k} Main St", "01234", f"(555) 010-{k:04}", None, "", f"family{k}@example.com")
        rows += [(3 * k, f"Ann{k}", f"Lee{k}", f"{1950 + k // 28}-01-{k % 28 + 1:02}", *home), (3 * k + 1, f"Bob{k}", f"Lee{k}", f"{1980 + k // 28}-02-{k % 28 + 1:02}", *home)]
        rows += [(3 * k + 2, f" ANN{k}", f"lee{k}-Wu{k}", f"01/{k % 28 + 1:02}/{1950 + k // 28}", None, None, f"555.010.{k:04}", None, None, None)]
    rows += [(900, None, None, None, None, None, None, None, None, None), (901, "", " ", "n/a", "", "", "", "", "", "")]
    table = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'row_seq' else 'string'}" for c in columns))
    got = {r.row_seq: (r.person_id, r.person_rows) for r in same_persons(table).collect()}
    assert got == {i: (i, 1) if i % 3 == 1 or i >= 900 else (i - i % 3, 2) for i in [*range(180), 900, 901]}
    assert same_persons(table.limit(0)).count() == 0


def test_probabilities_follow_the_counts():
    found = match_probabilities({"111": 500, "110": 60, "1-1": 40, "001": 900, "000": 300, "010": 50}, [0.1, 0.2, 0.3])
    assert min(found["111"], found["110"], found["1-1"]) > 0.9 and max(found["001"], found["000"], found["010"]) < 0.1
    assert match_probabilities({}, [0.1]) == {}


def test_repaired_claims_keep_everything_else(spark):
    claims = spark.createDataFrame(
        [(1, "e11.9^X^^E119^ i10"), (1, "e11.9^X^^E119^ i10"), (2, None), (3, ""), (4, "^E118^"), (5, "QQQQQQQQQQQQQQQQQQQQQQQQQQQQQQ^?")], "claim_id long, diagnosis_codes string"
    )
    icd = spark.createDataFrame([("E119",), ("I10",), ("E110",)], "code string")
    found = suggest_codes(claims, icd)
    got = {r.diagnosis_code: (r.claim_rows, r.suggested_code, r.edits) for r in found.collect()}
    assert got == {"e11.9": (2, "E119", 0), " i10": (2, "I10", 0), "X": (2, "I10", 3), "E118": (1, "E119", 1), "Q" * 30: (1, "E119", 30), "?": (1, "I10", 3)}
    repaired = repaired_claims(claims, found)
    assert sorted(repaired.collect(), key=str) == sorted(
        [(1, "E119^X^^E119^I10")] * 2 + [(2, None), (3, ""), (4, "^E118^"), (5, "Q" * 30 + "^?")], key=str
    )
    assert sorted(repaired_claims(repaired, suggest_codes(repaired, icd)).collect(), key=str) == sorted(repaired.collect(), key=str)
    assert {(r.suggested_code, r.edits) for r in suggest_codes(claims, icd.limit(0)).collect()} == {(None, None)}


def test_rollup_counts_each_patient_and_claim_once(spark):
    codes = ["A1", "A10", "A101", "A11", "A1", "B", "B2", "C3", "", None]
    lists = ["A10^A101^A11", "A101^A101", "B2^A1^x", "A11^B", "b2^", None, "A1010^ B", "C3^A10", "B^B2"]
    rows = [(None if n % 11 == 5 else f"p{n % 7}", None if n % 13 == 4 else n % 17, lists[n * n % 9]) for n in range(60)]
    out = diagnosis_rollup(
        spark.createDataFrame(rows, "patient_id string, claim_id long, diagnosis_codes string"), spark.createDataFrame([(c,) for c in codes], "code string")
    )
    valid, wanted = {c for c in codes if c is not None}, set()
    for code in valid:
        family = {c for c in valid if c == code or code and c.startswith(code)}
        having = lambda some, at: len({r[at] for r in rows if r[at] is not None and r[2] is not None and some & set(r[2].split("^"))})
        parent = max((c for c in valid if c and c != code and code.startswith(c)), key=len, default=None)
        wanted.add((code, parent, having({code}, 0), having(family, 0), having(family, 1)))
    assert {tuple(r) for r in out.collect()} == wanted and out.count() == len(wanted)
    assert "Expand" not in out._jdf.queryExecution().toString()  # no copy of the listed codes for each count
