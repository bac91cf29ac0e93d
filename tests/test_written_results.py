"""Jobs on made-up inputs that are empty, quoted, chained or stored as folders."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from carelens.operators import risk, stays
from carelens.operators.clusters import contact_clusters
from carelens.plans import audit, dashboard, streams
from carelens.sources.extracts import CPT_SCHEMA, read_csv_typed

CLAIMS = "patient_id string, claim_id long, diagnosis_codes string, procedure_code int, date_service string, date_received string, spill_date string"


def _folder() -> str:
    return tempfile.mkdtemp(prefix="carelens-tests-", dir="/tmp")


@pytest.mark.parametrize("order", ["first", "last"])
def test_long_contact_chain_is_one_cluster(spark, order):
    n = 150
    ids = list(range(n)) if order == "first" else list(range(n, 0, -1))
    rows = [(ids[i], f"m{i // 2}", f"e{(i + 1) // 2}@example.org") for i in range(n)]
    got = contact_clusters(spark.createDataFrame(rows, "row_seq long, mrn string, email string")).collect()
    assert {(r.cluster_id, r.cluster_size) for r in got} == {(min(ids), n)} and len(got) == n


def test_streams_read_a_table_stored_as_part_files(spark):
    folder = _folder()
    claims = spark.range(300).selectExpr("concat('P', id) AS patient_id", "id AS claim_id", "CAST(id % 3 AS INT) AS procedure_code")
    claims.repartition(4).write.parquet(f"{folder}/proc_claims.parquet")
    spark.createDataFrame([(1, "one")], CPT_SCHEMA).write.parquet(f"{folder}/cpt_codes.parquet")
    got = {tuple(r) for r in streams.claims_audit_stream(spark, folder).collect()}
    assert got == {(0, 100, False), (1, 100, True), (2, 100, False)}


def test_checks_and_tiles_without_rows_are_empty_tables(spark):
    out = _folder()
    claims = spark.createDataFrame([("P1", 1, "A1", 7, "2022/01/01", "2022/02/01", None)], CLAIMS)
    cpt, icd = spark.createDataFrame([(7, "x")], CPT_SCHEMA), spark.createDataFrame([("A1",)], "code string")
    audit.run_claims_audit(spark, claims, cpt, icd, f"{out}/audit")
    assert spark.read.parquet(f"{out}/audit/checks/received_before_service").count() == 0
    bi_claims = spark.createDataFrame([], "claim_id long, patient_id long, provider_id long, diagnosis_code string, procedure_code string, amount decimal(18,2), date date")
    patients = spark.createDataFrame([], "patient_id long, patient_name string, age int, gender string")
    providers = spark.createDataFrame([], "provider_id long, name string")
    assert dashboard.run_dashboard_datasets(spark, bi_claims, patients, providers, f"{out}/tiles").count() == 0


def test_typed_reader_keeps_doubled_quotes(spark):
    path = f"{_folder()}/codes.csv"
    with open(path, "w") as f:
        f.write('code,short_description\n1,"Drain, 2"" or less"\n2,"say ""hi"", ok"\n')
    assert [tuple(r) for r in read_csv_typed(spark, path, CPT_SCHEMA).collect()] == [(1, 'Drain, 2" or less'), (2, 'say "hi", ok')]


def test_unfinished_readmission_window_is_unknown(spark):
    d = dt.date(2024, 1, 1)
    day = lambda n: d + dt.timedelta(days=n)
    rows = [
        (1, "M1", stays.INPATIENT_LABEL, day(0), day(2)), (2, "M1", stays.SNF_LABEL, day(3), day(10)),
        (3, "M2", stays.INPATIENT_LABEL, day(40), day(42)), (4, "M2", stays.SNF_LABEL, day(43), day(44)),
        (5, "M3", stays.INPATIENT_LABEL, day(40), day(42)), (6, "M3", stays.SNF_LABEL, day(43), day(44)), (7, "M3", stays.INPATIENT_LABEL, day(50), day(51)),
    ]
    df = spark.createDataFrame(rows, "claim_id long, mbi string, claim_type_w_ed string, clm_from_dt date, clm_thru_dt date")
    assert {r.mbi: r.readmitted for r in risk.index_discharges(df).collect()} == {"M1": False, "M2": None, "M3": True}
