"""File round trips, stream restarts, contact clusters and the risk model on built rows.

All names, emails and claims below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from carelens.operators import clusters, risk, stays
from carelens.plans.risk import facility_readmission_risk
from carelens.sources import read_delimited_text, write_delimited
from carelens.sources.roster_import import stage_roster_import
from carelens.streaming import jobs
from carelens.streaming.running import read_arrivals


def test_delimited_round_trip_keeps_null_empty_breaks_and_zeros(spark):
    rows = [("001", None, "a\r\nb", "  padded  ", 'say "hi", ok'), ("02", "", "", "", "\\N-like"), ("3", "x", None, None, None)]
    df = spark.createDataFrame(rows, "zip string, a string, b string, c string, d string")
    path = write_delimited(df, tempfile.mkdtemp(prefix="rt-", dir="/tmp") + "/out")
    back = read_delimited_text(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_single_line_read_splits_one_file_and_keeps_values(spark):
    rows = [(f"{i:05d}", None if i % 7 == 0 else ("" if i % 5 == 0 else f"name {i}"), f"  {i % 13}  ") for i in range(4000)]
    df = spark.createDataFrame(rows, "zip string, name string, note string").coalesce(1)
    path = write_delimited(df, tempfile.mkdtemp(prefix="rt-", dir="/tmp") + "/out")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        split = read_delimited_text(spark, path, multi_line=False)
        whole = read_delimited_text(spark, path)
        assert split.rdd.getNumPartitions() > 1 and whole.rdd.getNumPartitions() == 1
        assert sorted(tuple(r) for r in split.collect()) == sorted(rows) == sorted(tuple(r) for r in whole.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stage_roster_import_renames_only_when_absent(spark):
    df = spark.createDataFrame(
        [("1", "007", "Ann", "x@example.org", "kept")], "`row_seq` string, `Patient Chart Nbr` string, `Pat First Name` string, `Pat Email` string, `mrn_note` string"
    )
    path = write_delimited(df, tempfile.mkdtemp(prefix="raw-", dir="/tmp") + "/raw")
    staged = stage_roster_import(spark, path)
    assert {"mrn", "first_name", "email", "provider_full_name", "rpm_data_point"} <= set(staged.columns)
    assert staged.first()["mrn"] == "007" and staged.first()["provider_full_name"] is None
    clash = spark.createDataFrame([("1", "A", "B")], "row_seq string, mrn string, `Patient Chart Nbr` string")
    path2 = write_delimited(clash, tempfile.mkdtemp(prefix="raw-", dir="/tmp") + "/raw")
    staged2 = stage_roster_import(spark, path2)
    assert staged2.columns.count("mrn") == 1 and "Patient Chart Nbr" in staged2.columns


def _write_batch(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/staging-{name}")
    part = [f for f in os.listdir(f"{folder}/staging-{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/staging-{name}/{part}", f"{folder}/arrivals/{name}.parquet")


def test_claim_count_stream_resumes_without_loss_or_double_count(spark):
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    os.makedirs(f"{folder}/arrivals")
    schema = "patient_id string, claim_id long, procedure_code int"
    rnd = random.Random(3)
    batches = [[(f"P{i}", i, rnd.choice([None, 1, 2, 99999])) for i in range(b * 50, b * 50 + 50)] for b in range(4)]
    batches[3] += batches[0][:5]
    for b in range(2):
        _write_batch(spark, batches[b], schema, folder, f"b{b}")
    cpt = spark.createDataFrame([(1, "one"), (2, "two"), (2, "two")], "code int, short_description string")
    struct = spark.createDataFrame([], schema).schema

    def run():
        jobs.claim_counts(read_arrivals(spark, f"{folder}/arrivals", struct, max_files_per_trigger=1), f"{folder}/out", f"{folder}/ckpt")

    run()
    for b in range(2, 4):
        _write_batch(spark, batches[b], schema, folder, f"b{b}")
    run()
    run()
    got = {r["procedure_code"]: (r["claim_count"], r["valid"]) for r in jobs.claim_counts_result(spark, f"{folder}/out", cpt).collect()}
    every = [row for batch in batches for row in batch]
    want = {}
    for _, _, code in every:
        want[code] = want.get(code, 0) + 1
    assert {k: v[0] for k, v in got.items()} == want
    assert got[None][1] is None and got[1][1] is True and got[99999][1] is False


def test_discharge_stream_counts_late_claims_either_order(spark):
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    os.makedirs(f"{folder}/arrivals")
    schema = "claim_id long, mbi string, claim_type_w_ed string, clm_from_dt date, clm_thru_dt date, pcp_npi long"
    d = dt.date(2023, 5, 1)
    first = [(1, "M1", stays.SNF_LABEL, d + dt.timedelta(days=2), d + dt.timedelta(days=9), 7),
             (2, "M2", stays.INPATIENT_LABEL, d, d + dt.timedelta(days=1), 7)]
    late = [(3, "M1", stays.INPATIENT_LABEL, d - dt.timedelta(days=5), d, 7),
            (4, "M2", stays.SNF_LABEL, d + dt.timedelta(days=10), d + dt.timedelta(days=12), 7),
            (5, "M3", stays.SNF_LABEL, d, d, 8), (6, "M3", stays.INPATIENT_LABEL, d, d, 8)]
    struct = spark.createDataFrame([], schema).schema
    _write_batch(spark, first, schema, folder, "a")
    jobs.discharge_state(read_arrivals(spark, f"{folder}/arrivals", struct), f"{folder}/out", f"{folder}/ckpt")
    _write_batch(spark, late, schema, folder, "b")
    jobs.discharge_state(read_arrivals(spark, f"{folder}/arrivals", struct), f"{folder}/out", f"{folder}/ckpt")
    got = {r[0]: r[1] for r in jobs.discharges_result(spark, f"{folder}/out").collect()}
    batch = {r[0]: r[1] for r in stays.provider_discharges(spark.createDataFrame(first + late, schema)).collect()}
    assert got == batch == {7: 1, 8: 1}


def union_find_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for seq, mrn, email in rows:
        keys = []
        if mrn is not None and mrn.strip(" ") != "":
            keys.append("m:" + mrn.strip(" "))
        if email is not None and email.strip(" ") != "":
            keys.append("e:" + email.strip(" ").lower())
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(seq)
                parent[max(a, b)] = min(a, b)
            else:
                owners[k] = seq
    groups = {}
    for seq, _, _ in rows:
        groups.setdefault(find(seq), []).append(seq)
    return {s: (min(g), len(g)) for g in groups.values() for s in g}


def test_contact_clusters_follow_chains(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.choice([None, "", " ", f"{rnd.randrange(40):03d}", f"{rnd.randrange(40):03d} "]),
             rnd.choice([None, "", f"u{rnd.randrange(30)}@example.org", f"U{rnd.randrange(30)}@Example.org "])) for i in range(200)]
    rows += [(1000 + i, f"chain{i}", f"c{i + 1}@example.org") for i in range(20)] + [(2000, None, "c0@example.org")]
    rows = [(s, m, f"c{int(e[1:e.index('@')])}@example.org" if e and e.startswith("c") else e) for s, m, e in rows]
    chain = [(3000 + i, f"link{i // 2}", f"l{(i + 1) // 2}@example.org") for i in range(30)]
    rows += chain
    df = spark.createDataFrame(rows, "row_seq long, mrn string, email string").repartition(4)
    got = {r["row_seq"]: (r["cluster_id"], r["cluster_size"]) for r in clusters.contact_clusters(df).collect()}
    assert got == union_find_clusters(rows)


def test_risk_model_learns_a_planted_signal(spark):
    rnd = random.Random(21)
    rows, cid = [], 1
    base = dt.date(2023, 1, 1)
    for m in range(400):
        mbi = f"M{m:04d}"
        start = base + dt.timedelta(days=rnd.randrange(0, 200))
        ip_end = start + dt.timedelta(days=rnd.randrange(1, 6))
        long_stay = rnd.random() < 0.5
        snf_from = ip_end + dt.timedelta(days=rnd.randrange(0, 4))
        snf_end = snf_from + dt.timedelta(days=rnd.randrange(25, 40) if long_stay else rnd.randrange(2, 8))
        rows.append((cid, mbi, stays.INPATIENT_LABEL, start, ip_end, 1)); cid += 1
        rows.append((cid, mbi, stays.SNF_LABEL, snf_from, snf_end, 1)); cid += 1
        if long_stay == (rnd.random() < 0.9):
            back = snf_end + dt.timedelta(days=rnd.randrange(0, 30))
            rows.append((cid, mbi, stays.INPATIENT_LABEL, back, back + dt.timedelta(days=2), 1)); cid += 1
    df = spark.createDataFrame(rows, "claim_id long, mbi string, claim_type_w_ed string, clm_from_dt date, clm_thru_dt date, pcp_npi long")
    elig = spark.createDataFrame([(f"M{m:04d}", base, None) for m in range(400)], "mbi string, eligible_from date, eligible_thru date")
    scores = risk.score_members(df, elig)
    held = scores.where("holdout").select("risk_score", "readmitted").collect()
    assert len(held) > 40
    correct = sum((r["risk_score"] >= 0.5) == r["readmitted"] for r in held)
    assert correct / len(held) > 0.8
    assert scores.count() == 400


def test_facility_history_predicts_readmissions(spark, data_root):
    scores = facility_readmission_risk(spark, os.path.join(data_root, "sf0.01"))
    held = scores.where("holdout and readmitted is not null").select("risk_score", "readmitted").collect()
    back, not_back = ([r.risk_score for r in held if r.readmitted == x] for x in (True, False))
    ahead = sum((a > b) + (a == b) / 2 for a in back for b in not_back)
    assert ahead > 0.7 * len(back) * len(not_back) > 0
