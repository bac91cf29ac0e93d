"""Missed follow-ups against all pairs, the patient master over imports, and streams and models at their edges."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from carelens.operators.followups import missed_follow_ups
from carelens.operators.master import DETAILS, master_history, update_master
from carelens.operators.risk import score_members
from carelens.operators.stays import INPATIENT_LABEL
from carelens.streaming import jobs
from carelens.streaming.running import read_arrivals

CLAIMS = "mbi string, claim_id long, claim_type_w_ed string, clm_from_dt date, clm_thru_dt date, pcp_npi long"


def all_pairs(rows: list[tuple], last_day: dt.date) -> set[tuple]:
    """Every discharge compared with every other claim of its member."""
    missed = {}
    for mbi, claim, kind, _, end, npi in rows:
        if mbi is None or kind != INPATIENT_LABEL or end is None or end > last_day:
            continue
        followed = any(
            m == mbi and c != claim and start <= end + dt.timedelta(14) and (thru or start) > end for m, c, _, start, thru, _ in rows
        )
        if not followed:
            missed.setdefault((mbi, claim, end), []).append(npi)
    return {(*key, min((n for n in found if n is not None), default=None)) for key, found in missed.items()}


def random_claims(seed: int, n: int) -> list[tuple]:
    rnd, day = random.Random(seed), dt.date(2024, 1, 1)
    rows = []
    for _ in range(n):
        start = day + dt.timedelta(rnd.randrange(90))
        end = rnd.choice([None, start + dt.timedelta(rnd.randrange(-2, 12)), start + dt.timedelta(rnd.randrange(3))])
        # Few ids, so that many are used for several periods.
        rows.append((rnd.choice([None, "a", "b", "c", "d", "e", "f"]), rnd.randrange(12), rnd.choice([INPATIENT_LABEL, "other"]), start, end, rnd.choice([None, 1, 2])))
    return rows + rows[:5]


def test_follow_ups_arriving_late_equal_all_pairs(spark, tmp_path):
    for seed in (1, 2):
        rows, folder = random_claims(seed, 60), tmp_path / str(seed)
        for i in range(3):
            part = rows[i::3]
            spark.createDataFrame(part, CLAIMS).coalesce(1).write.parquet(f"{folder}/arrivals/{i}")
            stream = read_arrivals(spark, f"{folder}/arrivals/*", spark.createDataFrame([], CLAIMS).schema)
            jobs.visit_state(stream, f"{folder}/out", f"{folder}/checkpoint")
            got = jobs.missed_follow_ups_result(spark, f"{folder}/out", "2024-03-20").collect()
            so_far = [r for j in range(i + 1) for r in rows[j::3]]
            assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, all_pairs(so_far, dt.date(2024, 3, 6))))


def test_members_without_care_and_empty_claims(spark):
    visits = "mbi string, claim_id long, clm_from_dt date, clm_thru_dt date, inpatient boolean, pcp_npi long"
    assert missed_follow_ups(spark.createDataFrame([], visits), "2024-12-31").count() == 0
    day = dt.date(2024, 5, 1)
    one = spark.createDataFrame([("a", 1, day, day, True, None)], visits)
    assert [tuple(r) for r in missed_follow_ups(one, "2024-12-31").collect()] == [("a", 1, day, None)]


def test_master_keeps_earlier_versions(spark, tmp_path):
    schema = "row_seq long, mrn string, " + ", ".join(f"{c} string" for c in DETAILS)
    row = lambda seq, mrn, city, line2=None: (seq, mrn, "ANN", "lee", "1 Main", line2, city, "TX", "01234", "Medicare")
    imports = [
        [row(1, "m1", "Rome"), row(2, "m1", "Oslo"), row(3, "m2", "Bonn"), row(4, None, "x"), row(5, " ", "x")],
        [row(6, "m1", "Oslo"), row(7, "m3", "Kyiv")],
        [row(8, "m1", "Oslo", ""), row(9, "m2", "Bern")],
        [row(8, "m1", "Oslo", ""), row(9, "m2", "Bern")],  # the last one again
        [],
    ]
    applied = []
    for number, rows in enumerate(imports, 1):
        applied = update_master(spark, str(tmp_path), applied, spark.createDataFrame(rows, schema), number)
    got = master_history(spark, str(tmp_path), applied).select("mrn", "from_import", "to_import", "first_name", "city", "address_line2").collect()
    assert {tuple(r) for r in got} == {
        ("m1", 1, 3, "Ann", "Oslo", None), ("m1", 3, None, "Ann", "Oslo", ""),
        ("m2", 1, 3, "Ann", "Bonn", None), ("m2", 3, None, "Ann", "Bern", None), ("m3", 2, None, "Ann", "Kyiv", None),
    }
    assert len(got) == 5
    assert master_history(spark, str(tmp_path), []).count() == 0


def test_risk_scores_of_empty_tables_and_of_claims_without_outcomes(spark):
    stays = spark.createDataFrame([], CLAIMS)
    spans = spark.createDataFrame([], "mbi string, eligible_from date, eligible_thru date")
    assert score_members(stays, spans).count() == 0
    assert dict(score_members(stays, spans).dtypes)["risk_score"] == "double"


def test_a_long_running_stream_opens_only_its_latest_files(spark, tmp_path):
    schema = "procedure_code int"
    for i in range(4):
        spark.createDataFrame([(i,), (7,)], schema).coalesce(1).write.parquet(f"{tmp_path}/arrivals/{i}")
        jobs.claim_counts(read_arrivals(spark, f"{tmp_path}/arrivals/*", spark.createDataFrame([], schema).schema), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    # Earlier files are spoiled here on purpose: a reader that opened them would fail.
    for old in [*tmp_path.glob("out/changes/batch=[012]/*/*.parquet"), *tmp_path.glob("out/current/upto=[012]/*/*.parquet")]:
        old.write_bytes(b"spoiled")
        old.with_name(f".{old.name}.crc").unlink(missing_ok=True)
    cpt = spark.createDataFrame([(7,)], "code int")
    got = jobs.claim_counts_result(spark, f"{tmp_path}/out", cpt).where(F.col("valid")).collect()
    assert [(r.procedure_code, r.claim_count) for r in got] == [(7, 4)]
