"""Stay measures and interval chaining against brute-force Python on random claims.

The claims are generated here: random members, kinds and dates, with NULL
members, NULL ends, swapped dates and repeated rows.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carelens.functions import dense_global_rank
from carelens.operators import intervals, risk, stays

SNF, IP = stays.SNF_LABEL, stays.INPATIENT_LABEL
KINDS = [SNF, IP, "Medicare Outpatient Claim", IP + " ", SNF.upper()]
BASE = dt.date(2023, 1, 1)
SCHEMA = "claim_id long, mbi string, claim_type_w_ed string, clm_from_dt date, clm_thru_dt date, pcp_npi long"


def random_claims(seed: int, n: int = 120):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        start = BASE + dt.timedelta(days=rnd.randrange(0, 120))
        length = rnd.choice([0, 1, 2, 5, 10, 30, -2])
        end = None if rnd.random() < 0.05 else start + dt.timedelta(days=length)
        mbi = None if rnd.random() < 0.05 else f"M{rnd.randrange(6):02d}"
        rows.append((1000 + i, mbi, rnd.choice(KINDS[:2] * 4 + KINDS[2:]), start, end, rnd.choice([None, 7, 8, 8])))
    rows += rnd.sample(rows, 10)
    return rows


def brute_force(rows):
    snf = [r for r in rows if r[2] == SNF and r[1] is not None]
    ip = [r for r in rows if r[2] == IP and r[1] is not None]
    pairs = [(s, i) for s in snf for i in ip if s[1] == i[1]]

    def gap(a, b):
        return None if a is None or b is None else (a - b).days

    disc = {s[1] for s, i in pairs if gap(s[3], i[4]) is not None and gap(s[3], i[4]) <= 3}
    readm = {s[1] for s, i in pairs if gap(i[4], s[3]) == 30}
    lens = [gap(s[4], s[3]) for s, i in pairs if gap(s[3], i[4]) is not None and gap(s[3], i[4]) <= 3 and s[4] is not None]
    prov_disc, prov_readm = {}, {}
    for s, i in pairs:
        if s[5] is not None and s[5] == i[5]:
            g = gap(s[3], i[4])
            if g is not None and g <= 3:
                prov_disc.setdefault(s[5], set()).add(s[1])
            if g == 30:
                prov_readm.setdefault(s[5], set()).add(s[1])
    return {
        "discharged": len(disc),
        "readmitted": len(readm),
        "avg": (sum(lens) / len(lens)) if lens else None,
        "prov_disc": {k: len(v) for k, v in prov_disc.items()},
        "prov_readm": {k: len(v) for k, v in prov_readm.items()},
    }


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_timeline_measures_equal_pair_definitions(spark, seed):
    rows = random_claims(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = brute_force(rows)
    got = stays.snf_measures(df).first()
    assert got["discharged_patients"] == want["discharged"]
    assert got["readmitted_patients"] == want["readmitted"]
    assert stays.discharged_members(df).first()[0] == want["discharged"]
    if want["avg"] is None:
        assert got["avg_snf_length_of_stay"] is None
    else:
        assert got["avg_snf_length_of_stay"] == pytest.approx(want["avg"])
    assert {r[0]: r[1] for r in stays.provider_discharges(df).collect()} == want["prov_disc"]
    assert {r[0]: r[1] for r in stays.provider_readmissions(df).collect()} == want["prov_readm"]
    assert stays.stay_pairs(df).count() == sum(
        1 for s in rows for i in rows if s[2] == SNF and i[2] == IP and s[1] is not None and s[1] == i[1]
    )


def test_rate_rounds_halves_to_even(spark):
    rows = []
    for m in range(32):
        rows.append((m * 10 + 1, f"M{m:02d}", IP, BASE, BASE + dt.timedelta(days=2), 1))
        rows.append((m * 10 + 2, f"M{m:02d}", SNF, BASE + dt.timedelta(days=3), BASE + dt.timedelta(days=9), 1))
    rows.append((999, "M00", IP, BASE, BASE + dt.timedelta(days=33), 1))
    out = stays.snf_measures(spark.createDataFrame(rows, SCHEMA)).first()
    assert (out["discharged_patients"], out["readmitted_patients"]) == (32, 1)
    assert out["readmission_rate"] == 3.12


def sequential_islands(intervals_by_key, gap):
    out = {}
    for key, items in intervals_by_key.items():
        items = sorted(items, key=lambda x: (x[0], x[2]))
        best, number, labels = None, 0, []
        for start, end, tie in items:
            if best is None or start > best + gap:
                number += 1
            labels.append((tie, number))
            best = end if best is None else max(best, end)
        out[key] = dict(labels)
    return out


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_episodes_equal_a_sequential_scan(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        start = BASE + dt.timedelta(days=rnd.randrange(0, 300))
        end = start + dt.timedelta(days=rnd.choice([0, 1, 3, 12, -2, -5, -20]))
        rows.append((i, f"K{rnd.randrange(6)}", rnd.choice([IP, SNF]), start, end, 1))
    got = intervals.care_episodes(spark.createDataFrame(rows, SCHEMA).repartition(4), SNF, IP)
    by_key = {}
    for i, k, _, s, e, _ in rows:
        by_key.setdefault(k, []).append(((s - BASE).days, (e - BASE).days, i))
    want = {}
    for k, numbers in sequential_islands(by_key, 3).items():
        for start, end, i in by_key[k]:
            a, b, n = want.get((k, numbers[i]), (start, end, 0))
            want[k, numbers[i]] = (min(a, start), max(b, end), n + 1)
    assert {(r.mbi, r.episode_no): ((r.episode_from - BASE).days, (r.episode_thru - BASE).days, r.claims) for r in got.collect()} == want


def test_coverage_spans_open_end_and_touching(spark):
    d = lambda s: dt.date.fromisoformat(s)
    rows = [
        ("M1", d("2023-01-01"), d("2023-01-31")), ("M1", d("2023-02-01"), d("2023-02-10")), ("M1", d("2023-02-12"), None),
        ("M1", d("2023-03-01"), d("2023-03-05")), ("M2", d("2023-01-01"), d("2023-01-10")), ("M2", d("2023-01-01"), d("2023-01-10")),
        ("M2", d("2023-01-05"), d("2023-01-07")),
    ]
    out = sorted(tuple(r) for r in intervals.coverage_spans(spark.createDataFrame(rows, "mbi string, eligible_from date, eligible_thru date")).collect())
    assert out == [("M1", d("2023-01-01"), d("2023-02-10")), ("M1", d("2023-02-12"), None), ("M2", d("2023-01-01"), d("2023-01-10"))]


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_global_rank_numbers_distinct_values_in_order(spark, partitions):
    rnd = random.Random(11)
    # Dense small ids, repeats, NULLs and a few far-apart ids.
    values = [rnd.randrange(0, 5000) for _ in range(800)] + [None, None, 7, 7, 1 << 40, (1 << 40) + 3, -(1 << 35)]
    df = spark.createDataFrame([(v,) for v in values], "claim_id long").repartition(5)
    got = sorted((r["claim_id"], r["rank"]) for r in dense_global_rank(df, "claim_id", partitions=partitions).collect())
    want = [(v, i + 1) for i, v in enumerate(sorted({v for v in values if v is not None}))]
    assert got == want


def test_global_rank_of_text_and_empty_input(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("a",)], "claim_id string")
    got = sorted((r["claim_id"], r["rank"]) for r in dense_global_rank(df, "claim_id", partitions=3).collect())
    assert got == [("a", 1), ("b", 2), ("c", 3)]
    assert dense_global_rank(df.where("claim_id = 'z'"), "claim_id").count() == 0


@pytest.mark.parametrize("seed", [8, 9])
def test_exact_gap_pairs_equal_brute_force(spark, seed):
    rows = random_claims(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    for gap in (-30, 0, 30):
        got = sorted((r["snf_claim_id"], r["ip_claim_id"]) for r in stays.exact_gap_pairs(df, gap).collect())
        want = sorted(
            (s[0], i[0]) for s in rows for i in rows
            if s[2] == SNF and i[2] == IP and s[1] is not None and s[1] == i[1] and i[4] is not None and (s[3] - i[4]).days == gap
        )
        assert got == want
    got = stays.exact_gap_pairs(df, 30, keys=("mbi", "pcp_npi")).count()
    want = sum(
        1 for s in rows for i in rows
        if s[2] == SNF and i[2] == IP and s[1] is not None and s[1] == i[1] and s[5] is not None and s[5] == i[5]
        and i[4] is not None and (s[3] - i[4]).days == 30
    )
    assert got == want


def thirty_day_brute_force(rows, year=2023):
    snf = [r for r in rows if r[2] == SNF and r[1] is not None]
    ip = [r for r in rows if r[2] == IP and r[1] is not None]
    index = [
        (i[1], i[0], i[5], s[4]) for i in ip for s in snf
        if i[1] == s[1] and i[4] is not None and i[4].year == year and s[3] is not None and 0 <= (s[3] - i[4]).days <= 3
    ]

    def readmitted(mbi, i_claim, s_thru):
        return s_thru is not None and any(
            x[1] == mbi and x[0] != i_claim and x[3] is not None and 0 <= (x[3] - s_thru).days <= 30 for x in ip
        )

    members = {m for m, _, _, _ in index}
    readm = {m for m, c, _, t in index if readmitted(m, c, t)}
    per_provider = {}
    for m, c, p, t in index:
        if p is not None:
            d, r = per_provider.setdefault(p, (set(), set()))
            d.add(m)
            if readmitted(m, c, t):
                r.add(m)
    return (len(members), len(readm)), {p: (len(d), len(r)) for p, (d, r) in per_provider.items()}


@pytest.mark.parametrize("seed", [21, 22, 23])
def test_thirty_day_rates_equal_brute_force(spark, seed):
    rows = random_claims(seed, n=160)
    df = spark.createDataFrame(rows, SCHEMA)
    want_total, want_provider = thirty_day_brute_force(rows)
    total = stays.readmission_rate_30d(df).first()
    assert (total["discharged_members"], total["readmitted_members"]) == want_total
    got = {r["pcp_npi"]: (r["discharged_members"], r["readmitted_members"]) for r in stays.provider_readmission_rate_30d(df).collect()}
    assert got == want_provider
    assert any(r for _, r in want_provider.values())


@pytest.mark.parametrize("seed", [31, 32])
def test_transfer_outcomes_equal_brute_force(spark, seed):
    rows = random_claims(seed, n=160)
    # A repeated SNF claim id with other dates, labelled by its own end.
    rows += [(5000, "M01", SNF, BASE + dt.timedelta(days=3), BASE + dt.timedelta(days=9), 7),
             (5000, "M01", SNF, BASE + dt.timedelta(days=50), BASE + dt.timedelta(days=60), 7),
             (5001, "M01", IP, BASE, BASE + dt.timedelta(days=2), 7),
             (5002, "M01", IP, BASE + dt.timedelta(days=49), BASE + dt.timedelta(days=50), 7),
             (5003, "M01", IP, BASE + dt.timedelta(days=80), None, 8)]
    full = [r for r in rows if r[1] is not None and r[3] is not None and r[4] is not None]
    ips = {(r[1], r[0], r[3], r[4]) for r in full if r[2] == IP}
    snfs = {(r[1], r[0], r[3], r[4]) for r in full if r[2] == SNF}
    starts = [r for r in rows if r[2] == IP and r[1] is not None and r[3] is not None]
    last = max(x[3] for x in starts)
    want = sorted(
        (i[0], i[1], i[2], i[3], s[1], s[2], s[3],
         any(x[1] == i[0] and x[0] != i[1] and 0 <= (x[3] - s[3]).days <= 30 for x in starts)
         or (False if s[3] + dt.timedelta(days=30) <= last else None))
        for i in ips for s in snfs if i[0] == s[0] and 0 <= (s[2] - i[3]).days <= 3
    )
    got = sorted(tuple(r) for r in risk.index_discharges(spark.createDataFrame(rows, SCHEMA)).select(
        "mbi", "ip_claim_id", "ip_from", "ip_thru", "snf_claim_id", "snf_from", "snf_thru", "readmitted").collect())
    assert got == want
    assert any(w[-1] for w in want) and not all(w[-1] for w in want)
