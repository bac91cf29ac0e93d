"""Sketch-based jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest

from carelens.operators import sketches as sketch_ops
from carelens.plans import sketches
from tests.oracle import duckdb_rows

PRINCIPAL = """CASE WHEN diagnosis_codes IS NULL THEN NULL WHEN strpos(diagnosis_codes, '^') = 0 THEN diagnosis_codes
  ELSE substr(diagnosis_codes, 1, strpos(diagnosis_codes, '^') - 1) END"""


def _check_distinct(estimates: dict, exact: dict) -> None:
    assert set(estimates) == set(exact)
    for key, truth in exact.items():
        est = estimates[key]
        if truth <= 100:
            assert abs(est - truth) <= 1, (key, est, truth)
        else:
            assert abs(est - truth) <= 0.05 * truth, (key, est, truth)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_patients_per_procedure(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {r[0]: r[1] for r in sketches.approx_distinct_patients_per_procedure(spark, tables).collect()}
    _, rows = duckdb_rows(tables, "SELECT procedure_code, count(DISTINCT patient_id) FROM proc_claims WHERE procedure_code IS NOT NULL GROUP BY 1")
    _check_distinct(got, dict(rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patients_per_principal_diagnosis(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {r[0]: r[1] for r in sketches.approx_patients_per_diagnosis(spark, tables).collect()}
    _, rows = duckdb_rows(
        tables,
        f"SELECT {PRINCIPAL} AS c, count(DISTINCT patient_id) FROM proc_claims WHERE diagnosis_codes IS NOT NULL GROUP BY 1",
    )
    _check_distinct(got, dict(rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {r[0]: r[1] for r in sketches.approx_top_procedures(spark, tables).collect()}
    _, rows = duckdb_rows(tables, "SELECT procedure_code, count(*) FROM proc_claims WHERE procedure_code IS NOT NULL GROUP BY 1")
    exact = dict(rows)
    n = sum(exact.values())
    must = {c for c, k in exact.items() if k >= 0.01 * n}
    assert must <= set(got)
    for code, est in got.items():
        assert exact[code] >= 0.005 * n
        assert abs(est - exact[code]) <= 0.001 * n


def test_estimate_of_a_group_beyond_the_exact_range(spark):
    claims = spark.range(60000).selectExpr("concat('P', id) AS patient_id", "CAST(99 AS INT) AS procedure_code")
    estimate = sketch_ops.approx_distinct_patients_per_procedure(claims).first()[1]
    assert estimate != 60000 and abs(estimate - 60000) <= 0.05 * 60000
