"""Physical plans stay JVM-side, prune columns and avoid cartesian products.

Also checks that results do not depend on how the input is partitioned.
"""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from carelens.operators import audit, intervals, roster, stays
from carelens.plans import reference_sql_names
from carelens.sources import read_table
from tests.jobs import JOBS

# Jobs that write outputs or run streams when called; their steps are planned
# and checked through the individual jobs.
WRITERS = {
    "claims_audit", "roster_cleanup", "roster_cleanup_intent", "mailing_list_export", "roster_export", "snf_report",
    "dashboard_datasets", "claims_audit_stream", "claims_over_time_stream", "discharge_monitor_stream",
    "roster_contact_clusters",
}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in WRITERS])
def test_plan_has_no_python_or_cartesian_steps(spark, data_root, name):
    text = plan_text(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    for step in FORBIDDEN:
        assert step not in text, f"{name} plans {step}"


def test_scans_read_only_needed_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    text = plan_text(JOBS["top_valid_procedures"](spark, tables))
    assert "ReadSchema: struct<procedure_code:int>" in text
    text = plan_text(JOBS["received_before_service"](spark, tables))
    assert "ReadSchema: struct<claim_id:bigint,date_service:string,date_received:string>" in text
    text = plan_text(JOBS["admission_trends"](spark, tables))
    assert "EqualTo(claim_type_w_ed,Medicare Inpatient Claim)" in text
    assert "GreaterThanOrEqual(clm_from_dt,2023-01-01)" in text and "LessThan(clm_from_dt,2024-01-01)" in text


def test_lookups_are_aggregated_before_the_join(spark, data_root):
    text = plan_text(JOBS["top_valid_procedures"](spark, os.path.join(data_root, "sf0.001")))
    assert text.count("HashAggregate") >= 4
    assert "TakeOrderedAndProject" in text


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, data_root, parts):
    tables = os.path.join(data_root, "odd")
    claims = read_table(spark, tables, "proc_claims")
    cpt = read_table(spark, tables, "cpt_codes")
    roster_rows = read_table(spark, tables, "patient_roster").select("row_seq", "mrn")
    stay_rows = read_table(spark, tables, "stay_claims")
    eligibility = read_table(spark, tables, "eligibility")
    cases = [
        lambda c, r, s, e: audit.top_valid_procedures(c, cpt),
        lambda c, r, s, e: roster.dedupe_first_row(r),
        lambda c, r, s, e: stays.snf_measures(s),
        lambda c, r, s, e: intervals.coverage_spans(e),
        lambda c, r, s, e: stays.readmission_rate_30d(s),
        lambda c, r, s, e: stays.provider_readmission_rate_30d(s),
        lambda c, r, s, e: audit.received_before_service_ranked(c),
    ]
    for case in cases:
        base = case(claims, roster_rows, stay_rows, eligibility)
        shuffled = case(claims.repartition(parts), roster_rows.repartition(parts), stay_rows.repartition(parts), eligibility.repartition(parts))
        assert _rows(base) == _rows(shuffled)
