"""Streaming jobs over a table read as a stream.

Each job streams ``<tables_dir>/<table>.parquet``, runs until it has caught
up, then runs again from its checkpoint as a restart would, and returns the
current result.  The second run finds nothing new, so its result equals the
first: nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.sources import read_table, work_dir
from carelens.streaming import jobs
from carelens.streaming.running import read_arrivals


def _stream_twice(spark: SparkSession, tables_dir: str, table: str, job: str, step) -> str:
    folder = work_dir(spark, job)
    schema = read_table(spark, tables_dir, table).schema
    for _ in range(2):
        # A pattern that only the table's own name matches reads a single file and a folder of part files alike.
        stream = read_arrivals(spark, f"{tables_dir.rstrip('/')}/{table}.parque[t]", schema)
        step(stream, f"{folder}/out", f"{folder}/checkpoint")
    return f"{folder}/out"


def claims_audit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim counts per procedure code kept by a restartable stream."""
    out = _stream_twice(spark, tables_dir, "proc_claims", "claims_audit_stream", jobs.claim_counts)
    return jobs.claim_counts_result(spark, out, read_table(spark, tables_dir, "cpt_codes"))


def claims_over_time_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claims-per-date series kept by a restartable stream."""
    out = _stream_twice(spark, tables_dir, "bi_claims", "claims_over_time_stream", jobs.claims_per_date)
    return jobs.claims_per_date_result(spark, out)


def discharge_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discharged members per provider kept by a restartable stream."""
    out = _stream_twice(spark, tables_dir, "stay_claims", "discharge_monitor_stream", jobs.discharge_state)
    return jobs.discharges_result(spark, out)


def missed_follow_ups_stream(spark: SparkSession, tables_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Hospital discharges not followed by other care within two weeks, kept current by a restartable stream."""
    out = _stream_twice(spark, tables_dir, "stay_claims", "missed_follow_ups_stream", jobs.visit_state)
    return jobs.missed_follow_ups_result(spark, out, as_of)
