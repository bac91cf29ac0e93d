"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "proc_claims", "cpt_codes", "icd_codes", "stay_claims", "eligibility", "patient_roster",
    "exclusions", "patient_diagnoses", "provider_directory", "program_codes", "bi_patients", "bi_claims",
    "facility_history",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time() else v
    return v


def _same(a, b) -> bool:
    """Equal, or numbers whose last rounded digit may differ because their halves were rounded apart."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1.5e-6)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    got_cols = df.columns
    got = normalized(tuple(r) for r in df.collect())
    want_cols, want_rows = duckdb_rows(tables_dir, sql)
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    want = normalized(want_rows)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(map(_same, g, w)), f"first differing row: spark={g} duckdb={w}"
