"""Jobs over a folder of Parquet tables.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs
that must persist results write them under a fresh folder inside the
session's ``spark.checkpoint.dir`` and return the written data read back.
Reference SQL for a job, where its result can be stated in SQL, lives in
``plans/sql/<job>.sql`` and is read with :func:`reference_sql`.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what job ``name`` returns, over views named as the tables."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
