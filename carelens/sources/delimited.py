"""Delimited files that keep NULL, empty text, line breaks and spaces apart.

Spark's CSV reader turns both ``,,`` and ``,"",`` into NULL unless the NULL
marker is a sentinel.  These helpers write NULL as a sentinel, quote and
escape with double quotes, keep leading and trailing spaces, and read back
with multi-line records so line breaks inside fields survive.

A multi-line read cannot split a file, so each file is one task; Spark's own
writes produce one file per partition, which keeps reads parallel.  For a
large landed file whose fields hold no line breaks, pass
``multi_line=False`` and the scan splits it into blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NULL_MARKER = "\\N"


def _write_options(null_value: str) -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": null_value,
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "quoteAll": "false",
    }


def _read_options(null_value: str, multi_line: bool = True) -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": null_value,
        "emptyValue": "",
        "multiLine": "true" if multi_line else "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }


def write_delimited(df: DataFrame, path: str, null_value: str = NULL_MARKER, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV with a header row; returns ``path``."""
    df.write.mode(mode).options(**_write_options(null_value)).csv(path)
    return path


def read_delimited_text(
    spark: SparkSession, path: str, null_value: str = NULL_MARKER, multi_line: bool = True
) -> DataFrame:
    """Read CSV with a header, every column as text, no type inference."""
    return spark.read.options(**_read_options(null_value, multi_line)).option("inferSchema", "false").csv(path)
