"""Readers and writers: Parquet tables, delimited files and job folders."""

from carelens.sources.tables import read_table, saved, work_dir
from carelens.sources.delimited import (
    write_delimited,
    read_delimited_text,
)

__all__ = ["read_table", "saved", "work_dir", "write_delimited", "read_delimited_text"]
