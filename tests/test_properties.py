"""Row-count preservation, idempotence and output folders on the odd table set."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from carelens.operators import programs, roster
from carelens.plans import roster as roster_jobs
from carelens.sources import read_table
from carelens.sources.exports import export_roster


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_lookups_keep_one_row_per_roster_row(spark, odd):
    rows = read_table(spark, odd, "patient_roster")
    providers = read_table(spark, odd, "provider_directory")
    codes = read_table(spark, odd, "program_codes")
    n = rows.count()
    assert roster.attach_provider_email(roster.split_provider_name(rows), providers).count() == n
    assert programs.attach_provider_signature(programs.provider_full_name(rows), providers).count() == n
    assert programs.qualify_programs(programs.combined_diagnoses(rows), codes).count() == n
    assert roster.attach_diagnoses(rows, read_table(spark, odd, "patient_diagnoses")).count() == n


def test_cleaning_steps_are_idempotent(spark, odd):
    rows = read_table(spark, odd, "patient_roster")
    for step in (roster.proper_case_names, roster.fill_blank_ids, roster.normalize_phones):
        once = step(rows)
        assert sorted(map(tuple, step(once).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_export_never_writes_over_an_existing_folder(spark, odd):
    target = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    with open(os.path.join(target, "keep.txt"), "w") as handle:
        handle.write("earlier output")
    with pytest.raises(AnalysisException):
        export_roster(read_table(spark, odd, "exclusions"), target)
    assert os.path.exists(os.path.join(target, "keep.txt"))


def test_rerun_of_roster_export_gives_a_fresh_equal_copy(spark, odd):
    first = roster_jobs.roster_export(spark, odd)
    second = roster_jobs.roster_export(spark, odd)
    assert first.inputFiles()[0] != second.inputFiles()[0]
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, second.collect()), key=repr)
