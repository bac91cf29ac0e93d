"""Every job with reference SQL returns exactly what the SQL returns.

Run over the smallest table set and over the table set seeded with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from carelens.plans import reference_sql, reference_sql_names
from tests.jobs import JOBS
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    job = JOBS[name]
    assert_matches_sql(job(spark, tables_dir), tables_dir, reference_sql(name))
