"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duck_rows
from tests.jobs import JOBS
from topicpulse.plans.sql import reference_sql

SQL = reference_sql()
FAST_SETS = ("sf0.001", "odd")


def _sets(root):
    return [s for s in FAST_SETS if os.path.isdir(os.path.join(root, s))]


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, tables_root, name):
    for table_set in _sets(tables_root):
        folder = os.path.join(tables_root, table_set)
        if not os.path.exists(os.path.join(folder, "posts.parquet")):
            continue
        df = JOBS[name](spark, folder)
        rows = df.collect()
        cols, expected = duck_rows(folder, SQL[name])
        assert df.columns == cols, (table_set, df.columns, cols)
        only_job, only_sql, sample_job, sample_sql = diff(rows, expected)
        assert only_job == only_sql == 0, (table_set, sample_job, sample_sql)
