"""Landed-CSV parsing, bronze landing and the star sinks."""

from __future__ import annotations

import os

import pytest

from carestar import jobs
from carestar.plans import pipeline

from .support import assert_matches_sql, duck

SQL_CASES = {
    "append_audit_log": pipeline.APPEND_AUDIT_LOG_SQL,
    "star_schema_build": pipeline.STAR_SCHEMA_BUILD_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_reference_sql(spark, data_dir, name):
    source = os.path.join(data_dir, "sf0.001")
    assert_matches_sql(getattr(jobs, name)(spark, source), duck(source), SQL_CASES[name], label=name)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
