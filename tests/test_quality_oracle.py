"""Quality, load and health-check jobs against plain-SQL statements of the same results."""

import os

import pytest

from tarmac.plans import quality_jobs as QJ
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    ("column_violations", QJ.column_violations, QJ.COLUMN_VIOLATIONS_SQL),
    ("key_violations", QJ.key_violations, QJ.KEY_VIOLATIONS_SQL),
    ("orphan_rows", QJ.orphan_rows, QJ.ORPHAN_ROWS_SQL),
    ("table_profile", QJ.table_profile, QJ.TABLE_PROFILE_SQL),
    ("mart_load", QJ.mart_load, QJ.MART_LOAD_SQL),
    ("health_checks", QJ.health_checks, QJ.HEALTH_CHECKS_SQL),
    ("mart_refresh_all", QJ.mart_refresh_all, QJ.HEALTH_CHECKS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), sql)
