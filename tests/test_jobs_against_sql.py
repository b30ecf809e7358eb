"""Check that each job with a SQL equivalent returns the same rows as its reference query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from doorgrid.plans.catalog import all_jobs
from tests import test_jobs_against_python
from tests.support import assert_same_rows, sql_rows


def _load_job_sql() -> dict[str, str]:
    """Load each job's SQL from the constant named after it in the sibling `_sql` module, if any."""
    sql_by_job = {}
    for name, job in all_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if find_spec(sql_module) and hasattr(import_module(sql_module), name.upper()):
            sql_by_job[name] = getattr(import_module(sql_module), name.upper())
    return sql_by_job


SQL_BY_JOB = _load_job_sql()


@pytest.mark.parametrize(
    "name", [pytest.param(n, marks=pytest.mark.job(n)) for n in SQL_BY_JOB]
)
def test_job_matches_reference_sql(name, data_dir, result):
    assert_same_rows(result, sql_rows(data_dir, SQL_BY_JOB[name]))


def test_every_job_has_reference_sql_or_python_test():
    module_members = vars(test_jobs_against_python).values()
    marked_jobs = {
        mark.args[0]
        for obj in module_members
        for mark in getattr(obj, "pytestmark", [])
    }
    assert set(all_jobs()) == marked_jobs | set(SQL_BY_JOB)
