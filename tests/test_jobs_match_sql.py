"""Check that every job with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util
from functools import cache, partial

import pytest

from tests.helpers import assert_tables_equal, run_sql
from tillcast.catalog import JOBS
from tillcast.session import run_concurrently

DATASET_FIXTURES = ("medium_dir", "awkward_dir", "empty_dir")


def get_reference_sql(job_name):
    """Return the SQL constant named after the job from its sibling ``*_sql`` module, or None if there is none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job_name.upper(), None
    )


@pytest.fixture(scope="module")
def results(spark, request):
    """Return a cached function that runs a job on every dataset and returns the results keyed by data directory.

    The runs are concurrent because a single run on small tables leaves most cores idle.
    """
    data_dirs = [
        request.getfixturevalue(fixture_name) for fixture_name in DATASET_FIXTURES
    ]

    def run_job(job_name, data_dir):
        return JOBS[job_name](spark, data_dir).toArrow()

    @cache
    def run_on_all_datasets(job_name):
        return dict(
            zip(
                data_dirs,
                run_concurrently(
                    spark,
                    [partial(run_job, job_name, data_dir) for data_dir in data_dirs],
                ),
                strict=True,
            )
        )

    return run_on_all_datasets


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(results, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_tables_equal(
        results(name)[data_dir], run_sql(data_dir, get_reference_sql(name))
    )
