"""Check that every job with an equivalent SQL query matches the DuckDB result."""

import inspect
from pathlib import Path

import pytest

from marlstone.catalog import get_all_jobs
from marlstone.plans import equivalent_sql
from marlstone.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows, run_sql
from tests.odd_rows import make_edge_case_tables

JOBS_WITH_SQL = {
    name: job
    for name, job in get_all_jobs().items()
    if Path(inspect.getfile(job)).with_name(f"{name}.sql").exists()
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

parametrize_jobs = pytest.mark.parametrize(
    "job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL
)


@pytest.fixture(scope="module")
def odd_dir(make_tables) -> str:
    return make_tables(**make_edge_case_tables())


@pytest.fixture(scope="module")
def empty_dir(make_tables) -> str:
    return make_tables(**{name: [] for name in SCHEMAS})


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, data_dir, job, capsys):
    result_df = job(spark, data_dir)
    assert_same_rows(result_df.toArrow(), run_sql(equivalent_sql(job), data_dir))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [name for name in UNSCALABLE_OPERATORS if name in plan]


@parametrize_jobs
def test_matches_sql_on_edge_cases(spark, odd_dir, job, many_partitions):
    assert_same_rows(
        job(spark, odd_dir).toArrow(), run_sql(equivalent_sql(job), odd_dir)
    )
