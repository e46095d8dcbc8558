"""Test that every job with an exact result matches its DuckDB reference query."""

import importlib
from importlib.util import find_spec

import pytest

from hearthbook.jobs import JOBS
from tests.support import assert_matches_sql


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.mark.parametrize("book", ["awkward_book", "small_book"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, book):
    source = request.getfixturevalue(book)
    assert_matches_sql(JOBS[name](spark, source), get_reference_sql(JOBS[name]), source)


@pytest.mark.parametrize(
    "name",
    [
        "rule_threshold_what_if",
        "deductible_what_if",
        "monthly_exposure",
        "payout_development",
        "regional_loss_rollup",
    ],
)
def test_report_returns_fixed_rows_for_empty_input(spark, empty_book, name):
    result_df = JOBS[name](spark, empty_book)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, get_reference_sql(JOBS[name]), empty_book)


def test_only_approximate_model_and_replay_jobs_lack_reference_sql():
    jobs_without_sql = {
        name
        for name in JOBS.keys() - JOBS_WITH_SQL
        if ".models." not in JOBS[name].__module__
    }
    assert jobs_without_sql == {
        "approx_customer_reach",
        "approx_payout_quantiles",
        "entry_feed_replay",
    }
