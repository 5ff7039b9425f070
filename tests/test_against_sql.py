"""Every report with reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from navlens.plans import jobs
from navlens.plans.oracle import oracle_queries
from navlens.streaming import feed, lateness
from oracle_compare import compare

from conftest import data_root

REPORTS = sorted(oracle_queries())


def report(name):
    return next(getattr(module, name) for module in (jobs, feed, lateness) if hasattr(module, name))


def test_every_report_with_sql_has_a_function():
    for name in REPORTS:
        assert callable(report(name)), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    problems = compare(report(name)(spark, data_dir), oracle_queries()[name], data_dir)
    assert not problems, "\n".join(problems)
