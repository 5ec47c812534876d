"""Every job with a DuckDB statement of its result returns exactly that result."""

import importlib
import os

import pytest

from bagwatch.plans import statement_sql
from tests.oracle import assert_same

MODULES = ["history", "inventory", "notifications", "reports", "jobs", "recovery"]
DATASETS = ["sf0.001", "odd"]


def job(name):
    for module in MODULES:
        mod = importlib.import_module(f"bagwatch.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(statement_sql()))
def test_job_matches_statement(spark, data_root, name, dataset):
    tables = os.path.join(data_root, dataset)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_root.rstrip("/")), dataset)
    assert_same(job(name)(spark, tables), statement_sql()[name], tables)
