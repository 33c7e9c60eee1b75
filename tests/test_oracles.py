"""Every job that has a ``*_SQL`` oracle beside it must match DuckDB."""

import importlib
import pkgutil

import pytest

import vitrine.plans
from tests.oracle import assert_same


def _cases():
    out = []
    for info in pkgutil.iter_modules(vitrine.plans.__path__):
        mod = importlib.import_module(f"vitrine.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_oracle(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), sql, mid_dir)


# Their output columns follow the action tree, which differs in the odd copy;
# the oracles list the columns of the regular tree.
COLUMNS_FROM_TREE = {"action_expansion", "interaction_features"}


@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_oracle_on_odd_rows(spark, odd_dir, job, sql):
    if job.__name__ in COLUMNS_FROM_TREE:
        pytest.skip("output columns follow the tree of the data")
    assert_same(job(spark, odd_dir), sql, odd_dir)
