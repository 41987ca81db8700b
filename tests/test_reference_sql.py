"""Every query that has reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import diff, duckdb_rows, normalise, spark_rows
from tubelake import jobs

MODULES = ["tubelake.plans.reports", "tubelake.plans.history", "tubelake.plans.catalogue",
           "tubelake.plans.listings", "tubelake.plans.harvest", "tubelake.plans.comments",
           "tubelake.plans.timeline", "tubelake.plans.growth"]


def reference_cases():
    cases = []
    for module in MODULES:
        m = importlib.import_module(module)
        for attr in dir(m):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                cases.append((attr[:-4].lower(), getattr(m, attr)))
    return sorted(set(cases))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", reference_cases(), ids=[c[0] for c in reference_cases()])
def test_matches_reference_sql(spark, data_dir, scale, name, sql):
    root = data_dir.rsplit("/", 0)[0] + f"/{scale}"
    got_cols, got = spark_rows(getattr(jobs, name)(spark, root))
    want_cols, want = duckdb_rows(root, sql)
    assert got_cols == want_cols
    a, b = normalise(got), normalise(want)
    assert a == b, diff(a, b)
