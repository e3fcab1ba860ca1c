"""Every job with reference SQL returns the same rows as that SQL (DuckDB)."""

from __future__ import annotations

import pytest

from portolan.plans import answer_jobs, audit_jobs, document_jobs, model_jobs, project_jobs, reference_sql, refresh
from portolan.streaming import jobs as streams
from tests.compare import duckdb_rows, normalize, same_rows

MODULES = (project_jobs, document_jobs, audit_jobs, answer_jobs, model_jobs, refresh, streams)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, name, folder):
    import os

    from tests.conftest import data_root

    root = os.path.join(data_root(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    df = job(name)(spark, root)
    cols, expected = duckdb_rows(root, reference_sql.query(name))
    assert df.columns == cols
    actual = df.collect()
    assert same_rows(actual, expected), (normalize(actual)[:5], normalize(expected)[:5])
