"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from postclusters.plans import jobs
from postclusters.reference_sql import reference_sql, reference_sql_files
from postclusters.streaming import jobs as stream_jobs
from tests.conftest import duck_for, normalize

NAMES = sorted(reference_sql_files())


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    df = job(name)(spark, folder)
    got = normalize(df.collect())
    rel = duck_for(folder).execute(reference_sql(name))
    assert df.columns == [d[0] for d in rel.description]
    assert got == normalize(rel.fetchall())
