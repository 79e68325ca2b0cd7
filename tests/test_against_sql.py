"""Each query with a SQL statement of its result gives the same rows."""

from __future__ import annotations

import pytest

from touchline import jobs
from touchline.plans import reference_sql

from .compare import diff, spark_rows, sql_rows

CASES = sorted(reference_sql.STATEMENTS)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    cols = df.columns
    got = spark_rows(df, cols)
    want = sql_rows(data_dir, reference_sql.STATEMENTS[name], cols)
    assert got == want, diff(got, want)
