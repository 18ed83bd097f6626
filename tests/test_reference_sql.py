"""Each query with reference SQL returns the rows the SQL states, on two data sets."""

from __future__ import annotations

import pytest

from deliverylens.operators.sql import reference_sql, reference_sql_names
from deliverylens.plans import jobs

from .compare import assert_same_rows


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, dataset, name):
    source_dir = request.getfixturevalue(dataset)
    df = getattr(jobs, name)(spark, source_dir)
    assert_same_rows(df, source_dir, reference_sql(name))
