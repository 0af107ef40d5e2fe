"""Every query with reference SQL returns exactly the SQL's rows at sf0.01."""

from __future__ import annotations

import pytest

from encore import jobs
from encore.sqlref import all_reference_sql
from tests.compare import assert_same

CASES = sorted(all_reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sql, sf001)
