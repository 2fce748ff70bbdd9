"""Each query with a reference statement returns the same rows as DuckDB
running that statement, on the clean smallest tables and on the dirty copy
(NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from churnlens.plans import queries
from churnlens.plans.reference_sql import reference_sql
from tests.helpers import assert_same_rows, duck

REFERENCE = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    got = [tuple(r) for r in getattr(queries, name)(spark, path).collect()]
    assert_same_rows(got, duck(path, REFERENCE[name]))
