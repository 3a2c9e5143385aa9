"""Every query with a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import pytest

from shopfloor import queries as Q
from shopfloor import queries_sql as S
from tests.conftest import assert_same_rows, duck, sf_dir

NAMES = sorted(
    n for n in dir(Q)
    if not n.startswith("_") and callable(getattr(Q, n)) and S.statement(n) is not None
)

@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_query_matches_statement(spark, name, folder):
    path = sf_dir(folder)
    cols, rows = duck(path, S.statement(name))
    assert_same_rows(getattr(Q, name)(spark, path), cols, rows)
