"""Every check with reference SQL returns exactly the SQL's rows at sf0.01."""

from __future__ import annotations

import pytest

from fleetwatch.operators import sql as reference_sql
from fleetwatch.plans import runs
from tests.oracle import compare

NAMES = sorted(reference_sql.load_all())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(runs, name)(spark, sf001)
    compare(df, sf001, reference_sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    df = getattr(runs, name)(spark, odd)
    compare(df, odd, reference_sql.load(name))
