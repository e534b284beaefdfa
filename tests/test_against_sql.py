"""Each query with reference SQL returns the same rows as DuckDB running
that SQL over the same tables, on a small extract and on the extract
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from starledger.plans import baskets, cleaning, customers, forecast, quality, reports, star, unify, views
from starledger.plans.sql import available, reference_sql
from tests.compare import compare_with_sql

QUERIES = {}
for module in (star, views, reports, forecast, unify, quality, customers, baskets, cleaning):
    for name in available():
        if hasattr(module, name):
            QUERIES[name] = getattr(module, name)

# Ranking queries cut at a rank; ties at the cut are broken by name, so
# the whole output is determined and compared exactly.
NAMES = sorted(QUERIES)


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, extract, name):
    source_dir = os.path.join(data_dir, extract)
    if not os.path.isdir(source_dir):
        pytest.skip(f"{extract} is not available")
    df = QUERIES[name](spark, source_dir)
    compare_with_sql(df, reference_sql(name), source_dir, rel=1e-7, abs_=1e-4)
