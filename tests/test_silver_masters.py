"""Silver tables built from the CSV feeds agree with reference SQL run in DuckDB."""

import pytest

from ledgerlake.plans import silver
from ledgerlake.plans.oracle import reference_sql
from ledgerlake.schemas import CSV_FEEDS
from tests.helpers import duck, duck_rows, rows_of

JOBS = {
    "silver_customers": silver.silver_customers,
    "silver_products": silver.silver_products,
    "silver_orders": silver.silver_orders,
    "silver_payments": silver.silver_payments,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    df = JOBS[name](spark, base)
    cols = [c for c in df.columns if c != "extra_attributes"]
    con = duck(base, list(CSV_FEEDS))
    expected = duck_rows(con, f"SELECT {', '.join(cols)} FROM ({reference_sql(name)})")
    got = rows_of(df, cols)
    assert len(got) == len(expected)
    assert got == expected
