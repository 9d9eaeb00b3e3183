"""Physical plans of the core jobs stay on the JVM and never gather records into one task."""

import pytest

from ledgerlake.plans import analytics, bronze, gold, silver, store

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = {
    "silver_customers": silver.silver_customers,
    "silver_orders": silver.silver_orders,
    "silver_payments": silver.silver_payments,
    "silver_transactions": silver.silver_transactions,
    "silver_transaction_items": silver.silver_transaction_items,
    "product_sales_summary": gold.product_sales_summary,
    "customer_360": analytics.customer_360,
    "xml_records": bronze.xml_records,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def unstored(monkeypatch):
    """Silver jobs return the rows that they would store."""
    monkeypatch.setattr(store, "replace_table", lambda df, *args, **kwargs: df)


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n.startswith("silver_")))
def test_plan_of_what_is_stored(spark, sf_tiny, unstored, name):
    plan = _plan(JOBS[name](spark, sf_tiny))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_duplicates_are_flagged_without_moving_the_records(spark, sf_tiny, unstored):
    rows = silver.silver_transactions(spark, sf_tiny)
    rows.collect()  # settles the adaptive plan
    assert "extra_attributes" in rows.columns
    final = _plan(rows).split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final and "Exchange hashpartitioning" not in final


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_and_no_single_partition(spark, sf_tiny, name):
    plan = _plan(JOBS[name](spark, sf_tiny))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_first_rows_prune_unused_columns(spark, sf_tiny, unstored):
    plan = _plan(silver.silver_orders(spark, sf_tiny).select("order_id", "customer_id"))
    schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("order_status" not in s and "channel" not in s for s in schemas)
