"""Repeated charges equal a plain grouping of whole records."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

from ledgerlake.plans import silver
from ledgerlake.plans.double_charges import repeated_charges, suspected_double_charges


def slow_charges(transactions, items):
    baskets = defaultdict(Counter)
    for r in items:
        baskets[r.source_client, r.ord_file, r.ord_pos][r.sku, r.quantity, r.unit_price] += 1
    groups = defaultdict(list)
    for r in transactions:
        if r.is_valid == 1:
            basket = frozenset(baskets[r.source_client, r.ord_file, r.ord_pos].items())
            groups[r.source_client, r.customer_id, r.transaction_date, r.payment_amount, basket].append(r.transaction_id)
    return {(k[0], min(ids), *k[1:4], len(ids), k[3] * (len(ids) - 1)) for k, ids in groups.items() if len(ids) > 1}


def test_made_up_charges(spark):
    day, other = date(2024, 1, 1), date(2024, 1, 2)
    rows = [("A", f"t{i}", "c", day, Decimal("5.0"), 1, "f", i) for i in range(8)] + [
        ("A", "u1", "c", other, Decimal("5.0"), 1, "f", 20), ("A", "u2", "c", day, Decimal("5.0"), 0, "f", 21), ("C", "t0", "c", day, Decimal("5.0"), 1, "f", 0),
        ("A", "n2", "d", day, Decimal("1.0"), 1, "f", 30), ("A", "n1", "d", day, Decimal("1.0"), 1, "g", 30)]
    a, b, empty = ("a", Decimal(1), Decimal("2.0")), ("b", Decimal(1), None), (None, None, None)
    held = {0: [a, b], 1: [b, a], 2: [a, a, b], 3: [a, b, b], 4: [empty], 5: [empty], 6: [], 7: [a, b], 20: [a, b], 21: [a, b]}
    transactions = spark.createDataFrame(rows, "source_client string, transaction_id string, customer_id string, transaction_date date, payment_amount decimal(12,1), is_valid int, ord_file string, ord_pos int")
    items = spark.createDataFrame([("A", "f", pos, *item) for pos, basket in held.items() for item in basket],
                                  "source_client string, ord_file string, ord_pos int, sku string, quantity decimal(38,0), unit_price decimal(12,1)")
    got = {tuple(r)[:2] + (r.charges, r.excess_amount) for r in repeated_charges(transactions, items).collect()}
    assert got == {("A", "t0", 3, Decimal("10.0")), ("A", "t4", 2, Decimal("5.0")), ("A", "n1", 2, Decimal("1.0"))}


def test_landed_charges(spark, sf_small):
    transactions = silver.transactions_detail(spark, sf_small).drop("extra_attributes").collect()
    expected = slow_charges(transactions, silver.transaction_items_detail(spark, sf_small).collect())
    assert {tuple(r) for r in suspected_double_charges(spark, sf_small).collect()} == expected
