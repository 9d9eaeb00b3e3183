"""Planted elasticities are found again, and sums agree with plain Python."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlake.plans import pricing, silver


def test_planted_elasticity(spark):
    rows = [("A", tier, f"s{s}", 10.0**6 * (s + 1) * price**slope, price)
            for tier, slope in (("gold", -2.0), (None, -0.5)) for s in range(4) for price in (2.0, 2.5, 4.0)]
    rows += [("A", "gold", "steady", float(u), 3.0) for u in (5, 9)] + [("C", "x", "steady", 7.0, 3.0)]
    table = spark.createDataFrame(rows, "source_client string, tier string, sku string, units double, price double")
    got = {(r.source_client, r.tier): (r.skus, r.observations, r.elasticity) for r in pricing.elasticities(table).collect()}
    assert got == {("A", "gold"): (4, 12, pytest.approx(-2)), ("A", None): (4, 12, pytest.approx(-0.5)), ("C", "x"): (0, 0, None)}


def test_sensitivity_of_landed_feeds(spark, odd_dir):
    tier = {(r.source_client, r.customer_id): r.tier for r in silver.stored(spark, odd_dir, "customers").collect()}
    valid = {(r.ord_file, r.ord_pos): r for r in silver.transactions_detail(spark, odd_dir).drop("extra_attributes").collect() if r.is_valid}
    seen = defaultdict(lambda: [0, 0])
    for i in silver.transaction_items_detail(spark, odd_dir).collect():
        record = valid.get((i.ord_file, i.ord_pos))
        if record and i.is_valid and i.quantity > 0 and i.unit_price > 0:
            who = (i.source_client, tier.get((i.source_client, record.customer_id)))
            s = seen[(who, i.sku, record.transaction_date.replace(day=1))]
            s[0] += i.quantity
            s[1] += i.quantity * i.unit_price
    skus = defaultdict(list)
    for (who, sku, _), (units, revenue) in seen.items():
        skus[(who, sku)].append(((revenue / units).quantize(Decimal("0.0001"), ROUND_HALF_UP), units))
    expected = {who: [0, 0, 0.0, 0.0] for who, _ in skus}
    for (who, _), points in skus.items():
        if len({p for p, _ in points}) > 1:
            xs, ys = [math.log(p) for p, _ in points], [math.log(u) for _, u in points]
            mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
            e = expected[who]
            e[:] = e[0] + 1, e[1] + len(points), e[2] + sum((x - mx) * (y - my) for x, y in zip(xs, ys, strict=True)), e[3] + sum((x - mx)**2 for x in xs)
    got = {(r.source_client, r.tier): (r.skus, r.observations, r.elasticity) for r in pricing.customer_price_sensitivity(spark, odd_dir).collect()}
    assert got == {w: (n, m, pytest.approx(xy / xx) if n else None) for w, (n, m, xy, xx) in expected.items()}
