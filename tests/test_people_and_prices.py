"""Merge suggestions, shared addresses, price history and converted revenue agree with plain Python."""

import datetime
import re
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import people, pricing, silver

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+\.[A-Za-z]{2,}")


def everyone(spark, base):
    master = [(r.source_client, r.customer_id, " ".join(x for x in (r.first_name, r.last_name) if x is not None), r.email)
              for r in silver.stored(spark, base, "customers").collect() if r.customer_id]
    ids = {r[:2] for r in master}
    signups = [(r.source_client, r.customer_id, r.customer_name, r.email) for r in spark.read.parquet(f"{base}/customer_signups.parquet").collect()]
    return master, [r for r in signups if r[1] and r[:2] not in ids], signups


def test_merge_suggestions(spark, odd_dir):
    master, new, _ = everyone(spark, odd_dir)
    groups = defaultdict(list)
    for client, cid, name, email in master + new:
        plain = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.combining(c)).lower()
        key = re.sub(r"\+[^@]*@", "@", (email or "").strip().lower(), count=1), " ".join(sorted(re.findall(r"[^\W_]+", plain)))
        if all(key):
            groups[(client, *key)].append((cid, email))
    expected = {(k[0], cid, min(g)[0], k[1], k[2], email == min(g)[1], len(g)) for k, g in groups.items() for cid, email in g if cid != min(g)[0]}
    assert expected and {tuple(r) for r in people.customer_merge_suggestions(spark, odd_dir).collect()} == expected


def test_shared_emails(spark, sf_small):
    master, _, signups = everyone(spark, sf_small)
    held = defaultdict(lambda: {"A": set(), "C": set()})
    for client, cid, _, email in master + signups:
        if cid and email and EMAIL.fullmatch(email):
            held[re.sub("[A-Z]", lambda m: m.group().lower(), email)][client].add(cid)
    expected = {(k, len(v["A"]), min(v["A"]), max(v["A"]), len(v["C"]), min(v["C"]), max(v["C"])) for k, v in held.items() if v["A"] and v["C"]}
    assert expected and {tuple(r) for r in people.cross_client_shared_emails(spark, sf_small).collect()} == expected


def test_price_history(spark, sf_small):
    def key(r):
        return r.source_client, r.ord_file, r.ord_pos

    months = {key(r): r.transaction_date and r.transaction_date.replace(day=1) for r in silver.transactions_detail(spark, sf_small).drop("extra_attributes").collect()}
    sold = defaultdict(list)
    for r in silver.transaction_items_detail(spark, sf_small).filter("is_valid = 1").collect():
        sold[r.source_client, r.sku, months[key(r)]].append(r.unit_price)
    catalog = {(r.source_client, r.sku): r.unit_price for r in silver.stored(spark, sf_small, "products").collect()}
    expected = set()
    for k, prices in sold.items():
        prices.sort()
        at = [prices[-(-q * len(prices) // 4) - 1] for q in (1, 2, 3)]
        price = catalog.get(k[:2])
        sides = (None, None) if price is None else (sum(p < price for p in prices), sum(p > price for p in prices))
        expected.add((*k, len(prices), prices[0], *at, prices[-1], price, *sides))
    assert {tuple(r) for r in pricing.item_price_history(spark, sf_small).collect()} == expected


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_converted_revenue(spark, request, folder):
    base = request.getfixturevalue(folder)
    rates = defaultdict(dict)
    for r in spark.read.parquet(f"{base}/exchange_rates.parquet").collect():
        rates[r.currency][r.rate_date] = r.usd_rate
    out = defaultdict(lambda: [0, 0, Decimal(0)])
    rows = silver.stored(spark, base, "transactions").filter("is_valid = 1").withColumn("record", F.to_json("extra_attributes"))
    for r in rows.select("source_client", "transaction_date", "payment_amount", "record").collect():
        if r.source_client == "A":
            amount = re.search(r"<Payment\b.*?(<Amount\b[^>]*>)", r.record, re.S).group(1)
            found = re.search(r'currency=\\"([^"\\]*)\\"', amount)
            codes = [found.group(1)] if found else []
        else:
            codes = [c for c in re.findall(r'"currency":"([^"]*)"', r.record) if c.strip()]
        code = (codes or ["USD"])[0].strip().upper() or "USD"
        day = r.transaction_date
        while code != "USD" and day not in rates[code] and day > datetime.date(2022, 1, 1):
            day -= datetime.timedelta(days=1)
        rate = Decimal(1) if code == "USD" else rates[code].get(day)
        total = out[r.source_client, r.transaction_date.replace(day=1)]
        total[0] += 1
        total[1] += rate is None
        total[2] += r.payment_amount * (rate or 0)
    expected = {(*k, n, missing, usd.quantize(Decimal("0.1"), ROUND_HALF_UP)) for k, (n, missing, usd) in out.items()}
    assert {tuple(r) for r in pricing.revenue_in_reporting_currency(spark, base).collect()} == expected
