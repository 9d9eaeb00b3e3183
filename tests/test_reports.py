"""Reports agree with independent DuckDB SQL run over the same silver tables.

Spark writes the six silver tables once; each report is then restated in SQL over
those files, so these tests check report logic separately from the silver jobs.
"""

import os
import tempfile

import duckdb
import pytest

from ledgerlake.plans import analytics, gold, silver
from tests.helpers import duck_rows, rows_of

SQL = {
    "revenue_overview": (gold.revenue_overview, """
        SELECT source_client, date_trunc('month', transaction_date)::DATE AS month, count(*) AS transaction_count,
               sum(payment_amount) AS total_revenue,
               round(sum(payment_amount)::DECIMAL(38,6) / count(*), 2)::DECIMAL(14,2) AS avg_order_value
        FROM transactions WHERE is_valid = 1 GROUP BY ALL"""),
    "product_sales_summary": (gold.product_sales_summary, """
        SELECT i.source_client, i.sku, p.product_name, p.category, sum(quantity), sum(quantity * i.unit_price)
        FROM transaction_item i LEFT JOIN products p ON i.sku = p.sku AND i.source_client = p.source_client
        WHERE i.is_valid = 1 GROUP BY ALL"""),
    "refund_summary": (gold.refund_summary, """
        SELECT source_client, count(*), sum(CASE WHEN status = 'REFUNDED' THEN 1 ELSE 0 END),
               sum(CASE WHEN status = 'REFUNDED' THEN amount ELSE 0 END)
        FROM payments WHERE is_valid = 1 GROUP BY ALL"""),
    "monthly_net_revenue": (analytics.monthly_net_revenue, """
        WITH g AS (SELECT source_client, date_trunc('month', transaction_date)::DATE AS month,
                          sum(payment_amount) AS gross FROM transactions WHERE is_valid = 1 GROUP BY ALL),
             r AS (SELECT o.source_client, date_trunc('month', o.order_date)::DATE AS month, sum(p.amount) AS refunds
                   FROM payments p JOIN orders o ON p.order_id = o.order_id AND o.source_client = p.source_client
                   WHERE p.is_valid = 1 AND p.status = 'REFUNDED' AND o.order_date IS NOT NULL GROUP BY ALL)
        SELECT coalesce(g.source_client, r.source_client), coalesce(g.month, r.month),
               coalesce(gross, 0), coalesce(refunds, 0), coalesce(gross, 0) + coalesce(refunds, 0)
        FROM g FULL JOIN r ON g.source_client = r.source_client AND g.month = r.month"""),
    "revenue_by_tier": (analytics.revenue_by_tier, """
        SELECT t.source_client, c.tier, count(*), sum(payment_amount), count(DISTINCT t.customer_id)
        FROM transactions t LEFT JOIN customers c ON t.source_client = c.source_client AND t.customer_id = c.customer_id
        WHERE t.is_valid = 1 GROUP BY ALL"""),
    "revenue_by_channel": (analytics.revenue_by_channel, """
        SELECT date_trunc('month', transaction_date)::DATE, o.order_channel, count(*), sum(payment_amount)
        FROM transactions t LEFT JOIN orders o ON t.order_id = o.order_id AND o.source_client = 'A'
        WHERE t.is_valid = 1 AND t.source_client = 'A' GROUP BY ALL"""),
    "top_customers_by_revenue": (analytics.top_customers_by_revenue, """
        WITH p AS (SELECT source_client, customer_id, sum(payment_amount) AS rev, count(*) AS n
                   FROM transactions WHERE is_valid = 1 AND customer_id IS NOT NULL GROUP BY ALL)
        SELECT * FROM (SELECT source_client, row_number() OVER (PARTITION BY source_client
                         ORDER BY rev DESC, customer_id) AS rank, customer_id, rev, n FROM p) WHERE rank <= 10"""),
    "transaction_item_reconciliation": (analytics.transaction_item_reconciliation, """
        SELECT t.source_client, t.transaction_id, t.payment_amount, count(i.transaction_id),
               sum(i.quantity * i.unit_price), t.payment_amount - sum(i.quantity * i.unit_price),
               CASE WHEN count(i.transaction_id) = 0 THEN 'no_items'
                    WHEN t.payment_amount - sum(i.quantity * i.unit_price) = 0 THEN 'match' ELSE 'mismatch' END
        FROM transactions t LEFT JOIN transaction_item i
          ON t.source_client = i.source_client AND t.transaction_id = i.transaction_id
        WHERE t.is_valid = 1 GROUP BY t.source_client, t.transaction_id, t.payment_amount"""),
    "order_payment_reconciliation": (analytics.order_payment_reconciliation, """
        WITH t AS (SELECT order_id, sum(payment_amount) AS ta FROM transactions
                   WHERE is_valid = 1 AND source_client = 'C' GROUP BY ALL),
             p AS (SELECT order_id, sum(CASE WHEN status = 'SETTLED' THEN amount END) AS s,
                          sum(CASE WHEN status = 'REFUNDED' THEN amount END) AS r, count(*) AS n
                   FROM payments WHERE is_valid = 1 GROUP BY ALL)
        SELECT coalesce(t.order_id, p.order_id), ta, s, r, coalesce(n, 0),
               CASE WHEN ta IS NULL THEN 'no_transaction' WHEN s IS NULL THEN 'no_payment'
                    WHEN s = ta THEN 'match' ELSE 'mismatch' END
        FROM t FULL JOIN p ON t.order_id = p.order_id
        WHERE coalesce(t.order_id, p.order_id) IS NOT NULL AND coalesce(t.order_id, p.order_id) <> ''"""),
    "customer_360": (analytics.customer_360, """
        SELECT c.source_client, c.customer_id, c.tier, c.is_email_valid, c.is_active, c.is_valid,
          (SELECT count(*) FROM orders o WHERE o.source_client = c.source_client AND o.customer_id = c.customer_id),
          (SELECT count(*) FROM transactions t WHERE t.is_valid = 1 AND t.source_client = c.source_client AND t.customer_id = c.customer_id),
          (SELECT sum(payment_amount) FROM transactions t WHERE t.is_valid = 1 AND t.source_client = c.source_client AND t.customer_id = c.customer_id),
          (SELECT min(transaction_date) FROM transactions t WHERE t.is_valid = 1 AND t.source_client = c.source_client AND t.customer_id = c.customer_id),
          (SELECT max(transaction_date) FROM transactions t WHERE t.is_valid = 1 AND t.source_client = c.source_client AND t.customer_id = c.customer_id),
          (SELECT sum(p.amount) FROM payments p JOIN orders o ON p.order_id = o.order_id AND o.source_client = p.source_client
            WHERE p.is_valid = 1 AND p.status = 'REFUNDED' AND o.source_client = c.source_client AND o.customer_id = c.customer_id)
        FROM customers c"""),
    "refund_rate_by_month": (analytics.refund_rate_by_month, """
        WITH o AS (SELECT order_id, date_trunc('month', order_date)::DATE AS month FROM orders
                   WHERE source_client = 'C' AND is_valid = 1 AND order_date IS NOT NULL),
             p AS (SELECT order_id, count(*) AS n, sum(CASE WHEN status = 'REFUNDED' THEN 1 ELSE 0 END) AS nr,
                          sum(CASE WHEN status = 'REFUNDED' THEN amount END) AS ra FROM payments WHERE is_valid = 1 GROUP BY ALL)
        SELECT month, count(*), count(*) FILTER (WHERE n > 0), count(*) FILTER (WHERE nr > 0), coalesce(sum(ra), 0),
               CASE WHEN count(*) FILTER (WHERE n > 0) > 0
                    THEN (count(*) FILTER (WHERE nr > 0))::DOUBLE / count(*) FILTER (WHERE n > 0) END
        FROM o LEFT JOIN p USING (order_id) GROUP BY month"""),
    "email_domain_quality": (analytics.email_domain_quality, """
        SELECT source_client, CASE WHEN strpos(email, '@') > 0 THEN lower(split_part(email, '@', -1)) END AS d,
               count(*), count(*) FILTER (WHERE is_email_valid), count(*) FILTER (WHERE NOT is_email_valid)
        FROM customers WHERE email IS NOT NULL AND email <> '' GROUP BY ALL"""),
    "catalog_price_deviation": (analytics.catalog_price_deviation, """
        SELECT i.source_client, i.sku, p.unit_price, count(*), count(*) FILTER (WHERE i.unit_price <> p.unit_price),
               min(i.unit_price), max(i.unit_price),
               avg(CASE WHEN p.unit_price <> 0 THEN i.unit_price::DOUBLE / p.unit_price::DOUBLE END)
        FROM transaction_item i JOIN products p ON i.source_client = p.source_client AND i.sku = p.sku
        WHERE i.is_valid = 1 AND p.unit_price IS NOT NULL GROUP BY ALL"""),
    "late_arrival_report": (None, None),
    "rolling_revenue_7d": (analytics.rolling_revenue_7d, """
        WITH d AS (SELECT source_client, transaction_date AS day, count(*) AS n, sum(payment_amount) AS rev
                   FROM transactions WHERE is_valid = 1 GROUP BY ALL),
             b AS (SELECT source_client, min(day) AS lo, max(day) AS hi FROM d GROUP BY ALL),
             s AS (SELECT source_client, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM b),
             f AS (SELECT s.source_client, s.day, coalesce(n, 0) AS n, coalesce(rev, 0) AS rev FROM s LEFT JOIN d USING (source_client, day))
        SELECT source_client, day, n, rev, sum(rev) OVER (PARTITION BY source_client ORDER BY day
               RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) FROM f"""),
    "customer_cohort_retention": (analytics.customer_cohort_retention, """
        WITH a AS (SELECT DISTINCT source_client, customer_id, date_trunc('month', transaction_date)::DATE AS m
                   FROM transactions WHERE is_valid = 1 AND customer_id IS NOT NULL),
             c AS (SELECT source_client, customer_id, min(m) AS cohort FROM a GROUP BY ALL),
             sz AS (SELECT source_client, cohort, count(*) AS size FROM c GROUP BY ALL)
        SELECT a.source_client, c.cohort, datediff('month', c.cohort, a.m), any_value(size), count(*),
               count(*)::DOUBLE / any_value(size)
        FROM a JOIN c USING (source_client, customer_id) JOIN sz USING (source_client, cohort) GROUP BY ALL"""),
    "payment_method_mix": (analytics.payment_method_mix, """
        WITH g AS (SELECT source_client, date_trunc('month', transaction_date)::DATE AS m, payment_method,
                          count(*) AS n, sum(payment_amount) AS rev
                   FROM transactions WHERE is_valid = 1 GROUP BY ALL)
        SELECT source_client, m, payment_method, n, rev,
               n::DOUBLE / sum(n) OVER (PARTITION BY source_client, m) FROM g"""),
    "order_status_summary": (analytics.order_status_summary, """
        SELECT source_client, order_status, count(*), count(*) FILTER (WHERE is_valid = 0), count(order_date)
        FROM orders GROUP BY ALL"""),
    "currency_mix_report": (analytics.currency_mix_report, """
        SELECT 'payments', source_client, currency, count(*), sum(amount) FROM payments WHERE is_valid = 1 GROUP BY ALL
        UNION ALL
        SELECT 'products', source_client, currency, count(*), sum(unit_price) FROM products GROUP BY ALL"""),
    "repeat_purchase_rate": (analytics.repeat_purchase_rate, """
        WITH p AS (SELECT source_client, customer_id, count(*) AS n FROM transactions
                   WHERE is_valid = 1 AND customer_id IS NOT NULL GROUP BY ALL)
        SELECT source_client, count(*), count(*) FILTER (WHERE n >= 2),
               (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*), max(n)::DOUBLE / sum(n)
        FROM p GROUP BY ALL"""),
    "inactive_customer_activity": (analytics.inactive_customer_activity, """
        SELECT c.source_client, c.customer_id, count(*), sum(payment_amount), max(transaction_date)
        FROM customers c JOIN transactions t ON c.source_client = t.source_client AND c.customer_id = t.customer_id
        WHERE c.is_active = 0 AND t.is_valid = 1 GROUP BY ALL"""),
    "cross_client_email_matches": (analytics.cross_client_email_matches, """
        SELECT lower(a.email), a.customer_id, c.customer_id
        FROM customers a JOIN customers c ON lower(a.email) = lower(c.email)
        WHERE a.source_client = 'A' AND c.source_client = 'C' AND a.is_email_valid AND c.is_email_valid"""),
    "revenue_growth_mom": (analytics.revenue_growth_mom, """
        WITH r AS (SELECT source_client, date_trunc('month', transaction_date)::DATE AS month,
                          sum(payment_amount) AS rev FROM transactions WHERE is_valid = 1 GROUP BY ALL)
        SELECT r.source_client, r.month, r.rev, p.rev, r.rev - p.rev,
               CASE WHEN p.rev <> 0 THEN (r.rev - p.rev)::DOUBLE / p.rev::DOUBLE END
        FROM r LEFT JOIN r p ON p.source_client = r.source_client AND p.month + INTERVAL 1 MONTH = r.month"""),
    "monthly_revenue_pivot": (analytics.monthly_revenue_pivot, """
        WITH r AS (SELECT source_client, date_trunc('month', transaction_date)::DATE AS month,
                          sum(payment_amount) AS rev FROM transactions WHERE is_valid = 1 GROUP BY ALL)
        SELECT month, sum(rev) FILTER (WHERE source_client = 'A'), sum(rev) FILTER (WHERE source_client = 'C'),
               sum(rev) FROM r GROUP BY month"""),
    "top_products_per_month": (analytics.top_products_per_month, """
        WITH t AS (SELECT source_client, transaction_id, date_trunc('month', transaction_date)::DATE AS month
                   FROM transactions WHERE NOT list_contains(anomaly_reason, 'duplicate_transaction_id')
                   AND transaction_date IS NOT NULL),
             s AS (SELECT t.source_client, month, sku, sum(quantity * unit_price) AS rev, sum(quantity) AS units
                   FROM transaction_item i JOIN t ON i.source_client = t.source_client AND i.transaction_id = t.transaction_id
                   WHERE i.is_valid = 1 GROUP BY ALL)
        SELECT * FROM (SELECT source_client, month, row_number() OVER (PARTITION BY source_client, month
                       ORDER BY rev DESC, sku) AS rank, sku, rev, units FROM s) WHERE rank <= 5"""),
    "category_revenue_rollup": (analytics.category_revenue_rollup, """
        WITH p AS (SELECT i.source_client, i.sku, pr.category, sum(quantity) AS u, sum(quantity * i.unit_price) AS r
                   FROM transaction_item i LEFT JOIN products pr ON i.source_client = pr.source_client AND i.sku = pr.sku
                   WHERE i.is_valid = 1 GROUP BY ALL)
        SELECT CASE grouping(source_client, category, sku) WHEN 0 THEN 'sku' WHEN 1 THEN 'category'
                    WHEN 3 THEN 'client' ELSE 'all' END, source_client, category, sku, sum(u), sum(r)
        FROM p GROUP BY ROLLUP (source_client, category, sku)"""),
    "shared_email_customers": (analytics.shared_email_customers, """
        SELECT source_client, lower(email), count(DISTINCT customer_id), min(customer_id), max(customer_id)
        FROM customers WHERE is_email_valid AND customer_id IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT customer_id) > 1"""),
}
SQL.pop("late_arrival_report")


@pytest.fixture(scope="module")
def silver_files(spark, sf_small):
    root = tempfile.mkdtemp(prefix="silver-")
    jobs = {"customers": silver.silver_customers, "products": silver.silver_products,
            "orders": silver.silver_orders, "transactions": silver.silver_transactions,
            "transaction_item": silver.silver_transaction_items, "payments": silver.silver_payments}
    con = duckdb.connect()
    for name, job in jobs.items():
        path = os.path.join(root, name)
        job(spark, sf_small).drop("extra_attributes").write.parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, sf_small, silver_files, name):
    job, sql = SQL[name]
    df = job(spark, sf_small)
    got = rows_of(df)
    expected = duck_rows(silver_files, sql)
    assert len(got) == len(expected)
    assert got == expected


def test_high_value_uses_nearest_rank(spark, sf_small, silver_files):
    import math
    amounts = {}
    for c, a in silver_files.execute(
            "SELECT source_client, payment_amount FROM transactions WHERE is_valid = 1 AND payment_amount IS NOT NULL").fetchall():
        amounts.setdefault(c, []).append(a)
    p99 = {c: sorted(v)[math.ceil(0.99 * len(v)) - 1] for c, v in amounts.items()}
    got = analytics.high_value_transactions(spark, sf_small).collect()
    assert {r.source_client: r.p99 for r in got} == p99
    assert len(got) == sum(sum(1 for a in v if a >= p99[c]) for c, v in amounts.items())


def test_sketches_within_bounds(spark, sf_small, silver_files):
    import math

    from ledgerlake.plans import sketches
    exact = dict(((c, m), n) for c, m, n in silver_files.execute(
        "SELECT source_client, date_trunc('month', transaction_date)::DATE, count(DISTINCT customer_id) "
        "FROM transactions WHERE is_valid = 1 GROUP BY ALL").fetchall())
    est = {(r.source_client, r.month): r.customers_estimate
           for r in sketches.approx_distinct_customers_monthly(spark, sf_small).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    amounts = {}
    for c, a in silver_files.execute(
            "SELECT source_client, payment_amount FROM transactions WHERE is_valid = 1 AND payment_amount IS NOT NULL").fetchall():
        amounts.setdefault(c, []).append(a)
    for r in sketches.approx_amount_quantiles(spark, sf_small).collect():
        v = sorted(amounts[r.source_client])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(rank - target) <= 0.01 * n for rank in ranks)
    units = {}
    for c, sku, q in silver_files.execute(
            "SELECT source_client, sku, sum(quantity) FROM transaction_item "
            "WHERE is_valid = 1 AND sku IS NOT NULL AND quantity > 0 GROUP BY ALL").fetchall():
        units[(c, sku)] = q
    totals = {}
    for (c, _), q in units.items():
        totals[c] = totals.get(c, 0) + q
    hh = {(r.source_client, r.sku): r.est_units for r in sketches.heavy_hitter_skus(spark, sf_small).collect()}
    for k, q in units.items():
        q, total = float(q), float(totals[k[0]])
        if q >= total * 0.01:
            assert k in hh and abs(hh[k] - q) <= 0.001 * total
        if q < total * 0.005:
            assert k not in hh
