"""Basket mining and identity clusters agree with brute-force Python versions."""

import itertools
import math
import re
from collections import Counter, defaultdict

import duckdb

from ledgerlake.operators.graph import connected_components
from ledgerlake.plans import mining

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+\.[A-Za-z]{2,}")


def test_pairs_and_sets_match_enumeration(spark, sf_small):
    baskets = defaultdict(set)
    for r in mining.basket_items(spark, sf_small).collect():
        baskets[(r.source_client, r.basket)].add(r.sku)
    by_client = defaultdict(list)
    for (client, _), skus in baskets.items():
        by_client[client].append(skus)
    exp_sets, exp_pairs = set(), set()
    for client, bs in by_client.items():
        n = len(bs)
        s = max(20, math.ceil(n / 10000))
        counts = Counter()
        for b in bs:
            for k in (1, 2, 3):
                for combo in itertools.combinations(sorted(b), k):
                    counts[combo] += 1
        for combo, c in counts.items():
            if c >= s:
                exp_sets.add((client, combo, c))
                if len(combo) == 2:
                    lift = c * n / (counts[(combo[0],)] * counts[(combo[1],)])
                    exp_pairs.add((client, combo[0], combo[1], c, round(c / n, 9), round(lift, 9)))
    got_sets = {(r.source_client, tuple(r["items"]), r.baskets)
                for r in mining.frequent_sku_sets(spark, sf_small).collect()}
    assert got_sets == exp_sets
    got_pairs = {(r.source_client, r.sku_a, r.sku_b, r.together, round(r.support, 9), round(r.lift, 9))
                 for r in mining.product_pair_affinity(spark, sf_small).collect()}
    assert got_pairs == exp_pairs


def test_a_basket_is_one_row(spark, monkeypatch):
    # Made-up records: the second is not valid, the third has no usable item.
    txns = spark.createDataFrame([("A", "f", 1, 1), ("A", "f", 2, 0), ("A", "f", 3, 1)], "source_client string, ord_file string, ord_pos int, is_valid int")
    items = spark.createDataFrame(
        [("A", "f", 1, 1, "s2"), ("A", "f", 1, 1, "s1"), ("A", "f", 1, 1, "s2"), ("A", "f", 1, 0, "s3"), ("A", "f", 2, 1, "s1"), ("A", "f", 3, 1, None), ("A", "f", 3, 1, "")],
        "source_client string, ord_file string, ord_pos int, is_valid int, sku string")
    monkeypatch.setattr(mining.silver, "transactions_detail", lambda spark, base_dir: txns)
    monkeypatch.setattr(mining.silver, "transaction_items_detail", lambda spark, base_dir: items)
    assert [tuple(r) for r in mining.baskets(spark, "").collect()] == [("A", "f#1", ["s1", "s2"])]


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def test_identity_clusters_match_union_find(spark, odd_dir):
    con = duckdb.connect()
    rows = []
    for table, client in (("clienta_customers", "A"), ("clientc_customers", "C")):
        for cid, email in con.execute(
                f"SELECT customer_id, email FROM read_parquet('{odd_dir}/{table}.parquet') "
                "WHERE NOT coalesce(lower(customer_id) LIKE '%end of file%', false)").fetchall():
            if cid:
                rows.append((f"{client}|{cid}", email))
    parent = {n: n for n, _ in rows}
    owner = {}
    for node, email in rows:
        if email and EMAIL.fullmatch(email):
            key = email.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
            if key in owner:
                a, b = _find(parent, node), _find(parent, owner[key])
                parent[max(a, b)] = min(a, b)
            else:
                owner[key] = node
    groups = defaultdict(set)
    for n in parent:
        groups[_find(parent, n)].add(n)
    expected = {}
    for members in groups.values():
        cid = min(members)
        for m in members:
            expected[m] = (cid, len(members), len({x.split("|")[0] for x in members}))
    got = {f"{r.source_client}|{r.customer_id}": (r.cluster_id, r.cluster_size, r.clients)
           for r in mining.customer_identity_clusters(spark, odd_dir).collect()}
    assert got == expected


def test_components_follow_chains(spark):
    # Made-up chain a-k1-b-k2-c-k3-d plus an isolated node e.
    nodes = spark.createDataFrame([(x,) for x in "abcde"], "node string")
    edges = spark.createDataFrame(
        [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("c", "k3"), ("d", "k3")], "node string, key string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}
