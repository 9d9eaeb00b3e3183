"""Star contraction labels chains, hubs and odd links as union-find does."""

from ledgerlake.operators.graph import component_labels


def test_long_chain_hub_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(300)]
    hub = [(1000, 1000 + i) for i in range(1, 200)]
    odd = [(5000, 5000), (None, 3), (6001, 6000), (6000, 6001), (6001, 6000)]
    got = {r.node: r.component for r in component_labels(spark.createDataFrame(chain + hub + odd, "u long, v long")).collect()}
    expected = {i: 0 for i in range(1, 301)} | {1000 + i: 1000 for i in range(1, 200)} | {6001: 6000}
    assert got == expected


def test_no_links(spark):
    assert component_labels(spark.createDataFrame([], "u long, v long")).count() == 0
