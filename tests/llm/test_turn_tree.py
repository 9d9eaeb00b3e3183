"""Every node of the conversation tree equals one counted by brute force."""

import hashlib
import random

from ledgerlake.llm import turn_tree


def slow_tree(conversations):
    """``conversations``: id to list of (role, text)."""
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [c for c in nodes if len(c) == len(node) + 1 and c[:-1] == node] for node in nodes}

    def below(node):
        return [node] + [x for c in children[node] for x in below(c)]

    out = []
    for node, members in nodes.items():
        under = below(node)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        out.append((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children[node]),
                    sum(not children[x] for x in under), sum((len(nodes[x]) - 1) * len(x[-1][1]) for x in under if x),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def rows_of(conversations):
    return [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def check(spark, conversations):
    rows = rows_of(conversations)
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = turn_tree.conversation_tree(turns, ids)
    assert sorted(map(tuple, got.collect()), key=repr) == slow_tree(conversations)


def test_tree_matches_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    texts = ["", "yes", "no", "é", "tell me more", "𝄞 note", "a:b"]
    conversations = {c: [(rng.choice(("user", "bot")), rng.choice(texts)) for _ in range(rng.randrange(6))] for c in rng.sample(range(-50, 5000), 600)}
    conversations |= {c: [("user", "hello"), ("bot", "hello")] for c in range(6000, 6400)}  # a hot one
    conversations[7000] = [("user", "hello"), *[("bot", "again")] * 700]
    check(spark, conversations)
    monkeypatch.setattr(turn_tree, "SHARD_TURNS", 150)  # many ranges, also within one beginning
    monkeypatch.setattr(turn_tree, "PIECE_IDS", 7)
    check(spark, conversations)


def test_one_conversation_and_none(spark):
    check(spark, {3: []})
    check(spark, {3: [("user", "hi")]})
    turns = spark.createDataFrame([(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    assert turn_tree.conversation_tree(turns).count() == 0


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, "first"), (1, 2, "user", None), (1, 2, "user", None), (2, 0, "", "first"), (2, 5, "user", ""), (2, 9, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = slow_tree({c: [("", "first"), ("user", ""), ("user", "")] for c in (1, 2)})
    assert sorted(map(tuple, turn_tree.conversation_tree(turns).collect()), key=repr) == expected


def test_median_insertion_keeps_siblings_shallow():
    tree = turn_tree.TurnTree()
    ends = tree.insert_sorted([[i] for i in range(1023)])
    assert [tree.turn[e] for e in ends] == list(range(1023))
    deepest, level = 0, [tree.next[0]]
    while level:
        deepest += 1
        level = [n for node in level for n in (tree.less[node], tree.more[node]) if n]
    assert deepest == 10
