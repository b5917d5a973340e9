import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """Nodes of a dictionary from id to (role, text) turns, counted one by one."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    out = []
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaves[node] += not children[node]
        saved[node] += (len(ids) - 1) * len(node[-1][1]) if node else 0
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(out, key=str)


def rows(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def got(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_shared_prefixes_over_several_shards(spark, monkeypatch):
    """Made-up chats: a hot opening, a hot whole conversation, and copies of all sizes."""
    monkeypatch.setattr(prefix_trie, "SHARED", 12)
    monkeypatch.setattr(prefix_trie, "SHARD", 20)
    monkeypatch.setattr(prefix_trie, "BLOCK_BITS", 3)
    rng = random.Random(6)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice("abcdé") * rng.randint(0, 2))
    chats = {i * 3: [("user", "hello")] * (i % 2) + [turn() for _ in range(rng.randint(0, 6))] for i in range(200)}
    chats |= {1000 + i: [("user", "hello"), ("assistant", "Hi!")] for i in range(60)}
    chats |= {2000: [turn() for _ in range(700)]}
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert got(prefix_trie.conversation_trie(spark.createDataFrame(rows(chats), SCHEMA), ids)) == expected(chats)


def test_odd_rows(spark):
    data = [(1, None, None, "b"), (1, 2, "user", None), (None, 0, "user", "x"), (2, 5, "", "b"), (2, 6, "user", ""), (2, 6, "user", ""), (3, 1, "user", "é " * 50_000)]
    turns = spark.createDataFrame(data, SCHEMA).withColumn("path", F.lit(1)).withColumn("upper", F.lit("clash"))
    chats = {1: [("", "b"), ("user", "")], 2: [("", "b"), ("user", ""), ("user", "")], 3: [("user", "é " * 50_000)]}
    assert got(prefix_trie.conversation_trie(turns)) == expected(chats)
    assert prefix_trie.conversation_trie(turns.limit(0)).collect() == []


def test_double_array_finds_exactly_its_children():
    rng = np.random.default_rng(7)
    trie, known = prefix_trie.DoubleArray(50), {}
    nodes = np.array([0])
    for _ in range(4):
        pairs = np.unique(np.stack([rng.choice(nodes, 60), rng.integers(0, 50, 60)]), axis=1)
        trie.add(*pairs)
        children = trie.child(*pairs)
        assert len(set(children.tolist()) | set(known.values())) == len(known) + len(children)
        known |= dict(zip(zip(*pairs.tolist()), children.tolist()))
        nodes = children
    every = np.array([(n, t) for n in [0, *known.values()] for t in range(50)])
    assert trie.child(*every.T).tolist() == [known.get((n, t), -1) for n, t in every.tolist()]
