import os
import random
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm import jaccard
from cardwatch.llm.graph import connected_components
from tests.llm.helpers import ODD_TEXTS, documents, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    w = words((text or "").translate(LOWER))
    if len(w) < 5:
        return {tuple(w)} if w else set()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def expected(texts):
    """Compare each document with all that share a shingle."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            if 100 * len(s & sets[j]) >= 80 * len(s | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in texts}


def got(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_all_documents(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        assert got(jaccard.document_components(spark, folder)) == expected({r.doc_id: r.text for r in docs.collect()})


def near_copies(n, seed=3):
    """Copies of one text, each with a few words changed, so that only some pairs are similar."""
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(150)]
    out = []
    for i in range(n):
        copy = list(base)
        for at in rng.sample(range(150), rng.randint(0, 6)):
            copy[at] = f"x{i}-{at}"
        out.append(" ".join(copy))
    return out


def test_chains_of_near_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 25)
    texts = dict(enumerate(ODD_TEXTS + near_copies(120) + ["The SAME five words here", "the same five words here"]))
    docs = documents(spark, list(texts.values())).withColumn("bucket", F.lit("clash"))
    assert got(jaccard.similar_components(docs)) == expected(texts)
    assert got(jaccard.similar_components(docs.limit(0))) == {}


def test_tree_finds_every_allowed_partner():
    rng = np.random.default_rng(5)
    base = rng.poisson(3, (40, jaccard.GROUPS))
    points = np.abs(np.repeat(base, 30, axis=0) + rng.integers(-1, 2, (1200, jaccard.GROUPS)) * (rng.random((1200, 1)) < 0.5))
    tree = jaccard.CountTree(points)
    for p in points[::100]:
        bound = np.minimum(points, p).sum(axis=1)
        want = np.flatnonzero(bound >= jaccard.least_overlap(p.sum(), points.sum(axis=1)))
        assert sorted(tree.partners(p)[0]) == sorted(want)


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    rows = connected_components(edges.unionByName(spark.createDataFrame([(1000, 1001)], "a long, b long"))).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(1, 300)}, 1001: 1000}


def test_hashing_a_long_text_takes_bounded_memory():
    """50 MB of made-up words, and one word of 5 MB, in a process of its own."""
    code = """
import numpy as np, resource
from cardwatch.llm.text import hashed_words
data = np.frombuffer(b"word " * 10_000_000 + b"x" * 5_000_000, dtype=np.uint8)
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
hashes = hashed_words(data, np.array([0, len(data)]))[0]
assert len(hashes) == 10_000_001 and len(set(hashes[:-1:1000].tolist())) == 1
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    used = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert int(used.stdout) < 900


def test_fine_counts_bound_the_overlap():
    rng = np.random.default_rng(9)
    for n in (10, 300, 3000):
        a = np.unique(rng.integers(0, 1 << jaccard.HASH_BITS, n))
        b = np.unique(np.append(a[: n // 2], rng.integers(0, 1 << jaccard.HASH_BITS, n)))
        counts = [np.bincount(x >> (jaccard.HASH_BITS - k), minlength=1 << k) for x in (a, b) for k in [int(jaccard.fine_groups(np.array([len(x)]))[0])]]
        assert n // 2 <= jaccard.fine_overlap(*counts) < 0.9 * n or n == 10
