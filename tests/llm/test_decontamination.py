import random

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm.decontamination import benchmark_leaks, document_leaks, tile
from tests.llm.helpers import ODD_TEXTS, documents, words


def plain_tiling(text, item, least=5):
    """Greedy string tiling straight from its definition."""
    a, b, tiles = words(text.lower()), words(item.lower()), []
    in_a, in_b = set(), set()
    while True:
        best = (0, 0, 0)
        for j in range(len(b)):
            for i in range(len(a)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and i + n not in in_a and j + n not in in_b:
                    n += 1
                if n > best[2]:
                    best = (i, j, n)
        if best[2] < least:
            return sum(t[2] for t in tiles) / max(1, len(b))
        tiles.append(best)
        in_a.update(range(best[0], best[0] + best[2]))
        in_b.update(range(best[1], best[1] + best[2]))


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_matches_the_definition(spark):
    rng = random.Random(1)
    bench = [" ".join(rng.choice("abcdefgh") + str(rng.randint(0, 3)) for _ in range(rng.randint(5, 30))) for _ in range(8)]
    texts = []
    for i in range(60):
        w = words(bench[i % 8])
        cut = rng.randint(0, len(w))
        texts.append(" ".join(["before"] * (i % 3) + w[cut:] + [f"new{i}"] * (i % 4) + w[:cut]).upper())
    got = {(r.doc_id, r.item_id): round(r.coverage, 6) for r in benchmark_leaks(documents(spark, texts), items(spark, bench)).collect()}
    want = {(i, j): round(plain_tiling(t, b), 6) for i, t in enumerate(texts) for j, b in enumerate(bench)}
    assert got == {k: v for k, v in want.items() if v >= 0.5}


def test_repeated_seeds_mark_each_word_once():
    place, seed = np.array([0, 1, 10, 11]), np.array([7, 8, 7, 8], np.uint64)
    assert tile(place, seed, np.array([7, 8], np.uint64), 5) == [(0, 0, 6)]
    assert tile(place, seed, np.array([8, 9, 9, 9, 9, 9, 7, 8], np.uint64), 5) == [(11, 0, 5), (0, 6, 6)]


def test_whole_items_in_documents_are_found(spark, data_dir):
    bench = {r.item_id: " ".join(words(r.text)) for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()}
    found = {(r.doc_id, r.item_id) for r in document_leaks(spark, data_dir).collect()}
    for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        text = f" {' '.join(words(r.text))} "
        assert {i for i, b in bench.items() if f" {b} " in text and len(b.split()) >= 5} <= {i for d, i in found if d == r.doc_id}


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS + ["x a b c d e f y", "A B C D E F"]).withColumn("seed", F.lit(1))
    bench = items(spark, [None, "", "one", "a b c d e f", "a b c d e f", "long " * 400])
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, bench).collect()} == {(d, i) for d in (5, 8, 9) for i in (3, 4)} | {(7, 5)}
    assert benchmark_leaks(docs.limit(0), bench).collect() == benchmark_leaks(docs, bench.limit(0)).collect() == []
