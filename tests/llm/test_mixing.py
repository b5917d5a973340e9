from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardwatch.llm.mixing import apportion, mix_sources, source_mix, source_targets
from tests.llm.helpers import ODD_TEXTS, documents, words


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 5, None: 70}, {"a": 7}, {"a": 0, "b": 0}, {"é": 5, "z": 5, "A": 90}])
def test_targets_share_the_excess(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in source_targets(df, 1.5, 2.0).collect()}
    assert got == pytest.approx(expected_targets(sizes))


def test_quotas_equal_awarding_seats_one_by_one(spark):
    shards = {0: [5.2, 1.1, 0.4, 7.9], 1: [0.3, 0.3, 0.4], 2: [1.5, 1.5, 1.5, 1.5], 3: [0.0]}
    rows = [(s, f"k{i}", float(w), 99) for s, ws in shards.items() for i, w in enumerate(ws)]
    got = {(r.shard, r.key): r.quota for r in apportion(spark.createDataFrame(rows, "shard int, key string, wanted double, limit long")).collect()}
    for s, ws in shards.items():
        seats = [0] * len(ws)
        for _ in range(int(sum(ws) + 0.5)):
            best = max(range(len(ws)), key=lambda i: (ws[i] / (2 * seats[i] + 1), -i))
            seats[best] += 1
        assert [got[s, f"k{i}"] for i in range(len(ws))] == seats


def test_mix_meets_targets_and_repeats(spark, data_dir):
    mix = source_mix(spark, data_dir)
    rows = mix.join(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source"), "doc_id").collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.size == len(words(r.text)) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == pytest.approx(expected_targets(sizes))
    for s in target:
        assert abs(taken[s] - target[s]) <= 20 + 0.01 * target[s]
    again = {r.doc_id: r.taken for r in source_mix(spark, data_dir).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_odd_rows_and_many_shards(spark):
    docs = documents(spark, ODD_TEXTS * 3, sources=(["s", None, "", "t"] * 6)).withColumn("size", F.lit("clash"))
    rows = mix_sources(docs, shard_documents=5).collect()
    assert len(rows) == 24 and all(0 <= r.taken <= 2 * r.size for r in rows)
    assert mix_sources(docs.limit(0)).collect() == []
