import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm import repeats
from tests.llm.helpers import ODD_TEXTS, documents


def expected(texts):
    seen = {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for b in data.values():
        for k in range(len(b) - 199):
            h = hash(b[k : k + 200])
            seen[h] = seen.get(h, 0) + 1
    out = {}
    for i, b in data.items():
        gone, last = bytearray(len(b)), -1
        for k in range(len(b) - 199):
            if seen[hash(b[k : k + 200])] > 1:
                for x in range(max(k, last), k + 200):
                    gone[x] = 1
                last = k + 200
        kept = bytes(c for c, g in zip(b, gone) if not g)
        runs = sum(g and not (x and gone[x - 1]) for x, g in enumerate(gone))
        out[i] = (len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def got(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()}


def test_all_documents(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    assert got(repeats.document_repeats(spark, data_dir)) == expected(texts)


def test_odd_rows_and_anchors_over_several_shards(spark, scratch, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", 4)
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage = noise(260)
    texts = [t if len(t or "") < 5000 else t[:900] for t in ODD_TEXTS] + [noise(150) + passage[rng.randint(0, 40) :] + noise(50) for _ in range(30)]
    texts += [passage[:199], passage + passage, "z" * 199, "y" * 200, "x" * 201]
    documents(spark, texts).withColumn("start", F.lit("clash")).write.parquet(f"{scratch}/documents.parquet")
    assert got(repeats.document_repeats(spark, scratch)) == expected(dict(enumerate(texts)))
    assert repeats.remove_repeats(documents(spark, [])).collect() == []


def test_suffix_order_and_common_prefixes():
    text = np.random.default_rng(3).integers(1, 3, 300)
    order, _ = repeats.suffix_order(text)
    symbols = text.tolist()
    assert order.tolist() == sorted(range(300), key=lambda i: symbols[i:])
    lengths = repeats.common_prefixes(text, order, np.array([0, 100]), np.array([100, 300]), 50)
    for a, b in zip(order, order[1:]):
        same = next((k for k in range(300) if symbols[a + k : a + k + 1] != symbols[b + k : b + k + 1] or b + k >= 300 or a + k >= 300), 300)
        assert lengths[b] == min(same, 50)
