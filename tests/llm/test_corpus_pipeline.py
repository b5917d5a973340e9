import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from cardwatch.llm.text import fold
from tests.llm.helpers import words
from tests.llm.test_jaccard import expected


def test_stages_filter_and_keep_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    kept, counts = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, data_dir).cache()
        counts.append(kept.count())
        assert kept.columns == docs.columns, name
    assert counts[1] < counts[0] and counts[2] < counts[1] and counts[4] == counts[3]
    rows = {r.doc_id: r for r in kept.collect()}
    assert len(rows) == counts[4] > 0.7 * counts[0]
    assert sum(labels.get(i) == 1 for i in rows) < 0.5 * sum(t == 1 for t in labels.values())
    assert all(i == root for i, (_, root) in expected({i: r.text for i, r in rows.items()}).items())
    mixed = corpus_pipeline.STAGES[4][1](spark, kept, data_dir).collect()
    assert all(0 < r.taken <= 2 * len(words(r.text)) for r in mixed)
    kept.unpersist()


def test_fold_is_the_unsigned_crc(spark):
    rows = spark.range(50).select("id", fold(F.col("id")).alias("crc")).collect()
    assert all(r.crc == zlib.crc32(str(r.id).encode()) for r in rows)
