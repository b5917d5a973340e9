import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm import toxicity
from cardwatch.llm.toxicity import document_toxicity, fit_toxicity, toxicity_scores
from tests.llm.helpers import ODD_TEXTS, documents, fold


def auc(score, label):
    rank = np.argsort(np.argsort(score)) + 1
    n = label.sum()
    return (rank[label == 1].sum() - n * (n + 1) / 2) / (n * (len(label) - n))


def test_held_out_texts_are_told_apart(spark, data_dir):
    big = data_dir.replace("sf0.01", "sf0.1")
    scores = document_toxicity(spark, big).toPandas()
    assert (scores["held_out"] == scores["doc_id"].map(lambda i: fold(i) % 4 == 2)).all()
    assert scores["score"].between(0, 1).all() and (scores["predicted"] == (scores["score"] >= 0.3)).all()
    both = scores[scores["held_out"]].merge(spark.read.parquet(f"{big}/labels.parquet").toPandas(), on="doc_id")
    assert auc(both["score"].to_numpy(), both["toxic"].to_numpy()) > 0.95
    assert both["predicted"][both["toxic"] == 0].mean() < 0.03


def test_held_out_labels_and_other_columns_do_not_matter(spark):
    texts = ODD_TEXTS + [f"some calm words {i}" if i % 2 else f"you zorkish thing {i}" for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.range(len(texts)).select(F.col("id").alias("doc_id"), (1 - F.col("id") % 2).cast("int").alias("toxic"))
    flipped = labels.withColumn("toxic", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    first = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    again = {r.doc_id: r for r in toxicity_scores(docs.withColumn("source", F.lit("x")).withColumn("toxic", F.lit(1)), flipped).collect()}
    assert first == again and len(first) == len(texts)
    assert min(r.score for i, r in first.items() if i >= 8 and i % 2 == 0) > 0.5 > max(r.score for i, r in first.items() if i >= 8 and i % 2)


def test_every_clear_ngram_is_used(spark):
    # Made up for the test: toxic texts that share thousands of n-grams.
    insult = " ".join(f"zork{i * 7919 % 100_003}" for i in range(800))
    labelled = documents(spark, [insult if i % 2 else "calm words" for i in range(300)]).withColumn("toxic", (F.col("doc_id") % 2).cast("int"))
    used, weights, _ = fit_toxicity(labelled)
    assert len(used) == len(weights) > 8000 and np.count_nonzero(weights) == len(used)


def test_no_labels_or_no_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity_scores(docs, labels).collect()} == {0}
    assert toxicity_scores(docs.limit(0), labels.limit(0)).collect() == []


def test_slots_are_chosen_in_blocks():
    rng = np.random.default_rng(0)
    counts = rng.poisson([[3.0], [2.0]], (2, 3 * toxicity.CHUNK)) ** 3
    used, ratios = toxicity.telling_slots(counts, 900, 400)
    ratio = np.log((counts[1] + 1) / 402) - np.log((counts[0] + 1) / 902)
    errors = np.abs(ratio) / np.sqrt(1 / (counts[1] + 1) + 1 / (counts[0] + 1))
    want = np.flatnonzero((errors >= toxicity.LEAST_ERRORS) & (counts.sum(axis=0) > 0))
    assert len(want) and (used == want).all() and (ratios == ratio[want]).all()
