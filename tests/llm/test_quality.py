import math
import re
from collections import Counter

from pyspark.sql import functions as F

from cardwatch.llm.quality import binomial_tail, document_quality, quality_verdicts
from tests.llm.helpers import ODD_TEXTS, documents, words


def expected(text):
    text = text or ""
    w = words(text)
    lines = [x for x in text.split("\n") if words(x)]
    triples = list(zip(w, w[1:], w[2:]))
    seen = Counter(triples)
    repeated = {j for i, t in enumerate(triples) if seen[t] > 1 for j in (i, i + 1, i + 2)}
    failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_statistics_match_a_plain_count(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        check(document_quality(spark, folder).collect(), texts)


def test_odd_rows(spark):
    texts = ODD_TEXTS + ["x y z x y z x y z", "a\n\nb\na\n \n \n", "# a | b"]
    docs = documents(spark, texts, langs=[None, "en"] * 5 + ["de"]).withColumn("words", F.lit(1))
    labels = spark.createDataFrame([(1, None), (2, 1), (99, 0)], "doc_id long, quality int")
    check(quality_verdicts(docs, labels).collect(), texts)
    assert quality_verdicts(docs.limit(0), labels.limit(0)).collect() == []


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.1), (3, 10, 0.1), (10, 10, 0.1), (40, 1000, 0.05), (0, 5000, 0.05)]
    for k, n, p in cases:
        want = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        got = spark.range(1).select(binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-300)


def test_good_documents_stay_and_junk_goes(spark, data_dir):
    """With enough labels the false-rejection bound holds and most junk is caught."""
    good = [" ".join(f"w{(i * 7 + j * j) % 997}" for j in range(60)) for i in range(600)]
    junk = [" ".join(f"w{(i * 5 + j * j) % 997}###" for j in range(60)) for i in range(100)]
    docs = documents(spark, good + junk)
    labels = spark.range(700).select(F.col("id").alias("doc_id"), (F.col("id") < 600).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality_verdicts(docs, labels).where("kept").collect()}
    assert len(kept & set(range(600))) >= 0.95 * 600 and not kept & set(range(600, 700))
