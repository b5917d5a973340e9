from collections import Counter
from math import isclose, log, log10

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm.language_model import (
    CODES,
    ClassModel,
    Tokens,
    code_logs,
    document_scores,
    fit_language,
    language_scores,
    score_language,
    text_tokens,
    update_weights,
)
from cardwatch.llm.text import hashed_words
from tests.llm.helpers import ODD_TEXTS, documents, fold, words
from tests.llm.test_jaccard import LOWER


def check(rows, texts, train):
    counts = Counter(w for t in train for w in [*words((t or "").translate(LOWER)), None])
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*words((texts[r.doc_id] or "").translate(LOWER)), None]
        base = sum(log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9), (r, base)
        assert r.score <= 1e-6, r


def test_counts_are_exact_and_held_out_texts_score_better(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = document_scores(spark, data_dir).collect()
    assert all(r.held_out == (fold(r.doc_id) % 10 == 0) for r in rows)
    check(rows, texts, [t for i, t in texts.items() if fold(i) % 10])
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS + ["One ONE", "b"]).withColumn("word", F.lit("clash"))
    texts = dict(enumerate(ODD_TEXTS + ["One ONE", "b"]))
    check(language_scores(docs, docs).collect(), texts, list(texts.values()))
    assert len(language_scores(docs, docs.limit(0)).collect()) == len(texts)
    assert language_scores(docs.limit(0), docs).collect() == []


def brute_score(model, vocabulary, text):
    """The log10 probability of one text, token by token."""
    hashes = {}
    tokens = [*words((text or "").translate(LOWER)), None]
    data = np.frombuffer(" ".join(t for t in tokens if t).encode(), np.uint8)
    found, bounds, _ = hashed_words(data, np.array([0, len(data)]))
    line = text_tokens(found, bounds)
    total = 0.0
    for i, token in enumerate(tokens):
        one = Tokens(line.key[i : i + 1], line.last[i : i + 1], line.skip[i : i + 1])
        for at in (1, 2):
            before = line.key[i - at] if i >= at else None
            assert before is None or (one.last, one.skip)[at - 1][0] == before
        assert hashes.setdefault(token, one.key[0]) == one.key[0]
        code = int(one.key[0]) % CODES
        same = {w: n for w, n in vocabulary.items() if w % CODES == code}
        unseen = (sum(n == 1 for n in same.values()) + 0.5) / (sum(same.values()) + 1) if same else 1.0
        n = vocabulary.get(int(one.key[0]))
        share = unseen if n is None else (1 - unseen) * (n + 0.1) / (sum(same.values()) + 0.1 * len(same))
        total += code_logs(model.classes, one)[0] / log(10) + log10(share)
    return total


def test_scores_equal_a_token_by_token_sum_and_heed_word_order(spark):
    learn = ["the cat sat on the mat", "the dog sat on the rug", "a cat and a dog", "once"] * 30 + ODD_TEXTS[:-1]
    model = fit_language(documents(spark, learn))
    vocabulary = {r.word % (1 << 64): r.n for r in model.vocabulary.collect()}
    texts = ["The cat sat on the rug", "rug the on sat cat the", "never seen words", "", None, "dog"]
    scores = {r.doc_id: r.score for r in score_language(documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        assert isclose(scores[i], brute_score(model, vocabulary, text), rel_tol=1e-5), text
    assert scores[0] > scores[1] + 2


def test_class_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    classes = ClassModel(rng.normal(size=(17, 16)).astype(np.float32), rng.normal(size=(2, 3, 1024, 16)).astype(np.float32))
    for last, skip in rng.integers(0, 1 << 62, (5, 2)).astype(np.uint64):
        every = Tokens(np.arange(CODES, dtype=np.uint64), np.full(CODES, last), np.full(CODES, skip))
        assert isclose(np.exp(code_logs(classes, every)).sum(), 1, rel_tol=1e-4)


def test_updates_teach_which_word_follows():
    rng = np.random.default_rng(2)
    first = rng.integers(0, 200, 40_000).astype(np.uint64)
    tokens = Tokens(first * np.uint64(7919), first, np.zeros(len(first), np.uint64))
    model = ClassModel(np.zeros((17, 16), np.float32), np.zeros((2, 3, 1024, 16), np.float32))
    before = code_logs(model, tokens).mean()
    for _ in range(5):
        update_weights(model, np.zeros((2, 3, 1024), np.float32), tokens)
    assert code_logs(model, tokens).mean() > before / 2
