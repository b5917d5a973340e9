import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from cardwatch.llm import token_counts
from tests.llm.helpers import ODD_TEXTS, documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.isfile(MODEL), reason="TOKENIZER_DIR holds no piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def counter():
    with open(MODEL, "rb") as file:
        return token_counts.TokenCounter(file.read())


def test_all_documents(spark, data_dir, encoder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.document_tokens(spark, data_dir).collect()}
    tokens = {i: len(encoder.encode(t)) for i, t in texts.items()}
    assert got == {i: (len(t.encode()), tokens[i], tokens[i] > 4096) for i, t in texts.items()}


def test_odd_rows_repeated_rows_and_clashing_columns(spark, encoder):
    docs = documents(spark, ODD_TEXTS).withColumn("n_tokens", F.lit("clash")).withColumn("n_bytes", F.lit(None))
    got = sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs.union(docs), MODEL).collect())
    one = [(i, len((t or "").encode()), len(encoder.encode(t or ""))) for i, t in enumerate(ODD_TEXTS)]
    assert got == sorted(one + one)
    assert token_counts.count_tokens(documents(spark, []), MODEL).collect() == []


def test_mixed_characters_count_as_the_library_does(counter, encoder):
    rng = random.Random(4)
    parts = [" ", "  ", "▁", "\n", "\r", "\t", ".", ",", "²", "a", "the", "The", "23", "é", "é", "中文", "👍🏽", "_", "'s"]
    parts += ["<s>", "<unk>", "<0x0A>", "\x00", "　", "();", "}\r", "​", "ﬁ", "ж", "٣", "½"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert counter.count(text) == len(encoder.encode(text)), text


def test_blocks_and_forgotten_counts_change_nothing(counter, encoder, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK", 50)
    monkeypatch.setattr(token_counts, "REMEMBERED", 10)
    rng = random.Random(5)
    text = "".join(rng.choice(["ab", "xyz", " ", "   ", ".", "é"]) for _ in range(5000)) + "q" * 500
    assert counter.count(text) == len(encoder.encode(text))


def test_whole_tokens_are_proven_by_encoding_them_alone(counter, encoder):
    assert counter.proven[" the"] == 1 and len(encoder.encode("the")) == 1
    assert all(n == 1 for n in counter.proven.values())
