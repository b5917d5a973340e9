"""Toxicity scores from a linear classifier on character n-grams.

A feature says whether an n-gram of UTF-8 bytes occurs in the text. It is scaled by the
naive Bayes log-count ratio of the n-gram, learnt from all labelled texts; logistic
regression, trained on the executors, then weighs the scaled features. Only n-grams whose ratio is clearly
different from zero are used, so long texts do not gather noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cardwatch.llm.text import _LOWER, CHUNK, count_chunks, fold, read_table, sum_chunks, utf8_pieces
from cardwatch.session import broadcast_few

GRAM_SIZES = (4, 5, 6, 7)
BITS = 20
#: The least number of standard errors by which the ratio of an n-gram in use differs
#: from zero.
LEAST_ERRORS = 4.5
CUTOFF = 0.3
#: About how many labelled texts, chosen by their ids' hash, the regression is fitted on.
FIT_TEXTS = 20_000
#: Strength of the pull of all weights towards zero, against the sum of the texts' losses.
PENALTY = 2.0
#: Most labels that are broadcast, at about 40 bytes each.
BROADCAST_LABELS = 500_000
_FEATURES = StructType([StructField("toxic", DoubleType()), StructField("features", VectorUDT())])


def gram_slots(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram size, the hash slot of the n-gram that starts at every byte."""
    x = _LOWER[data].astype(np.uint64)
    for n in GRAM_SIZES:
        if len(x) < n:
            continue
        value = x[: len(x) - n + 1].copy()
        for j in range(1, n):
            value |= x[j : len(x) - n + 1 + j] << np.uint64(8 * j)
        yield n, ((value + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and in how many other texts each n-gram occurs."""
    counts = np.zeros((2, 1 << BITS), dtype=np.int64)
    for batch in batches:
        toxic = np.asarray(batch["toxic"])
        for first, _, data, offsets in utf8_pieces(batch["text"]):
            for n, slots in gram_slots(data):
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    # Adding through an index counts a repeated slot once.
                    counts[toxic[first + i], slots[a : max(a, b - n + 1)]] += 1
    yield count_chunks(counts.reshape(-1))


def _occurrences(data: np.ndarray, offsets: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the feature of every n-gram in use, repeats included, in text order."""
    texts, found = [np.zeros(0, np.int16)], [np.zeros(0, np.int32)]
    for n, slots in gram_slots(data):
        features = feature[slots]
        at = np.flatnonzero(features >= 0)
        text = np.searchsorted(offsets, at, side="right") - 1
        whole = at + n <= offsets[text + 1]
        texts.append(text[whole].astype(np.int16))
        found.append(features[at[whole]])
    text = np.concatenate(texts)
    # A piece has few enough texts for 16 bits, which sort in linear time.
    order = np.argsort(text, kind="stable")
    return text[order].astype(np.int64), np.concatenate(found)[order]


def found_features(data: np.ndarray, offsets: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which features occur in which texts: distinct pairs of text and feature, in order."""
    text, found = _occurrences(data, offsets, feature)
    both = np.unique((text << BITS) + found)
    return both >> BITS, both & ((1 << BITS) - 1)


def text_sums(data: np.ndarray, offsets: np.ndarray, feature: np.ndarray, weights: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The sum of the weights of each text's features, each counted once.

    ``last`` is scratch space of the weights' size. Noting where a feature occurs last tells
    repeats apart without sorting."""
    text, found = _occurrences(data, offsets, feature)
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    out, place = np.zeros(len(offsets) - 1), np.arange(len(found))
    for i in range(len(out)):
        part = slice(bounds[i], bounds[i + 1])
        last[found[part]] = place[part]
        out[i] = weights[found[part][last[found[part]] == place[part]]].sum()
    return out


def _feature_index(slots: np.ndarray) -> np.ndarray:
    index = np.full(1 << BITS, -1, dtype=np.int32)
    index[slots] = np.arange(len(slots))
    return index


def sparse_vectors(text: np.ndarray, feature: np.ndarray, value: np.ndarray, n_texts: int, size: int) -> pa.StructArray:
    """Spark ML vectors of ``size`` from pairs of text and feature, in order."""
    bounds = pa.array(np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [
            pa.array(np.zeros(n_texts, np.int8)),
            pa.array(np.full(n_texts, size, np.int32)),
            pa.ListArray.from_arrays(bounds, pa.array(feature.astype(np.int32))),
            pa.ListArray.from_arrays(bounds, pa.array(value)),
        ],
        ["type", "size", "indices", "values"],
    )


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the labelled documents.

    Labels are broadcast while they are few, so that no text is shuffled."""
    labels = labels.select(labels["doc_id"].alias("label_doc"), labels["toxic"].alias("toxic"))
    texts = docs.select(docs["doc_id"], docs["text"].alias("text"))
    few = broadcast_few(labels.where("toxic in (0, 1)"), BROADCAST_LABELS)
    return texts.join(few, texts["doc_id"] == few["label_doc"]).select("doc_id", "text", "toxic")


def telling_slots(counts: np.ndarray, clean: int, bad: int) -> tuple[np.ndarray, np.ndarray]:
    """The slots whose log-count ratio is clearly different from zero, and their ratios.

    ``counts`` has the numbers of clean and of toxic texts with each slot. It is read in blocks,
    so that no further array of its size is made."""
    used, ratios = [], []
    for at in range(0, counts.shape[1], CHUNK):
        part = counts[:, at : at + CHUNK]
        ratio = np.log((part[1] + 1) / (bad + 2)) - np.log((part[0] + 1) / (clean + 2))
        errors = np.abs(ratio) / np.sqrt(1 / (part[1] + 1) + 1 / (part[0] + 1))
        chosen = np.flatnonzero((errors >= LEAST_ERRORS) & (part.sum(axis=0) > 0))
        used.append(chosen + at)
        ratios.append(ratio[chosen])
    return np.concatenate(used), np.concatenate(ratios)


def fit_toxicity(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1, null rows are left out).

    Returns the n-gram slots in use, their weights and the intercept. Without toxic
    labels no n-gram is used and every text gets a score below 0.1."""
    known = labelled.where(labelled["toxic"].isin(0, 1)).select(
        labelled["doc_id"], labelled["text"].alias("text"), labelled["toxic"].cast("int").alias("toxic")
    )
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    clean, bad = sizes.get(0, 0), sizes.get(1, 0)
    # Only the slots in use stay in memory while the regression is fitted.
    used, scale = telling_slots(
        sum_chunks(known.select("text", "toxic").mapInArrow(_presence, "chunk int, counts binary"), 2 << BITS).reshape(2, -1), clean, bad
    )
    if not (clean and bad and len(used)):
        return used, np.zeros(len(used)), float(np.log((bad + 1) / (clean + 19)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _feature_index(used)
        for batch in batches:
            for first, end, data, offsets in utf8_pieces(batch["text"]):
                text, feature = found_features(data, offsets, index)
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"].slice(first, end - first).cast(pa.float64()), sparse_vectors(text, feature, scale[feature], end - first, len(used))],
                    ["toxic", "features"],
                )

    every = -(-(clean + bad) // fit_texts)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    rows = chosen.select("text", "toxic").mapInArrow(features, _FEATURES)
    # Spark ML takes the mean of the losses, so the penalty is spread over the texts too.
    penalty = PENALTY * every / (clean + bad)
    trainer = LogisticRegression(featuresCol="features", labelCol="toxic", regParam=penalty, standardization=False, maxIter=60)
    model = trainer.fit(rows)
    return used, model.coefficients.toArray() * scale, float(model.intercept)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null counts as empty.
    Other columns are ignored. An empty text gets the score of the intercept."""
    used, weights, intercept = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, last = _feature_index(used), np.zeros(len(used), dtype=np.int64)
        for batch in batches:
            for first, end, data, offsets in utf8_pieces(batch["text"]):
                margin = text_sums(data, offsets, index, weights, last) + intercept
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], ["doc_id", "score"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(docs["doc_id"], docs["text"].alias("text")).mapInArrow(score, f"doc_id {kind}, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: int = 2, folds: int = 4) -> DataFrame:
    """Score all documents; rows of the fold ``held_out`` never teach the classifier.

    Columns: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of
    0.3 on)."""
    learn = labels.where(F.pmod(fold(labels["doc_id"]), F.lit(folds)) != held_out)
    model = fit_toxicity(labelled_texts(docs, learn))
    return score_toxicity(docs, model).select(
        "doc_id",
        (F.pmod(fold(F.col("doc_id")), F.lit(folds)) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= CUTOFF).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, taught by three quarters of the labels."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
