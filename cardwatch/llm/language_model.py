"""Score texts with a hashed maximum-entropy language model.

A token's probability given the two words before it is that of its class, times that of
its smaller class within the class, times the token's share of the smaller class. Classes
are digits of the word's hash. Each level is a softmax over a few classes, whose features are
hashed: the last word, the word before it (a skip) and both together. They correct a prior, the
classes' plain frequencies, so a history never seen leaves a token as likely as it is frequent.

Word counts are exact and stored as rows: frequent words are looked up in a table of fixed
size, all others by a join. Training goes over all texts: each task makes gradient updates on
its own texts, and the tasks' weights are averaged, each row by how often a task has used it.
So scores depend slightly on how the texts are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import fold, hashed_words, mix, read_table, stored, utf8_pieces

#: Classes at each of the two levels.
WIDTH = 16
CODES = WIDTH * WIDTH
#: Kinds of features: last word, word before it, both.
KINDS = 3
#: Rows of weights for each level and kind are 2**bits. They grow with the number of distinct
#: words up to this size (12 MB of weights); beyond it, more features share a row.
MAX_BITS = 15
RATE = 1.0
#: Tokens between two updates of a task's weights.
STEP_TOKENS = 1 << 14
PART_ROWS = 1024
SMOOTHING = 0.1
HEAD_BITS = 20
HEAD_WORDS = 1 << 18

_BEGIN, _END = mix(np.array([11, 12], dtype=np.uint64))
_KIND_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class Tokens(NamedTuple):
    """Hashes of the tokens of some texts, ends of text included, and of the two words
    before each."""

    key: np.ndarray
    last: np.ndarray
    skip: np.ndarray


class ClassModel(NamedTuple):
    """Log priors of the classes, (1 + WIDTH) x WIDTH, and the weights of hashed features,
    2 levels x KINDS x rows x WIDTH."""

    prior: np.ndarray
    weights: np.ndarray


def text_tokens(hashes: np.ndarray, bounds: np.ndarray) -> Tokens:
    texts = len(bounds) - 1
    # Each text becomes: begin, begin, its words, end.
    line = np.full(len(hashes) + 3 * texts, _BEGIN)
    is_token = np.ones(len(line), dtype=bool)
    begins = bounds[:-1] + 3 * np.arange(texts)
    is_token[begins] = is_token[begins + 1] = False
    ends = bounds[1:] + 3 * np.arange(texts) + 2
    line[ends] = _END
    is_word = is_token.copy()
    is_word[ends] = False
    line[is_word] = hashes
    at = np.flatnonzero(is_token)
    return Tokens(line[at], line[at - 1], line[at - 2])


def token_code(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(CODES - 1)).astype(np.int64)


def _levels(model: ClassModel, tokens: Tokens) -> Iterator[tuple[int, np.ndarray, list[np.ndarray], np.ndarray]]:
    """Per level: its number, the right class of each token, the row of each kind of feature,
    and the score of each class before it is normalised."""
    bits = int(model.weights.shape[2]).bit_length() - 1
    code = token_code(tokens.key)
    history = [tokens.last * _KIND_FACTORS[0], tokens.skip * _KIND_FACTORS[1]]
    history.append((history[0] ^ (history[1] >> np.uint64(7))) * _KIND_FACTORS[2])
    outer = code // WIDTH
    for level, (node, child) in enumerate(((np.zeros_like(code), outer), (outer + 1, code % WIDTH))):
        turn = node.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        rows = [(((h ^ turn) * _KIND_FACTORS[0]) >> np.uint64(64 - bits)).astype(np.uint16) for h in history]
        scores = model.prior[node]
        for kind, row in enumerate(rows):
            scores += model.weights[level, kind][row]
        yield level, child, rows, scores


def code_logs(model: ClassModel, tokens: Tokens) -> np.ndarray:
    """Natural log of the probability of each token's classes given its history."""
    out = np.zeros(len(tokens.key))
    for at in range(0, len(out), STEP_TOKENS):
        part = Tokens(*(x[at : at + STEP_TOKENS] for x in tokens))
        for _, child, _, scores in _levels(model, part):
            scores -= scores.max(axis=1, keepdims=True)
            right = scores[np.arange(len(child)), child]
            out[at : at + STEP_TOKENS] += right - np.log(np.exp(scores).sum(axis=1))
    return out


def update_weights(model: ClassModel, visits: np.ndarray, tokens: Tokens) -> None:
    """One gradient update per ``STEP_TOKENS`` tokens, in place. ``visits`` counts how often
    each row was used; steps of a row shrink as it grows."""
    for at in range(0, len(tokens.key), STEP_TOKENS):
        part = Tokens(*(x[at : at + STEP_TOKENS] for x in tokens))
        for level, child, rows, scores in _levels(model, part):
            scores -= scores.max(axis=1, keepdims=True)
            np.exp(scores, out=scores)
            scores /= -scores.sum(axis=1, keepdims=True)
            scores[np.arange(len(child)), child] += 1
            for kind, row in enumerate(rows):
                order = np.argsort(row, kind="stable")
                row = row[order]
                starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                used, n = row[starts], np.diff(np.append(starts, len(row))).astype(np.float32)
                visits[level, kind, used] += n
                step = RATE / np.sqrt(n * visits[level, kind, used])
                model.weights[level, kind, used] += np.add.reduceat(scores[order], starts, axis=0) * step[:, None]


def _average(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, uses = np.zeros((PART_ROWS, WIDTH)), np.zeros(PART_ROWS)
    for batch in batches:
        for weights, visits in zip(batch["weights"], batch["visits"]):
            n = np.frombuffer(visits.as_buffer(), np.float32)
            total += np.frombuffer(weights.as_buffer(), np.float16).reshape(-1, WIDTH) * n[:, None].astype(np.float64)
            uses += n
    mean = (total / np.maximum(uses, 1)[:, None]).astype(np.float32)
    yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "weights": pa.array([mean.tobytes()], pa.binary())})


def train_classes(texts: DataFrame, prior: np.ndarray, bits: int, passes: int = 1) -> ClassModel:
    """Fit the weights on all ``texts`` (column ``text``)."""
    model = ClassModel(prior.astype(np.float32), np.zeros((2, KINDS, 1 << bits, WIDTH), np.float32))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ClassModel(model.prior, model.weights.copy())
        visits = np.zeros(own.weights.shape[:3], np.float32)
        for batch in batches:
            for _, _, data, offsets in utf8_pieces(batch["text"]):
                hashes, bounds, _ = hashed_words(data, offsets)
                update_weights(own, visits, text_tokens(hashes, bounds))
        visits, weights = visits.reshape(-1, PART_ROWS), own.weights.reshape(-1, PART_ROWS * WIDTH)
        for part in np.flatnonzero(visits.any(axis=1)):
            row = {"part": pa.array([part], pa.int32()), "weights": pa.array([weights[part].astype(np.float16).tobytes()], pa.binary())}
            yield pa.RecordBatch.from_pydict(row | {"visits": pa.array([visits[part].tobytes()], pa.binary())})

    for _ in range(passes):
        parts = texts.mapInArrow(learn, "part int, weights binary, visits binary")
        weights = np.zeros_like(model.weights)
        for row in parts.groupBy("part").applyInArrow(_average, "part int, weights binary").toLocalIterator():
            weights.reshape(-1, PART_ROWS * WIDTH)[row.part] = np.frombuffer(row.weights, np.float32)
        model = ClassModel(model.prior, weights)
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [np.zeros(0, np.uint64)]
        for _, _, data, offsets in utf8_pieces(batch["text"]):
            hashes, bounds, _ = hashed_words(data, offsets)
            keys.append(text_tokens(hashes, bounds).key)
        word, n = np.unique(np.concatenate(keys), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def _frequent(vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``HEAD_WORDS`` of the most frequent words, rarest first, with their counts."""
    size = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in sorted(vocabulary.groupBy(size.alias("size")).agg(F.count("n").alias("v")).collect(), reverse=True):
        total += row.v
        if total > HEAD_WORDS:
            break
        least = row.size
    head = vocabulary.where(size >= least if least is not None else F.lit(False)).select("word", "n").toPandas()
    head = head.sort_values(["n", "word"])
    return head["word"].to_numpy(np.int64).view(np.uint64), head["n"].to_numpy(np.float64)


class LanguageModel(NamedTuple):
    """``vocabulary`` holds one row per distinct token (``word``, its hash, and ``n``).
    ``seen`` and ``unseen`` are, per code, log10 of what a token's smoothed count is multiplied
    by to give its share of the code, and of the share of all unseen words together."""

    vocabulary: DataFrame
    tokens: int
    distinct: int
    classes: ClassModel
    seen: np.ndarray
    unseen: np.ndarray


def fit_language(learn: DataFrame) -> LanguageModel:
    """Learn from every whole text of ``learn`` (column ``text``; null is an empty text)."""
    texts = learn.select(learn["text"].alias("text"))
    vocabulary = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    sizes, kinds, once = (np.zeros(CODES) for _ in range(3))
    code = F.col("word").bitwiseAND(F.lit(CODES - 1)).cast("int")
    per_code = vocabulary.groupBy(code.alias("code")).agg(F.sum("n").alias("n"), F.count("n").alias("v"), F.count_if(F.col("n") == 1).alias("once"))
    for r in per_code.collect():
        sizes[r.code], kinds[r.code], once[r.code] = r.n, r.v, r.once
    distinct = int(kinds.sum())
    unseen = np.where(kinds > 0, (once + 0.5) / (sizes + 1), 1.0)
    seen = np.where(kinds > 0, (1 - np.where(kinds > 0, unseen, 0)) / np.maximum(sizes + SMOOTHING * kinds, SMOOTHING), 1.0)
    inner = sizes.reshape(WIDTH, WIDTH) + SMOOTHING
    prior = np.log(np.vstack([inner.sum(axis=1), inner]))
    classes = train_classes(texts, prior, min(MAX_BITS, max(10, distinct.bit_length())))
    return LanguageModel(vocabulary, int(sizes.sum()), distinct, classes, np.log10(seen), np.log10(unseen))


def score_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole text in ``docs`` (``doc_id``, ``text``); see ``language_scores``."""
    # Logarithms of counts are kept relative to the whole, so that long sums stay exact.
    whole = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    classes, seen = model.classes, model.seen + whole
    unseen_gain = model.unseen - seen - (np.log10(SMOOTHING) - whole)
    words, counts = _frequent(model.vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = np.uint64((1 << HEAD_BITS) - 1)
        key, value = np.zeros(1 << HEAD_BITS, np.uint64), np.zeros(1 << HEAD_BITS)
        place = (words >> np.uint64(8)) & mask
        key[place], value[place] = words, np.log10(counts + SMOOTHING) - whole
        for batch in batches:
            for first, end, data, offsets in utf8_pieces(batch["text"]):
                hashes, bounds, _ = hashed_words(data, offsets)
                tokens = text_tokens(hashes, bounds)
                n = np.diff(bounds) + 1
                text = np.repeat(np.arange(end - first), n)
                at = (tokens.key >> np.uint64(8)) & mask
                known = (key[at] == tokens.key) & (tokens.key != 0)
                class_log = code_logs(classes, tokens) / np.log(10) + seen[token_code(tokens.key)]
                total = lambda what: np.bincount(text, what, end - first).astype(np.float64)
                rare = np.append(0, np.cumsum(total(~known))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, end - first),
                        pa.array(n),
                        pa.array(total(known).astype(np.int64)),
                        pa.array(total(np.where(known, value[at], 0.0))),
                        pa.array(total(class_log)),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(tokens.key[~known].view(np.int64))),
                    ],
                    ["doc_id", "n_tokens", "n_head", "head_log", "class_log", "rare"],
                )

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    schema = "doc_id long, n_tokens long, n_head long, head_log double, class_log double, rare array<long>"
    scored = stored(rows.mapInArrow(score, schema), "scored-texts")
    # Words outside the table are joined with all counts.
    rare = scored.select("doc_id", F.explode("rare").alias("word")).join(model.vocabulary, "word", "left")
    code = F.col("word").bitwiseAND(F.lit(CODES - 1)).cast("int")
    rare = rare.groupBy(F.col("doc_id").alias("rare_doc")).agg(
        F.count("n").alias("n_rare"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING) - whole).alias("rare_log"),
        F.sum(F.when(F.col("n").isNull(), F.get(F.array(*map(F.lit, unseen_gain.tolist())), code))).alias("unseen_log"),
    )
    joined = scored.join(rare, scored["doc_id"] == rare["rare_doc"], "left")
    word_log = F.col("head_log") + F.coalesce("rare_log", F.lit(0.0))
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        word_log.alias("base_score"),
        (word_log + F.col("class_log") + F.coalesce("unseen_log", F.lit(0.0))).alias("score"),
    )


def language_scores(docs: DataFrame, learn: DataFrame) -> DataFrame:
    """Score every whole text in ``docs`` (``doc_id``, ``text``), taught by ``learn``.

    Words are compared in lower case (A-Z); each text ends with an end token; null is an
    empty text. Other columns are ignored, and an empty ``learn`` leaves every word unseen.
    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed unigram model) and ``score`` (this model),
    both log10 of the text's probability."""
    return score_language(docs, fit_language(learn))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a tenth of them never teaches the model."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(fold(F.col("doc_id")), F.lit(10)) == 0
    scores = language_scores(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
