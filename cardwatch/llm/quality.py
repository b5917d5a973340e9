"""Quality rules whose cutoffs bound how many good documents they reject.

Each rule rejects a document when one of its statistics exceeds a cutoff. Labelled
documents decide the cutoffs: for a cutoff that rejects k of n good documents of a
stratum, the exact binomial tail P(X <= k | n, alpha) is the evidence that the true
rate of false rejection is at least alpha. The tightest cutoff whose tail is small
enough is used. All rules and strata are tested at once, so each gets its share of
the allowed error (Bonferroni), and each rule its share of alpha. As the tail grows
while a cutoff tightens, cutoffs within a rule are tested in order without a further
correction. A stratum with too little evidence gets no cutoff and rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import read_table, stored, words

#: Share of good documents of a stratum that all rules together may reject.
ALPHA = 0.05
#: Chance that this share is exceeded anywhere.
DELTA = 0.1
#: Cutoffs tried for each rule, loosest first.
CUTOFFS = {
    "marks_per_word": [2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05],
    "repeated_share": [0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1],
    "duplicate_line_share": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2],
}
MIN_WORDS = 50


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every whole text, one row per document: ``doc_id``, ``lang``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``
    and ``n_marks`` (symbols and exclamation marks). A null text counts as empty."""
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"], docs["lang"].alias("lang"), text.alias("text"), words(text).alias("words"))
    lines = F.transform(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line)
    )
    rows = rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_bangs"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    window = F.transform(
        F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)),
    )
    rows = rows.select(
        "*", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), window.alias("windows")
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.drop("lines", "hashes").withColumn("ordered", ordered).drop("windows")
    twice = F.filter(
        "ordered",
        lambda w, k: (w["h"] == F.get("ordered", k + 1)["h"])
        | ((k > 0) & (w["h"] == F.get("ordered", F.greatest(k - 1, F.lit(0)))["h"])),
    )
    covered = F.flatten(F.transform(twice, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))
    return rows.select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.when(F.col("ordered").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long").alias("n_repeat_words"),
        (F.col("n_symbols") + F.col("n_bangs")).alias("n_marks"),
    )


def rule_values() -> dict[str, Column]:
    """What each rule compares with its cutoff."""
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "marks_per_word": per_word("n_marks"),
        "repeated_share": per_word("n_repeat_words"),
        "duplicate_line_share": per_word("n_dup_lines"),
    }


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term from logarithms."""
    step = lambda s, i: F.struct(
        (s["log"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p)))).alias("log"),
        (s["sum"] + F.exp(s["log"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p))))).alias("sum"),
    )
    first = n * F.log(F.lit(1 - p))
    start = F.struct(first.cast("double").alias("log"), F.exp(first).cast("double").alias("sum"))
    terms = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k.cast("long"))).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, start, step, lambda s: s["sum"])


def controlled_cutoffs(labelled: DataFrame, alpha: float = ALPHA, delta: float = DELTA) -> DataFrame:
    """The tightest safe cutoff of each rule and stratum.

    Input: one row per good labelled document, with ``stratum`` and a column for each
    rule. Output: ``stratum`` and a column per rule, null where no cutoff is safe."""
    counts = [F.count(F.lit(1)).alias("n")] + [
        F.sum((F.col(rule) > cut).cast("long")).alias(f"{rule}_{j}")
        for rule, cuts in CUTOFFS.items()
        for j, cut in enumerate(cuts)
    ]
    per_stratum = labelled.groupBy("stratum").agg(*counts)
    tests = F.greatest(F.lit(1), F.lit(len(CUTOFFS)) * F.lit(per_stratum.count()))
    tested = F.explode(
        F.array(
            *[
                F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cut"), F.col(f"{rule}_{j}").alias("k"))
                for rule, cuts in CUTOFFS.items()
                for j, cut in enumerate(cuts)
            ]
        )
    )
    tail = binomial_tail(F.col("t.k"), F.col("n"), alpha / len(CUTOFFS))
    safe = per_stratum.select("stratum", "n", tested.alias("t")).where(tail <= F.lit(delta) / tests)
    return safe.groupBy("stratum").agg(*[F.min(F.when(F.col("t.rule") == rule, F.col("t.cut"))).alias(rule) for rule in CUTOFFS])


def quality_verdicts(docs: DataFrame, labels: DataFrame, alpha: float = ALPHA, delta: float = DELTA) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); its good documents calibrate
    the cutoffs, one stratum per language, null included. Unlabelled strata reject
    nothing. ``base_failed`` is true below 50 words or when over half of the words lie
    in repeated three-word windows; such documents are never kept. Empty tables give
    empty results; extra columns are ignored."""
    stats = stored(text_statistics(docs), "quality-statistics")
    rated = stats.select("*", *[v.alias(k) for k, v in rule_values().items()]).withColumn(
        "stratum", F.concat(F.lit("="), "lang")
    )
    good = labels.where(labels["quality"] == 1).select(labels["doc_id"].alias("good_id"))
    cutoffs = controlled_cutoffs(rated.join(good, rated["doc_id"] == good["good_id"], "left_semi"), alpha, delta)
    joined = rated.alias("d").join(cutoffs.alias("c"), F.col("d.stratum").eqNullSafe(F.col("c.stratum")), "left")
    rejected = F.lit(False)
    for rule in CUTOFFS:
        rejected = rejected | F.coalesce(F.col(f"d.{rule}") > F.col(f"c.{rule}"), F.lit(False))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return joined.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~rejected).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document, with cutoffs calibrated on the quality labels."""
    return quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
