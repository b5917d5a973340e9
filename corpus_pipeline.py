"""Prepare a document corpus for training: filter, deduplicate, clean and mix.

Every stage takes the documents that the stage before it kept and returns documents; the
last one adds how many words the mix takes of each. ``run`` writes each stage's result
to the cluster's shared scratch folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm.decontamination import benchmark_leaks
from cardwatch.llm.jaccard import similar_components
from cardwatch.llm.mixing import mix_sources
from cardwatch.llm.secret_scan import redact_live
from cardwatch.llm.text import read_table, stored
from cardwatch.llm.toxicity import CUTOFF, fit_toxicity, labelled_texts, score_toxicity


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.select(ids[ids.columns[0]].alias("chosen_doc"))
    return docs.join(ids, docs["doc_id"] == ids["chosen_doc"], how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the cutoff; all labels teach it."""
    model = fit_toxicity(labelled_texts(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")))
    toxic = score_toxicity(docs, model).where(f"score >= {CUTOFF}")
    return _only(docs, toxic, "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return _only(docs, similar_components(docs).where("component_id != doc_id"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return _only(docs, benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced in their texts."""
    return redact_live(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix uses, with ``taken``, the words it takes of each."""
    plan = mix_sources(docs).where("taken > 0").select("doc_id", "taken").withColumnRenamed("doc_id", "mixed_doc")
    return docs.join(plan, docs["doc_id"] == plan["mixed_doc"]).select(*[docs[c] for c in docs.columns], plan["taken"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
