"""Mix sources to target weights by Sainte-Laguë apportionment.

Documents are dealt at random, but reproducibly, to shards. Within a shard each
source's documents stand in a seeded order and are cut into blocks of equal word
count. The shard's blocks are apportioned to its sources by the highest quotients
target / (2k + 1), which gives every source a whole number of blocks. A source that
gets more blocks than it has repeats all of them; what is left is taken from the
start of the seeded order, so at most one document per source and shard is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.text import WORD, read_table, stored

#: Relative weights of the sources in code-point order, repeating.
CYCLE = (3, 1, 2)
BLOCK_WORDS = 16
SHARD_DOCUMENTS = 20_000


def source_targets(sizes: DataFrame, share: float, most: float, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """Words wanted of each source, from ``source`` and ``size``.

    The weights share ``share`` times all words. No source gives more than ``most``
    times its own; the excess goes to the others by weight. Columns: ``source``,
    ``source_size``, ``target``. One row per source; null is a source of its own."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    rows = per_source.withColumn("weight", F.get(weights, (place % len(cycle)).cast("int"))).withColumn(
        "most", F.col("source_size") * most
    )
    everyone = Window.partitionBy()
    earlier = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    rows = (
        rows.withColumn("left", F.sum("source_size").over(everyone) * share - before("most"))
        .withColumn("weight_left", F.sum("weight").over(everyone) - before("weight"))
        .withColumn("full", F.col("most") * F.col("weight_left") <= F.col("left") * F.col("weight"))
    )
    # The share of the first source that isn't full; treating it as full lowers the next.
    level = F.max(F.when(~F.col("full"), F.try_divide("left", "weight_left"))).over(everyone)
    return rows.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight")).alias("target"),
    )


def apportion(cells: DataFrame) -> DataFrame:
    """Sainte-Laguë seats per ``shard``: adds ``quota`` to ``shard``, ``key``,
    ``wanted`` (blocks, a fraction) and ``limit`` (most blocks it can give).

    A shard has as many seats as its cells want together, rounded. Rounding every
    claim at a slightly too small and a slightly too large house size brackets each
    quota, so only about two quotients per cell compete for the seats in between."""
    shard = Window.partitionBy("shard")
    total, n = F.sum("wanted").over(shard), F.count(F.lit(1)).over(shard)
    claim = lambda house: F.floor(F.greatest(house, F.lit(0.0)) / F.col("total") * F.col("wanted") + 0.5)
    rounded = lambda house: F.when(F.col("total") > 0, F.least("limit", claim(house))).otherwise(0)
    bracketed = (
        cells.withColumns({"total": total, "n": n})
        .withColumn("low", rounded(F.col("total") - F.col("n") / 2 - 1))
        .withColumn("high", rounded(F.col("total") + F.col("n") / 2 + 1))
        .withColumn("seats", F.round("total") - F.sum("low").over(shard))
    )
    seats = F.when(F.col("high") > F.col("low"), F.sequence("low", F.col("high") - 1))
    rank = F.row_number().over(shard.orderBy(F.col("quotient").desc_nulls_last(), F.col("key").isNull(), "key", "seat"))
    won = (
        bracketed.withColumn("seat", F.explode_outer(seats))
        .withColumn("quotient", F.col("wanted") / (2 * F.col("seat") + 1))
        .withColumn("won", (F.col("seat").isNotNull() & (rank <= F.col("seats"))).cast("long"))
    )
    return won.groupBy("shard", "key").agg((F.first("low") + F.sum("won")).cast("long").alias("quota"))


def mix_sources(
    docs: DataFrame,
    *,
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shard_documents: int = SHARD_DOCUMENTS,
    seed: int = 11,
) -> DataFrame:
    """Words that the mix takes of each document.

    Input columns: ``doc_id``, ``text``, ``source``; others are ignored. Output:
    ``doc_id``, ``size``, ``source_size``, ``target`` (words wanted of its source),
    ``taken``. A null or blank text has size 0 and gives nothing; a null source is a
    source. ``taken`` is at most ``most`` times ``size``. An empty table gives an
    empty result. Equal input gives equal output, however it is stored."""
    shards = max(1, -(-docs.count() // shard_documents))
    order = F.xxhash64(docs["doc_id"], F.lit(seed))
    sizes = stored(
        docs.select(
            docs["doc_id"],
            docs["source"].alias("source"),
            F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.pmod(order, F.lit(shards)).cast("int").alias("shard"),
            F.xxhash64(order, F.lit(seed)).alias("place"),
        ),
        "mix-sizes",
    )
    named = lambda df: df.withColumn("key", F.concat(F.lit("="), "source")).drop("source")
    targets = named(source_targets(sizes, share, most))
    sizes = named(sizes)
    cell = ["shard", "key"]
    cells = (
        sizes.groupBy(*cell)
        .agg(F.sum("size").alias("words"))
        .alias("c")
        .join(targets.alias("t"), F.col("c.key").eqNullSafe(F.col("t.key")))
        .select("shard", "c.key", "words", "source_size", "target")
        .withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("words") / block_words)).cast("long"))
        .withColumn("wanted", F.coalesce(F.try_divide(F.col("target") * F.col("blocks"), F.col("source_size")), F.lit(0.0)))
        .withColumn("limit", F.floor(F.col("blocks") * most).cast("long"))
    )
    quotas = apportion(cells.select("shard", "key", "wanted", "limit"))
    same = lambda a, b: (F.col(f"{a}.shard") == F.col(f"{b}.shard")) & F.col(f"{a}.key").eqNullSafe(F.col(f"{b}.key"))
    plan = (
        cells.alias("c")
        .join(quotas.alias("q"), same("c", "q"))
        .select(
            "c.shard",
            "c.key",
            "source_size",
            "target",
            F.floor(F.col("quota") / F.col("blocks")).alias("rounds"),
            F.round((F.col("quota") % F.col("blocks")) * F.col("words") / F.col("blocks")).cast("long").alias("cut"),
        )
    )
    line = Window.partitionBy(*cell).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = sizes.withColumn("begin", F.sum("size").over(line) - F.col("size"))
    part = F.greatest(F.lit(0), F.least(F.col("cut") - F.col("begin"), F.col("size")))
    return (
        placed.alias("d")
        .join(plan.alias("p"), same("d", "p"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("rounds") * F.col("size") + part).cast("long").alias("taken"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and give half as many words
    again as there are."""
    return mix_sources(read_table(spark, data_dir, "documents"))
