"""Connected components of a link table, without gathering links or groups anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link every node's neighbours (``large``: the greater, else the smaller ones and
    the node itself) to the smallest of them."""
    seen = edges if not large else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    joined = seen.join(least, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b"))
        )
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) of every linked node.

    ``edges`` has ``a`` and ``b``; direction, repeats and self-links do not matter.
    Alternates two star contractions until each node is linked to its root only; the
    number of passes grows with the logarithm of the longest chain."""
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "components")
        after = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if after == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = after
