"""Find benchmark items in documents by greedy string tiling over words.

Every run of five words of a benchmark item is a seed, known by its hash, and joined
with the same runs in documents. Running Karp-Rabin hashes over these seeds then find the
longest match that touches no marked word; it is marked, again and again, until none of
five words is left. The marked share of the item decides. As tiles may lie in any order,
reordered passages are caught too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import hashed_words, in_bitmap, key_bitmap, mix, prefix_powers, read_table, shingles, utf8_pieces

SEED_WORDS = 5
#: Share of an item's words that the tiles must cover.
COVERAGE = 0.5
#: Slots of the bitmap that drops most runs of words that no item has.
FILTER_BITS = 24


def word_seeds(df: DataFrame, key: str, size: int, bitmap: np.ndarray | None = None) -> DataFrame:
    """``key``, ``place`` (first word), ``seed`` and ``n_words`` of every run of
    ``size`` words in ``text``; with a bitmap, of those that it lets through."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in utf8_pieces(batch["text"]):
                hashes, bounds, _ = hashed_words(data, offsets)
                values, owner = shingles(hashes, bounds, size)
                counts = np.diff(bounds)
                runs = np.maximum(counts - size + 1, 0)
                place = np.arange(len(values)) - np.repeat(np.cumsum(runs) - runs, runs)
                if bitmap is not None:
                    found = np.flatnonzero(in_bitmap(bitmap, values))
                    values, owner, place = values[found], owner[found], place[found]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[key].take(pa.array(owner + first)),
                        pa.array(place.astype(np.int32)),
                        pa.array(values.view(np.int64)),
                        pa.array(counts[owner].astype(np.int32)),
                    ],
                    [key, "place", "seed", "n_words"],
                )

    kind = df.schema[key].dataType.simpleString()
    return df.select(df[key], df["text"].alias("text")).mapInArrow(seeds, f"{key} {kind}, place int, seed long, n_words int")


def _window_hashes(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any window follows by one subtraction."""
    up, down = prefix_powers(len(seeds))
    return np.append(np.uint64(0), np.cumsum(mix(seeds) * up[:-1], dtype=np.uint64)), down


def _free_runs(free: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How many usable seeds follow each other from every seed on."""
    stop = np.append(~free[:-1] | (np.diff(place) != 1), True)
    ends = np.flatnonzero(stop)
    run = ends[np.searchsorted(ends, np.arange(len(free)))] - np.arange(len(free)) + 1
    return np.where(free, run - ~free[np.arange(len(free)) + run - 1], 0)


def tile(place: np.ndarray, seed: np.ndarray, item_seed: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles as (place in the text, place in the item, words).

    ``place`` and ``seed`` are the seeds that the text shares with the item, by place;
    ``item_seed`` has the item's in order. Each pass finds the longest length at which a
    window of free words of both sides has equal hashes, and marks all such windows."""
    sides = [(place.astype(np.int64), *_window_hashes(seed)), (np.arange(len(item_seed)), *_window_hashes(item_seed))]
    free = [np.ones(len(side[0]), dtype=bool) for side in sides]
    tiles = []
    while True:
        runs = [_free_runs(f, side[0]) for f, side in zip(free, sides)]

        def windows(k: int) -> list[tuple[np.ndarray, np.ndarray]]:
            out = []
            for run, (_, total, down) in zip(runs, sides):
                at = np.flatnonzero(run >= k)
                out.append((at, (total[at + k] - total[at]) * down[at]))
            return out

        low, high = 0, int(min(run.max(initial=0) for run in runs))
        while low < high:
            k = (low + high + 1) // 2
            (_, a), (_, b) = windows(k)
            low, high = (k, high) if np.isin(b, a).any() else (low, k - 1)
        if not low:
            return sorted(tiles, key=lambda t: t[1])
        (at, a), (item_at, b) = windows(low)
        order = np.argsort(a, kind="stable")
        at, a = at[order], a[order]
        begin, end = np.searchsorted(a, b, "left"), np.searchsorted(a, b, "right")
        after: dict[int, int] = {}
        for j, first, y in zip(item_at, begin, end):
            # Words once marked stay marked, so each window is passed over once.
            x = after.get(first, first)
            while x < y and not free[0][at[x] : at[x] + low].all():
                x += 1
            if x < y and free[1][j : j + low].all():
                words = low + size - 1
                tiles.append((int(place[at[x]]), int(j), words))
                for side, start in ((0, place[at[x]]), (1, j)):
                    # A seed is used up when any of its words is marked.
                    lo, hi = np.searchsorted(sides[side][0], [start - size + 1, start + words])
                    free[side][lo:hi] = False
            after[first] = x


def _tile_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [
            tile(np.array([s["place"] for s in shared]), np.array([s["seed"] for s in shared]).view(np.uint64), np.asarray(item).view(np.uint64), SEED_WORDS)
            for shared, item in zip(rows["shared"], rows["item_seeds"])
        ]
        out = rows[["doc_id", "item_id", "item_words"]].copy()
        out["covered_words"] = [sum(t[2] for t in tiles) for tiles in found]
        out["n_tiles"] = [len(tiles) for tiles in found]
        out["longest_tile"] = [max((t[2] for t in tiles), default=0) for tiles in found]
        yield out


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold an item of the benchmark, one row per document and item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. Columns: ``doc_id``, ``item_id``, ``item_words``,
    ``covered_words``, ``n_tiles``, ``longest_tile``, ``coverage``. Case of A-Z does not
    matter. Null, empty and blank texts match nothing, nor do items of fewer than five
    words. Items that occur twice are reported for each ``item_id``."""
    items = word_seeds(benchmark, "item_id", SEED_WORDS)
    bitmap = key_bitmap(items, "seed", FILTER_BITS)
    item_seeds = items.groupBy("item_id", F.col("n_words").alias("item_words")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "seed"))), lambda s: s["seed"]).alias("item_seeds")
    )
    times = items.groupBy("item_id", "n_words", "seed").agg(F.count(F.lit(1)).alias("times")).withColumnRenamed("n_words", "item_words")
    shared = word_seeds(docs, "doc_id", SEED_WORDS, bitmap).drop("n_words").join(times, "seed")
    per_seed = shared.groupBy("doc_id", "item_id", "item_words", "seed").agg(
        F.collect_list("place").alias("places"), F.first("times").alias("times")
    )
    # The words that shared seeds cover at most rule out nearly all pairs.
    pairs = (
        per_seed.groupBy("doc_id", "item_id", "item_words")
        .agg(F.sum("times").alias("times"), F.collect_list(F.transform("places", lambda p: F.struct(p.alias("place"), F.col("seed").alias("seed")))).alias("shared"))
        .where(F.col("times") * SEED_WORDS >= coverage * F.col("item_words"))
        .select("doc_id", "item_id", F.array_sort(F.flatten("shared")).alias("shared"))
    )
    kinds = {f.name: f.dataType.simpleString() for f in pairs.schema}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, item_words int, covered_words int, n_tiles int, longest_tile int"
    tiled = pairs.join(item_seeds, "item_id").mapInPandas(_tile_rows, schema)
    share = F.col("covered_words") / F.col("item_words")
    return tiled.withColumn("coverage", share).where(share >= coverage)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents leak which benchmark items."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
