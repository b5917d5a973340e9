"""Exact Jaccard similarity join of documents on word shingles, by group counts.

Every document is a set of shingle hashes. Its point counts the hashes in 64 groups; the
sum of the smaller counts of two points bounds the overlap of their sets from above.

1. Equal sets are merged; one document stands for each.
2. Two sets of the wanted similarity share one of their first hashes in any common
   order (the first n - ceil(0.8 n) + 1 of n). Documents that share such a hash meet in a
   bucket. The order puts rare hashes first, judged by counts over all documents, so
   common passages make no large buckets. The order affects speed, never the result.
3. In a bucket, an R-tree over the points finds the partners that the bound allows.
4. Surviving pairs are compared exactly, and links joined to components. Pairs within a
   component already found need no comparison, so a group of n near copies costs about n
   comparisons, not n^2.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.graph import connected_components
from cardwatch.llm.text import (
    count_chunks,
    hashed_words,
    in_bitmap,
    key_bitmap,
    mix,
    read_table,
    shingles,
    slot,
    stored,
    sum_chunks,
    utf8_pieces,
)

SHINGLE_WORDS = 5
#: Similarity as a fraction of whole numbers, so that comparisons are exact.
SIMILAR = (80, 100)
GROUPS = 64
HASH_BITS = 48
COUNT_BITS = 20
LEAF = 32
#: Documents of a bucket that one task compares; larger buckets are split in blocks.
BLOCK = 20_000
#: Shingles per fine group, on average at most. In the tree's few groups the counts of two
#: long texts are much alike whatever they say; in fine groups they are not.
FINE = 4
FILTER_BITS = 22
SHARED_BITS = 25


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int, rank: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and their bounds.

    A text of fewer than ``size`` words has one shingle, the whole sequence. With
    ``rank`` (an order for each hash slot) a text's hashes stand in that order."""
    hashes, bounds, _ = hashed_words(data, offsets)
    values, owner = shingles(hashes, bounds, size)
    lengths = np.diff(bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = lengths[short] > k
            whole[more] = mix(whole[more] + hashes[bounds[short[more]] + k])
        values, owner = np.append(values, whole), np.append(owner, short)
    values = values >> np.uint64(64 - HASH_BITS)
    key = (owner.astype(np.uint64) << np.uint64(54)) | values
    if rank is not None:
        key |= rank[values & np.uint64(len(rank) - 1)] << np.uint64(HASH_BITS)
    key = np.unique(key)
    return key & np.uint64((1 << HASH_BITS) - 1), np.searchsorted(key >> np.uint64(54), np.arange(len(offsets)))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(bounds.astype(np.int64)), pa.array(values.astype(np.int64))).cast(pa.list_(pa.int64()))


def prefix_length(n: np.ndarray) -> np.ndarray:
    """How many first hashes a set of ``n`` shows so that it meets all similar sets."""
    wanted, of = SIMILAR
    return np.where(n > 0, n - -(-n * wanted // of) + 1, 0)


def _ranks(docs: DataFrame, size: int) -> np.ndarray:
    """A 6-bit rank for each slot of shingle hashes: rare ones first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in utf8_pieces(batch["text"]):
                hashes, bounds, _ = hashed_words(data, offsets)
                values = shingles(hashes, bounds, size)[0] >> np.uint64(64 - HASH_BITS)
                counts += np.bincount((values & np.uint64((1 << COUNT_BITS) - 1)).astype(np.int64), minlength=1 << COUNT_BITS)
        yield count_chunks(counts)

    counts = sum_chunks(docs.select(docs["text"].alias("text")).mapInArrow(count, "chunk int, counts binary"), 1 << COUNT_BITS)
    typical = max(1.0, float(np.median(counts)))
    return np.clip(np.floor(4 * np.log2(np.maximum(counts, 1) / typical)) + 4, 0, 63).astype(np.uint64)


def signatures(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` and ``first`` (the hashes it shows)."""
    rank = _ranks(docs, size)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in utf8_pieces(batch["text"]):
                values, bounds = shingle_sets(data, offsets, size, rank)
                n = np.diff(bounds)
                total = np.append(np.uint64(0), np.cumsum(mix(values), dtype=np.uint64))
                shown = prefix_length(n)
                place = np.arange(len(values)) - np.repeat(bounds[:-1], n)
                keep = place < np.repeat(shown, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, end - first),
                        pa.array(n.astype(np.int64)),
                        pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)),
                        _lists(values[keep], np.append(0, np.cumsum(shown))),
                    ],
                    ["doc_id", "n_shingles", "set_hash", "first"],
                )

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, set_hash long, first array<long>")


def fine_groups(n: np.ndarray) -> np.ndarray:
    """The number of fine groups for sets of ``n`` shingles, as a power of two."""
    return np.ceil(np.log2(np.maximum(n / FINE, GROUPS))).astype(np.int64)


def fine_overlap(a: np.ndarray, b: np.ndarray) -> int:
    """A bound of the overlap of two sets from their fine counts. Groups are ranges of the
    hashes, so the longer list folds onto the shorter."""
    if len(a) > len(b):
        a, b = b, a
    return int(np.minimum(a, b.reshape(len(a), -1).sum(axis=1)).sum())


def _shared(signed: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` and ``hash`` of the shown hashes in ``chosen`` (and a few more).

    A hash's low bits decide its rank, so the filter looks at the others."""
    bitmap = key_bitmap(chosen.select(F.shiftright("hash", COUNT_BITS).alias("h")), "h", SHARED_BITS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["first"].flatten()
            keep = pa.array(in_bitmap(bitmap, np.asarray(values) >> COUNT_BITS))
            rows = pc.list_parent_indices(batch["first"]).filter(keep)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows), batch["n_shingles"].take(rows), values.filter(keep)], ["doc_id", "n", "hash"]
            )

    return signed.select("doc_id", "n_shingles", "first").mapInArrow(find, "doc_id long, n long, hash long")


def _of_sets(docs: DataFrame, wanted: DataFrame, size: int, columns: dict[str, str], build: Callable[..., list[pa.Array]]) -> DataFrame:
    """``columns`` that ``build`` makes of the shingle sets (hashes and bounds) of the
    documents in ``wanted`` (and a few more)."""
    bitmap = key_bitmap(wanted.select(F.xxhash64("doc_id").alias("h")), "h", FILTER_BITS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_bitmap(bitmap, np.asarray(batch["slot"]))))
            for first, end, data, offsets in utf8_pieces(batch["text"]):
                made = build(*shingle_sets(data, offsets, size))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), *made], ["doc_id", *columns])

    rows = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"), slot(F.xxhash64(docs["doc_id"].cast("long")), FILTER_BITS).alias("slot")
    )
    return rows.mapInArrow(read, ", ".join(["doc_id long", *(f"{name} {kind}" for name, kind in columns.items())]))


def _counts(values: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Each set's point, and its counts in fine groups."""
    texts = len(bounds) - 1
    group = np.repeat(np.arange(texts), np.diff(bounds)) * GROUPS + (values % np.uint64(GROUPS)).astype(np.int64)
    points = np.bincount(group, minlength=texts * GROUPS).astype(np.int32)
    fine = [
        np.bincount((values[a:b] >> np.uint64(HASH_BITS - k)).astype(np.int64), minlength=1 << k).astype(np.uint16).tobytes()
        for a, b, k in zip(bounds[:-1], bounds[1:], fine_groups(np.diff(bounds)).tolist())
    ]
    return [pa.array([p.tobytes() for p in points.reshape(-1, GROUPS)], pa.binary()), pa.array(fine, pa.binary())]


def least_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest overlap with which sets of sizes ``a`` and ``b`` are similar."""
    wanted, of = SIMILAR
    return -(-(a + b) * wanted // (wanted + of))


class CountTree:
    """An R-tree over points of group counts, packed by set size."""

    def __init__(self, points: np.ndarray) -> None:
        self.sizes = points.sum(axis=1)
        self.order = np.lexsort((points[:, 0], self.sizes))
        self.points = points[self.order]
        starts = np.arange(0, len(points), LEAF)
        self.levels = [(np.maximum.reduceat(self.points, starts), np.minimum.reduceat(self.sizes[self.order], starts))]
        while len(self.levels[-1][0]) > LEAF:
            top, small = self.levels[-1]
            starts = np.arange(0, len(top), LEAF)
            self.levels.append((np.maximum.reduceat(top, starts), np.minimum.reduceat(small, starts)))

    def partners(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Points whose overlap with ``point`` may suffice, and the bound for each."""
        n = int(point.sum())
        nodes = np.arange(len(self.levels[-1][0]))
        for top, small in reversed(self.levels):
            nodes = nodes[nodes < len(top)]
            bound = np.minimum(top[nodes], point).sum(axis=1)
            nodes = nodes[bound >= least_overlap(n, small[nodes])]
            nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
        nodes = nodes[nodes < len(self.points)]
        bound = np.minimum(self.points[nodes], point).sum(axis=1)
        found = bound >= least_overlap(n, self.points[nodes].sum(axis=1))
        return self.order[nodes[found]], bound[found]


def _bucket_pairs(most: int | None):
    """Candidate pairs within each bucket: for every document its ``most`` best partners
    (all if None) in other components that the bound allows."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bucket", kind="stable")
        ids, roots, side, bucket = (rows[c].to_numpy() for c in ("doc_id", "root", "side", "bucket"))
        points = np.frombuffer(b"".join(rows["point"]), dtype=np.int32).reshape(-1, GROUPS)
        fine, sizes = [np.frombuffer(f, dtype=np.uint16) for f in rows["fine"]], points.sum(axis=1)
        cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(rows))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            r, s = roots[start:end], side[start:end]
            tree = CountTree(points[start:end])
            # The largest component's members are found from the others' side.
            names, counts = np.unique(r, return_counts=True)
            for i in np.flatnonzero(r != names[np.argmax(counts)]):
                found, bound = tree.partners(points[start + i])
                other = (r[found] != r[i]) & ((s[found] != s[i]) | (s[i] == 2))
                found, bound = found[other] + start, bound[other]
                enough = least_overlap(sizes[start + i], sizes[found])
                possible = [fine_overlap(fine[start + i], fine[k]) >= least for k, least in zip(found, enough)]
                found, bound = found[possible], bound[possible]
                if most is not None:
                    found = found[np.lexsort((ids[found], -bound))[:most]]
                if len(found):
                    left.append(np.full(len(found), ids[start + i]))
                    right.append(ids[found])
        a, b = np.concatenate(left), np.concatenate(right)
        return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()

    return find


def _tree_pairs(buckets: DataFrame, roots: DataFrame, counts: DataFrame, most: int | None, least: int) -> DataFrame:
    """Candidate pairs of all buckets of at least ``least`` documents that still hold
    several components. Small buckets share a task's call.

    A bucket of more than ``BLOCK`` documents is cut into blocks, and every pair of
    blocks is searched by a task of its own."""
    bins = buckets.count() // BLOCK + 1
    rows = buckets.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    open_ = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("m"), F.min("root").alias("lo"), F.max("root").alias("hi"))
    open_ = open_.where((F.col("lo") != F.col("hi")) & (F.col("m") >= least)).select("bucket", F.ceil(F.col("m") / BLOCK).cast("int").alias("blocks"))
    rows = rows.join(open_, "bucket").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("other", other).select(
        "bucket",
        "doc_id",
        "root",
        F.when(F.col("blocks") > 1, F.col("bucket")).otherwise(F.pmod("bucket", F.lit(bins))).alias("bin"),
        F.least("block", "other").alias("i"),
        F.greatest("block", "other").alias("j"),
        F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int")).alias("side"),
    )
    rows = rows.join(counts, "doc_id")
    return rows.groupBy("bin", "i", "j").applyInPandas(_bucket_pairs(most), "a long, b long").distinct()


def _near_sizes(a: str, b: str) -> Column:
    """Whether sets of these sizes can be similar."""
    wanted, of = SIMILAR
    return (F.col(a) * of >= F.col(b) * wanted) & (F.col(b) * of >= F.col(a) * wanted)


def _allowed(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """The pairs whose points and fine counts allow a large enough overlap."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (
                np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.int32).reshape(-1, GROUPS).astype(np.int64) for c in ("x", "y")
            )
            least = least_overlap(x.sum(axis=1), y.sum(axis=1))
            enough = np.minimum(x, y).sum(axis=1) >= least
            for i in np.flatnonzero(enough):
                u, v = (np.frombuffer(batch[c][i].as_buffer(), dtype=np.uint16) for c in ("u", "v"))
                enough[i] = fine_overlap(u, v) >= least[i]
            yield batch.select(["a", "b"]).filter(pa.array(enough))

    a = counts.select(F.col("doc_id").alias("a"), F.col("point").alias("x"), F.col("fine").alias("u"))
    b = counts.select(F.col("doc_id").alias("b"), F.col("point").alias("y"), F.col("fine").alias("v"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(bound, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The pairs whose sets are similar enough. Only the sets of these pairs are built."""
    wanted, of = SIMILAR
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = _of_sets(docs, ids, size, {"shingles": "array<long>"}, lambda values, bounds: [_lists(values, bounds)])
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    sizes = F.size("x") + F.size("y")
    return pairs.join(a, "a").join(b, "b").where(both * (of + wanted) >= sizes * wanted).select("a", "b")


def similar_components(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of 0.8 or more.

    Words are compared in lower case (A-Z). Columns: ``doc_id``, ``n_shingles`` (size of
    its set) and ``component_id`` (smallest ``doc_id`` reachable by links). Null, empty
    and blank texts have an empty set and stand alone. Other columns are ignored."""
    signed = stored(signatures(docs, size), "shingle-signatures")
    alike = signed.where("n_shingles > 0").groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("first_doc"))
    shown = signed.join(alike.select(F.col("first_doc").alias("doc_id")), "doc_id", "left_semi")
    shown = shown.select("doc_id", F.col("n_shingles").alias("n"), F.explode("first").alias("hash"))
    per_hash = shown.repartition("hash").groupBy("hash").agg(
        F.count(F.lit(1)).alias("m"),
        F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"),
        F.min(F.struct("doc_id", "n")).alias("pivot"),
        F.min("n").alias("least"),
        F.max("n").alias("most"),
    )
    # Two documents alone in a bucket need sizes that allow a link. Buckets with the
    # same members are searched once.
    per_hash = per_hash.where((F.col("m") > 2) | ((F.col("m") == 2) & _near_sizes("least", "most")))
    chosen = per_hash.groupBy(F.xxhash64("m", "members").alias("bucket")).agg(F.min(F.struct("hash", "pivot")).alias("x"))
    chosen = stored(chosen.select("bucket", "x.hash", "x.pivot"), "shared-hashes")
    members = _shared(signed, chosen).join(alike.select(F.col("first_doc").alias("doc_id")), "doc_id", "left_semi")
    buckets = stored(members.join(chosen, "hash").select("bucket", "doc_id", "n", "pivot"), "shingle-buckets")
    counts = stored(_of_sets(docs, buckets.select("doc_id"), size, {"point": "binary", "fine": "binary"}, _counts), "shingle-counts")

    # First every document against the smallest of its bucket, then what is still apart.
    pairs = buckets.where((F.col("doc_id") != F.col("pivot.doc_id")) & _near_sizes("n", "pivot.n"))
    tried = stored(pairs.select(F.col("doc_id").alias("a"), F.col("pivot.doc_id").alias("b")).distinct(), "tried-pairs")
    links = stored(_verified(stored(_allowed(tried, counts), "allowed-pairs"), docs, size), "links")
    # In large buckets the best partners come first; they merge most of what is alike.
    for most, least in ((4, LEAF), (None, 2)):
        roots = connected_components(links)
        pairs = stored(_tree_pairs(buckets, roots, counts, most, least).join(tried, ["a", "b"], "left_anti"), "tried-pairs")
        links = stored(links.unionByName(_verified(pairs, docs, size)), "links")
        tried = tried.unionByName(pairs)
    roots = connected_components(links)
    first = alike.join(roots, alike["first_doc"] == roots["node"], "left").select(
        "n_shingles", "set_hash", F.coalesce("root", "first_doc").alias("root")
    )
    return signed.join(first, ["n_shingles", "set_hash"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that are near copies of each other."""
    return similar_components(read_table(spark, data_dir, "documents"))
