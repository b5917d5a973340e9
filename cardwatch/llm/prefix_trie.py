"""The trie of all conversation prefixes, built as double-array tries.

A turn is known by a 128-bit fingerprint of its role and text, a prefix by one of its
turns' fingerprints. Prefixes that very many conversations share are the upper nodes; there
are at most ``MOST_UPPER`` of them, whatever the input's size. Below them every conversation
belongs to one shard, chosen by the first prefix that is no upper node. A shard numbers its
distinct turns densely and packs its nodes into BASE and CHECK arrays: the child of node
``s`` by turn ``t`` is the slot ``BASE[s] + t``, and ``CHECK`` of that slot names ``s``. What
the shards found below the upper nodes is then added up along these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import mix, stored

#: A prefix is an upper node from so many conversations on, or from more on if else there
#: could be over MOST_UPPER of them.
SHARED = 2048
MOST_UPPER = 50_000
#: Conversations per shard, on average.
SHARD = 4096
#: Ids are joined for a digest in blocks that span so many ids, as a power of two.
BLOCK_BITS = 16

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], dtype=np.uint64)
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, ends_sha256 string"


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: the fingerprints and sizes of its turns in order."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        turns["turn"].cast("long").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.char_length(text).cast("long").alias("chars"),
    )
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conversations["conv_id"].cast("long").alias("conv_id")), allowMissingColumns=True)
    path = F.sort_array(F.collect_list("turn"))
    found = rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))
    return found.select("conv_id", *(F.col(f"path.{c}").alias(c) for c in ("a", "b", "chars")))


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, bounds of each conversation's turns, their two fingerprints, their sizes."""
    flat = [batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("a", "b", "chars")]
    lengths = batch["a"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return batch["conv_id"].to_numpy(), np.append(0, np.cumsum(lengths)), np.stack(flat[:2]).view(np.uint64), flat[2]


def prefix_keys(bounds: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """A 128-bit key, as two rows, of the prefix that ends at each turn."""
    lengths = np.diff(bounds)
    depth = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
    out = np.zeros_like(turns)
    for k, factor in enumerate(_FACTORS):
        powers = np.full(int(lengths.max(initial=0)) + 1, factor)
        powers = np.multiply.accumulate(powers)
        total = np.append(np.uint64(0), np.cumsum(turns[k] * powers[depth], dtype=np.uint64))
        out[k] = mix(total[1:] - np.repeat(total[bounds[:-1]], lengths) + depth.astype(np.uint64))
    return out


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, bounds, turns, chars = _lists(batch)
        keys = prefix_keys(bounds, turns).view(np.int64)
        lengths = np.diff(bounds)
        depth = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths) + 1
        before = np.where(depth > 1, np.append(0, keys[0][:-1])[: len(depth)], 0)
        columns = [keys[0], keys[1], before, depth, chars, np.repeat(ids, lengths)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "before", "depth", "chars", "conv_id"])


def upper_nodes(paths: DataFrame) -> pd.DataFrame:
    """The root and all prefixes that many conversations share, parents first: key ``a`` and
    ``b``, ``parent`` (row number), ``depth``, ``chars`` of the last turn, ``n_convs`` and the
    smallest ``conv_id``."""
    size = paths.agg(F.count("conv_id").alias("n"), F.min("conv_id").alias("least"), F.coalesce(F.sum(F.size("a")), F.lit(0)).alias("turns")).first()
    least = max(SHARED, size.turns // MOST_UPPER + 1)
    rows = paths.mapInArrow(_prefixes, "a long, b long, before long, depth long, chars long, conv_id long")
    found = rows.groupBy("a", "b").agg(
        *(F.first(c).alias(c) for c in ("before", "depth", "chars")), F.count("conv_id").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    upper = found.where(F.col("n_convs") >= least).toPandas().sort_values(["depth", "a", "b"])
    root = pd.DataFrame([dict(a=0, b=0, before=0, depth=0, chars=0, n_convs=size.n, conv_id=size.least)])
    upper = pd.concat([root, upper], ignore_index=True) if size.n else root[:0]
    place = {(depth, a): i for i, (depth, a) in enumerate(zip(upper["depth"], upper["a"]))}
    upper["parent"] = [place.get((depth - 1, before), -1) for depth, before in zip(upper["depth"], upper["before"])]
    return upper


def _attach(upper: pd.DataFrame, shards: int):
    """Find for each conversation its last upper node and its shard (-1: it ends there)."""
    order = np.lexsort((upper["b"], upper["a"]))
    a, b = upper["a"].to_numpy(np.int64)[order], upper["b"].to_numpy(np.int64)[order]

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, bounds, turns, _ = _lists(batch)
            keys = prefix_keys(bounds, turns).view(np.int64)
            at = np.minimum(np.searchsorted(a, keys[0]), len(a) - 1)
            shared = (a[at] == keys[0]) & (b[at] == keys[1])
            # Prefixes of an upper node are upper nodes, so their number is its depth.
            count = np.append(0, np.cumsum(shared))
            depth = count[bounds[1:]] - count[bounds[:-1]]
            last = bounds[:-1] + depth
            node = np.zeros(len(depth), dtype=np.int64)
            node[depth > 0] = order[at[last[depth > 0] - 1]]
            ends = last == bounds[1:]
            shard = np.full(len(depth), -1)
            shard[~ends] = (keys[0].view(np.uint64)[last[~ends]] % np.uint64(shards)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(node), pa.array(shard)], [*batch.schema.names, "upper", "shard"])

    return attach


class DoubleArray:
    """BASE and CHECK arrays over dense turn numbers; slot 0 is the root."""

    def __init__(self, size: int):
        self.base = np.zeros(size + 1, dtype=np.int64)
        self.check = np.full(size + 1, -1, dtype=np.int64)
        self.check[0] = 0
        self.full = 1  # No slot below it is free.

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))

    def _free(self, start: int, n: int) -> np.ndarray:
        """The first ``n`` free slots from ``start`` on."""
        width = 2 * n + 64
        while True:
            self._reach(start + width)
            free = np.flatnonzero(self.check[start : start + width] < 0)
            if len(free) >= n:
                return free[:n] + start
            width *= 2

    def add(self, parent: np.ndarray, turn: np.ndarray) -> None:
        """Add children to nodes without any: distinct pairs, sorted by parent and turn."""
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1])) if len(parent) else np.zeros(0, np.int64)
        counts = np.diff(np.append(first, len(parent)))
        for k in np.flatnonzero(counts > 1):
            family = slice(first[k], first[k] + counts[k])
            offsets = turn[family] - turn[first[k]]
            start, tried = self.full, 8
            while True:
                slots = self._free(start, tried)
                self._reach(slots[-1] + offsets[-1] + 1)
                fits = np.flatnonzero((self.check[slots[:, None] + offsets[None, : 1 << 10]] < 0).all(axis=1))
                fits = next((s for s in slots[fits] if (self.check[s + offsets] < 0).all()), None)
                if fits is not None:
                    break
                start, tried = slots[-1] + 1, min(2 * tried, 1024)
            self.base[parent[first[k]]] = fits - turn[first[k]]
            self.check[fits + offsets] = parent[first[k]]
        single = first[counts == 1]
        if len(single):
            slots = self._free(self.full, len(single))
            self.base[parent[single]] = slots - turn[single]
            self.check[slots] = parent[single]
            self.full = int(slots[-1]) + 1

    def child(self, node: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """The child of each node by each turn, or -1."""
        slot = self.base[node] + turn
        inside = (slot > 0) & (slot < len(self.check))
        slot = np.where(inside, slot, 0)
        return np.where(inside & (self.check[slot] == node), slot, -1)


def _digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


NOTHING = hashlib.sha256(b"").hexdigest()


def shard_nodes(ids: np.ndarray, lengths: np.ndarray, turns: np.ndarray, chars: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Build a trie of conversations that all have turns, and sum up its nodes.

    ``turns`` are dense turn numbers of all conversations on end. Returns the nodes without
    the root, parents first (``parent`` is a row number or -1), and the node where each
    conversation ends."""
    starts = np.cumsum(lengths) - lengths
    trie, node = DoubleArray(int(turns.max()) + 1), np.zeros(len(ids), dtype=np.int64)
    levels, parents, sizes, kinds = [], [], [], int(turns.max()) + 1
    active = np.arange(len(ids))
    depth = 0
    while len(active):
        turn = turns[starts[active] + depth]
        edges, one = np.unique(node[active] * kinds + turn, return_index=True)
        trie.add(edges // kinds, edges % kinds)
        node[active] = trie.child(node[active], turn)
        levels.append(node[active[one]])
        parents.append(edges // kinds)
        sizes.append(chars[starts[active[one]] + depth])
        depth += 1
        active = active[lengths[active] > depth]
    slots, check = np.concatenate(levels), np.concatenate(parents)
    row = np.full(len(trie.check), -1)
    row[slots] = np.arange(len(slots))
    parent = row[check]
    out = {"parent": parent, "depth": np.repeat(np.arange(1, depth + 1), [len(x) for x in levels]), "n_children": np.bincount(parent[parent >= 0], minlength=len(slots))}
    ends = row[node]
    n_convs, least = np.bincount(ends, minlength=len(slots)), np.full(len(slots), np.iinfo(np.int64).max)
    np.minimum.at(least, ends, ids)
    leaves, saved = (out["n_children"] == 0).astype(np.int64), np.zeros(len(slots), np.int64)
    size, cuts = np.concatenate(sizes), np.append(0, np.cumsum([len(x) for x in levels]))
    for start, end in zip(cuts[-2::-1], cuts[:0:-1]):
        level = slice(start, end)
        saved[level] += (n_convs[level] - 1) * size[level]
        if start:
            above = parent[level]
            np.minimum.at(least, above, least[level])
            for total in (n_convs, leaves, saved):
                np.add.at(total, above, total[level])
    return out | {"conv_id": least, "n_convs": n_convs, "n_leaves": leaves, "saved_chars": saved}, ends


def dense_numbers(turns: np.ndarray) -> np.ndarray:
    """Number distinct pairs of fingerprints from 0 on, without gaps."""
    order = np.lexsort(turns)
    changed = (turns[:, order[1:]] != turns[:, order[:-1]]).any(axis=0)
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.append(0, np.cumsum(changed))
    return out


def _build(upper: pd.DataFrame):
    above_id, above_depth = upper["conv_id"].to_numpy(np.int64), upper["depth"].to_numpy(np.int64)

    def build(key, table):
        batch = table.combine_chunks().to_batches()[0]
        ids, bounds, turns, chars = _lists(batch)
        top = batch["upper"].to_numpy()
        # A conversation goes on below its last upper node. That node comes first in the
        # trie, as a turn of its own, so that equal turns below different ones stay apart.
        skip = above_depth[top]
        own = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds)) >= np.repeat(skip, np.diff(bounds))
        dense = dense_numbers(turns[:, own])
        lengths = np.diff(bounds) - skip
        first = np.cumsum(lengths) - lengths
        tops, top_turn = np.unique(top, return_inverse=True)
        nodes, ends = shard_nodes(ids, lengths + 1, np.insert(dense, first, dense.max() + 1 + top_turn), np.insert(chars[own], first, 0))
        order = np.lexsort((ids, ends))
        found, at = np.unique(ends[order], return_index=True)
        digests = np.full(len(nodes["parent"]), NOTHING, dtype=object)
        digests[found] = [_digest(part) for part in np.split(ids[order], at[1:])]
        of_top = np.full(len(digests), -1)
        top_rows = np.flatnonzero(nodes["parent"] < 0)
        # Children of the root are in the order of their turn numbers, as the tops are.
        of_top[top_rows] = tops
        deep = np.flatnonzero(nodes["parent"] >= 0)
        upper_of, node_of = of_top.copy(), nodes["parent"]
        for level in range(2, int(nodes["depth"].max()) + 1):
            rows = np.flatnonzero(nodes["depth"] == level)
            upper_of[rows] = upper_of[node_of[rows]]
        is_top = nodes["depth"][deep] == 2
        parent_id = np.where(is_top, above_id[upper_of[deep]], nodes["conv_id"][node_of[deep]])
        columns = {
            "conv_id": nodes["conv_id"][deep],
            "depth": nodes["depth"][deep] - 1 + above_depth[upper_of[deep]],
            "parent_conv_id": parent_id,
            **{c: nodes[c][deep] for c in ("n_convs", "n_children", "n_leaves", "saved_chars")},
            "ends_sha256": digests[deep],
            "upper": np.where(is_top, upper_of[deep], -1),
        }
        return pa.table({c: pa.array(v, pa.string() if c == "ends_sha256" else pa.int64()) for c, v in columns.items()})

    return build


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each node's blocks of ids, which come in order, one after the other."""
    rows = (row for batch in batches for row in zip(batch["upper"].to_pylist(), batch["ids"].to_pylist()))
    for node, blocks in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for k, (_, ids) in enumerate(blocks):
            digest.update(f",{ids}".encode() if k else ids.encode())
        yield pa.RecordBatch.from_pydict({"upper": pa.array([node], pa.int64()), "ends_sha256": pa.array([digest.hexdigest()])})


def _merge_upper(upper: pd.DataFrame, below: pd.DataFrame) -> pd.DataFrame:
    """Add what the shards found below each upper node, and sum up along these."""
    total = {c: np.zeros(len(upper), np.int64) for c in ("n_children", "n_leaves", "saved_chars")}
    for c, values in total.items():
        values[below["upper"].to_numpy(np.int64)] = below[c].to_numpy(np.int64)
    parent, size = upper["parent"].to_numpy(), (upper["n_convs"] - 1) * upper["chars"]
    for i in range(len(upper) - 1, -1, -1):
        total["n_leaves"][i] += total["n_children"][i] == 0
        total["saved_chars"][i] += size[i]
        if i:
            total["n_children"][parent[i]] += 1
            total["n_leaves"][parent[i]] += total["n_leaves"][i]
            total["saved_chars"][parent[i]] += total["saved_chars"][i]
    parent_id = upper["conv_id"].to_numpy()[parent].astype(object)
    parent_id[:1] = None
    return upper[["conv_id", "depth", "n_convs"]].assign(parent_conv_id=parent_id, upper=np.arange(len(upper)), **total)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix trie of ``conv_id``, ``turn``, ``role``, ``text``.

    Turns are taken in the order of ``turn`` (null first); turns with equal numbers in an
    order that depends on their contents only. Null roles and texts are empty; rows without
    a ``conv_id`` are left out, as are other columns. ``conversations`` may name further ids,
    those without turns included. Without any conversation there is no node.

    Columns: the smallest ``conv_id`` below the node, ``depth`` (0 is the root), the parent's
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here on),
    ``saved_chars`` (characters that conversations from here on share with another, each
    node's text counted once), and ``ends_sha256``, a digest of the ids that end here."""
    spark = turns.sparkSession
    paths = stored(_paths(turns, conversations), "conversation-paths")
    upper = upper_nodes(paths)
    if not len(upper):
        return spark.createDataFrame([], NODE)
    shards = int(upper["n_convs"][0]) // SHARD + 1
    attached = paths.mapInArrow(_attach(upper, shards), "conv_id long, a array<long>, b array<long>, chars array<long>, upper long, shard long")
    nodes = attached.where("shard >= 0").groupBy("shard").applyInArrow(_build(upper), f"{NODE}, upper long")
    nodes = stored(nodes, "trie-nodes")

    below = nodes.where("upper >= 0").groupBy("upper").agg(
        F.count("upper").alias("n_children"), *(F.sum(c).alias(c) for c in ("n_leaves", "saved_chars"))
    )
    merged = spark.createDataFrame(
        _merge_upper(upper, below.toPandas()),
        "conv_id long, depth long, n_convs long, parent_conv_id long, upper long, n_children long, n_leaves long, saved_chars long",
    )
    # A block spans a fixed range of ids, so no group grows with the input.
    block = F.shiftright("conv_id", BLOCK_BITS).alias("block")
    blocks = attached.where("shard < 0").groupBy("upper", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = blocks.repartition("upper").sortWithinPartitions("upper", "block").select("upper", "ids").mapInArrow(_digests, "upper long, ends_sha256 string")
    merged = merged.join(ends, "upper", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
    columns = [c.split()[0] for c in NODE.split(", ")]
    return nodes.select(columns).unionByName(merged.select(columns))
