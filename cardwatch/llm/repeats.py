"""Remove passages that occur more than once, by suffix arrays over bytes.

Every string of 200 bytes holds an anchor: the 64-byte run with the smallest hash in it.
Equal strings have equal anchors at equal places, so all places where a string may repeat
meet under one anchor's hash. The stretch of text that the strings with this anchor cover
is its segment.

1. Anchors are counted by hash and by the hash of their whole segment. A segment that
   occurs twice repeats as a whole.
2. Other segments of shared anchors are cut out and dealt to shards. A shard sorts the
   suffixes of its segments (Larsson-Sadakane refinement), takes common prefixes of
   neighbours (Kasai) and marks strings that occur twice in it.
3. An anchor with very many different segments is spread over several shards. Each sends
   its distinct strings on as sorted blocks, one for each range of string hashes. The
   blocks of a range are merged, and a binary search finds what two shards share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import mix, prefix_powers, read_table, stored, utf8_pieces

LENGTH = 200
ANCHOR = 64
BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
#: Segments of one anchor that a shard takes.
SHARD_SEGMENTS = 2000
#: A string in a block: its hash and where it starts.
STRING = np.dtype([("hash", "S16"), ("doc_id", np.int64), ("start", np.int64)])
MARK = "doc_id long, start long, end long"


def run_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the bytes between any starts and ends of ``data``."""
    up, down = prefix_powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODE[data] * up[:-1], out=total[1:])
    return lambda start, end: mix((total[end] - total[start]) * down[start])


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors among a text's run hashes: the first smallest one in every string.

    Returns (place of each anchor, first and last start of the strings that have it)."""
    width = LENGTH - ANCHOR + 1
    # Sliding minimum by doubling: the smallest hash in ever longer windows, and its place.
    least, place, size = hashes, np.arange(len(hashes)), 1
    while size < width:
        step = min(size, width - size)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        place = np.where(later, place[step:], place[:-step])
        size += step
    at, first = np.unique(place, return_index=True)
    return at, first, np.append(first[1:], len(place)) - 1


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for first, end, data, offsets in utf8_pieces(batch["text"]):
        for i in range(end - first):
            yield first + i, data[offsets[i] : offsets[i + 1]]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        out = [[np.zeros(0, np.int64)] for _ in range(5)]
        for i, data in _texts(batch):
            if len(data) < LENGTH:
                continue
            run_hash, begin = run_hashes(data), np.arange(len(data) - ANCHOR + 1)
            hashes = run_hash(begin, begin + ANCHOR)
            at, start, last = anchors(hashes)
            end = last + LENGTH
            around = mix(run_hash(start, end) + (end - start).astype(np.uint64) + (at - start).astype(np.uint64) * np.uint64(1 << 32))
            for column, values in zip(out, (np.full(len(at), ids[i]), hashes[at].view(np.int64), around.view(np.int64), start, end)):
                column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["doc_id", "anchor", "around", "start", "end"])


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in sorted order, and the rank of each.

    Symbols over 256 end a segment; each occurs once, in rising order. Suffixes are sorted
    by their first seven symbols. Then, by Larsson-Sadakane, groups of equal prefixes are
    refined by the rank of what follows, doubling the compared length; suffixes alone in
    their group are left as they are."""
    n, size = len(text), 7
    symbols = np.append(np.minimum(text, 257), np.zeros(size, np.int64))
    key, ended = np.zeros(n, np.int64), np.zeros(n, bool)
    for k in range(size):
        symbol = symbols[k : k + n]
        key = (key << 9) | np.where(ended, 0, symbol)
        ended |= symbol == 257
    # Where a segment ends within the key, the end symbols differ and rise with the place.
    order = np.argsort(key, kind="stable")
    rank = np.zeros(n + 1, np.int64)
    sorted_ = key[order]
    new = np.append(True, (sorted_[1:] != sorted_[:-1]) | ended[order[1:]])[:n]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    open_ = np.arange(n)
    while size < n:
        group = rank[order[open_]]
        same = np.append(False, group[1:] == group[:-1])
        open_ = open_[same | np.append(same[1:], False)]
        if not len(open_):
            break
        part = order[open_]
        key = rank[part] * (n + 1) + rank[np.minimum(part + size, n)]
        by = np.argsort(key)
        part, key = part[by], key[by]
        order[open_] = part
        new = np.append(True, key[1:] != key[:-1])
        rank[part] = np.maximum.accumulate(np.where(new, open_, 0)) + 1
        size *= 2
    return order, rank[:-1]


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
    """Common prefix (up to ``most``) of each suffix with the one sorted before it, for
    suffixes that start between ``starts`` and ``ends``; 0 for others.

    Kasai's scan: from one position to the next the length falls by at most one. All
    segments are scanned side by side."""
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    padded = np.append(text, np.arange(-most - 1, 0))
    out = np.zeros(len(text), np.int64)
    at, length = starts.copy(), np.zeros(len(starts), np.int64)
    while True:
        live = np.flatnonzero(at < ends)
        if not len(live):
            return out
        i = at[live]
        j, k = before[i], np.maximum(length[live] - 1, 0)
        k[j < 0] = 0
        more = np.flatnonzero(j >= 0)
        while len(more):
            more = more[(k[more] < most) & (padded[i[more] + k[more]] == padded[j[more] + k[more]])]
            k[more] += 1
        out[i], length[live] = k, k
        at[live] += 1


def _shard_marks(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of a shard's strings that repeat in it and, if its anchor has other shards,
    blocks with one of each string for the merge with them."""
    parts = [np.frombuffer(b, dtype=np.uint8).astype(np.int64) + 1 for b in rows["segment"]]
    # A segment ends with a symbol of its own, so no match crosses it.
    text = np.concatenate([np.append(p, 257 + i) for i, p in enumerate(parts)])
    lengths = np.array([len(p) + 1 for p in parts])
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(parts)), lengths)
    start, doc = rows["start"].to_numpy(), rows["doc_id"].to_numpy()
    order, _ = suffix_order(text)
    # Only these suffixes have room for a string before their segment ends.
    room = starts + lengths - LENGTH
    groups = np.flatnonzero(common_prefixes(text, order, starts, room, LENGTH)[order] < LENGTH)
    # Segments of a text overlap; a string repeats if it starts at two different places.
    place = (np.unique(doc, return_inverse=True)[1][owner] << 40) + start[owner] + np.arange(len(text)) - starts[owner]
    twice = np.minimum.reduceat(place[order], groups) != np.maximum.reduceat(place[order], groups)
    repeated = np.zeros(len(text), bool)
    repeated[order] = np.repeat(twice, np.diff(np.append(groups, len(text))))
    at = np.flatnonzero(repeated)
    # Strings next to each other are reported as one run.
    new = np.append(True, (np.diff(at) != 1) | (np.diff(owner[at]) != 0))[: len(at)]
    first, last = at[new], at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] if len(at) else at
    marks = pd.DataFrame({"doc_id": doc[owner[first]], "start": start[owner[first]] + first - starts[owner[first]]})
    marks["end"] = marks["start"] + last - first + LENGTH
    shards = int(rows["shards"].iloc[0])
    if shards > 1:
        at = order[groups]
        at = at[at < room[owner[at]]]
        marks = pd.concat([marks, _string_blocks(rows, owner[at], at - starts[owner[at]], shards)])
    else:
        marks["anchor"] = marks["part"] = marks["strings"] = None
    return marks[["doc_id", "start", "end", "anchor", "part", "strings"]].astype({c: "Int64" for c in ("doc_id", "start", "end", "anchor", "part")})


def _string_blocks(rows: pd.DataFrame, segment: np.ndarray, offset: np.ndarray, parts: int) -> pd.DataFrame:
    """The strings at these offsets of segments as sorted blocks, by range of their hash."""
    texts = rows["segment"].to_list()
    found = np.zeros(len(segment), STRING)
    found["hash"] = [hashlib.blake2b(texts[i][k : k + LENGTH], digest_size=16).digest() for i, k in zip(segment, offset)]
    found["doc_id"] = rows["doc_id"].to_numpy()[segment]
    found["start"] = rows["start"].to_numpy()[segment] + offset
    found = found[np.argsort(found["hash"])]
    leading = np.ascontiguousarray(found["hash"]).view(">u4")[::4].astype(np.int64)
    part = (leading * parts) >> 32
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    blocks = [found[i:j].tobytes() for i, j in zip(first, np.append(first[1:], len(found)))]
    return pd.DataFrame({"anchor": rows["anchor"].iloc[0], "part": part[first], "strings": blocks})


def _shared_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings that more than one block of the same hash range holds."""
    strings = np.frombuffer(b"".join(rows["strings"]), STRING)
    merged = np.sort(strings["hash"])
    copies = np.searchsorted(merged, strings["hash"], "right") - np.searchsorted(merged, strings["hash"], "left")
    shared = strings[copies > 1]
    return pd.DataFrame({"doc_id": shared["doc_id"], "start": shared["start"], "end": shared["start"] + LENGTH})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``end``: bytes covered by strings of 200 bytes that also
    start elsewhere, in the same or another text. Spans may overlap."""
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    found = stored(texts.mapInArrow(_find_anchors, "doc_id long, anchor long, around long, start long, end long"), "anchors")
    segments = found.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "end")).alias("one"))
    segments = stored(segments, "segments")
    twice = segments.where("n > 1").select("anchor", "around")
    whole = found.join(twice, ["anchor", "around"]).select("doc_id", "start", "end")
    # One of each segment represents it where an anchor has several.
    several = segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    chosen = segments.join(several, "anchor").select("anchor", "m", "one.*")
    shards = F.ceil(F.col("m") / SHARD_SEGMENTS).cast("int")
    wanted = chosen.select(
        "doc_id", F.struct("anchor", "start", "end", shards.alias("shards"), F.pmod(F.xxhash64("doc_id", "start"), shards).cast("int").alias("shard")).alias("s")
    )
    wanted = wanted.groupBy(F.col("doc_id").alias("wanted_doc")).agg(F.collect_list("s").alias("cuts"))
    cut = texts.join(wanted, texts["doc_id"] == wanted["wanted_doc"]).select("doc_id", F.col("text").cast("binary").alias("bytes"), F.explode("cuts").alias("s"))
    cut = cut.select("doc_id", "s.*", F.substring("bytes", F.col("s.start") + 1, F.col("s.end") - F.col("s.start")).alias("segment"))
    # Small anchors share a sort: a shard is a set of anchors.
    bins = F.when(F.col("shards") > 1, F.xxhash64("anchor", "shard")).otherwise(F.pmod("anchor", F.lit(max(1, found.count() // 20_000))))
    marks = cut.withColumn("bin", bins).groupBy("bin", F.col("shards") > 1).applyInPandas(_shard_marks, f"{MARK}, anchor long, part long, strings binary")
    marks = stored(marks, "repeat-marks")
    merged = marks.where("strings is not null").groupBy("anchor", "part").applyInPandas(_shared_strings, MARK)
    return whole.unionByName(marks.where("strings is null").select("doc_id", "start", "end")).unionByName(merged)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut all repeated passages out of every text in ``docs`` (``doc_id``, ``text``).

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept`` (the other bytes, joined). What is removed is judged on the input. Null
    counts as empty; other columns are ignored."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for (i, data), spans in zip(_texts(batch), batch["spans"].to_pylist()):
                change = np.zeros(len(data) + 1, np.int64)
                for s in spans or []:
                    change[s["start"]] += 1
                    change[s["end"]] -= 1
                gone = np.cumsum(change)[:-1] > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(docs).distinct().groupBy(F.col("doc_id").alias("span_doc")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    joined = texts.join(spans, texts["doc_id"] == spans["span_doc"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without repeated passages."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
