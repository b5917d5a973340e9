"""Words, shared text expressions and intermediate tables for the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes of words are 64 bits wide; two different words of
one corpus share a hash with a chance of about (distinct words)^2 / 4e19.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared scratch folder and read it back.

    Later steps start from the stored rows, also after an executor is lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def fold(key: Column) -> Column:
    """An unsigned 32-bit CRC of a key written as text, for reproducible folds."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary"))


def key_bitmap(keys: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of ``2**bits`` slots, set where some key's ``slot`` falls.

    It lets a scan drop most rows that a later exact join would drop. Its size is
    fixed; with more keys it only lets more rows through."""
    slots = keys.select(slot(F.col(column), bits).alias("slot"))
    parts = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    )
    rows = parts.toPandas()
    out = np.zeros(max(1, (1 << bits) // 64), dtype=np.int64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def slot(key: Column, bits: int) -> Column:
    return key.bitwiseAND(F.lit((1 << bits) - 1))


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys.astype(np.uint64) & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) != 0


CHUNK = 4096


def count_chunks(counts: np.ndarray) -> pa.RecordBatch:
    """Rows of (chunk, counts) that ``sum_chunks`` adds up. A chunk's numbers take as many
    bytes as its largest one needs."""
    parts = counts.reshape(-1, CHUNK)
    most = parts.max(axis=1)
    used = np.flatnonzero(most)
    packed = [parts[i].astype(np.min_scalar_type(most[i])).tobytes() for i in used]
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(packed, pa.binary())], ["chunk", "counts"])


def _add_counts(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tasks' counts of one chunk arrive in batches, so their number does not matter."""
    total = np.zeros(CHUNK, dtype=np.int64)
    for batch in batches:
        for value in batch["counts"]:
            packed = value.as_buffer()
            total += np.frombuffer(packed, dtype=f"u{packed.size // CHUNK}").astype(np.int64)
    yield pa.RecordBatch.from_pydict({"chunk": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})


def add_chunks(df: DataFrame) -> DataFrame:
    """Add up the dense counts of all tasks: one row per chunk."""
    return df.groupBy("chunk").applyInArrow(_add_counts, "chunk int, counts binary")


def sum_chunks(df: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' counts; ``size`` is fixed, so it is small."""
    out = np.zeros(size, dtype=np.int64)
    for row in add_chunks(df).toLocalIterator():
        out[row.chunk * CHUNK : (row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, dtype=np.int64)
    return out


# --- Vectorised words of whole Arrow columns -------------------------------------

#: Text is handled in pieces of about this many bytes, so memory does not grow with a batch.
PIECE_BYTES = 1 << 20
#: Most texts in a piece; a text's place in it fits 10 bits.
PIECE_TEXTS = 1024

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_GAP = np.zeros(256, dtype=bool)
_IS_GAP[[32, 9, 10, 11, 12, 13]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODE = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ np.uint64(0xA0761D6478BD642F)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into pieces of whole texts: (first row, row after the
    last, UTF-8 bytes, offsets of the texts in them). Null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1
        end = min(max(end, at + 1), at + PIECE_TEXTS, n)
        yield at, end, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    up, down = np.full(n + 1, _MULTIPLIER), np.full(n + 1, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_POWERS = [_powers(1)]


def prefix_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of the odd multiplier, and of its inverse modulo 2^64. They are
    kept for the next call."""
    if len(_POWERS[0][0]) <= n:
        _POWERS[0] = _powers(2 * n)
    up, down = _POWERS[0]
    return up[: n + 1], down[: n + 1]


#: Words are hashed in blocks of this many bytes.
_BLOCK = 1 << 18
_PLACES = np.multiply.accumulate(np.append(np.uint64(1), np.full(_BLOCK - 1, _MULTIPLIER)))


def _word_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum over each word's bytes of their codes times the multiplier's power at their
    place in the word, modulo 2^64."""
    out = np.zeros(len(starts), dtype=np.uint64)
    k = 0
    while k < len(starts):
        stop = int(np.searchsorted(ends, starts[k] + _BLOCK, side="right"))
        if stop <= k:
            # A word longer than a block is summed up in parts.
            total = 0
            for at in range(starts[k], ends[k], _BLOCK):
                part = data[at : min(at + _BLOCK, ends[k])]
                total += pow(int(_MULTIPLIER), int(at - starts[k]), 1 << 64) * int(np.sum(_BYTE_CODE[part] * _PLACES[: len(part)], dtype=np.uint64))
            out[k] = np.uint64(total % (1 << 64))
            k += 1
            continue
        first, last = starts[k], ends[stop - 1]
        begins = starts[k:stop] - first
        place = np.arange(last - first) - np.repeat(begins, np.diff(np.append(begins, last - first)))
        block = data[first:last]
        out[k:stop] = np.add.reduceat(np.where(_IS_GAP[block], np.uint64(0), _BYTE_CODE[block] * _PLACES[place]), begins)
        k = stop
    return out


def hashed_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Hash every word: (hash of each word, first word of each text and one more
    bound, first byte of each word and the byte after it). No word spans two texts."""
    if lower:
        data = _LOWER[data]
    gap = _IS_GAP[data]
    first = ~gap
    first[1:] &= gap[:-1]
    inner = offsets[1:-1]
    inner = inner[inner < len(data)]
    first[inner] = ~gap[inner]
    last = ~gap
    last[:-1] &= gap[1:]
    ends_text = inner[inner > 0] - 1
    last[ends_text] = ~gap[ends_text]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = mix(_word_sums(data, starts, ends) + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets), (starts, ends)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the text of each."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * _MULTIPLIER + hashes[k : k + n]
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = owner[:n] == owner[size - 1 :]
    return mix(out[whole]), owner[:n][whole]
