"""Write web pages to WARC archives compressed with a shared dictionary, and read them.

An archive is a file of Zstandard frames. The first is skippable and holds a dictionary
built from a sample of the records; each record after it is a frame of its own, so single
records can be fetched by offset. Equal payloads are stored once: the page with the
smallest id is a ``response``, the others are ``revisit`` records that refer to it.

Executors write the files with Arrow's file systems. Every task attempt writes a file of
its own and reports it when done; only reported files count, so a lost executor or a
repeated task leaves no record missing or doubled.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import read_table, stored
from cardwatch.session import scratch_path

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records that teach the dictionary, and how many characters of each.
SAMPLE_RECORDS = 400
SAMPLE_CHARS = 8000
RECORD_ID = "<urn:x-page:{}>"
LEVEL = 3


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record with the page's HTTP response; a revisit leaves out its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]+", "%20", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = RECORD_ID.format(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on records; empty if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _compression(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``copy_id`` and ``refers_to`` of every page whose payload an earlier id has.

    Only digests are shuffled, summed up before; no group of copies meets in a task."""
    html = F.coalesce(pages["html"], F.lit("")).cast("binary")
    keys = pages.select(pages["page_id"].alias("copy_id"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    keys = keys.where(F.col("size") >= least_bytes)
    first = keys.groupBy("digest", "size").agg(F.min("copy_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(first, ["digest", "size"]).where("copy_id != refers_to").select("copy_id", "refers_to")


def write_archives(pages: DataFrame, folder: str, *, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) below
    ``folder``. Returns ``path`` and ``n_records`` of every archive. A null page has an
    empty payload. Payloads of at least ``least_bytes`` are stored once."""
    rows = pages.select(pages["page_id"], pages["url"].alias("url"), pages["html"].alias("html"))
    every = max(1, rows.count() // SAMPLE_RECORDS)
    sample = rows.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).limit(SAMPLE_RECORDS)
    samples = sample.select("page_id", "url", F.substring("html", 1, SAMPLE_CHARS).alias("html")).collect()
    dictionary = build_dictionary([record(r.page_id, r.url, (r.html or "").encode(), None, date) for r in samples])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        name, written = f"pages-{uuid.uuid4().hex}.warc.zst", 0
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_compression(dictionary))
        system.create_dir(base, recursive=True)
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                    payload = (html.as_py() or "").encode()
                    out.write(compressor.compress(record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date)))
                    written += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": pa.array([written], pa.int64())})

    copies = first_copies(pages, least_bytes)
    marked = rows.join(copies, rows["page_id"] == copies["copy_id"], "left").select("page_id", "url", "html", "refers_to")
    return stored(marked.mapInArrow(write, "path string, n_records long"), "warc-files")


def read_records(source: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(dict_data=_compression(source.read(size)))
    with decompressor.stream_reader(source, read_across_frames=True, closefd=False) as stream:
        buffer = b""
        while True:
            while b"\r\n\r\n" not in buffer:
                more = stream.read(1 << 16)
                if not more:
                    if buffer:
                        raise ValueError("the archive ends within a record")
                    return
                buffer += more
            head, buffer = buffer.split(b"\r\n\r\n", 1)
            fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in head.decode().split("\r\n")[1:])}
            need = int(fields["content-length"]) + 4
            parts, have = [buffer], len(buffer)
            while have < need:
                parts.append(stream.read(max(1 << 16, need - have)))
                if not parts[-1]:
                    raise ValueError("the archive ends within a record")
                have += len(parts[-1])
            whole = b"".join(parts)
            buffer = whole[need:]
            yield fields, whole[: need - 4]


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives in ``path``: ``page_id``, ``url``, ``html``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and digest of a response come from its payload; those of a revisit, whose
    ``html`` is null, from its headers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda field: int(field[len("<urn:x-page:") : -1]) if field else None
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                rows = []
                with system.open_input_stream(name, compression=None) as source:
                    for fields, block in read_records(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        full = fields["warc-type"] == "response"
                        size = len(payload) if full else int(re.search(rb"Content-Length: (\d+)", http).group(1))
                        digest = payload_digest(payload) if full else fields["warc-payload-digest"].removeprefix("sha1:")
                        rows.append({
                            "page_id": number(fields["warc-record-id"]),
                            "url": fields["warc-target-uri"],
                            "html": payload.decode() if full else None,
                            "payload_bytes": size,
                            "payload_digest": digest,
                            "record_type": fields["warc-type"],
                            "refers_to": number(fields.get("warc-refers-to")),
                        })
                        if len(rows) == 64:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()), ("payload_bytes", pa.int64())]
        + [("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )
    columns = "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    paths = files.select("path")
    return paths.repartition(max(1, files.count()), "path").mapInArrow(read, columns)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list what the archives hold."""
    files = write_archives(read_table(spark, data_dir, "pages"), scratch_path(spark, "archives"))
    return read_archives(files).drop("url", "html")
