"""Small documents that the tests build, odd rows included."""

import re
import zlib

WORD = re.compile(r"[^\x20\x09-\x0D]+")

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up for the tests: null, empty, blank, repeated and very long texts.
ODD_TEXTS = [None, "", " \t\n", "one", "one", "a b c d e f", "é ü x y z", "long " * 60_000]


def documents(spark, texts, langs=None, sources=None, first_id=0):
    rows = [
        (first_id + i, t, langs[i] if langs else "en", sources[i] if sources else f"src{i % 3}", len(t or ""))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def words(text):
    return WORD.findall(text or "")


def fold(doc_id):
    return zlib.crc32(str(doc_id).encode())
