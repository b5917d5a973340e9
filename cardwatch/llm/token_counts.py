"""Count the subword tokens of whole texts without tokenizing most of their words.

A text is cut into pre-tokens where no vocabulary piece can join two of them, so each has
the same tokens alone as in the text. Before any text is read, every vocabulary string is
encoded alone; those that stay one token are counted by a look-up. Only other pre-tokens
are merged by the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import read_table

#: Ways to cut a text, the finest first: runs of letters or of other characters, with the
#: spaces before them; words with the spaces before them; no cut.
CUTS = (r" *(?:[^\W\d_²]+|(?:[\W\d_²](?<! ))+)| +", r" *[^ ]+| +", r"(?s:.+)")
#: Texts are cut in blocks of about this many characters, so memory stays bounded.
BLOCK = 1 << 20
#: Counts of merged pre-tokens that a task remembers, and the longest of them.
REMEMBERED, LONGEST = 1 << 18, 64
_NEXT_WORD = re.compile(r"(?<=[^ ]) ")


class TokenCounter(dict):
    """Token counts of pre-tokens, and of whole texts, under a sentencepiece model.

    ``model`` is the model file's content. The model must keep texts as they are but for
    a space put first, as models with byte fallback do; others are an error."""

    def __init__(self, model: bytes):
        super().__init__()
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        if self.encoder.normalize(" ﬁ  Á ") != "▁▁ﬁ▁▁Á▁":
            raise ValueError("the model changes texts before it splits them")
        encoder = self.encoder
        special = lambda i: encoder.is_control(i) or encoder.is_unknown(i) or encoder.is_byte(i) or encoder.is_unused(i)
        pieces = [encoder.id_to_piece(i).replace("▁", " ") for i in range(encoder.get_piece_size()) if not special(i)]
        self.pattern = next(p for p in map(re.compile, CUTS) if all(p.fullmatch(x) and len(p.findall(x)) == 1 for x in pieces))
        # A character of no piece keeps what follows it apart from the leading space.
        used = set("".join(pieces))
        self.apart = next(c for c in "\n\x01\x02\x03" if c not in used)
        self.before = len(encoder.encode(self.apart))
        self.update((x, 1) for x in pieces if self.merged(x) == 1)
        self.proven = dict(self)

    def merged(self, part: str) -> int:
        return len(self.encoder.encode(self.apart + part)) - self.before

    def __missing__(self, part: str) -> int:
        n = self.merged(part)
        if len(part) <= LONGEST:
            if len(self) >= len(self.proven) + REMEMBERED:
                self.clear()
                self.update(self.proven)
            self[part] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        text = " " + text.replace("▁", " ")
        total = at = 0
        while at < len(text):
            cut = _NEXT_WORD.search(text, at + BLOCK) if len(text) > at + BLOCK and self.pattern.pattern != CUTS[-1] else None
            end = cut.start() if cut else len(text)
            total += sum(map(self.__getitem__, self.pattern.findall(text, at, end)))
            at = end
        return total


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every whole text.

    ``model_path`` names a sentencepiece model on the machine that starts the job; its
    content goes to the executors. Null and empty texts have no bytes and no tokens.
    Repeated rows are counted each; other columns are ignored."""
    with open(model_path, "rb") as file:
        model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model)
        for batch in batches:
            tokens = pa.array([counter.count(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"], F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Count the tokens of every document, by default with the 32,000-piece model in the
    folder that ``TOKENIZER_DIR`` names."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
