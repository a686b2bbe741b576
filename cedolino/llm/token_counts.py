"""Counting the tokens of whole texts.

Tasks encode texts in batches of about equal size in bytes and return only the
counts, so the ids of one batch at most are in memory.  A long text is cut into
pieces where no token can reach across, which leaves its count as it is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cedolino.llm.encoding import default_tokenizer
from cedolino.llm.tables import documents
from cedolino.llm.worker import kept

LIMIT = 4096
PIECE_CHARS = 50_000  # longer texts are cut
BATCH_BYTES = 1_000_000


class TokenCounter:
    """Counts tokens as the library of a tokenizer file does by default, without added ones.

    ``.model`` files are read by sentencepiece.  Their tokens may begin with a space but have
    none after another character, and a space is put before every text; so a text is cut at a
    single space, which the next piece gets back.  ``.json`` files are read by tokenizers,
    for byte-level and space-dropping encoders, whose words never reach across a single space.
    """

    def __init__(self, path: str):
        self.encode: Callable[[list[str]], list]
        if path.endswith(".model"):
            # This sign stands for a space within the library, so texts are not cut beside it.
            self.cut, self.dropped = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])"), 1
            model = SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            self.cut, self.dropped = re.compile(r"(?<=\S) (?=\S)"), 0
            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode = lambda texts: tokenizer.encode_batch(texts, add_special_tokens=False)

    def pieces(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > PIECE_CHARS and (space := self.cut.search(text, start + PIECE_CHARS)):
            yield text[start : space.start()]
            start = space.start() + self.dropped
        yield text[start:]

    def counts(self, texts: Iterator[str], n: int) -> np.ndarray:
        """The number of tokens of each of the ``n`` texts."""
        found, owners, waiting, size = np.zeros(n, np.int64), [], [], 0

        def count() -> None:
            np.add.at(found, owners, [len(ids) for ids in self.encode(waiting)])

        for owner, text in enumerate(texts):
            for piece in self.pieces(text):
                owners.append(owner)
                waiting.append(piece)
                size += len(piece.encode())
                if size >= BATCH_BYTES:
                    count()
                    owners, waiting, size = [], [], 0
        if waiting:
            count()
        return found


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """For every row its ``doc_id``, ``n_bytes`` (of UTF-8) and ``n_tokens``.

    Null text counts as empty and has none.  Repeated rows are each counted, and a null
    ``doc_id`` stays null.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept((TokenCounter, tokenizer), lambda: TokenCounter(tokenizer))
        for batch in batches:
            texts = batch["text"]
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            counts = counter.counts((text.as_py() or "" for text in texts), len(texts))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None, limit: int = LIMIT) -> DataFrame:
    """How long every document is in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    counted = count_tokens(documents(spark, tables), tokenizer or default_tokenizer("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
