"""Removal of lines that several documents share, without joining lines.

The hashes of lines found in more than one document get a sharded minimal perfect
hash: a function from each hash to its own slot in compact arrays of fingerprints,
document counts and first documents.  The arrays are files in the cluster's shared
folder.  Documents probe them and are never joined or shuffled, however many
documents share a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino.llm.hash_index import build_index, look_up
from cedolino.llm.tables import documents

SPACE = " \t\n\v\f\r"
MIN_CHARS = 10
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
NO_ID = -(2**63)  # stands for a null doc_id, which is smaller than any other


def line_hash(line: str) -> int | None:
    """128-bit hash of what lines are compared by: stripped, with A-Z in lower case.

    None for lines of under MIN_CHARS characters, which are never dropped.
    """
    line = line.strip(SPACE)
    return xxhash.xxh3_128_intdigest(line.encode().translate(LOWER)) if len(line) >= MIN_CHARS else None


def _halves(hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(h.to_bytes(16, "little") for h in hashes), np.uint64)
    return both[::2].copy(), both[1::2].copy()


def shared_lines(docs: DataFrame) -> DataFrame:
    """Hashes ``h1``, ``h2`` of lines in at least two documents, with ``first_doc`` and ``n_docs``."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                own = {line_hash(line) for line in (text.as_py() or "").split("\n")} - {None}
                found += own
                ids += [doc_id] * len(own)
            a, b = _halves(found)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(ids, pa.int64())], ["h1", "h2", "doc_id"])

    lines = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), "text").mapInArrow(hashes, "h1 long, h2 long, doc_id long")
    counted = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count("*").alias("n_docs"))
    return counted.where("first_doc < last_doc").drop("last_doc")


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """Every document without the lines that a document of smaller ``doc_id`` has first.

    Rows are ``doc_id``, ``text`` (the lines that stay), ``n_lines`` (before dropping),
    ``n_dropped`` and ``most_docs`` (in how many documents the most frequent of the
    dropped lines is found).  Null or empty text is one empty line.  Rows that repeat
    with their ``doc_id`` count as one document and lose nothing to each other.
    """
    index = build_index(shared_lines(docs))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            lines = [(text.as_py() or "").split("\n") for text in batch["text"]]
            hashed = [(row, i, h) for row, own in enumerate(lines) for i, line in enumerate(own) if (h := line_hash(line)) is not None]
            owner = np.array([NO_ID if ids[row] is None else ids[row] for row, _, _ in hashed], np.int64)
            found, first, n_docs = look_up(index, *_halves([h for _, _, h in hashed]), ["first_doc", "n_docs"])
            n_lines, most = [len(own) for own in lines], [0] * len(lines)
            for at in np.flatnonzero(found & (first < owner)):
                row, i, _ = hashed[at]
                lines[row][i] = None
                most[row] = max(most[row], int(n_docs[at]))
            kept = [[line for line in own if line is not None] for own in lines]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "text": pa.array(["\n".join(own) for own in kept], pa.string()),
                "n_lines": pa.array(n_lines, pa.int64()),
                "n_dropped": pa.array([n - len(own) for n, own in zip(n_lines, kept, strict=True)], pa.int64()),
                "most_docs": pa.array(most, pa.int64()),
            })

    schema = "doc_id long, text string, n_lines long, n_dropped long, most_docs long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(drop, schema)


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how many lines it has and loses, and the digest of what stays."""
    return drop_shared_lines(documents(spark, tables)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "most_docs")
