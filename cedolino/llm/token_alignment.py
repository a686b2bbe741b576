"""Alignment of two tokenizers over a corpus, and how often their tokens meet.

Tokens of a byte-level encoder and of a sentencepiece model overlap where they cover the
same bytes of a text; each such meeting is a link.  Counting the links of every pair of
tokens needs more room than memory has, so tasks spill them: a run holds the sorted
pair-document records of a bounded number of links, as one zstd file in the shared folder.
Only each run's counts by pair travel on, dealt by radix of the sentencepiece token.  A heap
merges the runs' counts pair by pair, and each total goes back to the runs that have the
pair, in their order.  So no task ever holds all records of a frequent pair.
"""

from __future__ import annotations

import hashlib
import heapq
import io
import re
from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cedolino.llm.encoding import default_tokenizer
from cedolino.llm.tables import documents, stored
from cedolino.llm.worker import kept
from cedolino.session import run_dir

RUN_LINKS = 4_000_000  # in a run, some 100 MB while it is sorted
GROUP_CHARS = 2_000_000  # of texts aligned at a time
CACHED_CHARS = 30_000_000  # of known words, counting 40 for each besides its own; about 300 MB
RADIX_BYTES = 200_000_000  # of text for each radix
MIN_RADIXES, MAX_RADIXES = 32, 1 << 15
# Neither encoder has a token across a single space between two other characters.
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
SPACE_SIGN = "▁"  # stands for a space in sentencepiece tokens, so texts that hold it can't be told apart
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
COUNTS = "path string, radix int, pairs binary, counts binary"
TOTALS = "path string, radix int, totals binary, best binary"


def byte_level_tokens(tokenizer: Tokenizer) -> dict[int, bytes]:
    """The bytes of every token of a byte-level encoder."""
    # Bytes that print are written as themselves, the others as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {i: bytes(byte.get(c, 0) for c in token) for token, i in tokenizer.get_vocab().items()}


def piece_tokens(model: SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes of every token of a sentencepiece model."""
    pieces = {i: model.id_to_piece(i) for i in range(model.get_piece_size())}
    return {i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE_SIGN, " ").encode() for i, p in pieces.items()}


class Aligner(dict):
    """Maps a word, or a stretch without single spaces, to its alignment, with a space before it.

    An alignment has the groups as text, the links as packed pairs (second token << 32 | first
    token), and the numbers of first tokens, second tokens and groups.  It is None if the tokens
    do not spell the word.
    """

    def __init__(self, a: str, b: str):
        super().__init__()
        self.a, self.b = Tokenizer.from_file(a), SentencePieceProcessor(model_file=b)
        self.a.encode_special_tokens = True
        self.a_bytes, self.b_bytes = byte_level_tokens(self.a), piece_tokens(self.b)
        self.chars = 0

    def words(self, text: str | None) -> list[str]:
        """The parts of a text that are aligned apart; none if it has no tokens."""
        return BETWEEN_WORDS.split(text) if text and SPACE_SIGN not in text else []

    def learn(self, words: set[str]) -> None:
        if self.chars > CACHED_CHARS:
            self.clear()
            self.chars = 0
        new = [w for w in words if w not in self]
        firsts = self.a.encode_batch([f" {w}" for w in new], add_special_tokens=False)
        for word, a, b in zip(new, firsts, self.b.encode(new, num_threads=1), strict=True):
            self[word] = self.align(f" {word}".encode(), a.ids, b)
            self.chars += 40 + len(word)

    def align(self, text: bytes, a: list[int], b: list[int]) -> tuple[str, bytes, int, int, int] | None:
        own, other = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(own) != text or b"".join(other) != text:
            return None
        groups, links = [], []
        i = j = from_i = from_j = 0
        end_a, end_b = len(own[0]), len(other[0])
        while True:
            links.append(b[j] << 32 | a[i])
            step_a, step_b = end_a <= end_b, end_b <= end_a
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(f"{','.join(map(str, a[from_i:i]))}|{','.join(map(str, b[from_j:j]))}")
                from_i, from_j = i, j
                if i == len(a):
                    return ";".join(groups), array("Q", links).tobytes(), len(a), len(b), len(groups)
            if step_a:
                end_a += len(own[i])
            if step_b:
                end_b += len(other[j])


class Run:
    """Alignments of some documents, gathered until they are spilled."""

    def __init__(self) -> None:
        self.docs: list[tuple] = []  # doc_id, n_a, n_b, n_groups, n_links, groups_sha256
        self.links: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, words: list[tuple | None]) -> None:
        if not words or None in words:
            self.docs.append((doc_id, 0, 0, 0, 0, ""))
            self.links.append(np.empty(0, np.uint64))
            return
        groups, packed, n_a, n_b, n_groups = zip(*words, strict=True)
        links = np.frombuffer(b"".join(packed), np.uint64)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        self.docs.append((doc_id, sum(n_a), sum(n_b), sum(n_groups), len(links), digest))
        self.links.append(links)
        self.size += len(links)

    def spill(self, store: fs.FileSystem, path: str, radixes: int) -> Iterator[dict]:
        """Write the run's records, sorted by radix, second and first token; yield its counts by pair."""
        links = np.concatenate(self.links)
        doc = np.repeat(np.arange(len(self.docs), dtype=np.uint32), [len(own) for own in self.links])
        second = links >> np.uint64(32)
        pair = (second % np.uint64(radixes)) << np.uint64(48) | second << np.uint64(24) | links & np.uint64(0xFFFFFF)
        order = np.argsort(pair, kind="stable")  # documents stay in order within a pair
        pair, doc = pair[order], doc[order]
        first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1]))[: len(pair)])
        times = np.diff(np.append(first, len(pair)))
        pairs, start = np.unique(pair[first], return_index=True)
        records = np.diff(np.append(start, len(first)))
        file = io.BytesIO()
        np.savez(file, doc=doc[first], times=times.astype(np.uint32), records=records.astype(np.uint32), docs=np.array(self.docs, object))
        with store.open_output_stream(path, compression="zstd") as out:
            out.write(file.getbuffer())
        counts = np.add.reduceat(times, start) if len(start) else times
        radix = (pairs >> np.uint64(48)).astype(np.int64)
        for r in np.unique(radix) if len(radix) else [0]:  # a run without links has its documents all the same
            own = slice(*np.searchsorted(radix, [r, r + 1]))
            yield {"path": path, "radix": int(r), "pairs": pairs[own].tobytes(), "counts": counts[own].astype(np.int64).tobytes()}


def merge_counts(runs: pa.Table) -> pa.Table:
    """Total count of every pair of one radix, for each run in the order of its pairs.

    ``best`` marks pairs whose count is the highest of their second token.
    """
    rows = runs.select(["pairs", "counts"]).to_pylist()

    def entries(run: int) -> Iterator[tuple[int, int, int]]:
        pairs, counts = np.frombuffer(rows[run]["pairs"], np.uint64), np.frombuffer(rows[run]["counts"], np.int64)
        for lo in range(0, len(pairs), 10_000):
            own = slice(lo, lo + 10_000)
            yield from ((pair, run, count) for pair, count in zip(pairs[own].tolist(), counts[own].tolist(), strict=True))

    totals, best = [array("q") for _ in rows], [array("b") for _ in rows]
    merged = heapq.merge(*map(entries, range(len(rows))))
    for _, same_second in groupby(merged, lambda e: e[0] >> 24):
        counted = []
        for _, same_pair in groupby(same_second, lambda e: e[0]):
            _, holders, counts = zip(*same_pair, strict=True)
            counted.append((sum(counts), holders))
        most = max(total for total, _ in counted)
        for total, holders in counted:
            for run in holders:
                totals[run].append(total)
                best[run].append(total == most)
    packed = [pa.array([part.tobytes() for part in parts], pa.binary()) for parts in (totals, best)]
    return pa.table([runs["path"], runs["radix"], *packed], ["path", "radix", "totals", "best"])


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """How the tokens of every text overlap, and how common its pairs of tokens are.

    ``a`` is the file of a byte-level encoder, which encodes a space and the text; ``b`` that of
    a sentencepiece model that puts a space before each text itself.  Strings of special tokens
    are ordinary text.  Rows are ``doc_id``; ``n_a``, ``n_b`` (tokens); ``n_groups`` (parts between
    places where tokens of both end); ``n_links`` (overlapping tokens); ``n_best`` (links whose
    pair is the most common one of its second token in the whole corpus, ties included);
    ``count_sum`` (of the links' corpus-wide counts); ``groups_sha256`` (digest of the ids in
    groups, as ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and those whose tokens do not spell them, have zeros and an empty
    ``groups_sha256``.  Repeated rows are each aligned and counted.
    """
    folder = run_dir(docs.sparkSession, "pair-runs")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    radixes = min(MAX_RADIXES, max(MIN_RADIXES, size // RADIX_BYTES))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, aligner, run, spilled = TaskContext.get(), kept((Aligner, a, b), lambda: Aligner(a, b)), Run(), 0
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)

        def spill() -> pa.RecordBatch:
            path = f"{root}/{task.partitionId():06d}-{task.taskAttemptId()}-{spilled}.zst"
            return pa.RecordBatch.from_pylist(list(run.spill(store, path, radixes)), COUNT_SCHEMA)

        for group in text_groups(batches):
            words = [aligner.words(text) for _, text in group]
            aligner.learn({w for own in words for w in own})
            for (doc_id, _), own in zip(group, words, strict=True):
                run.add(doc_id, [aligner[w] for w in own])
                if run.size >= RUN_LINKS:
                    yield spill()
                    run, spilled = Run(), spilled + 1
        if run.docs:
            yield spill()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for i in range(batch.num_rows):
                yield contributions(store, batch.slice(i, 1).to_pylist()[0])

    counts = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, COUNTS), "pair-counts")
    totals = counts.groupBy("radix").applyInArrow(merge_counts, TOTALS)
    by_run = totals.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("radix", "totals", "best"))).alias("parts"))
    return by_run.mapInArrow(finish, RESULT)


COUNT_SCHEMA = pa.schema([("path", pa.string()), ("radix", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())])


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, str | None]]]:
    """Rows in groups of about GROUP_CHARS."""
    group, chars = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            group.append((doc_id.as_py(), text.as_py()))
            chars += len(group[-1][1] or "")
            if chars >= GROUP_CHARS:
                yield group
                group, chars = [], 0
    if group:
        yield group


def contributions(store: fs.FileSystem, run: dict) -> pa.RecordBatch:
    """The results of a run's documents, from its records and the totals of its pairs."""
    with store.open_input_stream(run["path"], compression="zstd") as file:
        found = np.load(io.BytesIO(file.read()), allow_pickle=True)
    totals, best = (np.frombuffer(b"".join(part[c] for part in run["parts"]), t) for c, t in (("totals", np.int64), ("best", np.int8)))
    doc, times, records = found["doc"], found["times"].astype(np.int64), found["records"]
    doc_id, n_a, n_b, n_groups, n_links, digest = found["docs"].T
    sums = np.zeros((2, len(doc_id)), np.int64)
    np.add.at(sums[0], doc, times * np.repeat(best, records))
    np.add.at(sums[1], doc, times * np.repeat(totals, records))
    columns = [pa.array(list(c), pa.int64()) for c in (doc_id, n_a, n_b, n_groups, n_links)]
    return pa.RecordBatch.from_arrays([*columns, *map(pa.array, sums), pa.array(list(digest), pa.string())], [c.split()[0] for c in RESULT.split(", ")])


def aligned_documents(spark: SparkSession, tables: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """The alignment of all documents' tokens."""
    return align_tokens(documents(spark, tables), a or default_tokenizer("byte_bpe_50k.json"), b or default_tokenizer("piece_bpe_32k.model"))
