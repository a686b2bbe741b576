"""Removal of passages that earlier documents have already, word for word.

1. Every document names some short runs of words such that two documents with a
   common passage of WINDOW words name a run in common (winnowing).
2. Stretches of text around runs named by several documents are dealt into shards.
3. In each shard the stretches' phrases, blocks of half a passage, are compiled into
   an Aho-Corasick automaton.  Streaming all stretches through it locates every
   occurrence of a phrase; comparing the words around it confirms the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino.llm.meetings import deal
from cedolino.llm.tables import documents, stored
from cedolino.llm.word_hashes import run_hashes, word_hashes

WINDOW = 50  # words; shorter repeats stay
PHRASE = WINDOW // 2  # any passage of WINDOW words contains a whole phrase, wherever it begins
RUN = 10
SHARD_BYTES = 1_000_000  # of text; an automaton takes some 40 bytes for each
# A null doc_id is smaller than any other; documents that share an id are told apart by their text.
KEY = ["coalesce(doc_id, -9223372036854775808) as doc", "xxhash64(text) as version"]


def named_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Run hash, first word and end of the words it stands for, over all windows.

    A window names the run of RUN words with the smallest hash within it, so equal
    windows name equal runs.  Consecutive windows that name the same run are one row.
    """
    if len(words) < WINDOW:
        return []
    runs = run_hashes(word_hashes(words), RUN)
    place = np.arange(len(runs), dtype=np.uint64)
    low = np.uint64((1 << 20) - 1)
    least, span, width = (runs & ~low) | (place & low), 1, WINDOW - RUN + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: len(runs) - width + 1], least[width - span :][: len(runs) - width + 1])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    end = np.concatenate([first[1:], [len(least)]])
    return list(zip((least[first] >> np.uint64(20)).tolist(), first.tolist(), (end + WINDOW - 1).tolist(), strict=True))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()  # at ASCII white space


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches around runs of words that at least two documents name, with the first of them as ``key``."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], [], []]
            for doc, version, text in zip(batch["doc"].to_pylist(), batch["version"].to_pylist(), batch["text"], strict=True):
                named = named_runs(_words(text.as_py()))
                for column, values in zip(columns, [*zip(*named, strict=True)] or [(), (), ()], strict=False):
                    column += values
                columns[3] += [doc] * len(named)
                columns[4] += [version] * len(named)
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["run", "start", "end", "doc", "version"])

    keyed = docs.selectExpr(*KEY, "text")
    named = stored(keyed.mapInArrow(runs, "run long, start int, end int, doc long, version long"), "named-runs")
    shared = named.groupBy("run").agg(F.min("doc").alias("key"), F.max("doc").alias("last")).where("key < last").drop("last")
    places = named.join(stored(shared, "shared-runs"), "run").groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end", "key")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = []
                for row in batch.slice(lo, 500).to_pylist():
                    words = _words(row["text"])
                    for start, end, key in _joined(row["places"]):
                        rows.append((key, row["doc"], row["version"], start, b" ".join(words[start:end])))
                if rows:
                    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["key", "doc", "version", "start", "words"])

    # Rows that repeat with their id and text count once.
    with_places = keyed.join(places, ["doc", "version"]).dropDuplicates(["doc", "version"])
    return with_places.mapInArrow(cut, "key long, doc long, version long, start int, words binary")


def _joined(places: list[dict]) -> list[tuple[int, int, int]]:
    """Neighbouring places with the same key as one stretch."""
    found: list[tuple[int, int, int]] = []
    for p in sorted(places, key=lambda p: p["start"]):
        if found and found[-1][2] == p["key"] and p["start"] <= found[-1][1] - WINDOW + 1:
            found[-1] = (found[-1][0], p["end"], p["key"])
        else:
            found.append((p["start"], p["end"], p["key"]))
    return found


class _Stretch:
    def __init__(self, words: list[bytes], ids: dict[bytes, int]):
        self.text = f" {b' '.join(words).decode('latin-1')} "
        self.n = len(words)
        # Half a passage of nothing on either side, so that every phrase has words around it.
        self.ids = np.pad(np.array([ids.setdefault(w, len(ids)) for w in words], np.int32), PHRASE, constant_values=-1)
        self.ends = np.cumsum([len(w) + 1 for w in words])
        self.repeated = np.zeros(len(words) - WINDOW + 1, bool)  # by a window's first word

    def phrases(self) -> Iterator[tuple[int, str]]:
        for i in range(0, self.n - PHRASE + 1, PHRASE):
            yield i, self.text[self.ends[i - 1] if i else 0 : self.ends[i + PHRASE - 1] + 1]

    def around(self, i: int) -> np.ndarray:
        """The phrase at word ``i`` with as many words before and after it."""
        return self.ids[i : i + 3 * PHRASE]

    def known(self, i: int) -> bool:
        """Whether all windows around the phrase at word ``i`` are known to repeat."""
        return bool(self.repeated[max(0, i - PHRASE) : i + 1].all())

    def compare(self, i: int, others: np.ndarray) -> None:
        """Mark the windows around the phrase at word ``i`` that any of the others has too."""
        own = self.around(i)
        same = (others == own) & (own >= 0)
        before, after = same[:, PHRASE - 1 :: -1], same[:, 2 * PHRASE :]
        # Common words next to the phrase, up to the first that differs.
        before = np.where(before.all(axis=1), PHRASE, before.argmin(axis=1))
        after = np.where(after.all(axis=1), PHRASE, after.argmin(axis=1))
        for b, a in set(zip(before.tolist(), after.tolist(), strict=True)):
            if b + a >= WINDOW - PHRASE:
                self.repeated[i - b : i + PHRASE + a - WINDOW + 1] = True


class _Holders:
    """The words around one phrase wherever an earlier document has it."""

    def __init__(self):
        self.rows, self.n = np.empty((2, 3 * PHRASE), np.int32), 0

    def add(self, row: np.ndarray) -> None:
        if self.n == len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty_like(self.rows)])
        self.rows[self.n] = row
        self.n += 1


def repeated_words(stretches: list[tuple[int, bytes]]) -> list[list[tuple[int, int]]]:
    """For each (document, words): first and end word of what a smaller document has too."""
    ids: dict[bytes, int] = {}
    found = [_Stretch(words.split(b" "), ids) for _, words in stretches]
    holders = {phrase: _Holders() for s in found for _, phrase in s.phrases()}
    phrases = ahocorasick.Automaton()
    for phrase, held in holders.items():
        phrases.add_word(phrase, held)
    phrases.make_automaton()

    order = sorted(range(len(found)), key=lambda i: stretches[i][0])
    for _, same in groupby(order, key=lambda i: stretches[i][0]):
        own = [found[i] for i in same]
        for s in own:
            for end, held in phrases.iter(s.text):
                if held.n:
                    at = int(np.searchsorted(s.ends, end)) - PHRASE + 1
                    if not s.known(at):
                        s.compare(at, held.rows[: held.n])
        # What repeats in full adds nothing: an earlier document already holds it.
        for s in own:
            for i, phrase in s.phrases():
                if not s.known(i):
                    holders[phrase].add(s.around(i))
    return [_runs(s.repeated) for s in found]


def _runs(repeated: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.view(np.int8), [0]])))
    return [(int(a), int(b) + WINDOW - 1) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Word ranges ``start`` to ``end`` of ``doc`` and ``version`` that a smaller document has too."""
    stretches = stored(repeated_stretches(docs), "stretches").withColumns({"member": F.xxhash64("doc", "version"), "weight": F.length("words")})

    def find(rows: pa.Table) -> pa.Table:
        rows = rows.group_by(["doc", "version", "start", "words"]).aggregate([])
        ranges = repeated_words(list(zip(rows["doc"].to_pylist(), rows["words"].to_pylist(), strict=True)))
        found = [
            (doc, version, start + a, start + b)
            for doc, version, start, own in zip(rows["doc"].to_pylist(), rows["version"].to_pylist(), rows["start"].to_pylist(), ranges, strict=True)
            for a, b in own
        ]
        columns = list(zip(*found, strict=True)) or [[], [], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["doc", "version", "start", "end"])

    dealt = deal(stretches, SHARD_BYTES).select("task", "doc", "version", "start", "words")
    return dealt.groupBy("task").applyInArrow(find, "doc long, version long, start long, end long")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the words that lie in passages of smaller documents.

    A word goes if WINDOW consecutive words around it are also found in a document of
    smaller ``doc_id``, judged on the texts as given.  Rows are ``doc_id``, ``text``
    (the words that stay, with single spaces), ``n_words`` (before) and ``n_removed``.
    Null text has no words; rows that repeat with their ``doc_id`` lose nothing to
    each other.
    """
    ranges = repeated_passages(docs).groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, own in zip(batch["text"], batch["ranges"].to_pylist(), strict=True):
                words = _words(text.as_py())
                stays = np.ones(len(words), bool)
                for r in own or []:
                    stays[r["start"] : r["end"]] = False
                counts.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                texts.append(b" ".join(words if not removed[-1] else [words[i] for i in np.flatnonzero(stays)]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    joined = docs.selectExpr("cast(doc_id as long) as doc_id", *KEY, "text").join(ranges, ["doc", "version"], "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(drop, "doc_id long, text string, n_words long, n_removed long")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how many words it has and loses, and the digest of what stays."""
    return drop_repeated_passages(documents(spark, tables)).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
