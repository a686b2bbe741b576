"""Finding benchmark questions and answers in a corpus.

The items' windows of consecutive words go into one Aho-Corasick automaton, and
every document is scanned once.  Items and documents are compared as lower-case
words (ASCII letters, digits and all characters beyond ASCII) with single spaces
between them; found places are mapped back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino.llm.tables import documents
from cedolino.session import run_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")  # in the original text, either case
# Byte by byte: A-Z to lower case, word characters as they are, others to a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WINDOW = 10
# Items are dealt into lots of about so many characters, one automaton each, so
# that an automaton stays below some 150 MB.  Common benchmarks fit in one.
MAX_ITEM_CHARS = 2_000_000
KEPT_AUTOMATA = 3  # in each Python worker
BYTES_AT_ONCE = 64 << 20  # of text that each of several automata is run over in turn
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def words(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return (text or "").encode().translate(FOLD).split()


class ItemSearch:
    """An automaton over words, in which every word of the items is one character.

    It holds all windows of the items, each with its number of words and the items
    that have it.  An item shorter than a window is one window; an item without words
    has none.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int = WINDOW):
        self.letters: dict[bytes, str] = {}
        found: dict[str, tuple[int, set]] = {}
        for item_id, text in items:
            w = "".join([self.letters.setdefault(word, chr(len(self.letters) + 1)) for word in words(text)])
            for i in range(max(1, len(w) - window + 1) if w else 0):
                part = w[i : i + window]
                found.setdefault(part, (len(part), set()))[1].add(item_id)
        self.windows = ahocorasick.Automaton()
        for part, value in found.items():
            self.windows.add_word(part, value)
        self.windows.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, tuple[int, set]]]:
        """The last word of every occurrence of a window, and what is known of the window."""
        if not self.letters:
            return iter(())
        return self.windows.iter("".join(map(self.letters.get, words(text), repeat("\0"))))


class Hits:
    """Hit words and found items of one document, gathered over one or more automata."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.hit = np.zeros(len(words(text)), bool)
        self.item_ids: set[str] = set()

    def scan(self, search: ItemSearch) -> None:
        for last, (n, ids) in search.find(self.text):
            self.hit[last - n + 1 : last + 1] = True
            self.item_ids |= ids - {None}

    def spans(self) -> list[dict[str, int]]:
        """Where each run of hit words lies in the original text."""
        if not self.hit.any():
            return []
        edges = np.flatnonzero(np.diff(np.concatenate([[0], self.hit.view(np.int8), [0]])))
        places = [m.span() for m in WORD.finditer(self.text)]
        return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every document, the benchmark items it quotes.

    Rows are ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of an
    item's window), ``item_ids`` (as strings, sorted) and ``spans`` (where the hit
    words lie in the original text).  Null text has no words; repeated rows are
    each judged.  Items with a null ``item_id`` are found too, but not listed.
    """
    lots = _item_lots(benchmark)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _scanned(batches, lots, window):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_words": pa.array([len(h.hit) for h in found], pa.int64()),
                "n_hit": pa.array([int(h.hit.sum()) for h in found], pa.int64()),
                "item_ids": pa.array([sorted(h.item_ids) for h in found], pa.list_(pa.string())),
                "spans": pa.array([h.spans() for h in found], pa.list_(SPAN)),
            })

    schema = "doc_id long, n_words long, n_hit long, item_ids array<string>, spans array<struct<start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs``, all columns, without the documents that quote any benchmark item.

    Documents with null or empty text stay, and repeated rows share one fate.
    """
    lots = _item_lots(benchmark)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _scanned(batches, lots, window):
            yield batch.filter(pa.array([not h.hit.any() for h in found], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def _item_lots(benchmark: DataFrame) -> list[str]:
    """Folders in the shared work folder, each with items for one automaton."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    lot = F.pmod(F.xxhash64("item_id", "text"), F.lit(chars // MAX_ITEM_CHARS + 1)).cast("int")
    path = run_dir(benchmark.sparkSession, "benchmark-items")
    items.withColumn("lot", lot).write.partitionBy("lot").parquet(path)
    return [f"{path}/lot={r['lot']}" for r in items.select(lot.alias("lot")).distinct().collect()]


@lru_cache(maxsize=KEPT_AUTOMATA)
def _compiled(lot: str, window: int) -> ItemSearch:
    store, path = fs.FileSystem.from_uri(lot)
    items = dataset(path, format="parquet", filesystem=store).to_table(["item_id", "text"])
    return ItemSearch(list(zip(*items.to_pydict().values(), strict=True)), window)


def _groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches in a row that together have at least so many bytes."""
    group: list[pa.RecordBatch] = []
    for batch in batches:
        group.append(batch)
        if sum(b.nbytes for b in group) >= least:
            yield group
            group = []
    if group:
        yield group


def _scanned(batches: Iterator[pa.RecordBatch], lots: list[str], window: int) -> Iterator[tuple[pa.RecordBatch, list[Hits]]]:
    # Automata that a worker can't keep are compiled again for every group, not for every batch.
    for group in _groups(batches, BYTES_AT_ONCE if len(lots) > KEPT_AUTOMATA else 0):
        found = [[Hits(text.as_py()) for text in batch["text"]] for batch in group]
        for lot in lots:
            search = _compiled(lot, window)
            for hits in (h for own in found for h in own):
                hits.scan(search)
        lots = lots[::-1]  # the latest are still there
        yield from zip(group, found, strict=True)


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document quotes items of the ``benchmark`` table, and which.

    ``items_sha256`` is the digest of the found items' ids, joined by commas.
    """
    found = find_items(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
