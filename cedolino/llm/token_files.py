"""Token ids of a corpus as memory-mappable Arrow files of equal-length sequences.

Every file holds consecutive documents (by ``doc_id``) as one stream of ids, an
end id after each document, cut into sequences of one length.  A sequence is a
row of two fixed-size lists, ``ids`` and ``mask``; the mask is false only on the
padding at the end of a file.  Fixed sizes make every sequence a plain slice of
the mapped file.  A second Arrow file beside it tells where each document lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cedolino.llm.encoding import default_tokenizer, encoder
from cedolino.llm.tables import documents, stored
from cedolino.session import run_dir

SEQUENCES_PER_BATCH = 256
PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` into token files under ``folder``; return one row per file.

    The rows are ``part`` (files in ``doc_id`` order), ``ids_path``, ``places_path``
    and ``n_tokens``.  Null text counts as empty, a null ``doc_id`` comes first, and
    repeated rows are each written.  A retried task writes files of its own names,
    and only those of the attempt that succeeded are listed.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = _file_system(folder)
        paths = [f"{root}/{kind}-{task.partitionId():06d}-{task.taskAttemptId()}.arrow" for kind in ("ids", "places")]
        total = 0
        encode = encoder(tokenizer)
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        with (
            store.open_output_stream(paths[0]) as ids_file,
            store.open_output_stream(paths[1]) as places_file,
            _SequenceWriter(ids_file, length, encode.dtype) as sequences,
            pa.ipc.new_file(places_file, PLACES) as places,
        ):
            batch = first
            while batch is not None:
                sizes = []
                for text in batch["text"]:
                    ids = np.append(encode.ids(text.as_py()), encode.dtype(end_id))
                    sequences.add(ids)
                    sizes.append(len(ids))
                starts = total + np.cumsum([0, *sizes])
                places.write_batch(pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(starts[:-1]), pa.array(np.array(sizes, np.int64))], schema=PLACES))
                total = int(starts[-1])
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "ids_path": [paths[0]], "places_path": [paths[1]], "n_tokens": [total]})

    return stored(ordered.mapInArrow(write, "part long, ids_path string, places_path string, n_tokens long"), "token-file-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (packed little-endian unsigned 32-bit), read back from the files."""
    # One row per file, so an ordered sum over all of them stays small.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.withColumn("before", F.coalesce(before, F.lit(0))).repartition(max(1, files.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _file_system(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            tokens = TokenFile(store, file["ids_path"])
            with _open(store, file["places_path"]) as source:
                places = pa.ipc.open_file(source)
                for i in range(places.num_record_batches):
                    batch = places.get_batch(i)
                    for lo in range(0, batch.num_rows, 500):
                        part = batch.slice(lo, 500)
                        ids = [tokens.ids(*place).astype("<u4").tobytes() for place in zip(part["start"].to_pylist(), part["n_tokens"].to_pylist(), strict=True)]
                        start = pa.array(part["start"].to_numpy() + file["before"])
                        yield pa.RecordBatch.from_arrays([part["doc_id"], start, part["n_tokens"], pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


class TokenFile:
    """Random access to the sequences of one token file, without copying them."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.reader = pa.ipc.open_file(_open(store, path))
        self.length = self.reader.schema.field("ids").type.list_size
        self.cached: tuple[int, pa.RecordBatch | None] = (-1, None)

    def batch(self, i: int) -> pa.RecordBatch:
        if self.cached[0] != i:
            self.cached = (i, self.reader.get_batch(i))
        return self.cached[1]

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence ``i``; the ids are a view of the mapped file."""
        batch, row = self.batch(i // SEQUENCES_PER_BATCH), i % SEQUENCES_PER_BATCH
        return batch["ids"][row].values.to_numpy(), batch["mask"][row].values

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from position ``start`` of the file's stream."""
        size, found = SEQUENCES_PER_BATCH * self.length, []
        while n:
            i, lo = divmod(start, size)
            found.append(self.batch(i)["ids"].flatten().to_numpy()[lo : lo + n])
            start, n = start + len(found[-1]), n - len(found[-1])
        return np.concatenate(found) if len(found) != 1 else found[0]


class _SequenceWriter:
    def __init__(self, sink, length: int, dtype: type):
        self.length, self.size = length, SEQUENCES_PER_BATCH * length
        self.id_type = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(self.id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.n = [], 0

    def __enter__(self) -> _SequenceWriter:
        return self

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n += len(ids)
        if self.n >= self.size:
            stream = np.concatenate(self.waiting)
            whole = len(stream) // self.size * self.size
            for lo in range(0, whole, self.size):
                self._write(stream[lo : lo + self.size], self.size)
            self.waiting, self.n = [stream[whole:].copy()], len(stream) - whole

    def _write(self, ids: np.ndarray, used: int) -> None:
        columns = pa.array(ids, self.id_type), pa.array(np.arange(len(ids)) < used)
        self.writer.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns], schema=self.schema))

    def __exit__(self, *failure) -> None:
        if self.n and not failure[0]:
            last = np.concatenate(self.waiting)
            self._write(np.pad(last, (0, -len(last) % self.length)), len(last))
        self.writer.close()


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    return store, root


def _open(store: fs.FileSystem, path: str) -> pa.NativeFile:
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def token_places(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and check them by reading them back.

    One row per document: ``doc_id``, ``start``, ``n_tokens`` (with the end id) and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    folder = run_dir(spark, "token-files")
    files = write_token_files(documents(spark, tables), folder, tokenizer or default_tokenizer("byte_bpe_50k.json"))
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
