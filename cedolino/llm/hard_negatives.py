"""Hard negatives: rows of another label that are nearly as similar to an anchor as a positive.

Vectors are sorted along a Hilbert curve and written as Parquet row groups, the blocks,
each with the least and greatest value in every dimension.  From these bounds, interval
arithmetic tells between which scores all rows of a block lie for an anchor.  An anchor
searches windows of scores, and only blocks that may reach into one are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cedolino.llm.hilbert import hilbert_keys
from cedolino.llm.tables import stored
from cedolino.session import run_dir

BLOCK_ROWS = 2048
GROUP_ROWS = 16_384  # whose anchors are searched for together, or that a task may read
CELL_BITS = 4
MOST = 1 << 27  # greatest size of an integer component, so that scores fit 64 bits
BLOCKS = "path string, part long, place int, n_rows long, low binary, high binary, anchors array<struct<anchor_id:long,label:long,vector:binary>>"
FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def integer_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Usable rows with components ``floor(scale * x)``; of rows that share a ``vec_id``, the least."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= MOST))  # neither holds for NaN
    named = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector"), "anchor")
    kept = named.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
    whole = kept.withColumn("vector", F.transform("vector", lambda x: F.floor(x)))
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones go on with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return found


def write_blocks(vectors: DataFrame) -> DataFrame:
    """Write all vectors in blocks along the curve; one row for each block, with the anchors in it."""
    vectors = stored(vectors, "vectors")
    size = F.array_max(F.transform("vector", lambda x: F.abs(x)))
    width, reach = vectors.agg(F.max(F.size("vector")), F.max(size)).first()
    width, reach, folder = width or 1, (reach or 0) + 1, run_dir(vectors.sparkSession, "vector-blocks")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (matrix(batch["vector"], width) + reach) * (1 << CELL_BITS) // (2 * reach)
            yield batch.append_column("key", pa.array(hilbert_keys(cells, CELL_BITS), pa.binary()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, table = TaskContext.get(), pa.Table.from_batches(batches, SORTED)
        if not len(table):
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path, blocks = f"{root}/{task.partitionId():06d}-{task.taskAttemptId()}.parquet", []
        names = ["vec_id", "label", *(f"x{i}" for i in range(width))]
        schema = pa.schema([(name, pa.int64()) for name in names])
        with store.open_output_stream(path) as file, pq.ParquetWriter(file, schema, compression="zstd") as writer:
            for place, lo in enumerate(range(0, len(table), BLOCK_ROWS)):
                block = table.slice(lo, BLOCK_ROWS).combine_chunks()
                own = matrix(block["vector"].combine_chunks(), width)
                writer.write_table(pa.table([block["vec_id"], block["label"], *own.T], schema=schema), BLOCK_ROWS)
                anchors = [{"anchor_id": block["vec_id"][i].as_py(), "label": block["label"][i].as_py(), "vector": own[i].tobytes()} for i in np.flatnonzero(block["anchor"])]
                blocks.append({"path": path, "part": task.partitionId(), "place": place, "n_rows": len(block), "low": own.min(axis=0).tobytes(), "high": own.max(axis=0).tobytes(), "anchors": anchors})
        yield pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)

    keyed = vectors.mapInArrow(place, "vec_id long, label long, vector array<long>, anchor boolean, key binary")
    ordered = keyed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id")
    blocks = stored(ordered.select("vec_id", "label", "vector", "anchor").mapInArrow(write, BLOCKS), "blocks")
    # Small files that follow each other on the curve make a group together, large ones several.
    files, rows = blocks.agg(F.countDistinct("path"), F.sum("n_rows")).first()
    home = F.expr(f"part div {max(1, GROUP_ROWS * files // (rows or 1))} * {1 << 32} + place div {max(1, GROUP_ROWS // BLOCK_ROWS)}")
    return blocks.withColumn("home", home).withColumn("folder", F.lit(folder))


SORTED = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int64())), ("anchor", pa.bool_())])
ANCHORS = pa.list_(pa.struct([("anchor_id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary())]))
BLOCK_SCHEMA = pa.schema([("path", pa.string()), ("part", pa.int64()), ("place", pa.int32()), ("n_rows", pa.int64()), ("low", pa.binary()), ("high", pa.binary()), ("anchors", ANCHORS)])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that any row between ``low`` and ``high`` can have with each vector."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


class Windows:
    """The best rows found so far in each window of scores of an anchor."""

    def __init__(self, windows: list[dict], same_label: bool, n: int):
        self.anchor, self.label, self.low, self.high = (np.array([w[c] for w in windows], np.int64) for c in ("anchor_id", "label", "low", "high"))
        ids, first, self.own = np.unique(self.anchor, return_index=True, return_inverse=True)
        self.vectors = np.stack([np.frombuffer(windows[i]["vector"], np.int64) for i in first])
        self.same_label, self.n = same_label, n
        self.found = np.empty((3, 0), np.int64)  # window, -score, vec_id

    def search(self, blocks: list[dict], store: fs.FileSystem) -> None:
        """Read the blocks that may hold more of the best rows, most promising first."""
        low, high = (np.stack([np.frombuffer(b[c], np.int64) for b in blocks]) for c in ("low", "high"))
        least, most = (bound[self.own] for bound in score_bounds(self.vectors, low, high))
        for i in np.argsort(-most.max(axis=0), kind="stable"):
            if ((most[:, i] >= self.low) & (least[:, i] <= self.high) & (self.low <= self.high)).any():
                with store.open_input_file(blocks[i]["path"]) as file:
                    self.add(pq.ParquetFile(file).read_row_group(blocks[i]["place"]))

    def add(self, block: pa.Table) -> None:
        ids, labels, *own = (column.to_numpy() for column in block.columns)
        scores = products(self.vectors, np.stack(own, axis=1))[self.own]
        fits = (scores >= self.low[:, None]) & (scores <= self.high[:, None]) & (ids != self.anchor[:, None])
        fits &= (labels == self.label[:, None]) == self.same_label
        window, row = np.nonzero(fits)
        found = np.concatenate([self.found, [window, -scores[window, row], ids[row]]], axis=1)
        found = found[:, np.lexsort(found[::-1])]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, rank < self.n]
        last = found[:, rank == self.n - 1]
        self.low[last[0]] = -last[1]  # only these or better ones are wanted from here on


def best_in_windows(windows: DataFrame, blocks: DataFrame, same_label: bool, n: int) -> DataFrame:
    """The ``n`` best rows in each window, of the anchor's label or of all others, with their ``rank``.

    ``windows`` has ``anchor_id``, ``label``, ``vector``, ``home``, ``positive_id``, ``low`` and ``high``.
    Every group of anchors meets every group of blocks in a task of its own, which reads only
    the blocks that it needs; then the best of all groups are taken.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            best = Windows(row["windows"], same_label, n)
            best.search(row["blocks"], fs.FileSystem.from_uri(row["folder"])[0])
            window, score, ids = best.found
            positive = pa.array([row["windows"][w]["positive_id"] for w in window], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(best.anchor[window]), positive, pa.array(ids), pa.array(-score)], ["anchor_id", "positive_id", "vec_id", "score"])

    asked = windows.groupBy("home").agg(F.collect_list(F.struct("anchor_id", "label", "vector", "positive_id", "low", "high")).alias("windows"))
    read = blocks.groupBy("folder", F.col("home").alias("read")).agg(F.collect_list(F.struct("path", "place", "low", "high")).alias("blocks"))
    asked, read = stored(asked, "asked"), stored(read, "read")
    tasks = max(1, asked.count() * read.count())
    met = asked.crossJoin(read).repartition(min(tasks, 10_000), "home", "read")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return met.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` says which rows are
    anchors.  A score is the inner product of integer vectors, ``floor(scale * x)``.  The
    positives of an anchor are the first other rows of its label by score, then by ``vec_id``.
    The negatives of a positive are the first rows of other labels, in the same order, that score
    at least ``percent`` / 100 of the positive and no more than it.

    Rows are ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.  Rows with a null or non-finite value anywhere, or with a component
    beyond 2**27 after scaling, take no part.  Rows that share a ``vec_id`` count as one, the one
    of least label and vector.  Shorter vectors count as going on with zeros.
    """
    blocks = write_blocks(integer_vectors(vectors.withColumn("anchor", F.coalesce(anchors, F.lit(False))), scale))
    own = blocks.selectExpr("home", "inline(anchors)")
    whole = own.selectExpr("*", "cast(null as long) as positive_id", f"{-(2**62)} as low", f"{2**62} as high")
    near = best_in_windows(whole, blocks, True, positives).selectExpr("anchor_id", "vec_id as positive_id", "score as positive_score")
    near = stored(near, "positives")
    # Only scores of 0 or more leave room between a share of them and themselves.
    below = near.where("positive_score >= 0").selectExpr("anchor_id", "positive_id", f"(positive_score * {percent} + 99) div 100 as low", "positive_score as high")
    hard = best_in_windows(own.join(below, "anchor_id"), blocks, False, negatives)
    return hard.join(near, ["anchor_id", "positive_id"]).selectExpr(
        "anchor_id", "positive_id", "cast(rank as int) as rank", "vec_id as negative_id", "positive_score", "score as negative_score"
    )
