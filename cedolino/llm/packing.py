"""Best-fit packing of tokenised documents into sequences of a fixed size.

Only the number of pieces of each length matters to a packing, so best-fit runs
over that histogram, which has at most one entry per length whatever the size of
the corpus.  Its plan gives runs of equal places to runs of equal pieces; every
piece then takes the place that its rank among the pieces of its length is due.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cedolino.llm.encoding import default_tokenizer, encoder
from cedolino.llm.tables import documents, stored

ROWS_AT_ONCE = 1_000
PIECES = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, part long, rank_in_part long"
PLAN = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's ids and end id, cut only where they exceed ``size``.

    ``ids`` are packed little-endian unsigned integers (16 bits wide where the
    vocabulary allows), ``ids_crc32`` is their checksum as 32-bit integers.  Null
    text counts as empty and gives one piece that holds the end id alone.  The
    result is stored, since a piece's rank depends on the task that made it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ranks, encode = TaskContext.get().partitionId(), defaultdict(int), encoder(tokenizer)
        # A part of a batch at a time, since its ids are held until they are all there.
        for batch in (b.slice(lo, ROWS_AT_ONCE) for b in batches for lo in range(0, b.num_rows, ROWS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode.ids(text.as_py()), encode.dtype(end_id))
                for piece, start in enumerate(range(0, len(ids), size)):
                    cut = ids[start : start + size]
                    rows.append((doc_id, piece, start, len(cut), cut.tobytes(), zlib.crc32(cut.astype("<u4").tobytes()), part, ranks[len(cut)]))
                    ranks[len(cut)] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)], [c.split()[0] for c in PIECES.split(", ")])

    return stored(docs.select("doc_id", "text").mapInArrow(cut, PIECES), "token-pieces")


TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def plan_places(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit of ``counts[length]`` pieces, longest first, as rows of PLAN.

    Sequences with the same space left are handled as one group.  A group that is
    used up is left with less than half its space, so each is used at most
    log2(size) times and the plan stays below some 40 rows per length.
    """
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # space left: [(first sequence, number)]
    spaces: list[int] = []  # the keys of groups, sorted
    plan, sequences = [], 0

    def leave(space: int, first: int, n: int) -> None:
        if n and space:
            if not groups[space]:
                insort(spaces, space)
            groups[space].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, n = groups[space].pop()
                if not groups[space]:
                    del spaces[at]
            else:
                space, first, n = size, sequences, -(-(end - rank) // (size // length))
                sequences += n
            fit = space // length
            full = min(n, (end - rank) // fit)
            rest = end - rank - full * fit if full < n else 0  # fewer than fit, for one sequence more
            for used, each, of in ((full, fit, first), (int(rest > 0), rest, first + full)):
                if used:
                    plan.append((length, rank, rank + used * each, of, each, size - space))
                    rank += used * each
                    leave(space - each * length, of, used)
            done = full + int(rest > 0)
            leave(space, first + done, n - done)
    return plan


def pack(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` each one takes.

    Needs the stored result of ``token_pieces``.  Offsets within a sequence are
    gapless from 0.
    """
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # At most one row per possible length reaches the driver.
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(plan_places(counts, size), PLAN)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("rank_in_part"))
    p, r = F.broadcast(plan).alias("p"), ranked.alias("r")
    step = F.col("r.rank") - F.col("p.first_rank")
    return r.join(
        p, (F.col("r.length") == F.col("p.length")) & (step >= 0) & (F.col("r.rank") < F.col("p.end_rank"))
    ).select(
        *(f"r.{c}" for c in ("doc_id", "piece", "start", "length", "ids", "ids_crc32")),
        (F.col("p.first_sequence") + F.floor(step / F.col("p.per_sequence"))).alias("sequence_id"),
        (F.col("p.first_offset") + step % F.col("p.per_sequence") * F.col("r.length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row per piece."""
    pieces = token_pieces(documents(spark, tables), tokenizer or default_tokenizer("word_bpe_49k.json"))
    return pack(pieces).drop("ids")
