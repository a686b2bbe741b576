"""A sharded minimal perfect hash index over 128-bit hashes, kept in shared files.

A minimal perfect hash gives each of n known keys its own slot from 0 to n - 1 and
takes a few bits a key; values then lie in plain arrays.  An unknown key gets some
slot too, so a fingerprint in the slot tells whether the key is the one stored there.
Spark builds one shard per task, and any task may look keys up in all shards while
holding only a few of them.
"""

from __future__ import annotations

import io
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cedolino.llm.tables import stored
from cedolino.llm.word_hashes import mixed
from cedolino.session import run_dir

KEYS_PER_SHARD = 500_000
CACHED_SHARDS = 8


class PerfectHash:
    """Slots of known keys, each key a pair of 64-bit numbers.

    Keys that are alone in their place of a first bit array are settled there, the
    others go on to a next, smaller array.  The slot is the number of bits set before.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        """Keys must be distinct."""
        sizes, bits = [], []
        while len(a):
            size = -(-len(a) * 3 // 2 // 64) * 64 + 64
            place = cls._places(a, b, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = ~alone[place]
            a, b = a[left], b[left]
        return cls(np.array(sizes, np.int64), np.concatenate(bits) if bits else np.empty(0, np.uint64))

    @staticmethod
    def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(a + np.uint64(level) * (b | np.uint64(1))) % np.uint64(size)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of every key, or -1; an unknown key may get any slot."""
        slots, open_, start = np.full(len(a), -1, np.int64), np.arange(len(a)), 0
        for level, size in enumerate(self.sizes):
            place = self._places(a[open_], b[open_], level, int(size)) + start
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            settled = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[open_[settled]] = (self.before[place >> 6] + below)[settled]
            open_, start = open_[~settled], start + int(size)
        return slots


def build_index(entries: DataFrame) -> list[str]:
    """Index the distinct hashes ``(h1, h2)`` of ``entries``; return the shards' files.

    All other columns must be 64-bit integers without nulls and become value arrays.
    """
    entries = stored(entries, "index-entries")
    folder = run_dir(entries.sparkSession, "hash-index")
    shards = entries.count() // KEYS_PER_SHARD + 1

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        columns = {c: rows[c].to_numpy() for c in rows.column_names if c != "shard"}
        a, b = columns.pop("h1").view(np.uint64), columns.pop("h2").view(np.uint64)
        found = PerfectHash.build(a, b)
        order = np.argsort(found.slots(a, b))
        file = io.BytesIO()
        np.savez(file, sizes=found.sizes, bits=found.bits, fingerprints=b[order], **{c: v[order] for c, v in columns.items()})
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        # Retried and speculative tasks write the same bytes under the same name.
        with store.open_output_stream(f"{root}/shard-{key[0].as_py():06d}.npz") as out:
            out.write(file.getvalue())
        return pa.table({"shard": [key[0].as_py()]})

    sharded = entries.withColumn("shard", F.pmod("h1", F.lit(shards)))
    built = {r["shard"] for r in sharded.groupBy("shard").applyInArrow(build, "shard long").collect()}
    return [f"{folder}/shard-{i:06d}.npz" if i in built else "" for i in range(shards)]


@lru_cache(maxsize=CACHED_SHARDS)
def _shard(uri: str) -> tuple[PerfectHash, dict[str, np.ndarray]]:
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        arrays = dict(np.load(io.BytesIO(file.read())))
    return PerfectHash(arrays.pop("sizes"), arrays.pop("bits")), arrays


def look_up(shards: list[str], a: np.ndarray, b: np.ndarray, values: list[str]) -> tuple[np.ndarray, ...]:
    """Whether each hash is indexed, and its values (0 where it is not)."""
    found = np.zeros(len(a), bool)
    results = {v: np.zeros(len(a), np.int64) for v in values}
    shard = np.mod(a.view(np.int64), len(shards))
    for i, uri in enumerate(shards):
        rows = np.flatnonzero(shard == i)
        if len(rows) and uri:
            known, arrays = _shard(uri)
            slots = known.slots(a[rows], b[rows])
            same = (slots >= 0) & (arrays["fingerprints"][slots] == b[rows])
            rows, slots = rows[same], slots[same]
            found[rows] = True
            for v in values:
                results[v][rows] = arrays[v][slots]
    return found, *results.values()
