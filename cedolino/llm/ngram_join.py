"""Groups of documents whose sets of word n-grams are nearly the same.

Similar sets differ in so few n-grams that, dealt into somewhat more buckets by hash,
some bucket has the same content in both.  Bucket hashes are dealt packed, by lots, to find
documents with an equal bucket.  These are dealt
into tasks, and each task searches its documents' inverted lists (DivideSkip): the
short lists of a document's n-grams are merged to find candidates, and the long ones
are only probed for those, by binary search.  Before their texts move, documents are
compared by sketches of a tenth of the size, which prove most of them unlike.  A candidate that is in the document's
group already need not be compared, so a large group of near copies costs little.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino.llm.components import components
from cedolino.llm.meetings import deal
from cedolino.llm.tables import documents, stored
from cedolino.llm.word_hashes import mixed, run_hashes, word_hashes

N = 3
PERCENT = 90
SHARD_BYTES = 12_000_000  # of n-gram hashes in a task
HASH_BYTES = 5  # of a bucket hash that are compared within a lot
LOT_BYTES, MIN_LOTS = 20_000_000, 64  # of text for each lot of bucket hashes, some 3 million
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
KEY = ["coalesce(doc_id, -9223372036854775808) as doc", "xxhash64(text) as version"]

MAX_BROADCAST = 1_000_000  # sets, 24 bytes each; more are joined by a shuffle
PACKED = pa.schema([("lot", pa.int64()), ("sets", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())])
SETS = pa.schema([*((c, pa.int64()) for c in ("doc", "version", "set", "size")), ("sketch", pa.binary()), *PACKED])


def ngram_set(text: str | None, n: int = N) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``n`` words, A-Z in lower case.

    A text of fewer words has all of them as its one run; without words, none.
    """
    words = (text or "").encode().translate(LOWER).split()
    hashes = word_hashes(words)
    return np.unique(run_hashes(hashes, min(n, len(words)))) if words else hashes


def least_overlap(size: int, percent: int) -> int:
    """How many n-grams a set of this size shares at least with any similar one."""
    return -(-percent * size // 100)


def bucket_hashes(ngrams: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of bucket contents, of which any two similar but different sets have one in common.

    The number of buckets follows the size of the larger set, by classes; a set that
    may be the smaller one is also dealt for all classes that the larger may be in.
    """
    found = [np.empty(0, np.uint64)]
    largest = [_size_class(len(ngrams))] if len(ngrams) else []
    while largest and largest[-1] < len(ngrams) * 100 // percent:
        largest.append(largest[-1] * 7 // 5)
    for size in largest:
        count, empty_allowed = _bucket_count(size, percent)
        if not count:
            continue  # similar sets of so few n-grams are equal
        hashes = mixed(ngrams + np.uint64(size))
        bucket = (hashes >> np.uint64(20)) % np.uint64(count)
        order = np.argsort(bucket, kind="stable")
        used, first = np.unique(bucket[order], return_index=True)
        contents = np.add.reduceat(hashes[order], first)
        if count - len(used) > empty_allowed:  # then all that agree might be empty
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), used)
            used, contents = np.append(used, empty), np.append(contents, np.zeros(len(empty), np.uint64))
        found.append(mixed(contents + mixed(used + np.uint64(size << 32))))
    return np.concatenate(found)


def sketch(ngrams: np.ndarray) -> bytes:
    """Whether an even or odd number of n-grams falls on each of some 2 to 4 bits for every n-gram.

    Two sets differ in at least as many n-grams as their sketches do in bits.  Half a
    sketch XORed with the other half is the sketch of half the size.
    """
    bits = 1 << max(6, (2 * len(ngrams) - 1).bit_length())
    at = (mixed(ngrams) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=bits) & 1).astype(np.uint8)).tobytes()


def maybe_similar(sizes: np.ndarray, sketches: list[bytes], percent: int = PERCENT) -> np.ndarray:
    """Which sets have another one that their sketches do not prove too different to be similar."""
    found, words = np.zeros(len(sizes), bool), np.array([len(s) // 8 for s in sketches])
    order = np.argsort(sizes, kind="stable")
    for width in np.unique(words):
        largest = sizes[words == width].max() * 100 // percent
        rows = order[(words[order] >= width) & (sizes[order] <= largest)]
        folded = np.array([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, width)) for i in rows])
        size = sizes[rows]
        for lo in range(0, int((words[rows] == width).sum()), 16):
            # Each set meets those after it, which are no smaller, up to the largest that may be similar.
            hi = min(lo + 16, len(rows))
            end = np.searchsorted(size, size[hi - 1] * 100 // percent, "right")
            differ = np.bitwise_count(folded[lo:hi, None] ^ folded[None, lo:end]).sum(axis=2, dtype=np.int64)
            near = (100 + percent) * differ <= (100 - percent) * (size[lo:hi, None] + size[None, lo:end])
            near[np.arange(hi - lo), np.arange(hi - lo)] = False
            found[rows[lo:hi]] |= near.any(axis=1)
            found[rows[lo:end]] |= near.any(axis=0)
    return found


@cache
def _bucket_count(size: int, percent: int) -> tuple[int, int]:
    """How many buckets sets of a class need, and how many may be empty before those count too.

    Similar sets of up to ``size`` n-grams differ in at most ``differ`` of them, and each
    spoils one bucket, so one bucket more is always enough.
    """
    differ = 2 * size * (100 - percent) // (100 + percent)
    if not differ:
        return 0, 0
    common = size * 5 // 7 * percent // 100  # n-grams that the smallest similar pair shares
    # Some agreeing bucket must have content: twice the expected number of empty ones is added.
    spare = 2 + int(2 * (differ + 1) * np.exp(-common / (differ + 1)))
    return differ + 1 + spare, spare


def pack_buckets(sets: dict[int, np.ndarray], percent: int, lots: int) -> Iterator[pa.RecordBatch]:
    """The bucket hashes of some sets by lot, one row for each: who has how many, and HASH_BYTES of each hash.

    Sets have hundreds of buckets, so a row for each would take several times the room.  Two
    different hashes that look the same only make two documents be compared in vain.
    """
    hashes = [bucket_hashes(s, percent) for s in sets.values()]
    if not sum(map(len, hashes)):
        return
    owner, all_hashes = np.repeat(np.arange(len(hashes)), list(map(len, hashes))), np.concatenate(hashes)
    lot = (all_hashes & np.uint64(0xFFFFFF)) % np.uint64(lots)
    order = np.argsort(lot, kind="stable")  # owners stay in order within a lot
    lot, owner, tails = lot[order], owner[order], (all_hashes[order] >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
    ids, rows = np.array(list(sets), np.int64), []
    for i, lo, hi in zip(*np.unique(lot, return_index=True), np.append(np.flatnonzero(np.diff(lot)) + 1, len(lot)), strict=True):
        own, counts = np.unique(owner[lo:hi], return_counts=True)
        rows.append({"lot": int(i), "sets": ids[own].tobytes(), "counts": counts.astype(np.uint32).tobytes(), "hashes": tails[lo:hi].tobytes()})
    yield pa.RecordBatch.from_pylist(rows, SETS)


def shared_buckets(packed: pa.Table) -> pa.Table:
    """``key`` and ``set`` for the sets that share a bucket with another; the key is the least of them."""
    sets, counts, hashes = (b"".join(packed[c].to_pylist()) for c in ("sets", "counts", "hashes"))
    owner = np.repeat(np.frombuffer(sets, np.int64), np.frombuffer(counts, np.uint32))
    wide = np.zeros((len(owner), 8), np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(hashes, np.uint8).reshape(-1, HASH_BYTES)
    bucket = wide.view(np.uint64)[:, 0]
    order = np.lexsort((owner, bucket))
    bucket, owner = bucket[order], owner[order]
    new = np.append(True, (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1]))  # a set may come from several batches
    bucket, owner = bucket[new], owner[new]
    _, start, size = np.unique(bucket, return_index=True, return_counts=True)
    shared = np.repeat(size > 1, size)
    pairs = pa.table({"key": np.repeat(owner[start], size)[shared], "set": owner[shared]})
    return pairs.group_by(["key", "set"]).aggregate([])


def _size_class(size: int) -> int:
    """The largest size in the class of ``size``; classes grow by two fifths."""
    largest = 9
    while largest < size:
        largest = largest * 7 // 5
    return largest


def similar_pairs(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Similar pairs among distinct sets, as many as it takes to connect each group."""
    size = np.array([len(s) for s in sets])
    count = len(sets)
    ngrams, lists = np.unique(np.concatenate(sets), return_inverse=True)
    # All inverted lists in one sorted array of list * count + owner.
    postings = np.sort(lists * count + np.repeat(np.arange(count), size))
    owners = postings % count
    first = np.searchsorted(postings, np.arange(len(ngrams)) * count)
    length = np.diff(np.append(first, len(postings)))
    ends = np.cumsum(size)
    group, pairs = np.arange(count), []
    for own in range(count):
        mine = lists[ends[own] - size[own] : ends[own]]
        mine = mine[np.argsort(length[mine], kind="stable")]
        # The longest lists are only probed, so a similar set is in enough of the others.
        probed = least_overlap(len(mine), percent) // 2
        short = len(mine) - probed
        # Merge the short lists, up to this set itself: each pair is met once.
        stop = np.searchsorted(postings, mine[:short] * count + own)
        merged = np.concatenate([owners[a:b] for a, b in zip(first[mine[:short]], stop, strict=True)])
        if len(merged) > count:
            shared = np.bincount(merged)
            others = np.flatnonzero(shared)
            shared = shared[others]
        else:
            others, shared = np.unique(merged, return_counts=True)
        fits = (100 + percent) * (shared + probed) >= percent * (size[others] + size[own])
        fits &= 100 * np.minimum(size[others], size[own]) >= percent * np.maximum(size[others], size[own])
        others, shared = others[fits], shared[fits]
        order = np.argsort(-shared, kind="stable")
        others, shared = others[order], shared[order]
        while len(others):
            some, both = others[:16], shared[:16]
            probes = mine[short:, None] * count + some
            at = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
            both = both + (postings[at] == probes).sum(axis=0)
            similar = some[100 * both >= percent * (size[own] + size[some] - both)]
            for other in similar:
                if group[other] != group[own]:
                    pairs.append((own, int(other)))
                    group[group == group[other]] = group[own]
            rest = group[others[16:]] != group[own]
            others, shared = others[16:][rest], shared[16:][rest]
    return pairs


def similar_groups(docs: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """For every row its ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if the Jaccard similarity of their n-gram sets is at least
    ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` that links lead to.
    Documents without words are linked with nothing.  Rows that share a ``doc_id``
    count as one document, and a null ``doc_id`` is smaller than any other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lots = max(MIN_LOTS, size // LOT_BYTES)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_set(t.as_py(), n) for t in batch["text"]]
            ids = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in found], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc": batch["doc"], "version": batch["version"], "set": ids, "size": pa.array([len(s) for s in found], pa.int64()),
                "sketch": pa.array([sketch(s) for s in found], pa.binary()), **dict.fromkeys(PACKED.names, pa.nulls(len(ids))),
            }, SETS)
            distinct = dict(zip(ids.tolist(), found, strict=True))
            yield from pack_buckets(distinct, percent, lots)

    keyed = docs.selectExpr(*KEY, "text")
    stored_sets = stored(keyed.mapInArrow(sets, "doc long, version long, set long, size long, sketch binary, lot long, sets binary, counts binary, hashes binary"), "ngram-sets")
    rows = stored_sets.where("doc is not null").select("doc", "version", "set", "size")
    # Documents with the same set are one from here on, under the first of them.
    firsts = rows.where("size > 0").groupBy("set", "size").agg(F.min(F.struct("doc", "version")).alias("first"))

    packed = stored_sets.where("doc is null").select(*PACKED.names)
    members = stored(packed.groupBy("lot").applyInArrow(shared_buckets, "key long, set long").distinct(), "members")
    sizes = firsts.selectExpr("set", "size * 8 as weight")
    candidates = stored(members.join(sizes, "set").withColumnRenamed("set", "member"), "candidates")
    dealt = deal(candidates, SHARD_BYTES).selectExpr("task", "member as set").distinct()

    def compare(table: pa.Table) -> pa.Table:
        near = maybe_similar(table["size"].to_numpy(), table["sketch"].to_pylist(), percent)
        return table.select(["task", "set", "doc", "version"]).filter(pa.array(near))

    sketches = stored_sets.where("doc is not null").select("doc", "version", "set", "size", "sketch")
    sketches = sketches.groupBy("set", "size").agg(F.min(F.struct("doc", "version", "sketch")).alias("first")).select("set", "size", "first.*")
    near = stored(dealt.join(sketches, "set").groupBy("task").applyInArrow(compare, "task long, set long, doc long, version long"), "near")
    wanted = stored(near.select("set", "doc", "version").distinct(), "wanted")
    if wanted.count() <= MAX_BROADCAST:  # then no other text has to move
        wanted = F.broadcast(wanted)
    texts = keyed.join(wanted, ["doc", "version"]).select("set", "doc", "text")

    def search(table: pa.Table) -> pa.Table:
        own = {row["member"]: row for row in table.to_pylist()}
        own = list(own.values())
        pairs = similar_pairs([ngram_set(row["text"], n) for row in own], percent)
        ids = [[own[pair[side]]["doc"] for pair in pairs] for side in (0, 1)]
        return pa.table([pa.array(i, pa.int64()) for i in ids], ["a", "b"])

    # Only now do the texts join their sets, once for each task; they take less room than their n-grams.
    links = near.select("task", "set").join(texts, "set").selectExpr("task", "set as member", "doc", "text").groupBy("task").applyInArrow(search, "a long, b long")
    grouped = rows.join(firsts.selectExpr("set", "size", "first.doc as node"), ["set", "size"], "left").join(components(links), "node", "left")
    component = F.coalesce("component", "node", "doc")
    nothing = F.lit(-(2**63))
    return grouped.select(F.nullif("doc", nothing).alias("doc_id"), F.col("size").alias("n_shingles"), F.nullif(component, nothing).alias("component_id"))


def one_of_each_group(docs: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """``docs``, all columns, with only the smallest ``doc_id`` of each group of similar documents.

    Documents with null or empty text stay, and rows that repeat with their ``doc_id`` share one fate.
    """
    dropped = similar_groups(docs, n, percent).where("not (doc_id <=> component_id)").selectExpr("doc_id as __dropped").distinct()
    dropped = stored(dropped, "dropped")  # Spark then knows its size, and moves no documents if it is small
    return docs.join(dropped, docs["doc_id"] == dropped["__dropped"], "left_anti")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_groups(documents(spark, tables))
