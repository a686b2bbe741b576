"""A log of which scans are kept: repeated reads of a code are marked as scans arrive.

Each terminal session keeps its scans in order as keyed state, so a late scan takes its place by
``scanned_at`` and touches only itself and the scan after it.  What changes is appended to a log:
a new scan with all its columns and ``kept``, later changes with the flag alone.  The newest entry
of a scan counts.  No micro-batch reads or rewrites earlier output.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from cedolino.sources.tables import SCHEMAS
from cedolino.streaming.incremental import AppendLog

BLOCK_SECONDS = 3600  # of a session's scans that are read and written together
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LOG_SCHEMA = T.StructType([*SCHEMAS["scans"].fields, T.StructField("kept", T.BooleanType()), T.StructField("version", T.LongType())])


class RepeatMarks(StatefulProcessor):
    """Marks the scans of a session whose code equals that of the scan before.

    State: the session's blocks of time in order, and for each the sorted scans as
    ``(micros, scan_id, digest of the code, kept)``.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.session = handle.getValueState("session", "blocks array<bigint>, version bigint")
        self.scans = handle.getMapState("scans", "block bigint", "scans array<struct<at:bigint,id:string,digest:string,kept:boolean>>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        blocks, version = self.session.get() or ([], 0)
        blocks, loaded, new = list(blocks), {}, {}

        def scans(block: int) -> list[list]:
            if block not in loaded:
                found = self.scans.getValue((block,)) if self.scans.containsKey((block,)) else ([],)
                loaded[block] = [list(scan) for scan in found[0]]
            return loaded[block]

        def neighbour(block: int, place: int, step: int) -> tuple[int, int] | None:
            if 0 <= place + step < len(scans(block)):
                return block, place + step
            at = blocks.index(block) + step
            if not 0 <= at < len(blocks):
                return None
            return blocks[at], 0 if step > 0 else len(scans(blocks[at])) - 1

        for row in rows:
            block, own = row.micros // (BLOCK_SECONDS * 1_000_000), [row.micros, row.scan_id]
            place = bisect_left(scans(block), own)
            if place < len(scans(block)) and scans(block)[place][:2] == own:
                continue  # delivered again
            scans(block).insert(place, [*own, hashlib.sha256(row.payload.encode()).hexdigest(), None])
            if block not in blocks:
                blocks.insert(bisect_left(blocks, block), block)
            new[row.scan_id] = row

        touched = set()
        for row in new.values():
            block = row.micros // (BLOCK_SECONDS * 1_000_000)
            place = bisect_left(scans(block), [row.micros, row.scan_id])
            touched |= {(block, place), neighbour(block, place, 1)} - {None}
        changed = set()
        for block, place in touched:
            scan, before = scans(block)[place], neighbour(block, place, -1)
            kept = before is None or scans(before[0])[before[1]][2] != scan[2]
            if kept != scan[3]:
                scan[3] = kept
                changed.add(block)
                columns = new[scan[1]].asDict() if scan[1] in new else {}
                named = {c: columns.get(c) for c in SCHEMAS["scans"].fieldNames()}
                yield Row(**named | {"scan_id": scan[1], "kept": kept, "version": version + 1})
        for block in changed:
            self.scans.updateValue((block,), ([tuple(scan) for scan in scans(block)],))
        if new:
            self.session.update((blocks, version + 1))

    def close(self) -> None:
        pass


def repeat_changes(scans: DataFrame) -> DataFrame:
    """The stream of log entries for a stream of scans."""
    keyed = scans.withColumn("micros", F.unix_micros("scanned_at")).groupBy("session_id")
    return keyed.transformWithState(RepeatMarks(), LOG_SCHEMA, "Update", "None")


def newest_marks(log: DataFrame) -> DataFrame:
    """Each scan once, with its columns from the entry that has them and the newest ``kept``."""
    first = F.max_by(F.struct(*SCHEMAS["scans"].fieldNames()[1:]), F.when(F.col("payload").isNotNull(), F.col("version"))).alias("scan")
    newest = log.groupBy("scan_id").agg(first, F.max_by("kept", "version").alias("kept"), F.max("version").alias("version"))
    return newest.select("scan_id", "scan.*", "kept", "version")


def repeat_log(spark: SparkSession, path: str) -> AppendLog:
    return AppendLog(spark, path, LOG_SCHEMA, newest_marks)
