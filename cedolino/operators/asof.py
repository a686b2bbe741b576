"""The latest earlier event of the same key, within a limit of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], tie: str, seconds: int, out: str) -> DataFrame:
    """``rows`` with struct ``out``: the latest of ``events`` with equal ``keys``, not after the row and at most ``seconds`` before it.

    Both sides have a timestamp ``at``.  Of events at one time the one with the greatest ``tie``
    counts.  ``out`` is null where no event fits; null keys fit nothing.

    Time is cut into blocks as long as the limit, and an event is put into its own block and the
    next.  So a row finds its event in its own block, in one sorted pass over both sides, and a busy
    key is spread over as many tasks as it has blocks.
    """
    width = max(1, seconds) * 1_000_000
    block = F.floor(F.unix_micros("at") / F.lit(width))
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    event = F.struct(*events.columns)
    asked = F.struct(*rows.columns)
    # A null array gives no rows.
    placed = events.select(*keys, F.explode(F.when(known, F.array(block, block + 1))).alias("block"), "at", F.lit(0).alias("side"), F.col(tie).alias("tie"), event.alias("event"))
    both = placed.unionByName(rows.select(*keys, block.alias("block"), "at", F.lit(1).alias("side"), asked.alias("row")), allowMissingColumns=True)
    earlier = Window.partitionBy(*keys, "block").orderBy("at", "side", "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("event", F.last("event", ignorenulls=True).over(earlier)).where(F.col("side") == 1)
    near = F.unix_micros("at") - F.unix_micros("event.at") <= seconds * 1_000_000
    return found.select("row.*", F.when(near, F.col("event")).alias(out))
