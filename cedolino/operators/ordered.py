"""The previous row of the same key, without putting a hot key into one task.

A window partitioned by the key alone sends every row of a key to one task.
Here the key's rows are cut into blocks (of time, say), the previous row is
found inside each block in parallel, and the first row of every block takes
the last row of the key's preceding block from a small table with one row
per (key, block).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``carry``: its value on the previous row of the same key.

    Rows are ordered by ``order`` within a key; ``block`` must not decrease
    along that order (for example a time bucket of the first order column).
    The first row of a key gets nulls.
    """
    b = df.withColumn("_block", block)
    inner = Window.partitionBy(*keys, "_block").orderBy(*order)
    lagged = b.select(
        "*",
        *[F.lag(c).over(inner).alias(f"{prefix}{c}") for c in carry],
        F.row_number().over(inner).alias("_rn"),
    )
    last = b.groupBy(*keys, "_block").agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_block")
    before = last.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_block").alias("_k_block"),
        F.lag("_last").over(across).alias("_before"),
    )
    cond = reduce(
        lambda a, c: a & c,
        [lagged[k].eqNullSafe(before[f"_k_{k}"]) for k in keys],
        lagged["_block"] == before["_k_block"],
    )
    out = lagged.join(before, cond, "left")
    for c in carry:
        out = out.withColumn(
            f"{prefix}{c}", F.when(F.col("_rn") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"{prefix}{c}"))
        )
    return out.drop("_block", "_rn", "_before", "_k_block", *[f"_k_{k}" for k in keys])
