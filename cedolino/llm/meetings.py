"""Dealing documents that share something into tasks of bounded size.

Documents to compare are those under one key.  All keys are dealt over enough tasks
to hold them.  A key with more than one task may hold is cut into parts, and every
two parts meet in some task; so every two documents under a key meet, and no task
ever gets a whole frequent key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal(members: DataFrame, limit: int) -> DataFrame:
    """``members`` (with ``key``, ``member`` and ``weight``) dealt into tasks: adds column ``task``.

    A task gets about ``limit`` of weight.  ``members`` should be stored, as it is read
    several times.
    """
    weights = members.groupBy("key").agg(F.sum("weight").alias("all"))
    parts = weights.select("key", F.ceil(F.col("all") / limit).alias("parts"), "all")
    total = parts.agg(F.sum(F.col("all") * F.col("parts"))).first()[0] or 0
    tasks = int(total // limit) + 1
    part = F.pmod(F.xxhash64("member"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    met = members.join(parts.drop("all"), "key").withColumn("part", part).withColumn("other", other)
    task = F.pmod(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")), F.lit(tasks))
    return met.withColumn("task", task).drop("parts", "part", "other")
