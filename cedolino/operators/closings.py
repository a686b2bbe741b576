"""Payments that close their sender's account: how much each one moves.

Such a payment sends, besides its amount, all that its sender has left to another address.  So
what it moves depends on the sender's whole history, and on earlier closings that paid into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cedolino.operators.balances import LEG_COLUMNS, accumulated, summed_legs
from cedolino.operators.ledger import transactions
from cedolino.operators.parties import flag_membership
from cedolino.session import run_dir

ORDER = ("round", "round_time", "txn_id")


def _stored(df: DataFrame) -> DataFrame:
    path = run_dir(df.sparkSession, "closings")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _moved(closings: DataFrame, paid_in: DataFrame) -> DataFrame:
    """``closings`` with ``moved``, given what other closings paid into their senders.

    Let a level be what a sender would have at a closing if it had never been closed.  All closings
    up to then have together moved the greatest level so far, or nothing if none was above 0; so a
    running maximum says what each one moved.  One that names its own sender takes nothing away.
    """
    incoming = paid_in.select(F.col("close_to").alias("sender"), *ORDER, F.col("moved").alias("paid_in"))
    rows = closings.unionByName(incoming, allowMissingColumns=True)
    up_to_here = Window.partitionBy("sender").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("sender").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("level", F.col("balance") + F.coalesce(F.sum("paid_in").over(up_to_here), F.lit(0)))
    takes = F.when(F.col("close_to") != F.col("sender"), F.col("level"))
    taken = F.greatest(F.max(takes).over(earlier), F.lit(0))
    moved = F.greatest(F.col("level") - taken, F.lit(0)).cast("bigint").alias("moved")
    return rows.select(*closings.columns, moved).where(F.col("close_to").isNotNull())


def closing_amounts(ledger: DataFrame, where: Column) -> DataFrame:
    """One row per closing payment among the transactions that ``where`` selects.

    Columns ``txn_id, round, round_time, sender, close_to, moved``; ``moved`` is 0 if nothing was
    left.  Transactions apply in order of round, round_time and txn_id.

    Closings that pay into addresses which are closed themselves are worked out again until nothing
    changes.  Each pass settles one more link of such a chain; without chains there is one pass.
    """
    closings = transactions(ledger, ("sender", "close_to"), where & (F.col("tx_type") == "pay") & F.col("close_to").isNotNull())
    closings = _stored(closings.select("txn_id", "sender", "close_to"))
    closed = closings.select(F.col("sender").alias("address")).distinct()
    history = summed_legs(transactions(ledger, LEG_COLUMNS, where)).join(closed, "address", "left_semi")
    at = accumulated(history).withColumnRenamed("address", "sender").join(closings, ["txn_id", "sender"])
    chained = flag_membership(at.select("sender", "close_to", *ORDER, "balance"), "close_to", closed, "chained")
    closings = _stored(chained.withColumn("chained", F.col("chained") & (F.col("close_to") != F.col("sender"))))

    links = closings.where("chained").select("close_to", *ORDER, F.lit(0).cast("bigint").alias("moved"))
    while True:
        found = _stored(_moved(closings, links))
        settled = found.where("chained").select(*links.columns)
        if settled.exceptAll(links).isEmpty():
            return found.select(*ORDER, "sender", "close_to", "moved")
        links = settled
