"""Settlement of approved payment requests against a per-voucher balance.

A request is accepted when ``balance - amount - fee >= reserve``; the balance
then falls by ``amount + fee``.  A rejected request spends nothing, so a
later, smaller request may still pass.  This is a sequential fold per sender,
not a running sum.

Requests are hash-partitioned by sender and sorted within partitions; the
fold then streams through each partition in Arrow batches, carrying only the
current sender's balance from one row (and one batch) to the next.  Memory
stays bounded by the batch size however many requests one sender has, and
the sort spills to disk when needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cedolino.config import RESERVE

SETTLED_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("fee", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("balance_after", T.LongType()),
    ]
)


def _fold(reserve: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sender = None
        balance = 0
        for b in batches:
            senders = b["sender"].to_numpy(dtype=object)
            opening = b["opening"].to_numpy(dtype=np.int64)
            cost = (b["amount"].to_numpy(dtype=np.int64) + b["fee"].to_numpy(dtype=np.int64))
            accepted = np.zeros(len(b), dtype=bool)
            after = np.zeros(len(b), dtype=np.int64)
            for i in range(len(b)):
                if senders[i] != sender:
                    sender = senders[i]
                    balance = int(opening[i])
                if balance - cost[i] >= reserve:
                    balance -= int(cost[i])
                    accepted[i] = True
                after[i] = balance
            yield pd.DataFrame(
                {
                    "scan_id": b["scan_id"],
                    "sender": b["sender"],
                    "amount": b["amount"].astype("int64"),
                    "fee": b["fee"].astype("int64"),
                    "status": np.where(accepted, "accepted", "rejected"),
                    "balance_after": after,
                }
            )

    return run


def settle(requests: DataFrame, opening: DataFrame, reserve: int = RESERVE) -> DataFrame:
    """Settle requests in ``(scanned_at, scan_id)`` order per sender.

    ``requests``: ``scan_id, sender, amount, fee, scanned_at`` (amount and
    fee non-null).  ``opening``: ``sender, opening`` balances (missing = 0).
    Returns ``scan_id, sender, amount, fee, status, balance_after``.
    """
    r = requests.join(opening, "sender", "left").select(
        "scan_id", "sender", "amount", "fee", "scanned_at", F.coalesce("opening", F.lit(0)).cast("bigint").alias("opening")
    )
    ordered = r.repartition("sender").sortWithinPartitions("sender", "scanned_at", "scan_id")
    return ordered.mapInPandas(_fold(reserve), SETTLED_SCHEMA)
