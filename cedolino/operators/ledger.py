"""Ledger exports as transactions.

The ledger is the largest input.  Exports deliver a transaction more than
once (again later with a new ``landed_at``); all copies describe the same
transaction.  ``transactions`` applies row filters *before* the one shuffle
that removes copies, so Parquet predicate pushdown and column pruning reach
the scan and only qualifying rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAT_COLUMNS = (
    "txn_id",
    "round",
    "round_time",
    "tx_type",
    "sender",
    "fee",
    "note",
    "amount",
    "receiver",
    "close_to",
    "rekey_to",
    "landed_at",
)


def flatten(ledger: DataFrame) -> DataFrame:
    """Lift the nested payment fields to top-level columns."""
    return ledger.select(
        "txn_id",
        "round",
        "round_time",
        "tx_type",
        "sender",
        "fee",
        "note",
        F.col("payment.amount").alias("amount"),
        F.col("payment.receiver").alias("receiver"),
        F.col("payment.close_remainder_to").alias("close_to"),
        "rekey_to",
        "landed_at",
    )


def dedup(flat: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove copies of flattened ledger rows: one row per ``txn_id``.

    Copies agree on every column but ``landed_at``, so grouping by the kept
    columns and taking the earliest ``landed_at`` keeps the earliest copy.
    The aggregation buffer is a single timestamp, so Spark hash-aggregates.
    """
    cols = [c for c in dict.fromkeys(columns) if c not in ("txn_id", "landed_at")]
    # Shuffling on txn_id alone leaves the output clustered by transaction,
    # which later per-(address, transaction) groupings reuse without a shuffle.
    out = flat.repartition("txn_id").groupBy("txn_id", *cols).agg(F.min("landed_at").alias("landed_at"))
    return out if "landed_at" in columns else out.drop("landed_at")


def transactions(ledger: DataFrame, columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """One row per ``txn_id`` with the requested flattened columns.

    ``where`` is evaluated on the flattened rows before copies are removed
    (copies agree on every column but ``landed_at``, so the result is the
    same as filtering afterwards).
    """
    flat = flatten(ledger)
    if where is not None:
        flat = flat.where(where)
    return dedup(flat, columns)


def payments(ledger: DataFrame, columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """``transactions`` restricted to tx_type ``'pay'``."""
    cond = F.col("tx_type") == "pay"
    if where is not None:
        cond = cond & where
    return transactions(ledger, columns, cond)


def in_period(start_seconds: int, end_seconds: int) -> Column:
    """``start <= round_time < end`` (epoch seconds)."""
    return (F.col("round_time") >= F.lit(start_seconds)) & (F.col("round_time") < F.lit(end_seconds))


def legs(tx: DataFrame) -> DataFrame:
    """Balance movements of transactions, one row per (transaction, address) leg.

    A payment gives its receiver ``+amount`` and its sender
    ``-(amount + fee)``; any other type gives the sender ``-fee``.  Null
    amounts count 0, a null address gets no leg and close-remainder is
    ignored.  Input needs ``txn_id, tx_type, sender, receiver, amount, fee``
    plus any columns to carry (listed in ``tx.columns``).
    """
    is_pay = F.col("tx_type") == "pay"
    amt = F.coalesce(F.col("amount"), F.lit(0))
    fee = F.coalesce(F.col("fee"), F.lit(0))
    out_leg = F.struct(
        F.col("sender").alias("address"),
        F.when(is_pay, -(amt + fee)).otherwise(-fee).alias("delta"),
    )
    in_leg = F.struct(F.col("receiver").alias("address"), amt.alias("delta"))
    both = F.when(is_pay, F.array(out_leg, in_leg)).otherwise(F.array(out_leg))
    carry = [c for c in tx.columns if c not in ("sender", "receiver", "amount", "fee")]
    return (
        tx.select(*carry, F.explode(both).alias("leg"))
        .select(*carry, "leg.address", "leg.delta")
        .where(F.col("address").isNotNull())
    )
