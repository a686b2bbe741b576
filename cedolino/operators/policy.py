"""The voucher spending policy applied to payment requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLAUSES = ("type", "sender", "receiver", "amount", "close_to", "rekey_to", "fee")


def verdict(policy_found, tx_type, sender, policy_address, receiver, receivers, amount, cap, close_to, rekey_to, fee, fee_limit):
    """The first failed clause of a request against its policy, or ``ok``.

    ``no_policy`` when there is none; then ``type`` (not a payment),
    ``sender`` (not the policy's own address), ``receiver`` (missing or not
    allowed), ``amount`` (missing or above the cap; equal passes),
    ``close_to`` and ``rekey_to`` (set), ``fee`` (missing or above the limit).
    """
    return (
        F.when(~policy_found, F.lit("no_policy"))
        .when(~F.coalesce(tx_type == "pay", F.lit(False)), F.lit("type"))
        .when(~F.coalesce(sender == policy_address, F.lit(False)), F.lit("sender"))
        .when(receiver.isNull() | ~F.coalesce(F.array_contains(receivers, receiver), F.lit(False)), F.lit("receiver"))
        .when(amount.isNull() | (amount > cap), F.lit("amount"))
        .when(close_to.isNotNull(), F.lit("close_to"))
        .when(rekey_to.isNotNull(), F.lit("rekey_to"))
        .when(fee.isNull() | (fee > fee_limit), F.lit("fee"))
        .otherwise(F.lit("ok"))
    )


def apply_policy(requests: DataFrame, policies: DataFrame, key: str = "sender") -> DataFrame:
    """Attach each request's policy (matched on ``key`` = the voucher's address) and its verdict."""
    p = policies.select(
        F.col("address").alias("_p_address"),
        F.col("receivers").alias("_p_receivers"),
        F.col("cap").alias("_p_cap"),
        F.col("fee_limit").alias("_p_fee_limit"),
    )
    joined = requests.join(p, requests[key] == p["_p_address"], "left")
    v = verdict(
        F.col("_p_address").isNotNull(),
        F.col("tx_type"),
        F.col("sender"),
        F.col("_p_address"),
        F.col("receiver"),
        F.col("_p_receivers"),
        F.col("amount"),
        F.col("_p_cap"),
        F.col("close_to"),
        F.col("rekey_to"),
        F.col("fee"),
        F.col("_p_fee_limit"),
    )
    return joined.withColumn("verdict", v).drop("_p_address", "_p_receivers", "_p_cap", "_p_fee_limit")
