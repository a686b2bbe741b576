"""Money flows per address, gathered in one pass over the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cedolino.operators.ledger import transactions
from cedolino.operators.parties import council, flag_membership, merchant_addresses


def money_flows(ledger: DataFrame, submissions: DataFrame, merchants: DataFrame, where: Column | None = None) -> DataFrame:
    """What each address got from the council, spent at bookshops and has left.

    Columns ``address``; ``funded``, ``transfers`` and ``first_funded`` (payments from the council:
    their amounts, number and earliest round time); ``spent`` and ``bookshop_payments``; ``balance``
    over all its transactions, fees included.  Null amounts count 0 and a null address has no row.

    A transaction gives each of its parties one row of amounts, most of them 0, and these are summed
    by address.  So jobs that compare funding with spending read and clean the ledger once, and the
    council's many payments are summed in parts.
    """
    tx = transactions(ledger, ("round_time", "tx_type", "sender", "receiver", "amount", "fee"), where)
    tx = flag_membership(tx, "sender", council(submissions), "from_council")
    tx = flag_membership(tx, "receiver", merchant_addresses(merchants), "to_shop")
    pay = F.col("tx_type") == "pay"
    amount, fee, nothing = F.coalesce("amount", F.lit(0)), F.coalesce("fee", F.lit(0)), F.lit(0).cast("bigint")
    shop, council_pay = pay & F.col("to_shop"), pay & F.col("from_council")

    def party(address: Column, balance: Column, funded: Column, spent: Column) -> Column:
        """``funded`` and ``spent`` say whether the amount counts as such."""
        parts = {
            "address": address,
            "balance": balance,
            "funded": F.when(funded, amount).otherwise(nothing),
            "transfers": funded.cast("bigint"),
            "first_funded": F.when(funded, F.col("round_time")),
            "spent": F.when(spent, amount).otherwise(nothing),
            "bookshop_payments": spent.cast("bigint"),
        }
        return F.struct(*(value.alias(name) for name, value in parts.items()))

    sent = party(F.col("sender"), F.when(pay, -(amount + fee)).otherwise(-fee), F.lit(False), shop)
    received = party(F.when(pay, F.col("receiver")), amount, council_pay, F.lit(False))
    both = tx.select(F.inline(F.array(sent, received))).where(F.col("address").isNotNull())
    summed = ("funded", "transfers", "spent", "bookshop_payments", "balance")
    return both.groupBy("address").agg(*(F.sum(c).alias(c) for c in summed), F.min("first_funded").alias("first_funded"))
