"""The end of a school year: what every voucher took in, paid out and gives back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino import config
from cedolino.operators.closings import closing_amounts
from cedolino.operators.ledger import transactions
from cedolino.operators.numbering import number_rows
from cedolino.operators.parties import council, flag_membership, merchant_addresses
from cedolino.plans.accounting import write_resume_run
from cedolino.plans.issuing import council_address
from cedolino.session import run_dir
from cedolino.sources.tables import Tables

FLOWS = ("funded", "other_in", "spent", "other_out", "fees")


def year_flows(t: Tables, as_of: str) -> DataFrame:
    """Per address, the sums of ``FLOWS`` over all transactions before ``as_of`` (UTC date)."""
    before = F.col("round_time") < F.lit(config.epoch_seconds(as_of))
    tx = transactions(t.ledger, ("tx_type", "sender", "receiver", "amount", "fee"), before)
    pay = F.col("tx_type") == "pay"
    paid = tx.select("sender", F.when(pay, F.col("receiver")).alias("receiver"), F.when(pay, F.col("amount")).alias("amount"), "fee")
    closed = closing_amounts(t.ledger, before).select("sender", F.col("close_to").alias("receiver"), F.col("moved").alias("amount"))
    moves = paid.unionByName(closed, allowMissingColumns=True).fillna(0, ["amount", "fee"])
    moves = flag_membership(moves, "sender", council(t.submissions), "from_council")
    moves = flag_membership(moves, "receiver", merchant_addresses(t.merchants), "to_shop")

    def party(address: str, **flows) -> Column:
        values = [flows.get(name, F.lit(0)).cast("bigint").alias(name) for name in FLOWS]
        return F.struct(F.col(address).alias("address"), *values)

    def amount_if(flag) -> Column:
        return F.when(flag, F.col("amount")).otherwise(0)

    sent = party("sender", spent=amount_if(F.col("to_shop")), other_out=amount_if(~F.col("to_shop")), fees=F.col("fee"))
    received = party("receiver", funded=amount_if(F.col("from_council")), other_in=amount_if(~F.col("from_council")))
    both = moves.select(F.inline(F.array(sent, received))).where(F.col("address").isNotNull())
    return both.groupBy("address").agg(*(F.sum(name).alias(name) for name in FLOWS))


def close_year(spark: SparkSession, tables: str, as_of: str = config.YEAR_END, out: str | None = None) -> DataFrame:
    """Every student voucher, replaced ones too, with its money flows before ``as_of`` and what it returns.

    A voucher returns its balance less the fee of that transfer.  The transfers due are written to
    ``<out>/returns`` as one numbered run, by default in a new folder of the work folder; nothing is paid.
    An address that served several students belongs to the one listed last.
    """
    t, out = Tables(spark, tables), (out or run_dir(spark, "year")).rstrip("/")
    owners = t.student_accounts.where(F.col("address").isNotNull()).groupBy("address").agg(F.max_by("student_id", "line_no").alias("student_id"))
    flows = owners.join(year_flows(t, as_of), "address", "left").fillna(0, list(FLOWS))
    balance = F.expr("funded + other_in - spent - other_out - fees")
    vouchers = flows.withColumn("balance", balance).withColumn("returned", F.greatest(F.col("balance") - config.FLAT_FEE, F.lit(0).cast("bigint")))
    vouchers.write.mode("overwrite").parquet(f"{out}/vouchers")
    vouchers = spark.read.schema(vouchers.schema).parquet(f"{out}/vouchers")

    returns = number_rows(vouchers.where("returned > 0").select("address", "student_id", "returned"), ["address"], "seq").select(
        F.lit(f"returns-{as_of}").alias("batch_id"),
        "seq",
        "student_id",
        F.col("address").alias("sender"),
        council_address(t).alias("receiver"),
        F.col("returned").alias("amount"),
        F.lit(config.FLAT_FEE).cast("bigint").alias("fee"),
        F.lit(config.RETURN_NOTE).alias("note"),
    )
    write_resume_run(returns, f"{out}/returns")
    return vouchers.select("address", "student_id", *FLOWS, "balance", "returned")
