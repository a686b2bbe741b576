"""Closing the bookshops' tills: every scan of a day accounted for, next to the payments that landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino import config
from cedolino.functions.dates import epoch_day, timestamp_day
from cedolino.operators.ledger import payments
from cedolino.operators.policy import apply_policy
from cedolino.operators.scans import mark_repeats, request_fields, with_entries
from cedolino.operators.settle import settle
from cedolino.operators.vouchers import valid_policies
from cedolino.plans.accounting import received_from_council
from cedolino.plans.redeeming import receipt
from cedolino.session import run_dir
from cedolino.sources.tables import Tables

# Where a scan ended, in the order in which it is judged.
STAGES = ("repeats", "unreadable", "bad_entry", "forbidden", "unfunded", "accepted")


def judged_scans(t: Tables) -> DataFrame:
    """Each scan with the payment it asks for, and the ``stage`` and ``reason`` of its refusal before settlement."""
    entries = mark_repeats(with_entries(t.scans))
    asked = entries.select("scan_id", "terminal_id", "merchant", "scanned_at", "repeat", F.col("d.error").alias("error"), "entry_reason", *request_fields())
    judged = apply_policy(asked, valid_policies(t.policy_files))
    refusals = {
        "repeats": (F.col("repeat"), F.lit("same code as the scan before")),
        "unreadable": (F.col("error").isNotNull(), F.col("error")),
        "bad_entry": (F.col("entry_reason").isNotNull(), F.col("entry_reason")),
        "forbidden": (F.col("verdict") != "ok", F.col("verdict")),
    }
    first = F.coalesce(*(F.when(refused, F.struct(F.lit(stage).alias("stage"), reason.alias("reason"))) for stage, (refused, reason) in refusals.items()))
    return judged.select("scan_id", "terminal_id", "merchant", "scanned_at", "sender", "amount", "fee", "note", first.alias("r")).select("*", "r.*").drop("r")


def close_tills(spark: SparkSession, tables: str, reserve: int = config.RESERVE, out: str | None = None) -> DataFrame:
    """Per bookshop and UTC day: where its scans ended, what was accepted, and what landed in the ledger.

    Under ``out`` (by default a new folder in the work folder) are written ``scans``, in one folder for
    each of ``STAGES``, with the accepted payments and their notes or the reason of a refusal; and
    ``receipts``, one for each landed payment.  The returned totals are counted from these.
    """
    t, out = Tables(spark, tables), (out or run_dir(spark, "tills")).rstrip("/")
    judged = judged_scans(t)
    judged.write.mode("overwrite").parquet(f"{out}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{out}/judged")
    opening = received_from_council(t).select(F.col("address").alias("sender"), F.col("funded").alias("opening"))
    settled = settle(judged.where(F.col("stage").isNull()).select("scan_id", "sender", "amount", "fee", "scanned_at"), opening, reserve)
    ended = judged.join(settled.select("scan_id", "status"), "scan_id", "left")
    unfunded = F.col("status") == "rejected"
    ended = ended.withColumn("reason", F.when(unfunded, F.lit("funds")).otherwise(F.col("reason")))
    ended = ended.withColumn("stage", F.coalesce("stage", F.when(unfunded, F.lit("unfunded")).otherwise(F.lit("accepted")))).drop("status")
    ended.write.mode("overwrite").partitionBy("stage").parquet(f"{out}/scans")
    scans = spark.read.schema(ended.schema).parquet(f"{out}/scans")

    ours = t.submissions.where(F.col("origin") == "terminal").select("txn_id").distinct()
    landed = payments(t.ledger, ("round", "round_time", "sender", "receiver", "amount", "fee")).join(ours, "txn_id", "left_semi")
    receipts = landed.select("txn_id", F.col("receiver").alias("merchant"), epoch_day(F.col("round_time")).alias("day"), "amount", receipt("round").alias("receipt"))
    receipts.write.mode("overwrite").parquet(f"{out}/receipts")
    receipts = spark.read.schema(receipts.schema).parquet(f"{out}/receipts")

    shown = scans.groupBy("merchant", timestamp_day(F.col("scanned_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("scans"),
        *(F.count_if(F.col("stage") == stage).alias(stage) for stage in STAGES),
        F.sum(F.when(F.col("stage") == "accepted", F.col("amount"))).alias("accepted_total"),
    )
    paid = receipts.groupBy("merchant", "day").agg(F.count(F.lit(1)).alias("landed"), F.sum("amount").alias("landed_total"))
    both = shown.where(F.col("merchant").isNotNull()).join(paid.where(F.col("merchant").isNotNull()), ["merchant", "day"], "full_outer")
    return both.fillna(0, [c for c in both.columns if c not in ("merchant", "day")])
