"""Terminal scans: copies, repeated reads, payload decoding and operator entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cedolino.functions.money import to_micro
from cedolino.functions.payloads import with_decoded_payload
from cedolino.functions.text import strip
from cedolino.operators.ordered import with_previous

NOTE_PREFIX = "Class Name: "


def distinct_scans(scans: DataFrame) -> DataFrame:
    """One row per ``scan_id`` (redelivered copies of a scan are equal)."""
    return scans.dropDuplicates(["scan_id"])


# Sessions are cut into blocks of this many seconds of scan time, so one
# very busy session is spread over many tasks.
REPEAT_BLOCK_SECONDS = 600


def mark_repeats(scans: DataFrame, block_seconds: int = REPEAT_BLOCK_SECONDS) -> DataFrame:
    """Add ``repeat``: the previous scan of the session had a byte-equal payload.

    Within a session ordered by ``scanned_at`` then ``scan_id`` the copies of
    a redelivered scan are adjacent, so a row whose predecessor has the same
    ``scan_id`` is a copy and is dropped; comparing with a copy is the same as
    comparing with its original.
    """
    block = F.floor(F.unix_seconds("scanned_at") / F.lit(block_seconds))
    prev = with_previous(scans, ["session_id"], ["scanned_at", "scan_id"], block, ["scan_id", "payload"], "_prev_")
    first_copy = ~F.coalesce(F.col("_prev_scan_id") == F.col("scan_id"), F.lit(False))
    repeat = F.coalesce(F.col("_prev_payload") == F.col("payload"), F.lit(False))
    return prev.where(first_copy).withColumn("repeat", repeat).drop("_prev_scan_id", "_prev_payload")


def kept_scans(scans: DataFrame, block_seconds: int = REPEAT_BLOCK_SECONDS) -> DataFrame:
    """Scans that are not a repeat of the previous read in their session."""
    return mark_repeats(scans, block_seconds).where(~F.col("repeat")).drop("repeat")


def with_entries(scans: DataFrame) -> DataFrame:
    """Add the decoded payload ``d`` and checked operator entries.

    Apply this before ``kept_scans``: filters on the decoded columns then
    stay above the repeat window, so the decoding runs once per row.

    ``micro`` is the typed amount in micro-units, ``class_clean`` the trimmed
    class name and ``entry_reason`` is ``amount`` (missing, unreadable, zero
    or negative) before ``class_name`` (null or empty), else null.
    """
    micro = to_micro(F.col("amount_text"))
    klass = strip(F.col("class_name"))
    reason = (
        F.when(micro.isNull() | (micro <= 0), F.lit("amount"))
        .when(klass.isNull() | (klass == ""), F.lit("class_name"))
    )
    return with_decoded_payload(scans).select(
        "*",
        micro.alias("micro"),
        klass.alias("class_clean"),
        reason.alias("entry_reason"),
    )


def payment_requests(entries: DataFrame) -> DataFrame:
    """Payment requests from scans that decode and pass the entry checks."""
    ok = entries.where(F.col("d.error").isNull() & F.col("entry_reason").isNull())
    return ok.select("scan_id", "scanned_at", *request_fields())


def request_fields() -> list[Column]:
    """The payment that a scan with its entries asks for."""
    return [
        F.lit("pay").alias("tx_type"),
        F.col("d.address").alias("sender"),
        F.col("merchant").alias("receiver"),
        F.col("micro").alias("amount"),
        F.col("d.fee").alias("fee"),
        F.concat(F.lit(NOTE_PREFIX), F.col("class_clean")).alias("note"),
        F.lit(None).cast("string").alias("close_to"),
        F.lit(None).cast("string").alias("rekey_to"),
    ]


def refused_scans(entries: DataFrame) -> DataFrame:
    """Scans refused before a payment is built, with the stage and reason."""
    stage = F.when(F.col("d.error").isNotNull(), F.lit("decode")).when(
        F.col("entry_reason").isNotNull(), F.lit("validate")
    )
    reason = F.coalesce(F.col("d.error"), F.col("entry_reason"))
    return entries.where(stage.isNotNull()).select("scan_id", "session_id", "scanned_at", stage.alias("stage"), reason.alias("reason"))
