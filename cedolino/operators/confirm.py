"""Whether submissions landed in the ledger in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cedolino.config import CONFIRM_ROUNDS

SUBMISSION_FIELDS = ("origin", "batch_id", "seq", "sender", "receiver", "amount", "fee", "submitted_round", "error")


def first_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submitted ``txn_id``: its earliest logged copy."""
    first = F.min_by(F.struct(*SUBMISSION_FIELDS, "submitted_at"), "submitted_at").alias("s")
    return submissions.groupBy("txn_id").agg(first).select("txn_id", "s.*")


def confirmation(submissions: DataFrame, ledger_rounds: DataFrame, rounds: int = CONFIRM_ROUNDS) -> DataFrame:
    """Status of each submission: ``rejected``, ``confirmed`` within ``rounds`` rounds, or ``timed_out``.

    ``ledger_rounds`` holds ``txn_id, round`` rows of the ledger (copies allowed).
    Adds ``confirmed_round`` (smallest ledger round) and ``status``.
    """
    subs = first_submissions(submissions)
    lr = ledger_rounds.select("txn_id", "round").distinct()
    j = subs.join(lr, "txn_id", "left")
    in_time = F.col("round").between(F.col("submitted_round"), F.col("submitted_round") + F.lit(rounds))
    per = j.groupBy("txn_id").agg(
        F.first(F.struct(*SUBMISSION_FIELDS, "submitted_at")).alias("s"),
        F.min("round").alias("confirmed_round"),
        F.max(F.coalesce(in_time, F.lit(False))).alias("in_time"),
    )
    status = (
        F.when(F.col("s.error").isNotNull(), F.lit("rejected"))
        .when(F.col("in_time"), F.lit("confirmed"))
        .otherwise(F.lit("timed_out"))
    )
    return per.select("txn_id", "s.*", "confirmed_round", status.alias("status"))
