"""The voucher register: student payments to bookshops, paired with roster lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cedolino.functions.dates import ctime_text
from cedolino.operators.ledger import dedup, flatten, in_period
from cedolino.operators.parties import council, current_addresses, flag_membership, merchant_addresses

REGISTER_COLUMNS = ("school_year", "student_id", "grade", "school_code", "txn_id", "txn_date", "amount")


def merchant_payments(
    ledger: DataFrame,
    merchants: DataFrame,
    submissions: DataFrame,
    where: Column | None,
    columns: tuple[str, ...] = ("round_time", "sender", "receiver", "amount"),
    drop_null_sender: bool = True,
) -> DataFrame:
    """Deduplicated ``pay`` transactions involving a bookshop, council transfers removed.

    A transaction involves a bookshop when its sender or payment receiver is
    an approved address.  Adds boolean columns ``sender_is_merchant`` and
    ``receiver_is_merchant``.  The council and bookshop lists are small
    dimension tables; the joins against them run before the copy-removing
    shuffle so only qualifying rows are shuffled.
    """
    cond = F.col("tx_type") == "pay"
    if where is not None:
        cond = cond & where
    if drop_null_sender:
        cond = cond & F.col("sender").isNotNull()
    flat = flatten(ledger).where(cond)
    funders = council(submissions)
    flat = flat.join(funders, flat["sender"] == funders["address"], "left_anti")
    shops = merchant_addresses(merchants)
    flat = flag_membership(flat, "sender", shops, "sender_is_merchant")
    flat = flag_membership(flat, "receiver", shops, "receiver_is_merchant")
    flat = flat.where(F.col("sender_is_merchant") | F.col("receiver_is_merchant"))
    return dedup(flat, (*columns, "sender_is_merchant", "receiver_is_merchant"))


def register_rows(
    ledger: DataFrame,
    merchants: DataFrame,
    submissions: DataFrame,
    student_accounts: DataFrame,
    roster: DataFrame,
    start: int,
    end: int,
    school_year: int,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Register rows: one per (payment, roster line of the paying student and year).

    Payments are ``pay`` transactions with ``start <= round_time < end``
    (epoch seconds) that involve a bookshop, are not sent by the council and
    are sent from some student's current address.  A student listed twice
    gives each payment twice.  ``extra`` names additional transaction columns
    to carry (for example ``receiver``, ``round_time`` or ``landed_at``).
    """
    cols = tuple(dict.fromkeys(("round_time", "sender", "receiver", "amount", *extra)))
    pays = merchant_payments(ledger, merchants, submissions, in_period(start, end), cols)
    return with_roster_lines(pays, student_accounts, roster, school_year, extra)


def with_roster_lines(pays: DataFrame, student_accounts: DataFrame, roster: DataFrame, school_year: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Payments paired with every roster line of the year of the students whose current address sent them."""
    owners = current_addresses(student_accounts).select("student_id", F.col("address").alias("sender"))
    lines = roster.where(F.col("school_year") == school_year).select(
        "school_year", "student_id", "grade", "school_code"
    )
    paired = pays.join(owners, "sender").join(lines, "student_id")
    return paired.select(
        "school_year",
        "student_id",
        "grade",
        "school_code",
        "txn_id",
        ctime_text(F.col("round_time")).alias("txn_date"),
        "amount",
        *[c for c in extra if c not in REGISTER_COLUMNS],
    )
