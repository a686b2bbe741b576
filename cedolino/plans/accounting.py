"""Accounting: balances, settlement, confirmations, funding runs and
per-student money flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino import config
from cedolino.functions.dates import epoch_day, whole_seconds_between
from cedolino.functions.money import to_micro
from cedolino.functions.payloads import with_decoded_payload
from cedolino.operators import issuing as issuing_ops
from cedolino.operators.asof import latest_before
from cedolino.operators.balances import balances, running
from cedolino.operators.confirm import confirmation
from cedolino.operators.flows import money_flows as flows
from cedolino.operators.ledger import payments
from cedolino.operators.numbering import number_rows
from cedolino.operators.ordered import with_previous
from cedolino.operators.parties import council, current_addresses, merchant_addresses
from cedolino.operators.policy import apply_policy
from cedolino.operators.scans import distinct_scans
from cedolino.operators.settle import settle
from cedolino.operators.vouchers import valid_policies
from cedolino.plans.issuing import council_address, student_funding
from cedolino.plans.redeeming import _requests
from cedolino.sources.tables import Tables


def account_balances(spark: SparkSession, tables: str, as_of: int | None = None) -> DataFrame:
    """Every address's balance from the ledger: received, sent (with fees), balance, transactions.

    ``as_of`` (epoch seconds) limits the ledger to ``round_time < as_of``.
    """
    where = None if as_of is None else F.col("round_time") < F.lit(as_of)
    return balances(Tables(spark, tables).ledger, where)


def running_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Each address's balance after each of its transactions, in confirmation order."""
    return running(Tables(spark, tables).ledger)


def council_payments(t: Tables, where=None) -> DataFrame:
    """Deduplicated ``pay`` transactions sent by the council: ``txn_id, receiver, amount, round_time``."""
    pays = payments(
        t.ledger, ("sender", "receiver", "amount", "round_time"), F.col("sender").isNotNull() if where is None else F.col("sender").isNotNull() & where
    )
    funders = council(t.submissions).withColumnRenamed("address", "sender")
    return pays.join(funders, "sender", "left_semi").select("txn_id", "receiver", "amount", "round_time")


def received_from_council(t: Tables, where=None) -> DataFrame:
    """Per receiving address: ``funded`` (sum of amounts), ``transfers``, ``first_funded``."""
    return (
        council_payments(t, where)
        .where(F.col("receiver").isNotNull())
        .groupBy(F.col("receiver").alias("address"))
        .agg(
            F.sum("amount").cast("bigint").alias("funded"),
            F.count(F.lit(1)).alias("transfers"),
            F.min("round_time").alias("first_funded"),
        )
    )


def money_flows(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    """Per address: received from the council, spent at bookshops, and balance, before ``as_of`` (UTC date)."""
    t = Tables(spark, tables)
    before = None if as_of is None else F.col("round_time") < F.lit(config.epoch_seconds(as_of))
    return flows(t.ledger, t.submissions, t.merchants, before)


def settle_requests(spark: SparkSession, tables: str, reserve: int = config.RESERVE) -> DataFrame:
    """Policy-approved requests settled per voucher in scan order while funds last."""
    t = Tables(spark, tables)
    approved = apply_policy(_requests(t), valid_policies(t.policy_files)).where(F.col("verdict") == "ok")
    opening = received_from_council(t).select(F.col("address").alias("sender"), F.col("funded").alias("opening"))
    return settle(approved.select("scan_id", "sender", "amount", "fee", "scanned_at"), opening, reserve)


def funding_reconciliation(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR) -> DataFrame:
    """Addresses where council money received differs from the funding instruction."""
    t = Tables(spark, tables)
    expected = student_funding(spark, tables, school_year).select(
        F.col("receiver").alias("address"), "student_id", F.col("amount").alias("expected")
    )
    got = received_from_council(t).select("address", F.col("funded").alias("received"), "transfers")
    j = expected.join(got, "address", "full_outer")
    e = F.coalesce(F.col("expected"), F.lit(0))
    r = F.coalesce(F.col("received"), F.lit(0))
    return j.where(e != r).select(
        "address",
        "student_id",
        e.cast("bigint").alias("expected"),
        r.cast("bigint").alias("received"),
        (r - e).cast("bigint").alias("difference"),
        F.coalesce(F.col("transfers"), F.lit(0)).cast("bigint").alias("transfers"),
    )


def confirmation_status(spark: SparkSession, tables: str) -> DataFrame:
    """Each submission: confirmed within 4 rounds, rejected, or timed out."""
    t = Tables(spark, tables)
    c = confirmation(t.submissions, t.ledger.select("txn_id", "round"))
    return c.select("txn_id", "origin", "batch_id", "seq", "submitted_round", "confirmed_round", "status")


def batch_cutoff(spark: SparkSession, tables: str) -> DataFrame:
    """Funding runs: done before the first unconfirmed transfer, failed at it, not attempted after."""
    t = Tables(spark, tables)
    funding = t.submissions.where(F.col("origin") == "funding")
    c = confirmation(funding, t.ledger.select("txn_id", "round"))
    # The first failure per run is a small aggregate joined back by run.
    first_bad = c.where(F.col("status") != "confirmed").groupBy("batch_id").agg(F.min("seq").alias("cut"))
    j = c.join(first_bad, "batch_id", "left")
    status = (
        F.when(F.col("cut").isNull() | (F.col("seq") < F.col("cut")), F.lit("confirmed"))
        .when(F.col("seq") == F.col("cut"), F.lit("failed"))
        .otherwise(F.lit("not_attempted"))
    )
    return j.select("batch_id", "seq", "txn_id", "receiver", "amount", status.alias("status"))


def resume_funding(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR) -> DataFrame:
    """Student funding instructions still owed: no matching council payment reached the ledger."""
    t = Tables(spark, tables)
    instr = student_funding(spark, tables, school_year)
    landed = council_payments(t).select("receiver", "amount").distinct()
    owed = instr.join(landed, ["receiver", "amount"], "left_anti")
    attempts = (
        t.submissions.where(F.col("origin") == "funding")
        .groupBy("receiver", "amount", "txn_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("receiver", "amount")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )
    return owed.join(attempts, ["receiver", "amount"], "left").select(
        "student_id", "receiver", "amount", "fee", F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts")
    )


def resume_run(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR, batch_id: str | None = None) -> DataFrame:
    """The funding instructions still owed as one new run, numbered from 1 in roster order.

    By default the run is named after the greatest earlier one, so that it differs from all of them
    and a repeated call before the transfers are made gives the same run again.
    """
    t = Tables(spark, tables)
    if batch_id is None:
        batch_id = f"{t.submissions.agg(F.max('batch_id')).first()[0] or 'run'}-resumed"
    first = issuing_ops.current_roster(t.roster.where(F.col("school_year") == school_year)).select("student_id", "first_line")
    owed = resume_funding(spark, tables, school_year).join(first, "student_id")
    return number_rows(owed, ["first_line"], "seq").select(
        F.lit(batch_id).alias("batch_id"),
        "seq",
        "student_id",
        council_address(t).alias("sender"),
        "receiver",
        "amount",
        "fee",
        F.lit(config.FUNDING_NOTE).alias("note"),
    )


def write_resume_run(run: DataFrame, path: str) -> None:
    """Add a run to the table of transfers at ``path``, in a folder of its own.

    Earlier runs stay as they are; the same run written again replaces itself.
    """
    run.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def trace_payments(spark: SparkSession, tables: str, seconds: int = config.TRACE_SECONDS) -> DataFrame:
    """Each terminal payment with its confirmation status and the voucher scan behind it.

    A scan fits if it shows the paying voucher at the paid shop with the paid amount, at most
    ``seconds`` before the payment was submitted; the latest such scan counts, and one scan may serve
    several payments.  A payment that no scan explains has no ``scan_id``.
    """
    t = Tables(spark, tables)
    payments = confirmation(t.submissions, t.ledger.select("txn_id", "round")).where(F.col("origin") == "terminal")
    scans = with_decoded_payload(distinct_scans(t.scans))
    events = scans.select(
        F.when(F.col("d.error").isNull(), F.col("d.address")).alias("sender"),
        F.col("merchant").alias("receiver"),
        to_micro(F.col("amount_text")).alias("amount"),
        F.col("scanned_at").alias("at"),
        "scan_id",
        "terminal_id",
    )
    asked = payments.select("txn_id", "sender", "receiver", "amount", "status", F.col("submitted_at").alias("at"))
    traced = latest_before(asked, events, ["sender", "receiver", "amount"], "scan_id", seconds, "scan")
    delay = F.floor((F.unix_micros("at") - F.unix_micros("scan.at")) / F.lit(1_000_000)).cast("bigint")
    return traced.select("txn_id", "sender", "receiver", "amount", "status", "scan.scan_id", "scan.terminal_id", delay.alias("delay"))


def remaining_entitlement(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR) -> DataFrame:
    """Per entitled student with an address: grant, funding received, spent at bookshops, balance."""
    t = Tables(spark, tables)
    ent = issuing_ops.entitlements(t.roster, t.tariffs, t.student_accounts, school_year).where(
        F.col("address").isNotNull() & F.col("status").isin("ok", "no_tariff")
    )
    j = ent.join(money_flows(spark, tables), "address", "left")
    return j.select(
        "student_id",
        "address",
        "cap",
        F.coalesce("funded", F.lit(0)).cast("bigint").alias("funded"),
        F.coalesce("spent", F.lit(0)).cast("bigint").alias("spent"),
        F.coalesce("balance", F.lit(0)).cast("bigint").alias("balance"),
    )


def dormant_vouchers(
    spark: SparkSession, tables: str, as_of: str = config.DORMANT_AS_OF, school_year: int = config.SCHOOL_YEAR
) -> DataFrame:
    """Funded students whose voucher made no bookshop payment before ``as_of`` (UTC date)."""
    t = Tables(spark, tables)
    ent = issuing_ops.entitlements(t.roster, t.tariffs, t.student_accounts, school_year).where(
        F.col("address").isNotNull()
    )
    idle = money_flows(spark, tables, as_of).where((F.col("transfers") > 0) & (F.col("bookshop_payments") == 0))
    return ent.join(idle, "address").select("student_id", "address", "school_code", "grade", "funded", "first_funded")


def voucher_payments(t: Tables, columns=("round_time", "sender", "receiver", "amount", "note")) -> DataFrame:
    """Deduplicated ``pay`` transactions from a student's current address to an approved bookshop."""
    pays = payments(t.ledger, columns, F.col("sender").isNotNull() & F.col("receiver").isNotNull())
    return between_students_and_shops(pays, t)


def between_students_and_shops(pays: DataFrame, t: Tables) -> DataFrame:
    """Payments from a student's current address to an approved bookshop."""
    shops = merchant_addresses(t.merchants).withColumnRenamed("address", "receiver")
    students = current_addresses(t.student_accounts).select(F.col("address").alias("sender")).distinct()
    return pays.join(shops, "receiver", "left_semi").join(students, "sender", "left_semi")


def suspected_double_payments(
    spark: SparkSession, tables: str, window_seconds: int = config.DOUBLE_PAYMENT_WINDOW
) -> DataFrame:
    """Voucher payments repeating the previous one (same student, shop, amount) within ten minutes."""
    t = Tables(spark, tables)
    v = voucher_payments(t, ("round_time", "sender", "receiver", "amount"))
    # Each student-shop pair is cut into daily blocks so a busy pair spreads over tasks.
    block = F.floor(F.col("round_time") / F.lit(86_400))
    prev = with_previous(v, ["sender", "receiver"], ["round_time", "txn_id"], block, ["txn_id", "amount", "round_time"])
    gap = F.col("round_time") - F.col("prev_round_time")
    flagged = prev.where(
        F.col("prev_txn_id").isNotNull() & (F.col("amount") == F.col("prev_amount")) & (gap <= window_seconds)
    )
    return flagged.select(
        "txn_id", F.col("prev_txn_id").alias("previous_txn_id"), "sender", "receiver", "amount", gap.alias("gap_seconds")
    )


def landing_delay_report(spark: SparkSession, tables: str, late_after: int = config.LATE_LANDING) -> DataFrame:
    """Per UTC day of the round: rows, transactions, copies, late rows and the largest delay."""
    l = Tables(spark, tables).ledger
    delay = whole_seconds_between(F.col("landed_at"), F.col("round_time"))
    per_tx = l.groupBy(epoch_day(F.col("round_time")).alias("day"), "txn_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > late_after, True)).alias("late_rows"),
        F.max(delay).alias("max_delay"),
    )
    return per_tx.groupBy("day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("transactions"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.max("max_delay").cast("bigint").alias("max_delay"),
    )
