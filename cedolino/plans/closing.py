"""Closing a period: all reports of one period from exported ledger pages, with control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cedolino import config
from cedolino.functions.dates import ctime_text
from cedolino.operators.ledger import dedup, in_period
from cedolino.operators.pages import coverage, page_transactions
from cedolino.operators.parties import council, current_addresses, flag_membership, merchant_addresses
from cedolino.operators.register import REGISTER_COLUMNS, with_roster_lines
from cedolino.plans.reports import SUMMARY_COLUMNS, write_accounting_summary, write_merchant_extracts, write_register
from cedolino.session import run_dir
from cedolino.sources.files import read_roster_csv, read_student_directory_csv
from cedolino.sources.sinks import write_csv
from cedolino.sources.tables import Tables

KINDS = ("council", "registered", "between_shops", "unmatched")


def sorted_payments(transactions: DataFrame, t: Tables, roster: DataFrame, accounts: DataFrame, start: int, end: int, school_year: int) -> DataFrame:
    """Payments of the period that involve a bookshop, each with its ``kind``, the first that applies.

    ``council``: sent by the council.  ``registered``: sent from the current address of a student on
    the year's roster.  ``between_shops``: sent by a bookshop.  ``unmatched``: all others; of these,
    ``student_id`` is the smallest one whose current address sent it, if any.
    """
    shops = merchant_addresses(t.merchants)
    pays = transactions.where((F.col("tx_type") == "pay") & in_period(start, end))
    pays = flag_membership(flag_membership(pays, "sender", shops, "from_shop"), "receiver", shops, "to_shop")
    pays = flag_membership(pays.where("from_shop or to_shop"), "sender", council(t.submissions), "from_council")
    pays = dedup(pays, ("round_time", "sender", "receiver", "amount", "from_shop", "from_council"))
    listed = roster.where(F.col("school_year") == school_year).select("student_id").distinct().withColumn("listed", F.lit(True))
    owners = current_addresses(accounts).where(F.col("address").isNotNull()).join(listed, "student_id", "left")
    senders = owners.groupBy(F.col("address").alias("sender")).agg(F.min("student_id").alias("student_id"), F.max("listed").alias("listed"))
    kind = F.when(F.col("from_council"), KINDS[0]).when(F.col("listed"), KINDS[1]).when(F.col("from_shop"), KINDS[2]).otherwise(KINDS[3])
    return pays.join(senders, "sender", "left").select("txn_id", "round_time", "sender", "receiver", "amount", "student_id", kind.alias("kind"))


def control_totals(parties: DataFrame, merchants: DataFrame, pages: DataFrame) -> DataFrame:
    """Per bookshop, also without payments: how many of each kind it has, and the pages its exports miss."""
    registered = F.when(F.col("kind") == "registered", F.col("amount"))
    totals = parties.groupBy("merchant").agg(
        F.count("*").alias("payments"),
        F.sum("amount").alias("total"),
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS),
        F.sum(registered).alias("registered_total"),
    )
    counted = [c for c in totals.columns if c != "merchant"]
    missing = coverage(pages).groupBy(F.col("address").alias("merchant")).agg(F.sum("missing").alias("missing_pages"))
    shops = merchants.withColumnRenamed("address", "merchant")
    joined = shops.join(totals, "merchant", "left").join(missing, "merchant", "left")
    return joined.select("merchant", *(F.coalesce(c, F.lit(0)).alias(c) for c in counted), "missing_pages")


def close_period(
    spark: SparkSession,
    tables: str,
    start: str = "9/1/26",
    end: str = "10/1/26",
    school_year: int = config.SCHOOL_YEAR,
    out: str | None = None,
    roster_csv: str | None = None,
    directory_csv: str | None = None,
) -> DataFrame:
    """Write every report of ``[start, end)`` from exported pages; return control totals per bookshop.

    Days are typed as M/D/YY (or YYYY-MM-DD) and begin at midnight UTC.  Under ``out`` (by default a
    new folder in the work folder) are written ``extracts`` (one CSV folder per bookshop),
    ``register``, ``summary``, ``unmatched`` and ``controls``.  The roster and the student directory
    may be given as their original CSV files instead of tables.

    The payments are sorted out once and stored; all outputs come from that one table.  While the
    extracts are written, their rows and amounts are counted and must equal the control totals.
    """
    t = Tables(spark, tables)
    out = (out or run_dir(spark, "period")).rstrip("/")
    roster = read_roster_csv(spark, roster_csv) if roster_csv else t.roster
    accounts = read_student_directory_csv(spark, directory_csv) if directory_csv else t.student_accounts
    bounds = [config.epoch_seconds(config.day(text)) for text in (start, end)]
    found = sorted_payments(page_transactions(t.ledger_pages), t, roster, accounts, *bounds, school_year)
    found.write.mode("overwrite").parquet(f"{out}/payments")
    payments = spark.read.schema(found.schema).parquet(f"{out}/payments")

    shops = merchant_addresses(t.merchants)
    parties = payments.withColumn("merchant", F.explode(F.array_distinct(F.array("sender", "receiver"))))
    parties = parties.join(shops.withColumnRenamed("address", "merchant"), "merchant", "left_semi")
    control_totals(parties, shops, t.ledger_pages).write.mode("overwrite").parquet(f"{out}/controls")
    controls = spark.read.parquet(f"{out}/controls")

    written = Observation("extracts")
    extracts = parties.where(F.col("kind") != "council").observe(written, F.count(F.lit(1)).alias("rows"))
    date = ctime_text(F.col("round_time")).alias("txn_date")
    write_merchant_extracts(extracts.select("merchant", "sender", "txn_id", "amount", "receiver", date), f"{out}/extracts")
    due = controls.agg(F.coalesce(F.sum(F.col("payments") - F.col("council")), F.lit(0))).first()[0]
    if written.get["rows"] != due:
        raise RuntimeError(f"the extracts hold {written.get['rows']} payments, the control totals {due}")

    registered = with_roster_lines(payments.where(F.col("kind") == "registered").drop("student_id"), accounts, roster, school_year, ("receiver",))
    write_register(registered.select(*REGISTER_COLUMNS), f"{out}/register")
    write_accounting_summary(registered.withColumnRenamed("receiver", "merchant").select(*SUMMARY_COLUMNS), f"{out}/summary")
    reason = F.when(F.col("student_id").isNull(), "no_account").otherwise("not_on_roster").alias("reason")
    unmatched = payments.where(F.col("kind") == "unmatched").select("txn_id", "sender", "receiver", "amount", "round_time", "student_id", reason)
    write_csv(unmatched, f"{out}/unmatched", unmatched.columns)
    return controls
