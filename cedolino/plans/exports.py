"""Ledger searches exported page by page: importing them, and checking that none is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino.operators import pages as ops
from cedolino.sources.tables import Tables


def import_ledger_pages(spark: SparkSession, tables: str) -> DataFrame:
    """One clean row per transaction on the exported pages, whatever page, search or copy holds it."""
    return ops.page_transactions(Tables(spark, tables).ledger_pages)


def refused_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Exported files that are no whole page, with the reason, to be fetched again."""
    refused = ops.read_pages(Tables(spark, tables).ledger_pages).where(F.col("refusal").isNotNull())
    return refused.select("path", "export_id", "address", "exported_at", F.col("refusal").alias("reason"))


def export_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each exported search is complete: pages read, pages missing, files unreadable."""
    return ops.coverage(Tables(spark, tables).ledger_pages)


def write_imported_ledger(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Write the imported transactions as ``<out>/ledger.parquet``, which every report can read.

    Refused pages are listed in ``<out>/refused_pages``.  Returns the written ledger.
    """
    ops.ledger_form(import_ledger_pages(spark, tables)).write.mode("overwrite").parquet(f"{out}/ledger.parquet")
    refused_pages(spark, tables).write.mode("overwrite").parquet(f"{out}/refused_pages")
    return Tables(spark, out).ledger
