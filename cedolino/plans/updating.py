"""Bringing issued vouchers in line with a changed roster or tariff list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino import config
from cedolino.functions.policy_text import policy_path, render_policy
from cedolino.operators.numbering import number_rows
from cedolino.operators.vouchers import valid_policies
from cedolino.plans.accounting import received_from_council, write_resume_run
from cedolino.plans.issuing import council_address, entitlements, with_approved_shops
from cedolino.session import run_dir
from cedolino.sources.sinks import write_texts
from cedolino.sources.tables import Tables


def programme_changes(spark: SparkSession, tables: str, school_year: int) -> DataFrame:
    """Vouchers whose policy or funding is not what is due, with the ``action`` that mends it.

    Students who share an address share a voucher: the greatest grant is its cap, and it is due the
    funding of all of them.
    """
    t = Tables(spark, tables)
    ok = entitlements(spark, tables, school_year).where(F.col("status") == "ok")
    due = ok.groupBy("address").agg(F.max("cap").alias("cap"), F.sum(F.col("cap") + config.FUNDING_EXTRA).alias("due"))
    issued = valid_policies(t.policy_files).select("address", F.col("cap").alias("old_cap"))
    known = t.student_accounts.where(F.col("address").isNotNull()).select("address").distinct()
    every = known.join(due, "address", "left").join(issued, "address", "left").join(received_from_council(t).select("address", "funded"), "address", "left")
    nothing = F.lit(0).cast("bigint")
    top_up = F.greatest(F.coalesce("due", nothing) - F.coalesce("funded", nothing), nothing)
    cap, old = F.col("cap"), F.col("old_cap")
    action = (
        F.when(cap.isNull() & old.isNotNull(), "withdraw")
        .when(cap.isNotNull() & old.isNull(), "issue")
        .when(cap != old, "replace")
        .when(F.col("top_up") > 0, "fund")
    )
    return every.withColumn("top_up", top_up).select("address", action.alias("action"), "old_cap", "cap", "top_up").where(F.col("action").isNotNull())


def update_programme(
    spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR, out: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """What to do so that every voucher has the policy and the funding due to it; others are left alone.

    Under ``out`` (by default a new folder in the work folder) are written ``changes``, ``policies``
    (new texts, for ``issue`` and ``replace``), ``top_ups`` (one numbered run of transfers) and
    ``withdrawn`` (addresses whose voucher ends).  Nothing is paid.  By default the run is named after
    the greatest earlier one.
    """
    t, out = Tables(spark, tables), (out or run_dir(spark, "update")).rstrip("/")
    found = programme_changes(spark, tables, school_year)
    found.write.mode("overwrite").parquet(f"{out}/changes")
    changes = spark.read.schema(found.schema).parquet(f"{out}/changes")

    renewed = with_approved_shops(changes.where(F.col("action").isin("issue", "replace")), t)
    texts = renewed.select("address", render_policy(F.col("address"), F.col("receivers"), F.col("cap")).alias("body"), policy_path(F.col("address")).alias("path"))
    write_texts(texts, f"{out}/policies")
    changes.where(F.col("action") == "withdraw").select("address").write.mode("overwrite").parquet(f"{out}/withdrawn")

    if batch_id is None:
        batch_id = f"{t.submissions.agg(F.max('batch_id')).first()[0] or 'run'}-top-up"
    transfers = number_rows(changes.where("top_up > 0").select("address", "top_up"), ["address"], "seq").select(
        F.lit(batch_id).alias("batch_id"),
        "seq",
        council_address(t).alias("sender"),
        F.col("address").alias("receiver"),
        F.col("top_up").alias("amount"),
        F.lit(config.FLAT_FEE).cast("bigint").alias("fee"),
        F.lit(config.TOP_UP_NOTE).alias("note"),
    )
    write_resume_run(transfers, f"{out}/top_ups")
    return changes
