"""Streams over the terminal scan feed: repeat removal, authorization and
live settlement, plus confirmations joining the submission and ledger feeds.

Scans are landed per micro-batch, bucketed by session, so re-deriving a
touched session reads only its bucket.  A late scan takes its place by
``scanned_at`` because its session is re-derived in full.  Settlement is
re-run for the voucher accounts whose approved requests were touched, from
all their approved requests, so balances never expire and arrival order does
not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cedolino import config
from cedolino.operators import scans as scan_ops
from cedolino.operators.confirm import confirmation
from cedolino.operators.policy import apply_policy
from cedolino.operators.settle import SETTLED_SCHEMA, settle
from cedolino.operators.vouchers import valid_policies
from cedolino.plans.accounting import received_from_council
from cedolino.session import run_dir
from cedolino.sources.tables import SCHEMAS, Tables
from cedolino.streaming.incremental import (
    DEFAULT_BUCKETS,
    AppendLog,
    Landing,
    key_bucket,
    read_replaced,
    read_stream,
    replace_partitions,
    run,
    state_dir,
    touched,
)
from cedolino.streaming.repeat_log import PROVIDER, ROCKS_DB, repeat_changes, repeat_log

KEPT_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("terminal_id", T.StringType()),
        T.StructField("scanned_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("verdict", T.StringType()),
    ]
)
CONFIRMATION_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("submitted_round", T.LongType()),
        T.StructField("confirmed_round", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _once(df: DataFrame, name: str) -> DataFrame:
    """``df`` worked out once for all micro-batches of a run, and stored."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _scan_landing(spark: SparkSession, base: str) -> Landing:
    return Landing(spark, f"{base}/landed", "bucket", T.IntegerType(), SCHEMAS["scans"])


def _land_scans(landing: Landing, batch: DataFrame, batch_id: int, buckets: int) -> list:
    rows = batch.withColumn("bucket", key_bucket(F.col("session_id"), buckets)).persist()
    try:
        landing.write(rows, batch_id)
        return touched(rows, "bucket")
    finally:
        rows.unpersist()


def stream_drop_repeats(
    spark: SparkSession, tables: str, state: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Kept scans (no consecutive repeated code per session), maintained across micro-batches.

    The log of changes under ``<state>/log`` has all columns of a scan, as settlement needs them;
    ``repeat_log`` reads its present state.
    """
    base = state_dir(spark, "stream_drop_repeats", state)
    log = repeat_log(spark, f"{base}/log")
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS_DB)
    try:
        run(repeat_changes(read_stream(spark, tables, "scans", max_files_per_trigger)), log.write, f"{base}/checkpoint")
    finally:
        spark.conf.set(PROVIDER, before)
    return log.read().where("kept").select(*KEPT_SCHEMA.fieldNames())


def _verdicts(scans: DataFrame, policies: DataFrame) -> DataFrame:
    """Verdict of every kept scan: decode error, entry error, or the policy verdict."""
    entries = scan_ops.kept_scans(scan_ops.with_entries(scans))
    requests = scan_ops.payment_requests(entries)
    judged = apply_policy(requests, policies).select("scan_id", "sender", "receiver", "amount", "fee", "scanned_at", "verdict")
    refused = entries.where(F.col("d.error").isNotNull() | F.col("entry_reason").isNotNull()).select(
        "scan_id",
        F.lit(None).cast("string").alias("sender"),
        F.lit(None).cast("string").alias("receiver"),
        F.lit(None).cast("bigint").alias("amount"),
        F.lit(None).cast("bigint").alias("fee"),
        "scanned_at",
        F.when(F.col("d.error").isNotNull(), F.concat(F.lit("decode:"), F.col("d.error")))
        .otherwise(F.concat(F.lit("entry:"), F.col("entry_reason")))
        .alias("verdict"),
    )
    return judged.unionByName(refused)


def stream_authorize(
    spark: SparkSession,
    tables: str,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """One verdict per kept scan as the feed arrives; accepted and refused scans are written apart."""
    t = Tables(spark, tables)
    base = state_dir(spark, "stream_authorize", state)
    policies = _once(valid_policies(t.policy_files), "policies")
    landing = _scan_landing(spark, base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = _land_scans(landing, batch, batch_id, buckets)
        if parts:
            scans = landing.read(parts)
            v = _verdicts(scans.drop("bucket"), policies).join(
                scans.select("scan_id", "bucket").distinct(), "scan_id"
            )
            v = v.select(*VERDICT_SCHEMA.fieldNames(), "bucket").persist()
            try:
                replace_partitions(v.where(F.col("verdict") == "ok"), f"{base}/accepted", "bucket", parts)
                replace_partitions(v.where(F.col("verdict") != "ok"), f"{base}/refused", "bucket", parts)
            finally:
                v.unpersist()

    run(read_stream(spark, tables, "scans", max_files_per_trigger), handle, f"{base}/checkpoint")
    return read_replaced(spark, f"{base}/accepted", VERDICT_SCHEMA).unionByName(
        read_replaced(spark, f"{base}/refused", VERDICT_SCHEMA)
    )


APPROVED_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("fee", T.LongType()),
        T.StructField("scanned_at", T.TimestampType()),
        T.StructField("sender_bucket", T.IntegerType()),
    ]
)


APPROVED_WITH_BUCKET = T.StructType([*APPROVED_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])


def stream_settle(
    spark: SparkSession,
    tables: str,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
    reserve: int = config.RESERVE,
) -> DataFrame:
    """Approved requests settled against a live balance per voucher; ends equal to batch settlement.

    Two tables are kept: approved requests (bucketed by session) and
    settlements (bucketed by sender).  A micro-batch re-derives the approved
    requests of its sessions, then re-settles every sender whose approved
    requests were in those sessions before or after.
    """
    t = Tables(spark, tables)
    base = state_dir(spark, "stream_settle", state)
    policies = _once(valid_policies(t.policy_files), "policies")
    opening = _once(received_from_council(t).select(F.col("address").alias("sender"), F.col("funded").alias("opening")), "opening")
    landing = _scan_landing(spark, base)
    approved_path = f"{base}/approved"
    settled_path = f"{base}/settled"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = _land_scans(landing, batch, batch_id, buckets)
        if not parts:
            return
        scans = landing.read(parts)
        requests = scan_ops.payment_requests(scan_ops.kept_scans(scan_ops.with_entries(scans.drop("bucket"))))
        v = apply_policy(requests, policies).where(F.col("verdict") == "ok")
        approved = (
            v.join(scans.select("scan_id", "bucket").distinct(), "scan_id")
            .select(
                *[c for c in APPROVED_SCHEMA.fieldNames() if c != "sender_bucket"],
                key_bucket(F.col("sender"), buckets).alias("sender_bucket"),
                "bucket",
            )
            .persist()
        )
        try:
            before = read_replaced(spark, approved_path, APPROVED_WITH_BUCKET)
            senders = set(touched(before.where(F.col("bucket").isin(parts)), "sender_bucket"))
            senders |= set(touched(approved, "sender_bucket"))
            replace_partitions(approved, approved_path, "bucket", parts)
        finally:
            approved.unpersist()
        if senders:
            current = read_replaced(spark, approved_path, APPROVED_SCHEMA).where(
                F.col("sender_bucket").isin(sorted(senders))
            )
            settled = settle(current.drop("sender_bucket"), opening, reserve).withColumn(
                "sender_bucket", key_bucket(F.col("sender"), buckets)
            )
            replace_partitions(settled, settled_path, "sender_bucket", sorted(senders))

    run(read_stream(spark, tables, "scans", max_files_per_trigger), handle, f"{base}/checkpoint")
    return read_replaced(spark, settled_path, SETTLED_SCHEMA)


def stream_confirmations(
    spark: SparkSession, tables: str, state: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Submissions joined with landed ledger rows: confirmed within 4 rounds, rejected or timed out.

    Both feeds are read as streams into one query.  A micro-batch appends its submissions and ledger
    rounds to two logs and touches nothing written before; statuses follow from the two logs whenever
    they are read, so a ledger row landing late still confirms if its round is in range.
    """
    base = state_dir(spark, "stream_confirmations", state)
    rounds = T.StructType([T.StructField("txn_id", T.StringType()), T.StructField("round", T.LongType())])
    submitted = AppendLog(spark, f"{base}/submissions", SCHEMAS["submissions"], earliest_submissions)
    landed = AppendLog(spark, f"{base}/rounds", rounds, DataFrame.distinct)

    subs = read_stream(spark, tables, "submissions", max_files_per_trigger)
    ledger = read_stream(spark, tables, "ledger", max_files_per_trigger).select("txn_id", "round")
    feeds = subs.select(F.struct(*subs.columns).alias("s")).unionByName(ledger.select(F.struct("txn_id", "round").alias("l")), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            submitted.write(rows.where(F.col("s").isNotNull()).select("s.*"), batch_id)
            landed.write(rows.where(F.col("l").isNotNull()).select("l.*").distinct(), batch_id)
        finally:
            rows.unpersist()

    run(feeds, handle, f"{base}/checkpoint")
    return confirmation(submitted.read(), landed.read()).select(*CONFIRMATION_SCHEMA.fieldNames())


def earliest_submissions(log: DataFrame) -> DataFrame:
    """The earliest logged copy of every submission."""
    first = F.min_by(F.struct(*SCHEMAS["submissions"].fieldNames()), "submitted_at").alias("s")
    return log.groupBy("txn_id").agg(first).select("s.*")
