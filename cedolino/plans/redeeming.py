"""Redeeming: scans at shop terminals become checked payment requests, and
policies, vouchers and signed programs are audited."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino import config
from cedolino.functions.dates import timestamp_day
from cedolino.functions.errors import classify_rejection as classify
from cedolino.functions.money import to_micro as micro
from cedolino.functions.payloads import with_decoded_payload
from cedolino.operators import issuing as issuing_ops
from cedolino.operators import scans as scan_ops
from cedolino.operators.ledger import payments
from cedolino.operators.parties import merchant_addresses
from cedolino.operators.policy import apply_policy
from cedolino.operators.vouchers import current_signings, decode_signing, policy_parameters, valid_policies
from cedolino.sources.tables import Tables

SIGNATURE_BYTES = 64
SIGKEY_BYTES = 32


def to_micro(spark: SparkSession, tables: str) -> DataFrame:
    """Operator-typed amounts converted to exact micro-units, one row per scan."""
    s = scan_ops.distinct_scans(Tables(spark, tables).scans)
    return s.select("scan_id", "amount_text", micro(F.col("amount_text")).alias("micro"))


def validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Operator entries checked before a payment is built (amount first, then class name)."""
    s = scan_ops.with_entries(scan_ops.distinct_scans(Tables(spark, tables).scans))
    return s.select("scan_id", "micro", F.col("class_clean").alias("class_name"), F.col("entry_reason").alias("reason"))


def drop_repeat_scans(spark: SparkSession, tables: str) -> DataFrame:
    """Scans without consecutive repeated reads of the same code per session."""
    kept = scan_ops.kept_scans(Tables(spark, tables).scans)
    return kept.select("scan_id", "session_id", "terminal_id", "scanned_at", "payload")


def decode_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Every scanned code split and decoded; malformed codes carry an error instead of failing."""
    s = scan_ops.distinct_scans(Tables(spark, tables).scans)
    d = with_decoded_payload(s.select("scan_id", "payload"))
    return d.select(
        "scan_id", "d.address", "d.fee", "d.program", "d.signature", "d.sigkey", "d.error"
    )


def _requests(t: Tables) -> DataFrame:
    return scan_ops.payment_requests(scan_ops.kept_scans(scan_ops.with_entries(t.scans)))


def build_payments(spark: SparkSession, tables: str) -> DataFrame:
    """One payment request per kept scan that decodes and passes the entry checks."""
    return _requests(Tables(spark, tables))


def refused_scans(spark: SparkSession, tables: str) -> DataFrame:
    """Kept scans refused before a payment is built, with the refusing stage."""
    t = Tables(spark, tables)
    return scan_ops.refused_scans(scan_ops.kept_scans(scan_ops.with_entries(t.scans)))


def write_payment_requests(spark: SparkSession, tables: str, out: str) -> None:
    """Write the payment requests as ``<out>/requests``, and refused scans with their stage as ``<out>/refused``."""
    build_payments(spark, tables).write.mode("overwrite").parquet(f"{out}/requests")
    refused_scans(spark, tables).write.mode("overwrite").parquet(f"{out}/refused")


def forged_vouchers(spark: SparkSession, tables: str) -> DataFrame:
    """Vouchers shown at terminals that the council never issued, with the shops they reached and what they paid.

    A voucher is forged if its address is on no line of the student directory, old lines included;
    neither a valid signature nor a policy file makes it genuine.  All its payments to bookshops count.
    """
    t = Tables(spark, tables)
    issued = t.student_accounts.where(F.col("address").isNotNull()).select("address").distinct()
    # Copies are dropped after decoding: a filter right above it would be pushed below and decode each payload many times.
    decoded = with_decoded_payload(t.scans).select("scan_id", "d.address", "d.error", "merchant", "scanned_at", "review_label")
    scans = scan_ops.distinct_scans(decoded).where(F.col("error").isNull())
    # First by shop: a voucher shown very often is counted in parts, and its shops are few.
    by_shop = scans.groupBy("address", "merchant").agg(
        F.count(F.lit(1)).alias("scans"),
        F.min("scanned_at").alias("first"),
        F.max("scanned_at").alias("last"),
        F.count_if(F.col("review_label") == "forged").alias("forged"),
        F.count_if(F.col("review_label") == "genuine").alias("genuine"),
    )
    forged = by_shop.join(issued, "address", "left_anti").groupBy("address").agg(
        F.sum("scans").alias("scans"),
        F.count("merchant").alias("shops"),
        F.min("first").alias("first_scanned"),
        F.max("last").alias("last_scanned"),
        F.sum("forged").alias("labelled_forged"),
        F.sum("genuine").alias("labelled_genuine"),
    )
    shops = merchant_addresses(t.merchants).withColumnRenamed("address", "receiver")
    paid = payments(t.ledger, ("sender", "receiver", "amount")).join(shops, "receiver", "left_semi")
    paid = paid.groupBy(F.col("sender").alias("address")).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
    nothing = [F.coalesce(c, F.lit(0)).alias(c) for c in ("payments", "paid")]
    return forged.join(paid, "address", "left").select(*forged.columns, *nothing)


def scan_policies(spark: SparkSession, tables: str) -> DataFrame:
    """Saved policy files read back into their parameters, one row per file."""
    return policy_parameters(Tables(spark, tables).policy_files)


def policy_verdict(spark: SparkSession, tables: str) -> DataFrame:
    """The seven policy clauses applied to every payment request: first failure or ``ok``."""
    t = Tables(spark, tables)
    judged = apply_policy(_requests(t), valid_policies(t.policy_files))
    return judged.select("scan_id", "sender", "receiver", "amount", "fee", "verdict")


def probe_payments(spark: SparkSession, tables: str) -> DataFrame:
    """A 1,000 micro-unit trial payment per valid policy to its first allowed bookshop."""
    p = valid_policies(Tables(spark, tables).policy_files)
    receiver = F.get(F.col("receivers"), 0)
    amount = F.lit(config.PROBE_AMOUNT)
    verdict = (
        F.when(receiver.isNull() | ~F.coalesce(F.array_contains("receivers", receiver), F.lit(False)), F.lit("receiver"))
        .when(amount > F.col("cap"), F.lit("amount"))
        .when(F.lit(config.FLAT_FEE) > F.col("fee_limit"), F.lit("fee"))
        .otherwise(F.lit("ok"))
    )
    return p.select("address", receiver.alias("receiver"), verdict.alias("verdict"))


def classify_rejection(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected submissions explained for the operator: class, short message and hint."""
    s = Tables(spark, tables).submissions.where(F.col("error").isNotNull())
    latest = s.groupBy("txn_id").agg(F.max_by(F.struct("origin", "error"), "submitted_at").alias("s"))
    c = latest.select("txn_id", "s.origin", classify(F.col("s.error")).alias("c"))
    return c.select("txn_id", "origin", "c.class", "c.message", "c.hint")


def terminal_error_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per terminal and UTC day: scans, camera repeats, undecodable codes, refused entries."""
    marked = scan_ops.with_entries(scan_ops.mark_repeats(Tables(spark, tables).scans))
    kept = ~F.col("repeat")
    return marked.groupBy("terminal_id", timestamp_day(F.col("scanned_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("scans"),
        F.count(F.when(F.col("repeat"), True)).alias("repeats"),
        F.count(F.when(kept & F.col("d.error").isNotNull(), True)).alias("decode_errors"),
        F.count(F.when(kept & F.col("d.error").isNull() & F.col("entry_reason").isNotNull(), True)).alias(
            "entry_errors"
        ),
    )


def receipt(confirmed_round: str) -> Column:
    """JSON receipt of a payment that landed in the round held by the named column."""
    fields = ("sender", "receiver", "amount", "fee")
    return F.to_json(F.struct(F.col(confirmed_round).alias("confirmed-round"), F.col("txn_id").alias("txn-id"), *fields))


def confirmation_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """JSON receipt per confirmed submission, and the round read back from it."""
    t = Tables(spark, tables)
    subs = t.submissions.where(F.col("error").isNull())
    first = subs.groupBy("txn_id").agg(
        F.min_by(F.struct("sender", "receiver", "amount", "fee"), "submitted_at").alias("s")
    )
    rounds = t.ledger.groupBy("txn_id").agg(F.min("round").alias("confirmed_round"))
    j = first.join(rounds, "txn_id")
    out = j.select("txn_id", "confirmed_round", "s.*").select("txn_id", "confirmed_round", receipt("confirmed_round").alias("receipt"))
    return out.withColumn(
        "round_from_receipt", F.get_json_object("receipt", "$['confirmed-round']").cast("bigint")
    )


def payload_roundtrip_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Scanned vouchers compared with the one issued for their address.

    ``state``: ``match``, ``differs`` (with the differing parts), ``not_issued``
    or ``not_scanned`` (issued, never scanned).
    """
    t = Tables(spark, tables)
    issued = current_signings(t.signed_programs).where("valid").select(
        "address",
        F.col("program").alias("i_program"),
        F.col("signature").alias("i_signature"),
        F.col("sigkey").alias("i_sigkey"),
    )
    d = with_decoded_payload(scan_ops.distinct_scans(t.scans).select("scan_id", "payload"))
    # Undecodable scans fall into one all-null group that is dropped after the
    # aggregate; a filter before it would be pushed below the decoding.
    ok = F.col("d.error").isNull()
    variants = (
        d.groupBy(
            F.when(ok, F.col("d.address")).alias("address"),
            F.when(ok, F.col("d.program")).alias("program"),
            F.when(ok, F.col("d.signature")).alias("signature"),
            F.when(ok, F.col("d.sigkey")).alias("sigkey"),
        )
        .agg(F.count_distinct(F.when(ok, F.col("scan_id"))).alias("scans"))
        .where(F.col("scans") > 0)
    )
    j = variants.join(issued, variants["address"] == issued["address"], "full_outer").select(
        F.coalesce(variants["address"], issued["address"]).alias("address"),
        variants["program"],
        variants["signature"],
        variants["sigkey"],
        "scans",
        "i_program",
        "i_signature",
        "i_sigkey",
        F.col("scans").isNull().alias("no_variant"),
        issued["address"].isNull().alias("no_issue"),
    )
    differing = F.array_sort(F.array_compact(
        F.array(
            F.when(F.col("program") != F.col("i_program"), F.lit("program")),
            F.when(F.col("signature") != F.col("i_signature"), F.lit("signature")),
            F.when(F.col("sigkey") != F.col("i_sigkey"), F.lit("sigkey")),
        )
    ))
    state = (
        F.when(F.col("no_variant"), F.lit("not_scanned"))
        .when(F.col("no_issue"), F.lit("not_issued"))
        .when(F.size(differing) == 0, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return j.select(
        "address",
        state.alias("state"),
        F.when(state == "differs", differing).otherwise(F.array().cast("array<string>")).alias("differing"),
        F.coalesce(F.col("scans"), F.lit(0)).alias("scans"),
    )


def policy_audit(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR) -> DataFrame:
    """Saved policy files against entitlements: missing, orphan, wrong cap, unapproved receivers."""
    t = Tables(spark, tables)
    expected = issuing_ops.entitlements(t.roster, t.tariffs, t.student_accounts, school_year).where(
        F.col("status") == "ok"
    ).select("address", F.col("cap").alias("expected_cap"))
    # Every file is compared with the one list of bookshops in place: no receiver becomes a row of its own.
    approved = merchant_addresses(t.merchants).agg(F.collect_list("address")).scalar()
    bad = F.size(F.array_except("receivers", approved)) > 0
    f = valid_policies(t.policy_files).select("address", F.col("cap").alias("found_cap"), bad.alias("bad_receiver"))
    has_e = F.col("_e")
    has_f = F.col("_f")
    j = expected.withColumn("_e", F.lit(True)).join(f.withColumn("_f", F.lit(True)), "address", "full_outer")
    cap_bad = ~F.col("expected_cap").eqNullSafe(F.col("found_cap"))
    rec_bad = F.coalesce(F.col("bad_receiver"), F.lit(False))
    finding = (
        F.when(has_e.isNotNull() & has_f.isNull(), F.lit("missing"))
        .when(has_e.isNull() & has_f.isNotNull(), F.lit("orphan"))
        .when(cap_bad & rec_bad, F.lit("cap_and_receiver"))
        .when(cap_bad, F.lit("cap"))
        .when(rec_bad, F.lit("receiver"))
    )
    return j.where(finding.isNotNull()).select("address", finding.alias("finding"), "expected_cap", "found_cap")


def issuance_exceptions(spark: SparkSession, tables: str, school_year: int = config.SCHOOL_YEAR) -> DataFrame:
    """Entitled students who cannot pay yet, with every reason."""
    t = Tables(spark, tables)
    ent = issuing_ops.entitlements(t.roster, t.tariffs, t.student_accounts, school_year)
    signed = decode_signing(t.signed_programs)
    usable = (
        signed.where(F.col("valid") & (F.length("signature") == SIGNATURE_BYTES))
        .select("address")
        .distinct()
        .withColumn("has_program", F.lit(True))
    )
    policies = valid_policies(t.policy_files).select("address").withColumn("has_policy", F.lit(True))
    j = ent.join(usable, "address", "left").join(policies, "address", "left")
    has_addr = F.col("address").isNotNull()
    reasons = F.array_sort(
        F.array_compact(
            F.array(
                F.when(F.col("status") != "ok", F.col("status")),
                F.when(has_addr & F.col("has_program").isNull(), F.lit("no_program")),
                F.when(has_addr & F.col("has_policy").isNull(), F.lit("no_policy")),
            )
        )
    )
    return j.select("student_id", "address", reasons.alias("reasons")).where(F.size("reasons") > 0)


def signed_program_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each supplied signing checked: decodable, right sizes, known address, current or superseded."""
    t = Tables(spark, tables)
    signed = decode_signing(t.signed_programs)
    known = t.student_accounts.select("address").distinct().withColumn("known", F.lit(True))
    latest = t.signed_programs.groupBy("address").agg(F.max("signed_at").alias("latest_at"))
    j = signed.join(known, "address", "left").join(latest, "address", "left")
    status = (
        F.when(~F.col("valid"), F.lit("bad_base64"))
        .when(
            (F.length("signature") != SIGNATURE_BYTES) | (F.length("sigkey") != SIGKEY_BYTES), F.lit("bad_length")
        )
        .when(F.col("known").isNull(), F.lit("unknown_address"))
        .when(F.col("latest_at") > F.col("signed_at"), F.lit("superseded"))
        .otherwise(F.lit("current"))
    )
    return j.select(
        "address",
        "signed_at",
        F.length("program").cast("int").alias("program_bytes"),
        status.alias("status"),
    )
