"""Scan-side jobs checked against plain-Python versions over the sample tables."""

from __future__ import annotations

import base64
import json

from pyspark.sql import functions as F

from cedolino.plans import accounting, issuing, redeeming
from cedolino.sources.tables import Tables
from tests import brute


def _distinct_scans(spark, folder):
    return {r.scan_id: r for r in Tables(spark, folder).scans.collect()}


def test_decode_payloads_matches_python(spark, sf001):
    scans = _distinct_scans(spark, sf001)
    got = {r.scan_id: (r.address, r.fee, r.program, r.signature, r.sigkey, r.error) for r in redeeming.decode_payloads(spark, sf001).collect()}
    want = {sid: brute.decode(r.payload) for sid, r in scans.items()}

    def norm(t):
        return tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in t)

    assert {k: norm(v) for k, v in got.items()} == {k: norm(v) for k, v in want.items()}
    assert {v[5] for v in want.values()} >= {None, "fields", "base64"}


def test_scan_policies_matches_python(spark, sf001):
    files = Tables(spark, sf001).policy_files.collect()
    got = {r.path: (r.address, list(r.receivers), r.cap, r.fee_limit, r.valid) for r in redeeming.scan_policies(spark, sf001).collect()}
    want = {}
    for f in files:
        a, rec, cap, fee = brute.parse_policy(f.body)
        valid = a is not None and cap is not None and fee is not None and len(rec) > 0 and f.path == f"policies/stud{a}.teal"
        want[f.path] = (a, rec, cap, fee, valid)
    assert got == want


def test_issue_vouchers_matches_python(spark, sf001):
    rows = Tables(spark, sf001).signed_programs.collect()
    latest = {}
    for r in rows:
        k = (r.signed_at, r.program_b64)
        if r.address not in latest or k > latest[r.address][0]:
            latest[r.address] = (k, r)
    want = {}
    for addr, (_, r) in latest.items():
        parts = [brute.b64std(x) for x in (r.program_b64, r.sig_b64, r.sigkey_b64)]
        if any(p is None for p in parts):
            want[addr] = (None, "bad_signature")
            continue
        def enc(b: bytes) -> str:
            return base64.urlsafe_b64encode(b).decode()

        doc = json.dumps({"lsig": {"l": enc(parts[0]), "sig": enc(parts[1])}, "sigkey": enc(parts[2])})
        want[addr] = (enc(doc.encode()) + "," + addr + ",1000000,1000", "ok")
    got = {r.address: (r.payload, r.status) for r in issuing.issue_vouchers(spark, sf001).collect()}
    assert got == want


def test_issued_payloads_decode_to_the_signed_bytes(spark, sf001):
    from cedolino.functions.payloads import with_decoded_payload

    issued = issuing.issue_vouchers(spark, sf001).where("status = 'ok'")
    d = with_decoded_payload(issued).select(F.col("address").alias("issued"), "d.*")
    assert d.count() > 0
    assert d.where("error is not null or address is null or address <> issued").count() == 0


def test_policy_verdict_matches_python(spark, sf001):
    t = Tables(spark, sf001)
    requests = redeeming.build_payments(spark, sf001).collect()
    policies = {}
    for f in t.policy_files.collect():
        a, rec, cap, fee = brute.parse_policy(f.body)
        if a is not None and cap is not None and fee is not None and rec and f.path == f"policies/stud{a}.teal":
            if a not in policies or f.path > policies[a][0]:
                policies[a] = (f.path, rec, cap, fee)
    want = {}
    for r in requests:
        p = policies.get(r.sender)
        if p is None:
            v = "no_policy"
        elif r.tx_type != "pay":
            v = "type"
        elif r.receiver is None or r.receiver not in p[1]:
            v = "receiver"
        elif r.amount is None or r.amount > p[2]:
            v = "amount"
        elif r.fee is None or r.fee > p[3]:
            v = "fee"
        else:
            v = "ok"
        want[r.scan_id] = v
    got = {r.scan_id: r.verdict for r in redeeming.policy_verdict(spark, sf001).collect()}
    assert got == want
    assert "ok" in set(want.values()) and len(set(want.values())) > 2


def test_settle_requests_matches_a_sequential_fold(spark, sf001):
    t = Tables(spark, sf001)
    judged = {r.scan_id: r.verdict for r in redeeming.policy_verdict(spark, sf001).collect()}
    reqs = [
        (r.scan_id, r.sender, r.amount, r.fee, r.scanned_at)
        for r in redeeming.build_payments(spark, sf001).collect()
        if judged[r.scan_id] == "ok"
    ]
    opening = {r.address: r.funded for r in accounting.received_from_council(t).collect()}
    want = brute.settle(reqs, opening)
    got = {r.scan_id: (r.status, r.balance_after) for r in accounting.settle_requests(spark, sf001).collect()}
    assert got == want
    statuses = [s for s, _ in want.values()]
    assert "accepted" in statuses and "rejected" in statuses


def test_settlement_accepts_after_a_rejection(spark, sf001):
    # A rejection spends nothing, so a later, smaller request of the same
    # voucher can still pass: a running sum would refuse it.
    from pyspark.sql import Window

    settled = accounting.settle_requests(spark, sf001).join(
        redeeming.build_payments(spark, sf001).select("scan_id", "scanned_at"), "scan_id"
    )
    w = Window.partitionBy("sender").orderBy("scanned_at", "scan_id")
    seen_reject = F.max((F.col("status") == "rejected").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    after = settled.withColumn("rejected_before", seen_reject)
    assert after.where("status = 'accepted' and rejected_before = 1").count() > 0


def test_terminal_error_rates_add_up(spark, sf001):
    rates = redeeming.terminal_error_rates(spark, sf001)
    scans = Tables(spark, sf001).scans.dropDuplicates(["scan_id"]).count()
    kept = redeeming.drop_repeat_scans(spark, sf001).count()
    tot = rates.agg(F.sum("scans"), F.sum("repeats")).first()
    assert tot[0] == scans and tot[0] - tot[1] == kept


def test_confirmation_receipts_read_back(spark, sf001):
    r = redeeming.confirmation_receipts(spark, sf001)
    assert r.count() > 0
    assert r.where("round_from_receipt is null or round_from_receipt <> confirmed_round").count() == 0
    doc = json.loads(r.first().receipt)
    assert set(doc) == {"confirmed-round", "txn-id", "sender", "receiver", "amount", "fee"}
