"""Hand-built cases for the rules the jobs encode.

Every address, transaction id and student id below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from cedolino.operators.confirm import confirmation
from cedolino.operators.policy import apply_policy
from cedolino.operators.scans import kept_scans
from cedolino.operators.settle import settle
from cedolino.plans import accounting, issuing
from cedolino.sources.tables import SCHEMAS, Tables
from tests.conftest import write_tables

UTC = dt.timezone.utc
LANDED = dt.datetime(2022, 5, 6, tzinfo=UTC)


def _ledger_row(txn, t, typ, sender, receiver, amount, fee=1000, close_to=None, rekey=None, landed=LANDED):
    payment = (amount, receiver, close_to) if typ == "pay" else None
    return (txn, 1000 + t % 1000, t, typ, sender, fee, None, payment, rekey, landed)


def _report_tables(spark, folder, ledger_rows, roster_rows=None):
    ledger = spark.createDataFrame(ledger_rows, SCHEMAS["ledger"])
    merchants = spark.createDataFrame(
        [("SHOP0", "Shop zero", None, LANDED), ("SHOP1", "Shop one", "Town", LANDED)], SCHEMAS["merchants"]
    )
    submissions = spark.createDataFrame(
        [("F1", "funding", "B1", 1, "COUNCIL", "SHOP0", 110000, 1000, None, 1, LANDED, None)], SCHEMAS["submissions"]
    )
    accounts = spark.createDataFrame(
        [(1, 101, "STU_OLD", LANDED), (2, 101, "STU_A", LANDED), (3, 103, "STU_C", LANDED)], SCHEMAS["student_accounts"]
    )
    roster = spark.createDataFrame(
        roster_rows
        or [(1, 2122, 101, 1, 2000, None, None, None), (2, 2122, 103, 2, 2003, None, None, None)],
        SCHEMAS["roster"],
    )
    return write_tables(
        spark,
        folder,
        {"ledger": ledger, "merchants": merchants, "submissions": submissions, "student_accounts": accounts, "roster": roster},
    )


REPORT_LEDGER = [
    _ledger_row("T1", 1651752000, "pay", "COUNCIL", "SHOP0", 110000),
    _ledger_row("T2", 1651752060, "pay", "STU_A", "SHOP0", 20000000),
    _ledger_row("T2", 1651752060, "pay", "STU_A", "SHOP0", 20000000, landed=LANDED + dt.timedelta(days=3)),
    _ledger_row("T3", 1651752120, "other", "STU_A", None, None),
    _ledger_row("T4", 1651752180, "pay", "STU_C", "SHOP1", 29800000),
    _ledger_row("T5", 1651752240, "pay", "STU_X", "SHOP1", 100000),
    _ledger_row("T6", 1651752300, "pay", "SHOP0", "SHOP1", 5),
    _ledger_row("T7", 1651795200, "pay", "STU_A", "SHOP1", 3000000),
    _ledger_row("T8", 1651752400, "pay", "STU_OLD", "SHOP1", 7),
    _ledger_row("T9", 1651752500, "pay", None, "SHOP1", 9),
]
PERIOD = {"start": "2022-05-05", "end": "2022-05-06", "school_year": 2122}


def _entitlement_tables(spark, folder):
    tariffs = spark.createDataFrame(
        [
            (1, 2122, 1, "23.14", "15.72"),
            (2, 2122, 2, "29.80", "22.38"),
            (3, 2122, 3, "38.88", "31.46"),
            (4, 2122, 4, "49.76", "42.34"),
            (5, 2122, 5, "58.12", "50.70"),
            (6, 2122, 2, " 29.80 ", "n/a"),
        ],
        SCHEMAS["tariffs"],
    )
    roster = spark.createDataFrame(
        [
            (1, 2122, 101, 1, 2000, None, None, None),
            (2, 2122, 102, 6, 2000, None, None, None),
            (3, 2122, 103, 1, 2003, None, None, None),
            (4, 2122, 103, 2, 2003, None, None, None),
            (5, 2122, 104, 3, None, None, None, None),
            (6, 2021, 105, 1, 2000, None, None, None),
        ],
        SCHEMAS["roster"],
    )
    accounts = spark.createDataFrame(
        [(1, 101, "STU_A", LANDED), (2, 102, "STU_B", LANDED), (3, 103, "STU_C", LANDED)], SCHEMAS["student_accounts"]
    )
    submissions = spark.createDataFrame(
        [("F1", "funding", "B1", 1, "COUNCIL", "X", 1, 1000, None, 1, LANDED, None)], SCHEMAS["submissions"]
    )
    return write_tables(spark, folder, {"tariffs": tariffs, "roster": roster, "student_accounts": accounts, "submissions": submissions})


def test_a_missing_tariff_shifts_no_other_student(spark, scratch):
    folder = _entitlement_tables(spark, scratch)
    ent = {r.student_id: (r.grade, r.address, r.cap, r.status) for r in issuing.entitlements(spark, folder, 2122).collect()}
    assert ent == {
        101: (1, "STU_A", 23140000, "ok"),
        102: (6, "STU_B", None, "no_tariff"),
        103: (2, "STU_C", 29800000, "ok"),  # the later roster line wins
        104: (3, None, None, "no_account"),
    }
    funding = {r.student_id: (r.sender, r.receiver, r.amount, r.fee) for r in issuing.student_funding(spark, folder, 2122).collect()}
    assert funding == {101: ("COUNCIL", "STU_A", 23250000, 1000), 103: ("COUNCIL", "STU_C", 29910000, 1000)}
    tariffs = {(r.school_year, r.grade): (r.cap, r.cap_reduced, r.line_no) for r in issuing.load_tariffs(spark, folder).collect()}
    assert tariffs[(2122, 2)] == (29800000, None, 6)


def test_directory_upsert_equals_a_full_rebuild(spark, scratch):
    lines = spark.createDataFrame(
        [(1, 1, "A1", LANDED), (2, 2, "B1", LANDED), (3, 1, "A2", LANDED), (4, 1, "A1", LANDED), (5, 3, "C1", LANDED),
         (6, 2, "B1", LANDED), (7, 1, "A3", LANDED)],
        SCHEMAS["student_accounts"],
    )
    cols = ["student_id", "address", "line_no", "superseded"]
    full = sorted(issuing.directory_from_lines(lines).select(*cols).collect())
    assert [tuple(r) for r in full] == [(1, "A3", 7, 2), (2, "B1", 6, 0), (3, "C1", 5, 0)]
    first = issuing.directory_from_lines(lines.where("line_no <= 3"))
    merged = issuing.upsert_directory(first, issuing.directory_from_lines(lines.where("line_no > 3")))
    assert sorted(merged.select(*cols).collect()) == full
    path = f"{scratch}/directory"
    issuing.upsert_directory_table(spark, path, lines.where("line_no <= 3"), 1)
    v2 = sorted(issuing.upsert_directory_table(spark, path, lines.where("line_no > 3"), 2).select(*cols).collect())
    rerun = sorted(issuing.upsert_directory_table(spark, path, lines.where("line_no > 3"), 2).select(*cols).collect())
    assert v2 == rerun == full


POLICY = [("STU_A", ["SHOP0", "SHOP1"], 23140000, 10000)]


def _verdict(spark, **change):
    base = dict(tx_type="pay", sender="STU_A", receiver="SHOP0", amount=1000, fee=1000, close_to=None, rekey_to=None, voucher="STU_A")
    base.update(change)
    req = spark.createDataFrame(
        [tuple(base[k] for k in ("tx_type", "sender", "receiver", "amount", "fee", "close_to", "rekey_to", "voucher"))],
        "tx_type string, sender string, receiver string, amount bigint, fee bigint, close_to string, rekey_to string, voucher string",
    )
    pol = spark.createDataFrame(POLICY, "address string, receivers array<string>, cap bigint, fee_limit bigint")
    return apply_policy(req, pol, key="voucher").first().verdict


def test_every_policy_clause_passes_and_fails(spark):
    assert _verdict(spark) == "ok"
    assert _verdict(spark, receiver="SHOP1") == "ok"
    assert _verdict(spark, amount=23140000) == "ok"
    assert _verdict(spark, fee=10000) == "ok"
    assert _verdict(spark, tx_type="other") == "type"
    assert _verdict(spark, sender="STU_C") == "sender"
    assert _verdict(spark, receiver="SHOP2") == "receiver"
    assert _verdict(spark, receiver=None) == "receiver"
    assert _verdict(spark, amount=23140001) == "amount"
    assert _verdict(spark, amount=None) == "amount"
    assert _verdict(spark, close_to="SHOP0") == "close_to"
    assert _verdict(spark, rekey_to="SHOP1") == "rekey_to"
    assert _verdict(spark, fee=10001) == "fee"
    assert _verdict(spark, voucher="STU_X", sender="STU_X") == "no_policy"


def test_settlement_example(spark):
    t0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
    req = spark.createDataFrame(
        [
            ("s1", "STU_A", 20000000, 1000, t0),
            ("s2", "STU_A", 5000000, 1000, t0 + dt.timedelta(seconds=1)),
            ("s3", "STU_A", 3148000, 1000, t0 + dt.timedelta(seconds=2)),
            ("s4", "STU_A", 1, 1000, t0 + dt.timedelta(seconds=3)),
        ],
        "scan_id string, sender string, amount bigint, fee bigint, scanned_at timestamp",
    ).repartition(3)
    opening = spark.createDataFrame([("STU_A", 23250000)], "sender string, opening bigint")
    got = {r.scan_id: (r.status, r.balance_after) for r in settle(req, opening).collect()}
    assert got == {
        "s1": ("accepted", 3249000),
        "s2": ("rejected", 3249000),
        "s3": ("accepted", 100000),
        "s4": ("rejected", 100000),
    }


def test_repeated_reads_keep_a_b_a(spark):
    t0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
    rows = [(f"s{i}", "T1", "T1-d", "SHOP0", t0 + dt.timedelta(seconds=i), t0, p, "1", "1A", None) for i, p in enumerate("AABA")]
    rows.append(("s1", "T1", "T1-d", "SHOP0", t0 + dt.timedelta(seconds=1), t0, "A", "1", "1A", None))  # redelivered copy
    scans = spark.createDataFrame(rows, SCHEMAS["scans"])
    assert [r.payload for r in kept_scans(scans).orderBy("scanned_at").collect()] == ["A", "B", "A"]


def test_confirmation_window_and_batch_cutoff(spark, scratch):
    subs = spark.createDataFrame(
        [
            ("X1", "funding", "B1", 1, "COUNCIL", "R1", 5, 1000, None, 100, LANDED, None),
            ("X2", "funding", "B1", 2, "COUNCIL", "R2", 5, 1000, None, 100, LANDED, None),
            ("X3", "funding", "B1", 3, "COUNCIL", "R3", 5, 1000, None, 100, LANDED, None),
            ("X4", "terminal", None, None, "STU_A", "SHOP0", 5, 1000, None, 100, LANDED, "invalid : receiver"),
        ],
        SCHEMAS["submissions"],
    )
    rounds = spark.createDataFrame([("X1", 104), ("X2", 105), ("X3", 101)], "txn_id string, round long")
    status = {r.txn_id: r.status for r in confirmation(subs, rounds).collect()}
    assert status == {"X1": "confirmed", "X2": "timed_out", "X3": "confirmed", "X4": "rejected"}
    ledger = spark.createDataFrame(
        [("X1", 104, 1, "pay", "COUNCIL", 1000, None, (5, "R1", None), None, LANDED),
         ("X2", 105, 1, "pay", "COUNCIL", 1000, None, (5, "R2", None), None, LANDED),
         ("X3", 101, 1, "pay", "COUNCIL", 1000, None, (5, "R3", None), None, LANDED)],
        SCHEMAS["ledger"],
    )
    folder = write_tables(spark, scratch, {"submissions": subs, "ledger": ledger})
    cut = {r.txn_id: r.status for r in accounting.batch_cutoff(spark, folder).collect()}
    assert cut == {"X1": "confirmed", "X2": "failed", "X3": "not_attempted"}


def test_balances_sum_to_minus_the_fees(spark, sf001):
    bal = accounting.account_balances(spark, sf001).agg(F.sum("balance")).first()[0]
    ledger = Tables(spark, sf001).ledger.dropDuplicates(["txn_id"]).where("sender is not null")
    fees = ledger.agg(F.sum("fee")).first()[0]
    assert bal == -fees


def test_owed_funding_is_written_as_a_numbered_run(spark, scratch):
    from tests.conftest import data_root

    folder = f"{data_root()}/odd"
    owed = {r.student_id: r for r in accounting.resume_funding(spark, folder).collect()}
    run = accounting.resume_run(spark, folder)
    accounting.write_resume_run(accounting.resume_run(spark, folder, batch_id="EARLIER"), f"{scratch}/run")
    for _ in range(2):  # writing a run again replaces it
        accounting.write_resume_run(run, f"{scratch}/run")
    written = spark.read.parquet(f"{scratch}/run").orderBy("seq").collect()
    rows = [r for r in written if r.batch_id != "EARLIER"]
    assert len(written) == 2 * len(rows) and len(rows) == len(owed) > 0
    assert [r.seq for r in rows] == list(range(1, len(owed) + 1))
    tables = Tables(spark, folder)
    first = {}
    for r in sorted(tables.roster.where("school_year = 2627").collect(), key=lambda r: r.line_no):
        first.setdefault(r.student_id, r.line_no)
    assert [r.student_id for r in rows] == sorted(owed, key=first.get)
    assert all((r.receiver, r.amount, r.fee, r.note) == (*owed[r.student_id][1:4], "Initial funding transfer") for r in rows)
    assert {r.batch_id for r in rows}.isdisjoint({r.batch_id for r in tables.submissions.collect()}) and len({r.batch_id for r in rows}) == 1
