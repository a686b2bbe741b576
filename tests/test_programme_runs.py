"""Closing tills and school years, comparing exports with the ledger, and updating issued vouchers.

All payments, students and addresses that are built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cedolino.operators.closings import closing_amounts
from cedolino.plans import accounting, exports, issuing, redeeming, tills, updating, yearend
from cedolino.sources.tables import SCHEMAS, Tables
from tests.conftest import data_root, write_tables

UTC = dt.timezone.utc
LANDED = dt.datetime(2026, 9, 2, tzinfo=UTC)
PARTS = ["sf0.01", "odd"]


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def payment(txn_id, n, sender, receiver, amount, close_to=None, fee=1, kind="pay"):
    return (txn_id, n, 1_788_300_000 + n, kind, sender, fee, None, (amount, receiver, close_to), None, LANDED)


def replay(rows):
    """Balances and every movement of money, applied one transaction after the other."""
    balance, moves, closed = Counter(), [], {}
    for txn_id, _, _, kind, sender, fee, _, (amount, receiver, close_to), *_ in sorted(set(rows), key=lambda r: (r[1], r[2], r[0])):
        balance[sender] -= fee or 0
        if kind == "pay":
            balance[sender] -= amount or 0
            balance[receiver] += amount or 0
            moves.append((sender, receiver, amount or 0))
            if close_to:
                closed[txn_id] = left = max(balance[sender], 0)
                balance[sender] -= left
                balance[close_to] += left
                moves.append((sender, close_to, left))
    return balance, moves, closed


def random_ledger(seed):
    rng, people = random.Random(seed), ["council", "shop", "a", "b", "c", "d"]
    rows = [payment(f"f{i}", 0, "council", p, 1000) for i, p in enumerate(people[2:])]
    for i in range(120):
        close_to = rng.choice(people) if rng.random() < 0.25 else None
        receiver, amount = rng.choice([*people, None]), rng.choice([0, 5, 70, 900, None])
        rows.append(payment(f"t{i:03}", rng.randrange(1, 60), rng.choice(people), receiver, amount, close_to, rng.choice([0, 1, None]), rng.choice(["pay", "pay", "pay", "keyreg"])))
    return rows + rows[::7]


@pytest.mark.parametrize("seed", [1, 2])
def test_closed_accounts_equal_a_replay_of_the_ledger(spark, scratch, seed):
    rows = random_ledger(seed)
    ledger = table(spark, "ledger", rows).repartition(3)
    accounts = [(1, 11, "a", LANDED), (2, 12, "b", LANDED), (3, 13, "b", LANDED), (4, 11, "c", LANDED), (5, 14, "idle", LANDED)]
    tables = {
        "ledger": ledger,
        "student_accounts": table(spark, "student_accounts", accounts),
        "merchants": table(spark, "merchants", [("shop", "S", None, LANDED)] * 2),
        "submissions": table(spark, "submissions", [("f0", "funding", "run", 1, "council", "a", 1000, 1, None, 0, LANDED, None)]),
    }
    write_tables(spark, scratch, tables)
    balance, moves, closed = replay(rows)
    assert {r.txn_id: r.moved for r in closing_amounts(ledger, F.lit(True)).collect()} == closed and any(closed.values())

    got = {r.address: r for r in yearend.close_year(spark, scratch, out=f"{scratch}/year").collect()}
    assert {a: r.student_id for a, r in got.items()} == {"a": 11, "b": 13, "c": 11, "idle": 14}
    for a, r in got.items():
        assert r.funded == sum(n for s, to, n in moves if to == a and s == "council")
        assert r.other_in == sum(n for s, to, n in moves if to == a and s != "council")
        assert r.spent == sum(n for s, to, n in moves if s == a and to == "shop")
        assert r.other_out == sum(n for s, to, n in moves if s == a and to != "shop")
        assert r.balance == balance[a] and r.returned == max(balance[a] - 1000, 0)
        assert r.funded + r.other_in == r.spent + r.other_out + r.fees + r.balance


def test_a_chain_of_closings_and_an_account_in_debt(spark):
    rows = [payment("t0", 0, "x", "a", 100, fee=0)]
    rows += [payment(f"t{i}", i, s, None, 0, to, fee=0) for i, (s, to) in enumerate(["ab", "bc", "cd", "da", "aa", "ab"], 1)]
    rows += [payment("t8", 8, "debtor", "a", 5, "a", fee=0), payment("t9", 9, "x", "debtor", 7, fee=0), payment("ta", 10, "debtor", None, 0, "a", fee=0)]
    moved = {r.txn_id: r.moved for r in closing_amounts(table(spark, "ledger", rows), F.lit(True)).collect()}
    assert moved == {"t1": 100, "t2": 100, "t3": 100, "t4": 100, "t5": 100, "t6": 100, "t8": 0, "ta": 2}


def test_returns_of_the_sample_are_one_numbered_run(spark, sf001, scratch):
    vouchers = yearend.close_year(spark, sf001, out=scratch).collect()
    due = sorted((r.address, r.returned) for r in vouchers if r.returned > 0)
    run = sorted(spark.read.parquet(f"{scratch}/returns").collect(), key=lambda r: r.seq)
    assert due and [(r.sender, r.amount) for r in run] == due and [r.seq for r in run] == list(range(1, len(due) + 1))
    balances = {r.address: r.balance for r in accounting.account_balances(spark, sf001).collect()}
    assert all(r.balance == balances.get(r.address, 0) for r in vouchers)


@pytest.mark.parametrize("part", PARTS)
def test_every_scan_of_a_till_ends_where_the_single_jobs_say(spark, scratch, part):
    folder = f"{data_root()}/{part}"
    t = Tables(spark, folder)
    kept = {r.scan_id for r in redeeming.drop_repeat_scans(spark, folder).collect()}
    unreadable = {r.scan_id for r in redeeming.decode_payloads(spark, folder).collect() if r.error}
    bad = {r.scan_id for r in redeeming.validate_requests(spark, folder).collect() if r.reason}
    forbidden = {r.scan_id for r in redeeming.policy_verdict(spark, folder).collect() if r.verdict != "ok"}
    settled = {r.scan_id: r for r in accounting.settle_requests(spark, folder).collect()}
    want = defaultdict(Counter)
    for r in {r.scan_id: r for r in t.scans.collect()}.values():
        i = r.scan_id
        stage = "repeats" if i not in kept else "unreadable" if i in unreadable else "bad_entry" if i in bad else "forbidden" if i in forbidden else None
        stage = stage or ("accepted" if settled[i].status == "accepted" else "unfunded")
        till = want[r.merchant, r.scanned_at.astimezone(UTC).date()]
        till.update({"scans": 1, stage: 1, "accepted_total": settled[i].amount if stage == "accepted" else 0})
    ours = {r.txn_id for r in t.submissions.collect() if r.origin == "terminal"}
    landed = {r.txn_id: r for r in t.ledger.collect() if r.tx_type == "pay" and r.txn_id in ours}
    for r in landed.values():
        if r.payment and r.payment.receiver:
            want[r.payment.receiver, dt.datetime.fromtimestamp(r.round_time, UTC).date()].update({"landed": 1, "landed_total": r.payment.amount or 0})
    got = tills.close_tills(spark, folder, out=scratch).collect()
    names = ("scans", *tills.STAGES, "accepted_total", "landed", "landed_total")
    assert {(r.merchant, r.day): tuple(r[n] for n in names) for r in got} == {k: tuple(v[n] for n in names) for k, v in want.items()}
    assert len(got) == len(want) and all(r.scans == sum(r[s] for s in tills.STAGES) for r in got)
    assert all(sum(r[s] for r in got) for s in ("repeats", "unreadable", "bad_entry", "forbidden", "accepted"))

    scans = spark.read.parquet(f"{scratch}/scans")
    assert scans.where("stage = 'accepted' and (note is null or reason is not null)").isEmpty()
    assert scans.where("stage <> 'accepted' and reason is null").isEmpty()
    assert spark.read.parquet(f"{scratch}/receipts").where("receipt is not null").count() == len(landed)


@pytest.mark.parametrize("part", PARTS)
def test_vouchers_need_no_update_once_it_is_carried_out(spark, scratch, part):
    folder = f"{data_root()}/{part}"
    t = Tables(spark, folder)
    found = {r.address: r for r in updating.update_programme(spark, folder, out=f"{scratch}/update").collect()}
    caps, due = {}, Counter()
    for r in issuing.entitlements(spark, folder).collect():
        if r.status == "ok":
            caps[r.address] = max(caps.get(r.address, 0), r.cap)
            due[r.address] += r.cap + 110_000
    old = {r.address: r.cap for r in sorted(redeeming.scan_policies(spark, folder).collect(), key=lambda r: r.path) if r.valid}
    funded = {r.address: r.funded for r in accounting.received_from_council(t).collect()}
    want = {}
    for a in {r.address for r in t.student_accounts.collect()}:
        cap, was, top_up = caps.get(a), old.get(a), max(due[a] - (funded.get(a) or 0), 0)
        action = "withdraw" if was is not None and cap is None else "issue" if cap is not None and was is None else "replace" if cap != was else "fund" if top_up else None
        if action:
            want[a] = (a, action, was, cap, top_up)
    assert {a: tuple(r) for a, r in found.items()} == want and want

    policies, gone = (spark.read.parquet(f"{scratch}/update/{name}") for name in ("policies", "withdrawn"))
    run = "seq long, sender string, receiver string, amount long, batch_id string"  # a run without transfers has no files
    paid = spark.read.schema(run).parquet(f"{scratch}/update/top_ups")
    assert {r.address for r in policies.collect()} == {a for a, w in want.items() if w[1] in ("issue", "replace")}
    assert sorted(r.seq for r in paid.collect()) == list(range(1, sum(w[4] > 0 for w in want.values()) + 1))
    ended = policies.select("path").union(gone.select(issuing.policy_path(F.col("address"))))
    files = t.policy_files.join(ended, "path", "left_anti").unionByName(policies.select("path", "body", F.lit(LANDED).alias("written_at")))
    transfers = [payment(f"top-up {r.seq}", 1, r.sender, r.receiver, r.amount) for r in paid.collect()]
    after = {name: getattr(t, name) for name in SCHEMAS} | {"policy_files": files}
    after["ledger"] = t.ledger.unionByName(table(spark, "ledger", transfers))
    write_tables(spark, f"{scratch}/after", after)
    assert updating.update_programme(spark, f"{scratch}/after").isEmpty()
