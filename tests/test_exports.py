"""Exported ledger pages and the closing of a period, against plain-Python versions.

All pages, addresses and students that are built here are made up for the test.
"""

from __future__ import annotations

import base64
import csv
import datetime as dt
import glob
import json
from collections import Counter, defaultdict

import pytest
from cedolino.plans import closing, exports
from cedolino.sources.tables import SCHEMAS, Tables
from tests.conftest import rows_of, write_tables

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 10, 2, 12, tzinfo=UTC)


def page(*ids, next_token=None, **more):
    body = {"current-round": 9, "transactions": [{"id": i, "tx-type": "pay", "sender": "A", "fee": 1, "confirmed-round": 5, "round-time": 7, **more} for i in ids]}
    return body | ({"next-token": next_token} if next_token else {})


def pages_table(spark, files):
    """``files``: (export, after_token, body or object)."""
    rows = [(f"p{n}", e, f"SHOP-{e}", after, NOON + dt.timedelta(minutes=n), b if isinstance(b, str) else json.dumps(b)) for n, (e, after, b) in enumerate(files)]
    return spark.createDataFrame(rows, SCHEMAS["ledger_pages"]).repartition(3)


def plain_page(body):
    """The object if the text is exactly one with an array of transactions."""
    try:
        found = json.loads(body)
    except ValueError:
        return None
    return found if isinstance(found, dict) and isinstance(found.get("transactions"), list) else None


def plain_transactions(pages):
    found = {}
    for p in sorted(pages, key=lambda p: p.exported_at, reverse=True):
        for x in (plain_page(p.body) or {"transactions": []})["transactions"]:
            if x.get("id") is None:
                continue
            pay = x.get("payment-transaction") or {}
            try:
                note = base64.b64decode(x["note"], validate=True).decode() if x.get("note") is not None else None
            except ValueError:
                note = None
            found[x["id"]] = (
                x["id"], x.get("confirmed-round"), x.get("round-time"), x.get("tx-type"), x.get("sender"), x.get("fee"), note,
                pay.get("amount"), pay.get("receiver"), pay.get("close-remainder-to"), x.get("rekey-to"), p.exported_at,
            )
    return found


def plain_coverage(pages):
    exports_ = defaultdict(list)
    for p in pages:
        exports_[p.export_id, p.address].append((p, plain_page(p.body)))
    found = {}
    for key, files in exports_.items():
        whole = [(p, body) for p, body in files if body]
        have = {p.after_token for p, _ in whole}
        due = {None} | {body["next-token"] for _, body in whole if body.get("next-token") is not None}
        ids = {x["id"] for _, body in whole for x in body["transactions"] if x.get("id") is not None}
        found[key] = (len(have), len(ids), len(due - have), len({p.path for p, body in files if not body}))
    return found


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_sample_pages_match_reading_them_one_by_one(spark, part):
    from tests.conftest import data_root

    folder = f"{data_root()}/{part}"
    pages = Tables(spark, folder).ledger_pages.collect()
    want = plain_transactions(pages)
    assert len(want) > 1000
    assert sorted(map(tuple, exports.import_ledger_pages(spark, folder).collect())) == sorted(want.values())
    got = {(r.export_id, r.address): (r.pages, r.transactions, r.missing, r.unreadable) for r in exports.export_coverage(spark, folder).collect()}
    assert got == plain_coverage(pages) and any(x[2] for x in got.values())
    refused = {r.path for r in exports.refused_pages(spark, folder).collect()}
    assert refused == {p.path for p in pages if not plain_page(p.body)}


def test_imported_ledger_feeds_the_reports(spark, sf001, scratch):
    written = exports.write_imported_ledger(spark, sf001, scratch)
    assert written.count() == exports.import_ledger_pages(spark, sf001).count()
    assert written.schema == Tables(spark, sf001).ledger.schema
    assert spark.read.parquet(f"{scratch}/refused_pages").count() > 0


def plain_controls(t, transactions, start, end, year):
    """Sort out every payment by the rules, one by one."""
    shops = {r.address for r in t.merchants.collect()}
    council = {r.sender for r in t.submissions.where("origin = 'funding'").collect()}
    current = {}
    for r in sorted(t.student_accounts.collect(), key=lambda r: r.line_no):
        current[r.student_id] = r.address
    listed = {r.student_id for r in t.roster.collect() if r.school_year == year}
    students = {a for s, a in current.items() if s in listed}
    found = {m: Counter() for m in shops}
    for x in transactions:
        _, _, time, kind, sender, _, _, amount, receiver, *_ = x
        if kind == "pay" and start <= time < end:
            own = "council" if sender in council else "registered" if sender in students else "between_shops" if sender in shops else "unmatched"
            for m in {sender, receiver} & shops:
                found[m].update({"payments": 1, "total": amount or 0, own: 1, "registered_total": (amount or 0) * (own == "registered")})
    return {m: tuple(c[k] for k in ("payments", "total", "council", "registered", "between_shops", "unmatched", "registered_total")) for m, c in found.items()}


def csv_rows(folder):
    return [row for path in glob.glob(f"{folder}/part-*.csv") for row in csv.DictReader(open(path, newline=""))]


def test_closing_reads_roster_and_directory_from_their_original_files(spark, scratch):
    pay = {"payment-transaction": {"amount": 10, "receiver": "SHOP-E"}}
    body = {"transactions": [{"id": i, "tx-type": "pay", "sender": s, "round-time": 1788300000, **pay} for i, s in (("T1", "NEW"), ("T2", "OLD"), ("T3", "SHOP-E"))]}
    shops = spark.createDataFrame([("SHOP-E", "Shop", None, NOON), ("SHOP-F", "Idle", None, NOON)], SCHEMAS["merchants"])
    folder = write_tables(spark, f"{scratch}/t", {"ledger_pages": pages_table(spark, [("E", None, body)]), "merchants": shops})
    for name, text in (("roster", "ANNO_SCOLASTICO,ID_MINORE,CLASSE,CODICE_SCUOLA\r\n2627,1,1,7\r\n"), ("directory", "Stud_ID,Addr,Pvt_key\n1,OLD,x\n1,NEW,x\n")):
        with open(f"{scratch}/{name}.csv", "w", newline="") as file:
            file.write(text)
    found = closing.close_period(spark, folder, out=f"{scratch}/out", roster_csv=f"{scratch}/roster.csv", directory_csv=f"{scratch}/directory.csv")
    assert rows_of(found) == [("SHOP-E", 3, 30, 0, 1, 1, 1, 10, 0), ("SHOP-F", 0, 0, 0, 0, 0, 0, 0, None)]
    assert [r["txn_id"] for r in csv_rows(f"{scratch}/out/register")] == ["T1"]
