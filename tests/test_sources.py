"""File readers, writers and row numbering.

All file contents below are made up for the test.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from cedolino.plans import issuing
from cedolino.sources import files


def _write(path, text, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text.replace("\n", newline))


def test_tariff_and_roster_spreadsheets(spark, scratch):
    _write(f"{scratch}/t/tariffs.csv", "ANNO_SCOLASTICO,CLASSE,IMPORTO,SENZA_RELIGIONE\n2122,1,23.14,15.72\n2122,2,29.80,22.38\n2122,1,24.00,16.00\n", "\r\n")
    _write(
        f"{scratch}/r/roster.csv",
        "ANNO_SCOLASTICO,ID_MINORE,CLASSE,CODICE_SCUOLA,NUMERO_TRANSAZIONE,DATA_TRANSAZIONE,IMPORTO_TRANSAZIONE\n2122,101,1,2000\n2122,102,2,2000\n",
        "\r\n",
    )
    t = files.read_tariff_csv(spark, f"{scratch}/t")
    rows = t.orderBy("line_no").collect()
    assert [(r.school_year, r.grade, r.tariff) for r in rows] == [(2122, 1, "23.14"), (2122, 2, "29.80"), (2122, 1, "24.00")]
    assert rows[0].line_no < rows[1].line_no < rows[2].line_no
    from cedolino.operators.issuing import current_tariffs

    caps = {r.grade: r.cap for r in current_tariffs(t).collect()}
    assert caps == {1: 24000000, 2: 29800000}
    r = files.read_roster_csv(spark, f"{scratch}/r").orderBy("line_no").collect()
    assert [(x.student_id, x.grade, x.school_code, x.txn_id, x.amount) for x in r] == [(101, 1, 2000, None, None), (102, 2, 2000, None, None)]


def test_directories_read_public_columns_only(spark, scratch):
    # Made-up directory with a secret column that must never be loaded.
    _write(f"{scratch}/d/students.csv", "Stud_ID,Addr,Pvt_key\n101,STU_A,secret1\n102,STU_B,secret2\n", "\r\r\n")
    d = files.read_student_directory_csv(spark, f"{scratch}/d")
    assert "secret" not in str(d.collect())
    assert sorted((r.student_id, r.address) for r in d.collect()) == [(101, "STU_A"), (102, "STU_B")]
    _write(f"{scratch}/m/shops.csv", "Addr,Pvt_key\nSHOP0,secret\n")
    assert [r.address for r in files.read_merchant_directory_csv(spark, f"{scratch}/m").collect()] == ["SHOP0"]


def test_lines_of_later_files_win(spark, scratch):
    """A second directory file that re-issues a student's address, read with the first or after it."""
    for age, name, text in ((200, "z", "3,OLD\n4,B"), (100, "a", "3,NEW")):
        _write(f"{scratch}/d/{name}.csv", f"Stud_ID,Addr\n{text}\n")
        os.utime(f"{scratch}/d/{name}.csv", (1_800_000_000 - age,) * 2)
    both = issuing.directory_from_lines(files.read_student_directory_csv(spark, f"{scratch}/d"))
    assert {r.student_id: r.address for r in both.collect()} == {3: "NEW", 4: "B"}
    first = files.read_student_directory_csv(spark, f"{scratch}/d/z.csv")
    issuing.upsert_directory_table(spark, f"{scratch}/t", first, 1)
    second = files.read_student_directory_csv(spark, f"{scratch}/d/a.csv", after=first.agg(F.max("line_no")).first()[0])
    assert {r.student_id: r.address for r in issuing.upsert_directory_table(spark, f"{scratch}/t", second, 2).collect()} == {3: "NEW", 4: "B"}


def test_ledger_pages(spark, scratch):
    page = {
        "transactions": [
            {"id": "T2", "tx-type": "pay", "sender": "STU_A", "round-time": 1651752060, "confirmed-round": 7, "fee": 1000,
             "payment-transaction": {"amount": 20000000, "receiver": "SHOP0"}},
            {"id": "T3", "tx-type": "appl", "sender": "STU_A", "round-time": 1651752120, "confirmed-round": 8, "fee": 1000},
        ]
    }
    _write(f"{scratch}/p/page1.json", json.dumps(page))
    _write(f"{scratch}/p/page2.json", json.dumps({"current-round": 9}))
    led = files.read_ledger_pages(spark, f"{scratch}/p").orderBy("txn_id").collect()
    assert [(r.txn_id, r.tx_type, r.round, r.payment.amount if r.payment else None) for r in led] == [
        ("T2", "pay", 7, 20000000),
        ("T3", "appl", 8, None),
    ]
    assert all(r.landed_at is not None for r in led)


def test_issuing_run_writes_every_output_and_reruns_cleanly(spark, sf0001, scratch):
    out = f"{scratch}/issue"
    first = issuing.run_issuing(spark, sf0001, out).collect()
    again = issuing.run_issuing(spark, sf0001, out).collect()
    assert sorted(first) == sorted(again)
    for name in ("entitlements", "student_funding", "merchant_funding", "policies", "vouchers"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    directory = spark.read.option("header", True).csv(f"{out}/student_directory.csv")
    assert directory.columns == ["student_id", "address"]
    assert spark.read.parquet(f"{out}/vouchers").count() == spark.read.parquet(f"{out}/vouchers").select("address").distinct().count()
