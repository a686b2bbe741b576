"""Previous-row lookups split into blocks equal a plain window; double payments."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cedolino.operators.ordered import with_previous
from cedolino.operators.scans import kept_scans
from cedolino.plans import accounting
from cedolino.sources.tables import SCHEMAS
from tests.conftest import write_tables


def test_blocks_equal_a_plain_window(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", "b", None]), rnd.randrange(0, 500), i, rnd.choice("xyz")) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v string").repartition(7)
    got = with_previous(df, ["k"], ["t", "id"], F.floor(F.col("t") / 7), ["v", "id"])
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("id").over(w).alias("prev_id"))
    assert sorted(got.select("id", "prev_v", "prev_id").collect()) == sorted(want.select("id", "prev_v", "prev_id").collect())


def test_repeats_across_block_edges(spark):
    # Made-up scans one second apart with one-second blocks: every row starts a block.
    t0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    rows = [(f"s{i}", "T1", "T1-d", "SHOP0", t0 + dt.timedelta(seconds=i), t0, p, "1", "1A", None) for i, p in enumerate("AABAACCA")]
    scans = spark.createDataFrame(rows, SCHEMAS["scans"])
    kept = [r.payload for r in kept_scans(scans, block_seconds=1).orderBy("scanned_at").collect()]
    assert kept == ["A", "B", "A", "C", "A"]


def test_suspected_double_payments(spark, scratch):
    # Made-up voucher payments: a repeat after 5 minutes is flagged, after 11 minutes or with a new amount it is not.
    landed = dt.datetime(2026, 9, 2, tzinfo=dt.timezone.utc)
    base = 1788220800

    def pay(txn, t, amount, sender="STU_A", receiver="SHOP0"):
        return (txn, 1, base + t, "pay", sender, 1000, None, (amount, receiver, None), None, landed)

    ledger = spark.createDataFrame(
        [pay("P1", 0, 500), pay("P2", 300, 500), pay("P3", 960, 500), pay("P4", 1000, 700), pay("P5", 1010, 700, receiver="SHOP1"),
         pay("P6", 86_400 + 100, 700), pay("P6", 86_400 + 100, 700)],
        SCHEMAS["ledger"],
    )
    merchants = spark.createDataFrame([("SHOP0", "s", None, landed), ("SHOP1", "t", None, landed)], SCHEMAS["merchants"])
    accounts = spark.createDataFrame([(1, 1, "STU_A", landed)], SCHEMAS["student_accounts"])
    folder = write_tables(spark, scratch, {"ledger": ledger, "merchants": merchants, "student_accounts": accounts})
    got = sorted(tuple(r) for r in accounting.suspected_double_payments(spark, folder).collect())
    assert got == [("P2", "P1", "STU_A", "SHOP0", 500, 300)]
