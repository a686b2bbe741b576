"""Column functions: money, dates, payload codec, policy text, error texts."""

from __future__ import annotations

import base64
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cedolino.functions.dates import ctime_text, month_day_year
from cedolino.functions.errors import classify_rejection
from cedolino.functions.money import to_micro
from cedolino.functions.payloads import encode_payload, with_decoded_payload


def one_col(spark, values, schema="v string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_to_micro_is_exact_and_truncates(spark):
    cases = {
        "2.01": 2_010_000,
        "0.0000009": 0,
        "abc": None,
        "-4": -4_000_000,
        " 8.83 ": 8_830_000,
        "12,50": None,
        "1e3": None,
        "": None,
        None: None,
        "60.489999999": 60_489_999,
        "+3.5": 3_500_000,
        "-0.0000001": 0,
        "99999999999999999999": None,
        "9223372036854.775807": 9_223_372_036_854_775_807,
        "7.": None,
        ".5": None,
        " 5.00\t": 5_000_000,
    }
    df = one_col(spark, list(cases)).select("v", to_micro(F.col("v")).alias("m"))
    got = {r.v: r.m for r in df.collect()}
    assert got == cases


def test_ctime_text_pads_the_day_with_a_space(spark):
    df = spark.createDataFrame([(1651752060,), (1651795199,), (0,)], "t long")
    got = [r[0] for r in df.select(ctime_text(F.col("t"))).collect()]
    assert got == ["Thu May  5 12:01:00 2022", "Thu May  5 23:59:59 2022", "Thu Jan  1 00:00:00 1970"]


def test_ctime_text_ignores_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1651752060,)], "t long")
        assert df.select(ctime_text(F.col("t"))).first()[0] == "Thu May  5 12:01:00 2022"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_month_day_year(spark):
    df = one_col(spark, ["5/2/22", "12/31/99", "26/5/22"]).select(month_day_year(F.col("v")).alias("d"))
    got = [str(r.d) if r.d else None for r in df.collect()]
    assert got == ["2022-05-02", "2099-12-31", None]


def _b64(b: bytes) -> str:
    return base64.urlsafe_b64encode(b).decode()


def _python_payload(address: str, program: bytes, sig: bytes, key: bytes) -> str:
    enc = _b64
    doc = {"lsig": {"l": enc(program), "sig": enc(sig)}, "sigkey": enc(key)}
    return enc(json.dumps(doc).encode()) + "," + address + ",1000000,1000"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.binary(min_size=0, max_size=300), st.binary(min_size=64, max_size=64), st.binary(min_size=32, max_size=32)),
        min_size=1,
        max_size=5,
    )
)
def test_payload_encoding_matches_python_and_decodes_back(spark, items):
    rows = [(f"ADDR{i}", p, s, k) for i, (p, s, k) in enumerate(items)]
    df = spark.createDataFrame(rows, "address string, program binary, signature binary, sigkey binary")
    enc = df.select("*", encode_payload(F.col("address"), F.col("program"), F.col("signature"), F.col("sigkey")).alias("payload"))
    out = with_decoded_payload(enc).collect()
    for r in out:
        assert r.payload == _python_payload(r.address, bytes(r.program), bytes(r.signature), bytes(r.sigkey))
        assert "\n" not in r.payload and "+" not in r.payload and "/" not in r.payload
        assert r.d.error is None
        assert (bytes(r.d.program), bytes(r.d.signature), bytes(r.d.sigkey)) == (
            bytes(r.program),
            bytes(r.signature),
            bytes(r.sigkey),
        )
        assert r.d.address == r.address and r.d.fee == 1000


def test_payload_errors_do_not_stop_the_job(spark):
    # Payloads made up for the test, most of them deliberately corrupted.
    good = _python_payload("ADDR", b"\x01" * 80, b"\x02" * 64, b"\x03" * 32)
    blob = good.split(",")[0]

    def enc(text: str) -> str:
        return _b64(text.encode())

    cases = {
        "two,fields": "fields",
        blob + ",A,1,2,3": "fields",
        "!!notbase64,ADDR,1,1000": "base64",
        enc("not json") + ",ADDR,1,1000": "json",
        enc('{"lsig": {"l": 5, "sig": "AA=="}, "sigkey": "AA=="}') + ",ADDR,1,1000": "json",
        enc('{"lsig": {"l": "A$==", "sig": "AA=="}, "sigkey": "AA=="}') + ",ADDR,1,1000": "base64",
        blob + ",ADDR,1000000,-5": "fee",
        blob + ",ADDR,1000000,1e3": "fee",
        good: None,
    }
    df = with_decoded_payload(one_col(spark, list(cases), "payload string"))
    got = {r.payload: r.d.error for r in df.collect()}
    assert got == cases
    bad = [r for r in df.collect() if r.d.error]
    assert all(r.d.program is None and r.d.fee is None for r in bad)


def test_classify_rejection(spark):
    # Rejection texts made up for the test.
    errors = [
        "rejected by logic err=assertion failed pc=64. invalid : receiver not allowed",
        "overspend (account X, data {balance:{raw:10}}, tried to spend {11341000})",
        "HTTP 504: gateway timeout",
        "Invalid : wrong case",
    ]
    rows = one_col(spark, errors).select(classify_rejection(F.col("v")).alias("c")).collect()
    got = [(r.c["class"], r.c.message, r.c.hint) for r in rows]
    assert got == [
        ("invalid", "receiver not allowed", "check amount and receiver"),
        ("overspend", "overspend. Tried to spend: {11341000})", "check balance"),
        ("other", "HTTP 504: gateway timeout", None),
        ("other", "Invalid : wrong case", None),
    ]
