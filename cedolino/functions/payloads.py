"""Voucher payload codec as column expressions.

A payload is ``<blob>,<address>,<amount>,<fee>``.  ``<blob>`` is URL-safe
base64 (with ``=`` padding) of the JSON text
``{"lsig": {"l": L, "sig": S}, "sigkey": K}`` where L, S and K are themselves
URL-safe base64 of the program, its signature and the signing key.  The
amount field is ignored when reading; the fee field is the fee to use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cedolino.config import FLAT_FEE, PAYLOAD_AMOUNT
from cedolino.functions.json_text import whole_json

# Complete base64 text: groups of four, with optional '=' padding at the end.
_B64_URL = r"^(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?\z"
_B64_STD = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
_PLAIN_INT = r"^[0-9]+\z"


def is_b64_url(c: Column) -> Column:
    """True when ``c`` is complete, padded URL-safe base64 (null stays null)."""
    return c.rlike(_B64_URL)


def is_b64_std(c: Column) -> Column:
    """True when ``c`` is complete, padded standard base64 (null stays null)."""
    return c.rlike(_B64_STD)


def decode_b64_url(c: Column) -> Column:
    """Bytes of URL-safe base64 text; null unless the text is valid."""
    return F.when(is_b64_url(c), F.unbase64(F.translate(c, "-_", "+/")))


def decode_b64_std(c: Column) -> Column:
    """Bytes of standard base64 text; null unless the text is valid."""
    return F.when(is_b64_std(c), F.unbase64(c))


def encode_b64_url(b: Column) -> Column:
    """URL-safe, padded base64 of bytes, on one line."""
    return F.translate(F.base64(b), "+/\r\n", "-_")


def voucher_json(program: Column, signature: Column, sigkey: Column) -> Column:
    """The voucher's JSON text, with ', ' and ': ' separators and fixed key order."""
    return F.format_string(
        '{"lsig": {"l": "%s", "sig": "%s"}, "sigkey": "%s"}',
        encode_b64_url(program),
        encode_b64_url(signature),
        encode_b64_url(sigkey),
    )


def encode_payload(address: Column, program: Column, signature: Column, sigkey: Column) -> Column:
    """Scannable payload text for a voucher (blob, address, fixed amount, flat fee)."""
    blob = encode_b64_url(F.encode(voucher_json(program, signature, sigkey), "UTF-8"))
    return F.concat_ws(",", blob, address, F.lit(str(PAYLOAD_AMOUNT)), F.lit(str(FLAT_FEE)))


def _is_json_string(v: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING", F.lit(False))


def _not_b64(c: Column) -> Column:
    return c.isNotNull() & ~is_b64_url(c)


def with_decoded_payload(df: DataFrame, payload: str = "payload", out: str = "d") -> DataFrame:
    """Add struct column ``out`` with the payload split and decoded.

    Fields: ``address``, ``fee``, ``program``, ``signature``, ``sigkey`` and
    ``error``.  ``error`` names the first problem: ``'fields'`` (not exactly
    four comma fields), ``'base64'`` (the blob or a value inside it is not
    URL-safe base64), ``'json'`` (the blob is not UTF-8 JSON with string
    values at ``lsig.l``, ``lsig.sig`` and ``sigkey``), ``'fee'`` (the fourth
    field is not a plain non-negative integer).  When ``error`` is set the
    fee and the decoded bytes are null.

    The work is staged in successive projections so the JSON text is parsed
    once per row and each stage stays small for code generation.
    """
    cols = [F.col(c) for c in df.columns]
    parts = F.split(F.col(payload), ",", -1)
    s1 = df.select(*cols, parts.alias("_parts")).select(
        *cols,
        F.size("_parts").alias("_n"),
        F.get("_parts", 0).alias("_blob"),
        F.when(F.size("_parts") >= 2, F.get("_parts", 1)).alias("_address"),
        F.get("_parts", 3).alias("_fee_text"),
    )
    s2 = s1.select(
        *cols, "_n", "_address", "_fee_text",
        is_b64_url(F.col("_blob")).alias("_blob_ok"),
        F.when(is_b64_url(F.col("_blob")), decode_b64_url(F.col("_blob")).cast("string")).alias("_text"),
    )
    s3 = s2.select(
        *cols, "_n", "_address", "_fee_text", "_blob_ok",
        F.when(F.is_valid_utf8("_text"), whole_json(F.col("_text"))).alias("_v"),
    )
    v = F.col("_v")
    s4 = s3.select(
        *cols, "_n", "_address", "_fee_text", "_blob_ok",
        (_is_json_string(v, "$.lsig.l") & _is_json_string(v, "$.lsig.sig") & _is_json_string(v, "$.sigkey")).alias(
            "_strings_ok"
        ),
        F.when(_is_json_string(v, "$.lsig.l"), F.try_variant_get(v, "$.lsig.l", "string")).alias("_l"),
        F.when(_is_json_string(v, "$.lsig.sig"), F.try_variant_get(v, "$.lsig.sig", "string")).alias("_sig"),
        F.when(_is_json_string(v, "$.sigkey"), F.try_variant_get(v, "$.sigkey", "string")).alias("_key"),
    )
    fee = F.when(F.col("_fee_text").rlike(_PLAIN_INT), F.col("_fee_text").try_cast("bigint"))
    inner_bad = _not_b64(F.col("_l")) | _not_b64(F.col("_sig")) | _not_b64(F.col("_key"))
    error = (
        F.when(F.col("_n") != 4, F.lit("fields"))
        .when(~F.coalesce(F.col("_blob_ok"), F.lit(False)) | inner_bad, F.lit("base64"))
        .when(~F.col("_strings_ok"), F.lit("json"))
        .when(fee.isNull(), F.lit("fee"))
    )
    s5 = s4.select(*cols, "_address", "_l", "_sig", "_key", fee.alias("_fee"), error.alias("_error"))
    ok = F.col("_error").isNull()
    return s5.select(
        *cols,
        F.struct(
            F.col("_address").alias("address"),
            F.when(ok, F.col("_fee")).alias("fee"),
            F.when(ok, decode_b64_url(F.col("_l"))).alias("program"),
            F.when(ok, decode_b64_url(F.col("_sig"))).alias("signature"),
            F.when(ok, decode_b64_url(F.col("_key"))).alias("sigkey"),
            F.col("_error").alias("error"),
        ).alias(out),
    )
