"""Declared schemas of the programme's tables and a loader for a folder of them.

Each table is stored as ``<folder>/<name>.parquet``.  Reading with a declared
schema keeps types stable across exports and lets the Parquet scan prune
columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PAYMENT = T.StructType(
    [
        T.StructField("amount", T.LongType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("close_remainder_to", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "tariffs": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("school_year", T.IntegerType()),
            T.StructField("grade", T.IntegerType()),
            T.StructField("tariff", T.StringType()),
            T.StructField("tariff_reduced", T.StringType()),
        ]
    ),
    "merchants": T.StructType(
        [
            T.StructField("address", T.StringType()),
            T.StructField("shop_name", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("listed_at", T.TimestampType()),
        ]
    ),
    "roster": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("school_year", T.IntegerType()),
            T.StructField("student_id", T.LongType()),
            T.StructField("grade", T.IntegerType()),
            T.StructField("school_code", T.IntegerType()),
            T.StructField("txn_id", T.StringType()),
            T.StructField("txn_date", T.StringType()),
            T.StructField("amount", T.LongType()),
        ]
    ),
    "student_accounts": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("student_id", T.LongType()),
            T.StructField("address", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "signed_programs": T.StructType(
        [
            T.StructField("address", T.StringType()),
            T.StructField("program_b64", T.StringType()),
            T.StructField("sig_b64", T.StringType()),
            T.StructField("sigkey_b64", T.StringType()),
            T.StructField("signed_at", T.TimestampType()),
        ]
    ),
    "policy_files": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("body", T.StringType()),
            T.StructField("written_at", T.TimestampType()),
        ]
    ),
    "scans": T.StructType(
        [
            T.StructField("scan_id", T.StringType()),
            T.StructField("terminal_id", T.StringType()),
            T.StructField("session_id", T.StringType()),
            T.StructField("merchant", T.StringType()),
            T.StructField("scanned_at", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("payload", T.StringType()),
            T.StructField("amount_text", T.StringType()),
            T.StructField("class_name", T.StringType()),
            T.StructField("review_label", T.StringType()),
        ]
    ),
    "submissions": T.StructType(
        [
            T.StructField("txn_id", T.StringType()),
            T.StructField("origin", T.StringType()),
            T.StructField("batch_id", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("sender", T.StringType()),
            T.StructField("receiver", T.StringType()),
            T.StructField("amount", T.LongType()),
            T.StructField("fee", T.LongType()),
            T.StructField("note", T.StringType()),
            T.StructField("submitted_round", T.LongType()),
            T.StructField("submitted_at", T.TimestampType()),
            T.StructField("error", T.StringType()),
        ]
    ),
    "ledger": T.StructType(
        [
            T.StructField("txn_id", T.StringType()),
            T.StructField("round", T.LongType()),
            T.StructField("round_time", T.LongType()),
            T.StructField("tx_type", T.StringType()),
            T.StructField("sender", T.StringType()),
            T.StructField("fee", T.LongType()),
            T.StructField("note", T.StringType()),
            T.StructField("payment", _PAYMENT),
            T.StructField("rekey_to", T.StringType()),
            T.StructField("landed_at", T.TimestampType()),
        ]
    ),
    "address_pool": T.StructType([T.StructField("line_no", T.LongType()), T.StructField("address", T.StringType())]),
    "ledger_pages": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("export_id", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("after_token", T.StringType()),
            T.StructField("exported_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the programme from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
