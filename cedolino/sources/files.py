"""Readers for the programme's original file formats, producing the canonical tables.

* Tariff and roster spreadsheets exported as CSV (header, CRLF line ends;
  roster rows carry only their first four fields).
* Student and bookshop directories as CSV; only the public columns (ID and
  address) are ever read.
* Ledger exports as JSON pages holding a ``transactions`` array with the
  network's hyphenated field names.
* Saved policy files and voucher payload files, one text per file.

Input order matters for "the last line wins": ``line_no`` numbers the lines of all
files that are read, older files first.  To add files to a table that has lines
already, pass its greatest ``line_no`` as ``after``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cedolino.operators.numbering import number_rows
from cedolino.operators.pages import ledger_form, page_transactions
from cedolino.sources.tables import SCHEMAS

TARIFF_CSV = T.StructType(
    [
        T.StructField("ANNO_SCOLASTICO", T.IntegerType()),
        T.StructField("CLASSE", T.IntegerType()),
        T.StructField("IMPORTO", T.StringType()),
        T.StructField("SENZA_RELIGIONE", T.StringType()),
    ]
)
ROSTER_CSV = T.StructType(
    [
        T.StructField("ANNO_SCOLASTICO", T.IntegerType()),
        T.StructField("ID_MINORE", T.LongType()),
        T.StructField("CLASSE", T.IntegerType()),
        T.StructField("CODICE_SCUOLA", T.IntegerType()),
        T.StructField("NUMERO_TRANSAZIONE", T.StringType()),
        T.StructField("DATA_TRANSAZIONE", T.StringType()),
        T.StructField("IMPORTO_TRANSAZIONE", T.LongType()),
    ]
)
def _csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _numbered(lines: DataFrame, after: int) -> DataFrame:
    """Add ``line_no``, from ``after`` + 1 on: files by age and name, lines by their place in the file."""
    place = [F.col(f"_metadata.{c}").alias(f"_{c}") for c in ("file_modification_time", "file_path", "file_block_start")]
    placed = lines.select("*", *place, F.monotonically_increasing_id().alias("_place"))
    order = ["_file_modification_time", "_file_path", "_file_block_start", "_place"]
    return number_rows(placed, order, "line_no").withColumn("line_no", F.col("line_no") + after)


def read_tariff_csv(spark: SparkSession, path: str, after: int = 0) -> DataFrame:
    """Tariff spreadsheet -> ``tariffs`` (amounts stay text, as entered)."""
    df = _numbered(_csv(spark, path, TARIFF_CSV), after)
    return df.select(
        "line_no",
        F.col("ANNO_SCOLASTICO").alias("school_year"),
        F.col("CLASSE").alias("grade"),
        F.col("IMPORTO").alias("tariff"),
        F.col("SENZA_RELIGIONE").alias("tariff_reduced"),
    )


def read_roster_csv(spark: SparkSession, path: str, after: int = 0) -> DataFrame:
    """Roster spreadsheet -> ``roster``; the three register placeholders of short rows are null."""
    df = _numbered(_csv(spark, path, ROSTER_CSV), after)
    return df.select(
        "line_no",
        F.col("ANNO_SCOLASTICO").alias("school_year"),
        F.col("ID_MINORE").alias("student_id"),
        F.col("CLASSE").alias("grade"),
        F.col("CODICE_SCUOLA").alias("school_code"),
        F.col("NUMERO_TRANSAZIONE").alias("txn_id"),
        F.col("DATA_TRANSAZIONE").alias("txn_date"),
        F.col("IMPORTO_TRANSAZIONE").alias("amount"),
    )


def read_student_directory_csv(spark: SparkSession, path: str, after: int = 0) -> DataFrame:
    """Student directory CSV (``Stud_ID, Addr, ...``) -> ``student_accounts``.

    Only the ID and address are read; any further (secret) columns are never
    loaded.  Blank lines from CR CR LF line ends are skipped.
    """
    schema = T.StructType([T.StructField("Stud_ID", T.LongType()), T.StructField("Addr", T.StringType())])
    df = _numbered(_csv(spark, path, schema).where(F.col("Stud_ID").isNotNull()), after)
    return df.select(
        "line_no",
        F.col("Stud_ID").alias("student_id"),
        F.regexp_replace("Addr", r"\r", "").alias("address"),
        F.col("_file_modification_time").alias("created_at"),
    )


def read_merchant_directory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bookshop directory CSV (``Addr, ...``) -> ``merchants`` (address only)."""
    schema = T.StructType([T.StructField("Addr", T.StringType())])
    df = _csv(spark, path, schema).where(F.col("Addr").isNotNull())
    return df.select(
        F.regexp_replace("Addr", r"\r", "").alias("address"),
        F.lit(None).cast("string").alias("shop_name"),
        F.lit(None).cast("string").alias("city"),
        F.col("_metadata.file_modification_time").alias("listed_at"),
    )


def read_ledger_pages(spark: SparkSession, path: str) -> DataFrame:
    """Exported ledger JSON pages -> ``ledger``, one row per transaction.

    Files that are no whole page give no rows.  ``landed_at`` is the page file's modification time.
    """
    pages = spark.read.text(path, wholetext=True)
    named = pages.select(F.col("value").alias("body"), F.col("_metadata.file_modification_time").alias("exported_at"))
    return ledger_form(page_transactions(named)).select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["ledger"].fields])


def read_policy_files(spark: SparkSession, path: str, folder_name: str = "policies") -> DataFrame:
    """Saved policy files -> ``policy_files`` (``path`` = ``<folder_name>/<file name>``)."""
    df = spark.read.text(path, wholetext=True)
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return df.select(
        F.concat(F.lit(f"{folder_name}/"), name).alias("path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("written_at"),
    )


def read_payload_files(spark: SparkSession, path: str, prefix: str = "data") -> DataFrame:
    """Saved payload files named ``<prefix><address>`` -> ``address, payload``."""
    df = spark.read.text(path, wholetext=True)
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return df.select(
        F.when(name.startswith(prefix), name.substr(F.lit(len(prefix) + 1), F.lit(1 << 30))).alias("address"),
        F.regexp_replace("value", r"(?U)\s+$", "").alias("payload"),
    )
