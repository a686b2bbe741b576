"""Exact removal of repeated documents, safe against texts with very many copies.

Copies are combined in three steps: within each task, then within salted groups,
so that no single task meets all copies of a text, and then across the salts.
Every step groups by the text itself beside its digest, so texts that merely
share a digest are never merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cedolino.llm.tables import documents

SALTS = 16
TEXT, DIGEST = "coalesce(text, '')", "sha2(coalesce(text, ''), 256)"


def _salted(docs: DataFrame, column: Column) -> DataFrame:
    """Texts and their digests with ``column``; all copies within a task get one salt, so they leave it as one row."""
    return docs.select(column, F.expr(TEXT).alias("text"), F.expr(DIGEST).alias("text_sha256"), (F.spark_partition_id() % SALTS).alias("salt"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` and ``group_size``.

    ``keep_id`` is the largest ``doc_id`` that has the text.  Null text equals
    empty text, and a null ``doc_id`` is smaller than any other.
    """
    winners = _salted(docs, F.col("doc_id")).groupBy("text_sha256", "text", "salt").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("n"))
    return winners.groupBy("text_sha256", "text").agg(F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size")).drop("text")


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row of each text is kept, also where rows repeat with their ``doc_id``.
    """
    joined = docs.select("doc_id", F.expr(DIGEST).alias("text_sha256")).join(distinct_texts(docs), "text_sha256")
    # Dealt anew by document, so that Spark may split the join's task for a frequent text.
    joined = joined.repartition("text_sha256", "doc_id")
    nth = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("keep_id"))
    return joined.select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (nth == 1)).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one that ``mark_copies`` keeps, and all its columns."""
    # Rows travel with their texts through both steps, so nothing is joined afterwards.
    others = F.struct(*(f"`{c}`" for c in docs.columns if c != "text"), F.col("text").isNull().alias("__no_text"))
    rows = _salted(docs, others.alias("row"))
    for keys in (["text_sha256", "text", "salt"], ["text_sha256", "text"]):
        rows = rows.groupBy(*keys).agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    text = F.when(~F.col("row.__no_text"), F.col("text")).alias("text")
    return rows.select(*(text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return mark_copies(documents(spark, tables))
