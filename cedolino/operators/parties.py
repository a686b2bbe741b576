"""Who is who: the council, approved bookshops and current student addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def council(submissions: DataFrame) -> DataFrame:
    """Council addresses: senders of funding submissions (``address``)."""
    return (
        submissions.where((F.col("origin") == "funding") & F.col("sender").isNotNull())
        .select(F.col("sender").alias("address"))
        .distinct()
    )


def merchant_addresses(merchants: DataFrame) -> DataFrame:
    """Distinct approved bookshop addresses (``address``); a repeated listing counts once."""
    return merchants.where(F.col("address").isNotNull()).select("address").distinct()


def current_addresses(student_accounts: DataFrame) -> DataFrame:
    """Each student's current address: the one on their line with the greatest ``line_no``.

    Columns ``student_id, address, line_no``.
    """
    return (
        student_accounts.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.max_by("address", "line_no").alias("address"),
            F.max("line_no").alias("line_no"),
        )
    )


def student_addresses(student_accounts: DataFrame) -> DataFrame:
    """Distinct current student addresses (``address``)."""
    return current_addresses(student_accounts).where(F.col("address").isNotNull()).select("address").distinct()


def flag_membership(df: DataFrame, column: str, members: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[column]`` is one of ``members.address``.

    A left join against the distinct member list; null never matches.
    """
    m = members.select(F.col("address").alias(f"__{flag}"), F.lit(True).alias(flag))
    return (
        df.join(m, df[column] == m[f"__{flag}"], "left")
        .drop(f"__{flag}")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )
