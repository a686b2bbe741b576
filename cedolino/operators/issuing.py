"""Tariffs, roster and entitlements: who gets how much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cedolino.functions.money import to_micro
from cedolino.operators.parties import current_addresses


def current_tariffs(tariffs: DataFrame) -> DataFrame:
    """One grant per (school_year, grade): the line with the greatest ``line_no``.

    A later line wins even when its amount is unreadable.  Amounts are read
    from whole-unit text into exact micro-units.  The tariff list is a small,
    bounded table (years times grades).
    """
    last = F.max_by(F.struct("tariff", "tariff_reduced", "line_no"), "line_no").alias("t")
    return (
        tariffs.groupBy("school_year", "grade")
        .agg(last)
        .select(
            "school_year",
            "grade",
            to_micro(F.col("t.tariff")).alias("cap"),
            to_micro(F.col("t.tariff_reduced")).alias("cap_reduced"),
            F.col("t.line_no").alias("line_no"),
        )
    )


def current_roster(roster: DataFrame) -> DataFrame:
    """One listing per (school_year, student_id): the last line wins.

    Columns ``school_year, student_id, grade, school_code, first_line, lines``.
    """
    last = F.max_by(F.struct("grade", "school_code"), "line_no").alias("r")
    return (
        roster.groupBy("school_year", "student_id")
        .agg(last, F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("lines"))
        .select(
            "school_year",
            "student_id",
            F.col("r.grade").alias("grade"),
            F.col("r.school_code").alias("school_code"),
            "first_line",
            "lines",
        )
    )


def entitlements(roster: DataFrame, tariffs: DataFrame, student_accounts: DataFrame, school_year: int) -> DataFrame:
    """Each distinct student on the year's roster with address, grant and status.

    ``status`` is ``no_tariff`` when the grade has no readable grant,
    otherwise ``no_account`` without a current address, otherwise ``ok``.
    The grant is joined by key, so a student without a tariff cannot shift
    anyone else's amount.
    """
    students = current_roster(roster.where(F.col("school_year") == school_year))
    caps = current_tariffs(tariffs.where(F.col("school_year") == school_year)).select("grade", "cap")
    addresses = current_addresses(student_accounts).select("student_id", "address")
    joined = students.join(F.broadcast(caps), "grade", "left").join(addresses, "student_id", "left")
    status = (
        F.when(F.col("cap").isNull(), F.lit("no_tariff"))
        .when(F.col("address").isNull(), F.lit("no_account"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "school_year",
        "student_id",
        "grade",
        "school_code",
        "address",
        F.when(status == "ok", F.col("cap")).alias("cap"),
        status.alias("status"),
    )
