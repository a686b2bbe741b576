"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cedolino.session import run_dir


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared work folder and read back.

    Later steps then read one fixed result, which no lost executor can change
    or make Spark compute again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
