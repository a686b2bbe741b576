"""Prepares a corpus for training: filtered, without copies and benchmark texts, and packed.

Each stage reads what the one before has written, so a stage that fails can be run
again on its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cedolino.llm import decontaminate, exact_dedup, language, ngram_join, packing
from cedolino.llm.encoding import default_tokenizer
from cedolino.llm.tables import documents, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without text in a language that the corpus is labelled with."""
    return language.in_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the largest ``doc_id`` of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of texts that share 80 % of their runs of five words."""
    return ngram_join.one_of_each_group(docs, n=5, percent=80)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that quote ten words in a row of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place the token ids of every document in sequences of at most 4096."""
    return packing.pack(packing.token_pieces(docs, default_tokenizer("word_bpe_49k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
