import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import odd_texts, rows, sentence, table


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, scratch):
    rng = random.Random(8)
    clean = [sentence(rng, 60) for _ in range(12)]
    item = "How many bridges cross the long river between both old towns today"
    near = clean[0].split(" ")
    near[30] = "changed"
    texts = [*clean, clean[1], " ".join(near), f"{sentence(rng, 60)} {item}", "123 456", "", None]
    docs = table(spark, texts).withColumn("lang", F.lit("en"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = set(range(3, 3 + len(texts)))
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:4], [{18, 19, 20}, {4}, {16}, {17}], strict=True):
        docs = stage(spark, docs, scratch)
        left -= gone
        assert [r["doc_id"] for r in rows(docs)] == sorted(left), name
        assert docs.columns == table(spark, []).columns
    packed = rows(corpus_pipeline.run(spark, scratch))
    assert {r["doc_id"] for r in packed} == left
    assert all(len(np.frombuffer(r["ids"], "<u2")) == r["length"] for r in packed)


def test_odd_rows_and_an_empty_table(spark, scratch):
    for name, texts in (("odd", odd_texts()), ("empty", [])):
        table(spark, texts).write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame([], "item_id int, text string").write.parquet(f"{scratch}/{name}/benchmark.parquet")
        assert rows(corpus_pipeline.run(spark, f"{scratch}/{name}")) == []  # nothing is labelled, so no language is known
