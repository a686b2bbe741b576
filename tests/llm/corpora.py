"""Small made-up corpora with the odd rows that real ones have."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, h1 long, length long, keep_id string"
WORDS = "the of river stone Über café naïve 中文 a1 b-2 don't end. stop, (x) _y_ ñandú".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_texts(seed: int = 1) -> list[str | None]:
    """Null, empty, blank and very long texts, copies, near copies, shared lines and passages."""
    rng = random.Random(seed)
    passage, line = sentence(rng, 70), "  A Shared LINE of text\t"
    long = sentence(rng, 9000)
    texts = [None, "", " ", "\n", "\n\n \n", "a", "a b", "a  b", " a\tb ", long, long, long + " more"]
    texts += [sentence(rng, rng.randint(1, 120)) for _ in range(20)]
    texts += [f"{sentence(rng, 20)}\n{line}\n{sentence(rng, 8)}" for _ in range(5)] + [line.strip().lower(), line + "\n" + line]
    texts += [f"{sentence(rng, 15)} {passage} {sentence(rng, 15)}" for _ in range(4)] + [passage, passage[:200], passage + " " + passage]
    base = sentence(rng, 200).split(" ")
    for i in range(6):
        copy = list(base)
        copy[30 * i + 5] = f"changed{i}"
        texts.append(" ".join(copy))
    return texts + texts[9:16]


def table(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """A documents table with columns whose names operators also use."""
    ids = list(range(3, 3 + len(texts))) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "web", None, 5, 6, "x") for i, t in zip(ids, texts, strict=True)], SCHEMA).repartition(3)


def rows(df: DataFrame) -> list[dict]:
    found = [r.asDict(recursive=True) for r in df.collect()]
    return sorted(found, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r.get("piece") or 0))
