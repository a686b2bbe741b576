"""Language identification by words first, and by ever shorter n-grams for unknown words.

A known word counts with its log frequency in every language.  An unknown word is cut
into character n-grams, the longest first; only if none of a length is known do shorter
ones decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino.llm.tables import documents
from cedolino.llm.worker import kept

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5  # characters of an n-gram, word ends included
DOCS_PER_LANGUAGE = 300  # documents the model is fitted on, about; it needs no more
MAX_CACHED = 300_000  # words
UNKNOWN = "und"


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def ngrams(word: str, n: int) -> list[str]:
    word = f" {word} "
    return [word[i : i + n] for i in range(len(word) - n + 1)]


class LanguageModel:
    """Log frequencies of words and n-grams in each of ``languages``."""

    def __init__(self, labelled: list[tuple[str, str | None]]):
        self.languages = sorted({lang for lang, _ in labelled})
        by_lang = {lang: Counter() for lang in self.languages}
        for lang, text in labelled:
            by_lang[lang].update(words(text))
        self.tables = [self._table(list(by_lang.values()), least=2)]  # n-grams tell as much of a word seen once
        for length in range(1, LONGEST + 1):
            counts = [Counter() for _ in by_lang]
            for count, own in zip(counts, by_lang.values(), strict=True):
                for word, n in own.items():
                    for gram in ngrams(word, length):
                        count[gram] += n
            self.tables.append(self._table(counts))

    @staticmethod
    def _table(counts: list[Counter], least: int = 1) -> tuple[dict[str, int], np.ndarray]:
        """A row for each key with its log share of all counts, by language."""
        keys = {key: None for own in counts for key in own if least == 1 or sum(c[key] for c in counts) >= least}
        keys = {key: i for i, key in enumerate(keys)}
        shares = np.full((len(keys), len(counts)), 0.5, np.float32)
        for i, own in enumerate(counts):
            for key, n in own.items():
                if key in keys:
                    shares[keys[key], i] += n
        return keys, np.log(shares / shares.sum(axis=0)) if keys else shares

    def score(self, word: str) -> np.ndarray:
        """A word's log frequency in every language, or its n-grams' mean."""
        keys, shares = self.tables[0]
        if word in keys:
            return shares[keys[word]]
        for length in range(LONGEST, 0, -1):
            keys, shares = self.tables[length]
            known = [keys[g] for g in ngrams(word, length) if g in keys]
            if len(known) > 2 * (length == 1):  # word ends alone tell nothing
                return shares[known].sum(axis=0) / len(known)
        return np.zeros(len(self.languages), np.float32)

    @property
    def predictor(self) -> Predictor:
        """Made where it is used, and kept there from task to task."""
        return kept(self, lambda: Predictor(self))


class Predictor(dict):
    """Predicts whole texts; remembers the rows of words scored before."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.rows = np.empty((MAX_CACHED, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.rows[row] = self.model.score(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; UNKNOWN and 0 for text without letters."""
        found = words(text)
        if not self.model.languages or not any(c.isalpha() for word in found for c in word):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.model.languages))
        for lo in range(0, len(found), MAX_CACHED // 2):
            part = found[lo : lo + MAX_CACHED // 2]
            if len(self) + len(part) > MAX_CACHED:
                self.clear()
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.rows[rows].sum(axis=0, dtype=np.float64)
        shares = np.exp(total - total.max())
        best = int(shares.argmax())
        return self.model.languages[best], float(shares[best] / shares.sum())


def fit(labelled: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of about ``per_language`` documents of each language.

    They are picked by a hash of ``doc_id``, so the same ones each time.  Rows without
    a language are left out.
    """
    labelled = labelled.where("lang is not null")
    share = {r["lang"]: per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return LanguageModel([])
    wanted = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    picked = labelled.where(draw <= wanted).select("lang", "text").collect()
    return LanguageModel(sorted((r["lang"], r["text"] or "") for r in picked))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs``, all columns, with ``lang_pred`` and ``score`` (0 to 1) from the text alone.

    Text that is null or has no letter is UNKNOWN with score 0.  Existing columns of
    these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = shared.value.predictor
        for batch in batches:
            found = [predictor.predict(text.as_py()) for text in batch["text"]]
            new = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "lang_pred", "score"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(predict, schema)


HELD_OUT = "coalesce(pmod(crc32(cast(cast(doc_id as string) as binary)), 5) = 0, true)"


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, tables)
    model = fit(docs.where(f"not {HELD_OUT}"))
    found = predict_languages(docs.select(F.col("doc_id").cast("long"), "text"), model)
    return found.drop("text").selectExpr("doc_id", f"{HELD_OUT} as held_out", "lang_pred", "score")


def in_known_language(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``docs``, all columns, without texts of no language or of none in particular."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = model.value.predictor
        for batch in batches:
            found = [predictor.predict(text.as_py()) for text in batch["text"]]
            yield batch.filter(pa.array([lang != UNKNOWN and score >= min_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
