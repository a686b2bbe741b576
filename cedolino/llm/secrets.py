"""Finding credentials in documents: by their known forms, and by a small neural network.

Patterns find secrets of known forms.  Any other string that could be one is judged,
with the text around it, by a convolutional network over characters.  It is trained on
findings of the patterns and on strings that are none, with the word before a
credential left out of some, so that it learns what secrets look like rather than how
they are announced.  Its threshold is the highest that still finds the wanted share of
findings set apart from training.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cedolino.llm.tables import documents

LOG = logging.getLogger(__name__)
KINDS = ["assign", "access", "hex", "model"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Strings that could be secrets: 8 characters or more, or 12 if all are letters, without
# the signs that end a sentence.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/=!@#$%^&*~.?-])(?![A-Za-z]{8,11}(?![A-Za-z0-9_+/=!@#$%^&*~-]))[A-Za-z0-9_+/=!@#$%^&*~.?-]{8,}(?<![.?])")

SHOWN, AROUND = 40, 12  # characters of a piece of a candidate and of the text on either side that are seen
SAMPLED_DOCS = 20_000  # documents that examples of other strings come from, about
MAX_EXAMPLES = 3_000  # of each label
MIN_RECALL = 0.98

Span = tuple[int, int, int]  # start, end, place of the kind in KINDS


def known_secrets(text: str) -> list[Span]:
    """Secrets of known forms, in order of start and kind."""
    found = [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def candidates(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Other strings that could be secrets, in order; ``known`` are ordered by start."""
    i, reached = 0, 0
    for m in CANDIDATE.finditer(text):
        while i < len(known) and known[i][0] < m.end():
            reached = max(reached, known[i][1])
            i += 1
        if reached <= m.start():
            yield m.span()


def views(text: str, start: int, end: int) -> Iterator[bytes]:
    """What is seen of a candidate: pieces of it in a row, each with the text around it."""
    for at in range(start, end, SHOWN):
        yield view(text, at, min(end, at + SHOWN))


def view(text: str, start: int, end: int) -> bytes:
    """A piece of a candidate and what stands around it, one byte per character, in fixed places."""
    before = text[max(0, start - AROUND) : start].rjust(AROUND, "\0")
    shown = text[start:end].ljust(SHOWN, "\0")
    after = text[end : end + AROUND].ljust(AROUND, "\0")
    return (before + shown + after).encode("ascii", "replace")


@dataclass
class CharNetwork:
    """Filters over runs of characters, their maxima, and one weight for each."""

    filters: np.ndarray  # (width, 128, number)
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    threshold: float = 0.5
    precision: float | None = None  # share of secrets among the held-out strings that reach the threshold

    @classmethod
    def new(cls, rng: np.random.Generator, width: int = 4, number: int = 24) -> CharNetwork:
        return cls(rng.normal(0, 0.15, (width, 128, number)), np.zeros(number), rng.normal(0, 0.3, number), 0.0)

    def _features(self, views: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = len(self.filters)
        places = views.shape[1] - width + 1
        found = self.bias + sum(self.filters[k][views[:, k : k + places]] for k in range(width))
        return found.max(axis=1), found.argmax(axis=1)

    def probabilities(self, views: np.ndarray) -> np.ndarray:
        found = [np.empty(0)]
        for lo in range(0, len(views), 512):
            best, _ = self._features(views[lo : lo + 512].astype(np.int64))
            found.append(1 / (1 + np.exp(-(np.maximum(best, 0) @ self.weights + self.offset))))
        return np.concatenate(found)

    def train(self, views: np.ndarray, labels: np.ndarray, rng: np.random.Generator, rounds: int = 12, rate: float = 0.1) -> None:
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(views)), max(1, len(views) // 64)):
                best, at = self._features(views[rows])
                active = np.maximum(best, 0)
                error = (1 / (1 + np.exp(-(active @ self.weights + self.offset))) - labels[rows]) / len(rows)
                back = error[:, None] * self.weights * (best > 0)
                self.weights -= rate * (active.T @ error)
                self.offset -= rate * error.sum()
                self.bias -= rate * back.sum(axis=0)
                for k in range(len(self.filters)):
                    seen = np.take_along_axis(views[rows], at + k, axis=1)
                    np.subtract.at(self.filters[k], (seen, np.arange(len(self.bias))), rate * back)

    def calibrate(self, views: np.ndarray, labels: np.ndarray, min_recall: float) -> None:
        """Scale outputs to true probabilities, then set the highest threshold with that recall."""
        p = np.clip(self.probabilities(views), 1e-6, 1 - 1e-6)
        logits, scale, shift = np.log(p / (1 - p)), 1.0, 0.0
        for _ in range(500):
            error = 1 / (1 + np.exp(-(scale * logits + shift))) - labels
            scale, shift = scale - 0.05 * float((error * logits).mean()), shift - 0.05 * float(error.mean())
        self.weights, self.offset = self.weights * scale, self.offset * scale + shift
        p = self.probabilities(views)
        self.threshold = float(np.quantile(p[labels == 1], 1 - min_recall, method="lower"))
        self.precision = float(labels[p >= self.threshold].mean())


def training_examples(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Views and labels, at most MAX_EXAMPLES of each label.

    Findings may be rare, so they come from all documents; other strings from about SAMPLED_DOCS.
    """
    share = min(1.0, SAMPLED_DOCS / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) <= int(share * 1_000_003))

    def findings(text: str) -> Iterator[bytes]:
        for start, end, kind in known_secrets(text):
            if kind == 0:  # only the secret itself is looked at
                start = ASSIGN.match(text, start).start(2)
            yield from views(text, start, end)
            yield view("\0" * AROUND + text[start : start + SHOWN + AROUND], AROUND, AROUND + min(end - start, SHOWN))

    def others(text: str) -> Iterator[bytes]:
        known = known_secrets(text)
        yield from (v for start, end in candidates(text, known) for v in views(text, start, end))
        # Three ordinary words from all over the text too.
        usual = [m.span() for m in re.finditer(r"\b[A-Za-z]{8,11}\b", text)]
        for start, end in usual[:: len(usual) // 3 + 1]:
            if not any(start < e and a < end for a, e, _ in known):
                yield view(text, start, end)

    def examples(docs: DataFrame, shown: Callable[[str], Iterator[bytes]], label: int) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [v for text in batch["text"] for v in shown(text.as_py() or "")]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array([label] * len(found), pa.int32())], ["view", "label"])

        return docs.select("text").mapInArrow(find, "view binary, label int").orderBy(F.xxhash64("view"), "view").limit(MAX_EXAMPLES)

    rows = examples(sample, others, 0).collect() + examples(docs, findings, 1).collect()
    seen = np.frombuffer(b"".join(r["view"] for r in rows), np.uint8).reshape(len(rows), SHOWN + 2 * AROUND)
    return seen.astype(np.int64), np.array([r["label"] for r in rows])


def fit(docs: DataFrame, min_recall: float = MIN_RECALL, seed: int = 7) -> CharNetwork | None:
    """Train on findings in ``docs``; None if they hold too few of either label to learn from."""
    views, labels = training_examples(docs)
    if min(labels.sum(), len(labels) - labels.sum()) < 20:
        return None
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(views))
    held, used = order[: len(order) // 4], order[len(order) // 4 :]
    network = CharNetwork.new(rng)
    network.train(views[used], labels[used], rng)
    network.calibrate(views[held], labels[held], min_recall)
    LOG.info("Secrets are reported from probability %.3f on, with a precision of %.3f", network.threshold, network.precision)
    return network


def find_secrets(docs: DataFrame, network: CharNetwork | None) -> DataFrame:
    """For every document its ``doc_id`` and ``secrets``: ``kind``, ``start`` and ``end``.

    They are ordered by start, then by kind as in KINDS; offsets count characters.  The
    network only adds findings of kind ``model`` outside those of the patterns.  Null
    text has none; repeated rows are each searched.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            spans, places, seen = [], [], bytearray()
            for row, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                spans.append(known_secrets(text))
                for start, end in candidates(text, spans[-1]) if network else ():
                    for shown in views(text, start, end):
                        places.append((row, start, end))
                        seen += shown
            if places:
                likely = network.probabilities(np.frombuffer(seen, np.uint8).reshape(len(places), -1)) >= network.threshold
                # A long candidate is one finding, whichever of its pieces gave it away.
                for row, start, end in {places[i] for i in np.flatnonzero(likely)}:
                    spans[row].append((start, end, 3))
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in sorted(own, key=lambda s: (s[0], s[2]))] for own in spans]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, SECRETS)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


SECRETS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """How many secrets of each known form every document has, and where all findings lie."""
    docs = documents(spark, tables)
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return find_secrets(docs, fit(docs)).selectExpr(
        "doc_id",
        *(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long) as n_{kind}" for kind in KINDS[:3]),
        f"sha2({joined.format("filter(secrets, s -> s.kind != 'model')")}, 256) as base_sha256",
        f"{joined.format('secrets')} as spans",
    )
