import random

import pytest

from cedolino.llm import passage_dedup
from cedolino.llm.passage_dedup import drop_repeated_passages
from tests.llm.corpora import odd_texts, rows, sentence, table


def expected(docs: list[tuple[int, str | None]]) -> list[tuple[int, str, int, int]]:
    """Look every window of 50 words up among those of all documents."""
    split = [(i, (t or "").encode().split()) for i, t in docs]
    first: dict[tuple, int] = {}
    for i, words in split:
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            first[window] = min(first.get(window, i), i)
    found = []
    for i, words in split:
        gone = {at + k for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < i for k in range(50)}
        found.append((i, b" ".join(w for at, w in enumerate(words) if at not in gone).decode(), len(words), len(gone)))
    return found


@pytest.mark.parametrize("shard_bytes", [2_000_000, 3_000])
def test_words_of_earlier_passages_go(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(passage_dedup, "SHARD_BYTES", shard_bytes)
    rng = random.Random(9)
    pool = sentence(rng, 400).split(" ")
    texts = odd_texts()
    for _ in range(25):  # overlapping parts of one text, of about a passage's length
        a = rng.randint(0, 330)
        texts.append(f"{sentence(rng, rng.randint(0, 9))} {' '.join(pool[a : a + rng.randint(45, 70)])} {sentence(rng, rng.randint(0, 9))}")
    texts += ["same " * 60, "same " * 49, "same " * 50, " ".join(pool)]
    order = list(range(3, 3 + len(texts)))
    rng.shuffle(order)
    got = rows(drop_repeated_passages(table(spark, texts, order)))
    assert [(r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in got] == expected(sorted(zip(order, texts, strict=True), key=lambda d: d[0]))
    assert sum(r["n_removed"] > 0 for r in got) > 20


def test_repeated_ids_and_empty_table(spark):
    a, b = sentence(random.Random(1), 60), sentence(random.Random(2), 60)
    got = rows(drop_repeated_passages(table(spark, [a, a, b, b, b], [5, 5, 5, 6, None])))
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (5, 0), (5, 0), (5, 60), (6, 60)]
    assert rows(drop_repeated_passages(table(spark, []))) == []
