import re

import pytest

from cedolino.llm import decontaminate
from cedolino.llm.decontaminate import drop_contaminated, find_items
from tests.llm.corpora import odd_texts, rows, table

ITEM = "What is the height of the old café tower in our town square"  # 13 words


def lower(s: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def expected(text, items):
    """Compare every place of the text with every window."""
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        w = plain_words(item)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == w[i : i + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(item_id))
    found.discard("None")
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("lot_chars", [400_000, 60])
def test_hits_match_comparing_all_windows(spark, monkeypatch, lot_chars):
    monkeypatch.setattr(decontaminate, "MAX_ITEM_CHARS", lot_chars)
    items = [(1, ITEM), (2, "two words"), (10, ITEM.upper() + " today"), (3, None), (4, "..."), (5, "a"), (2, "two words"), (None, "atwo"), (None, "two words")]
    cut = " ".join(ITEM.split()[2:12])
    texts = [*odd_texts(), f"so: {cut}!", cut.replace(" ", " - "), " ".join(ITEM.split()[:9]), "Two,words two words", "atwo words", ITEM + ITEM, ITEM + " " + ITEM]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = table(spark, texts)
    got = rows(find_items(docs, benchmark))
    assert [(r["n_words"], r["n_hit"], r["item_ids"]) for r in got] == [expected(t, items) for t in texts]
    for row, text in zip(got, texts, strict=True):
        quoted = [w for s in row["spans"] for w in plain_words(text[s["start"] : s["end"]])]
        assert len(quoted) == row["n_hit"]
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert [r["doc_id"] for r in rows(clean)] == [r["doc_id"] for r in got if not r["n_hit"]]


def test_empty_benchmark_and_empty_table(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert [r["n_hit"] for r in rows(find_items(table(spark, [ITEM]), none))] == [0]
    assert rows(find_items(table(spark, []), none)) == []
