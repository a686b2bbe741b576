import numpy as np

from cedolino.llm.hash_index import PerfectHash
from cedolino.llm.line_dedup import drop_shared_lines
from tests.llm.corpora import odd_texts, rows, table

SPACE = " \t\n\v\f\r"


def lower(s: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)


def expected(docs: list[tuple[int, str | None]]) -> list[tuple[int, str, int, int]]:
    holders: dict[str, set[int]] = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(lower(line.strip(SPACE)), set()).add(i)
    found = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := lower(x.strip(SPACE))) < 10 or min(holders[k]) == i]
        found.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


def test_lines_stay_only_in_their_first_document(spark):
    texts = [*odd_texts(), "0123456789\n012345678", "0123456789\n012345678", "É line shared\r\nx", " é line shared", "É line shared"]
    got = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in rows(drop_shared_lines(table(spark, texts)))]
    assert got == expected(list(enumerate(texts, 3)))
    assert sum(r[3] for r in got) > 10


def test_repeated_rows_are_one_document(spark):
    line = "the same long line"
    got = rows(drop_shared_lines(table(spark, [line, line, line, line], [5, 5, 6, None])))
    assert [(r["doc_id"], r["n_dropped"]) for r in got] == [(None, 0), (5, 1), (5, 1), (6, 1)]


def test_nothing_shared_and_empty_table(spark):
    assert rows(drop_shared_lines(table(spark, []))) == []
    assert [r["n_dropped"] for r in rows(drop_shared_lines(table(spark, ["one line of text", None])))] == [0, 0]


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(5).integers(0, 2**64, (2, 20_000), np.uint64)
    keys[0, :9000] = 7  # hashes that agree in one half
    slots = PerfectHash.build(*keys).slots(*keys)
    assert sorted(slots) == list(range(20_000))
    assert list(PerfectHash.build(keys[0, :0], keys[1, :0]).slots(*keys[:, :3])) == [-1] * 3
