from hashlib import sha256

from cedolino.llm.exact_dedup import drop_copies, mark_copies
from tests.llm.corpora import odd_texts, rows, table


def test_largest_id_of_equal_texts_stays(spark):
    texts = odd_texts()
    docs = table(spark, texts)
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts, 3):
        groups.setdefault(text or "", []).append(i)
    for row, text in zip(rows(mark_copies(docs)), texts, strict=True):
        ids = groups[text or ""]
        assert row["keep_id"] == max(ids) and row["group_size"] == len(ids)
        assert row["kept"] == (row["doc_id"] == max(ids))
        assert row["text_sha256"] == sha256((text or "").encode()).hexdigest()
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in rows(kept)] == sorted(max(ids) for ids in groups.values())


def test_repeated_rows_and_null_ids_keep_one_row(spark):
    docs = table(spark, ["x", "x", "x", "y", "y", None], [7, 7, None, None, None, None])
    assert sorted(r["text_sha256"] for r in rows(mark_copies(docs)) if r["kept"]) == sorted({sha256(t.encode()).hexdigest() for t in ("x", "y", "")})
    assert sorted(r["text"] or "" for r in rows(drop_copies(docs))) == ["", "x", "y"]


def test_kept_rows_keep_all_their_columns(spark):
    columns = "row string, text string, salt int, doc_id long, text_sha256 string"
    docs = spark.createDataFrame([("a", "x", 1, 5, "p"), ("b", "x", 2, 9, None), ("c", None, 3, 4, "q"), ("d", "", None, 2, "r")], columns).repartition(3)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [("b", "x", 2, 9, None), ("c", None, 3, 4, "q")]


def test_empty_table(spark):
    assert rows(mark_copies(table(spark, []))) == [] == rows(drop_copies(table(spark, [])))
