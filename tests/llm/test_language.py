from zlib import crc32

from cedolino.llm.language import LanguageModel, Predictor, document_languages, fit, in_known_language, predict_languages
from cedolino.llm.tables import documents
from tests.llm.corpora import odd_texts, rows, table


def test_held_out_accuracy(spark, sf001):
    truth = {r["doc_id"]: (r["lang"], r["text"]) for r in documents(spark, sf001).collect()}
    got = rows(document_languages(spark, sf001))
    assert len(got) == len(truth)
    assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"]]
    assert len(held) > 100
    assert sum(r["lang_pred"] == truth[r["doc_id"]][0] for r in held) > 0.97 * len(held)


def test_known_words_come_first_and_unknown_ones_back_off():
    model = LanguageModel([("en", "the stone the stone wall"), ("de", "der stein der stein wand")])
    predict = Predictor(model).predict
    assert predict("the")[0] == "en" and predict("der")[0] == "de"
    assert "stones" not in model.tables[0][0] and predict("stones")[0] == "en" and predict("Steine")[0] == "de"
    assert predict("ж")[1] == 0.5  # a letter, but nothing known about it
    assert predict(None) == predict("12 _ !") == predict("") == ("und", 0.0)


def test_odd_rows_and_clashing_columns(spark):
    docs = table(spark, odd_texts()).selectExpr("*", "'x' as score", "'y' as lang_pred")
    labelled = spark.createDataFrame([(1, "the of river stone", "en"), (2, "el río de la piedra", "es"), (3, "x", None)], "doc_id long, text string, lang string")
    got = rows(predict_languages(docs, fit(labelled)))
    assert len(got) == len(odd_texts())
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in got)
    assert rows(in_known_language(table(spark, odd_texts()))) == []  # no labelled text, no language
    assert rows(predict_languages(table(spark, []), fit(table(spark, [])))) == []
