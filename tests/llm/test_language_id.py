import os

import numpy as np

from tidemark.llm.language_id import document_languages, fit, predict

ENGLISH = "the quick brown fox jumps over the lazy dog and runs through the green forest with other animals while it rains".split()
GERMAN = "der schnelle braune fuchs springt über den faulen hund und läuft durch den grünen wald mit anderen tieren während es regnet".split()
RUSSIAN = "быстрая коричневая лиса прыгает через ленивую собаку и бежит по зелёному лесу вместе с другими животными".split()


def sentences(words, n, seed):
    pick = np.random.default_rng(seed)
    return [" ".join(pick.choice(words, 12)) for _ in range(n)]


def test_odd_texts_get_their_defined_result(spark):
    rows = [(t, lang) for lang, words in (("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN)) for t in sentences(words, 60, 1)]
    model = fit(spark.createDataFrame([*rows, (None, "en"), ("", "de"), ("words", None)], "text string, lang string"))
    tests = [(None, "und"), ("", "und"), ("123 !?", "und"), *((t, "en") for t in sentences(ENGLISH, 20, 2)), *((t, "de") for t in sentences(GERMAN, 20, 2)), *((t, "ru") for t in sentences(RUSSIAN, 20, 2)), (" ".join(GERMAN * 20_000), "de")]
    docs = spark.createDataFrame([(i, t, w, 5) for i, (t, w) in enumerate(tests)], "id int, text string, expected string, vector int")
    found = predict(docs, model).collect()
    assert len(found) == len(tests)
    assert [(r["id"], r["lang_pred"]) for r in found if r["lang_pred"] != r["expected"]] == []
    assert all(r["rejected"] == (r["expected"] == "und") and 0 <= r["score"] <= 1 for r in found)


def test_far_texts_are_rejected(spark):
    model = fit(spark.createDataFrame([(t, "en") for t in sentences(ENGLISH, 60, 1)], "text string, lang string"))
    (far,) = predict(spark.createDataFrame([(" ".join(RUSSIAN),)], "text string"), model).collect()
    assert far["rejected"] and far["lang_pred"] == "en"


def test_short_texts_near_an_unusual_one_are_kept(spark):
    learned = [*sentences(ENGLISH, 60, 1), "please send money before tuesday"]
    model = fit(spark.createDataFrame([(t, "en") for t in learned], "text string, lang string"))
    short = ["send papers on monday", "money for lunch", "please wait here", "tuesday morning"]
    found = predict(spark.createDataFrame([(t,) for t in short], "text string"), model).collect()
    assert [r["text"] for r in found if r["rejected"]] == []


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = fit(empty)
    (found,) = predict(spark.createDataFrame([("some text",)], "text string"), model).collect()
    assert (found["lang_pred"], found["score"], found["rejected"]) == ("und", 0.0, True)
    assert predict(empty, model).count() == 0


def test_held_out_documents_are_recognised(spark, sf001):
    found = document_languages(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out AND lang_pred != 'und'").collect()
    assert len(rows) > 200
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95


def test_a_language_of_many_copies_is_learned(spark):
    copies = sentences(GERMAN, 3, 1) * 7000
    model = fit(spark.createDataFrame([*((t, "de") for t in copies), *((t, "en") for t in sentences(ENGLISH, 500, 1))], "text string, lang string"))
    assert set(model.languages) == {"de", "en"}
