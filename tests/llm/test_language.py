import numpy as np
import pytest

from eventlayers.llm import language


def test_held_out_documents_are_recognised(spark, medium):
    rows = language.document_languages(spark, medium).collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang").collect()}
    known = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert len(rows) == len(truth) and len(known) > 200
    assert sum(r.lang_pred == truth[r.doc_id] for r in known) / len(known) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark, docs, odd_texts):
    # Sentences made up for the test.
    some = [("the cat sat on the mat with another cat", "en"), ("die Katze saß auf der Matte und schlief", "de")] * 20
    rows = spark.createDataFrame([(i, t, g) for i, (t, g) in enumerate([*some, (None, "en"), ("x", None)])],
                                 "doc_id long, text string, lang string")
    model = language.train(rows)
    assert model.labels == ["de", "en"] and (model.weights == 0).mean() > 0.9
    answers = {r.doc_id: r for r in language.predict(docs(*odd_texts, "the other cat"), model).collect()}
    assert len(answers) == len(odd_texts) + 1 and answers[len(odd_texts)].lang_pred == "en"
    for i in (0, 1, 2, 3, 6):
        assert (answers[i].lang_pred, answers[i].score) == ("und", 0.0)
    nothing = language.train(rows.where("false"))
    assert nothing.predict("text") == ("und", 0.0)
    assert language.in_known_language(rows.where("false")).count() == 0


def test_temperature_restores_honest_scores():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(4000, 3)) * 2
    chances = language.softmax(scores)
    labels = np.array([rng.choice(3, p=p) for p in chances])
    assert language.fit_temperature(scores * 5, labels) == pytest.approx(5, rel=0.15)
    assert language.fit_temperature(np.empty((0, 3)), np.empty(0, dtype=int)) == 1.0
