"""Language identification on held-out sentences of invented languages."""

import random

import corpus_pipeline
from loanlens.llm import language

SOUNDS = {"one": ["ka", "to", "mi", "ru"], "two": ["sch", "ein", "ber", "ung"], "three": ["eau", "ou", "tre", "elle"]}


def sentence(lang, seed):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SOUNDS[lang], k=draw.randrange(1, 4))) for _ in range(30))


def test_held_out_accuracy(spark):
    rows = [(i, sentence(lang, i), lang) for lang in SOUNDS for i in range(60)] + [(999, None, "one"), (998, "no label", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 40"))
    found = language.identify(docs, model).where("doc_id BETWEEN 40 AND 60").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    assert all(0 < r.lang_score <= 1 for r in found)


def test_texts_without_a_letter_and_models_without_a_language(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3"), (4, sentence("two", 1) * 3000)], "doc_id long, text string")
    labelled = spark.createDataFrame([(sentence(x, i), x) for x in ("one", "two") for i in range(9)], "text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(odd, language.train(labelled)).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "two"}
    assert {r.lang_pred for r in language.identify(odd, language.train(labelled.where("lang = 'none'"))).collect()} == {"und"}


def test_neighbours_do_not_change_a_score():
    model = language.LanguageModel(["a", "b"], __import__("numpy").random.default_rng(1).normal(size=(2, language.BUCKETS + 1)), 1.0)
    model.weights[:, -1] = 0
    texts = ["first words", "", "second", "third words here"]
    assert [round(model.predict([t])[1][0], 9) for t in texts] == [round(x, 9) for x in model.predict(texts)[1]]


def test_the_language_stage_drops_languages_it_was_not_taught(spark):
    known = [(i, sentence(lang, i), lang) for lang in ("one", "two") for i in range(60)]
    short = [(100 + i, " ".join(sentence(lang, 100 + i).split()[:6]), None) for lang in ("one", "two") for i in range(9)]
    unknown = [(200 + i, sentence("three", i), None) for i in range(40)]
    docs = spark.createDataFrame([*known, *short, *unknown, (300, "12 + 3", None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert {r[0] for r in known + short} <= kept
    assert len(kept & {r[0] for r in unknown}) <= 4
    assert 300 not in kept
