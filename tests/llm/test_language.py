"""Languages of made-up sentences, against a plain naive Bayes over character n-grams."""

import math
from collections import Counter

import numpy as np
import pytest

from rillflow.llm import language

SENTENCES = {
    "en": ["the house is on the hill", "this is the way to the river", "what is there in the old house"],
    "de": ["das haus ist auf dem berg", "der weg ist nicht weit von hier", "wir haben das nicht gewußt"],
    "ru": ["дом стоит на горе", "мы идём к старой реке"],
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(lang, text) for lang, texts in SENTENCES.items() for text in texts] + [(None, "xx yy"), ("en", None), ("de", "")]
    return spark.createDataFrame(rows, "lang string, text string")


def grams(text):
    letters = "".join(c.lower()[0] if c.isalpha() else " " for c in f" {text} ")
    while "  " in letters:
        letters = letters.replace("  ", " ")
    return [letters[i:i + 3] for i in range(len(letters) - 2)]


def test_scores_equal_plain_naive_bayes(labelled):
    model = language.train(labelled)
    counts = {lang: Counter(int(c) for text in texts for part in language.text_columns(text) for c in part)
              for lang, texts in SENTENCES.items()}
    texts = {"en": 4, "de": 4, "ru": 2}
    for text in ["the river", "das alte haus", "река", "is", "Das HAUS 12!"]:
        used = [int(c) for part in language.text_columns(text) for c in part]
        assert len(used) == len(grams(text))
        logs = {}
        for lang, known in counts.items():
            total = sum(known.values()) + language.SMOOTHING * language.COLUMNS
            logs[lang] = math.log(texts[lang] / 10) + sum(math.log((known[c] + language.SMOOTHING) / total) for c in used)
        best = max(logs, key=logs.get)
        (predicted,), (score,) = model.predict([text])
        assert predicted == best
        assert score == pytest.approx(1 / sum(math.exp(v - logs[best]) for v in logs.values()), rel=1e-3)


def test_odd_rows(spark, labelled):
    model = language.train(labelled)
    rows = [(1, "the old house", 5), (1, "the old house", 5), (None, "das haus ist weit", 6), (2, None, 7), (3, "", 7), (4, "12 -- !?", 7)]
    found = language.predict_languages(spark.createDataFrame(rows, "doc_id bigint, text string, score int"), model).collect()
    assert [(r.doc_id, r.lang_pred) for r in found] == [(1, "en"), (1, "en"), (None, "de"), (2, "und"), (3, "und"), (4, "und")]
    assert all(0 <= r.score <= 1 for r in found)
    assert language.predict_languages(spark.createDataFrame([], "doc_id bigint, text string"), model).count() == 0


def test_nothing_to_learn_from(spark, labelled):
    model = language.train(labelled.where("lang is null"))
    assert model.predict(["the old house", None]) == (["und", "und"], [0.0, 0.0])


def test_long_texts_are_read_in_parts_without_loss(monkeypatch):
    text = "ab  1 cd e. " * 50
    whole = np.concatenate([*language.text_columns(text)])
    for size in (1, 2, 3, 7, 100):
        monkeypatch.setattr(language, "PART", size)
        assert np.array_equal(np.concatenate([*language.text_columns(text)]), whole)


def test_held_out_documents_get_their_language(spark, sf001):
    found = language.document_languages(spark, sf001)
    real = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    checked = found.where("held_out").join(real.where("lang is not null"), "doc_id")
    assert checked.where("lang = lang_pred").count() >= 0.98 * checked.count() > 100
