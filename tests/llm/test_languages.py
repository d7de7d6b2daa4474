"""Language mixtures of short texts made up for the test, and accuracy on labelled documents kept apart."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import languages

SAMPLES = {
    "en": "the river rose for days and nobody in the village thought of leaving it until the last boat had gone down to the sea",
    "de": "der fluss stieg tagelang und niemand im dorf dachte daran es zu verlassen bis das letzte boot zum meer gefahren war",
    "fr": "la rivière montait depuis des jours et personne au village ne pensait à partir avant que le dernier bateau ne soit parti",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, lang) for lang, text in SAMPLES.items() for _ in range(3)] + [(None, "xx"), ("no language", None)]
    return languages.train(spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS n", "2 AS slot"))


def test_shares_of_joined_texts(model):
    assert model.names == ["de", "en", "fr"] and np.allclose(model.likely.sum(0), 1)
    for lang, text in SAMPLES.items():
        assert languages.mixture(text.upper(), model) == {lang: pytest.approx(1)}
    found = languages.mixture(f"{SAMPLES['en']} {SAMPLES['en']}. {SAMPLES['fr']}", model)
    assert list(found) == ["en", "fr"] and found["en"] == pytest.approx(2 / 3, abs=0.05)
    assert set(languages.mixture(" ".join(SAMPLES.values()) * 40, model)) == set(SAMPLES)


def test_long_texts_are_counted_in_slices():
    text = "Straße 7, é. " * 50
    assert (languages.sequences(text, size=7) == languages.sequences(text)).all()


def test_odd_texts(spark, model):
    rows = [(None,), ("",), (" \n",), ("12 + 3 = 15 ²",), ("x",), ("漢字",)]
    got = spark.createDataFrame(rows, "text string").select(languages.languages(F.col("text"), model)).collect()
    assert [len(r[0]) for r in got] == [0, 0, 0, 0, 1, 1]
    nothing = languages.train(spark.createDataFrame([], "text string, lang string"))
    assert nothing.names == [] and languages.mixture("some text", nothing) == {}


def test_documents_kept_apart(spark, data_dir):
    got = languages.document_languages(spark, f"{data_dir}/sf0.01")
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = got.join(known, "doc_id").where("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert got.count() == known.count() and right > 0.98
