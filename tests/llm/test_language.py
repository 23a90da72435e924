"""Tests for the language classifier's held-out accuracy, calibration and rejection of unknown input."""

import numpy as np
import pyarrow as pa
import pytest

from feeline.llm import inputs, jobs, language
from feeline.llm.language import identify_language, train_language_model
from tests.llm.corpus import LANGUAGES, make_documents_df, collect_sorted, generate_text


@pytest.fixture(scope="module")
def labelled(spark):
    labels = LANGUAGES * 60
    texts = [generate_text(seed, 120, label) for seed, label in enumerate(labels)]
    return make_documents_df(
        spark, [*texts, None, "42", "unlabelled"], lang=[*labels, "aa", "zz", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_held_out_accuracy(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    docs_df = inputs.read_table(spark, input_dir)
    predictions_df = jobs.language_predictions(spark, input_dir).join(docs_df, "doc_id")
    metric_exprs = ("count(*)", "avg(int(lang = lang_pred))", "avg(int(rejected))")
    count, accuracy, rejection_rate = (
        predictions_df.filter("held_out").selectExpr(*metric_exprs).first()
    )
    assert count > 150
    assert accuracy > 0.97
    assert rejection_rate < 0.02


def test_single_word_scores_are_calibrated(model):
    labels = np.array(LANGUAGES * 1500)
    words = [generate_text(seed, 1, label) for seed, label in enumerate(labels, 1000)]
    predictions, scores, _ = model.predict(pa.array(words))
    assert scores.mean() == pytest.approx((predictions == labels).mean(), abs=0.03)
    assert scores[predictions != labels].mean() < 0.85


def test_texts_without_letters_and_unknown_scripts_are_rejected(spark, model):
    texts = [
        None,
        "",
        "12 ?!",
        "совсем другой язык и другие буквы",
        generate_text(999, 40, "cc").upper(),
    ]
    rows = collect_sorted(identify_language(make_documents_df(spark, texts), model))
    assert [(row["lang_pred"], row["score"]) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3]["lang_pred"] in LANGUAGES
    assert rows[4]["lang_pred"] == "cc"
    assert [row["rejected"] for row in rows] == [True, True, True, True, False]


def test_scores_full_text_regardless_of_block_size(model, monkeypatch):
    texts = pa.array(
        [
            f"{generate_text(1, 500, 'aa')} {generate_text(2, 3000, 'bb')}",
            "",
            generate_text(3, 9, "cc"),
        ]
    )
    expected = model.evidence(texts)[0]
    monkeypatch.setattr(language, "_BLOCK_POSITIONS", 7)
    assert np.allclose(model.evidence(texts)[0], expected)
    assert model.predict(texts)[0].tolist() == ["bb", "und", "cc"]


def test_capped_training_sample_is_independent_of_partitioning(labelled):
    baseline_model, repartitioned_model = (
        train_language_model(df, max_sample_bytes=30_000)
        for df in (labelled, labelled.repartition(5))
    )
    assert baseline_model.languages == LANGUAGES
    assert np.array_equal(baseline_model.embeddings, repartitioned_model.embeddings)


def test_predicts_undetermined_when_trained_without_labels(spark):
    docs_df = make_documents_df(spark, ["some words"])
    (row,) = collect_sorted(identify_language(docs_df, train_language_model(docs_df)))
    assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
