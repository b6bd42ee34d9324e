"""Test held-out accuracy and edge-case handling for the language, quality and toxicity classifiers."""

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm import queries
from lendscope.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from lendscope.llm.features import (
    SparseRows,
    count_features,
    count_features_in_chunks,
    sample_by_label,
)
from lendscope.llm.ftrl import FtrlTrainer, softmax
from lendscope.llm.language import (
    fit_temperature,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from lendscope.llm.quality import fit_label_model, fit_quality_model, score_quality
from lendscope.llm.toxicity import fit_toxicity_model, minimize_pu_risk, score_toxicity
from lendscope.llm.words import split_words
from tests.llm.corpus import SYLLABLES, collect_row_counts, documents, generate_text
from tests.support import make_df, collect_tuples


def fraction_matching(df, condition):
    return df.selectExpr(f"avg(int({condition}))").first()[0]


@pytest.fixture(scope="module")
def labelled_docs(spark):
    return documents(
        spark,
        [
            (seed, generate_text(seed, 30, lang), lang)
            for seed in range(100, 160)
            for lang in SYLLABLES
        ],
    )


@pytest.fixture(scope="module")
def language_model(labelled_docs):
    return fit_language_model(labelled_docs, trainer=FtrlTrainer(shard_rows=50))


def test_sample_is_capped_per_label_and_ignores_duplicates(spark):
    rows = (
        [("many", f"text {index}") for index in range(2000)]
        + [("few", "same")] * 30
        + [("few", "other")]
    )
    sample = sample_by_label(make_df(spark, rows, "label string, text string"), 100)
    label_counts = dict(sample.groupBy("label").count().collect())
    assert label_counts["few"] == 2 and 70 <= label_counts["many"] <= 100


def test_chunked_feature_counts_cover_full_text_without_splitting_words():
    def count_words(texts):
        assert texts.nbytes < 2**21
        words = split_words(texts)
        return count_features(
            [(offsets_to_segment_ids(words.offsets), words.hashes())], len(texts), 24
        )

    counts = count_features_in_chunks(
        count_words,
        pa.array(["", "few", "often once\n" + "often " * 1_000_000, "x" * 2**21]),
    )
    assert [sorted(counts.rows(row, row + 1).values) for row in range(4)] == [
        [],
        [1],
        [1, 1_000_001],
        [4],
    ]


def test_l1_penalty_keeps_uninformative_weights_at_zero():
    trainer = FtrlTrainer(l1=1.0)
    state = np.zeros((2, 3, 2), np.float32)
    # Features 0 and 1 each identify one class; feature 2 occurs in both.
    rows = SparseRows(
        np.array([0, 2, 4]), np.array([0, 2, 1, 2]), np.ones(4, np.float32)
    )
    for _ in range(50):
        trainer.update(state, rows, np.eye(2))
    weights = trainer.weights(state)
    assert not weights[2].any() and np.diag(softmax(rows.times(weights))).min() > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    assert fit_temperature(
        4 * logits, rng.multinomial(1, softmax(logits))
    ) == pytest.approx(4, rel=0.1)


def test_language_model_is_independent_of_partitioning(labelled_docs, language_model):
    refit_model = fit_language_model(
        labelled_docs.repartition(3), trainer=FtrlTrainer(shard_rows=50)
    )
    assert np.allclose(refit_model.weights, language_model.weights, atol=1e-5)
    assert refit_model.temperature == language_model.temperature


def test_language_prediction_uses_full_text_and_is_independent_of_batching(
    language_model,
):
    texts = [
        generate_text(1, 20, "bb").upper(),
        generate_text(2, 500, "aa") + generate_text(3, 50_000, "cc"),
        "ля",
        "12 + 3 = 15",
        "",
    ]
    batch_predictions = language_model.predict(pa.array(texts)).to_pylist()
    assert [row["lang_pred"] for row in batch_predictions] == [
        "bb",
        "cc",
        "cc",
        "und",
        "und",
    ]
    assert batch_predictions == [
        language_model.predict(pa.array([text]))[0].as_py() for text in texts
    ]


def test_edge_case_rows_get_a_language_unless_they_have_no_letters(
    odd_docs, language_model
):
    predictions = identify_language(odd_docs, fit_language_model(odd_docs))
    assert (
        fraction_matching(
            predictions,
            "score BETWEEN 0 AND 1 AND row = 'mine' AND (lang_pred = 'und') = (score = 0)",
        )
        == 1
    )
    assert collect_row_counts(
        filter_by_language_score(odd_docs, language_model, min_score=0)
    ) == collect_row_counts(odd_docs.filter("length(text) > 3"))


def test_models_fit_on_empty_input_return_defaults(odd_docs, no_docs):
    model = fit_language_model(no_docs)
    assert set(
        collect_tuples(identify_language(odd_docs, model).select("lang_pred", "score"))
    ) == {("und", 0.0)}
    assert collect_row_counts(
        filter_by_language_score(odd_docs, model)
    ) == collect_row_counts(odd_docs.filter("length(text) > 3"))
    assert score_quality(no_docs, fit_quality_model(no_docs)).isEmpty()
    assert (
        fraction_matching(
            score_toxicity(odd_docs, fit_toxicity_model(no_docs, odd_docs, 0.1)),
            "abs(score - 0.1) < 1e-6",
        )
        == 1
    )


def test_language_id_is_accurate_and_calibrated_on_held_out_rows(
    spark, sample_dir, sample_docs
):
    held_out = (
        queries.language_id(spark, sample_dir)
        .filter("held_out")
        .join(sample_docs, "doc_id")
    )
    accuracy, confidence = held_out.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy >= 0.97 and abs(accuracy - confidence) < 0.03


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.allclose(
        [model.accuracy_on_good, model.accuracy_on_bad], accuracies, atol=0.02
    )


def test_quality_predictions_match_unseen_labels(spark, sample_dir):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    scored = queries.quality_scores(spark, sample_dir).join(labels, "doc_id")
    assert fraction_matching(scored.filter("quality = 1"), "keep") >= 0.98
    assert fraction_matching(scored.filter("quality = 0"), "keep") <= 0.05


def test_quality_score_is_defined_for_edge_cases_and_zero_without_words(odd_docs):
    scored = score_quality(odd_docs, fit_quality_model(odd_docs))
    assert scored.count() == odd_docs.count()
    assert (
        fraction_matching(
            scored,
            "score BETWEEN 0 AND 1 AND (score > 0) = nvl(length(text) > 3, false)",
        )
        == 1
    )


def test_pu_risk_minimization_identifies_unlabelled_positives():
    # Positives have feature 0 and negatives have feature 1. Of the 1,000 unlabelled rows, 300 are positive.
    features = np.array([0] * 20 + [0] * 300 + [1] * 700)
    rows = SparseRows(lengths_to_offsets(np.ones(1020, int)), features, np.ones(1020))
    for prior in (0.25, 0.3, 0.4):
        weights, bias = minimize_pu_risk(
            rows, np.arange(1020) < 20, prior, n_features=2
        )
        assert weights[0] + bias > 1 and weights[1] + bias < -1


def test_detects_single_toxic_word_at_end_of_long_text(spark, odd_docs):
    # The toxic words are synthetic and share a stem.
    rows = [
        (
            seed,
            generate_text(seed, 60)
            + f" Grumblef{generate_text(seed, 1)}!" * (seed % 5 == 0),
        )
        for seed in range(100, 700)
    ]
    docs = documents(spark, rows)
    model = fit_toxicity_model(docs.filter("doc_id % 10 = 0"), docs, prior=0.2)
    benign_score, toxic_score = model.score(
        pa.array(
            [generate_text(1, 20_000), generate_text(1, 20_000) + " (GRUMBLEFEST)"]
        )
    ).to_pylist()
    assert benign_score < 0.3 < toxic_score
    assert (
        fraction_matching(
            score_toxicity(odd_docs, model),
            "score BETWEEN 0 AND 0.3 AND input = 'mine'",
        )
        == 1
    )


def test_held_out_toxicity_recall_and_false_positive_rate_on_large_sample(
    spark, sample_dir
):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert fraction_matching(held_out.filter("toxic = 1"), "predicted = 1") >= 0.85
    assert fraction_matching(held_out.filter("toxic = 0"), "predicted = 1") <= 0.02
