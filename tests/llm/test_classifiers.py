"""Tests for the quality classifier and the toxicity classifier chain."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_text,
    values,
)
from timbrel.llm import quality, queries, toxicity
from timbrel.llm.learning import TwoLayerNetwork, log_loss, sigmoid
from timbrel.runtime import create_local_dataframe

FAST_SETTINGS = quality.QualitySettings(word_slots=1024, steps=200)
EDGE_CASE_LABELS = [
    (1, 0, 0),
    (4, 1, 1),
    (4, 0, 1),
    (5, None, None),
    (None, 1, 1),
    (7, 1, 0),
    (99, 0, 1),
]


def make_edge_case_labels(spark, rows=EDGE_CASE_LABELS):
    return create_local_dataframe(
        spark, rows, "doc_id long, quality int, toxic int"
    ).selectExpr("*", "0 AS text", "0 AS labels")


def compute_held_out_recalls(
    spark, data_dir: str, report_df, label_col: str
) -> list[float]:
    """Return the recall for classes 0 and 1 on the held-out rows."""
    held_out_df = report_df.filter("held_out").join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    recall_df = (
        held_out_df.selectExpr(label_col, f"int(predicted = {label_col}) AS hit")
        .groupBy(label_col)
        .avg("hit")
    )
    return [recall for _, recall in sorted(recall_df.collect())]


def test_quality_recall_on_held_out_documents(spark, small_data):
    low_quality_recall, high_quality_recall = compute_held_out_recalls(
        spark, small_data, queries.quality_scores(spark, small_data), "quality"
    )
    assert low_quality_recall >= 0.9 and high_quality_recall >= 0.97


def test_toxicity_recall_on_held_out_documents(spark, small_data):
    clean_recall, toxic_recall = compute_held_out_recalls(
        spark, small_data, queries.toxicity_scores(spark, small_data), "toxic"
    )
    assert clean_recall >= 0.97 and toxic_recall >= 0.6


def test_word_vectors_sum_neighbour_index_vectors_regardless_of_partitioning(spark):
    texts = ["one two two three", "", "Four! one", "alone"]
    positive_dims, negative_dims = quality.make_index_vectors(FAST_SETTINGS)
    index_vectors = (
        np.eye(FAST_SETTINGS.dimensions)[positive_dims]
        - np.eye(FAST_SETTINGS.dimensions)[negative_dims]
    )
    expected = np.zeros_like(index_vectors)
    for slots in (
        view
        for text in texts
        for view in quality.word_slots(pa.array([text]), len(index_vectors))[0]
    ):
        for left, right in pairwise(slots):
            expected[left] += index_vectors[right]
            expected[right] += index_vectors[left]
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1)
    for n_partitions in (1, 3):
        assert np.allclose(
            quality.fit_word_vectors(
                documents(spark, texts).repartition(n_partitions), FAST_SETTINGS
            ),
            expected,
        )


def test_network_gradients_and_temperature_scaling():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(20_000, 2))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(int)
    network = TwoLayerNetwork.fit(
        inputs, labels, hidden_units=8, steps=1500, weight_decay=1e-4, seed=0
    )
    assert np.mean((network.probabilities(inputs) > 0.5) == labels) > 0.95
    for parameter, gradient in zip(
        network.parameters, network.gradients(inputs[:9], labels[:9])
    ):
        base_loss = log_loss(network.logits(inputs[:9]), labels[:9]) / 9
        parameter.flat[0] += 1e-7
        numerical_gradient = (
            log_loss(network.logits(inputs[:9]), labels[:9]) / 9 - base_loss
        ) / 1e-7
        assert numerical_gradient == pytest.approx(gradient.flat[0], abs=1e-5)
    noisy_labels = (
        rng.random(len(inputs)) < sigmoid(network.logits(inputs) / 3)
    ).astype(int)
    assert network.calibrated(inputs, noisy_labels).temperature == pytest.approx(
        3, rel=0.1
    )


def test_chain_uses_earlier_category_probabilities_as_features(spark):
    # Synthetic toxic text. No single word predicts the last category, but the first two categories together do.
    rows = [(n, n % 2, n // 2 % 2) for n in range(600)]
    texts = [
        f"{make_text(n, 20)} {f'oaf{n // 4 % 8}' * rude} {f'zap{n // 4 % 8}' * threat}"
        for n, rude, threat in rows
    ]
    labels_df = create_local_dataframe(
        spark, rows, "doc_id long, rude int, threat int"
    ).selectExpr("*", "rude * threat AS severe")
    settings = toxicity.ChainSettings(max_rows=450)

    def count_correct_predictions(*categories: str) -> int:
        chain = toxicity.fit_chain(
            documents(spark, texts), labels_df, categories, settings
        )
        scored_df = toxicity.score_toxicity(documents(spark, texts), chain).join(
            labels_df, "doc_id"
        )
        return scored_df.filter("int(scores.severe > 0.5) = severe").count()

    assert count_correct_predictions("rude", "threat", "severe") >= 0.95 * len(rows)
    assert count_correct_predictions("severe") < 0.85 * len(rows)


def test_large_vocabulary_retains_all_terms_with_sufficient_evidence(spark):
    # Synthetic toxic text: 60 groups of ten words, each appearing in eight documents.
    texts = [" ".join(f"{n % 60}x{word}oaf" for word in range(10)) for n in range(480)]
    texts += [
        " ".join(f"{n % 60}y{word}pal" for word in range(10)) for n in range(1920)
    ]
    labels_df = create_local_dataframe(
        spark, [(n, int(n < 480)) for n in range(len(texts))], "doc_id long, toxic int"
    )
    chain = toxicity.fit_chain(documents(spark, texts), labels_df, ["toxic"])
    scored_df = toxicity.score_toxicity(documents(spark, texts), chain).join(
        labels_df, "doc_id"
    )
    assert scored_df.filter("int(scores.toxic > 0.5) = toxic").count() == len(texts)
    assert np.count_nonzero(chain.weights[0][2:]) == 1200


def test_overfitted_model_gets_low_weight_in_next_classifier():
    labels = np.random.default_rng(0).integers(2, size=200)
    features = np.column_stack([np.ones(200), np.zeros(200), np.eye(200)]).astype(
        np.float32
    )
    settings = toxicity.ChainSettings(min_evidence=0.0, ridge=0.01)
    first_weights, second_weights = toxicity.fit_chain_weights(
        features, np.column_stack([labels, labels]), np.arange(200) % 5, settings
    )
    assert np.array_equal(features @ first_weights > 0, labels)
    assert second_weights[-1] < 1


def test_edge_case_rows_get_valid_probabilities(spark):
    docs = make_edge_case_documents(spark).selectExpr(
        "*", "'old' AS quality_score", "'old' AS scores"
    )
    quality_df = quality.score_quality(
        docs,
        quality.fit_quality_model(docs, make_edge_case_labels(spark), FAST_SETTINGS),
    )
    toxicity_df = toxicity.score_toxicity(
        docs,
        toxicity.fit_chain(docs, make_edge_case_labels(spark), ["quality", "toxic"]),
    )
    for rows in (
        values(quality_df, "doc_id", "quality_score"),
        values(toxicity_df, "doc_id", "scores.toxic"),
    ):
        scores = [score for _, score in rows]
        assert len(scores) == 11 and all(0 <= score <= 1 for score in scores)
        assert all(scores[i] == pytest.approx(scores[i + 1]) for i in (0, 1, 3, 7))
    assert_extra_columns_preserved(quality_df)


def test_scores_default_to_one_half_without_training_data(spark):
    model = quality.fit_quality_model(
        make_empty_documents(spark), make_edge_case_labels(spark), FAST_SETTINGS
    )
    chain = toxicity.fit_chain(
        make_empty_documents(spark),
        make_edge_case_labels(spark, []),
        ["quality", "toxic"],
    )
    assert values(
        quality.score_quality(documents(spark, ["text"]), model), "quality_score"
    ) == [(0.5,)]
    assert values(
        toxicity.score_toxicity(documents(spark, ["text"]), chain), "scores.*"
    ) == [(0.5, 0.5)]
    assert quality.score_quality(make_empty_documents(spark), model).collect() == []
    assert toxicity.score_toxicity(make_empty_documents(spark), chain).collect() == []
