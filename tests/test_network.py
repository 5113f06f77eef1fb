"""Tests for the neural classifier: numerical correctness, distributed training, early stopping and resuming."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import (
    assert_rows_equal,
    core_count,
    create_dataframe,
    read_rows,
    collect_rows,
    round_trip_parquet,
)
from timbrel.functions import dense
from timbrel.models import network_training
from timbrel.models.network import NetworkModel, evaluate
from timbrel.models.network_training import FAN_IN, NetworkClassifier, Progress
from timbrel.plans.neural import resume_training, fit_network, load_training_set
from timbrel.queries import network, preparation
from timbrel.sources.storage import resolve_latest_path
from timbrel.sources.tables import load, load_training_tables

SMALL_SETTINGS = dense.NetworkSettings(hidden=(8, 6), epochs=1)


@pytest.fixture(scope="module")
def pairs(spark, small_data):
    return load_training_set(*load_training_tables(spark, small_data)).pairs


@pytest.fixture(scope="module")
def stored(spark, small_data):
    return NetworkModel.from_table(load(spark, small_data, "network_weights"))


@pytest.fixture(scope="module")
def curve(spark, small_data):
    return {
        (row.epoch, row.split): row
        for row in network.network_history(spark, small_data).collect()
    }


def training_loss(params, inputs, labels, masks):
    x = (inputs - inputs.mean(axis=0)) / np.sqrt(inputs.var(axis=0) + 0.001) * params[
        "gamma"
    ] + params["beta"]
    x = np.maximum(x @ params["w1"] + params["b1"], 0) * masks[0]
    x = np.maximum(x @ params["w2"] + params["b2"], 0) * masks[1]
    logits = x @ params["w3"] + params["b3"]
    return (
        np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(len(labels)), labels]
    ).mean()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = dense.tensor_shapes([4, 6, 5, 3])
    weights = rng.normal(size=len(dense.init_weights(shapes, 0)))
    masks = [(rng.random((7, width)) < 0.7) / 0.7 for width in (6, 5)]
    batch = rng.normal(2, 3, (7, 4)), rng.integers(3, size=7), masks

    def compute_loss(flat_weights):
        return training_loss(dense.tensors(flat_weights, shapes), *batch)

    expected = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    gradient = np.zeros_like(weights)
    dense.backpropagate(
        dense.tensors(weights, shapes), dense.tensors(gradient, shapes), *batch
    )
    np.testing.assert_allclose(gradient, expected, atol=1e-7)


def test_weight_updates_match_reference_adam():
    rng = np.random.default_rng(1)
    shapes = dense.tensor_shapes([4, 6, 5, 3])
    inputs = rng.normal(size=(20, 4))
    labels = rng.integers(3, size=20)
    weights = dense.init_weights(shapes, 1)
    state = dense.init_training_state(weights)
    first_moment = 0
    second_moment = 0
    for step in range(1, 6):
        state = dense.train_epoch(
            state, shapes, inputs, labels, dense.NetworkSettings(dropout=0), rng
        )
        gradient = np.zeros_like(weights)
        dense.backpropagate(
            dense.tensors(weights, shapes),
            dense.tensors(gradient, shapes),
            inputs,
            labels,
            [1, 1],
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            0.001
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-7)
        )
    np.testing.assert_allclose(dense.get_weights(state), weights, atol=1e-5)


def test_tree_aggregation_weights_shards_by_row_count(pairs):
    n_shards = FAN_IN + 3
    shapes = dense.tensor_shapes([27, *SMALL_SETTINGS.hidden, 10])
    settings = replace(
        SMALL_SETTINGS, shard_balance=pairs.count() / (n_shards - 0.5) ** 2
    )
    model = NetworkClassifier(settings).fit(pairs.selectExpr("*", "'fit' AS split"))

    pdf = (
        pairs.selectExpr("*", f"pmod(hash(row_id), {n_shards}) AS shard")
        .orderBy("row_id")
        .toPandas()
    )
    initial_state = dense.init_training_state(
        dense.init_weights(shapes, SMALL_SETTINGS.seed)
    )
    states = []
    sizes = []
    for shard, shard_pdf in pdf.groupby("shard"):
        rng = np.random.default_rng([SMALL_SETTINGS.seed, 1, shard])
        states.append(
            dense.train_epoch(
                initial_state,
                shapes,
                np.vstack(shard_pdf.features),
                shard_pdf.label.to_numpy(int),
                SMALL_SETTINGS,
                rng,
            )
        )
        sizes.append(len(shard_pdf))
    np.testing.assert_allclose(
        model.weights,
        dense.get_weights(np.average(states, axis=0, weights=sizes)),
        atol=1e-6,
    )


def test_history_matches_evaluation_and_training_uses_only_fit_split(spark, pairs):
    model, split_df = fit_network(pairs, replace(SMALL_SETTINGS, epochs=12))
    for split in ("fit", "validation"):
        history_df = (
            model.history(spark)
            .where(f"epoch = 12 AND split = '{split}'")
            .drop("epoch", "split")
        )
        assert_rows_equal(
            history_df,
            evaluate(model.score_pairs(split_df.where(f"split = '{split}'"))).drop(
                "n_correct"
            ),
        )
    fit_only_model = NetworkClassifier(replace(SMALL_SETTINGS, epochs=12)).fit(
        split_df.where("split = 'fit'").repartition(3)
    )
    np.testing.assert_array_equal(fit_only_model.weights, model.weights)


def test_shard_cache_eviction_does_not_change_weights(spark, pairs, monkeypatch):
    fit_df = pairs.selectExpr("*", "'fit' AS split")
    settings = replace(SMALL_SETTINGS, epochs=12)
    baseline_model = NetworkClassifier(settings).fit(fit_df)
    original_run = network_training._run_and_average

    def unpersist_and_run(job, shards_df, n_shards):
        shards_df.unpersist(blocking=True)
        return original_run(job, shards_df, n_shards)

    monkeypatch.setattr(network_training, "_run_and_average", unpersist_and_run)
    np.testing.assert_array_equal(
        NetworkClassifier(settings).fit(fit_df).weights, baseline_model.weights
    )


def test_trained_network_is_accurate_on_test_split(spark, small_data):
    pdf = network.train_network(spark, small_data).toPandas()
    assert Counter(pdf.split) == Counter(
        preparation.exact_holdout_split(spark, small_data).toPandas().split
    )
    is_correct = pdf.prediction == pdf.label
    assert is_correct[pdf.split == "test"].mean() >= 0.8
    assert (
        (pdf.p_label >= 0) & (pdf.p_label <= pdf.confidence) & (pdf.confidence <= 1)
    ).all()
    assert (pdf.p_label == pdf.confidence)[is_correct].all()


def test_training_is_deterministic_across_file_and_core_counts(spark, pairs, tmp_path):
    def fit_weights(n_files: int, n_cores: int) -> np.ndarray:
        reloaded_df = round_trip_parquet(pairs, tmp_path, n_files)
        with core_count(spark, n_cores):
            return fit_network(
                reloaded_df, replace(SMALL_SETTINGS, epochs=3, shard_balance=32)
            )[0].weights

    np.testing.assert_array_equal(fit_weights(1, 2), fit_weights(5, 13))


def test_learning_curve(curve):
    assert set(curve) == {
        (epoch, split) for epoch in range(1, 101) for split in ("fit", "validation")
    }
    assert curve[100, "fit"].loss < curve[1, "fit"].loss / 5
    assert curve[100, "validation"].accuracy >= 0.8


def test_early_stopping_matches_full_run_and_stops_five_epochs_after_best(
    spark, small_data, curve
):
    rows = network.network_early_stopping(spark, small_data).orderBy("epoch").collect()
    best = min(rows, key=lambda row: row.validation_loss)
    assert [row.epoch for row in rows] == list(range(1, best.epoch + 6))
    assert [row for row in rows if row.is_best] == [best]
    assert best.validation_accuracy >= 0.8
    assert [row.validation_loss for row in rows] == [
        curve[row.epoch, "validation"].loss for row in rows
    ]
    assert [row.fit_loss for row in rows] == [
        curve[row.epoch, "fit"].loss for row in rows
    ]


def test_early_stopping_restores_best_weights(pairs):
    model, split_df = fit_network(
        pairs, dense.NetworkSettings(patience=2, learning_rate=0.02)
    )
    losses = [score.loss for score in model.scores if score.split == "validation"]
    assert len(losses) - 1 == model.best_epoch + 2
    assert evaluate(
        model.score_pairs(split_df.where("split = 'validation'"))
    ).first().loss == pytest.approx(min(losses))


def test_resumed_training_improves_saved_model(spark, small_data):
    history_df = network.network_resume_training(spark, small_data).orderBy("epoch")
    assert_rows_equal(
        history_df.where("epoch = 0").drop("epoch"),
        network.network_evaluate(spark, small_data).drop("n_correct"),
    )
    first, *_, last = epochs = history_df.collect()
    assert [row.epoch for row in epochs] == list(range(11))
    assert last.loss < first.loss
    assert last.accuracy >= 0.85


def test_resumed_run_matches_uninterrupted_run(
    spark, stored, pairs, tmp_path, monkeypatch
):
    def load_final_weights(run_name):
        return NetworkModel.from_table(
            spark.read.parquet(
                resolve_latest_path(spark, f"{tmp_path}/{run_name}/weights")
            )
        ).weights

    expected = collect_rows(
        resume_training(stored, pairs, f"{tmp_path}/unbroken", epochs=3)
    )
    original_save, saved_epochs = Progress.save, []

    def save_and_interrupt(progress, *args):
        original_save(progress, *args)
        saved_epochs.append(progress.epoch)
        if progress.epoch == 2:
            raise InterruptedError

    monkeypatch.setattr(Progress, "save", save_and_interrupt)
    with pytest.raises(InterruptedError):
        resume_training(stored, pairs, f"{tmp_path}/stopped", epochs=3)
    for _ in range(2):
        assert (
            collect_rows(
                resume_training(
                    stored, pairs.repartition(3), f"{tmp_path}/stopped", epochs=3
                )
            )
            == expected
        )
    assert saved_epochs == [1, 2, 3]
    np.testing.assert_array_equal(
        load_final_weights("stopped"), load_final_weights("unbroken")
    )


def test_outliers_get_finite_probabilities(spark, stored):
    features_df = create_dataframe(
        spark,
        "training_features",
        [(1, [1.7e308] * 27), (2, [-1e30] + [0.0] * 26), (3, None)],
    )
    high_outlier, low_outlier, null_row = (
        stored.transform(features_df).orderBy("row_id").collect()
    )
    assert (
        sum(high_outlier.probability)
        == sum(low_outlier.probability)
        == pytest.approx(1)
    )
    assert null_row.prediction is None


@pytest.mark.parametrize(
    "tensor, damage",
    [
        ("w2", lambda row: None),
        ("gamma", lambda row: None),
        ("w1", lambda row: {**row, "shape": row["shape"][::-1]}),
        ("b3", lambda row: {**row, "weights": row["weights"][1:]}),
        ("beta", lambda row: {**row, "weights": [None, *row["weights"][1:]]}),
    ],
)
def test_missing_or_malformed_tensor_raises(spark, small_data, tensor, damage):
    rows = [
        damage(row) if row["tensor"] == tensor else row
        for row in read_rows(small_data, "network_weights")
    ]
    with pytest.raises(ValueError, match=tensor):
        NetworkModel.from_table(
            create_dataframe(spark, "network_weights", filter(None, rows))
        )


def test_training_handles_empty_fit_split(spark, pairs):
    model, split_df = fit_network(
        pairs.orderBy("row_id").limit(1), replace(SMALL_SETTINGS, epochs=3)
    )
    assert [row.split for row in model.score_pairs(split_df).collect()] == ["test"]
    assert {score[2:] for score in model.scores} == {(0, None, None)}


@pytest.mark.parametrize("n_rows", [5, 64 * 32, 64 * 32 + 70])
def test_epoch_vectorizes_standardization_and_matches_per_batch_updates(
    n_rows, monkeypatch
):
    rng, shapes = np.random.default_rng(2), dense.tensor_shapes(
        [4, *SMALL_SETTINGS.hidden, 3]
    )
    inputs = rng.normal(2, 3, (n_rows, 4)).astype(np.float32)
    labels = rng.integers(3, size=n_rows)
    initial_state = dense.init_training_state(dense.init_weights(shapes, 2))
    expected_state, rng, keep_prob = (
        initial_state.astype(np.float32),
        np.random.default_rng(3),
        np.float32(0.7),
    )
    gradient = np.zeros_like(dense.get_weights(expected_state))
    params = dense.tensors(dense.get_weights(expected_state), shapes)
    grads = dense.tensors(gradient, shapes)
    for step, batch in enumerate(
        np.split(rng.permutation(n_rows), range(32, n_rows, 32)), 1
    ):
        masks = [
            (rng.random((len(batch), width), np.float32) < keep_prob) / keep_prob
            for width in SMALL_SETTINGS.hidden
        ]
        dense.backpropagate(params, grads, inputs[batch], labels[batch], masks)
        dense._adam_step(expected_state, gradient, step, SMALL_SETTINGS.learning_rate)
        expected_state[-1] = step

    calls = []
    original_standardize = dense._standardize
    monkeypatch.setattr(
        dense,
        "_standardize",
        lambda *args: calls.append(1) or original_standardize(*args),
    )
    actual_state = dense.train_epoch(
        initial_state, shapes, inputs, labels, SMALL_SETTINGS, np.random.default_rng(3)
    )
    np.testing.assert_array_equal(actual_state, expected_state)
    assert len(calls) <= 3
