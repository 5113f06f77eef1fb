"""Queries that apply or train the neural network on ``training_features`` and ``training_labels``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbrel.functions.dense import NetworkSettings
from timbrel.functions.expressions import numbered_columns, array_to_columns
from timbrel.models.network import NetworkModel, evaluate, with_predicted_genre
from timbrel.operators.pairs import build_training_pairs, filter_valid_vectors
from timbrel.plans.neural import (
    resume_training,
    fit_network,
    load_training_set,
    train_and_test,
)
from timbrel.sources.storage import materialize, publish_table, create_scratch_dir
from timbrel.sources.tables import load, load_training_tables


def _load_network(spark: SparkSession, data_dir: str) -> NetworkModel:
    return NetworkModel.from_table(load(spark, data_dir, "network_weights"))


def _load_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_pairs(*load_training_tables(spark, data_dir))


def network_input_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored network's input normalization using the input table's mean and variance."""
    return _load_network(spark, data_dir).normalize_inputs(
        load(spark, data_dir, "training_features")
    )


def network_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored network's class probabilities and prediction for every valid feature vector."""
    network = _load_network(spark, data_dir)
    scored = network.transform(
        filter_valid_vectors(load(spark, data_dir, "training_features"), network.width)
    )
    return with_predicted_genre(
        scored, load(spark, data_dir, "label_names")
    ).selectExpr(
        "row_id",
        "prediction",
        "predicted_genre",
        *array_to_columns("probability", numbered_columns("p", network.n_classes)),
    )


def network_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored network's accuracy and cross-entropy on all feature-label pairs."""
    return evaluate(
        _load_network(spark, data_dir).score_pairs(
            _load_training_pairs(spark, data_dir)
        )
    )


def train_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new network on the fit split and score every feature-label pair."""
    training_set = load_training_set(*load_training_tables(spark, data_dir))
    return train_and_test(
        training_set, create_scratch_dir(spark, "network")
    ).predictions


def network_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new network and return its per-epoch loss and accuracy on the fit and validation splits."""
    network, _ = fit_network(
        materialize(_load_training_pairs(spark, data_dir), "pairs")
    )
    return network.history(spark).filter("epoch > 0")


def network_early_stopping(
    spark: SparkSession, data_dir: str, patience: int = 5
) -> DataFrame:
    """Train until validation loss has not improved for ``patience`` epochs, and save the best epoch's weights."""
    network, _ = fit_network(
        materialize(_load_training_pairs(spark, data_dir), "pairs"),
        NetworkSettings(patience=patience),
    )
    publish_table(network.to_table(spark), create_scratch_dir(spark, "weights"))
    return (
        network.history(spark)
        .filter("epoch > 0")
        .groupBy("epoch")
        .pivot("split", ["fit", "validation"])
        .agg(F.expr("max(loss) AS loss"), F.expr("max(accuracy) AS accuracy"))
        .selectExpr(
            "* EXCEPT (fit_accuracy)", f"epoch = {network.best_epoch} AS is_best"
        )
    )


def network_resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the stored network for ten more epochs, checkpointing after each."""
    network = _load_network(spark, data_dir)
    return resume_training(
        network,
        _load_training_pairs(spark, data_dir),
        create_scratch_dir(spark, "network"),
    )
