"""Jobs that train the neural genre classifier on an exported feature matrix and its labels."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from timbrel.functions.dense import NetworkSettings
from timbrel.models.network import NetworkModel, evaluate
from timbrel.models.network_training import (
    DEFAULT_NETWORK,
    NetworkClassifier,
    TrainedNetwork,
)
from timbrel.operators.pairs import (
    validate_pairs,
    filter_invalid_pairs,
    filter_valid_pairs,
)
from timbrel.operators.splits import split_exactly
from timbrel.runtime import log_table
from timbrel.schema import INPUT_WIDTH
from timbrel.settings import NUM_MAIN_GENRES
from timbrel.sources.storage import (
    materialize,
    publish_table,
    publishing,
    write_table,
    write_tables,
)
from timbrel.sources.training_export import TrainingExport

log = logging.getLogger(__name__)

EXTRA_EPOCHS = 10
PREDICTION_COLUMNS = ["row_id", "label", "split", "prediction", "confidence", "p_label"]


@dataclass(frozen=True)
class TrainingSet:
    """Valid feature-label pairs and the row IDs that failed validation."""

    pairs: DataFrame
    faults: DataFrame
    n_faults: int


@dataclass(frozen=True)
class NetworkRun:
    """A trained network with its published ``predictions`` for all pairs, training history and test scores."""

    network: TrainedNetwork
    predictions: DataFrame
    history: DataFrame
    test_scores: DataFrame


def load_training_set(
    features: DataFrame,
    labels: DataFrame,
    n_features: int = INPUT_WIDTH,
    n_classes: int = NUM_MAIN_GENRES,
) -> TrainingSet:
    """Join features to labels, materialize the result, and log the number of row IDs without a valid pair."""
    validated = materialize(
        validate_pairs(features, labels, n_features, n_classes), "pairs"
    )
    invalid_pairs = filter_invalid_pairs(validated)
    training_set = TrainingSet(
        filter_valid_pairs(validated), invalid_pairs, invalid_pairs.count()
    )
    if training_set.n_faults:
        log.warning("Set aside %d row ids that form no pair", training_set.n_faults)
    return training_set


def load_export(spark: SparkSession, path: str) -> TrainingSet:
    """Load a training set from an export's feature and label CSVs, using all classes in its label dictionary."""
    export = TrainingExport(spark, path)
    return load_training_set(
        export.features(), export.labels(), export.width, export.dictionary().count()
    )


def fit_network(
    pairs: DataFrame, settings: NetworkSettings = DEFAULT_NETWORK
) -> tuple[TrainedNetwork, DataFrame]:
    """Assign pairs to exact-size splits, train on the ``fit`` split, and return the network and the split rows."""
    split_df = materialize(split_exactly(pairs, seed=settings.seed), "splits")
    return NetworkClassifier(settings).fit(split_df), split_df


def train_and_test(
    training_set: TrainingSet, output: str, settings: NetworkSettings = DEFAULT_NETWORK
) -> NetworkRun:
    """Train a network and publish its ``weights``, ``history``, ``predictions``, ``test_scores`` and ``faults``."""
    spark = training_set.pairs.sparkSession
    network, split_df = fit_network(training_set.pairs, settings)
    with publishing(spark, output) as output_dir:
        tables = write_tables(
            output_dir,
            predictions=network.score_pairs(split_df).select(*PREDICTION_COLUMNS),
            history=network.history(spark).filter("epoch > 0"),
            weights=network.to_table(spark),
            faults=training_set.faults,
        )
        test_scores = write_table(
            evaluate(tables["predictions"].filter("split = 'test'")),
            f"{output_dir}/test_scores",
        )
    log_table(log, "Network on test rows", test_scores)
    return NetworkRun(network, tables["predictions"], tables["history"], test_scores)


def resume_training(
    network: NetworkModel,
    pairs: DataFrame,
    output: str,
    epochs: int = EXTRA_EPOCHS,
    settings: NetworkSettings = DEFAULT_NETWORK,
) -> DataFrame:
    """Continue training a saved network on all pairs, and return its loss and accuracy per epoch, from epoch 0.

    State is checkpointed to ``<output>/progress`` after every epoch, so a rerun can resume.
    The final weights are written to ``<output>/weights``.
    """
    spark = pairs.sparkSession
    classifier = NetworkClassifier(
        replace(settings, epochs=epochs), start=network, checkpoint=f"{output}/progress"
    )
    trained = classifier.fit(pairs.selectExpr("*", "'fit' AS split"))
    publish_table(trained.to_table(spark), f"{output}/weights")
    return trained.history(spark).filter("split = 'fit'").drop("split")
