"""Restartable pipeline that trains and evaluates three models from raw audio."""

import logging
import posixpath
import zlib
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbrel.functions.dense import NetworkSettings
from timbrel.models.boosting import DEFAULT_BOOSTING, BoostingParams
from timbrel.models.dataset import Dataset
from timbrel.models.forest import DEFAULT_GRID, ForestSetting
from timbrel.models.network_training import DEFAULT_NETWORK
from timbrel.operators.metrics import compare_models, count_confusions
from timbrel.operators.profile import preview_profile, profile_genres
from timbrel.plans.extraction import FeatureStore
from timbrel.plans.neural import load_export, train_and_test
from timbrel.plans.training import (
    BOOSTING,
    FOREST,
    export_training_set,
    train_detector,
    train_forest,
    with_headline_score,
)
from timbrel.runtime import log_table, run_concurrently, create_local_dataframe
from timbrel.settings import TARGET_GENRE
from timbrel.sources.corpus import Corpus
from timbrel.sources.feature_csv import publish_feature_csv, read_feature_csv
from timbrel.sources.storage import (
    resolve_latest_path,
    is_published,
    materialize,
    publish_table,
)

log = logging.getLogger(__name__)

NETWORK = "neural_network"


def _load_holdout_scores(
    spark: SparkSession, folder: str, tasks: dict[str, str]
) -> DataFrame:
    """Compute each model's holdout score from its published predictions; null if it has no test or no training rows."""
    predictions = reduce(
        DataFrame.unionByName,
        (
            spark.read.parquet(
                resolve_latest_path(spark, f"{folder}/{model}/predictions")
            ).selectExpr(
                f"'{model}' AS model", "split", "double(label) AS label", "prediction"
            )
            for model in tasks
        ),
    )
    split_stats = predictions.groupBy("model").agg(
        F.expr("count(*) AS n_clips"),
        F.expr("count_if(split = 'test') AS n_test"),
        F.expr("any(split IN ('train', 'fit')) AS is_trained"),
    )
    scores = compare_models(
        count_confusions(predictions.filter("split = 'test'"), ["model"]), ["model"]
    )
    models = create_local_dataframe(spark, tasks.items(), "model string, task string")
    return (
        with_headline_score(
            models.join(split_stats, "model", "left").join(scores, "model", "left")
        )
        .na.fill(0, ["n_clips", "n_test", "n_correct"])
        .selectExpr(
            "model",
            "task",
            "metric",
            "n_clips",
            "n_test",
            "n_correct",
            "IF(is_trained, score, NULL) AS score",
        )
    )


def compare_from_audio(
    spark: SparkSession,
    corpus: Corpus,
    output: str,
    target: str = TARGET_GENRE,
    forest_grid: Sequence[ForestSetting] = DEFAULT_GRID,
    boosting_grid: Sequence[BoostingParams] = (DEFAULT_BOOSTING,),
    network_settings: NetworkSettings = DEFAULT_NETWORK,
) -> DataFrame:
    """Extract features, train the forest, the detector and the network, and return their holdout scores.

    Every stage publishes its output, and reruns skip stages that are already published. Outputs are keyed by
    feature store version and a hash of the settings, so changing the corpus or a grid trains new models.
    """
    store = FeatureStore(spark, output)
    store.sync_corpus(corpus)
    settings_hash = zlib.crc32(
        repr(
            (target, tuple(forest_grid), tuple(boosting_grid), network_settings)
        ).encode()
    )
    run_dir = f"{output}/runs/{posixpath.basename(resolve_latest_path(spark, store.table.path))}-{settings_hash:08x}"

    def run_stage(name: str, stage_func: Callable[[str], object]) -> str:
        path = f"{run_dir}/{name}"
        if is_published(spark, path):
            log.info("Stage %s is already finished", name)
        else:
            stage_func(path)
        return path

    run_stage("quarantine", partial(publish_table, store.quarantine()))
    features_path = run_stage(
        "features", partial(publish_feature_csv, store.features())
    )
    dataset = Dataset(materialize(read_feature_csv(spark, features_path), "features"))

    def report_profile(path: str) -> None:
        log_table(
            log,
            "Largest genres",
            preview_profile(publish_table(profile_genres(dataset.features), path)),
        )

    def train_network(path: str) -> None:
        export_path = run_stage("export", partial(export_training_set, dataset))
        train_and_test(load_export(spark, export_path), path, network_settings)

    stages = {
        "profile": report_profile,
        FOREST: partial(train_forest, dataset, grid=forest_grid),
        BOOSTING: partial(train_detector, dataset, target=target, grid=boosting_grid),
        NETWORK: train_network,
    }
    run_concurrently(
        spark,
        (partial(run_stage, name, stage_func) for name, stage_func in stages.items()),
    )
    scores = _load_holdout_scores(
        spark, run_dir, {FOREST: "genre", BOOSTING: target, NETWORK: "genre"}
    )
    return spark.read.schema(scores.schema).parquet(
        resolve_latest_path(
            spark, run_stage("comparison", partial(publish_table, scores))
        )
    )
