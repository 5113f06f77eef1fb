"""Jobs that tune, test and publish the tree models, and export the training set."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.models.boosting import DEFAULT_BOOSTING, BoostingParams, tune_detector
from timbrel.models.classifier import save_classifier, get_scaler
from timbrel.models.dataset import FOREST_BALANCE_FACTOR, Dataset, held_for_fitting
from timbrel.models.forest import DEFAULT_GRID, ForestSetting, tune_forest
from timbrel.models.tuning import TuningResult
from timbrel.operators.features import IS_TRAINABLE, filter_trainable_rows
from timbrel.operators.inputs import fit_scaler
from timbrel.operators.labels import detector_classes, one_vs_rest
from timbrel.operators.metrics import (
    compare_models,
    count_confusions,
    full_confusion_matrix,
    square_confusion_matrix,
)
from timbrel.operators.profile import preview_profile, profile_genres
from timbrel.runtime import log_table, run_concurrently, create_local_dataframe
from timbrel.schema import TABLE_SCHEMAS
from timbrel.settings import TARGET_GENRE
from timbrel.sources.feature_csv import find_malformed_lines, parse_lines
from timbrel.sources.storage import publishing, write_table, write_tables
from timbrel.sources.training_export import TrainingExport, publish_export

log = logging.getLogger(__name__)

FOREST = "random_forest"
BOOSTING = "boosted_trees"
SCORE_DECIMALS = 3


@dataclass(frozen=True)
class ModelRun:
    """A tuned model with its ``predictions`` for all rows and its test set metrics."""

    tuned: TuningResult
    predictions: DataFrame
    test_scores: DataFrame
    confusion: DataFrame


def _publish_run(
    model_name: str,
    task: str,
    classes: Sequence[str],
    tuned: TuningResult,
    df: DataFrame,
    output: str,
) -> ModelRun:
    """Publish a ``model`` with its ``validation``, ``predictions``, ``test_scores`` and ``confusion`` tables."""
    spark = df.sparkSession
    columns = [
        "filename",
        "genre",
        "label",
        "split",
        "prediction",
        "predicted_genre",
        "confidence",
        "probability",
    ]
    label_names = create_local_dataframe(
        spark,
        ((task, *entry) for entry in enumerate(classes)),
        TABLE_SCHEMAS["label_names"],
    )
    with publishing(spark, output) as output_dir:
        write_predictions = partial(
            write_table,
            tuned.model.transform(df).select(*columns),
            f"{output_dir}/predictions",
        )
        predictions, _ = run_concurrently(
            spark,
            [
                write_predictions,
                partial(save_classifier, spark, tuned.model, output_dir),
            ],
        )
        # Null out training labels instead of dropping the rows, so an empty test set still yields a confusion matrix.
        test_label = F.expr("IF(split = 'test', label, NULL)")
        eval_df = predictions.withColumns(
            {"model": F.lit(model_name), "task": F.lit(task), "label": test_label}
        )
        reports = write_tables(
            output_dir,
            validation=tuned.validation,
            test_scores=compare_models(count_confusions(eval_df)),
            confusion=full_confusion_matrix(eval_df, label_names),
        )
    log_table(
        log, f"Validation of the best {model_name}", tuned.validation.filter("is_best")
    )
    log_table(log, "Scores on test rows", reports["test_scores"])
    if log.isEnabledFor(logging.INFO):
        log_table(
            log,
            "Confusion on test rows",
            square_confusion_matrix(reports["confusion"], task),
        )
    return ModelRun(tuned, predictions, reports["test_scores"], reports["confusion"])


def train_forest(
    dataset: Dataset, output: str, grid: Sequence[ForestSetting] = DEFAULT_GRID
) -> ModelRun:
    """Tune the random forest on the training split only, then score all rows and publish the run."""
    with held_for_fitting(
        dataset.labelled.filter("split = 'train'"), FOREST_BALANCE_FACTOR
    ) as train_df:
        tuned = tune_forest(
            train_df, dataset.classes, grid, dataset.folds, dataset.seed
        )
    return _publish_run(
        FOREST, "genre", dataset.classes, tuned, dataset.labelled, output
    )


def train_detector(
    dataset: Dataset,
    output: str,
    target: str = TARGET_GENRE,
    grid: Sequence[BoostingParams] = (DEFAULT_BOOSTING,),
) -> ModelRun:
    """Tune a one-vs-rest ``target`` detector on the training split only, then score all rows and publish the run."""
    with held_for_fitting(dataset.rows.filter("split = 'train'")) as train_df:
        tuned = tune_detector(train_df, target, grid, dataset.folds, dataset.seed)
    return _publish_run(
        BOOSTING,
        target,
        detector_classes(target),
        tuned,
        one_vs_rest(dataset.rows, target),
        output,
    )


def export_training_set(
    dataset: Dataset, output: str, scaler: StandardScalerModel | None = None
) -> TrainingExport:
    """Export scaled features and labels for all rows, fitting a scaler on the training split if none is given."""
    scaler = scaler or fit_scaler(dataset.rows.filter("split = 'train'"))
    return publish_export(
        scaler.transform(dataset.labelled), dataset.dictionary, output
    )


def with_headline_score(scores: DataFrame) -> DataFrame:
    """Add the ``metric`` that each model is tuned for and its rounded ``score``.

    Detectors use weighted F1, because always predicting the negative class already gives high accuracy.
    """
    return scores.selectExpr(
        "*",
        f"IF(model = '{BOOSTING}', 'weighted_f1', 'accuracy') AS metric",
        f"round(IF(model = '{BOOSTING}', weighted_f1, accuracy), {SCORE_DECIMALS}) AS score",
    )


def analyse_feature_files(
    lines: DataFrame,
    output: str,
    target: str = TARGET_GENRE,
    forest_grid: Sequence[ForestSetting] = DEFAULT_GRID,
    boosting_grid: Sequence[BoostingParams] = (DEFAULT_BOOSTING,),
) -> DataFrame:
    """Build a genre profile, a tuned forest and detector, and a training export from CSV lines; publish them together.

    Returns every cell of both test confusion matrices, with each model's score.
    """
    spark = lines.sparkSession
    with publishing(spark, output) as output_dir:
        features = write_tables(
            output_dir,
            features=parse_lines(lines),
            quarantine=find_malformed_lines(lines),
        )["features"]
        untrainable_df = features.filter(f"({IS_TRAINABLE}) IS NOT TRUE")
        reports = write_tables(
            output_dir, profile=profile_genres(features), unusable=untrainable_df
        )
        log_table(log, "Largest genres", preview_profile(reports["profile"]))
        dataset = Dataset(filter_trainable_rows(features))
        jobs = [
            partial(train_forest, dataset, f"{output_dir}/{FOREST}", forest_grid),
            partial(
                train_detector,
                dataset,
                f"{output_dir}/{BOOSTING}",
                target,
                boosting_grid,
            ),
        ]
        forest_run, detector_run = run_concurrently(spark, jobs)
        export_training_set(
            dataset, f"{output_dir}/export", get_scaler(forest_run.tuned.model)
        )
    confusion_cells = forest_run.confusion.unionByName(detector_run.confusion)
    scores = forest_run.test_scores.unionByName(detector_run.test_scores)
    return with_headline_score(
        confusion_cells.join(scores, ["model", "task"], "left")
    ).selectExpr(
        "model",
        "actual_name AS actual",
        "predicted_name AS predicted",
        "n",
        f"{dataset.rows.count()}L AS input_rows",
        "metric",
        "score",
    )
