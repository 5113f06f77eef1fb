"""Jobs that select or compare target genres for one-versus-rest detectors."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.models.boosting import (
    DEFAULT_BOOSTING,
    BoostingParams,
    fit_detector,
    fit_detectors,
)
from timbrel.models.dataset import FOREST_BALANCE_FACTOR, Dataset, held_for_fitting
from timbrel.models.forest import DEFAULT_FOREST, ForestSetting, fit_forest
from timbrel.operators.metrics import detection_aggregates, roc_auc
from timbrel.runtime import create_local_dataframe
from timbrel.settings import NUM_MAIN_GENRES
from timbrel.sources.storage import materialize


def detect_weakest_genre(
    dataset: Dataset,
    forest_params: ForestSetting = DEFAULT_FOREST,
    boosting_params: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Find the main genre with the forest's lowest test recall, and score every row with a detector for it."""
    with held_for_fitting(
        dataset.labelled.filter("split = 'train'"), FOREST_BALANCE_FACTOR
    ) as train_df:
        forest = fit_forest(train_df, dataset.classes, forest_params, dataset.seed)
    forest_predictions = forest.transform(dataset.labelled).selectExpr(
        "filename",
        "genre",
        "split",
        "predicted_genre AS forest_genre",
        "label",
        "inputs",
    )
    forest_predictions = materialize(forest_predictions, "verdicts")
    lowest_recall_row = (
        forest_predictions.filter(f"label < {NUM_MAIN_GENRES}")
        .groupBy("genre", "label")
        .agg(
            F.expr(
                "avg(int(forest_genre <=> genre)) FILTER (WHERE split = 'test') AS recall"
            )
        )
        .orderBy(F.asc_nulls_last("recall"), "label")
        .first()
    )
    target = lowest_recall_row.genre if lowest_recall_row else ""
    with held_for_fitting(forest_predictions.filter("split = 'train'")) as train_df:
        detector = fit_detector(train_df, target, boosting_params, dataset.seed)
    return (
        detector.transform(forest_predictions)
        .withColumns(
            {"target_genre": F.lit(target), "p_target": F.expr("probability[1]")}
        )
        .select(
            "filename", "genre", "split", "forest_genre", "target_genre", "p_target"
        )
        .selectExpr("*", "p_target > 0.5 AS detected")
    )


def _score_with_detectors(
    df: DataFrame, detectors: dict[str, PipelineModel]
) -> DataFrame:
    """Compute every detector's ``score`` for each row in a single scan, with its ``target_genre`` and 0/1 ``label``."""
    scored = df.selectExpr(
        "genre", "inputs", "CAST(array() AS array<double>) AS scores"
    )
    for detector in detectors.values():
        scored = detector.transform(scored)
        scored = scored.selectExpr(
            "genre", "inputs", "concat(scores, array(probability[1])) AS scores"
        )
    return (
        materialize(scored.drop("inputs"), "detections")
        .selectExpr("genre", "posexplode(scores) AS (target, score)")
        .withColumn(
            "target_genre",
            F.get(F.lit(list(detectors)).cast("array<string>"), "target"),
        )
        .selectExpr(
            "target_genre",
            "int(genre = target_genre) AS label",
            "int(score > 0.5) AS prediction",
            "score",
        )
    )


def compare_detectors(
    dataset: Dataset, params: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Fit a detector for each main genre on the same train/test split, and report each detector's test metrics."""
    targets = dataset.main_genres
    with held_for_fitting(dataset.rows.filter("split = 'train'")) as train_df:
        detectors = fit_detectors(train_df, targets, params, dataset.seed)
    predictions = _score_with_detectors(
        dataset.rows.filter("split = 'test'"), detectors
    )
    genre_counts = dataset.rows.groupBy(F.expr("genre AS target_genre")).agg(
        F.expr("count(*) AS n_positive")
    )
    return (
        create_local_dataframe(dataset.spark, zip(targets), "target_genre string")
        .join(genre_counts, "target_genre", "left")
        .join(
            predictions.groupBy("target_genre").agg(*detection_aggregates()),
            "target_genre",
            "left",
        )
        .join(
            roc_auc(predictions, ["target_genre"]).select("target_genre", "roc_auc"),
            "target_genre",
            "left",
        )
        .na.fill(0, ["n_positive", "tp", "fp", "fn", "tn"])
    )
