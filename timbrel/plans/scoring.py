"""Train the random forest genre classifier and run batch inference on new feature rows or audio."""

from pyspark.sql import DataFrame

from timbrel.models.classifier import load_classifier, publish_classifier
from timbrel.models.dataset import FOREST_BALANCE_FACTOR, Dataset, held_for_fitting
from timbrel.models.forest import DEFAULT_FOREST, ForestSetting, fit_forest
from timbrel.operators.clips import (
    REJECT_COLUMNS,
    inspect_clips,
    filter_rejected_clips,
    select_uploaded_clips,
)
from timbrel.operators.descriptors import describe_clips
from timbrel.operators.features import IS_SCORABLE
from timbrel.runtime import ensure_parallelism
from timbrel.settings import DEFAULT_AUDIO, AudioSettings
from timbrel.sources.storage import materialize, publishing, write_tables


def publish_forest(
    features: DataFrame, model_path: str, params: ForestSetting = DEFAULT_FOREST
) -> None:
    """Fit a random forest on all trainable rows and save it with its scaler and label dictionary."""
    dataset = Dataset(features)
    with held_for_fitting(dataset.labelled, FOREST_BALANCE_FACTOR) as train_df:
        forest = fit_forest(train_df, dataset.classes, params, dataset.seed)
    publish_classifier(dataset.spark, forest, model_path)


def classify_features(features: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's ``predicted_genre`` and ``confidence`` to the rows whose descriptors are all finite."""
    scored = load_classifier(features.sparkSession, model_path).transform(
        features.filter(IS_SCORABLE)
    )
    return scored.selectExpr(*features.columns, "predicted_genre", "confidence")


def classify_uploads(
    uploads: DataFrame,
    model_path: str,
    output: str,
    settings: AudioSettings = DEFAULT_AUDIO,
) -> DataFrame:
    """Classify uploads using only their audio; publish ``predictions`` and a ``quarantine`` of unreadable uploads."""
    keys = ["upload_id", *REJECT_COLUMNS]
    clips = inspect_clips(
        select_uploaded_clips(
            ensure_parallelism(uploads).filter("content IS NOT NULL")
        ),
        settings,
    )
    features = materialize(
        describe_clips(clips, keys=keys, settings=settings, copies=True), "uploads"
    )
    predictions = classify_features(features, model_path)
    with publishing(uploads.sparkSession, output) as output_dir:
        tables = write_tables(
            output_dir,
            predictions=predictions.select(
                "upload_id", "clip_id", "genre", "predicted_genre", "confidence"
            ),
            quarantine=filter_rejected_clips(features).select(*keys),
        )
    return tables["predictions"]
