"""Queries that train and apply the tree models and the linear baseline."""

from pyspark.sql import DataFrame, SparkSession

from timbrel.models.boosting import boosting_history, fit_detector, validate_detector
from timbrel.models.classifier import publish_classifier
from timbrel.models.dataset import FOREST_BALANCE_FACTOR, Dataset, held_for_fitting
from timbrel.models.forest import feature_importance, fit_forest, tune_forest
from timbrel.models.linear import fit_logistic
from timbrel.operators.labels import one_vs_rest
from timbrel.plans.comparison import compare_from_audio
from timbrel.plans.detection import compare_detectors, detect_weakest_genre
from timbrel.plans.extraction import FeatureStore
from timbrel.plans.scoring import classify_features, classify_uploads, publish_forest
from timbrel.plans.training import analyse_feature_files, train_detector, train_forest
from timbrel.settings import TARGET_GENRE
from timbrel.sources.corpus import load_corpus
from timbrel.sources.feature_csv import parse_lines
from timbrel.sources.storage import create_scratch_dir
from timbrel.sources.tables import load

GENRE_PREDICTION_COLUMNS = [
    "filename",
    "genre",
    "label",
    "split",
    "prediction",
    "predicted_genre",
    "confidence",
]


def _load_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return Dataset(load(spark, data_dir, "clip_features"))


def forest_genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every row's genre with a random forest tuned and fitted on the training split."""
    run = train_forest(
        _load_dataset(spark, data_dir), create_scratch_dir(spark, "forest")
    )
    best_params = run.tuned.setting
    return run.predictions.selectExpr(
        *GENRE_PREDICTION_COLUMNS,
        f"{best_params.num_trees} AS num_trees",
        f"{best_params.max_depth} AS max_depth",
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search random forest hyperparameters and return each combination's accuracy per fold.

    The best model is refitted on the full training split and saved.
    """
    dataset = _load_dataset(spark, data_dir)
    with held_for_fitting(
        dataset.labelled.filter("split = 'train'"), FOREST_BALANCE_FACTOR
    ) as train_df:
        tuned = tune_forest(train_df, dataset.classes)
    publish_classifier(spark, tuned.model, create_scratch_dir(spark, "forest"))
    return tuned.validation


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest genre classifier and return its feature importances."""
    dataset = _load_dataset(spark, data_dir)
    with held_for_fitting(dataset.labelled, FOREST_BALANCE_FACTOR) as labelled_df:
        return feature_importance(spark, fit_forest(labelled_df, dataset.classes))


def score_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on the feature table, then reload it to classify raw feature CSV rows."""
    model_path = create_scratch_dir(spark, "forest")
    publish_forest(load(spark, data_dir, "clip_features"), model_path)
    predictions = classify_features(
        parse_lines(load(spark, data_dir, "feature_csv_lines")), model_path
    )
    return predictions.select(
        "source_file", "line_no", "filename", "genre", "predicted_genre", "confidence"
    )


def classify_uploaded_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on the corpus, then reload it to classify uploaded audio by genre."""
    output_dir = create_scratch_dir(spark, "classification")
    store = FeatureStore(spark, output_dir)
    store.sync_corpus(load_corpus(spark, data_dir))
    publish_forest(store.features(), f"{output_dir}/forest")
    return classify_uploads(
        load(spark, data_dir, "audio_uploads"),
        f"{output_dir}/forest",
        f"{output_dir}/uploads",
    )


def boosted_disco_detector(
    spark: SparkSession, data_dir: str, target: str = TARGET_GENRE
) -> DataFrame:
    """Predict every row's target genre probability with gradient-boosted trees fitted on the training split."""
    run = train_detector(
        _load_dataset(spark, data_dir), create_scratch_dir(spark, "detector"), target
    )
    predictions = run.predictions.selectExpr(
        "filename", "genre", "label", "split", "probability[1] AS p", "prediction"
    )
    return predictions.withColumnsRenamed(
        {"label": f"label_{target}", "p": f"p_{target}"}
    )


def boosted_cross_validation(
    spark: SparkSession, data_dir: str, target: str = TARGET_GENRE
) -> DataFrame:
    """Cross-validate the detector and return confusion matrix counts and weighted F1 per fold."""
    with held_for_fitting(
        _load_dataset(spark, data_dir).rows.filter("split = 'train'")
    ) as train_df:
        _, report = validate_detector(train_df, target)
    return report.select(
        "fold", "tp", "fp", "fn", "tn", "weighted_f1", "mean_weighted_f1"
    )


def boosting_round_history(
    spark: SparkSession, data_dir: str, target: str = TARGET_GENRE
) -> DataFrame:
    """Return the detector's loss and accuracy after each boosting round, to help choose the number of trees."""
    dataset = _load_dataset(spark, data_dir)
    with held_for_fitting(dataset.rows.filter("split = 'train'")) as train_df:
        detector = fit_detector(train_df, target)
    return boosting_history(detector, one_vs_rest(dataset.rows, target))


def weakest_genre_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with a detector for the random forest's worst-performing genre."""
    return detect_weakest_genre(_load_dataset(spark, data_dir))


def boosted_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a one-vs-rest detector for each of the ten main genres."""
    return compare_detectors(_load_dataset(spark, data_dir))


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every row's genre with a logistic regression model fitted on the training split."""
    dataset = _load_dataset(spark, data_dir)
    with held_for_fitting(dataset.labelled.filter("split = 'train'")) as train_df:
        classifier = fit_logistic(train_df, dataset.classes)
    return classifier.transform(dataset.labelled).select(*GENRE_PREDICTION_COLUMNS)


def train_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on raw feature files and return both models' test confusion matrices and metrics."""
    return analyse_feature_files(
        load(spark, data_dir, "feature_csv_lines"),
        create_scratch_dir(spark, "tree-models"),
    )


def audio_to_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest, detector and network from the raw corpus and return their holdout metrics."""
    return compare_from_audio(
        spark, load_corpus(spark, data_dir), create_scratch_dir(spark, "comparison")
    )
