"""Model evaluation queries on the ``prediction_log`` and ``label_names`` tables."""

from pyspark.sql import DataFrame, SparkSession

from timbrel.operators import metrics
from timbrel.operators.labels import with_class_names
from timbrel.settings import TARGET_GENRE
from timbrel.sources.tables import load


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_confusions(load(spark, data_dir, "prediction_log"))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction with its actual and predicted class names."""
    predictions = load(spark, data_dir, "prediction_log").drop(
        "probability", "scored_at"
    )
    return with_class_names(predictions, load(spark, data_dir, "label_names"))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's (label, prediction) pairs, ordered by class index."""
    return metrics.order_confusions(_load_confusion_counts(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of each model's confusion matrix, with class names."""
    return metrics.full_confusion_matrix(
        load(spark, data_dir, "prediction_log"), load(spark, data_dir, "label_names")
    )


def genre_confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the genre models' confusion matrices into square tables."""
    return metrics.square_confusion_matrix(confusion_matrix(spark, data_dir), "genre")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each model."""
    return metrics.classification_report(
        _load_confusion_counts(spark, data_dir), load(spark, data_dir, "label_names")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's accuracy and weighted F1 with the majority-class baseline."""
    return metrics.compare_models(_load_confusion_counts(spark, data_dir)).drop(
        "n_correct"
    )


def weakest_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's lowest-recall genre and the genre it is most often misclassified as."""
    return metrics.weakest_classes(
        _load_confusion_counts(spark, data_dir), load(spark, data_dir, "label_names")
    )


def model_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss (cross-entropy) from its logged probabilities."""
    return metrics.log_loss(load(spark, data_dir, "prediction_log"))


def detector_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's ROC AUC for the target genre."""
    return metrics.roc_auc(
        metrics.detector_scores(load(spark, data_dir, "prediction_log"), TARGET_GENRE),
        ["model"],
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement on the clips scored by both models."""
    return metrics.agreement(load(spark, data_dir, "prediction_log"))


def approx_scored_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct clip count per model and predicted class."""
    return metrics.clips_per_class(
        load(spark, data_dir, "prediction_log"), load(spark, data_dir, "label_names")
    )
