"""Join an exported feature matrix to its separately stored labels by key, never by row position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.functions.expressions import is_finite_array
from timbrel.schema import INPUT_WIDTH
from timbrel.settings import NUM_MAIN_GENRES


def vector_error_sql(width: int = INPUT_WIDTH) -> str:
    """Return SQL for the validation error of a ``features`` array; it evaluates to null for a valid array."""
    return f"""
        CASE
            WHEN NOT array_size(features) <=> {width} THEN 'bad_width'
            WHEN NOT {is_finite_array('features')} THEN 'bad_value'
        END"""


def filter_valid_vectors(features: DataFrame, width: int = INPUT_WIDTH) -> DataFrame:
    """Return the rows whose ``features`` array has exactly ``width`` elements, all finite."""
    return features.filter(f"{vector_error_sql(width)} IS NULL")


def validate_pairs(
    features: DataFrame,
    labels: DataFrame,
    width: int = INPUT_WIDTH,
    classes: int = NUM_MAIN_GENRES,
    how: str = "full",
) -> DataFrame:
    """Join features to labels on ``row_id`` and add a rejection ``reason``, which is null for valid pairs.

    Labels are aggregated to one row per id before the join, so heavily duplicated ids cannot skew it.
    An inner join drops the ids that appear in only one table.
    """
    label_summary = labels.groupBy("row_id").agg(
        F.expr("count(*) AS n_label_rows"),
        F.expr("min(label) + 0D AS label"),
        F.expr(
            "count(label) > 0 AND (count(label) < count(*) OR min(label) != max(label)) AS conflicting"
        ),
    )
    reason_sql = f"""
        CASE
            WHEN has_features IS NULL THEN 'no_features'
            WHEN n_label_rows IS NULL THEN 'no_label'
            WHEN conflicting THEN 'conflicting_labels'
            WHEN label IS NULL OR label != rint(label) OR label NOT BETWEEN 0 AND {classes - 1} THEN 'bad_label'
            ELSE fault
        END"""
    return (
        features.selectExpr(
            "row_id",
            "features",
            "true AS has_features",
            f"{vector_error_sql(width)} AS fault",
        )
        .join(label_summary, "row_id", how)
        .selectExpr(
            "row_id",
            "label",
            "features",
            f"{reason_sql} AS reason",
            "coalesce(n_label_rows, 0) AS n_label_rows",
        )
    )


def filter_valid_pairs(validation_results: DataFrame) -> DataFrame:
    """Return the ``row_id``, ``label`` and ``features`` of the rows that passed validation."""
    return validation_results.filter("reason IS NULL").select(
        "row_id", "label", "features"
    )


def build_training_pairs(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the training set from features and labels, for callers that do not need rejection reasons."""
    return filter_valid_pairs(validate_pairs(features, labels, how="inner"))


def filter_invalid_pairs(validation_results: DataFrame) -> DataFrame:
    """Return the ids that failed validation, with their rejection reasons."""
    return validation_results.filter("reason IS NOT NULL").select(
        "row_id", "reason", "n_label_rows"
    )
