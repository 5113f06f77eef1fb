"""Encode genres as class indices, map indices back to names, and build training targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.operators.features import filter_complete_rows
from timbrel.operators.joins import broadcast_if_small
from timbrel.operators.ordering import with_preceding_sum
from timbrel.runtime import create_local_dataframe
from timbrel.settings import TARGET_GENRE
from timbrel.sources.storage import materialize

MAX_CLASSES = 10_000


def build_label_dictionary(
    features: DataFrame, max_classes: int = MAX_CLASSES
) -> DataFrame:
    """Index the genres of the complete rows from 0 by descending frequency, breaking ties by code point.

    Up to ``max_classes`` genres are indexed on the driver; larger sets are indexed in parallel by range.
    """
    counts = (
        filter_complete_rows(features)
        .groupBy("genre")
        .agg(F.expr("count(*) AS n_rows"))
    )
    order = [F.desc("n_rows"), F.asc("genre")]
    top_genres = counts.orderBy(*order).take(max_classes + 1)
    if len(top_genres) <= max_classes:
        entries = (
            (genre, label, n_rows) for label, (genre, n_rows) in enumerate(top_genres)
        )
        return create_local_dataframe(
            features.sparkSession, entries, "genre string, label double, n_rows bigint"
        )
    ranked = with_preceding_sum(
        materialize(counts, "genres"), "label", "1", [], order, max_classes
    )
    return ranked.selectExpr("genre", "double(label) AS label", "n_rows")


def class_names(
    label_dictionary: DataFrame, max_classes: int = MAX_CLASSES
) -> list[str]:
    """Return the genres in label order, to store with a model. Raise if there are more than ``max_classes``."""
    entries = label_dictionary.select("label", "genre").take(max_classes + 1)
    if len(entries) > max_classes:
        raise ValueError(f"Cannot train a classifier on more than {max_classes} genres")
    return [genre for _, genre in sorted(entries)]


def with_label(df: DataFrame, label_dictionary: DataFrame) -> DataFrame:
    """Add each genre's class index as ``label``."""
    return df.join(
        broadcast_if_small(label_dictionary.select("genre", "label")), "genre"
    )


def detector_classes(target: str) -> list[str]:
    """Return the negative (0) and positive (1) class names of a one-vs-rest task."""
    return [f"not_{target}", target]


def one_vs_rest(df: DataFrame, target: str = TARGET_GENRE) -> DataFrame:
    """Set ``label`` to 1 if the genre exactly matches ``target`` and 0 otherwise, and add its ``class_name``."""
    is_target = F.col("genre") == target
    negative, _ = detector_classes(target)
    return df.withColumns(
        {
            "label": is_target.cast("int"),
            "class_name": F.when(is_target, target).otherwise(negative),
        }
    )


def with_class_names(
    predictions: DataFrame, label_names: DataFrame, how: str = "left"
) -> DataFrame:
    """Look up ``actual_name`` and ``predicted_name`` for each row's task; an inner join drops unmatched rows."""
    lookup = broadcast_if_small(label_names)
    actual = lookup.selectExpr("task", "label", "class_name AS actual_name")
    predicted = lookup.selectExpr(
        "task", "label AS prediction", "class_name AS predicted_name"
    )
    joined = predictions.join(actual, ["task", "label"], how).join(
        predicted, ["task", "prediction"], how
    )
    return joined.select(*predictions.columns, "actual_name", "predicted_name")


def one_hot_encode(labels: DataFrame) -> DataFrame:
    """Return one row per input row and class up to the maximum label, with ``indicator`` 1 for the true class.

    The input is scanned twice, so pass a materialized table.
    """
    max_label = labels.selectExpr("coalesce(int(max(label)), 0)").first()[0]
    return labels.selectExpr(
        "row_id", "label", f"explode(sequence(0, {max_label})) AS class_index"
    ).selectExpr("row_id", "class_index", "int(class_index = label) AS indicator")
