"""Queries that prepare training data: labels, model inputs, splits, CSV export and feature-label joins."""

from pyspark.sql import DataFrame, SparkSession

from timbrel.functions.expressions import numbered_columns, array_to_columns
from timbrel.models.dataset import Dataset
from timbrel.operators.features import filter_complete_rows, filter_trainable_rows
from timbrel.operators.inputs import (
    INPUT_COLUMNS,
    assemble_inputs,
    fit_scaler,
    scaling_table,
    expand_vector,
    with_input_columns,
)
from timbrel.operators.labels import (
    build_label_dictionary,
    one_hot_encode,
    one_vs_rest,
    with_label,
)
from timbrel.operators.pairs import (
    validate_pairs,
    build_training_pairs,
    filter_invalid_pairs,
)
from timbrel.operators.splits import split_clips, split_exactly
from timbrel.plans import neural, training
from timbrel.schema import INPUT_WIDTH
from timbrel.settings import NUM_MAIN_GENRES, TARGET_GENRE
from timbrel.sources.storage import materialize, create_scratch_dir
from timbrel.sources.tables import load, load_training_tables


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label dictionary with each genre's class index and row count."""
    return build_label_dictionary(load(spark, data_dir, "clip_features"))


def one_vs_rest_label(
    spark: SparkSession, data_dir: str, target: str = TARGET_GENRE
) -> DataFrame:
    """Assign each complete row a one-vs-rest label for the target genre."""
    labelled = one_vs_rest(
        filter_complete_rows(load(spark, data_dir, "clip_features")), target
    )
    return labelled.select(
        "filename", "genre", "label", "class_name"
    ).withColumnRenamed("label", f"label_{target}")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trainable row's class index and 27 unscaled inputs, in the order all models use."""
    features = load(spark, data_dir, "clip_features")
    assembled = with_input_columns(
        assemble_inputs(
            with_label(
                filter_trainable_rows(features), build_label_dictionary(features)
            )
        )
    )
    return assembled.selectExpr("filename", "genre", "label", *INPUT_COLUMNS)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the 27 inputs to zero mean and unit variance, and save the scaler for reuse on other data."""
    assembled = assemble_inputs(
        filter_trainable_rows(load(spark, data_dir, "clip_features"))
    )
    scaler = fit_scaler(assembled)
    scaler.save(f"{create_scratch_dir(spark, 'scaling')}/scaler")
    return expand_vector(
        scaler.transform(assembled).select("filename", "genre", "features"),
        "features",
        INPUT_COLUMNS,
    )


def training_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation used to scale each model input from the training split."""
    return scaling_table(
        Dataset(load(spark, data_dir, "clip_features")).rows.filter("split = 'train'")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign trainable rows to a reproducible 80/20 train/test split and to validation folds."""
    return split_clips(
        filter_trainable_rows(load(spark, data_dir, "clip_features")).select(
            "filename", "genre"
        )
    )


def export_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export scaled inputs and labels as two CSV datasets, and return the exported rows."""
    dataset = Dataset(load(spark, data_dir, "clip_features"))
    export = training.export_training_set(dataset, create_scratch_dir(spark, "export"))
    joined = (
        export.clips().join(export.labels(), "row_id").join(export.features(), "row_id")
    )
    return joined.selectExpr(
        "* EXCEPT (features)", *array_to_columns("features", INPUT_COLUMNS)
    )


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table to CSV and read it back as the feature-label pairs the network trains on."""
    output_dir = create_scratch_dir(spark, "export")
    training.export_training_set(
        Dataset(load(spark, data_dir, "clip_features")), output_dir
    )
    return neural.load_export(spark, output_dir).pairs.selectExpr(
        "row_id", "label", *array_to_columns("features", INPUT_COLUMNS)
    )


def pair_features_labels(
    spark: SparkSession,
    data_dir: str,
    width: int = INPUT_WIDTH,
    n_classes: int = NUM_MAIN_GENRES,
) -> DataFrame:
    """Join features and labels into a validated training set, and log the number of rejected row IDs."""
    pairs = neural.load_training_set(
        *load_training_tables(spark, data_dir), width, n_classes
    ).pairs
    return pairs.selectExpr(
        "row_id", "label", *array_to_columns("features", numbered_columns("f", width))
    )


def training_pair_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row IDs with unmatched or invalid features or labels."""
    return filter_invalid_pairs(validate_pairs(*load_training_tables(spark, data_dir)))


def _load_labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        build_training_pairs(*load_training_tables(spark, data_dir)).drop("features"),
        "pairs",
    )


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the label of every training pair, with one row per class."""
    return one_hot_encode(_load_labelled_ids(spark, data_dir))


def exact_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign feature-label pairs to fit, validation and test splits of exact sizes."""
    return split_exactly(_load_labelled_ids(spark, data_dir))
