"""Training data preparation for the tree and linear models: labelling, splitting and input assembly."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame

from timbrel.operators.features import filter_trainable_rows
from timbrel.operators.inputs import assemble_inputs
from timbrel.operators.labels import (
    MAX_CLASSES,
    class_names,
    build_label_dictionary,
    with_label,
)
from timbrel.operators.splits import split_clips
from timbrel.runtime import balanced_partition_count, cached
from timbrel.settings import NUM_FOLDS, NUM_MAIN_GENRES, SEED

PARTITION_BALANCE_FACTOR = 16_384
# Random forests cost far more per row than the other models, so they benefit from more partitions.
FOREST_BALANCE_FACTOR = 512


class Dataset:
    """The trainable rows of a feature table, with ``split``, ``fold`` and the ``inputs`` vector.

    Class names are stored in the model, so accessing ``classes`` raises if there are more than ``max_classes``.
    """

    def __init__(
        self,
        features: DataFrame,
        folds: int = NUM_FOLDS,
        seed: int = SEED,
        max_classes: int = MAX_CLASSES,
    ):
        self.spark = features.sparkSession
        self.features = features
        self.folds = folds
        self.seed = seed
        self.rows = assemble_inputs(
            split_clips(filter_trainable_rows(features), folds=folds, seed=seed)
        )
        self.max_classes = max_classes

    @cached_property
    def dictionary(self) -> DataFrame:
        """Each genre's class index and row count."""
        return build_label_dictionary(self.features)

    @cached_property
    def classes(self) -> list[str]:
        """All genres in index order."""
        return class_names(self.dictionary, self.max_classes)

    @property
    def main_genres(self) -> list[str]:
        """The most frequent genres in index order."""
        return class_names(self.dictionary.filter(f"label < {NUM_MAIN_GENRES}"))

    @cached_property
    def labelled(self) -> DataFrame:
        """The rows with their genre's class index as ``label``."""
        return with_label(self.rows, self.dictionary)


@contextmanager
def held_for_fitting(
    rows: DataFrame, balance: float = PARTITION_BALANCE_FACTOR
) -> Iterator[DataFrame]:
    """Cache only the training columns, hash-partitioned by clip and sorted within partitions.

    The layout depends only on the data, so seeded sampling is reproducible across clusters and storage layouts.
    """
    training_cols = [
        name
        for name in ("filename", "genre", "label", "fold", "inputs")
        if name in rows.columns
    ]
    partitioned_df = rows.select(*training_cols).repartition(
        balanced_partition_count(rows.count(), balance), "genre", "filename"
    )
    with cached(
        partitioned_df.sortWithinPartitions("filename", "genre", "inputs")
    ) as cached_df:
        cached_df.count()
        yield cached_df
