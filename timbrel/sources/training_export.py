"""Training data exported from the tree models to the network: scaled features and labels as two keyed CSV datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbrel.functions.csv_fields import split_fields
from timbrel.functions.expressions import numbered_columns, columns_to_array
from timbrel.operators.inputs import expand_vector
from timbrel.runtime import run_concurrently
from timbrel.schema import INPUT_WIDTH, TABLE_SCHEMAS, double_columns_ddl
from timbrel.sources.feature_csv import read_csv, read_lines, write_csv
from timbrel.sources.storage import (
    resolve_latest_path,
    is_file,
    materialize,
    publishing,
)

CLIP_COLUMNS = ["row_id", "filename", "genre", "split"]


class TrainingExport:
    """Reader for an export: ``features``, ``labels`` and the label ``dictionary`` as CSV, and ``clips`` as Parquet."""

    def __init__(self, spark: SparkSession, path: str, width: int = INPUT_WIDTH):
        self.spark = spark
        self.folder = resolve_latest_path(spark, path)
        self.width = width

    def _read_numbers(self, dataset_name: str, schema_ddl: str) -> DataFrame:
        """Read numeric CSV permissively, as it may be hand-edited. Malformed fields become null for pairing to report."""
        return self.spark.read.schema(schema_ddl).csv(
            f"{self.folder}/{dataset_name}", header=True, enforceSchema=False
        )

    def features(self) -> DataFrame:
        """Read ``row_id`` and the ``features`` array."""
        feature_columns = numbered_columns("", self.width)
        matrix_df = self._read_numbers(
            "features", f"row_id bigint, {double_columns_ddl(feature_columns)}"
        )
        return matrix_df.selectExpr(
            "row_id", f"{columns_to_array(feature_columns)} AS features"
        )

    def labels(self) -> DataFrame:
        """Read ``row_id`` and ``label``."""
        return self._read_numbers("labels", TABLE_SCHEMAS["training_labels"])

    def dictionary(self) -> DataFrame:
        """Read the mapping from ``label`` to ``genre``."""
        return read_csv(
            self.spark, f"{self.folder}/dictionary", "label double, genre string"
        )

    def clips(self) -> DataFrame:
        """Read the source clip of each ``row_id`` and its assignment in the split used to fit the scaler."""
        return self.spark.read.parquet(f"{self.folder}/clips")


def publish_export(
    scaled_df: DataFrame, label_dictionary: DataFrame, path: str
) -> TrainingExport:
    """Export rows with a ``features`` vector and a ``label``. All four datasets atomically replace any prior export."""
    spark = scaled_df.sparkSession
    # Materialize the ids before use, so they are consistent across all datasets even if tasks are retried.
    export_df = scaled_df.withColumn("row_id", F.monotonically_increasing_id()).select(
        *CLIP_COLUMNS, "label", "features"
    )
    feature_columns = numbered_columns("", INPUT_WIDTH)
    export_df = materialize(
        expand_vector(export_df, "features", feature_columns), "export"
    )
    with publishing(spark, path) as version_dir:
        write_tasks = [
            partial(
                write_csv,
                export_df.select("row_id", *feature_columns),
                f"{version_dir}/features",
            ),
            partial(
                write_csv, export_df.select("row_id", "label"), f"{version_dir}/labels"
            ),
            partial(
                write_csv,
                label_dictionary.select("label", "genre"),
                f"{version_dir}/dictionary",
            ),
            partial(
                export_df.select(*CLIP_COLUMNS).write.parquet, f"{version_dir}/clips"
            ),
        ]
        run_concurrently(spark, write_tasks)
    return TrainingExport(spark, path)


def read_unkeyed_export(
    spark: SparkSession, matrix_file: str, labels_file: str
) -> tuple[DataFrame, DataFrame]:
    """Read a feature matrix and its labels from two CSV files with headers but no ids, as written by other tools.

    Each row's position in its file becomes its ``row_id``, so the two can be joined and audited like any export.
    """

    def read_numeric_rows(path: str) -> DataFrame:
        if not is_file(spark, path):
            raise ValueError(
                f"Rows without ids have an order only within one file, but {path} is not a file"
            )
        values_expr = f"try_cast({split_fields('line')} AS array<double>)"
        return (
            read_lines(spark, path)
            .filter("line_no > 1")
            .selectExpr("line_no - 2 AS row_id", f"{values_expr} AS features")
        )

    labels = read_numeric_rows(labels_file).selectExpr(
        "row_id", "IF(array_size(features) = 1, features[0], NULL) AS label"
    )
    return read_numeric_rows(matrix_file), labels
