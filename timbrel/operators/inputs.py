"""Assemble and standardize the 27 model inputs."""

from collections.abc import Sequence

from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.functions.expressions import (
    numbered_columns,
    columns_to_array,
    array_to_columns,
    column_names_array,
)
from timbrel.operators.features import with_derived_features
from timbrel.runtime import create_local_dataframe
from timbrel.schema import INPUT_WIDTH, MODEL_INPUTS

INPUT_COLUMNS = numbered_columns("f", INPUT_WIDTH)


def input_name_sql(index_sql: str) -> str:
    """Return a SQL expression that looks up a model input's name by index."""
    return f"{column_names_array(MODEL_INPUTS)}[{index_sql}]"


def assemble_inputs(features: DataFrame) -> DataFrame:
    """Add the derived features and assemble all model inputs into the vector column ``inputs``."""
    return with_derived_features(features).withColumn(
        "inputs", array_to_vector(F.expr(columns_to_array(MODEL_INPUTS)))
    )


def with_input_columns(assembled: DataFrame) -> DataFrame:
    """Add the unscaled inputs as ``f0`` to ``f26``."""
    return assembled.selectExpr(
        "*",
        *(f"{name} AS {column}" for name, column in zip(MODEL_INPUTS, INPUT_COLUMNS)),
    )


def expand_vector(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Replace a vector column with one numeric column per element."""
    return df.withColumn(column, vector_to_array(column)).selectExpr(
        f"* EXCEPT ({column})", *array_to_columns(column, names)
    )


def fit_scaler(assembled: DataFrame) -> StandardScalerModel:
    """Fit a scaler that standardizes ``inputs`` into ``features`` using the mean and sample standard deviation.

    Constant inputs scale to 0. If the training data is empty, all inputs scale to 0.
    """
    if assembled.isEmpty():
        zeros = array_to_vector(F.expr(f"array_repeat(0D, {INPUT_WIDTH})"))
        assembled = assembled.sparkSession.range(1).select(zeros.alias("inputs"))
    return StandardScaler(inputCol="inputs", outputCol="features", withMean=True).fit(
        assembled
    )


def scaling_table(assembled: DataFrame) -> DataFrame:
    """Fit a scaler and return its mean and standard deviation for each input."""
    scaler = fit_scaler(assembled)
    rows = zip(range(INPUT_WIDTH), MODEL_INPUTS, scaler.mean, scaler.std)
    return create_local_dataframe(
        assembled.sparkSession,
        rows,
        "slot int, feature string, mean double, deviation double",
    )
