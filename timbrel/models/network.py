"""A trained dense network: input normalization, ReLU layers and a softmax over the genres."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbrel.functions.arrays import matrix_to_lists, lists_to_matrix
from timbrel.functions.dense import (
    MAX_PARAMETERS,
    NORM_EPSILON,
    predict,
    tensor_shapes,
    tensors,
)
from timbrel.functions.expressions import array_argmax
from timbrel.operators.joins import broadcast_if_small
from timbrel.operators.metrics import cross_entropy
from timbrel.operators.pairs import filter_valid_vectors
from timbrel.runtime import create_local_dataframe
from timbrel.schema import TABLE_SCHEMAS

MATMUL_BATCH_ROWS = 512


def probabilities(
    named_tensors: dict[str, np.ndarray], inputs: np.ndarray
) -> np.ndarray:
    """Compute class probabilities by running `predict` in batches that fit in the CPU cache."""
    batches = np.split(inputs, range(MATMUL_BATCH_ROWS, len(inputs), MATMUL_BATCH_ROWS))
    return np.vstack([predict(named_tensors, batch) for batch in batches])


class NetworkModel(Model):
    """Adds ``probability``, ``prediction`` and ``confidence`` to rows with a ``features`` array.

    The arrays must be valid or null; null inputs produce null outputs. The weights are sent to every task, so
    exceeding ``max_parameters`` raises ``ValueError``.
    """

    def __init__(
        self,
        layer_sizes: Sequence[int],
        weights: np.ndarray,
        max_parameters: int = MAX_PARAMETERS,
    ):
        super().__init__()
        if len(weights) > max_parameters:
            raise ValueError(f"A network may have at most {max_parameters} parameters")
        self.sizes = tuple(layer_sizes)
        self.weights = weights
        self.width = layer_sizes[0]
        self.n_classes = layer_sizes[-1]
        self.tensors = tensors(weights, tensor_shapes(layer_sizes))

    @classmethod
    def from_table(
        cls,
        weights_df: DataFrame,
        hidden_layers: int = 2,
        max_parameters: int = MAX_PARAMETERS,
    ) -> "NetworkModel":
        """Load a model from ``tensor``, ``shape`` and ``weights`` columns. Raise if a tensor is missing or invalid."""
        if (
            weights_df.selectExpr(
                "coalesce(sum(greatest(array_size(weights), 1)), 0)"
            ).first()[0]
            > max_parameters
        ):
            raise ValueError(f"A network may have at most {max_parameters} parameters")
        rows = weights_df.select("tensor", "shape", "weights").collect()
        stored_tensors = {
            name: (tuple(shape or ()), values or []) for name, shape, values in rows
        }

        def get_shape(name: str) -> tuple[int, ...]:
            if name not in stored_tensors or not stored_tensors[name][0]:
                raise ValueError(f"Tensor {name!r} is missing")
            return stored_tensors[name][0]

        layer_sizes = [
            get_shape("gamma")[0],
            *(get_shape(f"b{layer}")[0] for layer in range(1, hidden_layers + 2)),
        ]
        if f"w{len(layer_sizes)}" in stored_tensors:
            raise ValueError(f"The network has more than {hidden_layers} hidden layers")
        flat_tensors = []
        for name, shape in tensor_shapes(layer_sizes).items():
            if get_shape(name) != shape or len(stored_tensors[name][1]) != math.prod(
                shape
            ):
                raise ValueError(f"Tensor {name!r} should have shape {shape}")
            flat_tensors.append(np.array(stored_tensors[name][1], float))
            if not np.isfinite(flat_tensors[-1]).all():
                raise ValueError(f"Tensor {name!r} has values that are not finite")
        return cls(layer_sizes, np.concatenate(flat_tensors), max_parameters)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export the weights in the format `from_table` reads. Matrices are row-major, with one row per input."""
        rows = (
            (name, values.shape, values.ravel())
            for name, values in self.tensors.items()
        )
        return create_local_dataframe(
            spark, rows, TABLE_SCHEMAS["network_weights"]
        ).coalesce(1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        named_tensors, width = self.tensors, self.width

        @F.arrow_udf("array<double>")
        def predict_probabilities(vectors: pa.Array) -> pa.Array:
            return matrix_to_lists(
                probabilities(named_tensors, lists_to_matrix(vectors, width)),
                like=vectors,
            )

        return dataset.withColumn(
            "probability", predict_probabilities("features")
        ).selectExpr(
            "*",
            f"{array_argmax('probability')} AS prediction",
            "array_max(probability) AS confidence",
        )

    def score_pairs(self, labelled_df: DataFrame) -> DataFrame:
        """Score labelled rows and add ``p_label``, the predicted probability of the true label."""
        return self.transform(labelled_df).selectExpr(
            "*", "coalesce(get(probability, int(label)), 0D) AS p_label"
        )

    def normalize_inputs(self, features_df: DataFrame) -> DataFrame:
        """Apply input normalization to valid rows, using their mean and variance instead of the stored statistics."""
        valid_df = filter_valid_vectors(features_df, self.width)
        feature_stats = (
            valid_df.selectExpr("posexplode(features) AS (slot, x)")
            .groupBy("slot")
            .agg(F.expr("IF(min(x) = max(x), min(x), avg(x))"), F.expr("var_pop(x)"))
            .collect()
        )
        means = np.zeros(self.width)
        scales = np.zeros(self.width)
        for index, mean, variance in feature_stats:
            means[index], scales[index] = mean, self.tensors["gamma"][
                index
            ] / math.sqrt(variance + NORM_EPSILON)
        normalized_exprs = (
            f"(features[{index}] - double('{mean}')) * double('{scale}') + double('{beta}') AS f{index}"
            for index, (mean, scale, beta) in enumerate(
                zip(means, scales, self.tensors["beta"])
            )
        )
        return valid_df.selectExpr("row_id", *normalized_exprs)


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Aggregate the output of `NetworkModel.score_pairs` into one row with accuracy and mean cross-entropy."""
    return scored_df.selectExpr(
        "count(*) AS n_rows",
        "count_if(prediction = label) AS n_correct",
        "avg(int(prediction = label)) AS accuracy",
        f"avg({cross_entropy('p_label')}) AS loss",
    )


def with_predicted_genre(scored_df: DataFrame, label_names_df: DataFrame) -> DataFrame:
    """Add ``predicted_genre`` by looking up ``prediction`` in the 'genre' task's labels; null if unmatched."""
    genre_names_df = label_names_df.filter("task = 'genre'").selectExpr(
        "label AS prediction", "class_name AS predicted_genre"
    )
    return scored_df.join(broadcast_if_small(genre_names_df), "prediction", "left")
