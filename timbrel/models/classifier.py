"""Shared ``PipelineModel`` structure for the tree and linear classifiers, mapping the 22 descriptors to a class name.

The stages derive and assemble the inputs, standardize them, apply one or more ensemble members and
aggregate their votes. The pipeline is saved and loaded as one unit, including the scaler and label dictionary.
"""

from collections.abc import Sequence
from copy import copy
from functools import partial, reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import ClassificationModel, ProbabilisticClassifier
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timbrel.functions.expressions import array_sum, bind_variable, array_argmax
from timbrel.functions.vectors import elements
from timbrel.models.grove import SubforestModel
from timbrel.operators.inputs import assemble_inputs, fit_scaler
from timbrel.operators.labels import detector_classes
from timbrel.runtime import run_concurrently
from timbrel.sources.storage import get_checkpoint_dir, resolve_latest_path, publishing

# Ratios of finite descriptors can overflow; MLlib accepts only inputs whose squares stay finite.
INPUT_LIMIT = 1e100

EnsembleMember = ClassificationModel | SubforestModel


class InputAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the ``inputs`` vector if it is missing and clamps its values to +/- ``INPUT_LIMIT``.

    Clamping is part of the model, so it applies to both training and scoring. Standalone input tables are not clamped.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        assembled_df = (
            dataset if "inputs" in dataset.columns else assemble_inputs(dataset)
        )
        limit = F.lit(INPUT_LIMIT)
        values = elements("inputs")
        is_in_range = (F.array_min(values) >= -limit) & (F.array_max(values) <= limit)
        clamped = array_to_vector(
            F.transform(values, lambda x: F.greatest(-limit, F.least(x, limit)))
        )
        return assembled_df.withColumn(
            "inputs", F.when(is_in_range, F.col("inputs")).otherwise(clamped)
        )


class VoteAggregator(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Sums the votes of the first ``members`` models and predicts the highest-scoring class.

    Adds ``probability``, ``prediction``, ``confidence`` and ``predicted_genre``; all are null for an empty ensemble.
    """

    members = Param(
        Params._dummy(), "members", "number of voting models", TypeConverters.toInt
    )
    classes = Param(
        Params._dummy(),
        "classes",
        "class names in index order",
        TypeConverters.toListString,
    )

    def __init__(self, members: int = 0, classes: Sequence[str] = ()):
        super().__init__()
        self._set(members=members, classes=list(classes))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vote_cols = [f"vote{index}" for index in range(self.getOrDefault(self.members))]
        probability_expr = "CAST(NULL AS array<double>)"
        if vote_cols:
            vote_sums = reduce(
                lambda acc, vote: F.zip_with(acc, vote, lambda x, y: x + y),
                map(elements, vote_cols),
            )
            dataset = dataset.withColumn("votes", vote_sums)
            normalize_expr = "IF(total > 0, part / total, 1 / size(votes))"
            probability_expr = bind_variable(
                "total",
                array_sum("votes"),
                f"transform(votes, part -> {normalize_expr})",
            )
        class_names = F.lit(self.getOrDefault(self.classes)).cast("array<string>")
        return (
            dataset.withColumn("probability", F.expr(probability_expr))
            .withColumns(
                {
                    "prediction": F.expr(array_argmax("probability")),
                    "confidence": F.array_max("probability"),
                }
            )
            .withColumn(
                "predicted_genre", F.get(class_names, F.expr("int(prediction)"))
            )
            .drop("votes")
        )


def _label_with_metadata(label_expr: str, n_classes: int) -> Column:
    """Build ``label`` with class-count metadata, so vote vectors keep their size when a rare class is absent."""
    return F.expr(f"double({label_expr})").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )


class FittingRows:
    """Training data with ``inputs`` and ``label``, standardized once on its own statistics and shared across models."""

    def __init__(self, df: DataFrame, classes: Sequence[str]):
        clamped_df = InputAssembler().transform(df)
        self.classes = classes
        self.scaler = fit_scaler(clamped_df)
        self.is_empty = df.isEmpty()
        self.n_classes = max(2, len(classes))
        self.scaled = self.scaler.transform(clamped_df).select(
            "features", _label_with_metadata("label", self.n_classes)
        )

    def one_vs_rest(self, label: int) -> "FittingRows":
        """Return a copy of the scaled data with ``label`` as class 1 and all other classes as class 0."""
        binary_data = copy(self)
        binary_data.classes, binary_data.n_classes = (
            detector_classes(self.classes[label]),
            2,
        )
        binary_data.scaled = self.scaled.select(
            "features", _label_with_metadata(f"label = {label}", binary_data.n_classes)
        )
        return binary_data

    def fit_member(self, estimator: ProbabilisticClassifier) -> ClassificationModel:
        """Fit an MLlib ensemble member that writes its class probabilities to ``vote0``."""
        get_checkpoint_dir(self.scaled.sparkSession)
        return (
            estimator.setPredictionCol("")
            .setProbabilityCol("vote0")
            .setRawPredictionCol("")
            .fit(self.scaled)
        )

    def combine(self, members: Sequence[EnsembleMember]) -> PipelineModel:
        """Build a voting pipeline from fitted members, ordered by vote column index."""
        return PipelineModel(
            [
                InputAssembler(),
                self.scaler,
                *members,
                VoteAggregator(len(members), self.classes),
            ]
        )

    def fit(self, estimator: ProbabilisticClassifier) -> PipelineModel:
        """Fit a single-member pipeline. If the training set is empty, it has no members and predicts null."""
        return self.combine([] if self.is_empty else [self.fit_member(estimator)])


def get_scaler(classifier: PipelineModel) -> StandardScalerModel:
    """Return the classifier's fitted scaler."""
    return next(
        stage for stage in classifier.stages if isinstance(stage, StandardScalerModel)
    )


def get_ensemble_members(classifier: PipelineModel) -> list[EnsembleMember]:
    """Return the classifier's ensemble member stages."""
    return [stage for stage in classifier.stages if isinstance(stage, EnsembleMember)]


def _stage_paths(path: str, uids: list[str]) -> list[str]:
    return [
        PipelineSharedReadWrite.getStagePath(uid, index, len(uids), f"{path}/stages")
        for index, uid in enumerate(uids)
    ]


def save_classifier(
    spark: SparkSession, classifier: PipelineModel, folder: str
) -> None:
    """Save to ``<folder>/model`` in the ``PipelineModel.save`` format, writing the stages concurrently."""
    path = f"{folder}/model"
    uids = [stage.uid for stage in classifier.stages]
    DefaultParamsWriter.saveMetadata(
        classifier, path, spark, paramMap={"stageUids": uids, "language": "Python"}
    )
    run_concurrently(
        spark,
        (
            partial(stage.save, stage_path)
            for stage, stage_path in zip(classifier.stages, _stage_paths(path, uids))
        ),
    )


def publish_classifier(
    spark: SparkSession, classifier: PipelineModel, path: str
) -> None:
    """Publish a classifier as the next version under ``path``."""
    with publishing(spark, path) as folder:
        save_classifier(spark, classifier, folder)


def load_classifier(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest classifier under ``path``, whether published directly or as part of a training job's output."""
    path = resolve_latest_path(spark, f"{path}/model")
    uids = DefaultParamsReader.loadMetadata(path, spark)["paramMap"]["stageUids"]
    load_tasks = (
        partial(DefaultParamsReader.loadParamsInstance, stage_path, spark)
        for stage_path in _stage_paths(path, uids)
    )
    return PipelineModel(run_concurrently(spark, load_tasks))
