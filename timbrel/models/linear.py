"""Linear genre classifier used as an inexpensive baseline for the other models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from timbrel.models.classifier import FittingRows


def fit_logistic(
    df: DataFrame, classes: Sequence[str], reg_param: float = 1e-3, max_iter: int = 100
) -> PipelineModel:
    """Fit a multinomial logistic regression. Light L2 regularization keeps rare genres' coefficients from diverging."""
    estimator = LogisticRegression(
        family="multinomial", regParam=reg_param, maxIter=max_iter, tol=1e-4
    )
    return FittingRows(df, classes).fit(estimator)
