"""MLlib gradient-boosted trees that avoid the cost of wrapping every fitted tree in Python.

PySpark discovers a model's parameters by reading each attribute that is not a plain property. That includes the
cached ``trees``, which take longer to wrap than to fit on a small table. These subclasses load ``trees`` lazily.
"""

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier


class BoostedModel(GBTClassificationModel):
    """Gradient-boosted tree model for binary classification."""

    @property
    def trees(self) -> list:
        return super().trees


class BoostedClassifier(GBTClassifier):
    """Fits a `BoostedModel`."""

    def _create_model(self, java_model) -> BoostedModel:
        return BoostedModel(java_model)
