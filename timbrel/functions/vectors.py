"""Helpers for using MLlib vectors in SQL expressions."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

DENSE_TYPE = 1


def elements(vector: str) -> Column:
    """Convert a vector column to an array. Dense vectors are read in place to avoid boxing each element."""
    unwrapped = F.unwrap_udt(vector)
    return F.when(unwrapped["type"] == DENSE_TYPE, unwrapped["values"]).otherwise(
        vector_to_array(vector)
    )
