"""Intermediate tables for one operator, stored in the shared checkpoint directory to survive executor loss."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from timbrel.sources.storage import create_scratch_dir, write_table


class Workspace:
    """Context manager that creates a scratch directory and deletes it, with all its tables, on exit."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = create_scratch_dir(spark, name)
        self._numbers = count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame and truncate its lineage."""
        return write_table(df, f"{self._folder}/{next(self._numbers)}")

    def lookup(
        self,
        df: DataFrame,
        aggregate_df: DataFrame,
        on: str | list[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join a potentially skewed DataFrame to an aggregate with one row per join key.

        Adaptive query execution only splits a skewed key across tasks if both sides come directly from a shuffle,
        which an aggregate does not. Materializing it first fixes that and gives Spark its actual size for broadcasting.
        Materialize the result before grouping by the same key, or the skew is reintroduced.
        """
        return df.join(self.store(aggregate_df), on, how)
