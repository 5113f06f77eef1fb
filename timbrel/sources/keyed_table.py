"""A Parquet table with upserts by key, for jobs that update a small fraction of the rows at a time."""

from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timbrel.operators.joins import broadcast_if_small
from timbrel.sources.storage import (
    PUBLISHED_MARKER,
    list_entry_names,
    is_published,
    iter_published_versions,
    publishing,
)

MAX_DELTA_VERSIONS = 21
SNAPSHOT = "snapshot"


class KeyedTable:
    """A merge-on-read table: each upsert publishes a delta layer, and readers take the latest row per key.

    Upserts are idempotent, so batches can be replayed safely. A reader merges at most ``max_layers`` layers: at that
    limit, an upsert compacts the newest layers, stopping before the first that is more than twice their combined size.
    The full table is therefore rewritten only once the deltas reach about half its row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        max_layers: int = MAX_DELTA_VERSIONS,
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.max_layers = max_layers

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return is_published(self.spark, self.path)

    def _layers(self) -> dict[str, int]:
        """Map each layer's path to the number of versions it covers, from the newest back to the latest snapshot."""
        version_counts = {}
        versions = iter_published_versions(self.spark, self.path)
        for version_dir in versions:
            (layer_name,) = set(list_entry_names(self.spark, version_dir)) - {
                PUBLISHED_MARKER
            }
            version_counts[f"{version_dir}/{layer_name}"] = n_versions = int(
                layer_name.partition("-")[2] or 1
            )
            if layer_name == SNAPSHOT:
                break
            list(islice(versions, n_versions - 1))
        return version_counts

    def _read_layers(self) -> list[DataFrame]:
        layer_paths = list(self._layers())
        if not layer_paths:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        latest_layer = self.spark.read.parquet(layer_paths[0])
        return [
            latest_layer,
            *map(self.spark.read.schema(latest_layer.schema).parquet, layer_paths[1:]),
        ]

    def _merge(self, layers: list[DataFrame]) -> DataFrame:
        if len(layers) == 1:
            return layers[0]
        layers_with_age = (
            layer.selectExpr("*", f"{age} AS age") for age, layer in enumerate(layers)
        )
        union_df = reduce(DataFrame.unionByName, layers_with_age)
        recency_window = Window.partitionBy(*self.keys).orderBy("age")
        return (
            union_df.withColumn("age", F.row_number().over(recency_window))
            .filter("age = 1")
            .drop("age")
        )

    def read(self) -> DataFrame:
        """Return the latest row per key as of this call; later upserts do not affect the result."""
        return self._merge(self._read_layers())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each requested key, filtering each layer before the merge."""
        lookup_keys = broadcast_if_small(keys_df.select(*self.keys))
        return self._merge(
            [
                layer.join(lookup_keys, self.keys, "left_semi")
                for layer in self._read_layers()
            ]
        )

    def upsert(self, changes: DataFrame) -> None:
        """Atomically insert or replace rows. ``changes`` must contain at most one row per key."""
        version_counts = list(self._layers().values())
        n_compacted = 0
        if len(version_counts) >= self.max_layers:
            layers = self._read_layers()
            sizes = [layer.count() for layer in layers]
            n_compacted = next(
                (n for n in range(2, len(sizes)) if sizes[n] > 2 * sum(sizes[:n])),
                len(sizes),
            )
            changes = self._merge([changes, *layers[:n_compacted]])
        layer_name = (
            SNAPSHOT
            if n_compacted == len(version_counts)
            else f"changes-{1 + sum(version_counts[:n_compacted])}"
        )
        with publishing(self.spark, self.path) as version_dir:
            changes.write.parquet(f"{version_dir}/{layer_name}")
