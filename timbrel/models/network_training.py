"""Data-parallel training of the dense network by local mini-batch passes and parameter averaging.

Rows are hash-partitioned into shards, packed once and cached on the executors. Each epoch is one Spark job: every
shard trains from the broadcast state on its own rows, and the resulting states are averaged, weighted by row count
(McDonald, Hall and Mann, 2010). The same job evaluates the previous epoch, so the learning curve needs no extra scan.
A shard's output depends only on its rows, the seed and the epoch, so task retries are deterministic.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbrel.functions.dense import (
    NetworkSettings,
    init_training_state,
    init_weights,
    tensor_shapes,
    tensors,
    train_epoch,
    get_weights,
)
from timbrel.models.network import NetworkModel, probabilities
from timbrel.operators.metrics import PROBABILITY_FLOOR
from timbrel.runtime import balanced_partition_count, cached, create_local_dataframe
from timbrel.schema import INPUT_WIDTH
from timbrel.sources.storage import resolve_latest_path, is_published, publish_table

DEFAULT_NETWORK = NetworkSettings()
TRACKED_SPLITS = ("fit", "validation")

# Maximum number of shard vectors merged by one task or collected for the final result.
FAN_IN = 16
# Maximum number of shards a task processes sequentially. Does not affect results.
SHARDS_PER_TASK = 16

SHARD_SCHEMA = "shard bigint, split string, inputs binary, labels binary"
REPORT_SCHEMA = (
    "topic string, shard bigint, n_rows bigint, mean binary, mean_type string"
)
HISTORY_SCHEMA = "epoch int, split string, n_rows bigint, loss double, accuracy double"
PROGRESS_SCHEMA = (
    "sizes array<int>, shards int, epoch int, state binary, best_epoch int, best_loss double, best_weights binary, "
    f"history array<struct<{HISTORY_SCHEMA}>>"
)

# Row count and mean vector keyed by topic: a split name for metrics, or 'state' for the training state.
WeightedMeans = dict[str, tuple[int, np.ndarray]]


class EpochMetrics(NamedTuple):
    """Loss and accuracy on one split after one epoch; epoch 0 is the network before training."""

    epoch: int
    split: str
    n_rows: int
    loss: float | None
    accuracy: float | None


@dataclass
class Progress:
    """Checkpoint data needed to resume training after ``epoch``. Metrics lag one epoch behind the state."""

    sizes: list[int]
    shards: int
    epoch: int
    state: np.ndarray
    best_epoch: int = 0
    best_loss: float = math.inf
    best_weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    history: list[EpochMetrics] = field(default_factory=list)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish this checkpoint as a single-row table."""
        row = [
            value.tobytes() if isinstance(value, np.ndarray) else value
            for value in vars(self).values()
        ]
        publish_table(create_local_dataframe(spark, [row], PROGRESS_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Progress":
        """Load the latest fully written checkpoint."""
        *values, history = (
            spark.read.schema(PROGRESS_SCHEMA)
            .parquet(resolve_latest_path(spark, path))
            .first()
        )
        values = [
            np.frombuffer(value) if isinstance(value, bytes | bytearray) else value
            for value in values
        ]
        return cls(*values, [EpochMetrics(*metrics) for metrics in history])


def _serialize_mean(mean: np.ndarray) -> dict:
    """Serialize a vector into report fields. The dtype is preserved, so shard state is shuffled in single precision."""
    return {"mean": mean.tobytes(), "mean_type": mean.dtype.str}


def _deserialize_mean(report: dict) -> np.ndarray:
    return np.frombuffer(report["mean"], report["mean_type"]).astype(float)


@dataclass(frozen=True)
class ShardJob:
    """Per-shard work for one Spark job: evaluate the ``state`` after ``epoch``, then train the next epoch."""

    settings: NetworkSettings
    sizes: list[int]
    epoch: int
    state: np.ndarray

    def _score(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        probs = probabilities(
            tensors(get_weights(self.state), tensor_shapes(self.sizes)), inputs
        )
        true_class_probs = np.maximum(
            probs[np.arange(len(labels)), labels], PROBABILITY_FLOOR
        )
        return np.array(
            [-np.log(true_class_probs).mean(), (probs.argmax(axis=1) == labels).mean()]
        )

    def _train(self, shard: int, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng([self.settings.seed, self.epoch + 1, shard])
        return train_epoch(
            self.state, tensor_shapes(self.sizes), inputs, labels, self.settings, rng
        )

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one report per packed shard and topic, with the vector to average and its row count."""
        for packed in (row for batch in batches for row in batch.to_pylist()):
            shard = packed["shard"]
            split = packed["split"]
            labels = np.frombuffer(packed["labels"], np.int32)
            inputs = np.frombuffer(packed["inputs"]).reshape(-1, self.sizes[0])
            means = {split: self._score(inputs, labels)}
            if split == "fit" and self.epoch < self.settings.epochs:
                means["state"] = self._train(shard, inputs, labels)
            for topic, mean in means.items():
                report = {"topic": topic, "shard": shard, "n_rows": len(labels)}
                yield pa.RecordBatch.from_pylist([{**report, **_serialize_mean(mean)}])


def _pack_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a shard into one row per split to avoid converting its rows on every epoch."""
    batches = list(batches)
    for split in TRACKED_SPLITS if batches else ():
        rows = pa.concat_batches(
            [batch.filter(pc.equal(batch["split"], split)) for batch in batches]
        )
        if len(rows):
            inputs = np.asarray(rows["features"].flatten().to_numpy(), float)
            labels = rows["label"].to_numpy()
            key = {"shard": rows["shard"][0].as_py(), "split": split}
            yield pa.RecordBatch.from_pylist(
                [{**key, "inputs": inputs.tobytes(), "labels": labels.tobytes()}]
            )


def _build_packed_shards(dataset: DataFrame, shards: int) -> DataFrame:
    """Pack the tracked splits into shards and distribute them evenly across full waves of tasks."""
    n_cores = dataset.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(shards, n_cores * math.ceil(shards / (n_cores * SHARDS_PER_TASK)))
    return (
        dataset.filter(F.col("split").isin(*TRACKED_SPLITS))
        .repartition(shards, "row_id")
        .sortWithinPartitions("row_id")
        .selectExpr(
            "spark_partition_id() AS shard", "split", "int(label) AS label", "features"
        )
        .mapInArrow(_pack_shard, SHARD_SCHEMA)
        .repartitionById(n_tasks, F.expr("int(shard)"))
    )


def _average_shard_reports(reports: pa.Table) -> pa.Table:
    """Compute the row-weighted mean per topic, summing in shard order for reproducibility."""
    reports_by_topic = defaultdict(list)
    for report in reports.sort_by("shard").to_pylist():
        reports_by_topic[report["topic"]].append(report)
    merged = []
    for group in reports_by_topic.values():
        counts = [report["n_rows"] for report in group]
        mean = np.average(
            [_deserialize_mean(report) for report in group], axis=0, weights=counts
        )
        merged.append(
            {
                **group[0],
                "shard": group[0]["shard"] // FAN_IN,
                "n_rows": sum(counts),
                **_serialize_mean(mean),
            }
        )
    return pa.Table.from_pylist(merged, reports.schema)


def _run_and_average(job: ShardJob, rows: DataFrame, shards: int) -> WeightedMeans:
    """Run a job on all shards and average their reports using tree aggregation with bounded fan-in."""
    # A plain broadcast would pickle the job's class by reference, and executors cannot import it.
    broadcast_job = rows.sparkSession.sparkContext.broadcast(cloudpickle.dumps(job))
    try:
        reports = rows.mapInArrow(
            lambda batches: cloudpickle.loads(broadcast_job.value).run(batches),
            REPORT_SCHEMA,
        )
        while shards > FAN_IN:
            grouped = reports.groupBy("topic", F.expr(f"shard DIV {FAN_IN}"))
            reports, shards = grouped.applyInArrow(
                _average_shard_reports, REPORT_SCHEMA
            ), math.ceil(shards / FAN_IN)
        merged = _average_shard_reports(reports.toArrow()).to_pylist()
    finally:
        broadcast_job.destroy()
    return {
        report["topic"]: (report["n_rows"], _deserialize_mean(report))
        for report in merged
    }


class TrainedNetwork(NetworkModel):
    """A fitted network with its training history."""

    def __init__(self, progress: Progress, weights: np.ndarray, max_parameters: int):
        super().__init__(progress.sizes, weights, max_parameters)
        self.scores = progress.history
        self.best_epoch = progress.best_epoch

    def history(self, spark: SparkSession) -> DataFrame:
        """Return loss and accuracy per epoch and split, starting at epoch 0 and evaluated without dropout."""
        return create_local_dataframe(spark, self.scores, HISTORY_SCHEMA)


class NetworkClassifier(Estimator[TrainedNetwork]):
    """Estimator that trains on rows with ``row_id``, ``label``, valid ``features`` and a ``split``.

    Only 'fit' rows update the weights; 'validation' rows are evaluated, and other rows only count towards
    the number of classes. Training warm-starts from ``start`` if given. With a ``checkpoint`` directory, the
    state is saved after every epoch and training resumes from any existing checkpoint.
    """

    def __init__(
        self,
        settings: NetworkSettings = DEFAULT_NETWORK,
        start: NetworkModel | None = None,
        checkpoint: str | None = None,
    ):
        super().__init__()
        self.settings = settings
        self.start = start
        self.checkpoint = checkpoint

    def _begin(
        self, spark: SparkSession, n_fit: int, width: int, n_classes: int
    ) -> Progress:
        if self.checkpoint and is_published(spark, self.checkpoint):
            return Progress.load(spark, self.checkpoint)
        sizes = (width, *self.settings.hidden, n_classes)
        start = self.start or NetworkModel(
            sizes,
            init_weights(tensor_shapes(sizes), self.settings.seed),
            self.settings.max_parameters,
        )
        if start.width != width or start.n_classes < n_classes:
            raise ValueError(
                f"A network of sizes {start.sizes} cannot learn {n_classes} classes from {width} inputs"
            )
        shards = balanced_partition_count(n_fit, self.settings.shard_balance)
        return Progress(
            list(start.sizes), shards, 0, init_training_state(start.weights)
        )

    def _record(self, progress: Progress, reports: WeightedMeans) -> bool:
        """Record the current epoch's metrics, track the best weights and return whether to stop early."""
        epoch = progress.epoch
        for split in TRACKED_SPLITS:
            n_rows, means = reports.get(split, (0, None))
            progress.history.append(
                EpochMetrics(
                    epoch, split, n_rows, *(means.tolist() if n_rows else (None, None))
                )
            )
        validation_metrics = progress.history[-1]
        loss = validation_metrics.loss if validation_metrics.n_rows else math.inf
        if epoch <= 1 or loss < progress.best_loss:
            progress.best_epoch, progress.best_loss, progress.best_weights = (
                epoch,
                loss,
                get_weights(progress.state),
            )
        return (
            self.settings.patience is not None
            and epoch - progress.best_epoch >= self.settings.patience
        )

    def _train(self, shards: DataFrame, progress: Progress) -> None:
        while True:
            job = ShardJob(
                self.settings, progress.sizes, progress.epoch, progress.state
            )
            reports = _run_and_average(job, shards, progress.shards)
            if (
                self._record(progress, reports)
                or progress.epoch >= self.settings.epochs
            ):
                return
            progress.epoch += 1
            # An empty 'fit' split reports no state, so fall back to the current state.
            _, progress.state = reports.get("state", (0, progress.state))
            if self.checkpoint:
                progress.save(shards.sparkSession, self.checkpoint)

    def _fit(self, dataset: DataFrame) -> TrainedNetwork:
        n_fit, width, n_classes = dataset.selectExpr(
            "count_if(split = 'fit')",
            f"coalesce(max(size(features)), {self.start.width if self.start else INPUT_WIDTH})",
            "coalesce(int(max(label)), 0) + 1",
        ).first()
        progress = self._begin(dataset.sparkSession, n_fit, width, n_classes)
        with cached(_build_packed_shards(dataset, progress.shards)) as shards:
            self._train(shards, progress)
        final_weights = (
            get_weights(progress.state)
            if self.settings.patience is None
            else progress.best_weights
        )
        return TrainedNetwork(progress, final_weights, self.settings.max_parameters)
