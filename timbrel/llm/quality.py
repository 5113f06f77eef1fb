"""A quality classifier based on random-indexing word vectors (Kanerva et al., 2000; Sahlgren, 2005).

Each word has a sparse random *index vector*. Its word vector is the sum of its neighbours' index vectors across the
corpus, so words with similar contexts get similar vectors. Word *shapes*, such as "capitalised, ending in !" or
"repeats the previous word", are embedded in the same way and act as a fallback for rare words. Each document is pooled
into the mean and standard deviation of its vectors, which a temperature-scaled two-layer network maps to a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.llm.batches import (
    flatten_bytes,
    flatten_lists,
    matrix_to_list_column,
    run_bounds,
    iter_text_blocks,
)
from timbrel.llm.documents import sample_labelled_documents, text_or_empty
from timbrel.llm.learning import TwoLayerNetwork
from timbrel.llm.words import split_words

# Byte classes used to build word shapes; any other byte maps to itself.
BYTE_CLASSES = {
    "a": range(0x61, 0x7B),
    "A": range(0x41, 0x5B),
    "0": range(0x30, 0x3A),
    "u": range(0x80, 0x100),
}
SHAPE_SLOTS = 1024
REPEAT_SHAPE = 0
# Number of slots per stripe when the vector table is aggregated across the cluster.
STRIPE_SLOTS = 128


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters for the quality classifier.

    Words are hashed into ``word_slots`` slots, which with ``dimensions`` sets the size of the vector table. At most
    ``max_rows`` labelled documents are used, with one in ``calibration_every`` held out for temperature scaling.
    """

    word_slots: int = 2**15
    dimensions: int = 48
    max_rows: int = 30_000
    calibration_every: int = 5
    hidden_units: int = 32
    steps: int = 3000
    weight_decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A table of unit vectors (shape slots, then word slots) and the network that scores the pooled features."""

    vectors: np.ndarray
    network: TwoLayerNetwork


def word_slots(
    texts: pa.Array, n_slots: int
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Return the word slot and shape slot of every word, and the offsets that delimit each text."""
    words, (data, offsets) = split_words(texts, lower=False), flatten_bytes(texts)
    classes = np.arange(256)
    for name, members in BYTE_CLASSES.items():
        classes[members] = ord(name)
    starts = words.starts + np.repeat(offsets[:-1], np.diff(words.bounds))
    shape_hashes = 1 + (
        classes[data[starts]] * 131 + classes[data[starts + words.sizes - 1]]
    ) % (SHAPE_SLOTS - 1)
    shapes = np.full(len(starts), REPEAT_SHAPE)
    run_starts = run_bounds(words.hashes, words.rows())[:-1]
    shapes[run_starts] = shape_hashes[run_starts]
    return (SHAPE_SLOTS + words.hashes % (n_slots - SHAPE_SLOTS), shapes), words.bounds


def make_index_vectors(settings: QualitySettings) -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions of the +1 and -1 entries in each slot's index vector."""
    rng = np.random.default_rng(settings.seed)
    n_slots = SHAPE_SLOTS + -(-settings.word_slots // STRIPE_SLOTS) * STRIPE_SLOTS
    positive_dims = rng.integers(settings.dimensions, size=n_slots)
    return (
        positive_dims,
        (positive_dims + rng.integers(1, settings.dimensions, size=n_slots))
        % settings.dimensions,
    )


def _sum_contexts(
    batches: Iterable[pa.RecordBatch], settings: QualitySettings
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial context vector sums. Integer sums make the result order-independent."""
    positive_dims, negative_dims = make_index_vectors(settings)
    sums = np.zeros(len(positive_dims) * settings.dimensions, np.int64)
    for block in iter_text_blocks(batches):
        slot_arrays, bounds = word_slots(block["text"], len(positive_dims))
        has_previous = np.ones(bounds[-1] + 1, bool)
        has_previous[bounds] = False
        right_indices = np.flatnonzero(has_previous)
        for slots in slot_arrays:
            left = slots[right_indices - 1]
            right = slots[right_indices]
            for word, neighbour in ((left, right), (right, left)):
                np.add.at(
                    sums, word * settings.dimensions + positive_dims[neighbour], 1
                )
                np.add.at(
                    sums, word * settings.dimensions + negative_dims[neighbour], -1
                )
    stripes = sums.reshape(-1, STRIPE_SLOTS * settings.dimensions)
    nonzero_stripes = np.flatnonzero(stripes.any(axis=1))
    yield pa.record_batch(
        {
            "stripe": nonzero_stripes,
            "sums": matrix_to_list_column(stripes[nonzero_stripes]),
        }
    )


def _sum_stripes(
    key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        flatten_lists(batch["sums"])[0].reshape(len(batch), -1).sum(axis=0)
        for batch in batches
    )
    yield pa.record_batch(
        {"stripe": [key[0].as_py()], "sums": matrix_to_list_column(total[None])}
    )


def fit_word_vectors(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> np.ndarray:
    """Compute each slot's unit vector in a single pass over all texts. Unused slots are zero."""
    schema = "stripe long, sums array<long>"
    partial_sums = documents.select(text_or_empty()).mapInArrow(
        partial(_sum_contexts, settings=settings), schema
    )
    totals = partial_sums.groupBy("stripe").applyInArrow(_sum_stripes, schema).toArrow()
    vectors = np.zeros((len(make_index_vectors(settings)[0]), settings.dimensions))
    stripes = vectors.reshape(-1, STRIPE_SLOTS * settings.dimensions)
    stripes[totals["stripe"].to_numpy()] = flatten_lists(totals["sums"])[0].reshape(
        -1, stripes.shape[1]
    )
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one row of pooled features per text.

    For both words and shapes, the features are the mean and standard deviation of the vectors, and ``log1p`` of the
    total and distinct slot counts.
    """
    slot_arrays, bounds = word_slots(texts, len(vectors))
    n_words, features = np.diff(bounds), []
    for slots in slot_arrays:
        row_slot_keys = np.sort(
            np.repeat(np.arange(len(texts)) * len(vectors), n_words) + slots
        )
        runs = run_bounds(row_slot_keys)
        distinct_slots = row_slot_keys[runs[:-1]] % len(vectors)
        counts = np.diff(runs).astype(np.float32)
        offsets = np.searchsorted(runs, bounds)
        sums = np.zeros((2, len(texts), vectors.shape[1]))
        for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
            row_vectors = vectors.take(distinct_slots[start:stop], axis=0)
            sums[0, row], sums[1, row] = (
                counts[start:stop] @ row_vectors,
                counts[start:stop] @ row_vectors**2,
            )
        mean, mean_square = sums / np.maximum(n_words, 1)[:, None]
        features += (
            mean,
            np.sqrt(np.maximum(mean_square - mean**2, 0)),
            np.log1p(n_words),
            np.log1p(np.diff(offsets)),
        )
    return np.column_stack(features).astype(np.float32)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit word vectors on all documents, and train the network on ``labels`` (``doc_id`` and a 0/1 ``quality``).

    Rows with a null id or label are ignored, and duplicate labels count as votes. With no labels, every score is 0.5.
    """
    vectors = fit_word_vectors(documents, settings)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield block.drop_columns("text").append_column(
                "pooled",
                matrix_to_list_column(pool_word_vectors(block["text"], vectors)),
            )

    sample = sample_labelled_documents(
        documents, labels, ["quality"], settings.max_rows, settings.seed
    )
    sample = (
        sample.mapInArrow(
            extract_features, "draw long, labels array<int>, pooled array<float>"
        )
        .toArrow()
        .sort_by("draw")
    )
    inputs = flatten_lists(sample["pooled"])[0].reshape(
        -1, 4 * (settings.dimensions + 1)
    )
    targets = flatten_lists(sample["labels"])[0]
    is_train = np.arange(1, len(targets) + 1) % settings.calibration_every != 0
    network = TwoLayerNetwork.fit(
        inputs[is_train],
        targets[is_train],
        settings.hidden_units,
        settings.steps,
        settings.weight_decay,
        settings.seed,
    )
    return QualityModel(
        vectors, network.calibrated(inputs[~is_train], targets[~is_train])
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability of label 1 given only the row's text. Requires no shuffle.

    Null or empty texts are scored as having no words; long texts are not truncated. Rows are scored independently,
    so null ids and duplicate rows pass through. Empty input returns an empty result.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})])
        scores = [
            model.network.probabilities(pool_word_vectors(block["text"], model.vectors))
            for block in blocks
        ]
        return pa.array(np.concatenate([[], *scores]))

    return documents.withColumn(
        "quality_score", F.arrow_udf(score_texts, "double")(text_or_empty())
    )
