"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model over the text's terms (words, stems, and runs of punctuation or symbols)
and the predicted probabilities of all preceding categories. Training uses out-of-fold probabilities, so later models
weight an earlier one by its performance on unseen text rather than on its training data.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.llm.batches import (
    flatten_lists,
    to_list_column,
    matrix_to_list_column,
    iter_text_blocks,
)
from timbrel.llm.documents import doc_id, sample_labelled_documents, text_or_empty
from timbrel.llm.learning import SparseMatrix, fit_logistic, sigmoid
from timbrel.llm.words import TermSplitter, deduplicate_per_row
from timbrel.llm.workspace import Workspace

STEM_LETTERS = 5


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a classifier chain.

    Training uses at most ``max_rows`` labelled documents. Each model selects all terms whose signed Pearson statistic
    on its own training rows is at least ``min_evidence``.
    """

    max_rows: int = 20_000
    min_evidence: float = 12.0
    folds: int = 5
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category weights for the intercept, text length, terms and preceding categories' probabilities."""

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: tuple[np.ndarray, ...]

    def predict(self, features: SparseMatrix) -> np.ndarray:
        """Return predicted probabilities with one column per category."""
        probabilities = []
        for weights in self.weights:
            probabilities.append(sigmoid(features @ weights))
            features = features.with_column(probabilities[-1])
        return np.column_stack(probabilities)


def _extract_terms(
    texts: pa.Array, split: TermSplitter
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct term and stem hashes, and the per-text offsets."""
    strings = texts.to_pylist()
    terms = split(strings)
    stems = split(strings, STEM_LETTERS)
    return deduplicate_per_row(
        np.column_stack([terms.hashes, stems.hashes]).ravel(), 2 * terms.bounds
    )


def _encode_terms(
    hashes: np.ndarray, bounds: np.ndarray, vocabulary: np.ndarray
) -> pa.RecordBatch:
    """Encode each text's distinct terms as a count (``size``) and the indices of in-vocabulary terms (``listed``)."""
    indices = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    hits = np.flatnonzero(indices >= 0)
    return pa.record_batch(
        {
            "size": np.diff(bounds),
            "listed": to_list_column(indices[hits], hits.searchsorted(bounds)),
        }
    )


def _build_feature_matrix(
    encoded: pa.RecordBatch | pa.Table, n_terms: int
) -> SparseMatrix:
    """Build one row per text: an intercept, log1p of the term count, and a binary indicator per vocabulary term."""
    (term_indices, bounds), row_indices = flatten_lists(encoded["listed"]), np.arange(
        len(encoded)
    )
    rows = np.concatenate(
        [row_indices, row_indices, np.repeat(row_indices, np.diff(bounds))]
    )
    columns = np.concatenate([np.repeat([0, 1], len(row_indices)), 2 + term_indices])
    values = [
        np.ones(len(row_indices)),
        np.log1p(encoded["size"].to_numpy()),
        np.ones(len(term_indices), np.float32),
    ]
    return SparseMatrix(
        rows,
        columns,
        np.concatenate(values, dtype=np.float32),
        (len(row_indices), 2 + n_terms),
    )


def _signed_pearson_statistic(
    positive_count, doc_count, base_rate: float, abs_func: Callable = abs
):
    """Compute Pearson's statistic for a term, negative if underrepresented in positives. Rare terms are damped."""
    residual = positive_count - doc_count * base_rate
    return (
        residual * abs_func(residual) / ((doc_count + 3) * base_rate * (1 - base_rate))
    )


def _base_rate(labels: np.ndarray) -> float:
    return float((labels.sum() + 1) / (len(labels) + 2))


def _select_candidate_terms(
    sample: DataFrame, labels: np.ndarray, folds: np.ndarray, settings: ChainSettings
) -> np.ndarray:
    """Return the terms that reach ``min_evidence`` for any model, whether fitted on all rows or with a fold held out."""
    counts, statistics = {}, []
    for category, targets in enumerate(labels.T):
        # Fold -1 holds out no rows. No model depends on the last category, so it needs no out-of-fold fits.
        for fold in range(-1, settings.folds if category < labels.shape[1] - 1 else 0):
            total_col = f"holders_{fold + 1}"
            positive_col = f"positive_{category}_{fold + 1}"
            counts[total_col] = F.count_if(F.col("fold") != fold)
            counts[positive_col] = F.count_if(
                (F.col("fold") != fold) & (F.col("labels")[category] == 1)
            )
            statistics.append(
                _signed_pearson_statistic(
                    F.col(positive_col),
                    F.col(total_col),
                    _base_rate(targets[folds != fold]),
                    F.abs,
                )
            )
    exploded = sample.select(
        F.pmod("draw", settings.folds).alias("fold"),
        "labels",
        F.explode("terms").alias("term"),
    )
    term_counts = exploded.groupBy("term").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    candidates = term_counts.filter(
        F.array_max(F.array(*statistics)) >= settings.min_evidence
    )
    return np.sort(candidates.select("term").toArrow()["term"].to_numpy())


def _fit_binary_classifier(
    features: SparseMatrix,
    labels: np.ndarray,
    train_mask: np.ndarray,
    n_terms: int,
    settings: ChainSettings,
):
    """Fit logistic regression weights on the masked rows. Terms below ``min_evidence`` on those rows get weight 0."""
    term_slice = slice(2, 2 + n_terms)
    feature_mask = np.ones(features.shape[1], bool)
    counts = (
        features.column_sums(train_mask & (labels == 1))[term_slice],
        features.column_sums(train_mask)[term_slice],
    )
    feature_mask[term_slice] = (
        _signed_pearson_statistic(*counts, _base_rate(labels[train_mask]))
        >= settings.min_evidence
    )
    weights = np.zeros(features.shape[1])
    weights[feature_mask] = fit_logistic(
        features.select(train_mask, feature_mask), labels[train_mask], settings.ridge
    )
    return weights


def fit_chain_weights(
    features: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    folds: np.ndarray,
    settings: ChainSettings,
) -> tuple[np.ndarray, ...]:
    """Fit each category's weights in order, adding out-of-fold probabilities of earlier categories as features."""
    features, n_terms, chain_weights = (
        SparseMatrix.of(features),
        features.shape[1] - 2,
        [],
    )
    for targets in labels.T:
        chain_weights.append(
            _fit_binary_classifier(
                features, targets, np.ones(len(labels), bool), n_terms, settings
            )
        )
        if len(chain_weights) < labels.shape[1]:
            oof_probabilities = np.empty(len(labels), np.float32)
            for fold in range(settings.folds):
                weights = _fit_binary_classifier(
                    features, targets, folds != fold, n_terms, settings
                )
                oof_probabilities[folds == fold] = sigmoid(features @ weights)[
                    folds == fold
                ]
            features = features.with_column(oof_probabilities)
    return tuple(chain_weights)


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a classifier chain in ``categories`` order. ``labels`` must have ``doc_id`` and a 0/1 column per category.

    Rows with a null id or label are ignored, and duplicate labels act as votes. With no labels, every probability is 0.5.
    """
    split = TermSplitter(signs=True)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield block.drop_columns("text").append_column(
                "terms", to_list_column(*_extract_terms(block["text"], split))
            )

    with Workspace(documents.sparkSession, "toxicity") as workspace:
        sample = sample_labelled_documents(
            documents, labels, categories, settings.max_rows, settings.seed
        )
        sample = workspace.store(
            sample.mapInArrow(
                tokenize, "draw long, labels array<int>, terms array<long>"
            )
        )
        label_table = sample.select("draw", "labels").toArrow().sort_by("draw")
        targets = flatten_lists(label_table["labels"])[0].reshape(-1, len(categories))
        folds = label_table["draw"].to_numpy() % settings.folds
        vocabulary = _select_candidate_terms(sample, targets, folds, settings)

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _encode_terms(
                    *flatten_lists(batch["terms"]), vocabulary
                ).append_column("draw", batch["draw"])

        encoded = (
            sample.mapInArrow(encode, "size long, listed array<int>, draw long")
            .toArrow()
            .sort_by("draw")
        )
    return ClassifierChain(
        tuple(categories),
        vocabulary,
        fit_chain_weights(
            _build_feature_matrix(encoded, len(vocabulary)), targets, folds, settings
        ),
    )


def score_toxicity(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return ``doc_id`` and a ``scores`` struct of per-category probabilities for each row, without a shuffle.

    Null and empty texts are scored as having no terms, and long texts are not truncated. Rows are scored independently,
    so null ids and duplicate rows pass through. Extra columns are ignored, and empty input produces empty output.
    """
    split = TermSplitter(signs=True)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            features = _build_feature_matrix(
                _encode_terms(*_extract_terms(block["text"], split), chain.terms),
                len(chain.terms),
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "scores": matrix_to_list_column(chain.predict(features)),
                }
            )

    scored = documents.select(doc_id(), text_or_empty()).mapInArrow(
        score, "doc_id long, scores array<double>"
    )
    score_columns = (
        F.col("scores")[index].alias(category)
        for index, category in enumerate(chain.categories)
    )
    return scored.select("doc_id", F.struct(*score_columns).alias("scores"))
