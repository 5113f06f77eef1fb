"""Hyperparameter selection based on validation fold scores."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from timbrel.runtime import MAX_CONCURRENT_JOBS

CACHED_ROWS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class TuningResult[Setting]:
    """The best hyperparameters, the model refitted with them on all training rows, and the per-fold scores."""

    setting: Setting
    model: PipelineModel
    validation: DataFrame


def max_concurrent_fits(df: DataFrame) -> int:
    """Return the number of models to fit concurrently, which does not affect results.

    Each fit caches its own binned copy of the data.
    """
    max_cached_rows = (
        CACHED_ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return max(2, min(MAX_CONCURRENT_JOBS, max_cached_rows // max(1, df.count())))


def mean_score(scores: Iterable[float | None]) -> float | None:
    """Return the unweighted mean of the fold scores, ignoring missing values."""
    valid_scores = [score for score in scores if score is not None]
    return fmean(valid_scores) if valid_scores else None


def select_best_params[Setting](mean_scores: Mapping[Setting, float | None]) -> Setting:
    """Return the hyperparameters with the highest mean score, breaking ties by sort order (smaller model first)."""
    return max(sorted(mean_scores), key=lambda params: mean_scores[params] or 0.0)
