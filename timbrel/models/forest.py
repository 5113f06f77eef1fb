"""Random forest genre classifier and its grid search.

Trees are independent, so the search builds larger forests by adding subforests with the same tree parameters, and
deeper forests by warm-starting from shallower ones. The best candidate is then refit from scratch as one subforest.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from timbrel.functions.vectors import elements
from timbrel.models.binning import binned
from timbrel.models.classifier import (
    FittingRows,
    InputAssembler,
    get_ensemble_members,
    get_scaler,
)
from timbrel.models.dataset import held_for_fitting
from timbrel.models.grove import GroveClassifier, SubforestModel
from timbrel.models.tuning import TuningResult, select_best_params, mean_score
from timbrel.runtime import run_concurrently, create_local_dataframe
from timbrel.schema import INPUT_WIDTH, MODEL_INPUTS
from timbrel.settings import NUM_FOLDS, SEED

VALIDATION_SCHEMA = (
    "num_trees int, max_depth int, max_bins int, feature_subset string, "
    "fold int, n_rows bigint, accuracy double, mean_accuracy double, is_best boolean"
)


@dataclass(frozen=True, order=True)
class ForestSetting:
    """Hyperparameters for a random forest with bootstrap sampling and Gini impurity."""

    num_trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    feature_subset: str = "sqrt"

    @property
    def shape(self) -> "ForestSetting":
        """The per-tree parameters, with 'auto' normalized to 'sqrt', its equivalent for classification."""
        subset = "sqrt" if self.feature_subset == "auto" else self.feature_subset
        return replace(self, num_trees=1, feature_subset=subset)


def forest_grid(
    num_trees: Sequence[int] = (100, 150),
    max_depth: Sequence[int] = (5, 10),
    max_bins: Sequence[int] = (32,),
    feature_subset: Sequence[str] = ("auto", "sqrt"),
) -> tuple[ForestSetting, ...]:
    """Build a parameter grid from every combination of the given values."""
    return tuple(
        ForestSetting(*values)
        for values in product(num_trees, max_depth, max_bins, feature_subset)
    )


DEFAULT_FOREST = ForestSetting()
DEFAULT_GRID = forest_grid()


def _build_subforest(
    tree_params: ForestSetting,
    trees: int,
    index: int,
    seed: int,
    warm_start: SubforestModel | None,
) -> GroveClassifier:
    subforest_seed = int(np.random.SeedSequence(seed).generate_state(index + 1)[index])
    return GroveClassifier(
        trees,
        tree_params.max_depth,
        tree_params.feature_subset,
        subforest_seed,
        f"vote{index}",
        warm_start,
    )


def fit_forest(
    df: DataFrame,
    classes: Sequence[str],
    setting: ForestSetting = DEFAULT_FOREST,
    seed: int = SEED,
) -> PipelineModel:
    """Fit a random forest on ``inputs`` and ``label``. The model predicts null if the training set is empty."""
    return _fit_forests(df, classes, {setting.shape: {setting.num_trees}}, seed)[
        setting.shape
    ]


def _fit_forests(
    df: DataFrame,
    classes: Sequence[str],
    tree_counts: dict[ForestSetting, set[int]],
    seed: int,
) -> dict[ForestSetting, PipelineModel]:
    """Fit one forest per set of tree parameters, with a subforest for each increment in tree count."""
    training_data = FittingRows(df, classes)
    forests = {}
    if training_data.is_empty:
        return {tree_params: training_data.combine([]) for tree_params in tree_counts}
    for max_bins in {tree_params.max_bins for tree_params in tree_counts}:
        with binned(
            training_data.scaled, training_data.n_classes, max_bins
        ) as binned_data:
            warm_starts_by_subset = defaultdict(dict)
            for tree_params in sorted(
                tree_params
                for tree_params in tree_counts
                if tree_params.max_bins == max_bins
            ):
                warm_starts = warm_starts_by_subset[tree_params.feature_subset]
                tree_ranges = enumerate(
                    pairwise([0, *sorted(tree_counts[tree_params])])
                )
                subforest_specs = [
                    (end - start, index) for index, (start, end) in tree_ranges
                ]
                fit_tasks = [
                    partial(
                        _build_subforest(
                            tree_params, *spec, seed, warm_starts.get(spec)
                        ).fit,
                        binned_data,
                    )
                    for spec in subforest_specs
                ]
                subforests = run_concurrently(df.sparkSession, fit_tasks)
                warm_starts.update(zip(subforest_specs, subforests))
                forests[tree_params] = training_data.combine(subforests)
    return forests


def _count_correct_predictions(
    batches: Iterable[pa.RecordBatch], forests: list[list[Callable]]
) -> Iterator[pa.RecordBatch]:
    """Count correct predictions per batch as each subforest is added. Trials are numbered by forest, then subforest."""
    for batch in batches:
        correct_counts = []
        for vote_fns in forests:
            for votes in accumulate(vote_fn(batch["features"]) for vote_fn in vote_fns):
                # Match the floating-point rounding of `VoteAggregator` so that ties break the same way.
                totals = votes.cumsum(axis=1)[:, -1:]
                predictions = (votes / np.where(totals > 0, totals, 1)).argmax(axis=1)
                correct_counts.append(
                    np.count_nonzero(predictions == batch["label"].to_numpy())
                )
        yield pa.record_batch(
            {
                "trial": np.arange(len(correct_counts)),
                "hits": correct_counts,
                "n_rows": [len(batch)] * len(correct_counts),
            }
        )


def _evaluate_forests(
    forests: dict[ForestSetting, PipelineModel],
    validation_df: DataFrame,
    tree_counts: dict[ForestSetting, set[int]],
) -> dict[tuple[ForestSetting, int], float]:
    """Compute validation accuracy by tree parameters and tree count in one pass. The forests must share a scaler."""
    scaled_df = get_scaler(next(iter(forests.values()))).transform(
        InputAssembler().transform(validation_df)
    )
    vote_fns_by_forest = [
        [subforest.voter() for subforest in get_ensemble_members(forest)]
        for forest in forests.values()
    ]
    totals_df = (
        scaled_df.select(elements("features").alias("features"), "label")
        .mapInArrow(
            partial(_count_correct_predictions, forests=vote_fns_by_forest),
            "trial bigint, hits bigint, n_rows bigint",
        )
        .groupBy("trial")
        .sum("hits", "n_rows")
    )
    trials = [
        (tree_params, num_trees)
        for tree_params in forests
        for num_trees in sorted(tree_counts[tree_params])
    ]
    return {
        trials[trial_id]: n_correct / n_rows
        for trial_id, n_correct, n_rows in totals_df.collect()
    }


def tune_forest(
    df: DataFrame,
    classes: Sequence[str],
    grid: Sequence[ForestSetting] = DEFAULT_GRID,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> TuningResult[ForestSetting]:
    """Cross-validate a grid using the ``fold`` column and refit the most accurate candidate on all training rows.

    Each fold is scaled, binned and scored once, and its forests share trees, so the default grid's 40 scores need only
    20 fits, plus one for the final refit. Folds with an empty validation or training set have no score.
    """
    fold_sizes = dict(df.groupBy("fold").count().collect())
    tree_counts = defaultdict(set)
    for setting in grid:
        tree_counts[setting.shape].add(setting.num_trees)
    usable_folds = sorted(fold_sizes) if len(fold_sizes) > 1 else []
    # Folds run concurrently, so each needs fewer partitions than a standalone forest fit.
    with held_for_fitting(df) as cached_df:

        def evaluate_fold(fold: int) -> dict[tuple[ForestSetting, int], float]:
            forests = _fit_forests(
                cached_df.filter(f"fold != {fold}"), classes, tree_counts, seed
            )
            return _evaluate_forests(
                forests, cached_df.filter(f"fold = {fold}"), tree_counts
            )

        results = dict(
            zip(
                usable_folds,
                run_concurrently(
                    df.sparkSession,
                    (partial(evaluate_fold, fold) for fold in usable_folds),
                ),
            )
        )

    scores = {
        setting: [
            results.get(fold, {}).get((setting.shape, setting.num_trees))
            for fold in range(folds)
        ]
        for setting in grid
    }
    mean_scores = {
        setting: mean_score(fold_scores) for setting, fold_scores in scores.items()
    }
    best_params = select_best_params(mean_scores)
    report_rows = (
        (
            *astuple(setting),
            fold,
            fold_sizes.get(fold, 0),
            accuracy,
            mean_scores[setting],
            setting == best_params,
        )
        for setting, fold_scores in scores.items()
        for fold, accuracy in enumerate(fold_scores)
    )
    return TuningResult(
        best_params,
        fit_forest(df, classes, best_params, seed),
        create_local_dataframe(df.sparkSession, report_rows, VALIDATION_SCHEMA),
    )


def feature_importance(spark: SparkSession, forest: PipelineModel) -> DataFrame:
    """Rank features by normalized impurity decrease, averaged over the trees."""
    importances = next(
        (model.featureImportances.toArray() for model in get_ensemble_members(forest)),
        np.zeros(INPUT_WIDTH),
    )
    ranking = enumerate(np.argsort(-importances, kind="stable"), 1)
    rows = (
        (index, MODEL_INPUTS[index], importances[index], rank)
        for rank, index in ranking
    )
    return create_local_dataframe(
        spark, rows, "slot int, feature string, importance double, position int"
    )
