"""One-vs-rest gradient-boosted tree classifiers for detecting a target genre."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from timbrel.models.classifier import (
    FittingRows,
    InputAssembler,
    get_ensemble_members,
    get_scaler,
)
from timbrel.models.ensembles import BoostedClassifier
from timbrel.models.tuning import (
    TuningResult,
    select_best_params,
    max_concurrent_fits,
    mean_score,
)
from timbrel.operators.labels import detector_classes, one_vs_rest
from timbrel.operators.metrics import detection_aggregates
from timbrel.runtime import cached, run_concurrently, create_local_dataframe
from timbrel.settings import NUM_FOLDS, SEED

VALIDATION_SCHEMA = (
    "num_trees int, max_depth int, step_size double, fold int, "
    "tp bigint, fp bigint, fn bigint, tn bigint, weighted_f1 double, mean_weighted_f1 double, is_best boolean"
)


@dataclass(frozen=True, order=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees with logistic loss."""

    num_trees: int = 50
    max_depth: int = 2
    step_size: float = 0.1


DEFAULT_BOOSTING = BoostingParams()


def _build_boosted_classifier(setting: BoostingParams, seed: int) -> BoostedClassifier:
    return BoostedClassifier(
        maxIter=setting.num_trees,
        maxDepth=setting.max_depth,
        stepSize=setting.step_size,
        seed=seed,
    )


def fit_detector(
    rows: DataFrame,
    target: str,
    setting: BoostingParams = DEFAULT_BOOSTING,
    seed: int = SEED,
) -> PipelineModel:
    """Fit a detector on rows with ``inputs`` and ``genre``; class 1 is the target."""
    return FittingRows(one_vs_rest(rows, target), detector_classes(target)).fit(
        _build_boosted_classifier(setting, seed)
    )


def fit_detectors(
    rows: DataFrame,
    targets: Sequence[str],
    setting: BoostingParams = DEFAULT_BOOSTING,
    seed: int = SEED,
) -> dict[str, PipelineModel]:
    """Fit one detector per target as in `fit_detector`, scaling the data only once. Targets must be distinct."""
    label = (
        F.array_position(F.lit(list(targets)).cast("array<string>"), F.col("genre")) - 1
    )
    training_data = FittingRows(rows.withColumn("label", label), targets)
    with cached(training_data.scaled) as scaled_df:
        fit_tasks = (
            partial(
                training_data.one_vs_rest(index).fit,
                _build_boosted_classifier(setting, seed),
            )
            for index in range(len(targets))
        )
        return dict(
            zip(
                targets,
                run_concurrently(
                    rows.sparkSession, fit_tasks, max_concurrent_fits(scaled_df)
                ),
            )
        )


def validate_detector(
    rows: DataFrame,
    target: str,
    grid: Sequence[BoostingParams] = (DEFAULT_BOOSTING,),
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> tuple[BoostingParams, DataFrame]:
    """Cross-validate a grid and return the parameters with the best mean weighted F1, plus per-fold metrics."""

    def evaluate_fold(setting: BoostingParams, fold: int) -> Row:
        detector = fit_detector(rows.filter(f"fold != {fold}"), target, setting, seed)
        validation_df = one_vs_rest(rows.filter(f"fold = {fold}"), target)
        return detector.transform(validation_df).agg(*detection_aggregates()).first()

    trials = list(product(grid, range(folds)))
    tasks = (partial(evaluate_fold, setting, fold) for setting, fold in trials)
    fold_metrics = dict(
        zip(
            trials,
            run_concurrently(rows.sparkSession, tasks, max_concurrent_fits(rows)),
        )
    )
    mean_scores = {
        setting: mean_score(
            fold_metrics[setting, fold].weighted_f1 for fold in range(folds)
        )
        for setting in grid
    }
    best_params = select_best_params(mean_scores)
    report_rows = (
        (
            *astuple(setting),
            fold,
            *metrics,
            mean_scores[setting],
            setting == best_params,
        )
        for (setting, fold), metrics in fold_metrics.items()
    )
    return best_params, create_local_dataframe(
        rows.sparkSession, report_rows, VALIDATION_SCHEMA
    )


def tune_detector(
    rows: DataFrame,
    target: str,
    grid: Sequence[BoostingParams] = (DEFAULT_BOOSTING,),
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> TuningResult[BoostingParams]:
    """Cross-validate a grid and refit with the best parameters. With one candidate, both steps run concurrently."""
    validate = partial(validate_detector, rows, target, grid, folds, seed)
    if len(grid) == 1:
        refit = partial(fit_detector, rows, target, grid[0], seed)
        (best_params, report_df), model = run_concurrently(
            rows.sparkSession, [validate, refit]
        )
        return TuningResult(best_params, model, report_df)
    best_params, report_df = validate()
    return TuningResult(
        best_params, fit_detector(rows, target, best_params, seed), report_df
    )


def _with_margins(detector: PipelineModel, rows: DataFrame, n_trees: int) -> DataFrame:
    """Add ``margins``, the cumulative margin after each tree. Values are null if the training set was empty."""
    if not get_ensemble_members(detector):
        return rows.withColumn(
            "margins", F.expr(f"array_repeat(double(NULL), {n_trees})")
        )
    (model,) = get_ensemble_members(detector)
    rows = (
        get_scaler(detector)
        .transform(InputAssembler().transform(rows))
        .select("split", "label", "features")
    )
    for tree_id, tree in enumerate(model.trees):
        rows = tree.setPredictionCol(f"tree{tree_id}").transform(rows)
    weighted_predictions = F.array(
        *(
            F.col(f"tree{tree_id}") * weight
            for tree_id, weight in enumerate(model.treeWeights)
        )
    )
    cumulative_margins = F.aggregate(
        weighted_predictions,
        F.lit([0.0]),
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
    )
    return rows.withColumn("margins", F.slice(cumulative_margins, 2, n_trees))


def boosting_history(
    detector: PipelineModel, rows: DataFrame, setting: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Compute loss and accuracy per boosting round and ``split`` in one pass. Requires a 0/1 ``label`` column."""
    margins_df = _with_margins(detector, rows, setting.num_trees)
    # The model's probability of class 1 is 1 / (1 + exp(-2 * margin)).
    log_odds = "2 * margin * (2 * label - 1)"
    metrics_df = (
        margins_df.selectExpr(
            "split", "label", "posexplode_outer(margins) AS (tree, margin)"
        )
        .groupBy(F.expr("tree + 1 AS round_no"), "split")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                f"avg(greatest(-{log_odds}, 0D) + log1p(exp(-abs({log_odds})))) AS loss"
            ),
            F.expr("avg(int((margin > 0) = (label = 1))) AS accuracy"),
        )
    )
    round_split_pairs = product(range(1, setting.num_trees + 1), ("train", "test"))
    all_rounds_df = create_local_dataframe(
        rows.sparkSession, round_split_pairs, "round_no int, split string"
    )
    return all_rounds_df.join(metrics_df, ["round_no", "split"], "left").na.fill(
        {"n_rows": 0}
    )
