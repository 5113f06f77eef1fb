"""Classification metrics for any number of models at once.

Input rows have a ``label`` and a ``prediction``; ``keys`` identify the model. Most metrics build on
`count_confusions`, so the input is scanned once and only aggregated counts are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbrel.functions.expressions import is_number, ratio_or_zero
from timbrel.operators.labels import with_class_names
from timbrel.operators.ordering import with_preceding_sum
from timbrel.sources.storage import materialize

MODEL_KEYS = ("model", "task")
CLASS_TOTALS = ("n_actual", "n_predicted", "n_correct")
PROBABILITY_FLOOR = 1e-7
SKETCH_BITS = 14
IS_EVALUABLE = f"{is_number('label')} AND {is_number('prediction')}"


def cross_entropy(probability: str) -> str:
    """Return SQL for a row's cross-entropy loss, given the probability of its true class."""
    return f"(0 - ln(greatest({probability}, {PROBABILITY_FLOOR}D)))"


def count_confusions(
    predictions: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return the row count ``n`` for each observed (label, prediction) pair per model."""
    return (
        predictions.filter(IS_EVALUABLE)
        .groupBy(*keys, "label", "prediction")
        .agg(F.expr("count(*) AS n"))
    )


def order_confusions(counts: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Assign row numbers to each model's confusion counts, ordered by label, then prediction."""
    position = F.row_number().over(
        Window.partitionBy(*keys).orderBy("label", "prediction")
    )
    return counts.select(*keys, position.alias("position"), "label", "prediction", "n")


def full_confusion_matrix(predictions: DataFrame, label_names: DataFrame) -> DataFrame:
    """Build each model's confusion matrix over all classes of its task, including class names and zero counts."""
    counts = predictions.groupBy(*MODEL_KEYS, "label", "prediction").agg(
        F.expr("count(*) AS n")
    )
    counts = materialize(counts, "confusions")
    classes = label_names.groupBy("task").agg(
        F.expr("collect_list(struct(label, class_name)) AS classes")
    )
    cells = (
        counts.select(*MODEL_KEYS)
        .distinct()
        .join(classes, "task")
        .selectExpr("*", "inline(classes) AS (label, actual_name)")
        .selectExpr(
            "* EXCEPT (classes)", "inline(classes) AS (prediction, predicted_name)"
        )
    )
    return cells.join(counts, [*MODEL_KEYS, "label", "prediction"], "left").selectExpr(
        *MODEL_KEYS,
        "label",
        "prediction",
        "actual_name",
        "predicted_name",
        "coalesce(n, 0) AS n",
    )


def square_confusion_matrix(matrix: DataFrame, task: str) -> DataFrame:
    """Pivot a task's confusion matrices to a row per actual class and a column per predicted class, in index order."""
    cells = matrix.filter(F.col("task") == task)
    max_pivot_values = int(matrix.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    classes = sorted(
        cells.select("prediction", "predicted_name")
        .distinct()
        .take(max_pivot_values + 1)
    )
    if len(classes) > max_pivot_values:
        raise ValueError(
            f"Task {task!r} has too many classes for a square table; use the cells instead"
        )
    group_columns = ["model", "label", "actual_name"]
    pivoted = (
        cells.groupBy(*group_columns)
        .pivot("prediction", [index for index, _ in classes])
        .sum("n")
    )
    return pivoted.orderBy("model", "label").toDF(
        *group_columns, *(name for _, name in classes)
    )


def _class_totals(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the actual, predicted and correctly predicted rows per class."""
    stack_sql = (
        "stack(2, label, n, 0L, IF(label = prediction, n, 0L), prediction, 0L, n, 0L)"
    )
    return (
        counts.selectExpr(*keys, "double(label) AS label", "prediction", "n")
        .selectExpr(*keys, f"{stack_sql} AS (label, n_actual, n_predicted, n_correct)")
        .groupBy(*keys, "label")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in CLASS_TOTALS))
    )


def _f1(correct: str, actual: str, predicted: str) -> str:
    return ratio_or_zero(f"2 * {correct}", f"{actual} + {predicted}")


def classification_report(counts: DataFrame, label_names: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per class in ``label_names``, ignoring rows with an unknown label or prediction."""
    return (
        _class_totals(with_class_names(counts, label_names, "inner"), MODEL_KEYS)
        .join(label_names.withColumnRenamed("label", "class"), "task")
        .groupBy(*MODEL_KEYS, "class", "class_name")
        .agg(
            *(
                F.expr(f"sum(IF(label = class, {name}, 0)) AS {name}")
                for name in CLASS_TOTALS
            )
        )
        .withColumnRenamed("class", "label")
        .selectExpr(
            "*",
            f"{ratio_or_zero('n_correct', 'n_predicted')} AS class_precision",
            f"{ratio_or_zero('n_correct', 'n_actual')} AS class_recall",
            f"{_f1('n_correct', 'n_actual', 'n_predicted')} AS f1",
        )
    )


def compare_models(counts: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute each model's accuracy and weighted F1 alongside the majority-class baseline."""
    return (
        _class_totals(counts, keys)
        .groupBy(*keys)
        .agg(
            F.expr("sum(n_actual) AS n_rows"),
            F.expr("sum(n_correct) AS n_correct"),
            F.expr("sum(n_correct) / sum(n_actual) AS accuracy"),
            F.expr(
                f"sum(n_actual * {_f1('n_correct', 'n_actual', 'n_predicted')}) / sum(n_actual) AS weighted_f1"
            ),
            F.expr("max(n_actual) / sum(n_actual) AS majority_accuracy"),
        )
        .selectExpr(
            "*",
            "2 * majority_accuracy * majority_accuracy / (1 + majority_accuracy) AS majority_weighted_f1",
        )
    )


def detection_aggregates() -> list[Column]:
    """Return TP, FP, FN, TN and weighted F1 aggregates for a one-versus-rest detector; null predictions count as negative."""
    tp = "count_if(label = 1 AND prediction <=> 1)"
    fp = "count_if(label = 0 AND prediction <=> 1)"
    positives = "count_if(label = 1)"
    negatives = "count_if(label = 0)"
    fn = f"({positives} - {tp})"
    tn = f"({negatives} - {fp})"
    positive_f1 = _f1(tp, positives, f"{tp} + {fp}")
    negative_f1 = _f1(tn, negatives, f"{tn} + {fn}")
    weighted_sum = f"{positives} * {positive_f1} + {negatives} * {negative_f1}"
    aggregates = {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "weighted_f1": f"try_divide({weighted_sum}, count(*))",
    }
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]


def weakest_classes(
    counts: DataFrame, label_names: DataFrame, task: str = "genre"
) -> DataFrame:
    """Return each model's lowest-recall class and the class it is most often misclassified as."""
    misclassification_sql = (
        "IF(label != prediction, struct(n, -prediction, predicted_name), NULL)"
    )
    return (
        with_class_names(counts.filter(F.col("task") == task), label_names, "inner")
        .groupBy("model", "label", "actual_name")
        .agg(
            F.expr("sum(n) AS n_actual"),
            F.expr("sum(IF(label = prediction, n, 0)) / sum(n) AS class_recall"),
            F.expr(f"max({misclassification_sql}) AS mistake"),
        )
        .groupBy("model")
        .agg(
            F.expr(
                "min(struct(class_recall, label, actual_name, n_actual, mistake)) AS weakest"
            )
        )
        .selectExpr(
            "model",
            "weakest.actual_name AS genre",
            "weakest.n_actual",
            "weakest.class_recall",
            "weakest.mistake.predicted_name AS mistaken_for",
            "coalesce(weakest.mistake.n, 0) AS n_mistaken",
        )
    )


def _as_probability(value: str) -> str:
    return f"IF({value} >= 0 AND {value} <= 1, {value}, NULL)"


def log_loss(predictions: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute mean cross-entropy over the rows whose ``probability`` array has a valid entry for their label."""
    true_class_probability = (
        "get(probability, IF(label = rint(label), try_cast(label AS int), NULL))"
    )
    return (
        predictions.selectExpr(*keys, f"{_as_probability(true_class_probability)} AS p")
        .filter("p IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"avg({cross_entropy('p')}) AS loss"),
            F.expr(f"count_if(p < {PROBABILITY_FLOOR}D) AS n_floored"),
        )
    )


def detector_scores(predictions: DataFrame, task: str) -> DataFrame:
    """Return the valid rows of a binary task, with the probability of class 1 as ``score``."""
    return (
        predictions.filter(F.col("task") == task)
        .selectExpr("*", f"{_as_probability('get(probability, 1)')} AS score")
        .filter("score IS NOT NULL AND label + 0D IN (0, 1)")
    )


def roc_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC of ``score`` for a 0/1 ``label``, giving ties half weight.

    Rows are counted per distinct score, and a distributed running total counts the negatives with a lower score.
    """
    score_counts = scores.groupBy(*keys, "score").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    return (
        with_preceding_sum(
            materialize(score_counts, "scores"), "below", "negatives", keys, ["score"]
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(positives) AS n_positive"),
            F.expr("sum(negatives) AS n_negative"),
            F.expr("sum(positives * (below + negatives / 2)) AS wins"),
        )
        .selectExpr(
            "* EXCEPT (wins)",
            "try_divide(wins, double(n_positive) * n_negative) AS roc_auc",
        )
    )


def agreement(predictions: DataFrame) -> DataFrame:
    """Compute pairwise agreement between a task's models on the clips both scored, using their latest predictions.

    To avoid a self-join, each clip is reduced to a pattern with one entry per model: its agreement group and
    whether its prediction is correct. Only distinct patterns are exploded into model pairs.
    """
    latest_first_window = Window.partitionBy("task", "clip_id", "model").orderBy(
        F.desc("scored_at"), "prediction", "label"
    )
    agreement_group_sql = "array_position(verdicts.prediction, own.prediction)"
    pattern_sql = f"transform(verdicts, own -> struct(own.model, {agreement_group_sql} AS camp, own.is_right))"
    pattern_counts = (
        predictions.filter(IS_EVALUABLE)
        .withColumn("age", F.row_number().over(latest_first_window))
        .filter("age = 1")
        .groupBy("task", "clip_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(model, prediction, prediction = label AS is_right))) AS verdicts"
            )
        )
        .filter("size(verdicts) > 1")
        .groupBy("task", F.expr(f"{pattern_sql} AS pattern"))
        .agg(F.expr("count(*) AS n"))
    )
    conditions = {
        "n_clips": "true",
        "n_agree": "a.camp = b.camp",
        "both_right": "a.is_right AND b.is_right",
        "only_a_right": "a.is_right AND NOT b.is_right",
        "only_b_right": "b.is_right AND NOT a.is_right",
        "both_wrong": "NOT (a.is_right OR b.is_right)",
    }
    return (
        pattern_counts.selectExpr("*", "posexplode(pattern) AS (place, a)")
        .selectExpr(
            "task", "n", "a", "explode(slice(pattern, place + 2, size(pattern))) AS b"
        )
        .groupBy("task", F.expr("a.model AS model_a"), F.expr("b.model AS model_b"))
        .agg(
            *(
                F.expr(f"sum(IF({condition}, n, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def clips_per_class(predictions: DataFrame, label_names: DataFrame) -> DataFrame:
    """Count rows and estimate distinct clips (about 1% error) per model and predicted class in ``label_names``."""
    counts = predictions.groupBy(*MODEL_KEYS, "prediction").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64(clip_id), {SKETCH_BITS})) AS approx_clips"
        ),
    )
    class_names = label_names.selectExpr(
        "task", "label AS prediction", "class_name AS predicted_name"
    )
    return counts.join(class_names, ["task", "prediction"]).select(
        *MODEL_KEYS, "prediction", "predicted_name", "n_rows", "approx_clips"
    )
