"""DuckDB reference SQL for the queries on the prediction log."""

from timbrel.queries.features_sql import is_number

IS_EVALUABLE = f"{is_number('label')} AND {is_number('prediction')}"

DECODE_LABELS = """
    SELECT clip_id, model, log.task, log.label, prediction,
           actual.class_name AS actual_name, predicted.class_name AS predicted_name
    FROM prediction_log AS log
    LEFT JOIN label_names AS actual ON actual.task = log.task AND actual.label = log.label
    LEFT JOIN label_names AS predicted ON predicted.task = log.task AND predicted.label = log.prediction"""

CONFUSION_COUNTS = f"""
    SELECT model, task, row_number() OVER (PARTITION BY model, task ORDER BY label, prediction)::INT AS position,
           label, prediction, count(*) AS n
    FROM prediction_log
    WHERE {IS_EVALUABLE}
    GROUP BY model, task, label, prediction"""

CONFUSION_MATRIX = """
    WITH cells AS (
        SELECT model, task, actual.label, predicted.label AS prediction,
               actual.class_name AS actual_name, predicted.class_name AS predicted_name
        FROM (SELECT DISTINCT model, task FROM prediction_log)
        JOIN label_names AS actual USING (task)
        JOIN label_names AS predicted USING (task)
    )
    SELECT cells.*, count(clip_id) AS n
    FROM cells LEFT JOIN prediction_log USING (model, task, label, prediction)
    GROUP BY ALL"""

CLASS_REPORT = f"""
    SELECT model, task, names.label, class_name,
           count(*) FILTER (log.label = names.label) AS n_actual,
           count(*) FILTER (prediction = names.label) AS n_predicted,
           count(*) FILTER (log.label = names.label AND prediction = names.label) AS n_correct,
           n_correct / greatest(n_predicted, 1) AS class_precision,
           n_correct / greatest(n_actual, 1) AS class_recall,
           2 * n_correct / greatest(n_actual + n_predicted, 1) AS f1
    FROM ({DECODE_LABELS}) AS log JOIN label_names AS names USING (task)
    WHERE actual_name IS NOT NULL AND predicted_name IS NOT NULL
    GROUP BY model, task, names.label, class_name"""

MODEL_COMPARISON = f"""
    WITH judged AS (SELECT * FROM prediction_log WHERE {IS_EVALUABLE}),
    actual AS (
        SELECT model, task, label, count(*) AS n, count(*) FILTER (label = prediction) AS hits FROM judged GROUP BY ALL
    ),
    predicted AS (SELECT model, task, prediction AS label, count(*) AS n_predicted FROM judged GROUP BY ALL)
    SELECT model, task, sum(n)::BIGINT AS n_rows, sum(hits) / sum(n) AS accuracy,
           sum(n * 2 * hits / (n + coalesce(n_predicted, 0))) / sum(n) AS weighted_f1,
           max(n) / sum(n) AS majority_accuracy,
           2 * majority_accuracy ** 2 / (1 + majority_accuracy) AS majority_weighted_f1
    FROM actual LEFT JOIN predicted USING (model, task, label)
    GROUP BY model, task"""

WEAKEST_GENRE = f"""
    WITH weakest AS (
        SELECT * FROM ({CLASS_REPORT})
        WHERE task = 'genre' AND n_actual > 0
        QUALIFY row_number() OVER (PARTITION BY model ORDER BY class_recall, label) = 1
    ), mistakes AS (
        SELECT * FROM ({CONFUSION_MATRIX})
        WHERE label != prediction AND n > 0
        QUALIFY row_number() OVER (PARTITION BY model, task, label ORDER BY n DESC, prediction) = 1
    )
    SELECT model, class_name AS genre, n_actual, class_recall,
           predicted_name AS mistaken_for, coalesce(n, 0) AS n_mistaken
    FROM weakest LEFT JOIN mistakes USING (model, task, label)"""

MODEL_LOG_LOSS = """
    SELECT model, task, count(*) AS n_rows, avg(-ln(greatest(p, 1e-7))) AS loss,
           count(*) FILTER (p < 1e-7) AS n_floored
    FROM (SELECT *, unnest(probability) AS p, generate_subscripts(probability, 1) - 1 AS class FROM prediction_log)
    WHERE class = label AND p BETWEEN 0 AND 1
    GROUP BY model, task"""

DETECTOR_ROC_AUC = """
    WITH ranked AS (
        SELECT model, label,
               rank() OVER (PARTITION BY model ORDER BY probability[2])
                   + (count(*) OVER (PARTITION BY model, probability[2]) - 1) / 2 AS mid_rank
        FROM prediction_log
        WHERE task = 'disco' AND label IN (0, 1) AND probability[2] BETWEEN 0 AND 1
    )
    SELECT model, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM ranked
    GROUP BY model"""

MODEL_AGREEMENT = f"""
    WITH latest AS (
        SELECT *, label = prediction AS is_right
        FROM prediction_log
        WHERE {IS_EVALUABLE}
        QUALIFY row_number() OVER (PARTITION BY task, model, clip_id ORDER BY scored_at DESC, prediction, label) = 1
    )
    SELECT task, a.model AS model_a, b.model AS model_b, count(*) AS n_clips,
           count(*) FILTER (a.prediction = b.prediction) AS n_agree,
           count(*) FILTER (a.is_right AND b.is_right) AS both_right,
           count(*) FILTER (a.is_right > b.is_right) AS only_a_right,
           count(*) FILTER (a.is_right < b.is_right) AS only_b_right,
           count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
    FROM latest AS a JOIN latest AS b USING (task, clip_id)
    WHERE a.model < b.model
    GROUP BY ALL"""
