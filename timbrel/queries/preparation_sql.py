"""DuckDB SQL for the queries that prepare training data."""

from timbrel.queries.features_sql import DROP_INCOMPLETE_ROWS, TRAINABLE_ROWS
from timbrel.schema import MODEL_INPUTS

INDEX_LABELS = f"""
    SELECT genre, (row_number() OVER (ORDER BY count(*) DESC, genre) - 1)::DOUBLE AS label, count(*) AS n_rows
    FROM ({DROP_INCOMPLETE_ROWS})
    GROUP BY genre"""

ONE_VS_REST_LABEL = f"""
    SELECT filename, genre, (genre = 'disco')::INT AS label_disco,
           if(genre = 'disco', 'disco', 'not_disco') AS class_name
    FROM ({DROP_INCOMPLETE_ROWS})"""

ASSEMBLE_FEATURES = f"""
    SELECT filename, genre, label, {', '.join(f'{name} AS f{index}' for index, name in enumerate(MODEL_INPUTS))}
    FROM ({TRAINABLE_ROWS}) JOIN ({INDEX_LABELS}) USING (genre)"""

STANDARD_SCORES = ", ".join(
    f"if(min({name}) OVER () = max({name}) OVER (), 0, ({name} - avg({name}) OVER ()) / stddev_samp({name}) OVER ()) AS f{index}"
    for index, name in enumerate(MODEL_INPUTS)
)

STANDARDIZE_FEATURES = (
    f"SELECT filename, genre, {STANDARD_SCORES} FROM ({TRAINABLE_ROWS})"
)

IS_VALID_VECTOR = (
    "len(features) = 27 AND len(list_filter(features, lambda x: isfinite(x))) = 27"
)

VALIDATED_IDS = f"""
    SELECT row_id, features, labels[1] AS label, coalesce(n_label_rows, 0) AS n_label_rows,
           CASE WHEN training_features.row_id IS NULL THEN 'no_features'
                WHEN labels IS NULL THEN 'no_label'
                WHEN len(labels) > 1 THEN 'conflicting_labels'
                WHEN labels[1] IS NULL OR labels[1] NOT IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9) THEN 'bad_label'
                WHEN len(features) IS DISTINCT FROM 27 THEN 'bad_width'
                WHEN NOT ({IS_VALID_VECTOR}) THEN 'bad_value'
           END AS reason
    FROM training_features
    FULL JOIN (
        SELECT row_id, list(DISTINCT label) AS labels, count(*) AS n_label_rows FROM training_labels GROUP BY row_id
    ) USING (row_id)"""

PAIRS = f"SELECT row_id, label, features FROM ({VALIDATED_IDS}) WHERE reason IS NULL"

PAIR_FEATURES_LABELS = f"""
    SELECT row_id, label, {', '.join(f'features[{index + 1}] AS f{index}' for index in range(27))} FROM ({PAIRS})"""

TRAINING_PAIR_FAULTS = f"SELECT row_id, reason, n_label_rows FROM ({VALIDATED_IDS}) WHERE reason IS NOT NULL"

ONE_HOT_LABELS = f"""
    SELECT row_id, class_index, (class_index = label)::INT AS indicator
    FROM (SELECT row_id, label, unnest(range(max(label) OVER ()::INT + 1))::INT AS class_index FROM ({PAIRS}))"""
