"""DuckDB SQL for the queries that apply the stored network."""

from timbrel.queries.preparation_sql import IS_VALID_VECTOR, PAIRS


def tensor(name: str) -> str:
    """Build a scalar subquery that returns a stored tensor's values as a list."""
    return f"(SELECT weights FROM network_weights WHERE tensor = '{name}')"


def dense_layer_sql(input_sql: str, layer: int, activation: str) -> str:
    """Build SQL that selects ``row_id`` and a dense layer's output list ``x``; ``activation`` is an expression in ``z``."""
    return f"""
        SELECT row_id, list_transform(
                   list_transform(units, lambda unit: list_dot_product(x, unit.w) + unit.b),
                   lambda z: {activation}) AS x
        FROM (SELECT *, (
            SELECT list_transform(range(w.shape[2]), lambda j: {{
                       'w': list_transform(range(w.shape[1]), lambda i: w.weights[i * w.shape[2] + j + 1]),
                       'b': w.biases[j + 1]}})
            FROM (SELECT *, {tensor(f'b{layer}')} AS biases FROM network_weights WHERE tensor = 'w{layer}') AS w
        ) AS units FROM ({input_sql}))"""


def input_normalization_sql(mean: str, variance: str) -> str:
    """Build SQL that selects ``row_id`` and the batch-normalized input list ``x``.

    ``mean`` and ``variance`` are SQL expressions for the statistics of input ``i``.
    """
    return f"""
        SELECT row_id, list(y ORDER BY i) AS x
        FROM (
            SELECT *, {tensor('gamma')}[i] * (value - {mean}) / sqrt({variance} + 0.001) + {tensor('beta')}[i] AS y
            FROM (
                SELECT row_id, unnest(range(1, 28)) AS i, unnest(features) AS value
                FROM training_features WHERE {IS_VALID_VECTOR}))
        GROUP BY row_id"""


NETWORK_INPUT_NORM = f"""
    SELECT row_id, {', '.join(f'x[{index + 1}] AS f{index}' for index in range(27))}
    FROM ({input_normalization_sql('avg(value) OVER (PARTITION BY i)', 'var_pop(value) OVER (PARTITION BY i)')})"""

STORED_NORMALIZATION = input_normalization_sql(
    f"{tensor('moving_mean')}[i]", f"{tensor('moving_variance')}[i]"
)
HIDDEN_UNITS = dense_layer_sql(
    dense_layer_sql(STORED_NORMALIZATION, 1, "greatest(z, 0)"), 2, "greatest(z, 0)"
)

SCORED_VECTORS = f"""
    WITH scores AS MATERIALIZED (SELECT *, list_max(x) AS top FROM ({dense_layer_sql(HIDDEN_UNITS, 3, 'z')})),
    odds AS (SELECT row_id, list_transform(x, lambda z: exp(z - top)) AS e FROM scores),
    scored AS (
        SELECT row_id, (list_position(e, list_max(e)) - 1)::DOUBLE AS prediction,
               list_transform(e, lambda share: share / list_sum(e)) AS p
        FROM odds
    )
    SELECT scored.*, class_name AS predicted_genre
    FROM scored LEFT JOIN label_names ON task = 'genre' AND label = prediction"""

NETWORK_SCORE = f"""
    SELECT row_id, prediction, predicted_genre, {', '.join(f'p[{index + 1}] AS p{index}' for index in range(10))}
    FROM ({SCORED_VECTORS})"""

NETWORK_EVALUATE = f"""
    SELECT count(*) AS n_rows, count(*) FILTER (prediction = label) AS n_correct,
           avg((prediction = label)::INT) AS accuracy, avg(-ln(greatest(p[label::INT + 1], 1e-7))) AS loss
    FROM ({SCORED_VECTORS}) JOIN ({PAIRS}) USING (row_id)"""
