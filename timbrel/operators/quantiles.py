"""Approximate quantiles of multiple columns per key, using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.functions.expressions import array_to_columns

RANK_ERROR = 0.002


def approximate_quantiles(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    percentiles: Sequence[int],
    name_column: str,
    count_column: str,
) -> DataFrame:
    """Return the column name, exact count and quantiles such as ``p50`` for each key and column with non-null values.

    Each quantile is an actual value from the group, with a relative rank error of at most `RANK_ERROR`.
    """
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries_sql = ", ".join(
        f"""named_struct(
            '{name_column}', '{column}',
            '{count_column}', count({column}),
            'quantiles', percentile_approx({column}, array({fractions_sql}), {round(1 / RANK_ERROR)}))"""
        for column in columns
    )
    return (
        df.groupBy(key)
        .agg(F.expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr(key, "inline(summaries)")
        .filter(f"{count_column} > 0")
        .selectExpr(
            key,
            name_column,
            count_column,
            *array_to_columns(
                "quantiles", (f"p{percentile:02d}" for percentile in percentiles)
            ),
        )
    )
