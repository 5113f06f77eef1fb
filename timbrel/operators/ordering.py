"""Running totals that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from timbrel.sources.storage import materialize

WINDOW_ROWS = 200_000


def preceding_sum(value_sql: str, window: WindowSpec) -> Column:
    """Sum an integer expression over the preceding rows of a window, returning 0 for the first row."""
    return F.coalesce(
        F.expr(f"sum({value_sql})").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )


def with_preceding_sum(
    df: DataFrame,
    output_column: str,
    value_sql: str,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add ``output_column``: the sum of ``value_sql`` over preceding rows with the same keys, sorted by ``order_by``.

    Inputs of up to ``window_rows`` rows use a window per key. Larger inputs are range-partitioned evenly,
    regardless of key skew; each partition is summed independently and offset by the preceding partitions' totals.
    The input is scanned more than once, so pass a materialized DataFrame. Keys must not be null.
    """
    if df.count() <= window_rows:
        return df.withColumn(
            output_column,
            preceding_sum(value_sql, Window.partitionBy(*keys).orderBy(*order_by)),
        )

    range_keys = [*keys, "range_no"]
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    offsets = (
        materialized.groupBy(*range_keys)
        .agg(F.expr(f"sum({value_sql}) AS range_total"))
        .select(
            *range_keys,
            preceding_sum(
                "range_total", Window.partitionBy(*keys).orderBy("range_no")
            ).alias(output_column),
        )
    )
    local_sum = preceding_sum(
        value_sql, Window.partitionBy(*range_keys).orderBy(*order_by)
    )
    return materialized.join(offsets, range_keys).select(
        *df.columns, (F.col(output_column) + local_sum).alias(output_column)
    )
