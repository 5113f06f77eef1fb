"""Deterministic hash-based splits that are unaffected by row order, partitioning and task retries."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timbrel.operators.ordering import preceding_sum
from timbrel.settings import NUM_FOLDS, SEED

HOLDOUT_SHARE = 0.2
NUM_SPLIT_BUCKETS = 1_000_000
BUCKET_BITS = 15


def split_clips(
    df: DataFrame,
    test_fraction: float = HOLDOUT_SHARE,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and the ``fold`` of training rows, without a shuffle.

    Splits are assigned per clip, so repeated measurements of a clip never leak between train and test.
    """
    is_test = f"pmod(xxhash64({seed}, 'split', genre, filename), {NUM_SPLIT_BUCKETS}) < {round(test_fraction * NUM_SPLIT_BUCKETS)}"
    fold_sql = f"int(pmod(xxhash64({seed}, 'fold', genre, filename), {folds}))"
    return df.selectExpr(
        "*",
        f"IF({is_test}, 'test', 'train') AS split",
        f"IF({is_test}, NULL, {fold_sql}) AS fold",
    )


def _remaining_count_sql(count: str, holdout_fraction: float) -> str:
    """Return SQL for the row count left after holding out a fraction, rounded down in exact integer arithmetic."""
    remaining_fraction = 1 - Fraction(holdout_fraction).limit_denominator(
        NUM_SPLIT_BUCKETS
    )
    return f"({count} * {remaining_fraction.numerator} DIV {remaining_fraction.denominator})"


def split_exactly(
    pairs: DataFrame,
    test_fraction: float = HOLDOUT_SHARE,
    validation_fraction: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a pseudorandom ``position`` and use it to assign 'fit', 'validation' and 'test' splits of exact sizes.

    Rows are ordered by a hash of their unique ``row_id``. The leading bits of the hash give evenly sized buckets,
    so rows are numbered per bucket and only the 2^`BUCKET_BITS` bucket counts go through a single partition.
    The input is scanned twice, so pass a materialized DataFrame.
    """
    hash_sql = f"xxhash64({seed}, row_id)"
    hashed = pairs.selectExpr(
        "*",
        f"{hash_sql} AS lot",
        f"shiftright({hash_sql}, {64 - BUCKET_BITS}) AS bucket",
    )
    bucket_offsets = (
        hashed.groupBy("bucket")
        .agg(F.expr("count(*) AS n"))
        .withColumns(
            {
                "earlier": preceding_sum("n", Window.orderBy("bucket")),
                "total": F.expr("sum(n) OVER ()"),
            }
        )
        .drop("n")
    )
    train_count_sql = _remaining_count_sql("total", test_fraction)
    split_sql = f"""
        CASE
            WHEN position <= {_remaining_count_sql(train_count_sql, validation_fraction)} THEN 'fit'
            WHEN position <= {train_count_sql} THEN 'validation'
            ELSE 'test'
        END"""
    return (
        hashed.join(F.broadcast(bucket_offsets), "bucket")
        .selectExpr(
            "*",
            "earlier + row_number() OVER (PARTITION BY bucket ORDER BY lot, row_id) AS position",
        )
        .selectExpr(*pairs.columns, "position", f"{split_sql} AS split")
    )
