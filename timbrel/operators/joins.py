"""Join helpers for wide rows and skewed keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 256 * 2**20
ROW_OVERHEAD_BYTES = 48
NUM_SALT_BUCKETS = 4096


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.selectExpr(
        f"coalesce(sum(octet_length(string(struct(*))) + {ROW_OVERHEAD_BYTES}), 0)"
    ).first()[0]


def broadcast_if_small(lookup: DataFrame, budget: int = BROADCAST_BYTES) -> DataFrame:
    """Scan ``lookup`` and hint a broadcast join if it fits in ``budget`` bytes, or a sort-merge join otherwise."""
    return lookup.hint(
        "broadcast" if _estimate_size_bytes(lookup) <= budget else "merge"
    )


def chunk_keys(
    keys_df: DataFrame, key: str, budget: int = BROADCAST_BYTES
) -> list[DataFrame]:
    """Hash keys into non-empty chunks of about half of ``budget`` bytes, down to a single key per chunk."""
    n_chunks = math.ceil(2 * _estimate_size_bytes(keys_df.select(key)) / max(budget, 1))
    if n_chunks <= 1:
        return [keys_df] * n_chunks
    chunk_id = F.pmod(F.xxhash64(key), F.lit(n_chunks))
    return [
        keys_df.filter(chunk_id == index)
        for (index,) in sorted(keys_df.select(chunk_id).distinct().collect())
    ]


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, budget: int = BROADCAST_BYTES
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``. Small key sets are broadcast to avoid shuffling wide rows, like audio."""
    return df.join(broadcast_if_small(keys_df.select(key), budget), key, "left_semi")


def with_group_aggregates(
    df: DataFrame, source: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates of ``source`` to ``df``, using a salted join to avoid skew.

    The salt is derived from ``salt_by``, a column on both sides that varies within a key. Each key's aggregates are
    replicated only to the salts present in its source rows, so rows with any other salt are dropped.
    """
    salt = f"pmod(hash({salt_by}), {NUM_SALT_BUCKETS})"
    aggregated = source.groupBy(key).agg(
        *aggregates, F.expr(f"collect_set({salt}) AS salts")
    )
    replicated = aggregated.selectExpr("* EXCEPT (salts)", "explode(salts) AS salt")
    return (
        df.selectExpr("*", f"{salt} AS salt")
        .join(replicated, [key, "salt"])
        .drop("salt")
    )
