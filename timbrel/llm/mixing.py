"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

A word budget is split across sources by weight. Each source is capped at ``max_epochs`` epochs, and any excess is
redistributed to the other sources by weight. For a source with 2.4 epochs, every document is emitted twice, and
documents are then sampled for a third copy in seeded random order until they cover 0.4 of the source's words.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbrel.llm.documents import doc_id, document_key, text_or_empty
from timbrel.llm.workspace import Workspace
from timbrel.operators.ordering import preceding_sum, with_preceding_sum
from timbrel.runtime import create_local_dataframe
from timbrel.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The cutoff search narrows twice to one of 1,024 hash ranges, so only a millionth of each source is sorted.
RANGE_SHIFTS = (54, 44)

# A weighting adds a ``weight`` column to a materialized table of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up weights by source name. Unlisted sources get no weight."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_dataframe(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(weights_df, F.expr("source <=> name"), "left").drop("name")

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``pattern`` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_preceding_sum(
            sources, "rank", "1", [], [F.asc_nulls_last("source")]
        )
        return ranked.withColumn(
            "weight", F.lit(list(map(float, pattern)))[F.col("rank") % len(pattern)]
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class Mixture:
    """Source mixing configuration. ``budget`` is the output size as a fraction of the total word count."""

    weighting: Weighting
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def add_word_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count to a materialized table of ``source_size`` and ``weight``.

    If the budget exceeds the combined caps, every weighted source is set to its cap.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not remaining_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_n_capped = n_capped


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _sampling_hash(mixture: Mixture) -> Column:
    return F.xxhash64(document_key(), F.lit(mixture.seed)).alias("draw")


def _find_sampling_cutoffs(
    sizes: DataFrame, plan: DataFrame, workspace: Workspace
) -> DataFrame:
    """Find each source's inclusive hash cutoff, ``last_draw``, whose sample is closest to ``extra`` words."""
    candidates = sizes
    remaining = plan.selectExpr("key", "extra AS missing")
    for shift in RANGE_SHIFTS:
        candidates = candidates.withColumn("range", F.shiftright("draw", shift))
        ranges = candidates.groupBy("key", "range").agg(F.sum("size").alias("words"))
        ranges = ranges.withColumn(
            "before", preceding_sum("words", Window.partitionBy("key").orderBy("range"))
        )
        cutoff_ranges = ranges.join(remaining, "key").filter(
            "before < missing AND missing <= before + words"
        )
        cutoff_ranges = workspace.store(
            cutoff_ranges.selectExpr("key", "range", "missing - before AS missing")
        )
        candidates = candidates.join(cutoff_ranges, ["key", "range"], "semi")
        remaining = cutoff_ranges.drop("range")
    draws = (
        candidates.groupBy("key", "draw")
        .agg(F.sum("size").alias("words"))
        .join(remaining, "key")
    )
    draws = draws.withColumn(
        "before", preceding_sum("words", Window.partitionBy("key").orderBy("draw"))
    )
    cutoff_expr = "coalesce(max(if(before + words / 2 <= missing, draw, NULL)), try_subtract(min(draw), 1))"
    return draws.groupBy("key").agg(F.expr(cutoff_expr).alias("last_draw"))


def _build_sampling_plan(
    documents: DataFrame, mixture: Mixture
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized document sizes and the per-source sampling plan."""
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = materialize(
        documents.select(doc_id(), _source_key(), _sampling_hash(mixture), size),
        "sizes",
    )
    with Workspace(documents.sparkSession, "mixing") as workspace:
        sources = workspace.store(
            sizes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
        )
        targets = add_word_targets(
            workspace.store(mixture.weighting(sources)),
            mixture.budget,
            mixture.max_epochs,
        )
        plan = targets.withColumn("key", _source_key()).selectExpr(
            "key",
            "source_size",
            "target",
            "coalesce(floor(try_divide(target, source_size)), 0) AS whole_epochs",
            "target - whole_epochs * source_size AS extra",
        )
        return sizes, materialize(
            plan.join(_find_sampling_cutoffs(sizes, plan, workspace), "key", "left"),
            "mixture",
        )


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the sampling plan and add each row's number of ``copies``.

    Spark broadcasts the materialized plan if it is small; otherwise adaptive query execution splits skewed sources.
    """
    return df.join(plan, "key").withColumn(
        "copies", F.expr("whole_epochs + if(draw <= last_draw, 1, 0)")
    )


def allocate_samples(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's allocation: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    Sizes are word counts, split on ASCII whitespace, with no limit on text length. Documents are never split, and
    each source is within half a document of its target. The result depends on the seed but not on partitioning.

    Null or empty texts have size 0, and a source with no words contributes nothing. A null source is treated as its
    own source, and null ids are allowed. Duplicate rows are all counted and are sampled together. Extra columns are
    ignored, and empty input returns an empty result.
    """
    allocated = _with_copy_counts(*_build_sampling_plan(documents, mixture))
    return allocated.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def mix_sources(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each document by its copy count from ``allocate_samples``, preserving all columns."""
    _, plan = _build_sampling_plan(documents, mixture)
    rows = _with_copy_counts(
        documents.select(
            F.struct("*").alias("row"), _source_key(), _sampling_hash(mixture)
        ),
        plan,
    )
    return rows.selectExpr("row", "explode(array_repeat(0, int(copies)))").select(
        "row.*"
    )
