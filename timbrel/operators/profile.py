"""Profiling reports: per-genre statistics and analysis of the model inputs."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timbrel.functions.expressions import columns_to_array
from timbrel.operators.features import (
    filter_complete_rows,
    with_derived_features,
    filter_trainable_rows,
)
from timbrel.operators.inputs import assemble_inputs, fit_scaler, input_name_sql
from timbrel.operators.quantiles import approximate_quantiles
from timbrel.runtime import PREVIEW_ROWS, create_local_dataframe
from timbrel.schema import INPUT_WIDTH, MODEL_INPUTS


def profile_genres(features: DataFrame) -> DataFrame:
    """Aggregate tempo, energy, rhythm and brightness per genre over the complete rows of a batch or streaming input."""
    return (
        with_derived_features(filter_complete_rows(features))
        .groupBy("genre")
        .agg(
            F.expr("count(*) AS num_tracks"),
            F.expr("avg(tempo) AS avg_tempo"),
            F.expr("avg(mfcc_energy) AS avg_mfcc_energy"),
            F.expr("stddev_samp(rhythmic_complexity) AS std_rhythmic_complexity"),
            F.expr("avg(brightness_score) AS avg_brightness"),
            F.expr("avg(harmonic_density) AS avg_harmonic_density"),
        )
    )


def preview_profile(profile: DataFrame, max_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top genres by track count, for display."""
    return profile.orderBy(F.desc("num_tracks"), "genre").limit(max_rows)


def genre_quantiles(
    features: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate quantiles of every model input per genre, as a summary that is robust to outliers."""
    return approximate_quantiles(
        with_derived_features(filter_trainable_rows(features)),
        "genre",
        MODEL_INPUTS,
        percentiles,
        "feature",
        "n_rows",
    )


def genre_separation(features: DataFrame) -> DataFrame:
    """Rank the model inputs by the fraction of their variance explained by genre, in a single scan."""
    sums_of_squares = (
        with_derived_features(filter_trainable_rows(features))
        .selectExpr(
            "genre", f"posexplode({columns_to_array(MODEL_INPUTS)}) AS (slot, value)"
        )
        .groupingSets([["slot", "genre"], ["slot"]], "slot", "genre")
        .agg(
            F.expr(
                "IF(min(value) = max(value), 0D, var_pop(value) * count(*)) AS squares"
            )
        )
    )
    # The null-genre row holds the total sum of squares; the other rows add up to the within-genre sum of squares.
    ss_within = "sum(squares) FILTER (WHERE genre IS NOT NULL)"
    ss_total = "sum(squares) FILTER (WHERE genre IS NULL)"
    default_rows = features.sparkSession.range(0, INPUT_WIDTH, 1, 1).selectExpr(
        "int(id)", "NULL", "0D"
    )
    return (
        sums_of_squares.union(default_rows)
        .groupBy("slot")
        .agg(
            F.expr(
                f"greatest(0D, 1 - try_divide({ss_within}, {ss_total})) AS explained_share"
            )
        )
        .selectExpr("slot", f"{input_name_sql('slot')} AS feature", "explained_share")
        .withColumn(
            "position",
            F.row_number().over(Window.orderBy(F.desc("explained_share"), "slot")),
        )
    )


def input_correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the model inputs; null where either input is constant.

    The first pass computes means and standard deviations. In the second, each task accumulates the
    Gram matrix of its standardized rows, and Spark sums the matrices element-wise.
    """
    assembled = assemble_inputs(filter_trainable_rows(features))
    scaler = fit_scaler(assembled)
    means = scaler.mean.toArray()
    stddevs = scaler.std.toArray()
    slot_a, slot_b = (
        slots.astype(np.int32) for slots in np.triu_indices(INPUT_WIDTH, 1)
    )
    has_variance = (stddevs[slot_a] > 0) & (stddevs[slot_b] > 0)
    schema_ddl = "slot_a int, slot_b int, n bigint, product double"

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((INPUT_WIDTH, INPUT_WIDTH))
        count = 0
        for batch in batches:
            scaled = (batch.to_tensor().to_numpy() - means) / np.where(
                stddevs > 0, stddevs, 1
            )
            gram_matrix = gram_matrix + scaled.T @ scaled
            count = count + len(scaled)
        products = pa.array(gram_matrix[slot_a, slot_b], mask=~has_variance)
        yield pa.record_batch(
            {
                "slot_a": slot_a,
                "slot_b": slot_b,
                "n": [count] * len(products),
                "product": products,
            }
        )

    default_rows = create_local_dataframe(
        features.sparkSession, zip(slot_a, slot_b), schema_ddl
    )
    return (
        assembled.selectExpr(*MODEL_INPUTS)
        .mapInArrow(sum_products, schema_ddl)
        .union(default_rows)
        .groupBy("slot_a", "slot_b")
        .agg(F.expr("try_divide(sum(product), sum(n) - 1) AS r"))
        .selectExpr(
            "slot_a",
            "slot_b",
            f"{input_name_sql('slot_a')} AS feature_a",
            f"{input_name_sql('slot_b')} AS feature_b",
            "IF(abs(r) > 1, sign(r), r) AS correlation",
        )
    )
