"""Clean the feature table, add five derived features, and expose it as a SQL view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.functions.expressions import (
    all_finite,
    is_number,
    ratio_or_zero,
    column_names_array,
)
from timbrel.schema import DESCRIPTORS, FEATURE_COLUMNS, MFCC_COLUMNS, NAME_COLUMNS

FEATURE_VIEW = "audio_raw"

RHYTHMIC_COMPLEXITY = "tempo * zero_crossing_rate"
# A signed mean, often near 0. Sum in column order so that it and the ratio derived from it are reproducible.
MFCC_ENERGY = f"({' + '.join(MFCC_COLUMNS)}) / {len(MFCC_COLUMNS)}"
DERIVED_FEATURES = {
    "rhythmic_complexity": RHYTHMIC_COMPLEXITY,
    "harmonic_density": "chroma * spectral_centroid",
    "brightness_score": ratio_or_zero("spectral_centroid", "bandwidth"),
    "mfcc_energy": MFCC_ENERGY,
    "percussive_ratio": ratio_or_zero(RHYTHMIC_COMPLEXITY, MFCC_ENERGY),
}

HAS_VALUE = {
    name: is_number(name) if name in DESCRIPTORS else f"{name} IS NOT NULL"
    for name in FEATURE_COLUMNS
}
IS_COMPLETE = " AND ".join(HAS_VALUE.values())
IS_SCORABLE = all_finite(DESCRIPTORS)
IS_TRAINABLE = " AND ".join([*(HAS_VALUE[name] for name in NAME_COLUMNS), IS_SCORABLE])


def filter_complete_rows(features: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any feature column. Infinite values are not treated as missing."""
    return features.na.drop(subset=FEATURE_COLUMNS)


def filter_trainable_rows(features: DataFrame) -> DataFrame:
    """Return the rows valid for training: name and label are non-null and all descriptors are finite."""
    return features.filter(IS_TRAINABLE)


def with_derived_features(features: DataFrame) -> DataFrame:
    """Add the five derived rhythm and timbre features."""
    return features.withColumns(
        {name: F.expr(formula) for name, formula in DERIVED_FEATURES.items()}
    )


def run_sql(features: DataFrame, statement: str, view: str = FEATURE_VIEW) -> DataFrame:
    """Register the complete rows as a temporary view and run a SQL statement against it."""
    filter_complete_rows(features).createOrReplaceTempView(view)
    return features.sparkSession.sql(statement)


def summarize_completeness(features: DataFrame) -> DataFrame:
    """Count each column's nulls, NaNs and infinities, and the rows where it is the only missing value.

    Rows are pre-aggregated by their pattern of invalid values, so only distinct patterns are exploded per column.
    """

    def status_code_sql(name: str) -> str:
        numeric_cases = (
            f"WHEN isnan({name}) THEN 'N' WHEN abs({name}) = double('inf') THEN 'I'"
        )
        return f"CASE WHEN {name} IS NULL THEN '0' {numeric_cases if name in DESCRIPTORS else ''} ELSE '.' END"

    valid_pattern = "." * len(FEATURE_COLUMNS)
    pattern_sql = f"IF({IS_TRAINABLE}, '{valid_pattern}', concat({', '.join(map(status_code_sql, FEATURE_COLUMNS))}))"
    # Add a zero-count row so that every column is reported even when the input is empty.
    pattern_counts = (
        features.groupBy(F.expr(f"{pattern_sql} AS pattern"))
        .agg(F.expr("count(*) AS n"))
        .union(features.sparkSession.sql(f"SELECT '{valid_pattern}', 0L"))
    )
    return (
        pattern_counts.selectExpr(
            "*",
            f"posexplode({column_names_array(FEATURE_COLUMNS)}) AS (place, column_name)",
        )
        .selectExpr(
            "*",
            "substring(pattern, place + 1, 1) AS fault",
            "regexp_count(pattern, '[0N]') AS n_missing",
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(fault = '0', n, 0)) AS n_null"),
            F.expr("sum(IF(fault = 'N', n, 0)) AS n_nan"),
            F.expr("sum(IF(fault = 'I', n, 0)) AS n_infinite"),
            F.expr(
                "sum(IF(fault IN ('0', 'N') AND n_missing = 1, n, 0)) AS n_sole_cause"
            ),
        )
    )
