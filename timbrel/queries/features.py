"""Queries on the feature table ``clip_features`` and its raw form ``feature_csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from timbrel.operators.features import (
    DERIVED_FEATURES,
    FEATURE_VIEW,
    filter_complete_rows,
    summarize_completeness,
    with_derived_features,
    run_sql,
)
from timbrel.operators.profile import (
    genre_quantiles,
    genre_separation,
    input_correlations,
    preview_profile,
    profile_genres,
)
from timbrel.plans.profiling import profile_csv
from timbrel.sources.feature_csv import (
    infer_column_types,
    find_malformed_lines,
    parse_lines,
    publish_feature_csv,
    read_feature_csv,
)
from timbrel.sources.storage import publish_table, create_scratch_dir
from timbrel.sources.tables import load

DEFAULT_FEATURE_QUERY = f"""
    SELECT
        filename,
        genre,
        {DERIVED_FEATURES['rhythmic_complexity']} AS rhythmic_complexity,
        {DERIVED_FEATURES['harmonic_density']} AS harmonic_density,
        {DERIVED_FEATURES['brightness_score']} AS brightness_score
    FROM {FEATURE_VIEW}"""


def scan_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of raw feature files into typed rows."""
    return parse_lines(load(spark, data_dir, "feature_csv_lines"))


def quarantine_bad_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines that fail schema validation to a quarantine table, with the rejection reason."""
    rejected = find_malformed_lines(load(spark, data_dir, "feature_csv_lines"))
    return publish_table(rejected, create_scratch_dir(spark, "quarantine"))


def infer_feature_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, showing where non-numeric values would widen a numeric column to string."""
    return infer_column_types(load(spark, data_dir, "feature_csv_lines"))


def profile_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre profile from raw feature files, quarantining malformed lines."""
    return profile_csv(
        load(spark, data_dir, "feature_csv_lines"), create_scratch_dir(spark, "profile")
    ).profile


def write_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as CSV and read it back."""
    output = create_scratch_dir(spark, "feature-csv")
    publish_feature_csv(load(spark, data_dir, "clip_features"), output)
    return read_feature_csv(spark, output)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows with no missing values."""
    return filter_complete_rows(load(spark, data_dir, "clip_features"))


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and infinite values per column, and the rows dropped solely because of that column."""
    return summarize_completeness(load(spark, data_dir, "clip_features"))


def sql_over_features(
    spark: SparkSession, data_dir: str, statement: str = DEFAULT_FEATURE_QUERY
) -> DataFrame:
    """Run a SQL statement on the view of complete rows. The default query computes three derived features."""
    return run_sql(load(spark, data_dir, "clip_features"), statement)


def enrich_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows and add the five derived features."""
    return with_derived_features(drop_incomplete_rows(spark, data_dir))


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tempo, energy, rhythm and brightness statistics by genre."""
    return profile_genres(load(spark, data_dir, "clip_features"))


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile of the 20 largest genres."""
    return preview_profile(genre_profile(spark, data_dir))


def feature_genre_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the input features by the proportion of their variance explained by genre."""
    return genre_separation(load(spark, data_dir, "clip_features"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between input features to identify redundant ones."""
    return input_correlations(load(spark, data_dir, "clip_features"))


def approx_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each input feature per genre."""
    return genre_quantiles(load(spark, data_dir, "clip_features"))
