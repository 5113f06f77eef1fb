"""Build the genre profile from raw feature CSV files, tracking malformed lines and incomplete rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from timbrel.operators.features import IS_COMPLETE
from timbrel.operators.profile import preview_profile, profile_genres
from timbrel.runtime import cached, log_table
from timbrel.sources.feature_csv import find_malformed_lines, parse_lines
from timbrel.sources.storage import publishing, write_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvProfile:
    """The published profile, the malformed lines, and the number of rows dropped as incomplete."""

    profile: DataFrame
    quarantine: DataFrame
    n_incomplete: int


def profile_csv(lines: DataFrame, output: str) -> CsvProfile:
    """Parse CSV lines and publish the genre ``profile``, malformed-line ``quarantine`` and ``dropped`` row count."""
    spark = lines.sparkSession
    with publishing(spark, output) as output_dir, cached(
        parse_lines(lines)
    ) as features:
        tables = write_tables(
            output_dir,
            profile=profile_genres(features),
            quarantine=find_malformed_lines(lines),
            dropped=features.filter(f"NOT ({IS_COMPLETE})").selectExpr(
                "count(*) AS n_incomplete"
            ),
        )
    result = CsvProfile(
        tables["profile"], tables["quarantine"], tables["dropped"].first().n_incomplete
    )
    if result.n_incomplete:
        log.warning("Dropped %d incomplete rows", result.n_incomplete)
    log_table(log, "Largest genres", preview_profile(result.profile))
    return result
