"""DuckDB SQL for the queries on the feature table and feature CSV files."""

from timbrel.schema import DESCRIPTORS, FEATURE_COLUMNS, MFCC_COLUMNS, MODEL_INPUTS


def is_number(value: str) -> str:
    """Build a not-NaN predicate. Avoids ``NOT isnan``, which DuckDB evaluates from Parquet statistics that omit NaN."""
    return f"(isfinite({value}) OR isinf({value}))"


def complete_rows_sql(table: str) -> str:
    """Build SQL that selects the feature rows with no null or NaN values."""
    not_nan_condition = " AND ".join(map(is_number, DESCRIPTORS))
    return f"SELECT * FROM {table} WHERE filename IS NOT NULL AND genre IS NOT NULL AND {not_nan_condition}"


def derived_features_sql(source_sql: str) -> str:
    """Build SQL that adds the five derived features to a query's rows."""
    return f"""
        SELECT *,
               tempo * zero_crossing_rate AS rhythmic_complexity,
               chroma * spectral_centroid AS harmonic_density,
               coalesce(spectral_centroid / nullif(bandwidth, 0), 0) AS brightness_score,
               ({' + '.join(MFCC_COLUMNS)}) / 13 AS mfcc_energy,
               coalesce(rhythmic_complexity / nullif(mfcc_energy, 0), 0) AS percussive_ratio
        FROM ({source_sql})"""


def profile(table: str) -> str:
    """Build SQL that computes per-genre summary statistics for a feature table."""
    return f"""
        SELECT genre, count(*) AS num_tracks, avg(tempo) AS avg_tempo, avg(mfcc_energy) AS avg_mfcc_energy,
               CASE WHEN count(*) = 1 THEN NULL
                    WHEN NOT bool_and(isfinite(rhythmic_complexity)) THEN 'nan'::DOUBLE
                    ELSE stddev_samp(rhythmic_complexity) FILTER (isfinite(rhythmic_complexity))
               END AS std_rhythmic_complexity,
               avg(brightness_score) AS avg_brightness, avg(harmonic_density) AS avg_harmonic_density
        FROM ({derived_features_sql(complete_rows_sql(table))})
        GROUP BY genre"""


DROP_INCOMPLETE_ROWS = complete_rows_sql("clip_features")

ENRICH_FEATURES = derived_features_sql(DROP_INCOMPLETE_ROWS)

TRAINABLE_ROWS = derived_features_sql(
    " AND ".join([DROP_INCOMPLETE_ROWS, *(f"isfinite({name})" for name in DESCRIPTORS)])
)

SQL_OVER_FEATURES = f"""
    SELECT filename, genre, rhythmic_complexity, harmonic_density, brightness_score FROM ({ENRICH_FEATURES})"""

GENRE_PROFILE = profile("clip_features")

PROFILE_PREVIEW = f"{GENRE_PROFILE} ORDER BY num_tracks DESC, genre LIMIT 20"

WRITE_FEATURE_CSV = f"""
    SELECT nullif(filename, '') AS filename, nullif(genre, '') AS genre,
           {', '.join(f'if({is_number(name)}, {name}, NULL) AS {name}' for name in DESCRIPTORS)}
    FROM clip_features"""

FEATURE_COMPLETENESS = f"""
    WITH rows AS (
        SELECT [length(filename), length(genre), {', '.join(DESCRIPTORS)}] AS cells,
               len(list_filter(cells, lambda x: x IS NULL OR isnan(x))) AS n_missing
        FROM clip_features
    )
    SELECT column_name, count(*) AS n_rows, count(*) - count(x) AS n_null,
           count(*) FILTER (isnan(x)) AS n_nan, count(*) FILTER (isinf(x)) AS n_infinite,
           count(*) FILTER ((x IS NULL OR isnan(x)) AND n_missing = 1) AS n_sole_cause
    FROM (SELECT unnest({FEATURE_COLUMNS}) AS column_name, unnest(cells) AS x, n_missing FROM rows)
    GROUP BY column_name"""

INPUT_VALUES = f"""
    SELECT genre, inputs, unnest(range(27))::INT AS slot, unnest({MODEL_INPUTS}) AS feature, unnest(inputs) AS x
    FROM (SELECT genre, [{', '.join(MODEL_INPUTS)}] AS inputs FROM ({TRAINABLE_ROWS}))"""

FEATURE_GENRE_SEPARATION = f"""
    WITH means AS (
        SELECT *, avg(x) OVER (PARTITION BY slot) AS overall, avg(x) OVER (PARTITION BY slot, genre) AS own
        FROM ({INPUT_VALUES})
    ), shares AS (
        SELECT slot, feature,
               if(min(x) = max(x), 0, sum((own - overall) ** 2) / sum((x - overall) ** 2)) AS explained_share
        FROM means GROUP BY slot, feature
    )
    SELECT *, row_number() OVER (ORDER BY explained_share DESC, slot)::INT AS position FROM shares"""

FEATURE_CORRELATIONS = f"""
    SELECT slot AS slot_a, slot_b, feature AS feature_a, {MODEL_INPUTS}[slot_b + 1] AS feature_b,
           nullif(corr(x, inputs[slot_b + 1]), 'nan'::DOUBLE) AS correlation
    FROM (SELECT *, unnest(range(slot + 1, 27))::INT AS slot_b FROM ({INPUT_VALUES}))
    GROUP BY ALL"""

CSV_FIELDS = """
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
               regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), ''))
           END AS fields
    FROM feature_csv_lines
    WHERE line_no != 1"""

CSV_NUMBER = r"'[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?|[nN][aA][nN]|-?[iI][nN][fF]'"

VALIDATED_LINES = f"""
    SELECT *,
           list_filter(range(3, 25), lambda i: NOT regexp_full_match(fields[i], {CSV_NUMBER}))[1] AS bad_position,
           CASE WHEN line = '' THEN 'blank'
                WHEN fields IS NULL THEN 'bad_quotes'
                WHEN len(fields) != 24 THEN 'field_count'
                WHEN bad_position IS NOT NULL THEN 'bad_number'
           END AS reason
    FROM ({CSV_FIELDS})"""

SCAN_FEATURE_CSV = f"""
    SELECT source_file, line_no, fields[1] AS filename, fields[2] AS genre,
           {', '.join(f'try_cast(fields[{position}] AS DOUBLE) AS {name}' for position, name in enumerate(DESCRIPTORS, 3))}
    FROM ({VALIDATED_LINES})
    WHERE reason IS NULL"""

QUARANTINE_BAD_CSV_LINES = f"""
    SELECT source_file, line_no, line, reason,
           if(reason = 'bad_number', {FEATURE_COLUMNS}[bad_position], NULL) AS bad_column
    FROM ({VALIDATED_LINES})
    WHERE reason IS NOT NULL"""

PROFILE_FEATURE_CSV = profile(f"({SCAN_FEATURE_CSV})")

INFER_FEATURE_CSV_TYPES = rf"""
    WITH cells AS (
        SELECT source_file, unnest(range(1, 25)) AS position, unnest(fields) AS field
        FROM ({CSV_FIELDS}) WHERE len(fields) = 24
        UNION ALL
        SELECT DISTINCT source_file, unnest(range(1, 25)), NULL FROM feature_csv_lines
    )
    SELECT source_file, position::INT AS position, {FEATURE_COLUMNS}[position] AS column_name,
           count(field) AS n_values, count(*) FILTER (NOT regexp_full_match(field, {CSV_NUMBER})) AS n_text,
           CASE WHEN n_values = 0 OR n_text > 0 THEN 'string'
                WHEN bool_and(regexp_full_match(field, '[-+]?\d+')) THEN 'integer'
                ELSE 'double'
           END AS inferred_type
    FROM cells
    GROUP BY source_file, position"""
