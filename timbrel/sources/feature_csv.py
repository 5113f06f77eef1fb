"""CSV I/O for feature tables: a strict parser for raw files and a writer whose output round-trips."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from timbrel.functions.csv_fields import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_valid_record,
    matches,
    split_fields,
)
from timbrel.functions.expressions import (
    evaluate_once,
    array_to_columns,
    column_names_array,
)
from timbrel.operators.ordering import with_preceding_sum
from timbrel.schema import DESCRIPTORS, FEATURE_COLUMNS, FEATURE_SCHEMA, NAME_COLUMNS
from timbrel.sources.storage import resolve_latest_path, materialize, publishing
from timbrel.sources.tables import scan_with_defaults

log = logging.getLogger(__name__)

IS_RECORD = is_valid_record("line", len(NAME_COLUMNS), len(DESCRIPTORS))
COLUMN_NAMES = column_names_array(FEATURE_COLUMNS)

CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable on read, so keep them small.
ROWS_PER_FILE = 250_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at a path as raw lines: ``source_file``, 1-based ``line_no`` and ``line``.

    Large files are read in parallel splits. A first pass counts the lines in each split to compute its line number
    offset; the text itself is not materialized.
    """

    def read_text(session: SparkSession) -> DataFrame:
        return session.read.text(resolve_latest_path(spark, path)).selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS source_file",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )

    # Pin the split boundaries so that they match across passes, even if the cluster is resized in between.
    lines = scan_with_defaults(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
        read_text,
    )
    split_keys = ["source_file", "split_start"]
    split_stats = lines.groupBy(*split_keys).agg(
        F.expr("min(serial) AS first_serial"), F.expr("count(*) AS n")
    )
    split_stats = with_preceding_sum(
        materialize(split_stats, "splits"),
        "earlier",
        "n",
        ["source_file"],
        ["split_start"],
    )
    return lines.join(split_stats, split_keys).selectExpr(
        "source_file", "earlier + serial - first_serial + 1 AS line_no", "line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed feature rows, skipping each file's header. Empty fields become null."""
    name_exprs = (
        f"IF(fields[{index}] = '', NULL, fields[{index}]) AS {name}"
        for index, name in enumerate(NAME_COLUMNS)
    )
    descriptors_expr = f"try_cast(slice(fields, {len(NAME_COLUMNS) + 1}, {len(DESCRIPTORS)}) AS array<double>)"
    return (
        lines.filter(f"line_no != 1 AND {IS_RECORD}")
        .selectExpr("source_file", "line_no", f"{split_fields('line')} AS fields")
        .selectExpr(
            "source_file",
            "line_no",
            *name_exprs,
            f"{evaluate_once(descriptors_expr)} AS numbers",
        )
        .selectExpr("* EXCEPT (numbers)", *array_to_columns("numbers", DESCRIPTORS))
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_lines` rejects, with the ``reason`` and, for an invalid number, its column."""
    reason_expr = f"""
        CASE
            WHEN line = '' THEN 'blank'
            WHEN fields IS NULL THEN 'bad_quotes'
            WHEN size(fields) != {len(FEATURE_COLUMNS)} THEN 'field_count'
            ELSE 'bad_number'
        END"""
    is_invalid_number = (
        f"i >= {len(NAME_COLUMNS)} AND NOT {matches('fields[i]', NUMBER_PATTERN + '?')}"
    )
    return (
        lines.filter(f"line_no != 1 AND NOT {IS_RECORD}")
        .selectExpr("*", f"{split_fields('line')} AS fields")
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            "source_file",
            "line_no",
            "line",
            "reason",
            f"IF(reason = 'bad_number', filter({COLUMN_NAMES}, (name, i) -> {is_invalid_number})[0], NULL) AS bad_column",
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from its values alone."""
    n_columns = len(FEATURE_COLUMNS)
    # Treat headers and lines with the wrong field count as empty fields, so their files still appear in the report.
    fields_expr = f"IF(line_no != 1 AND array_size(fields) = {n_columns}, fields, array_repeat('', {n_columns}))"
    type_rank_expr = f"""
        CASE
            WHEN field = '' THEN NULL
            WHEN {matches('field', INTEGER_PATTERN)} THEN 0
            WHEN {matches('field', NUMBER_PATTERN)} THEN 1
            ELSE 2
        END"""
    return (
        lines.selectExpr("source_file", "line_no", f"{split_fields('line')} AS fields")
        .selectExpr("source_file", f"posexplode({fields_expr}) AS (place, field)")
        .selectExpr("source_file", "place", f"{type_rank_expr} AS kind")
        .groupBy("source_file", "place")
        .agg(
            F.expr("count(kind) AS n_values"),
            F.expr("count_if(kind = 2) AS n_text"),
            F.expr("max(kind) AS widest"),
        )
        .selectExpr(
            "source_file",
            "place + 1 AS position",
            f"{COLUMN_NAMES}[place] AS column_name",
            "n_values",
            "n_text",
            "CASE widest WHEN 0 THEN 'integer' WHEN 1 THEN 'double' ELSE 'string' END AS inferred_type",
        )
    )


def _csv_select_expr(column: StructField) -> str:
    quoted_name = f"`{column.name}`"
    if isinstance(column.dataType, DoubleType):
        return f"IF(isnan({quoted_name}), NULL, replace(string({quoted_name}), 'Infinity', 'Inf')) AS {quoted_name}"
    return (
        f"nullif({quoted_name}, '') AS {quoted_name}"
        if isinstance(column.dataType, StringType)
        else quoted_name
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls, NaNs and empty strings become empty fields."""
    formatted_df = rows.selectExpr(*map(_csv_select_expr, rows.schema))
    formatted_df.write.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read `write_csv` output with an explicit schema, validating the headers against it."""
    return (
        spark.read.options(
            **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        .schema(schema_ddl)
        .csv(path)
    )


def publish_feature_csv(features: DataFrame, path: str) -> str:
    """Publish the 24-column feature table as CSV, superseding any previous version at that path.

    Returns the version directory, which contains only these rows and can be opened by any CSV reader.
    """
    with publishing(features.sparkSession, path) as version_dir:
        write_csv(features.selectExpr(*FEATURE_COLUMNS), version_dir)
    log.info("Wrote the feature table to %s", version_dir)
    return version_dir


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV feature table written by this library."""
    return read_csv(spark, resolve_latest_path(spark, path), FEATURE_SCHEMA)
