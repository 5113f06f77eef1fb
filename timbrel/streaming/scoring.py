"""Score a stream of feature vectors with a saved network model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from timbrel.models.network import NetworkModel, with_predicted_genre
from timbrel.operators.pairs import vector_error_sql
from timbrel.streaming.sinks import start

PREDICTION_COLUMNS = ["row_id", "prediction", "predicted_genre", "confidence"]
OUTPUT_SCHEMA = "row_id bigint, prediction double, predicted_genre string, confidence double, rejected array<double>, status string"
SCORED_PREDICATE = "status = 'scored'"


def start_scoring(
    vectors: DataFrame,
    model: NetworkModel,
    label_names: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each vector's prediction to a table exactly once, writing invalid vectors to separate partitions."""
    validated_df = vectors.selectExpr(
        "*", f"coalesce({vector_error_sql(model.width)}, 'scored') AS status"
    ).selectExpr(
        "row_id",
        "status",
        f"IF({SCORED_PREDICATE}, features, NULL) AS features",
        f"IF({SCORED_PREDICATE}, NULL, features) AS rejected",
    )
    scored_df = with_predicted_genre(model.transform(validated_df), label_names)
    writer = (
        scored_df.select(*PREDICTION_COLUMNS, "rejected", "status")
        .writeStream.format("parquet")
        .partitionBy("status")
    )
    return start(
        writer.option("path", f"{output_dir}/table"), output_dir, trigger_interval
    )


def _read_scoring_output(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{output_dir}/table")


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions that the stream has written so far."""
    return (
        _read_scoring_output(spark, output_dir)
        .filter(SCORED_PREDICATE)
        .select(*PREDICTION_COLUMNS)
    )


def read_rejected_vectors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the vectors that the stream has rejected so far, with their rejection reasons."""
    rejected_df = _read_scoring_output(spark, output_dir).filter(
        f"NOT {SCORED_PREDICATE}"
    )
    return rejected_df.selectExpr("row_id", "rejected AS features", "status AS reason")
