"""Tests that the code paths for large or skewed tables return the same results as those for small tables."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, get_executed_plan
from timbrel.operators.joins import filter_by_keys, with_group_aggregates
from timbrel.operators.ordering import with_preceding_sum
from timbrel.queries import evaluation, preparation
from timbrel.runtime import ensure_parallelism
from timbrel.sources.tables import load


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, with AQE coalescing and auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(0, 4000, 1, 4).selectExpr(
        "id", "IF(id % 2 = 0, -1, id % 50) AS key", "id % 7 AS value"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_range_partitioned_running_total_matches_plain_window(skewed, keys):
    args = (skewed, "earlier", "value", keys, [F.desc("value"), "id"])
    assert_rows_equal(
        with_preceding_sum(*args, window_rows=10), with_preceding_sum(*args)
    )


def test_group_aggregates_distribute_hot_key_across_partitions(skewed):
    joined_df = with_group_aggregates(
        skewed, skewed, "key", "id", F.expr("sum(value) AS total")
    )
    assert_rows_equal(
        joined_df, skewed.selectExpr("*", "sum(value) OVER (PARTITION BY key) AS total")
    )
    hot_key_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = -1")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in hot_key_counts_df.collect()) < 500


def test_filter_by_keys_broadcasts_only_within_budget(skewed):
    keys_df = skewed.filter("value = 3")
    broadcast_df = filter_by_keys(skewed, keys_df, "id")
    shuffled_df = filter_by_keys(skewed, keys_df, "id", budget=100)
    assert "Broadcast" in get_executed_plan(broadcast_df)
    assert "Broadcast" not in get_executed_plan(shuffled_df)
    assert_rows_equal(broadcast_df, keys_df)
    assert_rows_equal(shuffled_df, keys_df)


def test_confusion_matrix_scans_prediction_log_once(spark, tiny_data, written_plans):
    result_df = evaluation.confusion_matrix(spark, tiny_data)
    assert (
        "".join([*written_plans, get_executed_plan(result_df)]).count(
            "prediction_log.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [preparation.exact_holdout_split, preparation.one_hot_labels]
)
def test_features_and_labels_are_joined_once(spark, tiny_data, written_plans, query):
    result_df = query(spark, tiny_data)
    plans = "".join([*written_plans, get_executed_plan(result_df)])
    assert plans.count("training_labels.parquet") == 1 and "FullOuter" not in plans


def test_ensure_parallelism_repartitions_only_when_cores_would_be_idle(spark):
    n_cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(0, 100 * n_cores, 1, n_cores)
    assert ensure_parallelism(balanced_df) is balanced_df
    assert (
        ensure_parallelism(balanced_df.filter("id < 100"))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == n_cores
    )


def test_audio_scans_are_partitioned_without_changing_session_config(spark, small_data):
    original_conf = spark.conf.getAll
    audio_df = load(spark, small_data, "audio_files")
    assert (
        audio_df.rdd.getNumPartitions() > 1
        or spark.sparkContext.defaultParallelism == 1
    )
    assert audio_df.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_audio_scans_respect_session_config_overrides(spark, small_data):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "64m")
    assert load(session, small_data, "audio_files").rdd.getNumPartitions() == 1
