"""Tests for Bloom filters, connected components and word splitting."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from timbrel.llm.batches import rebatch_by_group
from timbrel.llm.bloom import BloomFilter, may_contain
from timbrel.llm.components import connected_components, contract_edges
from timbrel.llm.words import TermSplitter, split_words
from timbrel.llm.workspace import Workspace
from timbrel.runtime import create_local_dataframe

TEXTS = st.lists(st.text("aAbé1É.! \t\n\0😀", max_size=12), max_size=5)
TERM_SPLITTER = TermSplitter(signs=False)


def assert_same_partition(hashes, expected) -> None:
    assert len(hashes) == len(expected)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = split_words(pa.array(["before", *texts])[1:], lower=True)
    expected = [text.encode().lower().split() for text in texts]
    assert np.diff(actual.bounds).tolist() == list(map(len, expected))
    assert_same_partition(actual.hashes.tolist(), sum(expected, []))


@given(TEXTS)
def test_term_offsets_are_in_code_points(texts):
    actual = TERM_SPLITTER(texts)
    expected = [match for text in texts for match in re.finditer(r"\w+", text)]
    assert list(zip(actual.starts, actual.starts + actual.sizes)) == [
        match.span() for match in expected
    ]
    assert_same_partition(
        actual.hashes.tolist(), [match[0].lower() for match in expected]
    )


def test_rebatch_merges_groups_split_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3], [4])
    ]
    groups = [
        np.split(rows["key"].to_numpy(), bounds[1:-1])
        for rows, bounds in rebatch_by_group(batches, "key")
    ]
    assert [group.tolist() for batch_groups in groups for group in batch_groups] == [
        [1, 1, 1],
        [2],
        [3, 3],
        [4],
    ]


@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_edge_contraction_preserves_components(edges):
    nodes, roots = contract_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = brute_force.find_components(range(-9, 10), edges)
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = np.random.default_rng(0).permutation(100).tolist()
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (900, 900),
    ]
    with Workspace(session, "test") as workspace:
        actual = dict(
            connected_components(
                create_local_dataframe(session, edges, "a long, b long"), workspace
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(401, 600), 400
    )


def test_bloom_filter_matches_all_keys_with_few_false_positives_in_spark_and_numpy(
    spark,
):
    keys_df = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    bloom = BloomFilter.build(keys_df.filter("id < 2000"), F.col("hash"))
    matched_ids, unmatched_ids = (
        {row.id for row in df.collect()} for df in bloom.split(keys_df, F.col("hash"))
    )
    assert (
        set(range(2000)) <= matched_ids
        and len(matched_ids) < 2600
        and unmatched_ids == set(range(20_000)) - matched_ids
    )
    assert (
        set(
            np.flatnonzero(
                may_contain(bloom.to_numpy(), keys_df.toArrow()["hash"].to_numpy())
            )
        )
        == matched_ids
    )


def test_bloom_filter_respects_size_limit(spark):
    keys_df = spark.range(6000).select(
        F.xxhash64(F.col("id") % 5900).alias("hash"), "id"
    )
    bloom = BloomFilter.build(keys_df, F.col("hash"), at_least=2, max_words=64)
    assert bloom.table.count() <= 64
    assert bloom.split(keys_df, F.col("hash"))[0].filter("id < 100").count() == 100
