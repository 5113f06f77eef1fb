"""Tests for source mixing with capped water-filling allocation."""

from collections import Counter

import pytest

from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    sort_rows,
    make_empty_documents,
    make_edge_case_documents,
    values,
)
from timbrel.llm import queries
from timbrel.llm.mixing import (
    Mixture,
    allocate_samples,
    cyclic_weights,
    add_word_targets,
    mix_sources,
    named_weights,
)
from timbrel.runtime import create_local_dataframe


@pytest.mark.parametrize(
    "sources, budget, expected",
    [
        # Redistributing the first source's excess pushes the second over its cap too; the last two split the remainder.
        ([(10, 5.0), (90, 2.0), (400, 1.0), (500, 1.0)], 1.0, [30, 270, 350, 350]),
        (
            [(10, 1.0), (20, 1.0), (0, 9.0), (70, 0.0), (5, None)],
            1.0,
            [30, 60, 0, 0, 0],
        ),
        ([(100, 3.0), (100, 1.0)], 0.5, [75, 25]),
    ],
)
def test_word_targets_match_hand_computed_values(spark, sources, budget, expected):
    targets_df = add_word_targets(
        create_local_dataframe(spark, sources, "source_size long, weight double"),
        budget,
        3,
    )
    assert [row.target for row in targets_df.collect()] == pytest.approx(expected)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["Z", "a", "￿", "😀", None]
    weighted_df = cyclic_weights([5, 2, 1])(
        create_local_dataframe(
            spark, [(name,) for name in reversed(names)], "source string"
        )
    )
    assert dict(weighted_df.collect()) == dict(zip(names, [5, 2, 1, 5, 2]))


def test_sampled_word_counts_are_within_half_a_document_of_targets(spark, small_data):
    report_df = queries.source_mixture(spark, small_data)
    source_totals = values(
        report_df.groupBy("source_size", "target").agg({"taken": "sum"}), "*"
    )
    assert sum(target for _, target, _ in source_totals) == pytest.approx(
        sum(size for size, _, _ in source_totals)
    )
    max_doc_sizes = dict(report_df.groupBy("source_size").max("size").collect())
    assert all(
        abs(sampled_words - target) <= max_doc_sizes[size] / 2
        for size, target, sampled_words in source_totals
    )
    assert report_df.where(
        "copies NOT IN (floor(target / source_size), ceil(target / source_size))"
    ).isEmpty()
    assert not any(
        name in get_executed_plan(report_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = spark.range(600).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 7)) AS text", "string(id % 3) AS source"
    )
    weighting = named_weights({"0": 7, "1": 2})
    copies_by_id = {
        row.doc_id: row.copies
        for row in allocate_samples(docs_df, Mixture(weighting))
        .where("copies > 0")
        .collect()
    }
    assert (
        Counter(
            row.doc_id
            for row in mix_sources(docs_df.repartition(5), Mixture(weighting)).collect()
        )
        == copies_by_id
    )
    assert (
        Counter(
            row.doc_id
            for row in mix_sources(docs_df, Mixture(weighting, seed=1)).collect()
        )
        != copies_by_id
    )
    assert {(doc_id % 3, n_copies) for doc_id, n_copies in copies_by_id.items()} == {
        (0, 2),
        (0, 3),
        (1, 1),
    }


def test_edge_case_rows(spark):
    allocation_df = allocate_samples(make_edge_case_documents(spark), queries.MIXTURE)
    assert values(allocation_df, "doc_id", "size") == sort_rows(
        (row[0], len((row[1] or "").split())) for row in EDGE_CASE_ROWS
    )
    assert set(
        values(allocation_df.where("source_size = 100"), "target", "copies")
    ) == {(300.0, 3)}
    assert len(set(values(allocation_df.where("doc_id = 4"), "copies"))) == 1
    assert_extra_columns_preserved(
        mix_sources(make_edge_case_documents(spark), queries.MIXTURE)
    )


def test_empty_input_and_zero_word_count(spark):
    assert (
        allocate_samples(make_empty_documents(spark), queries.MIXTURE).collect() == []
    )
    assert values(
        allocate_samples(
            make_edge_case_documents(spark, EDGE_CASE_ROWS[:1]), queries.MIXTURE
        ),
        "*",
    ) == [(1, 0, 0, 0.0, 0, 0)]
