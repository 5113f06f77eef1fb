"""Tests for the size-aware Jaccard similarity join."""

import pytest

from tests.helpers import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    sort_rows,
    make_empty_documents,
    make_edge_case_documents,
    make_text,
    values,
    words,
)
from timbrel.llm import queries, queries_sql
from timbrel.llm.jaccard_join import (
    choose_size_boundary,
    drop_similar_documents,
    group_similar_documents,
)
from timbrel.runtime import create_local_dataframe


def make_near_threshold_texts() -> dict:
    """Generate texts with many pairs on either side of the threshold, and groups that no single pivot connects."""
    texts = [apply_random_edits(words(1, 70), 1 + n % 2, n) for n in range(150)]
    texts += [
        " ".join(words(2, 600)[start : start + 94])
        for start in [*range(0, 200, 10), 211, 221, 300]
    ]
    texts += [" ".join(words(3, 40)[:count]) for count in range(1, 15)]
    texts += [f"{make_text(4, 80)} {make_text(100 + n, n % 25)}" for n in range(60)]
    return dict(
        enumerate(
            [
                *texts,
                texts[0].replace("a", "A"),
                texts[0].upper(),
                texts[1].replace(" ", "\n\t"),
            ]
        )
    )


@pytest.mark.parametrize(
    "percent, boundary, block", [(80, 0, 500), (80, 10**6, 2**16), (60, 80, 2000)]
)
def test_groups_match_brute_force_for_any_size_boundary(
    spark, percent, boundary, block
):
    texts = make_near_threshold_texts()
    rows = group_similar_documents(
        documents(spark, texts), percent / 100, 5, boundary, block
    ).collect()
    assert {row[0]: row[1:3] for row in rows} == brute_force.similar_documents(
        texts, percent
    )


@pytest.mark.parametrize("percent, boundary, block", [(80, 80, 500), (60, None, 2**16)])
def test_link_counts_match_brute_force(spark, percent, boundary, block):
    texts = make_near_threshold_texts() | {-1: None, -2: "", -3: " "}
    rows = group_similar_documents(
        documents(spark, texts), percent / 100, 5, boundary, block, True
    ).collect()
    assert {row.doc_id: row.n_links for row in rows} == brute_force.count_neighbours(
        texts, percent
    )
    assert {row[0]: row[1:3] for row in rows} == brute_force.similar_documents(
        texts, percent
    )


def test_size_boundary_is_chosen_by_cost(spark):
    def compute_boundary(medium_size_frequency: int) -> int:
        rows = [(4, 1, 2), (40, 9, medium_size_frequency), (4000, 801, 2000)]
        return choose_size_boundary(
            create_local_dataframe(spark, rows, "size long, prefix int, holders long")
        )

    assert (compute_boundary(18), compute_boundary(10**6)) == (5, 41)


def test_report_matches_sql(spark, small_data):
    assert_matches_sql(
        queries.similar_documents(spark, small_data),
        queries_sql.SIMILAR_DOCUMENTS,
        small_data,
    )


def test_edge_case_rows(spark):
    assert values(
        group_similar_documents(make_edge_case_documents(spark)), "*"
    ) == sort_rows(
        [
            (1, 0, 1, 1),
            (2, 0, 2, 1),
            (3, 0, 3, 1),
            (None, 0, None, 1),
            (4, 96, 4, 2),
            (4, 96, 4, 2),
        ]
        + [
            (5, 96, 5, 2),
            (None, 96, 5, 2),
            (5, 96, 5, 1),
            (7, 199_996, 7, 2),
            (8, 199_996, 7, 2),
        ]
    )


def test_link_counts_for_edge_case_rows(spark):
    assert values(
        group_similar_documents(make_edge_case_documents(spark), count_links=True),
        "doc_id",
        "n_links",
    ) == sort_rows(
        [
            (1, 0),
            (2, 0),
            (3, 0),
            (None, 0),
            (4, 1),
            (4, 1),
            (5, 1),
            (None, 1),
            (5, 0),
            (7, 1),
            (8, 1),
        ]
    )


def test_keeps_one_row_per_group(spark):
    deduped_df = drop_similar_documents(make_edge_case_documents(spark))
    assert values(deduped_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (5,),
        (7,),
        (None,),
    ]
    assert_extra_columns_preserved(deduped_df)


def test_empty_input(spark):
    assert group_similar_documents(make_empty_documents(spark)).collect() == []
    assert (
        group_similar_documents(make_empty_documents(spark), count_links=True).collect()
        == []
    )
