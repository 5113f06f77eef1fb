"""Tests for exact deduplication."""

from hashlib import sha256

import pytest

from tests.helpers import assert_matches_sql, get_executed_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    make_empty_documents,
    make_edge_case_documents,
    values,
)
from timbrel.llm import queries, queries_sql
from timbrel.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def test_report_matches_sql_and_uses_no_python_udfs(spark, small_data):
    report_df = queries.exact_copies(spark, small_data)
    assert_matches_sql(report_df, queries_sql.EXACT_COPIES, small_data)
    assert not any(
        name in get_executed_plan(report_df) for name in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("filter_words", [1, 1024])
def test_normalises_only_ascii_whitespace_runs(spark, filter_words):
    texts = ["a b", "a\tb", "a \r\n\v\f b", "a b ", "A b", "a b"]
    actual = values(
        find_exact_duplicates(documents(spark, texts), filter_words),
        "doc_id",
        "keep_id",
        "text_sha256",
    )
    assert [row[1] for row in actual] == [0, 0, 0, 3, 4, 5]
    assert actual[2][2] == sha256(b"a b").hexdigest()


def test_edge_case_rows(spark):
    assert values(
        find_exact_duplicates(make_edge_case_documents(spark)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == sort_rows(
        [
            (1, 1, 3, True),
            (2, 1, 3, False),
            (None, 1, 3, False),
            (3, 3, 1, True),
            (4, 4, 2, True),
            (4, 4, 2, True),
        ]
        + [
            (5, 5, 2, True),
            (None, 5, 2, False),
            (5, 5, 1, True),
            (7, 7, 2, True),
            (8, 7, 2, False),
        ]
    )
    deduped_df = drop_exact_duplicates(make_edge_case_documents(spark))
    assert values(deduped_df, "doc_id") == [(1,), (3,), (4,), (5,), (5,), (7,)]
    assert_extra_columns_preserved(deduped_df)


def test_empty_input(spark):
    assert (
        find_exact_duplicates(make_empty_documents(spark)).collect()
        == drop_exact_duplicates(make_empty_documents(spark)).collect()
        == []
    )
