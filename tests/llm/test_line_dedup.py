"""Tests for patience diff and line-level deduplication."""

from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_text,
    values,
)
from timbrel.llm.line_dedup import remove_duplicate_lines
from timbrel.llm.patience import find_matching_blocks


def longest_common_subsequence(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_item in left:
        prev_lengths = lengths[:]
        for j, right_item in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if left_item == right_item
                else max(lengths[j], prev_lengths[j + 1])
            )
    return lengths[-1]


@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_matching_blocks_are_equal_ordered_and_non_overlapping(left, right):
    blocks = find_matching_blocks(left, right)
    assert all(left[i : i + size] == right[j : j + size] for i, j, size in blocks)
    assert all(a[0] + a[2] <= b[0] and a[1] + a[2] <= b[1] for a, b in pairwise(blocks))


@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_unique_items_align_as_a_longest_common_subsequence(left, right):
    assert sum(
        size for _, _, size in find_matching_blocks(left, right)
    ) == longest_common_subsequence(left, right)


def test_repeated_items_match_only_when_adjacent_to_unique_items():
    assert find_matching_blocks("p}}A}}q", "r}}A}}s") == [(1, 1, 5)]
    assert find_matching_blocks("p}}q", "r}}s") == []


def test_removes_matching_blocks_from_later_documents_only(spark):
    a, b, c, d, e, f, g = (make_text(seed, 30) for seed in range(7))
    originals = [
        [a, b, c, "Short footer."],
        [d, f"  {a}\r", "", b, e],
        [f, "Short footer."],
        [g, g],
        [d, "new", c],
    ]
    actual = values(
        remove_duplicate_lines(documents(spark, list(map("\n".join, originals)))), "*"
    )
    assert [text.split("\n") for _, text, _ in actual] == [
        originals[0],
        [d, e],
        originals[2],
        [g, g],
        ["new"],
    ]
    assert [removed for _, _, removed in actual] == [[], [1, 2, 3], [], [], [0, 2]]


def test_passage_without_rare_lines_is_kept_only_in_first_document(spark):
    passage = f"{make_text(1, 12)}\n{make_text(2, 12)}"
    texts = [
        f"{make_text(100 + n)}\n{passage}\n{make_text(1000 + n)}" for n in range(300)
    ]
    deduped_rows = remove_duplicate_lines(documents(spark, texts)).collect()
    assert {row.doc_id: row.removed_lines for row in deduped_rows} == {0: []} | {
        n: [1, 2] for n in range(1, 300)
    }


@pytest.mark.parametrize("neighbour_holders", [3, 110])
def test_removes_frequent_passage_adjacent_to_less_frequent_passage(
    spark, neighbour_holders
):
    passage = f"{make_text(1, 30)}\n{make_text(2, 30)}"
    neighbour = make_text(3, 30)
    texts = (
        [neighbour] * neighbour_holders
        + [passage] * 150
        + [f"{make_text(4)}\n{neighbour}\n{passage}"]
    )
    last_doc_df = remove_duplicate_lines(documents(spark, texts)).filter(
        f"doc_id = {len(texts) - 1}"
    )
    assert values(last_doc_df, "text", "removed_lines") == [(make_text(4), [1, 2, 3])]


def test_removes_duplicate_block_whose_lines_first_appear_in_separate_documents(spark):
    blocks = [
        ["a" * 50, "b" * 50],
        ["c" * 50, "d" * 49],
        ["e" * 100, "tail"],
        ["head", "f" * 100],
    ]
    blocks.append([f"item {n}" for n in range(30)])
    single_line_texts = [line for block in blocks for line in block]
    block_texts = [
        "\n".join([make_text(n), *block, make_text(100 + n)])
        for n, block in enumerate(blocks * 2)
    ]
    deduped_rows = (
        remove_duplicate_lines(documents(spark, single_line_texts + block_texts))
        .orderBy("doc_id")
        .collect()
    )
    removed = [row.removed_lines for row in deduped_rows]
    assert removed[: -len(blocks)] == [[]] * len(single_line_texts) + [
        [],
        [],
        [1],
        [2],
        [],
    ]
    assert removed[-len(blocks) :] == [[1, 2], [], [1, 2], [1, 2], list(range(1, 31))]


def test_edge_case_rows(spark):
    deduped_df = remove_duplicate_lines(
        make_edge_case_documents(spark).selectExpr("*", "'old' AS removed_lines")
    )
    changed_rows = values(
        deduped_df.filter("size(removed_lines) > 0"),
        "doc_id",
        "text",
        "size(removed_lines)",
    )
    assert changed_rows == [(8, "", 4000), (None, "", 1)]
    assert values(deduped_df.filter("doc_id < 4"), "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, " \t\n"),
    ]
    assert deduped_df.count() == 11
    assert_extra_columns_preserved(deduped_df)


def test_empty_input(spark):
    assert remove_duplicate_lines(make_empty_documents(spark)).collect() == []
