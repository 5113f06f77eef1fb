"""Tests for byte-level substring deduplication."""

from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import read_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    make_empty_documents,
    make_edge_case_documents,
    make_text,
    values,
    words,
)
from timbrel.llm import queries
from timbrel.llm.substring_dedup import remove_repeated_substrings
from timbrel.llm.suffixes import longest_previous_factors


@given(
    st.lists(st.sampled_from([0, 97, 255]), min_size=6, max_size=60), st.integers(1, 6)
)
def test_longest_previous_factors(symbols, depth):
    prefixes = [
        symbols[start : start + depth] for start in range(len(symbols) - depth + 1)
    ]
    lengths, sources = longest_previous_factors(
        np.array(symbols, np.uint8), np.arange(len(prefixes)), depth
    )
    for position, (prefix, length, source) in enumerate(
        zip(prefixes, lengths, sources)
    ):
        assert length == max(
            (len(commonprefix([prefix, other])) for other in prefixes[:position]),
            default=0,
        )
        assert (
            source == -1
            if length == 0
            else source < position and prefixes[source][:length] == prefix[:length]
        )


@pytest.mark.parametrize(
    "length, keep_first, max_pieces", [(400, True, 256), (400, False, 2), (40, True, 2)]
)
def test_spans_match_brute_force(spark, length, keep_first, max_pieces):
    passage = make_text(1, 90)
    min_length_text = "x" + make_text(2, 200).replace("é", "e")[: length - 2] + "y"
    texts = [
        f"{make_text(100 + n, n)} {passage} {make_text(200 + n, 70)}" for n in range(30)
    ]
    texts += [apply_random_edits(words(3, 400), n % 4, n) for n in range(12)]
    texts += [
        "a" * 1500,
        "echo " * 300,
        make_text(7, 30) * 9,
        passage[:300],
        passage[300:],
        make_text(8, 500) * 2,
    ]
    texts += [
        f"1{min_length_text}2",
        f"3{min_length_text}4",
        f"5{min_length_text[:-1]}6",
        min_length_text,
    ]
    texts = dict(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    rows = remove_repeated_substrings(
        documents(spark, texts), length, keep_first, max_pieces
    ).collect()
    expected = brute_force.repeated_spans(texts, length, keep_first)
    assert {row.doc_id: list(map(tuple, row.removed_spans)) for row in rows} == expected
    for row in rows:
        assert row.kept_bytes == brute_force.remove_spans(
            texts[row.doc_id].encode(), expected[row.doc_id]
        )


def test_splitting_a_multibyte_character_leaves_valid_text(spark):
    actual = values(
        remove_repeated_substrings(documents(spark, ["abcé!", "-abcè?"]), 4),
        "doc_id",
        "text",
        "kept_bytes",
    )
    assert actual == [(0, "abcé!", "abcé!".encode()), (1, "-?", b"-\xa8?")]


def test_report_matches_brute_force(spark, tiny_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tiny_data, "documents")}
    expected = {}
    repeated_positions = brute_force.find_repeated_word_positions(
        texts, 51, keep_first=False
    )
    for doc_id, spans in brute_force.repeated_spans(
        texts, 400, keep_first=False
    ).items():
        original_bytes = texts[doc_id].encode()
        kept_bytes = brute_force.remove_spans(original_bytes, spans)
        expected[doc_id] = (
            len(original_bytes),
            len(original_bytes) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        expected[doc_id] += len(repeated_positions[doc_id]), bool(
            repeated_positions[doc_id]
        )
    assert {
        row[0]: row[1:]
        for row in queries.repeated_substrings(spark, tiny_data).collect()
    } == expected


def test_reports_passage_over_fifty_words_even_when_below_removal_threshold(
    spark, tmp_path
):
    longer = make_text(1, 51)
    shorter = make_text(2, 50)
    texts = [
        f"a {longer} b",
        f"c {longer} d",
        f"e {shorter} f",
        f"g {shorter} h",
        make_text(3, 300),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.repeated_substrings(spark, str(tmp_path))
    actual = values(
        report_df, "doc_id", "n_removed", "n_repeated_words", "has_repeated_passage"
    )
    assert actual == [
        (0, 0, 51, True),
        (1, 0, 51, True),
        (2, 0, 0, False),
        (3, 0, 0, False),
        (4, 0, 0, False),
    ]


@pytest.mark.parametrize(
    "length, keep_first, max_pieces", [(51, False, 2), (12, True, 256)]
)
def test_passages_match_brute_force(spark, length, keep_first, max_pieces):
    passage = words(1, 60)
    texts = [
        f"{make_text(100 + n, n)} {' '.join(passage)} {make_text(200 + n, 70)}"
        for n in range(30)
    ]
    texts += [apply_random_edits(words(3, 400), n % 4, n) for n in range(12)]
    texts += [
        " \t\n".join(["", *passage, ""]),
        " ".join(passage[:30]),
        " ".join(passage[30:]),
        None,
        "",
        " ",
    ]
    texts += [
        "echo " * 300,
        f"{make_text(7, 30)} " * 9,
        f"{make_text(8, 70_000)} {make_text(8, 500)}",
    ]
    texts = dict(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    rows = remove_repeated_substrings(
        documents(spark, texts), 400, keep_first, max_pieces, length
    ).collect()
    actual = {
        row.doc_id: [
            position for span in row.repeated_passages for position in range(*span)
        ]
        for row in rows
    }
    assert actual == brute_force.find_repeated_word_positions(texts, length, keep_first)


def test_edge_case_rows(spark):
    deduped_df = remove_repeated_substrings(
        make_edge_case_documents(spark).selectExpr("*", "0 AS removed_spans")
    )
    changed_rows = values(
        deduped_df.filter("size(removed_spans) > 0"),
        "doc_id",
        "text",
        "removed_spans.end",
    )
    assert changed_rows == [
        (8, "", [len(LONG_TEXT.encode())]),
        (None, "", [len(make_text(5, 100).encode())]),
    ]
    assert values(deduped_df.filter("text IS NULL"), "doc_id", "kept_bytes") == [
        (1, b""),
        (None, b""),
    ]
    assert deduped_df.count() == 11
    assert_extra_columns_preserved(deduped_df)


def test_empty_input(spark):
    assert remove_repeated_substrings(make_empty_documents(spark)).collect() == []
