"""Tests for redacting PII identifiers and correlated terms. All names, addresses and numbers are synthetic."""

import time
from hashlib import sha256

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.helpers import read_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    make_empty_documents,
    make_edge_case_documents,
    values,
)
from timbrel.llm import queries
from timbrel.llm.bloom import MAX_WORDS
from timbrel.llm.documents import document_key
from timbrel.llm.identifiers import find_identifiers
from timbrel.llm.pii import (
    DisclosurePolicy,
    sanitise,
    count_document_frequencies,
    find_term_positions,
)
from timbrel.llm.words import TermSplitter
from timbrel.runtime import create_local_dataframe

FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "255",
    "256",
    "1.2",
    "b.c",
    "4111 1111 ",
    "1111-1111",
    "é",
]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@example(
    "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.2.3.4 +4111 1111 1111 1111 +1 (555) 010-0000"
)
def test_identifiers_match_reference_patterns(text):
    assert sorted(identifier[:3] for identifier in find_identifiers(text)) == sorted(
        brute_force.find_identifier_spans(text)
    )


def test_long_character_runs_are_scanned_in_linear_time():
    start_time = time.perf_counter()
    assert find_identifiers("a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1") == []
    assert time.perf_counter() - start_time < 10


@pytest.mark.parametrize("filter_words", [1, MAX_WORDS])
def test_terms_are_removed_or_generalised_by_disclosure_risk(spark, filter_words):
    texts = [
        f"write to Quillon in Marrowby at q@example.com{'!' * n}" for n in range(4)
    ]
    texts += [
        "we met in Marrowby",
        "😀 Zarnack at 10.0.0.1",
        "Tolliver at 10.0.0.2",
        "we met Tolliver",
    ]
    texts += ["write to us in town at noon"] * 200
    rows = values(
        sanitise(
            documents(spark, texts), DisclosurePolicy(generalise_at=0.9), filter_words
        ),
        "*",
    )
    by_id = {doc_id: (text, list(map(tuple, spans))) for doc_id, text, spans in rows}
    # Disclosure risk for the email address is 1 + ln(4 / 5) / ln(209 / 4) = 0.94 for Marrowby and 1.0 for Quillon.
    assert by_id[0][0] == "write to  in [NAME] at [EMAIL]"
    assert by_id[0][1] == [
        ("removed", 9, 16),
        ("generalised", 20, 28),
        ("email", 32, 45),
    ]
    assert by_id[4][0] == "we met in [NAME]"
    assert by_id[5] == ("😀  at [IP]", [("removed", 2, 9), ("ip", 13, 21)])
    assert by_id[6][0] == "Tolliver at [IP]"
    assert all(by_id[doc_id] == (texts[doc_id], []) for doc_id in range(7, len(texts)))


def test_recurring_identifiers_use_document_level_cooccurrence(spark):
    body = "write to us in town at noon " * 3
    texts = [
        f"Quillon Marrowby {body}q@example.com 10.0.0.1{'!' * n}" for n in range(2)
    ]
    texts += [
        f"Quillon {body}Marrowby q@example.com 10.0.0.1{'!' * n}" for n in range(2)
    ]
    texts += ["in Marrowby"] + [f"Zarnack {body}z@example.com"] * 2 + [body] * 201
    sanitised_texts = dict(
        values(
            sanitise(documents(spark, texts), DisclosurePolicy(generalise_at=0.9)),
            "doc_id",
            "text",
        )
    )
    # Marrowby occurs in all four documents containing the email address, but is near the address in only two.
    assert sanitised_texts[0] == f" [NAME] {body}[EMAIL] [IP]"
    assert sanitised_texts[2] == f" {body}[NAME] [EMAIL] [IP]"
    assert sanitised_texts[4] == "in [NAME]"
    assert sanitised_texts[5] == sanitised_texts[6] == f"Zarnack {body}[EMAIL]"
    assert all(sanitised_texts[doc_id] == body for doc_id in range(7, len(texts)))


def test_saturated_bloom_filter_finds_all_target_terms_and_excludes_common_words(
    spark, monkeypatch
):
    monkeypatch.setattr("timbrel.llm.pii.MAX_EXCEPTIONS", 3)
    splitter = TermSplitter(signs=False)
    names = [f"name{n}" for n in range(300)]
    docs_df = documents(
        spark, [f"to the {name} and other{name}" for name in names]
    ).select(document_key(), "text")
    target_terms_df = create_local_dataframe(
        spark, zip(splitter(names).hashes.tolist()), "term long"
    )
    positions_df = find_term_positions(
        docs_df,
        target_terms_df,
        count_document_frequencies(docs_df, target_terms_df, splitter, 1),
        splitter,
        1,
    )
    rare_term_hashes = splitter(
        [f"{name} other{name}" for name in names]
    ).hashes.tolist()
    assert sorted(row.term for row in positions_df.collect()) == sorted(
        rare_term_hashes
    )


def test_report_lists_every_identifier(spark, small_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_data, "documents")}
    rows = queries.personal_data(spark, small_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force.find_identifier_spans(texts[row.doc_id])
        serialised_spans = [":".join(map(str, span)) for span in expected]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected)
            for kind in brute_force.IDENTIFIER_PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(","))
        assert not any(
            texts[row.doc_id][start:end] in row.sanitised_text
            for _, start, end in expected
        )
        assert expected or row.sanitised_text == texts[row.doc_id]


def test_edge_case_rows(spark):
    overlapping_pii_row = (9, "1.2.3.4@example.com", None)
    sanitised_df = sanitise(
        make_edge_case_documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                overlapping_pii_row,
                overlapping_pii_row,
                (None, f"{LONG_TEXT} 1.1.1.1", "a"),
            ],
        )
    )
    assert values(sanitised_df, "doc_id", "text", "pii_spans.kind") == sort_rows(
        [(doc_id, text, []) for doc_id, text, _ in EDGE_CASE_ROWS]
        + [(9, "[EMAIL]", ["email", "ip"])] * 2
        + [(None, f"{LONG_TEXT} [IP]", ["ip"])]
    )
    assert_extra_columns_preserved(sanitised_df)


def test_empty_input(spark):
    assert sanitise(make_empty_documents(spark)).collect() == []
