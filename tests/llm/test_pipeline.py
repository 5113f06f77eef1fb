"""Tests for the corpus pipeline stages, from raw documents to tokens."""

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_empty_documents,
    make_edge_case_documents,
    values,
)
from timbrel.llm import queries, unigram
from timbrel.runtime import create_local_dataframe
from timbrel.sources.storage import materialize


def run_stages_separately(spark, docs_df, data_dir: str) -> list:
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_applies_its_transformation(spark, small_data):
    stage_dfs = run_stages_separately(
        spark, queries.read(spark, small_data, "documents"), small_data
    )
    quality_filtered, trimmed, deduped, mixed = (
        dict(values(df, "doc_id", "text")) for df in stage_dfs[:4]
    )

    labels = values(queries.read(spark, small_data, "labels"), "doc_id", "quality")
    assert sum(
        (doc_id in quality_filtered) == label for doc_id, label in labels
    ) >= 0.98 * len(labels)

    assert trimmed.keys() < quality_filtered.keys() and any(
        text != quality_filtered[doc_id] for doc_id, text in trimmed.items()
    )
    assert set("\n".join(trimmed.values()).split()) == set(
        "\n".join(quality_filtered.values()).split()
    )
    assert stage_dfs[1].filter("n_chars != length(text)").isEmpty()

    assert (
        set(deduped)
        == {root for _, root in brute_force.similar_documents(trimmed).values()}
        < set(trimmed)
    )
    assert mixed.items() < deduped.items() and stage_dfs[3].count() > len(mixed)

    decoded_df = unigram.decode_documents(stage_dfs[4], queries.load_vocabulary())
    assert values(decoded_df, "*") == values(stage_dfs[3], "doc_id", "text")


def test_edge_case_rows_without_labels(spark, tmp_path):
    create_local_dataframe(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = make_edge_case_documents(spark).selectExpr(
        "*", "'mine' AS quality_score", "'mine' AS removed_lines"
    )
    stage_dfs = run_stages_separately(spark, docs_df, str(tmp_path))
    assert [df.count() for df in stage_dfs[:3]] == [11, 9, 8]
    assert set(values(stage_dfs[3], "quality_score", "removed_lines")) == {
        ("mine", "mine")
    }
    assert_extra_columns_preserved(stage_dfs[3])
    assert stage_dfs[4].filter("round_trip").count() == stage_dfs[3].count()


def test_empty_input(spark, tmp_path):
    make_empty_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_dataframe(spark, [(1, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
