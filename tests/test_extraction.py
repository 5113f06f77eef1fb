"""Tests for the extraction job and feature store: output, resumption and upload merging."""

import tracemalloc
from pathlib import Path

import pytest
from pyarrow import fs

from tests import brute_force
from tests.helpers import (
    append_parquet_file,
    assert_rows_equal,
    at,
    make_corpus_rows,
    create_dataframe,
    make_music,
    read_rows,
    wav,
)
from timbrel.operators.profile import profile_genres
from timbrel.plans.extraction import FeatureStore, extract_corpus, refresh_features
from timbrel.queries import audio, streams
from timbrel.schema import FEATURE_COLUMNS
from timbrel.sources.corpus import (
    FolderCorpus,
    TableCorpus,
    iter_folder_entries,
    load_corpus,
)
from timbrel.sources.storage import resolve_latest_path
from timbrel.sources.tables import load, load_stream, get_table_path
from timbrel.streaming.uploads import rejected_uploads, start_feature_updates

STORED_COLUMNS = [*FEATURE_COLUMNS, "upload_id"]
INVALID_AUDIO = b"made-up bytes that are not audio"
CORPUS = {
    **{
        f"rock/{name}.wav": wav(make_music(seed))
        for seed, name in enumerate(["kept", "tied", "stale", "removed", "spoiled"])
    },
    "pop/repaired.wav": INVALID_AUDIO,
}
UPLOADS = [
    (1, "rock/tied.wav", at(0), wav(make_music(11))),
    (2, "rock/stale.wav", at(-1), wav(make_music(12))),
    (3, "rock/removed.wav", at(2), None),
    (4, "rock/spoiled.wav", at(1), INVALID_AUDIO),
    (5, "pop/repaired.wav", at(1), wav(make_music(13))),
    (7, "pop/new.wav", at(3), wav(make_music(14))),
    (6, "pop/new.wav", at(3), wav(make_music(15))),
    (8, "rock/removed.wav", at(1), wav(make_music(16))),
    (9, "pop/new.wav", at(2), INVALID_AUDIO),
    (10, "pop/new.wav.tmp", at(9), wav(make_music(17))),
    *[(7, "pop/new.wav", at(3), wav(make_music(14)))] * 5,
]


def make_table_corpus(spark, data_dir, files):
    """Create a corpus table with one Parquet file per audio file."""
    for row in make_corpus_rows(files):
        append_parquet_file(data_dir, "audio_files", [row])
    return TableCorpus(spark, get_table_path(str(data_dir), "audio_files"))


def test_feature_table_matches_brute_force(spark, small_data):
    expected = brute_force.build_feature_table(
        read_rows(small_data, "audio_files"), FEATURE_COLUMNS
    )
    features_df = audio.extract_features(spark, small_data)
    assert features_df.columns == FEATURE_COLUMNS
    assert_rows_equal(features_df, expected)
    expected_profile_df = profile_genres(
        create_dataframe(spark, "clip_features", expected)
    )
    assert_rows_equal(audio.audio_genre_profile(spark, small_data), expected_profile_df)


def test_merged_tables_match_brute_force(spark, small_data):
    files = read_rows(small_data, "audio_files")
    uploads = read_rows(small_data, "audio_uploads")
    refreshed_df = audio.refresh_feature_table(spark, small_data)
    streamed_df = streams.stream_extract_features(spark, small_data)
    assert_rows_equal(
        refreshed_df, brute_force.build_feature_table(files + uploads, STORED_COLUMNS)
    )
    assert_rows_equal(
        streamed_df, brute_force.build_feature_table(uploads, STORED_COLUMNS)
    )


def test_folder_corpus_finds_every_clip(spark, tmp_path):
    clip_paths = [
        "rock/a.wav",
        "rock/_draft.wav",
        "rock/.hidden.wav",
        "_new genre/100% [v2]: {x}.wav",
        '演歌/"a", b.wav',
    ]
    ignored_paths = [
        "root.wav",
        "rock/old/nested.wav",
        "rock/LOUD.WAV",
        "rock/folder.wav/inside.wav",
    ]
    files = {
        **{
            path: wav(make_music(seed))
            for seed, path in enumerate(clip_paths + ignored_paths)
        },
        "pop/empty.wav": b"",
        "pop/bad.wav": INVALID_AUDIO,
    }
    root = tmp_path / "my corpus 100%"
    output = str(tmp_path / "out")
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)

    features_df = extract_corpus(spark, FolderCorpus(spark, str(root)), output)

    versions = [
        {"path": path, "modification_time": 0, "content": content}
        for path, content in files.items()
    ]
    assert_rows_equal(
        features_df, brute_force.build_feature_table(versions, FEATURE_COLUMNS)
    )
    assert features_df.count() == len(clip_paths)
    quarantine_df = spark.read.parquet(
        resolve_latest_path(spark, f"{output}/quarantine")
    ).select("clip_id", "error")
    assert dict(quarantine_df.collect()) == {
        "pop/empty.wav": "empty_file",
        "pop/bad.wav": "not_riff_wave",
    }
    headers = {
        part.read_text().split("\n")[0]
        for part in Path(resolve_latest_path(spark, f"{output}/features")).glob("*.csv")
    }
    assert headers == {",".join(FEATURE_COLUMNS)}

    (root / "pop/bad.wav").write_bytes(wav(make_music(40)))
    assert FeatureStore(spark, output).sync_corpus(FolderCorpus(spark, str(root))) == 1


def test_unreadable_file_is_quarantined_and_retried(spark, tmp_path):
    file = tmp_path / "corpus" / "rock" / "a.wav"
    file.parent.mkdir(parents=True)
    file.write_bytes(wav(make_music(1)))
    corpus = FolderCorpus(spark, str(tmp_path / "corpus"))
    store = FeatureStore(spark, str(tmp_path / "out"))

    file.unlink()
    store.sync_corpus(corpus)
    assert [row.error for row in store.quarantine().collect()] == ["no_content"]

    file.write_bytes(wav(make_music(1)))
    assert store.sync_corpus(corpus) == 1
    assert (store.features().count(), store.quarantine().count()) == (1, 0)


def test_interrupted_extraction_resumes_without_reprocessing_clips(
    spark, tmp_path, monkeypatch
):
    files = {f"rock/{i}.wav": wav(make_music(i)) for i in range(24)}
    corpus = make_table_corpus(spark, tmp_path, files)
    store = FeatureStore(spark, str(tmp_path / "out"))
    batch_bytes = sum(map(len, files.values())) // 3
    original_load = corpus.load

    def fail_after_first_batch(*args):
        clips_df = original_load(*args)
        return (
            clips_df.filter("assert_true(length < 0, 'stopped') IS NULL")
            if store.table.exists()
            else clips_df
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(corpus, "load", fail_after_first_batch)
        store.sync_corpus(corpus, batch_bytes)

    n_processed = store.features().count()
    assert 0 < n_processed < len(files)
    assert store.sync_corpus(corpus, batch_bytes) == len(files) - n_processed
    assert store.sync_corpus(corpus) == 0
    assert_rows_equal(
        store.features(),
        brute_force.build_feature_table(
            read_rows(tmp_path, "audio_files"), STORED_COLUMNS
        ),
    )


def test_extraction_resumes_within_single_source_file(
    spark, small_data, tmp_path, monkeypatch
):
    corpus = load_corpus(spark, small_data)
    store = FeatureStore(spark, str(tmp_path))
    n_sources, n_clips, n_bytes = corpus.listing.selectExpr(
        "count(DISTINCT source)", "count(*)", "sum(length)"
    ).first()
    original_load = corpus.load

    def fail_after_first_batch(*args):
        if store.table.exists():
            raise InterruptedError
        return original_load(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus, "load", fail_after_first_batch)
        extract_corpus(spark, corpus, str(tmp_path), wave_bytes=n_bytes // 2 - 1)

    n_processed = store.versions().count()
    assert n_sources == 1 and 0 < n_processed < n_clips
    assert store.sync_corpus(corpus, n_bytes // 2 - 1) == n_clips - n_processed
    assert_rows_equal(
        store.features(),
        brute_force.build_feature_table(
            read_rows(small_data, "audio_files"), STORED_COLUMNS
        ),
    )


def test_audio_is_not_shuffled_with_zero_broadcast_threshold(
    spark, tmp_path, written_plans
):
    for i in range(2 * spark.sparkContext.defaultParallelism):
        append_parquet_file(
            tmp_path,
            "audio_uploads",
            [(i, f"rock/{i % 2}.wav", at(i), wav(make_music(i)))],
        )
    store = FeatureStore(spark, str(tmp_path / "out"), broadcast_bytes=0)

    assert store.merge_uploads(load(spark, str(tmp_path), "audio_uploads")) == 2

    pre_decode_plans = [
        plan.partition("MapInArrow")[2]
        for plan in written_plans
        if "MapInArrow" in plan
    ]
    assert pre_decode_plans and not any(
        "- Exchange" in plan for plan in pre_decode_plans
    )
    assert_rows_equal(
        store.features(),
        brute_force.build_feature_table(
            read_rows(tmp_path, "audio_uploads"), STORED_COLUMNS
        ),
    )


def test_large_folder_listing_uses_bounded_memory(tmp_path):
    for i in range(5000):
        (tmp_path / f"{i}.wav").touch()
    tracemalloc.start()
    n_entries = sum(1 for _ in iter_folder_entries(fs.LocalFileSystem(), str(tmp_path)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_entries == 5000 and peak_bytes < 20_000


def test_sync_applies_corpus_changes_incrementally(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "out"))
    store.sync_corpus(make_table_corpus(spark, tmp_path / "before", CORPUS))
    updated_files = {
        **CORPUS,
        "rock/stale.wav": wav(make_music(30, 0.4)),
        "jazz/added.wav": wav(make_music(31)),
    }
    del updated_files["rock/removed.wav"]

    assert (
        store.sync_corpus(make_table_corpus(spark, tmp_path / "after", updated_files))
        == 2
    )
    expected = brute_force.build_feature_table(
        read_rows(tmp_path / "after", "audio_files"), STORED_COLUMNS
    )
    assert_rows_equal(store.features(), expected)


def test_merge_keeps_latest_version_and_is_idempotent(spark, tmp_path):
    corpus = make_table_corpus(spark, tmp_path, CORPUS)
    store = FeatureStore(spark, str(tmp_path / "out"))
    store.sync_corpus(corpus)
    uploads_df = create_dataframe(spark, "audio_uploads", UPLOADS)

    merged_df = refresh_features(spark, uploads_df, store.output)

    expected_upload_ids = {
        "kept.wav": None,
        "tied.wav": 1,
        "stale.wav": None,
        "repaired.wav": 5,
        "new.wav": 7,
    }
    assert (
        dict(merged_df.select("filename", "upload_id").collect()) == expected_upload_ids
    )
    versions = read_rows(tmp_path, "audio_files") + uploads_df.toArrow().to_pylist()
    assert_rows_equal(
        merged_df, brute_force.build_feature_table(versions, STORED_COLUMNS)
    )
    assert [
        row.upload_id
        for row in spark.read.parquet(
            resolve_latest_path(spark, f"{store.output}/quarantine")
        ).collect()
    ] == [4]
    assert (store.merge_uploads(uploads_df), store.sync_corpus(corpus)) == (0, 0)


@pytest.mark.parametrize(
    "feed", [UPLOADS, UPLOADS[::-1]], ids=["forwards", "backwards"]
)
def test_upload_stream_is_order_independent_across_restarts(spark, tmp_path, feed):
    output = str(tmp_path / "out")
    for batch in (feed[:6], feed[6:9], feed[9:]):
        data_dir = append_parquet_file(tmp_path, "audio_uploads", batch)
        start_feature_updates(
            load_stream(spark, data_dir, "audio_uploads"), output
        ).awaitTermination()

    expected = brute_force.build_feature_table(
        read_rows(tmp_path, "audio_uploads"), STORED_COLUMNS
    )
    assert_rows_equal(FeatureStore(spark, output).features(), expected)
    assert sorted(
        row.upload_id for row in rejected_uploads(spark, output).read().collect()
    ) == [4, 9]
