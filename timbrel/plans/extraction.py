"""Build and incrementally update the feature table from a corpus, without reprocessing any clip."""

import logging
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timbrel.functions.wav import NO_CONTENT
from timbrel.operators.clips import (
    REJECT_COLUMNS,
    inspect_clips,
    filter_rejected_clips,
    select_uploaded_clips,
)
from timbrel.operators.descriptors import describe_clips
from timbrel.operators.joins import BROADCAST_BYTES, filter_by_keys, chunk_keys
from timbrel.runtime import (
    cached,
    ensure_parallelism,
    run_concurrently,
    create_local_dataframe,
)
from timbrel.schema import DESCRIPTORS, FEATURE_COLUMNS, double_columns_ddl
from timbrel.settings import DEFAULT_AUDIO, AudioSettings
from timbrel.sources.corpus import Corpus
from timbrel.sources.feature_csv import publish_feature_csv, read_feature_csv
from timbrel.sources.keyed_table import KeyedTable
from timbrel.sources.storage import materialize, publish_table

log = logging.getLogger(__name__)

VERSION_COLUMNS = [
    "clip_id",
    "genre",
    "filename",
    "modification_time",
    "upload_id",
    "length",
    "error",
]
STORE_SCHEMA = (
    "clip_id string, genre string, filename string, modification_time timestamp, "
    f"upload_id bigint, length bigint, error string, {double_columns_ddl(DESCRIPTORS)}"
)
# Roughly 15 minutes of processing per core.
BATCH_BYTES_PER_CORE = 8 * 2**30
IS_PENDING = f"""
    CASE
        WHEN stored.upload_id IS NOT NULL THEN modification_time > stored.modification_time
        WHEN stored.error = '{NO_CONTENT}' THEN true
        ELSE NOT (modification_time <=> stored.modification_time AND length <=> stored.length)
    END"""


def _plan_batches(
    clips: DataFrame, wave_bytes: int
) -> Iterator[tuple[Column, int, int]]:
    """Yield the filter predicate, clip count and ``pending`` clip count for each batch of listed clips.

    Whole source files are assigned to batches, so each batch's scan can skip all other files.
    A file larger than the batch size is hash-partitioned by ``clip_id``.
    """
    source_sizes = clips.groupBy("source").agg(
        F.expr(f"sum(length) / {wave_bytes} AS waves")
    )
    n_shared_batches = (
        source_sizes.filter("waves <= 1")
        .selectExpr("greatest(ceil(sum(waves)), 1)")
        .first()[0]
    )
    batches = clips.join(source_sizes.filter("waves > 1"), "source", "left").groupBy(
        F.expr("IF(waves > 1, source, '')"),
        F.expr(f"IF(waves > 1, ceil(waves), {n_shared_batches})"),
        F.expr(
            f"IF(waves > 1, pmod(xxhash64(clip_id), ceil(waves)), pmod(xxhash64(source), {n_shared_batches}))"
        ),
    )
    batches = sorted(batches.agg(F.count("*"), F.count_if("pending")).collect())
    is_small_source = ~F.col("source").isin([source for source, *_ in batches])
    for source, n_buckets, bucket, n_clips, n_pending in batches:
        source_filter, hash_key = (
            (F.col("source") == source, "clip_id")
            if source
            else (is_small_source, "source")
        )
        yield source_filter & (
            F.pmod(F.xxhash64(hash_key), F.lit(n_buckets)) == bucket
        ), n_clips, n_pending


class FeatureStore:
    """Stores the latest known version of each clip, with its descriptors or error.

    Unreadable and deleted versions are kept as tombstones, so a late-arriving older version cannot restore a clip.
    ``upload_id`` is null for corpus files, and ``length`` is null for deletes. Audio is filtered by broadcast keys
    and never goes through a shuffle join; key sets larger than ``broadcast_bytes`` are processed in chunks.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: AudioSettings = DEFAULT_AUDIO,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        self.spark = spark
        self.output = output
        self.settings = settings
        self.broadcast_bytes = broadcast_bytes
        self.table = KeyedTable(spark, f"{output}/store", ["clip_id"])

    def versions(self) -> DataFrame:
        """Return one row per clip ever seen, or an empty DataFrame before the first extraction."""
        return (
            self.table.read()
            if self.table.exists()
            else create_local_dataframe(self.spark, [], STORE_SCHEMA)
        )

    def features(self) -> DataFrame:
        """Return the feature table, including each row's source ``upload_id``."""
        return (
            self.versions()
            .filter("error IS NULL")
            .selectExpr(*FEATURE_COLUMNS, "upload_id")
        )

    def quarantine(self) -> DataFrame:
        """Return the clips whose latest version is unreadable, with their errors."""
        return filter_rejected_clips(self.versions()).select(
            *REJECT_COLUMNS, "upload_id"
        )

    def publish_quarantine(self) -> DataFrame:
        """Write the quarantine table to ``<output>/quarantine``."""
        return publish_table(self.quarantine(), f"{self.output}/quarantine")

    @staticmethod
    def _with_stored(clips: DataFrame, versions: DataFrame) -> DataFrame:
        stored = versions.selectExpr(
            "clip_id", "struct(modification_time, upload_id, length, error) AS stored"
        )
        return clips.join(stored, "clip_id", "left")

    def _extract(self, clips: DataFrame, copies: bool = False) -> None:
        inspected = inspect_clips(clips, self.settings)
        self.table.upsert(
            describe_clips(
                inspected, keys=VERSION_COLUMNS, settings=self.settings, copies=copies
            )
        )

    def _remove_missing(self, listing: DataFrame) -> None:
        corpus_clips = self.versions().filter(
            "upload_id IS NULL AND length IS NOT NULL"
        )
        deleted = corpus_clips.join(listing, "clip_id", "left_anti")
        if not deleted.isEmpty():
            self.table.upsert(
                deleted.withColumns(
                    {"length": F.expr("bigint(NULL)"), "error": F.lit(NO_CONTENT)}
                )
            )

    def sync_corpus(self, corpus: Corpus, wave_bytes: int | None = None) -> int:
        """Extract new or changed corpus clips, soft-delete missing ones, and return the number extracted.

        Clips are processed in batches of about ``wave_bytes`` of audio (8 GiB per core by default). Each batch is
        committed on completion, so an interruption loses at most the batch in progress.
        """
        if self.table.exists():
            self._remove_missing(corpus.listing)
        wave_bytes = (
            wave_bytes
            or BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        clips = self._with_stored(corpus.listing, self.versions())
        n_extracted = 0
        with cached(
            clips.selectExpr("clip_id", "source", "length", f"{IS_PENDING} AS pending")
        ) as clips:
            for batch_filter, n_clips, n_pending in _plan_batches(clips, wave_bytes):
                if n_pending == n_clips:
                    key_chunks = [None]
                else:
                    key_chunks = chunk_keys(
                        clips.filter(batch_filter).filter("pending"),
                        "clip_id",
                        self.broadcast_bytes,
                    )
                for clip_ids in key_chunks:
                    self._extract(
                        corpus.load(batch_filter, clip_ids).selectExpr(
                            "*", "bigint(NULL) AS upload_id"
                        )
                    )
                log.info("Extracted %d of the %d clips of a wave", n_pending, n_clips)
                n_extracted += n_pending
        return n_extracted

    def merge_uploads(
        self, uploads: DataFrame, listing: DataFrame | None = None
    ) -> int:
        """Merge a change feed of inserted, updated and deleted files, and return the number of clips changed.

        The latest version is chosen by ``modification_time``, then by highest ``upload_id``; an upload takes
        precedence over a corpus file with the same timestamp. Deduplication reads only these columns, and audio
        is analysed only for the selected versions. Pass ``listing`` if this clip metadata is already available.
        """
        clips = select_uploaded_clips(uploads)
        listing = clips if listing is None else listing
        latest = listing.groupBy("clip_id").agg(
            F.expr("max(struct(modification_time, upload_id)) AS newest")
        )
        is_newer = "stored IS NULL OR newest > struct(stored.modification_time, stored.upload_id)"
        stored = self.table.look_up(latest) if self.table.exists() else self.versions()
        changes = materialize(
            self._with_stored(latest, stored)
            .filter(is_newer)
            .select("newest.upload_id"),
            "winners",
        )
        for upload_ids in chunk_keys(changes, "upload_id", self.broadcast_bytes):
            self._extract(
                filter_by_keys(ensure_parallelism(clips), upload_ids, "upload_id"),
                copies=True,
            )
        n_changed = changes.count()
        log.info("Uploads changed %d clips", n_changed)
        return n_changed


def extract_corpus(
    spark: SparkSession,
    corpus: Corpus,
    output: str,
    settings: AudioSettings = DEFAULT_AUDIO,
    wave_bytes: int | None = None,
) -> DataFrame:
    """Extract a corpus to ``<output>/features`` (CSV) and ``<output>/quarantine``, and return the written features.

    Progress is checkpointed after every ``wave_bytes`` of audio, and a rerun with the same output resumes from there.
    """
    store = FeatureStore(spark, output, settings)
    store.sync_corpus(corpus, wave_bytes)
    publish_features = partial(
        publish_feature_csv, store.features(), f"{output}/features"
    )
    run_concurrently(spark, [publish_features, store.publish_quarantine])
    return read_feature_csv(spark, f"{output}/features")


def refresh_features(
    spark: SparkSession,
    uploads: DataFrame,
    output: str,
    settings: AudioSettings = DEFAULT_AUDIO,
) -> DataFrame:
    """Merge uploads into the feature table at ``output``, republish its quarantine, and return the features."""
    store = FeatureStore(spark, output, settings)
    store.merge_uploads(uploads)
    store.publish_quarantine()
    return store.features()
