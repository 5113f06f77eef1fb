"""Readers for a labelled audio corpus, stored as a Parquet table or as one subfolder per genre.

Both readers list clips without reading their content and load audio only for the requested clips.
"""

import os
import posixpath
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timbrel.operators.clips import select_clips
from timbrel.operators.joins import filter_by_keys
from timbrel.runtime import arrow_schema, cpu_partition_count, ensure_parallelism
from timbrel.sources.storage import materialize, qualify_path
from timbrel.sources.tables import read_table, get_table_path

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint"
FILES_PER_LISTING_BATCH = 10_000
AUDIO_BYTES_PER_BATCH = 2**24
AUDIO_BYTES_PER_TASK = 2**30
# Prune the scan by file path when the requested clips span at most this many files.
NAMED_SOURCES = 1000


class TableCorpus:
    """A Parquet corpus with one row per file: ``path``, ``modification_time``, ``length`` and ``content``."""

    def __init__(self, spark: SparkSession, path: str):
        self._clips = select_clips(
            read_table(spark, path, "audio_files", "_metadata.file_path AS source")
        )
        self.listing = self._clips.drop("content")

    def load(
        self, condition: Column | str = "true", requested_clips: DataFrame | None = None
    ) -> DataFrame:
        """Load clips matching ``condition`` with their ``content``, restricted to ``requested_clips`` if given."""
        clips = self._clips.filter(condition)
        if requested_clips is None:
            return ensure_parallelism(clips)
        source_files = [
            row.source
            for row in requested_clips.select("source")
            .distinct()
            .take(NAMED_SOURCES + 1)
        ]
        if len(source_files) <= NAMED_SOURCES:
            clips = clips.filter(F.col("source").isin(source_files))
        return filter_by_keys(ensure_parallelism(clips), requested_clips, "clip_id")


def load_corpus(spark: SparkSession, data_dir: str) -> TableCorpus:
    """Load the corpus from ``<data_dir>/audio_files.parquet``."""
    return TableCorpus(spark, get_table_path(data_dir, "audio_files"))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def iter_folder_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[fs.FileInfo]:
    """Yield a folder's files and subfolders. Local entries are listed lazily, without size or modification time."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_dir() or entry.is_file():
                yield fs.FileInfo(
                    entry.path,
                    fs.FileType.Directory if entry.is_dir() else fs.FileType.File,
                )


def _split_batch_by_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a listing batch into slices of at most ``AUDIO_BYTES_PER_BATCH`` of audio.

    A clip that exceeds the limit gets its own slice.
    """
    start, slice_bytes = 0, 0
    for index, length in enumerate(batch["length"].to_pylist()):
        if slice_bytes and slice_bytes + length > AUDIO_BYTES_PER_BATCH:
            yield batch[start:index]
            start, slice_bytes = index, 0
        slice_bytes += length
    yield batch[start:]


class FolderCorpus:
    """A corpus stored as one subfolder of WAV files per genre.

    Spark's ``binaryFile`` source silently skips empty files and names that start with ``_`` or ``.``, and
    holds the whole listing on the driver. This reader lists files on executors and shuffles only the listing. Each
    locally mounted folder is listed in pages by one task, and size and mtime lookups are distributed across all tasks.
    PyArrow returns a remote folder's listing all at once, so store very large remote corpora as a `TableCorpus`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = root = qualify_path(spark, path)
        schema = arrow_schema(LISTING_SCHEMA)

        def to_listing_row(path: str, info: fs.FileInfo) -> dict:
            return {"path": path, "modification_time": info.mtime, "length": info.size}

        def list_children(
            batches: Iterator[pa.RecordBatch], file_type: fs.FileType
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = _resolve_filesystem(root)
            rows = (
                to_listing_row(posixpath.join(folder, info.base_name), info)
                for batch in batches
                for folder in batch["path"].to_pylist()
                for info in iter_folder_entries(
                    filesystem, posixpath.join(base_path, folder)
                )
                if info.type == file_type
            )
            for page in batched(rows, FILES_PER_LISTING_BATCH):
                yield pa.RecordBatch.from_pylist(list(page), schema)

        def fill_missing_metadata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = _resolve_filesystem(root)
            for batch in batches:
                yield batch.drop_null().cast(schema)
                paths = batch["path"].filter(batch["length"].is_null()).to_pylist()
                infos = filesystem.get_file_info(
                    [posixpath.join(base_path, path) for path in paths]
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(to_listing_row, paths, infos)), schema
                ).drop_null()

        entries = spark.range(0, 1, 1, 1).selectExpr("'' AS path")
        for file_type in (fs.FileType.Directory, fs.FileType.File):
            entries = entries.mapInArrow(
                partial(list_children, file_type=file_type), LISTING_SCHEMA
            )
            entries = entries.repartition(cpu_partition_count(spark), "path")
        clips = select_clips(entries.mapInArrow(fill_missing_metadata, LISTING_SCHEMA))
        self.listing = materialize(clips, "listing").selectExpr(
            "*", "clip_id AS source"
        )

    def load(
        self, condition: Column | str = "true", requested_clips: DataFrame | None = None
    ) -> DataFrame:
        """Load clips matching ``condition`` with their ``content``, restricted to ``requested_clips`` if given.

        ``content`` is null if the file was deleted after listing or read permission is denied.
        """
        root = self._root
        clips = self.listing.filter(condition)
        clips = (
            clips
            if requested_clips is None
            else clips.join(requested_clips, "clip_id", "left_semi")
        )
        n_bytes = clips.selectExpr("coalesce(sum(length), 0)").first()[0]
        n_partitions = max(
            clips.sparkSession.sparkContext.defaultParallelism,
            n_bytes // AUDIO_BYTES_PER_TASK,
        )

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = _resolve_filesystem(root)

            def read_content(clip_id: str) -> bytes | None:
                try:
                    with filesystem.open_input_file(
                        posixpath.join(base_path, clip_id)
                    ) as file:
                        return file.read()
                except (FileNotFoundError, PermissionError):
                    return None

            for batch in batches:
                for chunk in _split_batch_by_bytes(batch):
                    contents = [
                        read_content(clip_id)
                        for clip_id in chunk["clip_id"].to_pylist()
                    ]
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

        schema = clips.selectExpr("*", "binary(NULL) AS content").schema
        return clips.repartition(n_partitions, "clip_id").mapInArrow(read_files, schema)


Corpus = TableCorpus | FolderCorpus
