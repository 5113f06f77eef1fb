"""Find the clips among a corpus's files and tell the readable ones from the rest, all in SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.functions.expressions import evaluate_once
from timbrel.functions.wav import find_chunks, read_format
from timbrel.settings import DEFAULT_AUDIO, AudioSettings

CLIP_PATH = r"\A[^/]+/[^/]*\.wav\z"
REJECT_COLUMNS = ["clip_id", "genre", "filename", "length", "error"]


def select_clips(files: DataFrame) -> DataFrame:
    """Keep files named ``<genre>/<name>.wav``, with ``clip_id``, ``genre`` and ``filename`` in place of ``path``."""
    return files.filter(f"path RLIKE r'{CLIP_PATH}'").selectExpr(
        "path AS clip_id",
        "substring_index(path, '/', 1) AS genre",
        "substring_index(path, '/', -1) AS filename",
        "* EXCEPT (path)",
    )


def inspect_clips(
    clips: DataFrame, settings: AudioSettings = DEFAULT_AUDIO
) -> DataFrame:
    """Add what each clip's header says.

    ``error`` is null for readable clips. For those, ``native_rate``, ``channels``, ``bits`` and
    ``native_samples`` describe the stored audio, and ``n_samples`` and ``duration`` the decoded waveform.
    """
    n_samples = f"IF(error IS NULL, (native_samples * {settings.sample_rate} + native_rate - 1) DIV native_rate, NULL)"
    return (
        clips.selectExpr("*", f"{evaluate_once(find_chunks('content'))} AS chunks")
        .selectExpr("* EXCEPT (chunks)", f"inline(array({read_format('chunks')}))")
        .selectExpr(
            "*",
            f"{n_samples} AS n_samples",
            f"{n_samples} / {settings.sample_rate} AS duration",
        )
    )


def filter_readable_clips(
    files: DataFrame, settings: AudioSettings = DEFAULT_AUDIO
) -> DataFrame:
    """The clips of a corpus that can be decoded, with their formats."""
    return inspect_clips(select_clips(files), settings).filter("error IS NULL")


def filter_rejected_clips(inspected: DataFrame) -> DataFrame:
    """The clips that exist but cannot be decoded, each with its error."""
    return inspected.filter("error IS NOT NULL AND length IS NOT NULL")


def select_uploaded_clips(uploads: DataFrame) -> DataFrame:
    """The clips in a feed of uploads. A removal has neither ``content`` nor ``length``."""
    return select_clips(uploads).selectExpr("*", "bigint(length(content)) AS length")


def summarize_corpus(inspected: DataFrame) -> DataFrame:
    """Per genre: clips found, readable and rejected, with their size and playing time."""
    return inspected.groupBy("genre").agg(
        F.expr("count(*) AS n_clips"),
        F.expr("count_if(error IS NULL) AS n_readable"),
        F.expr("count(error) AS n_rejected"),
        F.expr("sum(length) AS total_bytes"),
        F.expr("coalesce(sum(duration), 0D) AS total_seconds"),
    )
