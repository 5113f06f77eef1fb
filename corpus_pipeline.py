"""Pipeline that builds a tokenised training mix from raw documents: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, including extra ones. Nulls, empty or very long texts and duplicate rows are handled
as documented by each operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbrel.llm import jaccard_join, line_dedup, mixing, quality, queries, unigram
from timbrel.llm.documents import unpack_rows
from timbrel.sources.storage import materialize


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack the full row into a struct so operator outputs cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    model = quality.fit_quality_model(docs, queries.training_labels(spark, sf_dir))
    return unpack_rows(
        quality.score_quality(_pack_rows(docs), model).filter(
            F.col("quality_score") >= queries.MIN_QUALITY
        )
    )


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines and update ``n_chars``. Drop documents whose lines were all removed."""
    has_removed_lines = F.size("removed_lines") > 0
    deduped_df = line_dedup.remove_duplicate_lines(_pack_rows(docs)).filter(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(has_removed_lines, F.length("text")).otherwise(
            F.col("row.n_chars")
        ),
    }
    return unpack_rows(
        deduped_df,
        **{
            name: value
            for name, value in updated_columns.items()
            if name in docs.columns
        }
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return jaccard_join.drop_similar_documents(docs, threshold=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the word count."""
    return mixing.mix_sources(docs, queries.MIXTURE)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix as SentencePiece ids and verify that they decode to the original text."""
    return unigram.encode_documents(docs, queries.load_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_copied_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
