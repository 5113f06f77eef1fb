"""Predefined reports over the ``documents``, ``embeddings`` and ``labels`` Parquet tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timbrel.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    pii,
    quality,
    substring_dedup,
    toxicity,
    unigram,
)
from timbrel.sources.tables import get_table_path

MIN_QUALITY = 0.3
MIXTURE = mixing.Mixture(mixing.cyclic_weights([5, 2, 1]), budget=1.0, max_epochs=3.0)
VOCABULARY_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(get_table_path(data_dir, table))


def held_out() -> Column:
    """Flag documents in the 20% holdout set, whose labels must not be used for training."""
    return F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)").alias("held_out")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read(spark, data_dir, "labels").filter(~held_out())


def load_vocabulary(tokenizer_dir: str | None = None) -> unigram.UnigramModel:
    """Load the SentencePiece vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return unigram.UnigramModel.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95 and pick one to keep per group."""
    return embedding_dedup.find_near_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.95
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts by kind, identifier span digest, PII spans and sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.sanitise(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.IDENTIFIER_MATCHERS
        ),
        F.sha2(format_spans(filter_spans(*pii.IDENTIFIER_MATCHERS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii_spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with cyclic source weights of 5, 2 and 1 and a three-epoch cap."""
    return mixing.allocate_samples(read(spark, data_dir, "documents"), MIXTURE)


def copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that duplicate an earlier document."""
    cleaned = line_dedup.remove_duplicate_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "removed_lines",
        "text",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing repeated 400-byte substrings, including first occurrences.

    Repeated passages of over 50 words are also reported, even if they are below the byte threshold for removal.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = substring_dedup.remove_repeated_substrings(
        documents, min_bytes=400, keep_first=False, passage_words=51
    )
    span_length_template = (
        "aggregate({}, 0L, (total, span) -> total + span.end - span.start)"
    )
    removed_bytes, repeated_words = map(
        span_length_template.format, ("removed_spans", "repeated_passages")
    )
    return cleaned.selectExpr(
        "doc_id",
        f"length(kept_bytes) + {removed_bytes} AS n_bytes",
        f"{removed_bytes} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        f"{repeated_words} AS n_repeated_words",
        "size(repeated_passages) > 0 AS has_repeated_passage",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard_join.group_similar_documents(
        read(spark, data_dir, "documents"), threshold=0.8, shingle_words=5
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and check that they decode to the original text."""
    return unigram.encode_documents(
        read(spark, data_dir, "documents"), load_vocabulary()
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for spam (using low quality as the label) and for toxicity conditioned on spam."""
    documents = read(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir).selectExpr(
        "doc_id", "1 - quality AS spam", "toxic"
    )
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_chain(documents, labels, ["spam", "toxic"])
    )
    return scored.withColumn("held_out", held_out()).selectExpr(
        "doc_id",
        "held_out",
        "scores.toxic AS score",
        "int(score >= 0.5) AS predicted",
        "scores.spam AS spam_score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that each document is high quality, and whether it meets ``MIN_QUALITY``."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(
        documents,
        quality.fit_quality_model(documents, training_labels(spark, data_dir)),
    )
    predicted = (F.col("quality_score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(), F.col("quality_score").alias("score"), predicted
    )
