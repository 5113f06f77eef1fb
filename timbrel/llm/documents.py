"""Shared document helpers: document keys, and joins that avoid shuffling most of the text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbrel.llm.bloom import BloomFilter

KEY_TYPE = "struct<id: long, tag: long>"
MAX_DOC_ID = 2**63 - 1


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Return the composite key that identifies documents and sorts them by id (nulls last), then by text hash.

    Rows with the same id and text are treated as the same document.
    """
    sort_id = F.coalesce(doc_id(), F.lit(MAX_DOC_ID))
    return F.struct(
        sort_id.alias("id"), F.xxhash64(text_or_empty()).alias("tag")
    ).alias("doc")


def _split_by_annotations(
    df: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return BloomFilter.build(annotations, F.xxhash64("doc")).split(
        df, F.xxhash64("doc")
    )


def fetch_texts(documents: DataFrame, requested_docs: DataFrame) -> DataFrame:
    """Join ``text`` onto ``requested_docs``, which must be materialised and unique on ``doc``.

    A Bloom filter keeps most other texts out of the shuffle.
    """
    candidates, _ = _split_by_annotations(
        documents.select(document_key(), text_or_empty()), requested_docs
    )
    return candidates.dropDuplicates(["doc"]).join(requested_docs, "doc")


def join_annotations(documents: DataFrame, annotations: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and left join the materialised ``annotations`` on ``doc``.

    A Bloom filter lets most documents without an annotation bypass the shuffle.
    """
    candidates, unmatched = _split_by_annotations(
        documents.select(F.struct("*").alias("row"), document_key()), annotations
    )
    return candidates.join(annotations, "doc", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def unpack_rows(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding ``result_columns`` and overwriting any with the same name."""
    row = F.col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    max_rows: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``max_rows`` documents that have a 0/1 label in every label column.

    The result has ``text``, ``labels`` and the sampling hash ``draw``. Multiple labels for an id are resolved by
    majority vote, with ties going to 1. If an id has multiple texts, the lexicographically smallest is used.
    Only the sampled labels are broadcast, and only the sampled texts are shuffled.
    """
    majority_votes = [
        (F.avg(labels[column].cast("double")) >= 0.5).cast("int")
        for column in label_columns
    ]
    doc_labels = labels.groupBy(doc_id()).agg(F.array(*majority_votes).alias("labels"))
    eligible = doc_labels.filter(F.forall("labels", F.isnotnull)).join(
        documents.select(doc_id()).distinct(), "doc_id"
    )
    sampled = (
        eligible.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = documents.select(doc_id(), text_or_empty()).join(
        F.broadcast(sampled), "doc_id"
    )
    return texts.groupBy("draw", "labels").agg(F.min("text").alias("text"))
