"""Two-pass exact deduplication with a Bloom filter, using only DataFrame operations.

The first pass builds a Bloom filter over all text hashes, keeping the bits that were set at least twice. In the
second pass, rows whose hash is not in the filter are known to be unique and skip the shuffle. Only the remaining
candidates are shuffled and compared by SHA-256.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null text is treated as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbrel.llm.bloom import MAX_WORDS, BloomFilter
from timbrel.llm.documents import doc_id, document_key, text_or_empty
from timbrel.sources.storage import materialize

# Matches any whitespace run except a single space, which is already normalised.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def _text_digest() -> Column:
    return F.unhex(
        F.sha2(
            F.regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " "), 256
        )
    ).alias("digest")


def _build_digests_and_filter(
    documents: DataFrame, max_filter_words: int
) -> tuple[DataFrame, BloomFilter]:
    digests = materialize(documents.select(doc_id(), _text_digest()), "digests")
    return digests, BloomFilter.build(
        digests, F.xxhash64("digest"), at_least=2, max_words=max_filter_words
    )


def find_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    The smallest id in each group of identical texts is kept. Duplicate rows each count towards ``group_size`` and
    get the same result. A null id is kept only if its group has no non-null id. Texts are hashed in full regardless
    of length. Extra columns are ignored, and empty input produces empty output.
    """
    digests, bloom_filter = _build_digests_and_filter(documents, max_filter_words)
    candidates, unique_rows = bloom_filter.split(digests, F.xxhash64("digest"))
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Materialise the groups so adaptive query execution can split a skewed join across tasks.
    result = candidates.join(materialize(groups, "copies"), "digest").unionByName(
        unique_rows.withColumns(
            {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
        )
    )
    return result.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Deduplicate documents by text, keeping exactly one row with the smallest id and preserving all columns."""
    _, bloom_filter = _build_digests_and_filter(documents, max_filter_words)
    rows = documents.select(F.struct("*").alias("row"), document_key(), _text_digest())
    candidates, unique_rows = bloom_filter.split(rows, F.xxhash64("digest"))
    deduped = candidates.groupBy("digest").agg(F.min_by("row", "doc").alias("row"))
    return unique_rows.select("row").union(deduped.select("row")).select("row.*")
