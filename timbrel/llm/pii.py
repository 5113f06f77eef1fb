"""PII sanitisation based on information content (Sánchez and Batet, 2016).

The protected entities are the identifiers in the corpus. Masking them is not enough if a name or street that always
co-occurs with one allows re-identification. With probabilities estimated from document frequencies, an entity ``c``
has information content ``IC(c) = -log p(c)``, of which a term ``t`` reveals
``PMI(c, t) = log(p(c, t) / (p(c) p(t)))``. A term's *disclosure* is its maximum ``PMI / IC`` over all entities; 1 means
it never occurs without that entity. Terms that reach the thresholds are generalised or removed throughout the corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.llm.batches import iter_text_blocks
from timbrel.llm.bloom import MAX_WORDS, BloomFilter, may_contain
from timbrel.llm.documents import (
    KEY_TYPE,
    join_annotations,
    document_key,
    fetch_texts,
    unpack_rows,
    text_or_empty,
)
from timbrel.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_MATCHERS,
    find_identifiers,
)
from timbrel.llm.words import TermSplitter, deduplicate_per_row
from timbrel.llm.workspace import Workspace
from timbrel.runtime import arrow_schema
from timbrel.sources.storage import materialize

GENERALISED, REMOVED = "generalised", "removed"
SPAN_KINDS = (*IDENTIFIER_MATCHERS, GENERALISED, REMOVED)
MENTION_SCHEMA = f"doc {KEY_TYPE}, kind string, start long, end long, value string, terms array<long>"
# Maximum number of frequent Bloom filter false positives sent to tasks for exclusion, at 8 bytes each.
MAX_EXCEPTIONS = 2**18


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for generalising or removing a term.

    An entity found in at least ``min_support`` distinct texts co-occurs with every term in its documents. A rarer
    entity co-occurs only with the ``context_terms`` terms on either side, because counts cannot separate its related
    terms from other rare words in those texts. A term that also appears elsewhere must co-occur with the entity in
    ``min_support`` distinct texts, so that one chance co-occurrence does not alter documents without PII.
    """

    generalise_at: float = 0.95
    remove_at: float = 0.99
    context_terms: int = 8
    min_support: int = 2


def _extract_non_identifier_terms(
    text: str, identifiers: list[tuple], split: TermSplitter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and start offsets of the terms that are not part of an identifier."""
    terms = split([text])
    keep_mask = np.ones(len(terms.hashes), bool)
    for _, start, end, _ in identifiers:
        keep_mask[slice(*np.searchsorted(terms.starts, (start, end)))] = False
    return terms.hashes[keep_mask], terms.starts[keep_mask]


def _extract_mentions(text: str, split: TermSplitter, reach: int) -> Iterator[tuple]:
    """Yield each identifier in a text with up to ``reach`` non-identifier terms on either side."""
    if identifiers := find_identifiers(text):
        hashes, starts = _extract_non_identifier_terms(text, identifiers, split)
        for kind, start, end, value in identifiers:
            next_index = np.searchsorted(starts, start)
            yield kind, start, end, value, hashes[
                max(0, next_index - reach) : next_index + reach
            ]


def _find_mentions(
    batches: Iterable[pa.RecordBatch],
    split: TermSplitter,
    reach: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        rows = block.filter(
            pc.match_substring_regex(block["text"], PREFILTER_PATTERN)
        ).to_pylist()
        mentions = (
            (row["doc"], *mention)
            for row in rows
            for mention in _extract_mentions(row["text"], split, reach)
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, mention)) for mention in mentions], schema
        )


def _list_terms(
    batches: Iterable[pa.RecordBatch], split: TermSplitter
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        doc_terms = [
            np.unique(
                _extract_non_identifier_terms(text, find_identifiers(text), split)[0]
            )
            for text in block["text"].to_pylist()
        ]
        yield block.drop_columns("text").append_column(
            "terms", pa.array(doc_terms, pa.list_(pa.int64()))
        )


def _count_terms(
    batches: Iterable[pa.RecordBatch], split: TermSplitter, bits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        terms = split(block["text"].to_pylist())
        hits = np.flatnonzero(may_contain(bits, terms.hashes))
        doc_terms, _ = deduplicate_per_row(
            terms.hashes[hits], np.searchsorted(hits, terms.bounds)
        )
        yield pa.record_batch(
            list(np.unique(doc_terms, return_counts=True)), ["term", "documents"]
        )


def _locate_terms(
    batches: Iterable[pa.RecordBatch],
    split: TermSplitter,
    bits: np.ndarray,
    exceptions: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        terms = split(block["text"].to_pylist())
        hits = np.flatnonzero(may_contain(bits, terms.hashes))
        hit_hashes = terms.hashes[hits]
        hits = hits[
            np.searchsorted(exceptions, hit_hashes)
            == np.searchsorted(exceptions, hit_hashes, "right")
        ]
        starts = terms.starts[hits]
        columns = [
            block["doc"].take(terms.rows()[hits]),
            terms.hashes[hits],
            starts,
            starts + terms.sizes[hits],
        ]
        yield pa.record_batch(columns, ["doc", "term", "start", "end"])


def count_document_frequencies(
    texts: DataFrame,
    target_terms: DataFrame,
    split: TermSplitter,
    max_filter_words: int,
) -> DataFrame:
    """Return each target term's document frequency as ``with_term``. Bloom filter false positives are included."""
    bits = BloomFilter.build(
        target_terms, F.col("term"), max_words=max_filter_words
    ).to_numpy()
    count_fn = partial(_count_terms, split=split, bits=bits)
    partial_counts = texts.select("text").mapInArrow(
        count_fn, "term long, documents long"
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def find_term_positions(
    texts: DataFrame,
    target_terms: DataFrame,
    frequencies: DataFrame,
    split: TermSplitter,
    max_filter_words: int,
) -> DataFrame:
    """Return the position of every occurrence of ``target_terms``, plus those of some rare false positives.

    A common word that is a Bloom filter false positive would emit a row per occurrence. The filter is therefore kept
    sparse and its most frequent false positives are excluded, so only rare ones pass even if it is saturated.
    """
    bloom = BloomFilter.build(
        target_terms, F.col("term"), max_words=max_filter_words, keys_per_word=0.1
    )
    false_positives = bloom.split(frequencies, F.col("term"))[0].join(
        target_terms, "term", "anti"
    )
    exceptions = (
        false_positives.orderBy(F.desc("with_term"), "term")
        .limit(MAX_EXCEPTIONS)
        .toArrow()["term"]
        .to_numpy()
    )
    locate_fn = partial(
        _locate_terms,
        split=split,
        bits=bloom.to_numpy(),
        exceptions=np.sort(exceptions),
    )
    return texts.mapInArrow(
        locate_fn, f"doc {KEY_TYPE}, term long, start long, end long"
    )


def _join_entity_terms(
    documents: DataFrame,
    doc_entities: DataFrame,
    split: TermSplitter,
    workspace: Workspace,
) -> DataFrame:
    """Pair each ``entity`` in ``doc_entities`` with every non-identifier ``term`` in the same ``doc``."""
    entity_lists = workspace.store(
        doc_entities.groupBy("doc", "count").agg(
            F.collect_list("entity").alias("entities")
        )
    )
    texts = fetch_texts(documents, entity_lists).select(
        "doc", "count", "entities", "text"
    )
    schema = f"doc {KEY_TYPE}, count long, entities array<long>, terms array<long>"
    doc_terms = texts.mapInArrow(partial(_list_terms, split=split), schema)
    by_entity = doc_terms.select(
        "doc", "count", F.explode("entities").alias("entity"), "terms"
    )
    return by_entity.select("doc", "count", "entity", F.explode("terms").alias("term"))


def _count_cooccurrences(
    documents: DataFrame,
    mentions: DataFrame,
    split: TermSplitter,
    min_support: int,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return document counts per ``entity`` and per co-occurring ``(entity, term)`` pair."""
    # Duplicate rows of a document have identical mentions, and each row counts towards the frequencies.
    mentions = mentions.groupBy(
        "doc", "start", "terms", F.xxhash64("kind", "value").alias("entity")
    ).count()
    doc_entities = workspace.store(mentions.select("doc", "count", "entity").distinct())
    entities = workspace.store(
        doc_entities.groupBy("entity").agg(
            F.sum("count").alias("with_entity"),
            (F.count_distinct("doc.tag") >= min_support).alias("recurs"),
            F.bit_xor(F.xxhash64("doc")).alias("holders"),
        )
    )
    # Entities in exactly the same documents (e.g. an address list) have equal counts, so keep one representative.
    recurring = (
        entities.filter("recurs")
        .groupBy("holders", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    recurring_pairs = _join_entity_terms(
        documents, workspace.lookup(doc_entities, recurring, "entity"), split, workspace
    )
    rare_mentions = mentions.join(entities.filter("NOT recurs"), "entity")
    pairs = (
        rare_mentions.select("doc", "count", "entity", F.explode("terms").alias("term"))
        .distinct()
        .union(recurring_pairs)
    )
    aggregations = F.sum("count").alias("with_both"), F.count_distinct("doc.tag").alias(
        "support"
    )
    return entities, workspace.store(pairs.groupBy("entity", "term").agg(*aggregations))


def _score_disclosures(
    entities: DataFrame,
    pairs: DataFrame,
    frequencies: DataFrame,
    n_documents: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Compute the ``disclosure`` of each ``term`` that co-occurs with an entity exclusively or with enough support."""
    # Add one to the document count so that an entity present in every document has non-zero information content.
    total = F.lit(n_documents + 1.0)
    information_content = -F.log(F.col("with_entity") / total)
    pmi = F.log(F.col("with_both") / F.col("with_term")) + information_content
    # A common word co-occurs with most entities but has few distinct counts, so deduplicate before joining on term.
    counts = pairs.join(entities, "entity").selectExpr(
        "term",
        "with_both",
        "with_entity",
        f"support >= {policy.min_support} AS supported",
    )
    candidates = (
        counts.distinct()
        .join(frequencies, "term")
        .filter("with_both = with_term OR supported")
    )
    return candidates.groupBy("term").agg(
        F.max(pmi / information_content).alias("disclosure")
    )


def _get_replacement(kind: str, original: str) -> str:
    """Return a placeholder for an identifier's kind or a generalised term's word class, or "" for a removed term."""
    if kind == GENERALISED:
        kind = (
            "number"
            if original.isdigit()
            else "name" if original[:1].isupper() else "word"
        )
    return "" if kind == REMOVED else f"[{kind.upper()}]"


def _rewrite_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def replace_spans(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += text[cursor : span["start"]], _get_replacement(
                    span["kind"], text[span["start"] : span["end"]]
                )
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    rows = zip(texts.to_pylist(), span_lists.to_pylist())
    return pa.array(
        [replace_spans(text, spans) if spans else None for text, spans in rows],
        pa.string(),
    )


def sanitise(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    max_filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Mask identifiers, and generalise or remove the terms that reveal them.

    Returns each input row with its sanitised ``text`` and ``pii_spans``: the kind, start and end of each match, in
    code points of the original text, ordered by start and then by ``SPAN_KINDS``. Overlapping spans are all listed
    but merged for replacement. Terms are counted and located with Bloom prefilters followed by exact joins, so no
    vocabulary is broadcast, and only texts with a span are shuffled. ``max_filter_words`` limits the filter size and
    does not affect the result.

    Null and empty texts are unchanged and have no spans; long texts are not truncated. Ids do not affect the result,
    so null and duplicate ids are allowed. Duplicate rows get the same result and count once towards support. Empty
    input returns an empty result.
    """
    texts = documents.select(document_key(), text_or_empty())
    split = TermSplitter(signs=False)
    with Workspace(documents.sparkSession, "pii") as workspace:
        find_fn = partial(
            _find_mentions,
            split=split,
            reach=policy.context_terms,
            schema=arrow_schema(MENTION_SCHEMA),
        )
        mentions = workspace.store(texts.mapInArrow(find_fn, MENTION_SCHEMA))
        entities, pairs = _count_cooccurrences(
            documents, mentions, split, policy.min_support, workspace
        )
        frequencies = workspace.store(
            count_document_frequencies(texts, pairs, split, max_filter_words)
        )
        scored = _score_disclosures(entities, pairs, frequencies, texts.count(), policy)
        action = F.when(F.col("disclosure") >= policy.remove_at, REMOVED)
        action = action.when(F.col("disclosure") >= policy.generalise_at, GENERALISED)
        sensitive_terms = workspace.store(
            scored.select("term", action.alias("kind")).dropna()
        )

        term_spans = find_term_positions(
            texts, sensitive_terms, frequencies, split, max_filter_words
        ).join(sensitive_terms, "term")
        rank = F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind"))
        all_spans = (
            mentions.unionByName(term_spans, allowMissingColumns=True)
            .select("doc", "kind", "start", "end")
            .distinct()
        )
        ordered = F.sort_array(
            F.collect_list(
                F.struct("start", rank, F.struct("kind", "start", "end").alias("span"))
            )
        )
        spans = materialize(
            all_spans.groupBy("doc").agg(ordered["span"].alias("spans")), "pii-spans"
        )
    original = F.col("row.text").cast("string")
    rewritten = F.arrow_udf(_rewrite_texts, "string")(
        F.when(F.isnotnull("spans"), original), "spans"
    )
    return unpack_rows(
        join_annotations(documents, spans),
        text=F.coalesce(rewritten, original),
        pii_spans=F.coalesce("spans", F.array()),
    )
