"""SentencePiece encoding and decoding with a unigram model (Kudo, 2018).

A double-array trie finds every piece that occurs in a text, and the Viterbi algorithm selects the sequence with the
highest total log score. Out-of-vocabulary characters may fall back to their UTF-8 bytes. Spaces are represented by the
marker ``▁``, which is also prepended to each text. Texts are not normalised and a literal ``▁`` is encoded as bytes, so
the round trip is lossless.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.llm.batches import (
    to_binary_column,
    slice_by_size,
    flatten_bytes,
    flatten_lists,
    to_list_column,
    sizes_to_offsets,
    run_bounds,
    iter_text_blocks,
)
from timbrel.llm.documents import doc_id, text_or_empty
from timbrel.llm.double_array import DoubleArrayTrie

MARKER, SPACE = "▁", 0x20
BYTE_PIECES = {f"<0x{byte:02X}>": byte for byte in range(256)}
FALLBACK_PENALTY = 10.0
MAX_LATTICE_BYTES = 2**16
DECODE_BATCH_TOKENS = 2**19


class UnigramModel:
    """Pieces and log scores indexed by token id. Control pieces are empty strings, and all byte pieces are required."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]):
        ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        if not BYTE_PIECES.keys() <= ids.keys():
            raise ValueError(
                "The vocabulary needs the 256 byte pieces for its fallback"
            )
        surfaces = [
            (
                bytes([BYTE_PIECES[p]])
                if p in BYTE_PIECES
                else p.replace(MARKER, " ").encode()
            )
            for p in pieces
        ]
        normal_pieces = {
            surfaces[i]: i
            for piece, i in ids.items()
            if piece and piece not in BYTE_PIECES
        }
        self.trie = DoubleArrayTrie.build(normal_pieces)
        self.byte_ids = np.array([ids[piece] for piece in BYTE_PIECES], np.int32)
        self.scores = np.array(scores, np.float64)
        # Apply the byte fallback penalty once per character, on its leading byte.
        self.scores[self.byte_ids] = (
            min(self.scores[list(normal_pieces.values())], default=0.0)
            - FALLBACK_PENALTY
        )
        self.scores[self.byte_ids[0x80:0xC0]] = 0.0
        self.sizes = np.array([len(surface) for surface in surfaces])
        self.surfaces, self.surface_starts = np.frombuffer(
            b"".join(surfaces), np.uint8
        ), sizes_to_offsets(self.sizes)
        self.spans_words = any(
            b" " in surface.lstrip(b" ") for surface in normal_pieces
        )

    @classmethod
    def from_file(cls, path: str) -> "UnigramModel":
        """Load the vocabulary from a pretrained SentencePiece model file.

        BPE models store integer merge ranks as scores. These are converted to log probabilities using Zipf's
        law: the piece with rank ``r`` gets a probability proportional to ``1 / r``.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        special_ids = {
            i
            for i in ids
            if processor.is_control(i)
            or processor.is_unknown(i)
            or processor.is_unused(i)
        }
        scores = np.array([processor.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            ranked_ids = [
                i for i in ids if i not in special_ids and not processor.is_byte(i)
            ]
            zipf_weights = 1 / np.arange(1, len(ranked_ids) + 1)
            scores[ranked_ids] = np.log(zipf_weights / zipf_weights.sum())
        return cls(
            ["" if i in special_ids else processor.id_to_piece(i) for i in ids], scores
        )

    def _lattice(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece matched within a word, including byte fallbacks."""
        matches = self.trie.matches(data, np.repeat(offsets[1:], np.diff(offsets)))
        starts, ids = map(np.concatenate, zip(*matches))
        char_indices = np.cumsum(data & 0xC0 != 0x80)
        first_char = char_indices[starts]
        last_char = char_indices[starts + self.sizes[ids] - 1]
        has_piece = np.zeros(char_indices[-1] + 1, bool)
        has_piece[first_char[first_char == last_char]] = True
        fallback = np.flatnonzero(~has_piece[char_indices])
        return np.append(starts, fallback), np.append(
            ids, self.byte_ids[data[fallback]]
        )

    def _viterbi(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids of each word's best segmentation, and the piece count per word.

        The lattice is split at positions that no piece crosses, and the search is vectorized across the segments.
        """
        data, offsets = flatten_bytes(words)
        starts, ids = self._lattice(data, offsets)
        max_ends = np.zeros(len(data) + 1, np.int64)
        positions = np.arange(len(data) + 1)
        np.maximum.at(max_ends, starts + 1, starts + self.sizes[ids])
        is_boundary = np.maximum.accumulate(max_ends) == positions
        steps = (positions - np.maximum.accumulate(positions * is_boundary))[starts]
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        starts, ids = starts[order], ids[order]
        ends = starts + self.sizes[ids]
        scores = self.scores[ids]

        best_scores = np.full(len(data) + 1, -np.inf)
        last_piece = np.zeros(len(data) + 1, np.int32)
        for low, high in pairwise(run_bounds(steps[order]).tolist()):
            path_scores = scores[low:high] + (
                best_scores[starts[low:high]] if low else 0.0
            )
            improved = np.flatnonzero(path_scores > best_scores[ends[low:high]])
            improved_ends = ends[low:high][improved]
            best_scores[improved_ends], last_piece[improved_ends] = (
                path_scores[improved],
                ids[low:high][improved],
            )

        on_best_path = np.zeros(len(data) + 1, bool)
        ends = np.flatnonzero(is_boundary)[1:]
        while len(ends):
            on_best_path[ends] = True
            ends = ends - self.sizes[last_piece[ends]]
            ends = ends[~is_boundary[ends]]
        return last_piece[on_best_path], np.diff(np.cumsum(on_best_path)[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as a flat array of token ids and per-text offsets.

        Unless a piece spans a word boundary, words are independent and each distinct word is segmented only once.
        """
        data, offsets = flatten_bytes(texts)
        if not len(data):
            return np.empty(0, np.int32), offsets
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
        offsets = offsets + sizes_to_offsets(is_nonempty)
        is_word_start = np.zeros(len(data) + 1, bool)
        if not self.spans_words:
            is_word_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_word_start[offsets] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = pc.dictionary_encode(to_binary_column(data, word_bounds))
        chunks = slice_by_size(
            pc.binary_length(words.dictionary).to_numpy(), MAX_LATTICE_BYTES
        )
        ids, counts = map(
            np.concatenate,
            zip(*(self._viterbi(words.dictionary[chunk]) for chunk in chunks)),
        )
        ids, word_offsets = flatten_lists(
            to_list_column(ids, sizes_to_offsets(counts)).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(word_bounds, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode flattened token ids into texts. Invalid UTF-8 bytes are replaced with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.sizes):
            raise ValueError("A token id lies outside the vocabulary")
        data, byte_offsets = flatten_bytes(
            to_binary_column(self.surfaces, self.surface_starts).take(ids)
        )
        raw_texts = (
            data[start:stop].tobytes()
            for start, stop in pairwise(byte_offsets[offsets].tolist())
        )
        return [text.removeprefix(b" ").decode(errors="replace") for text in raw_texts]


def encode_documents(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Tokenize documents without a shuffle, and decode the tokens to verify the round trip.

    Returns one row per input row with ``doc_id``, ``token_ids``, ``n_tokens``, ``n_byte_tokens`` and
    ``round_trip``, which is true if the tokens decode to the original text. Score ties are broken by choosing the
    sequence with the longer last piece.

    Null and empty texts have no tokens, and long texts are not truncated. Rows are encoded independently, so null
    ids and duplicate rows pass through. Extra columns are ignored, and empty input produces empty output.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_byte = np.isin(np.arange(len(model.sizes)), model.byte_ids)
        for block in iter_text_blocks(batches):
            ids, offsets = model.encode(block["text"])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "token_ids": to_list_column(ids, offsets),
                    "n_tokens": np.diff(offsets),
                    "n_byte_tokens": np.diff(
                        np.searchsorted(np.flatnonzero(is_byte[ids]), offsets)
                    ),
                    "round_trip": pc.equal(
                        block["text"],
                        pa.array(model.decode(ids, offsets), block["text"].type),
                    ),
                }
            )

    schema = "doc_id long, token_ids array<int>, n_tokens long, n_byte_tokens long, round_trip boolean"
    return documents.select(doc_id(), text_or_empty()).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text``. Null lists, null tokens and control ids decode as empty."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.list_value_length(batch["ids"]).to_numpy(), DECODE_BATCH_TOKENS
            ):
                texts = model.decode(*flatten_lists(batch["ids"][chunk]))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "text": pa.array(texts, pa.string()),
                    }
                )

    ids = F.coalesce(F.array_compact(F.col("token_ids").cast("array<int>")), F.array())
    return encoded.select(doc_id(), ids.alias("ids")).mapInArrow(
        decode, "doc_id long, text string"
    )
