"""SentencePiece encoding (unigram Viterbi search) and decoding.

Each text is prefixed with a space and segmented into the pieces with the highest total log score.
Out-of-vocabulary characters fall back to one piece per byte. Pieces represent a space as the marker
U+2581, which decoding converts back. Texts are not normalised, and a literal marker in the input is
encoded as bytes, so the round trip is always lossless.
"""

import os
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from cartilha.llm.arrays import Ragged, concat_ranges
from cartilha.llm.corpus import with_arrow_columns
from cartilha.llm.trie import ABSENT, DoubleArrayTrie

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# SentencePiece's byte piece names, and the fallback penalty relative to the lowest piece score.
BYTE_PIECES = tuple(f"<0x{byte:02X}>" for byte in range(256))
FALLBACK_PENALTY = 10.0

_SPACE = ord(" ")
_CONTINUATION_BYTES = slice(0x80, 0xC0)
# Each distinct word in a chunk is encoded only once, so chunks are larger here than elsewhere.
_ENCODING_CHUNK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with the bytes and log score of each id, plus lookup tables for matching."""

    surfaces: Ragged
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArrayTrie
    # For each of the 65,536 byte bigrams, whether it occurs inside any piece.
    joined_pairs: np.ndarray

    @classmethod
    def of_pieces(
        cls,
        pieces: Sequence[str],
        scores: Sequence[float],
        reserved: Collection[int] = (),
    ) -> Self:
        """Build from pieces in id order. `reserved` ids are never emitted and decode to nothing."""
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in reserved
        }
        if not all(name in piece_to_id for name in BYTE_PIECES):
            raise ValueError("byte fallback needs the 256 pieces <0x00> to <0xFF>")
        byte_ids = np.array([piece_to_id.pop(name) for name in BYTE_PIECES], np.int32)
        bytes_to_id = {
            piece.replace(MARKER, " ").encode(): piece_id
            for piece, piece_id in piece_to_id.items()
        }

        id_to_bytes = {piece_id: key for key, piece_id in bytes_to_id.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids.tolist())
        }
        surfaces = pa.array(
            [id_to_bytes.get(piece_id) for piece_id in range(len(pieces))], pa.binary()
        )

        # Apply the fallback penalty once per character, on its leading byte.
        log_scores = np.array(scores, np.float64)
        log_scores[byte_ids] = (
            log_scores[list(bytes_to_id.values())].min(initial=0) - FALLBACK_PENALTY
        )
        log_scores[byte_ids[_CONTINUATION_BYTES]] = 0
        joined_pairs = np.zeros(256 * 256, bool)
        joined_pairs[
            [
                a << 8 | b
                for key in bytes_to_id
                for a, b in zip(key, key[1:], strict=False)
            ]
        ] = True
        trie = DoubleArrayTrie.build(bytes_to_id)
        return cls(Ragged.of_bytes(surfaces), log_scores, byte_ids, trie, joined_pairs)

    @classmethod
    def load(cls, path: str | os.PathLike) -> Self:
        """Read the pieces of a SentencePiece model file with byte fallback.

        A unigram model's log scores are taken as they are. A BPE model stores merge ranks in their
        place, as whole numbers; its pieces get the log probability of their rank by Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
        ids = list(range(processor.get_piece_size()))
        is_reserved = np.any(
            [
                processor.is_control(ids),
                processor.is_unknown(ids),
                processor.is_unused(ids),
            ],
            axis=0,
        )
        scores = np.array(processor.get_score(ids))
        if np.array_equal(scores, np.rint(scores)):
            is_ranked = ~is_reserved & ~np.array(processor.is_byte(ids))
            zipf_weights = 1 / np.arange(1, is_ranked.sum() + 1)
            scores[is_ranked] = np.log(zipf_weights / zipf_weights.sum())
        return cls.of_pieces(
            processor.id_to_piece(ids),
            scores,
            set(np.flatnonzero(is_reserved).tolist()),
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each row of bytes as its highest-scoring piece ids. Empty rows produce no ids."""
        is_nonempty = texts.lengths > 0
        prefixed = np.insert(texts.values, texts.starts[is_nonempty], _SPACE)
        texts = Ragged.of_lengths(prefixed, texts.lengths + is_nonempty)
        # Every path must split between two bytes that are not adjacent in any piece. The resulting
        # segments, mostly words, can be searched independently without changing the best path.
        is_boundary = np.ones(len(prefixed) + 1, bool)
        is_boundary[1:-1] = ~self.joined_pairs.take(
            prefixed[:-1].astype(np.uint16) << 8 | prefixed[1:]
        )
        is_boundary[texts.offsets] = True
        words = Ragged(prefixed, np.flatnonzero(is_boundary))
        dict_encoded = words.to_binary().dictionary_encode()
        paths = self._best_paths(Ragged.of_bytes(dict_encoded.dictionary))
        ids = paths.take(dict_encoded.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(words.offsets, texts.offsets)]
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of ids to bytes and strip the leading space."""
        piece_bytes = self.surfaces.take(ids.values)
        texts = Ragged(piece_bytes.values, piece_bytes.offsets[ids.offsets])
        has_prefix = texts.lengths > 0
        has_prefix[has_prefix] = texts.values[texts.starts[has_prefix]] == _SPACE
        trimmed = np.delete(texts.values, texts.starts[has_prefix])
        return Ragged.of_lengths(trimmed, texts.lengths - has_prefix)

    def _lattice(self, words: Ragged) -> np.ndarray:
        """Return the id of the piece ending at each byte, with one row per piece length from 1."""
        rows = [self.byte_ids.take(words.values)]
        for extra_bytes, (end_positions, ids) in enumerate(self.trie.matches(words)):
            if extra_bytes:
                rows.append(np.full(len(words.values), ABSENT, np.int32))
            rows[-1][end_positions] = ids
        return np.stack(rows)

    def _best_paths(self, words: Ragged) -> Ragged:
        """Run a vectorised Viterbi search over all words. Ties favour the longer final piece."""
        lattice = self._lattice(words)
        scores = np.append(self.scores, -np.inf)
        longest_first = np.argsort(-words.lengths)
        n_active = np.cumsum(np.bincount(words.lengths)[::-1])[::-1]
        word_starts = words.starts[longest_first]
        # In `best_scores`, each word has one state per byte plus one for the empty path.
        state_offsets = word_starts + longest_first
        best_scores = np.zeros(len(words.values) + len(words))
        best_lengths = np.zeros(len(words.values), np.int64)
        all_lengths = np.arange(len(lattice), 0, -1)[:, None]
        for prefix_length in range(1, len(n_active)):
            lengths = all_lengths[-prefix_length:]
            states = state_offsets[: n_active[prefix_length]] + prefix_length
            end_positions = word_starts[: n_active[prefix_length]] + (prefix_length - 1)
            path_scores = (
                best_scores[states - lengths]
                + scores[lattice[lengths - 1, end_positions]]
            )
            best_scores[states] = path_scores.max(0)
            best_lengths[end_positions] = len(lengths) - path_scores.argmax(0)

        is_piece_end = np.zeros(len(words.values), bool)
        offsets_in_word = concat_ranges(0, words.lengths)
        cursors = words.offsets[1:] - 1
        while len(cursors):
            is_piece_end[cursors] = True
            steps = best_lengths[cursors]
            cursors = (cursors - steps)[steps <= offsets_in_word[cursors]]
        best_ids = lattice[best_lengths - 1, np.arange(len(words.values))]
        return Ragged(best_ids, words.offsets).keep(is_piece_end)


def encode_pieces(
    documents: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Encode each full `text`, adding `piece_ids` and their count, `n_pieces`.

    If `verify` is set, also add `round_trip`, which is true when the ids decode to the original
    text. Empty text yields no ids and null text yields null ids; both have a count of 0. All rows
    are preserved, including duplicates, and existing columns with these names are overwritten.
    """

    def encode_batch(texts: pa.Array) -> list:
        original = Ragged.of_bytes(texts)
        ids = model.encode(original)
        columns = [ids.to_lists(nulls=texts.is_null()), ids.lengths]
        if verify:
            columns.append(
                pc.equal(model.decode(ids).to_binary(), original.to_binary())
            )
        return columns

    schema = {"piece_ids": "array<int>", "n_pieces": "bigint"}
    schema |= {"round_trip": "boolean"} if verify else {}
    return with_arrow_columns(
        documents, [col("text")], encode_batch, schema, _ENCODING_CHUNK_BYTES
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `piece_ids` into `text`. A null array yields null text.

    Null, reserved and out-of-vocabulary ids are skipped, and invalid UTF-8 sequences are replaced
    with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> list:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = Ragged.of_lengths(
            id_lists.flatten().fill_null(ABSENT).to_numpy(), lengths
        )
        valid_ids = ids.keep((ids.values >= 0) & (ids.values < len(model.scores)))
        return [
            pc.if_else(id_lists.is_valid(), model.decode(valid_ids).to_binary(), None)
        ]

    decoded = with_arrow_columns(
        encoded, [col("piece_ids")], decode_batch, {"text": "binary"}
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))
