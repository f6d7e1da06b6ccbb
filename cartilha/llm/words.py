"""Vectorised tokenization of text batches into hashed words."""

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartilha.llm.arrays import Ragged, run_start_mask
from cartilha.llm.hashing import MAX_SAFE_SPAN_LENGTH, PrefixHashes

_BYTES = [bytes([byte]) for byte in range(256)]
_NOT_SPACE = np.array([not byte.isspace() for byte in _BYTES], np.uint8)
_ASCII_LOWER = np.frombuffer(b"".join(_BYTES).lower(), np.uint8)
# 0 for whitespace, 1 for ASCII punctuation, 2 for letters, digits and all non-ASCII bytes.
_TOKEN_KIND = _NOT_SPACE + np.array(
    [b.isalnum() or not b.isascii() for b in _BYTES], np.uint8
)


class Words(NamedTuple):
    """The 64-bit word hashes of each text, with each word's offset and length in the input."""

    hashes: Ragged
    starts: np.ndarray
    lengths: np.ndarray


def decode_code_points(texts: pa.Array) -> Ragged:
    """Decode valid UTF-8 texts into code points, treating nulls as empty strings."""
    joined = Ragged.of_bytes(texts).values.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return Ragged.of_lengths(code_points, pc.utf8_length(texts).fill_null(0).to_numpy())


def tokenize_whitespace(texts: Ragged) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    lowercased = Ragged(_ASCII_LOWER.take(texts.values), texts.offsets)
    return _tokenize_by_kind(lowercased, _NOT_SPACE.take(texts.values))


def tokenize_words_and_punctuation(texts: Ragged) -> Words:
    """Split into alphanumeric runs and punctuation runs, preserving case."""
    return _tokenize_by_kind(texts, _TOKEN_KIND.take(texts.values))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercased Unicode alphanumeric runs, with character offsets within each text."""
    code_points = decode_code_points(texts)
    unique_codes = np.flatnonzero(np.bincount(code_points.values, minlength=1)).tolist()
    lowercase_table = np.zeros(max(unique_codes, default=0) + 1, np.uint32)
    lowercase_table[unique_codes] = [
        ord(c.lower()[0]) if c.isalnum() else 0 for c in map(chr, unique_codes)
    ]
    lowercased = lowercase_table.take(code_points.values)
    words = _tokenize_by_kind(Ragged(lowercased, code_points.offsets), lowercased > 0)
    return words._replace(
        starts=words.starts - np.repeat(code_points.starts, words.hashes.lengths)
    )


def _tokenize_by_kind(texts: Ragged, kinds: np.ndarray) -> Words:
    """Hash each run of same-kind characters within a text as a token. Kind 0 is a delimiter."""
    boundaries = np.append(run_start_mask(kinds), True)
    boundaries[texts.offsets] = True
    boundaries = np.flatnonzero(boundaries)
    token_runs = np.flatnonzero(kinds[boundaries[:-1]])
    starts = boundaries[token_runs]
    lengths = boundaries[token_runs + 1] - starts
    hashes = PrefixHashes(texts.values).fingerprints(starts, lengths)
    for index in np.flatnonzero(lengths > MAX_SAFE_SPAN_LENGTH):
        digest = blake2b(
            texts.values[starts[index] :][: lengths[index]], digest_size=8
        ).digest()
        hashes[index] = int.from_bytes(digest, signed=True)
    return Words(
        Ragged(hashes, np.searchsorted(starts, texts.offsets)), starts, lengths
    )
