"""Test array helpers, hashing and tokenizers against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.arrays import Ragged, span_coverage_mask, merge_spans, slice_by_size
from cartilha.llm.hashing import PrefixHashes, shingles
from cartilha.llm.words import (
    tokenize_alphanumeric,
    tokenize_whitespace,
    tokenize_words_and_punctuation,
)
from tests.llm import brute_force

TEXTS = st.lists(
    st.none() | st.text("aAbé É.\t\n\0 🙂", max_size=20), min_size=1, max_size=5
)
no_deadline = settings(deadline=None, database=None)


def assert_hashes_one_to_one(hashes: Ragged, expected: list[list]) -> None:
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    tokens = [token for row in expected for token in row]
    assert (
        len(set(zip(hashes.values, tokens)))
        == len(set(tokens))
        == len(set(hashes.values))
    )


def test_ragged_respects_arrow_slice_bounds():
    texts = Ragged.of_bytes(pa.array(["skipped", "é", None, "", "ab", "skipped"])[1:5])
    assert texts.to_binary().to_pylist() == ["é".encode(), b"", b"", b"ab"]


def test_slice_by_size_covers_all_rows_and_isolates_oversized_row():
    actual = [
        (batch.start, batch.stop)
        for batch in slice_by_size(np.array([2, 2, 1, 9, 4]), 4)
    ]
    assert actual == [(0, 2), (2, 3), (3, 4), (4, 5)]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merges_overlapping_and_adjacent_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = bytes(any(s <= pos < s + n for s, n in spans) for pos in range(40))
    merged = merge_spans(starts, starts + lengths)
    assert list(zip(*merged)) == [run.span() for run in re.finditer(b"\1+", expected)]
    assert span_coverage_mask(40, *merged).tobytes() == expected


def test_substring_hash_is_independent_of_offset():
    hashes = PrefixHashes(np.frombuffer(b"abcde" * 1000, np.uint8))
    windows = hashes.windows(7)
    assert len(set(windows)) == 5
    assert (windows[:-5] == windows[5:]).all()
    assert (hashes.of(np.array([0, 4003]), 7) == windows[[0, 4003]]).all()


@no_deadline
@given(TEXTS)
def test_whitespace_tokenizer_splits_on_ascii_whitespace(texts):
    hashes = tokenize_whitespace(Ragged.of_bytes(pa.array(texts, pa.string()))).hashes
    assert_hashes_one_to_one(
        hashes, [(text or "").encode().lower().split() for text in texts]
    )
    expected_sizes = [len(brute_force.word_shingles(text, 2)) for text in texts]
    assert shingles(hashes, 2).as_sets().lengths.tolist() == expected_sizes


def test_thue_morse_words_avoid_polynomial_hash_collision():
    thue_morse = [
        "".join(pair[i.bit_count() % 2] for i in range(2048)) for pair in ("ab", "ba")
    ]
    tokens = tokenize_whitespace(
        Ragged.of_bytes(pa.array([" ".join(thue_morse), thue_morse[0].upper()]))
    )
    assert_hashes_one_to_one(tokens.hashes, [thue_morse, thue_morse[:1]])


@no_deadline
@given(TEXTS)
def test_punctuation_is_tokenized_separately(texts):
    hashes = tokenize_words_and_punctuation(
        Ragged.of_bytes(pa.array(texts, pa.string()))
    ).hashes
    assert_hashes_one_to_one(
        hashes, [re.findall("[.\0]+|[^.\0 \t\n]+", t or "") for t in texts]
    )


@no_deadline
@given(TEXTS)
def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation(texts):
    tokens = tokenize_alphanumeric(pa.array(texts, pa.string()))
    expected = [list(re.finditer(r"\w+", (text or "").lower())) for text in texts]
    assert_hashes_one_to_one(
        tokens.hashes, [[word[0] for word in row] for row in expected]
    )
    spans = [word.span() for row in expected for word in row]
    assert list(zip(tokens.starts, tokens.starts + tokens.lengths)) == spans
