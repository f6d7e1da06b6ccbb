import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from cartilha.llm import plans
from cartilha.llm.arrays import Ragged
from cartilha.llm.pieces import (
    BYTE_PIECES,
    FALLBACK_PENALTY,
    MARKER,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from cartilha.llm.trie import DoubleArrayTrie
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    make_single_column_df,
    collect_first_column,
    collect_sorted_rows,
)

no_deadline = settings(deadline=None, database=None)


@pytest.fixture(scope="module")
def model():
    return plans.load_piece_model()


def to_ragged_bytes(*texts):
    return Ragged.of_bytes(pa.array(texts, pa.binary()))


@no_deadline
@given(
    st.sets(st.text("ab\0ÿ", min_size=1, max_size=4)),
    st.lists(st.text("abÿ\0c"), min_size=1),
)
def test_trie_finds_all_key_occurrences_in_each_row(keys, texts):
    key_to_id = {key.encode(): key_id for key_id, key in enumerate(keys)}
    rows = to_ragged_bytes(*texts)
    matches_by_length = enumerate(
        DoubleArrayTrie.build(key_to_id).matches(rows), start=1
    )
    actual = {
        (last_pos + 1 - length, key_id)
        for length, matches in matches_by_length
        for last_pos, key_id in zip(*matches)
    }
    assert actual == {
        (start + offset, key_id)
        for start, text in zip(rows.starts, map(str.encode, texts))
        for offset in range(len(text))
        for key, key_id in key_to_id.items()
        if text.startswith(key, offset)
    }


@no_deadline
@given(
    st.dictionaries(st.text("ab é", min_size=1, max_size=4), st.floats(-9, -0.1)),
    st.lists(st.text("ab é€", min_size=1, max_size=15), min_size=1, max_size=4),
)
def test_encode_selects_highest_scoring_segmentation(scores, texts):
    pieces = [*BYTE_PIECES, *(piece.replace(" ", MARKER) for piece in scores)]
    small_model = PieceModel.of_pieces(pieces, [0] * 256 + list(scores.values()))
    ids = small_model.encode(to_ragged_bytes(*texts))
    fallback_score = min(scores.values(), default=0) - FALLBACK_PENALTY
    for row, text in enumerate(texts):
        best_score = brute_force.best_piece_score(f" {text}", scores, fallback_score)
        assert small_model.scores[ids[row]].sum() == pytest.approx(best_score)
        assert small_model.decode(ids)[row].tobytes().decode() == text


@no_deadline
@given(st.lists(st.text() | st.text(f" a\n{MARKER}<s>"), min_size=1, max_size=4))
def test_encode_decode_round_trip_is_lossless(model, texts):
    decoded = model.decode(model.encode(to_ragged_bytes(*texts)))
    assert decoded.to_binary().to_pylist() == [text.encode() for text in texts]


def test_piece_ids_match_reference_unigram_encoder(model):
    path = os.path.join(os.environ["TOKENIZER_DIR"], plans.PIECE_MODEL_FILE)
    pieces = sentencepiece.SentencePieceProcessor(model_file=path).id_to_piece(
        list(range(32_000))
    )
    reference_model = Unigram(
        list(zip(pieces, model.scores.tolist())), unk_id=0, byte_fallback=True
    )
    rng = random.Random(1)
    texts = [
        "The quick fox,\n𓀀 1984.",
        *(generate_prose(rng, 300, language) for language in SYLLABLES),
    ]
    ids = model.encode(to_ragged_bytes(*texts))
    for row, text in enumerate(texts):
        expected = reference_model.tokenize(MARKER + text.replace(" ", MARKER))
        assert ids[row].tolist() == [token.id for token in expected]
    assert [pieces[piece_id] for piece_id in ids[0][:2]] == [
        f"{MARKER}The",
        f"{MARKER}quick",
    ]
    assert np.exp(model.scores[259:]).sum() == pytest.approx(1)


def test_edge_case_rows_round_trip_through_spark(spark, model):
    long_texts = [generate_prose(random.Random(2), 300_000), "ab" * 10_000, " " * 1000]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, " kari "),
        (None, " kari "),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_pieces", "ids")
    encoded_df = encode_pieces(docs_df, model, verify=True)
    actual = collect_sorted_rows(
        encoded_df, "doc_id", "n_pieces", "round_trip", "ids", "piece_ids"
    )
    assert actual[:2] == [(0, 0, True, "mine", None), (1, 0, True, "mine", [])]
    assert all(
        n_pieces == len(ids) > 0 and round_trip_ok
        for _, n_pieces, round_trip_ok, _, ids in actual[2:]
    )
    assert (
        collect_sorted_rows(
            decode_pieces(encoded_df.drop("text"), model), "doc_id", "text"
        )
        == rows
    )
    assert encode_pieces(documents(spark, []), model).collect() == []


def test_decode_skips_non_text_ids_and_replaces_invalid_utf8(spark, model):
    letter_id, lead_byte_id = (int(model.byte_ids[byte]) for byte in (ord("x"), 0xC3))
    id_lists = [
        [1, letter_id, None, -5, 32_000, letter_id, 2],
        [lead_byte_id, letter_id],
    ]
    decoded_df = decode_pieces(
        make_single_column_df(spark, "array<int>", id_lists).toDF("piece_ids"), model
    )
    assert collect_first_column(decoded_df.select("text")) == ["xx", "�x"]


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.of_pieces(["a", "b"], [-1.5, -2.5])
