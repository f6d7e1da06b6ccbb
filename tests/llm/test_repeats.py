import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.anchors import ByteWindows
from cartilha.llm.arrays import Ragged
from cartilha.llm.hashing import BASE
from cartilha.llm.repeats import remove_repeated_spans
from cartilha.llm.suffix_sort import SuffixComparator, sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
)

BYTES = st.lists(st.sampled_from([0, 97, 255]), min_size=12, max_size=80).map(bytes)
no_deadline = settings(deadline=None, database=None)


def results(deduped_df):
    rows = sorted(
        deduped_df.collect(), key=lambda row: (row.doc_id is None, row.doc_id)
    )
    return [([tuple(span) for span in row.spans], bytes(row.kept)) for row in rows]


@no_deadline
@given(BYTES, st.integers(1, 12))
def test_binary_search_finds_longest_common_extensions(text, depth):
    left, right = np.divmod(
        np.arange((len(text) - depth + 1) ** 2), len(text) - depth + 1
    )
    actual = SuffixComparator(np.frombuffer(text, np.uint8), depth).common_extensions(
        left, right
    )
    pairs = ([text[i:][:depth], text[j:][:depth]] for i, j in zip(left, right))
    assert actual.tolist() == [len(os.path.commonprefix(pair)) for pair in pairs]


@no_deadline
@given(
    BYTES, st.integers(1, 12), st.integers(0, 80), st.sampled_from([(BASE,), (1, BASE)])
)
def test_sorts_suffixes_per_group_despite_first_hash_collision(
    text, depth, split_index, bases
):
    starts = np.arange(len(text) - depth + 1)
    groups = np.split(starts, [split_index])
    sizes = np.array([len(group) for group in groups])
    actual = sort_suffixes(np.frombuffer(text, np.uint8), starts, sizes, depth, bases)
    first_offsets = [
        {text[pos:][:depth]: pos for pos in reversed(group)} for group in groups
    ]
    expected = [pos for group in first_offsets for _, pos in sorted(group.items())]
    assert actual.suffix_array.tolist() == expected
    assert set(np.flatnonzero(actual.originals < starts)) == set(starts) - set(expected)


def test_unresolved_hash_collision_raises():
    # With base 1 a hash is the sum of the bytes, so 'ab' and 'ba' collide.
    text = np.frombuffer(b"abxbax", np.uint8)
    with pytest.raises(RuntimeError, match="collided"):
        sort_suffixes(text, np.array([0, 3]), np.array([2]), depth=3, bases=[1])


@no_deadline
@given(st.lists(BYTES | st.just(b""), min_size=1, max_size=4), st.integers(1, 8))
def test_equal_windows_share_anchor_key_and_offset(texts, anchor_length):
    rows = Ragged.of_bytes(pa.array(texts))
    anchors, n_windows = {}, 0
    for start, count, anchor, key in zip(*ByteWindows(rows, 8).anchored(anchor_length)):
        for pos in range(start, start + count):
            window = rows.values[pos : pos + 8].tobytes()
            assert anchors.setdefault(window, (key, anchor - pos)) == (
                key,
                anchor - pos,
            )
        n_windows += count
    assert n_windows == sum(max(len(text) - 7, 0) for text in texts)


@pytest.mark.parametrize(("min_length", "crowd"), [(100, 256), (100, 3), (12, 5)])
def test_repeated_span_removal_matches_brute_force(spark, min_length, crowd):
    rng = random.Random(1)
    passage = generate_prose(rng, 60)
    article = generate_prose(rng, 300, "gr")
    texts = [
        *(
            f"{generate_prose(rng, 9)}<{passage[:size]}>{generate_prose(rng, 9)}"
            for size in (97, 97, 98, 98, 99)
        ),
        *(
            f"{generate_prose(rng, 20)} {passage[i:]} {generate_prose(rng, 20, 'ру')}"
            for i in range(25, 0, -1)
        ),
        *(make_near_duplicate(rng, article, i % 7) for i in range(25)),
        f"{generate_prose(rng, 30, 'ру')} " * 3,
        *[generate_prose(rng, 50)] * 3,
        "a" * 99,
        "a" * 350,
        article[:70],
        article[70:140],
    ]
    deduped_df = remove_repeated_spans(
        documents(spark, enumerate(texts)), min_length, crowd
    )
    assert results(deduped_df) == brute_force.repeated_spans(texts, min_length)


def test_finds_repeats_anywhere_in_very_long_texts(spark):
    rng = random.Random(2)
    long_text = generate_prose(rng, 120_000)
    texts = [
        f"{long_text} {long_text[131_000:131_200]}",
        make_near_duplicate(rng, long_text, 300),
        "ab" * 100_000,
    ]
    texts += [generate_prose(rng, 40_000, "gr")] * 2
    deduped_df = remove_repeated_spans(documents(spark, enumerate(texts)))
    assert results(deduped_df) == brute_force.repeated_spans(texts, 100)


def test_handles_edge_case_rows_as_documented(spark):
    text = generate_prose(random.Random(3), 40)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, text), (20, text), (20, text)]
    input_df = with_conflicting_columns(
        documents(spark, rows), "spans", "place", "version", "key", "offset"
    )
    deduped_df = remove_repeated_spans(input_df)
    assert deduped_df.columns == [*input_df.columns, "kept"]
    unchanged = ([], text.encode())
    removed = ([(0, len(text))], b"")
    assert results(deduped_df) == [
        *brute_force.repeated_spans(EDGE_CASE_TEXTS, 100),
        unchanged,
        unchanged,
        removed,
    ]


def test_texts_with_same_id_keep_shared_span_exactly_once(spark):
    text = generate_prose(random.Random(4), 40)
    deduped_df = remove_repeated_spans(
        documents(spark, [(1, f"{text}a"), (1, f"{text}b")])
    )
    assert sorted(len(kept_bytes) for _, kept_bytes in results(deduped_df)) == [
        1,
        len(text) + 1,
    ]


def test_handles_empty_input_and_rejects_out_of_range_min_length(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_length"):
        remove_repeated_spans(documents(spark, []), min_length=2000)
