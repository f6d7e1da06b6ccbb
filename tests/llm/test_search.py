import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cartilha.llm.impact_index import ImpactIndex
from cartilha.llm.search import top_k_neighbours
from cartilha.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_rows

VECTOR_COMPONENTS = st.integers(-3, 3) | st.integers(-(2**29), 2**29)


def embeddings(spark, rows):
    return create_local_df(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    )


def assert_exact_top_k(index, row, k):
    ids, scores = index.top(index.vectors[row], k, barred=index.ids == row)
    ranked = sorted(zip(-(index.vectors @ index.vectors[row]), index.ids))
    assert list(zip(-scores, ids)) == [hit for hit in ranked if hit[1] != row][:k]


@settings(deadline=None, database=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 60), st.integers(0, 6)),
        elements=VECTOR_COMPONENTS,
    )
)
def test_index_is_exact_with_ties_zeros_and_large_components(vectors):
    assert_exact_top_k(ImpactIndex(np.arange(len(vectors)), vectors), row=0, k=3)


def test_search_terminates_early_with_exact_top_k():
    vectors = np.random.default_rng(1).laplace(0, 100, (3000, 32)).astype(np.int64)
    index = ImpactIndex(np.arange(3000), vectors)
    for row in range(30):
        assert_exact_top_k(index, row, k=10)
    assert index.postings_read < 0.6 * 30 * vectors.size


@pytest.mark.parametrize("blocks", [{}, {"rows_per_block": 70, "queries_per_block": 4}])
def test_neighbours_match_brute_force_regardless_of_block_size(spark, blocks):
    vectors = list(
        enumerate(np.random.default_rng(2).normal(0, 0.3, (300, 8)).tolist())
    )
    vectors = [
        (vec_id, vector if vec_id % 3 else vectors[0][1]) for vec_id, vector in vectors
    ]
    queries = vectors[::25]
    actual_df = top_k_neighbours(
        embeddings(spark, vectors), embeddings(spark, queries), **blocks
    )
    assert collect_sorted_rows(actual_df) == brute_force.top_neighbours(
        vectors, queries, 10
    )


def test_skips_invalid_vectors_and_handles_edge_cases(spark):
    valid = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (2, []),
        (3, [0.5, 0.0, 9.0]),
        (3, [-1.0, 1.0]),
    ]
    invalid = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e300]),
    ]
    df = embeddings(spark, [*valid, valid[1], *invalid, (None, [1.0])])
    df = with_conflicting_columns(df, "score", "rank", "vector", "number", "query_id")
    expected = brute_force.top_neighbours([*valid, valid[1]], valid, 10)
    assert collect_sorted_rows(top_k_neighbours(df, df)) == expected


def test_returns_no_rows_when_either_input_is_empty(spark):
    df = embeddings(spark, [(0, [1.0]), (1, [2.0])])
    empty_df = embeddings(spark, [])
    assert (
        top_k_neighbours(df, empty_df).collect()
        == top_k_neighbours(empty_df, df).collect()
        == []
    )
