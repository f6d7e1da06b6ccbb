"""All benchmark items in these tests are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm import decontamination
from cartilha.llm.decontamination import drop_contaminated, find_contamination
from cartilha.llm.tiling import find_greedy_tiles
from cartilha.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

TOKENS = st.lists(st.integers(1, 3), max_size=25)
FIRST = "Which river flows through the old town"
SECOND = "and where does its water meet the sea"
BENCHMARK_ITEM = f"{FIRST}, {SECOND}?"


def benchmark(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


@settings(deadline=None, database=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_length):
    tiles = find_greedy_tiles(
        np.array(pattern, np.int64), np.array(text, np.int64), min_length
    )
    assert tiles == brute_force.greedy_tiles(pattern, text, min_length)


def test_finds_spans_of_reordered_item_in_long_text(spark):
    text = (
        f"é {generate_prose(random.Random(1), 200_000)} “{SECOND.upper()}”! So: {FIRST}"
    )
    benchmark_df = benchmark(spark, [(7, BENCHMARK_ITEM)])
    (result,) = find_contamination(
        documents(spark, [(1, text)]), benchmark_df
    ).collect()
    assert (result.contaminated, result.n_items, result.item_id, result.coverage) == (
        True,
        1,
        7,
        1.0,
    )
    assert [text[span.start : span.end] for span in result.spans] == [
        SECOND.upper(),
        FIRST,
    ]


def test_coverage_matches_brute_force_tiling(spark):
    rng = random.Random(2)
    prefix = generate_prose(rng, 8)
    items = [f"{prefix} {generate_prose(rng, size)}" for size in (2, 8, 9, 20, 30)]
    texts = [
        make_near_duplicate(rng, item, n_edits)
        for item in items
        for n_edits in (0, 1, 2, 4)
    ]
    texts += [f"{' '.join(item.split()[-12:])} x {prefix}" for item in items]
    texts = [
        f"{generate_prose(rng, 5)} {text} {generate_prose(rng, 5)}"
        for text in [*texts, f"{prefix} " * 5]
    ]

    expected = []
    for doc_id, text in enumerate(texts):
        tiles_per_item = [
            brute_force.greedy_tiles(item.split(), text.split(), 5) for item in items
        ]
        coverages = [
            sum(tile[2] for tile in tiles) / len(item.split())
            for tiles, item in zip(tiles_per_item, items)
        ]
        n_items, max_coverage = sum(coverage >= 0.5 for coverage in coverages), max(
            coverages
        )
        best_match = (
            (coverages.index(max_coverage), max_coverage) if n_items else (None, 0.0)
        )
        expected.append((doc_id, n_items, *best_match))
    docs_df = documents(spark, enumerate(texts))
    result_df = find_contamination(docs_df, benchmark(spark, enumerate(items)))
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_items", "item_id", "coverage")
        == expected
    )
    assert {0, 1, 2, 3} <= {n_items for _, n_items, _, _ in expected}


def test_prunes_common_prefix_seeds_from_join_keys(spark):
    unique_seeds = [
        (item, pos, 100 * item + pos) for item in (1, 2, 3) for pos in range(2, 12)
    ]
    shared_seeds = [(item, pos, pos) for item in (1, 2, 3, 4) for pos in range(2)]
    seeds_df = create_local_df(
        spark,
        unique_seeds + shared_seeds,
        {"item": "bigint", "at": "int", "seed": "bigint"},
    )
    retained_seeds = collect_sorted_rows(
        decontamination._prune_common_seeds(seeds_df, 5, 0.5), "item", "seed"
    )
    assert retained_seeds == [(item, seed) for item, _, seed in unique_seeds] + [
        (4, 0),
        (4, 1),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    reversed_item = " ".join(reversed(re.findall(r"\w+", BENCHMARK_ITEM)))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, reversed_item),
        (21, "yes it is"),
        (30, "another text"),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (30, BENCHMARK_ITEM),
            (31, BENCHMARK_ITEM),
            (31, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
        ],
    )
    docs_df = with_conflicting_columns(
        docs_df, "row", "item_id", "seeds", "coverage", "place"
    )
    duplicate_items = [(10, BENCHMARK_ITEM), (9, BENCHMARK_ITEM)] * 2
    benchmark_df = benchmark(
        spark, [*enumerate(EDGE_CASE_TEXTS), (8, "yes it is"), *duplicate_items]
    )

    actual = collect_sorted_rows(
        find_contamination(docs_df, benchmark_df),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
    )
    assert actual[: len(clean_rows)] == [
        (doc_id, False, 0, None) for doc_id, _ in clean_rows
    ]
    assert actual[len(clean_rows) :] == [
        (doc_id, True, 2, 9) for doc_id in (30, 31, 31, None)
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == clean_rows


def test_handles_empty_inputs_and_rejects_zero_min_coverage(spark):
    text = " ".join(words(random.Random(3), 30))
    result_df = find_contamination(documents(spark, [(1, text)]), benchmark(spark, []))
    assert collect_sorted_rows(result_df) == [(1, False, 0, None, 0.0, [])]
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, text)])
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="coverage"):
        find_contamination(documents(spark, []), benchmark(spark, []), min_coverage=0)
