import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.arrays import Ragged
from cartilha.llm.cells import Similarity, find_similar_groups
from cartilha.llm.count_tree import CountTree
from cartilha.llm.hashing import mix
from cartilha.llm.jaccard import (
    drop_near_duplicates,
    jaccard_groups,
    jaccard_link_counts,
    jaccard_links,
    jaccard_pairs,
)
from cartilha.llm.parity_filter import ParityFilter
from cartilha.llm.rare_tokens import rare_token_cells
from cartilha.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SETS = st.sets(st.integers(-20, 20), min_size=1, max_size=12)


def to_ragged(sets):
    return Ragged.of_lengths(
        np.concatenate([sorted(s) for s in sets]), [len(s) for s in sets]
    )


def make_nodes_df(spark, sets):
    rows = enumerate(map(sorted, sets))
    return create_local_df(spark, rows, {"node": "bigint", "item": "array<bigint>"})


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("index", [CountTree, ParityFilter])
@settings(deadline=None, database=None)
@given(st.lists(SETS, min_size=1, max_size=90), SETS, st.integers(1, 100))
def test_index_candidates_include_all_similar_sets(index, sets, query, percent):
    candidates = (
        index(to_ragged(sets), percent).candidates(np.array(sorted(query))).tolist()
    )
    similar_ids = [
        i
        for i, s in enumerate(sets)
        if 100 * len(s & query) >= percent * len(s | query)
    ]
    assert len(candidates) == len(set(candidates))
    assert set(similar_ids) <= set(candidates)


def test_count_tree_prunes_disjoint_sets_of_equal_size():
    sets = to_ragged(mix(np.arange(600 * 200)).reshape(600, 200))
    tree = CountTree(sets, 75)
    assert all(tree.candidates(sets[i][20:]).tolist() == [i] for i in range(0, 600, 37))


def test_splitting_cell_across_tasks_preserves_components(spark):
    clique = [{*range(20), 100 + i} for i in range(40)]
    chain = [set(range(1000 + i, 1008 + i)) for i in range(30)]
    pairs = [{2000 + i // 2} for i in range(30)]
    sets = dict(enumerate([*clique, *chain, *pairs, {*range(15), 100}]))
    nodes_df = make_nodes_df(spark, sets.values())
    members_df = nodes_df.selectExpr(
        "0 AS cell", "node", "size(item) AS size", "node = 5 AS centrality"
    )
    groups = find_similar_groups(
        members_df, nodes_df, Similarity(75, Ragged.of_lists, CountTree), part_rows=8
    )
    roots = brute_force.similarity_components(sets, 75)
    assert roots[100] == 0
    assert collect_sorted_rows(groups.parents) == [
        (node, root) for node, root in roots.items() if node != root
    ]


def test_data_transfer_is_bounded_when_near_duplicates_match_only_the_original(spark):
    rng = random.Random(3)
    rows_sent = spark.sparkContext.accumulator(0)

    def make_variant(n_shared):
        return {
            *rng.sample(range(100), n_shared),
            *rng.sample(range(100, 10**9), 100 - n_shared),
        }

    def count_and_convert_sets(items):
        rows_sent.add(len(items))
        return Ragged.of_lists(items)

    nodes_df = make_nodes_df(
        spark,
        [
            *(make_variant(86) for _ in range(1000)),
            make_variant(100),
            *map(make_variant, [85] * 1000),
        ],
    )
    similarity = Similarity(75, count_and_convert_sets, CountTree)
    groups = find_similar_groups(
        rare_token_cells(nodes_df, 75), nodes_df, similarity, part_rows=16
    )
    assert collect_sorted_rows(groups.parents) == [(node, 0) for node in range(1, 1001)]
    assert rows_sent.value < 4000


@pytest.mark.parametrize(("width", "percent", "part_rows"), [(5, 75, 256), (2, 50, 6)])
def test_groups_match_brute_force(spark, width, percent, part_rows):
    rng = random.Random(1)
    articles = [generate_prose(rng, size) for size in (12, 40, 150, 400)]
    boilerplate = generate_prose(rng, 60)
    texts = [
        *(
            make_near_duplicate(rng, article, i % 9)
            for article in articles
            for i in range(25)
        ),
        *(f"{boilerplate} {generate_prose(rng, i)}" for i in range(40)),
        *(numbered_words(8 * i, 8 * i + 70) for i in range(12)),
        *(generate_prose(rng, i % 7) for i in range(40)),
    ]
    rng.shuffle(texts)
    shingle_sets = dict(
        enumerate(brute_force.word_shingles(text, width) for text in texts)
    )
    roots = brute_force.similarity_components(shingle_sets, percent)
    group_sizes = Counter(roots.values())
    groups_df = jaccard_groups(
        documents(spark, enumerate(texts)), width, percent, part_rows
    )
    assert collect_sorted_rows(groups_df) == [
        (i, len(shingle_sets[i]), root, group_sizes[root]) for i, root in roots.items()
    ]


def test_links_have_exact_similarities_and_connect_each_group(spark):
    chain = [numbered_words(10 * i, 10 * i + 94) for i in range(3)]
    links_df = jaccard_links(
        documents(spark, enumerate([*chain, chain[1], chain[1], "alone", None]))
    )
    actual = sorted(
        (*sorted(pair), similarity)
        for *pair, similarity in collect_sorted_rows(links_df)
    )
    assert actual == [(0, 1, 0.8), (1, 2, 0.8), (1, 3, 1.0), (1, 4, 1.0)]


@pytest.mark.parametrize(("width", "percent", "part_rows"), [(5, 75, 256), (2, 50, 2)])
def test_pairs_and_link_counts_match_brute_force(spark, width, percent, part_rows):
    rng = random.Random(4)
    article = generate_prose(rng, 150)
    texts = [
        *(f"{numbered_words(500, 600)} x{i}" for i in range(30)),
        *(make_near_duplicate(rng, article, i % 9) for i in range(30)),
        *(numbered_words(8 * i, 8 * i + 70) for i in range(12)),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [
        *enumerate(texts),
        (100, article),
        (100, article),
        (None, article),
        (None, "alone"),
    ]
    shingle_sets = [brute_force.word_shingles(text, width) for _, text in rows]
    links = [
        (left, right, len(a & b) / len(a | b))
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    degrees = Counter(node for *pair, _ in links for node in pair)
    args = documents(spark, rows), width, percent, part_rows
    expected_pairs = Counter(
        (rows[left][0], rows[right][0], similarity) for left, right, similarity in links
    )
    assert Counter(collect_sorted_rows(jaccard_pairs(*args))) == expected_pairs
    expected_counts = Counter(
        (doc_id, len(shingle_sets[i]), degrees[i]) for i, (doc_id, _) in enumerate(rows)
    )
    assert Counter(collect_sorted_rows(jaccard_link_counts(*args))) == expected_counts


def test_groups_respect_threshold_boundary_and_tokenization_rules(spark):
    long_text = generate_prose(random.Random(2), 100_000)
    texts = [
        *(numbered_words(0, 104), numbered_words(0, 79)),
        *(numbered_words(200, 304), numbered_words(200, 278)),
        *("One  TWO\x0bthree", "one two\r\nthree", "one two three"),
        *("É a", "é a"),
        *(long_text, f"{long_text[50_000:]} more"),
    ]
    actual = collect_sorted_rows(
        jaccard_groups(documents(spark, enumerate(texts))), "doc_id", "component_id"
    )
    assert [component for _, component in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 9]


def test_handles_edge_case_rows(spark):
    duplicate_rows = [
        (20, "same"),
        (20, "same"),
        (20, "own"),
        (21, "Same"),
        (None, "same"),
    ]
    duplicate_rows += [(None, "x")] * 2
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (10, None), (11, ""), *duplicate_rows]
    )
    docs_df = with_conflicting_columns(
        docs_df, "component_id", "node", "item", "count", "first", "version"
    )
    assert collect_sorted_rows(jaccard_groups(docs_df)) == [
        *((i, int(i >= 4), i, 1) for i in range(len(EDGE_CASE_TEXTS))),
        *((10, 0, 10, 1), (11, 0, 11, 1), (20, 1, 20, 1)),
        *((doc_id, 1, 20, 4) for doc_id in (20, 20, 21, None)),
        *[(None, 1, None, 2)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(10, None), (11, ""), (20, "own"), (20, "same"), (None, "x")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *enumerate(EDGE_CASE_TEXTS),
        *expected,
    ]


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="percentage"):
        jaccard_groups(documents(spark, []), percent=0)
