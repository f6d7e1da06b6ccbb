"""Tests for connected components, shared feature detection, sampling and the Bloom filter."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, when

from cartilha.llm import recurrence
from cartilha.llm.arrays import Ragged
from cartilha.llm.components import connected_components
from cartilha.llm.hashing import mix
from cartilha.llm.seed_filter import SeedFilter
from cartilha.llm.training import stratified_sample
from cartilha.llm.words import tokenize_whitespace
from cartilha.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_prose
from tests.support import make_single_column_df, collect_sorted_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_finds_chain_and_star_components_across_tasks(spark):
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 560)),
        (7000, 7001),
    ]
    degenerate_edges = [(7001, 7000), (8000, 8000), (None, 500)]
    edges_df = create_local_df(
        spark, edges + degenerate_edges, {"node": "bigint", "parent": "bigint"}
    )
    with settings(spark, NO_COALESCE_CONF):
        components_df = connected_components(edges_df, edges_per_task=50)
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
    assert connected_components(edges_df.limit(0)).isEmpty()


def test_finds_exactly_the_features_with_multiple_owners(spark):
    rng = random.Random(2)
    rows = [
        (owner, f"{generate_prose(rng, 6)} common own{owner} own{owner}")
        for owner in range(200)
    ]
    docs_df = documents(spark, [*rows, rows[0], (200, None)]).toDF("owner", "text")
    shared_df = recurrence.find_shared_features(
        docs_df, lambda texts: tokenize_whitespace(Ragged.of_bytes(texts)).hashes, 0
    )
    owner_counts = Counter(word for _, text in rows for word in set(text.split()))
    expected = [
        (owner, sum(owner_counts[word] > 1 for word in set(text.split())))
        for owner, text in rows
    ]
    assert (
        collect_sorted_rows(shared_df.distinct().groupBy("owner").count()) == expected
    )


@pytest.mark.parametrize("n_pairs", [0, 1, 1024, 3000])
def test_sorts_and_deduplicates_pairs_when_features_differ_only_in_low_bits(n_pairs):
    rng = np.random.default_rng(3)
    features = mix(rng.integers(900, size=n_pairs)) ^ rng.integers(4, size=n_pairs)
    owners = rng.integers(-2, 2, size=n_pairs)
    actual = recurrence._sort_and_deduplicate(features, owners)
    assert list(zip(*actual)) == sorted(set(zip(features, owners)))


def test_skewed_feature_is_distributed_across_all_buckets():
    packed = recurrence._pack_into_buckets(
        np.full(10_001, 42), mix(np.arange(10_001)), n_buckets=20
    )
    bucket_sizes = Ragged.of_bytes(packed["pairs"]).lengths
    assert len(bucket_sizes) == 20
    assert bucket_sizes.max() < 1.5 * bucket_sizes.mean()


def test_stratified_sample_is_bounded_deterministic_and_keeps_all_rare_class_rows(
    spark,
):
    df = spark.range(3000).select(greatest("id", lit(1000)).alias("id"))
    df = df.withColumn("kind", when(col("id") < 2990, "common").otherwise("rare"))
    sample = collect_sorted_rows(stratified_sample(df, 200, col("kind")))
    assert 160 <= len(sample) == len(set(sample)) <= 200
    assert sum(kind == "rare" for _, kind in sample) == 10
    assert sample == collect_sorted_rows(
        stratified_sample(df.repartition(5), 200, col("kind"))
    )
    with pytest.raises(ValueError, match="every class"):
        stratified_sample(df, 200, col("id"))


@pytest.mark.parametrize(("most_words", "most_admitted"), [(10_000, 0.01), (4, 1.0)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, most_words, most_admitted
):
    inserted_hashes, absent_hashes = np.split(mix(np.arange(21_000)), [1000])
    bloom_filter = SeedFilter.of(
        make_single_column_df(spark, "bigint", inserted_hashes.tolist()).toDF("seed"),
        most_words,
    )
    assert len(bloom_filter.words) <= most_words
    assert bloom_filter.may_hold(inserted_hashes).all()
    assert bloom_filter.may_hold(absent_hashes).mean() <= most_admitted
