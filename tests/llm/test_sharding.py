from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from cartilha.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import (
    list_parquet_files,
    collect_first_column,
    collect_sorted_rows,
    settings,
)

N_KEYS = 20_000


def shards(spark, weights, key_type="long"):
    shard = rendezvous_shard(col("id").cast(key_type), weights)
    return collect_first_column(spark.range(N_KEYS).select(shard))


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shard_sizes_are_proportional_to_weights_regardless_of_key_type(spark):
    actual = shards(spark, [1, 0, 3, 4])
    shares = {shard: count / N_KEYS for shard, count in Counter(actual).items()}
    assert shares == pytest.approx({0: 1 / 8, 2: 3 / 8, 3: 4 / 8}, abs=0.012)
    assert (
        actual
        == shards(spark, [1, 0, 3, 4], "int")
        == shards(spark, [1, 0, 3, 4], "string")
    )


@pytest.mark.parametrize(
    ("weights", "changed", "moved_share"),
    [
        ([1, 1, 1, 1, 1], 4, 1 / 5),
        ([1, 0, 1, 1], 1, 1 / 4),
        ([1, 1, 3, 1], 2, 1 / 2 - 1 / 4),
    ],
    ids=["added", "emptied", "reweighted"],
)
def test_changing_one_shard_causes_minimal_reassignment(
    spark, weights, changed, moved_share
):
    pairs = zip(shards(spark, [1, 1, 1, 1]), shards(spark, weights))
    moves = [(before, after) for before, after in pairs if before != after]
    assert all(changed in move for move in moves)
    assert len(moves) / N_KEYS == pytest.approx(moved_share, abs=0.012)


def test_slots_follow_key_order_and_hot_key_is_split_across_tasks(spark):
    df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(df, "key", [1, 1, 1])
    assert_contiguous_slots(sharded_df)
    assert collect_sorted_rows(sharded_df, "shard", "slot", "key") == [
        (shard, slot, key)
        for shard, key, slot in collect_sorted_rows(sharded_df, "shard", "key", "slot")
    ]
    partition_sizes = collect_sorted_rows(
        sharded_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(count for (count,) in partition_sizes) == 6000
    assert max(partition_sizes) < (1500,)


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "b"),
        (None, "a"),
        (None, "a"),
        (9, "x" * 10**6),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "shard", "slot", "range", "row"
    )
    sharded_df = assign_shards(df, "doc_id", [1, 2], tie_breakers=["text"])
    assert sharded_df.columns == df.columns
    assert_contiguous_slots(sharded_df)
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        df.drop("shard", "slot")
    )
    null_key_df = sharded_df.filter("doc_id IS NULL")
    assert collect_sorted_rows(null_key_df, "slot", "text") == [
        (0, "a"),
        (1, "a"),
        (2, "b"),
    ]
    assert assign_shards(documents(spark, []), "doc_id", [1]).collect() == []


def test_writes_shards_in_slot_order_within_file_row_limit(spark, tmp_path):
    sharded_df = assign_shards(spark.range(500), "id", [1, 1])
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    for file in list_parquet_files(tmp_path / "shards"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))
        assert len(slots) <= 100
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, *sharded_df.columns) == collect_sorted_rows(
        sharded_df
    )


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [1, float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(col("id"), weights)
