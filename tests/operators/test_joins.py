import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from cartilha.operators import broadcasts, joins, versions
from cartilha.operators.frames import create_local_df
from tests.support import physical_plan, collect_sorted_rows, settings

# Lower the size thresholds so Spark plans a few thousand rows as it would plan billions.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "40",
}


def make_skewed_df(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )


def max_task_share(df) -> float:
    partition_ids = df.select(spark_partition_id().alias("task"), "*").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def make_keyed_df(spark, value_column, *records):
    return create_local_df(spark, records, {"key": "string", value_column: "int"})


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(5, True), (4, False)])
def test_broadcasts_table_only_within_row_limit(spark, max_rows, is_broadcast):
    with settings(spark, LARGE_JOIN_CONF):
        joined_df = spark.range(9).join(
            broadcasts.broadcast_if_small(spark.range(5), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) is is_broadcast
        assert len(joined_df.collect()) == 5


@pytest.mark.parametrize("join", [joins.lookup_join, joins.left_join])
@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (1_000, False)])
def test_string_bytes_count_towards_broadcast_threshold(
    spark, join, text_length, is_broadcast
):
    right_df = spark.range(5).selectExpr("id", f"repeat('é', {text_length}) AS remark")
    with settings(spark, LARGE_JOIN_CONF):
        joined_df = join(spark.range(9), right_df, ["id"], broadcast_bytes=8_000)
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) is is_broadcast


def test_lookup_join_splits_hot_key_across_tasks(spark):
    lookup_df = spark.range(2_000).groupBy((col("id") % 1000).alias("key")).count()
    with settings(spark, LARGE_JOIN_CONF):
        joined_df = joins.lookup_join(
            make_skewed_df(spark), lookup_df, ["key"], broadcast_bytes=0
        )
        assert max_task_share(joined_df) < 0.1


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_left_join_splits_hot_key_on_either_side(spark, hot_side):
    sides = [make_skewed_df(spark), spark.range(1000).toDF("key")]
    left_df, right_df = sides if hot_side == "left" else reversed(sides)
    with settings(spark, LARGE_JOIN_CONF):
        joined_df = joins.left_join(
            left_df, right_df, ["key"], broadcast_bytes=0, hot_key_rows=1000
        )
        assert max_task_share(joined_df) < 0.1


@pytest.mark.parametrize(
    ("broadcast_bytes", "hot_key_rows"), [(0, 1), (0, 100), (10_000, 1)]
)
def test_left_join_matches_builtin_join_for_every_strategy(
    spark, broadcast_bytes, hot_key_rows
):
    left_df = make_keyed_df(
        spark, "a", ("hot", 1), ("hot", 1), ("once", 2), ("alone", 3), (None, 4)
    )
    right_df = make_keyed_df(
        spark, "b", ("hot", 5), ("hot", 6), ("once", 7), (None, 8), (None, 9)
    )
    joined_df = joins.left_join(
        left_df, right_df, ["key"], broadcast_bytes, hot_key_rows
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", "left")
    )


def test_null_keys_match_in_null_safe_join_but_not_in_lookup_join(spark):
    left_df = make_keyed_df(spark, "a", (None, 1))
    right_df = make_keyed_df(spark, "b", (None, 2))
    assert collect_sorted_rows(joins.join_null_safe(left_df, right_df, ["key"])) == [
        (None, 1, 2)
    ]
    for max_bytes in (0, 10_000):
        assert collect_sorted_rows(
            joins.lookup_join(left_df, right_df, ["key"], max_bytes)
        ) == [(None, 1, None)]


def test_skew_safe_except_all_matches_builtin_with_duplicates(spark):
    left_df = make_keyed_df(
        spark,
        "a",
        *[("some", 1)] * 3,
        ("some", None),
        ("all", None),
        *[("none", 1)] * 2,
    )
    right_df = make_keyed_df(spark, "a", ("some", 1), ("all", None), ("other", 1))
    assert collect_sorted_rows(
        joins.except_all_skew_safe(left_df, right_df, ["key"])
    ) == collect_sorted_rows(left_df.exceptAll(right_df))


def test_skew_safe_except_all_keeps_duplicates_spread_across_tasks(spark):
    left_df = make_skewed_df(spark).select("key")
    right_df = spark.range(1, 5).toDF("key")
    assert max_task_share(joins.except_all_skew_safe(left_df, right_df, ["key"])) < 0.2


def test_latest_per_key_keeps_entire_row_and_breaks_ties_by_content(spark):
    records = [("a", 1, 9), ("a", 2, None), ("a", None, 99), (None, 1, 3), (None, 1, 4)]
    df = create_local_df(
        spark, records, {"key": "string", "version": "int", "value": "int"}
    )
    latest_df = versions.latest_per_key(df, ["key"], ["version"], n=count("*"))
    assert collect_sorted_rows(latest_df) == [("a", 2, None, 3), (None, 1, 4, 2)]
