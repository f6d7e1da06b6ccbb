import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, lag, rank

from cartilha.operators.frames import create_local_df
from cartilha.operators.ranking import rank_by_percent
from cartilha.operators.sequences import with_segmented_lag
from tests.support import collect_sorted_rows

SCHEMA = {"state": "string", "position": "bigint", "rate": "double"}


@pytest.fixture
def rates(spark):
    rng = random.Random(5)
    records = [
        (
            rng.choice(["SP", "SP", "SP", "BA", None]),
            position,
            rng.choice([None, 0.0, 0.29, 57.0, 100.0, rng.randrange(10_001) / 100]),
        )
        for position in rng.sample(range(-150, 400), 300)
    ]
    return create_local_df(
        spark, [*records, ("RR", 1, None), ("AC", 2**60, 5.0)], SCHEMA
    )


@pytest.mark.parametrize("highest_first", [True, False])
def test_rank_by_percent_matches_window_rank(rates, highest_first):
    order = (desc_nulls_last if highest_first else asc_nulls_last)("rate")
    expected_df = rates.withColumn(
        "rank", rank().over(Window.partitionBy("state").orderBy(order))
    )
    actual_df = rank_by_percent(rates, ["state"], "rate", "rank", highest_first)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_rank_by_percent_rejects_out_of_range_value(spark):
    df = create_local_df(spark, [("SP", 1, 100.01)], SCHEMA)
    with pytest.raises(PySparkException, match="within 0 to 100"):
        rank_by_percent(df, ["state"], "rate", "rank").collect()


@pytest.mark.parametrize("stretch_length", [12, 100, 1_000])
def test_segmented_lag_matches_window_lag_regardless_of_segment_length(
    rates, stretch_length
):
    window = Window.partitionBy("state").orderBy("position")
    expected_df = rates.withColumn("previous", lag("rate").over(window))
    actual_df = with_segmented_lag(
        rates, ["state"], "position", "rate", "previous", stretch_length
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
