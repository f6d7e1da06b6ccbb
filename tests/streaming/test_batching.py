"""Checks that streaming results are independent of batch boundaries and, mostly, message order."""

import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from cartilha.plans import streams, streams_sql
from cartilha.session import map_concurrently
from cartilha.sources.dataset import Dataset
from cartilha.sources.messages import stream_messages
from cartilha.sources.state_codes import official_state_codes
from cartilha.streaming import aggregates, dedup
from tests.support import assert_matches_sql, sample_folder, append_to_log

PLANS = (
    streams.landed_messages,
    streams.quarantined_messages,
    streams.streamed_goal_gaps,
    streams.distinct_measurements,
    streams.hourly_risk_counts,
    streams.sliding_state_rates,
    streams.volume_and_lag,
    streams.latest_measurements,
    streams.risk_alerts,
)


@pytest.fixture(scope="module")
def in_four_batches(spark, tmp_path_factory):
    """Return each plan's result with the sample log split into four uneven micro-batches."""
    data_dir = sample_folder("sf0.01")
    log_dir = tmp_path_factory.mktemp("log")
    messages = (
        pq.read_table(f"{data_dir}/indicator_messages.parquet")
        .sort_by("msg_id")
        .to_pylist()
    )
    for start, end in pairwise(
        [0, 1, len(messages) // 3, len(messages) // 2, len(messages)]
    ):
        append_to_log(log_dir, *messages[start:end])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Dataset, "message_stream", lambda _: stream_messages(spark, str(log_dir), 1)
        )
        results = map_concurrently(
            spark, lambda plan: plan(spark, data_dir).toArrow(), PLANS
        )
    return dict(zip(PLANS, results))


@pytest.mark.parametrize("plan", PLANS)
def test_multi_batch_result_matches_reference_sql(in_four_batches, plan):
    sql = getattr(streams_sql, plan.__name__.upper())
    assert_matches_sql(in_four_batches[plan], sample_folder("sf0.01"), sql)


def sliding_rates(messages, job):
    state_codes_df = official_state_codes(messages.sparkSession)
    return aggregates.keep_sliding_state_rate(messages, state_codes_df, job)


@pytest.mark.parametrize("rearrange", [list.reverse, random.Random(1).shuffle])
@pytest.mark.parametrize(
    ("keep", "sql"),
    [
        pytest.param(
            dedup.land_distinct, streams_sql.DISTINCT_MEASUREMENTS, id="distinct"
        ),
        pytest.param(sliding_rates, streams_sql.SLIDING_STATE_RATES, id="sliding"),
    ],
)
def test_result_is_independent_of_message_order_across_restart(
    spark, log, job, lose_last_commit, keep, sql, rearrange
):
    data_dir = sample_folder("sf0.01")
    messages = (
        pq.read_table(f"{data_dir}/indicator_messages.parquet")
        .sort_by("msg_id")
        .to_pylist()
    )
    rearrange(messages)
    batch_bounds = pairwise(len(messages) * quarter // 4 for quarter in range(5))
    batches = [messages[start:end] for start, end in batch_bounds]
    keep(log(*batches[:3]), job)
    lose_last_commit()
    table = keep(log(batches[3]), job)
    assert_matches_sql(
        table.read(spark).drop(*table.partition_by).toArrow(), data_dir, sql
    )
